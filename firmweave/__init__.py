"""Link client records to a company registry and enrich them from a web directory using Spark."""

__version__ = "0.1.0"
