"""Command-line jobs: ``python -m firmweave.jobs.<name> [environment]``."""
