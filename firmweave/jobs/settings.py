"""Input and output settings for the file jobs and the table jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FileSettings:
    """Paths and CSV options for the file jobs.

    Attributes:
        directory_pages: Parquet table of fetched pages.
        stop_words: Parquet table of stop words. If empty, Spark's English list is used.
        single_file: Write one data file per output directory.
        csv_line_breaks: Whether the raw exports may contain multiline values. A large file can be
            split across tasks only if this is false.
    """

    clients_csv: str
    identifiers_csv: str
    registry_csv: str
    cities_csv: str
    directory_pages: str
    prepared_clients_csv: str
    prepared_registry_csv: str
    matches_csv: str
    stop_words: str = ""
    single_file: bool = False
    csv_line_breaks: bool = True


@dataclass(frozen=True)
class LakeSettings:
    """Databases and tables for the incremental table jobs.

    Attributes:
        source_database: Holds the four raw tables and the stop words.
        output_database: Holds the two prepared tables, the match table and the trace table.
        work_dir: Durable shared directory for each run's journal and for fallback output.
        stop_words_table: If empty, Spark's English list is used.
    """

    source_database: str
    output_database: str
    work_dir: str
    clients_table: str = "raw_clients"
    identifiers_table: str = "client_identifiers"
    registry_table: str = "raw_registry"
    cities_table: str = "cities"
    stop_words_table: str = ""
    prepared_clients_table: str = "prepared_clients"
    prepared_registry_table: str = "prepared_registry"
    match_table: str = "match_history"
    trace_table: str = "match_trace"

    def source(self, table: str) -> str:
        return f"{self.source_database}.{table}"

    def output(self, table: str) -> str:
        return f"{self.output_database}.{table}"
