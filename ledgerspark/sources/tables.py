"""The input tables, read from one folder with their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import defaults, schemas
from ledgerspark.operators.month_files import FILE_KEY, to_file_documents, file_records
from ledgerspark.sources import folders
from ledgerspark.sources.filesystem import FileSystem

# Spark creates at most one scan task per this many bytes, which is a lot of compressed text for one task to parse.
_SCAN_BYTES_PER_TASK = 4 * 1024 * 1024
_PARSE_BYTES_PER_TASK = 128 * 1024

# Tables that may be supplied as raw files, and the path suffixes to try for each.
_PLAIN_FILE_SUFFIXES = {
    "statement_lines": ("", ".csv"),
    "alert_messages": ("",),
    "month_files": ("",),
}


@dataclass(frozen=True)
class Tables:
    """A folder containing each input table as ``<name>.parquet``, either a single file or a folder of files.

    Bank exports, emails and month files may instead be raw files in a ``<name>`` folder; see ``folders``. If
    ``account_id`` is set, they belong to that account, and a single export may also be ``statement_lines.csv``.
    Tables are opened on demand. Rules, budgets and events fall back to the defaults.
    """

    spark: SparkSession
    folder: str
    exports_have_header: bool = False
    account_id: int | None = None

    def path(self, name: str) -> str:
        """Resolve the path of the named table, preferring Parquet."""
        candidates = [
            f"{self.folder}/{name}{suffix}"
            for suffix in (".parquet", *_PLAIN_FILE_SUFFIXES.get(name, ()))
        ]
        return next(filter(self._files.exists, candidates), candidates[0])

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return self._files.exists(self.path(name))

    def ledger(self) -> DataFrame:
        """Read the stored transactions; ``seq`` is their arrival order."""
        return self._read("ledger_entries", schemas.LEDGER_ENTRIES)

    def statement_lines(self) -> DataFrame:
        """Read bank CSV exports, one row per line."""
        scan_folder = partial(
            folders.scan_statement_lines,
            header=self.exports_have_header,
            account_id=self.account_id,
        )
        return self._read_text("statement_lines", schemas.STATEMENT_LINES, scan_folder)

    def messages(self) -> DataFrame:
        """Read ingested emails. Rows with the same ``message_id`` are duplicates."""
        return self._read_text(
            "alert_messages", schemas.ALERT_MESSAGES, folders.scan_messages
        )

    def messages_in(self, file_sizes: dict[str, int]) -> DataFrame:
        """Read emails from a subset of the table's files, given as a mapping of path to size."""
        path = self.path("alert_messages")
        if not path.endswith(".parquet"):
            return folders.scan_messages(self.spark, path, only=file_sizes)
        return _repartition_if_small(
            folders.scan_messages(self.spark, path, "parquet", file_sizes),
            sum(file_sizes.values()),
        )

    def master(self) -> DataFrame:
        """Read the transactions stored by previous email fetches."""
        return self._read("alert_master", schemas.ALERT_MASTER)

    def reviews(self) -> DataFrame:
        """Read account owners' anomaly reviews of ledger rows."""
        return self._read("anomaly_reviews", schemas.ANOMALY_REVIEWS)

    def month_files(self) -> DataFrame:
        """Read published JSON files, one row per file."""
        scan_folder = partial(folders.scan_month_files, account_id=self.account_id)
        return self._read_text("month_files", schemas.MONTH_FILES, scan_folder)

    def month_records(self) -> DataFrame:
        """Parse the valid month files into typed records."""
        return file_records(self.month_files())

    def month_pieces(self) -> DataFrame:
        """Return the ``doc_text`` of valid month files in its stored chunks, which are split on record boundaries."""
        return to_file_documents(self.month_files()).select(
            "file_id", *FILE_KEY, "doc_text"
        )

    def documents(self) -> DataFrame:
        """Read transaction and month documents with embeddings from an external encoder."""
        return self._read("doc_vectors", schemas.DOC_VECTORS)

    def requests(self) -> DataFrame:
        """Read account owners' analysis requests."""
        return self._read("search_requests", schemas.SEARCH_REQUESTS)

    def replies(self) -> DataFrame:
        """Read raw LLM replies to monthly summary prompts."""
        return self._read_text("summary_replies", schemas.SUMMARY_REPLIES)

    def rules(self) -> DataFrame:
        """Read the keyword rules; the lowest priority number takes precedence."""
        fallback = [
            (priority, *rule)
            for priority, rule in enumerate(defaults.CATEGORY_RULES, start=1)
        ]
        return self._read_or("category_rules", schemas.CATEGORY_RULES, fallback)

    def budgets(self) -> DataFrame:
        """Read the monthly limit for each category."""
        fallback = [(category, Decimal(limit)) for category, limit in defaults.BUDGETS]
        return self._read_or("budgets", schemas.BUDGETS, fallback)

    def events(self) -> DataFrame:
        """Read the calendar of known high-spend periods."""
        fallback = [("high_spend", month, 0, 0) for month in defaults.HIGH_SPEND_MONTHS]
        return self._read_or("event_calendar", schemas.EVENT_CALENDAR, fallback)

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _read_or(self, name: str, schema: str, fallback: list[tuple]) -> DataFrame:
        return (
            self._read(name, schema)
            if self.has(name)
            else self.spark.createDataFrame(fallback, schema)
        )

    def _read_text(
        self, name: str, schema: str, scan_folder: Callable | None = None
    ) -> DataFrame:
        path = self.path(name)
        return (
            read_parquet_rebalanced(self.spark, path, schema)
            if path.endswith(".parquet")
            else scan_folder(self.spark, path)
        )


def read_parquet_rebalanced(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that is expensive to parse, repartitioning it if the scan would leave cores idle."""
    return _repartition_if_small(
        spark.read.schema(schema).parquet(path), FileSystem(spark, path).size(path)
    )


def _repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _PARSE_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _SCAN_BYTES_PER_TASK
        else df
    )
