"""State table definitions, and helpers for initializing and accessing a state folder."""

from collections.abc import Callable, Container
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.defaults import HISTORICAL, NEW
from ledgerspark.operators import month_files, month_lines
from ledgerspark.operators.merge import mark_historical, shift_positions_after
from ledgerspark.operators.month_files import FILE_KEY
from ledgerspark.operators.skew import LookupTable, lookup_join
from ledgerspark.session import run_concurrently
from ledgerspark.sources.ranges import (
    ACCOUNT_RANGES,
    MONTH_RANGES,
    AccountRanges,
    period_of,
)
from ledgerspark.sources.store import Partitioning, Store, Table
from ledgerspark.sources.tables import Tables

# Partition by month, with new rows stored separately, so daily runs avoid rewriting historical data.
# The ledger and its scores are subpartitioned by account range, so small batches avoid rewriting other accounts.
BY_MONTH = Partitioning("month", "coalesce(left(string(txn_date), 7), 'undated')")
BY_TAG_AND_MONTH = Partitioning(
    "month", f"concat({BY_MONTH.expression}, if(source_tag = 'new', '-new', ''))"
)


@dataclass(frozen=True)
class _PeriodFilter:
    """Matches partitions whose period satisfies a predicate, regardless of account range."""

    is_wanted: Callable[[str], bool]

    def __contains__(self, partition: str) -> bool:
        return self.is_wanted(period_of(partition))


NEW_ROW_PARTITIONS = _PeriodFilter(lambda period: period.endswith("-new"))

MASTER = Table("alert_master", schemas.STORED_MASTER, BY_TAG_AND_MONTH)
LEDGER = Table("ledger_entries", schemas.STORED_LEDGER, BY_TAG_AND_MONTH)
SCORED = Table("scored_ledger", schemas.SCORED_LEDGER, BY_TAG_AND_MONTH)
MONTH_EDGES = Table("month_edges", schemas.LEAD_IN, MONTH_RANGES)
CATEGORY_TAILS = Table("category_tails", schemas.LEAD_IN, ACCOUNT_RANGES)
MONTHS = Table(
    "published_months",
    "value string",
    replace(MONTH_RANGES, order=(month_lines.LINE_ACCOUNT, month_lines.LINE_RECORD_NO)),
    format="text",
)
QUARANTINED_FILES = Table("set_aside_files", f"{schemas.MONTH_FILES}, problem string")
# Months published since the last search index write; tracked only once an index exists. A metadata flag marks all months.
UNINDEXED_MONTHS = Table("unindexed_months", "account_id bigint, month_key string")
ALL_UNINDEXED = "all"

# Progress key: set once every dated ledger row is scored. Its value identifies the budgets and thresholds used.
FULLY_SCORED = "fully_scored"
# Progress key: set once all months have been republished, after which the input month files are ignored.
MONTHS_REBUILT = "months_rebuilt"


@dataclass(frozen=True, kw_only=True)
class CurrentTables(Tables):
    """Input tables overlaid with the latest ledger, master and month files from ``state_folder``."""

    state_folder: str

    def ledger(self) -> DataFrame:
        store = Store(self.spark, self.state_folder)
        return (
            store.read(LEDGER).drop("origin", "row_id")
            if store.has(LEDGER)
            else super().ledger()
        )

    def master(self) -> DataFrame:
        store = Store(self.spark, self.state_folder)
        return (
            store.read(MASTER).drop("message_id")
            if store.has(MASTER)
            else super().master()
        )

    def month_files(self) -> DataFrame:
        store = Store(self.spark, self.state_folder)
        if not store.has(MONTHS):
            return super().month_files()
        elements, files = read_current_months(store, self)
        return month_lines.element_files(elements).unionByName(files.drop("month_key"))

    def month_records(self) -> DataFrame:
        elements, files = read_current_months(
            Store(self.spark, self.state_folder), self
        )
        published_records = month_lines.parse_elements(elements).drop("seq")
        return month_files.file_records(files).unionByName(
            published_records.select("*", month_lines.published_file_id())
        )

    def month_pieces(self) -> DataFrame:
        store = Store(self.spark, self.state_folder)
        if not store.has(MONTHS):
            return super().month_pieces()
        elements, files = read_current_months(store, self)
        published_chunks = elements.select(
            month_lines.published_file_id(),
            *FILE_KEY,
            F.col("record").alias("doc_text"),
        )
        return published_chunks.unionByName(
            month_files.to_file_documents(files).select(published_chunks.columns)
        )


def open_state(tables: Tables, folder: str, *required_tables: Table) -> Store:
    """Open the state store. Missing required tables start from the input table of the same name, or else empty.

    Input tables are referenced in place and never modified. Initialization is persisted by the job's first commit.
    """
    store = Store(tables.spark, folder)
    for table in required_tables:
        if not store.has(table) and tables.has(table.name):
            store.adopt(table, tables.path(table.name))
    return store


def read_input_files(store: Store, tables: Tables) -> DataFrame:
    """Read the input month files. The result is empty if they are missing or all months have been republished."""
    if store.progress.get(MONTHS_REBUILT) or not tables.has("month_files"):
        return store.read(Table("no_files", schemas.MONTH_FILES))
    return Tables.month_files(tables)


def read_current_months(
    store: Store, tables: Tables, account_months: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the elements of the store's published months and the latest input files for the rest, both unparsed.

    If ``account_months`` is given, filter to those accounts and months and read only their account ranges.
    """
    files, partitions = (
        month_files.filter_well_named_files(read_input_files(store, tables)),
        None,
    )
    if account_months is not None:
        partitions = AccountRanges(store, MONTHS).holding(account_months)
        files = files.filter(
            F.col("file_name").isin(
                [f"{month}.json" for month in sorted({*map(period_of, partitions)})]
            )
        )
    elements = month_lines.parse_lines(store.read(MONTHS, partitions))
    files = month_files.get_latest_files(files)
    if account_months is not None:
        key_lookup = LookupTable(account_months.select(FILE_KEY).distinct(), FILE_KEY)
        elements = key_lookup.join(elements, "left_semi")
        files = key_lookup.join(files, "left_semi")
    if store.folders(MONTHS, partitions):
        files = lookup_join(
            files, month_lines.get_element_months(elements), FILE_KEY, "left_anti"
        )
    return elements, files


def month_of_part(part: str) -> str:
    """Extract the month from a master, ledger or scored ledger partition name."""
    return period_of(part).removesuffix("-new")


def get_month_partitions(months: Container[str]) -> Container[str]:
    """Return a filter matching the master, ledger or scored ledger partitions for the given months."""
    return _PeriodFilter(lambda period: month_of_part(period) in months)


def get_range_partitions(store: Store, table: Table, df: DataFrame) -> list[str]:
    """Return the table's new and historical partitions covering the accounts and months in ``df``."""
    source_tag_col = F.explode(F.lit([HISTORICAL, NEW])).alias("source_tag")
    return AccountRanges(store, table).holding(
        df.select("account_id", "txn_date", source_tag_col)
    )


def last_position(store: Store, table: Table) -> int:
    """Return the highest position assigned in the master or ledger, scanning only if it is not cached in metadata."""
    metadata = store.notes(table)
    if "last_position" not in metadata:
        metadata["last_position"] = (
            store.read(table).agg(F.max(_get_position_column(table))).first()[0] or 0
        )
    return metadata["last_position"]


def assign_positions(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Offset row positions past the master's or ledger's high-water mark, and advance the mark."""
    shifted, store.notes(table)["last_position"] = shift_positions_after(
        df, last_position(store, table), _get_position_column(table)
    )
    return shifted


def retag_published(store: Store, *tables: Table) -> None:
    """Mark the new rows in each table as historical."""

    def retag(table: Table) -> None:
        if store.folders(table, NEW_ROW_PARTITIONS):
            AccountRanges(store, table).move(
                mark_historical(store.read(table, NEW_ROW_PARTITIONS)),
                NEW_ROW_PARTITIONS,
            )

    run_concurrently(store.spark, *(partial(retag, table) for table in tables))


def _get_position_column(table: Table) -> str:
    return schemas.column_names(table.schema)[0]
