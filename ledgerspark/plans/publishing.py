"""Jobs that publish the ledger as JSON, by account and month or as one flat export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import month_files, month_lines
from ledgerspark.operators.anomalies import score_by_date, score_unpublished
from ledgerspark.operators.common import with_month_key
from ledgerspark.operators.month_files import FILE_KEY
from ledgerspark.operators.skew import LookupTable, lookup_join
from ledgerspark.plans.scoring import load_thresholds
from ledgerspark.plans.state import (
    ALL_UNINDEXED,
    LEDGER,
    MONTHS,
    MONTHS_REBUILT,
    SCORED,
    QUARANTINED_FILES,
    UNINDEXED_MONTHS,
    read_current_months,
    open_state,
    retag_published,
)
from ledgerspark.session import MAX_PLAIN_RECORDS, get_setting
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.ranges import AccountRanges
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize

# Metadata flag marking the published months as compressed, so rewritten partitions stay compressed.
_IS_GZIPPED = "is_gzipped"


def upsert_months(store: Store, tables: Tables, df: DataFrame) -> DataFrame:
    """Upsert dated ledger rows into their published months, without committing. ``df`` is evaluated more than once.

    Only the affected input month files are parsed, and unreadable ones are quarantined. Only account ranges with a
    changed month are rewritten, and other accounts' lines in those ranges are copied without parsing.
    Returns the rows with ``is_added``, which is false if the month already contained the transaction.
    """
    incoming = month_lines.to_json_records(df)
    published, files = read_current_months(store, tables, with_month_key(df))
    validated = month_files.validate_files(files)
    validated = materialize(
        validated.withColumn(
            "file_text", F.expr("if(problem is null, null, file_text)")
        ),
        "files",
    )
    if not (unreadable := validated.filter("problem is not null")).isEmpty():
        store.append(QUARANTINED_FILES, unreadable)
    existing = month_lines.parse_elements(
        month_lines.union_file_elements(published, validated)
    )
    records = materialize(
        month_lines.upsert_records(existing, incoming), "month-records"
    )
    _replace_lines(
        store,
        records.filter("is_change").select(FILE_KEY).distinct(),
        records,
        "position",
    )
    return df.join(
        records.filter("is_added").select("seq", "is_added"), "seq", "left"
    ).fillna(False, ["is_added"])


def read_published_elements(store: Store, tables: Tables, df: DataFrame) -> DataFrame:
    """Read the published elements for the accounts and months of the given ledger rows. Other months are not read."""
    published, files = read_current_months(store, tables, with_month_key(df))
    return month_lines.union_file_elements(published, month_files.validate_files(files))


def publish_all(store: Store, scored: DataFrame) -> DataFrame:
    """Overwrite all months with the scored ledger in arrival order, without committing. Return the written lines."""
    records = month_lines.to_struct_records(scored)
    pages = month_lines.plan_file_pages(records, "seq").ranged()
    table = MONTHS.gathered(pages.in_ranges).gzipped(_exceeds_record_limit(records))
    store.progress[MONTHS_REBUILT] = store.notes(UNINDEXED_MONTHS)[ALL_UNINDEXED] = True
    lines = AccountRanges(store, table).replace(
        month_lines.serialize_records(records, pages), like=records
    )
    store.notes(MONTHS)[_IS_GZIPPED] = table.is_gzipped
    return lines


def score_unpublished_rows(store: Store, budgets: DataFrame) -> DataFrame:
    """Score the stored ledger's new dated rows, and return them with their features and anomaly flags."""
    thresholds = load_thresholds(store.spark, store.folder)
    return materialize(
        score_unpublished(store.read(LEDGER), budgets, thresholds), "unpublished"
    )


def publish_new_rows(tables: Tables, folder: str) -> DataFrame:
    """Upsert the ledger's new rows into their published months, and only then retag them as historical.

    Returns every record in the affected months; ``is_added`` marks those that came from the new rows.
    """
    store = open_state(tables, folder, LEDGER)
    new_rows = score_unpublished_rows(store, tables.budgets())
    if not new_rows.isEmpty():
        upsert_months(store, tables, new_rows)
        store.commit()
        retag_published(store, LEDGER, SCORED)
        store.commit()
    added_flags = new_rows.select("seq", F.lit(True).alias("is_added"))
    records = month_lines.parse_elements(
        read_published_elements(store, tables, new_rows)
    )
    return lookup_join(records, added_flags, ["seq"], "left").fillna(
        False, ["is_added"]
    )


def rebuild_months(tables: Tables, folder: str) -> DataFrame:
    """Rebuild all published months from the scored ledger in arrival order, and summarise each one as read back."""
    store = open_state(tables, folder, LEDGER)
    scored = score_by_date(
        store.read(LEDGER), tables.budgets(), load_thresholds(tables.spark, folder)
    )
    lines = publish_all(store, materialize(scored, "scored"))
    store.commit()
    return month_lines.describe_months(month_lines.parse_lines(lines))


def refresh_stale_months(tables: Tables, folder: str) -> DataFrame:
    """Rescore and republish the months that have drifted from the ledger, and summarise each one as read back.

    A stale month with no ledger rows becomes an empty array. Months that are not stale are left unchanged.
    """
    store = open_state(tables, folder, LEDGER)
    ledger = store.read(LEDGER)
    published, files = read_current_months(store, tables)
    existing_months = month_lines.get_element_months(published).union(
        files.select(FILE_KEY)
    )
    elements = month_lines.union_file_elements(
        published, month_files.validate_files(files)
    )
    drift = month_files.compute_element_drift(elements, existing_months, ledger)
    stale = materialize(drift.filter("is_stale").select(FILE_KEY), "stale-months")

    account_history = lookup_join(
        ledger, stale.select("account_id").distinct(), ["account_id"], "left_semi"
    )
    scored = score_by_date(
        account_history, tables.budgets(), load_thresholds(tables.spark, folder)
    )
    records = materialize(
        lookup_join(month_lines.to_json_records(scored), stale, FILE_KEY, "left_semi"),
        "records",
    )
    empty_months = stale.join(
        records.select(FILE_KEY).distinct(), FILE_KEY, "left_anti"
    )
    written = _replace_lines(
        store, stale, records.unionByName(empty_months, allowMissingColumns=True), "seq"
    )
    store.commit()
    return month_lines.describe_months(
        lookup_join(month_lines.parse_lines(written), stale, FILE_KEY, "left_semi")
    )


def export_months(tables: Tables, folder: str) -> None:
    """Write each non-empty published month to a separate JSON file under ``month_arrays``.

    Intended for tools that expect one file per account and month. Each file is streamed by one task in bounded memory.
    """
    records = tables.month_records().select(*FILE_KEY, "record_no", "record")
    is_last = (
        F.lead("record_no")
        .over(Window.partitionBy(*FILE_KEY).orderBy("record_no"))
        .isNull()
    )
    lines = records.withColumn(
        "value", month_lines.json_array_line(is_last)
    ).sortWithinPartitions(*FILE_KEY, "record_no")
    Outputs(tables.spark, folder).write_text(
        "month_arrays", lines.select(*FILE_KEY, "value"), FILE_KEY
    )


def export_records(tables: Tables, folder: str) -> DataFrame:
    """Write each scored transaction as a JSON record to ``scored_records``, and return the records as read back."""
    scored = score_by_date(
        tables.ledger(), tables.budgets(), load_thresholds(tables.spark, folder)
    )
    record = month_lines.record_struct(scored, F.col("month_label"))
    outputs = Outputs(tables.spark, folder)
    records = scored.select("seq", "account_id", record.alias("record"))
    outputs.write_json(
        "scored_records", records, gzip=_exceeds_record_limit(tables.ledger())
    )
    written = outputs.read_json(
        "scored_records", "seq bigint, account_id bigint, record string"
    )
    parsed = written.withColumn("fields", F.from_json("record", schemas.SCORED_RECORD))
    return parsed.select(
        "seq", "account_id", F.col("record").alias("record_json"), "fields.*"
    )


def scan_month_records(tables: Tables, folder: str) -> DataFrame:
    """Parse the month files into typed rows, and report files that yield no rows in ``month_file_problems``."""
    files = tables.month_files()
    problems = month_files.problem_list(month_files.validate_files(files))
    Outputs(tables.spark, folder).write_csv("month_file_problems", problems)
    return month_files.file_records(files)


def _exceeds_record_limit(records: DataFrame) -> bool:
    return records.count() > get_setting(records.sparkSession, MAX_PLAIN_RECORDS)


def _replace_lines(
    store: Store, months: DataFrame, records: DataFrame, order: str
) -> DataFrame:
    """Overwrite the given account ``months`` with ``records``, and return all lines in the rewritten partitions."""
    partitions = AccountRanges(store, MONTHS).holding(months)
    if not partitions:
        return store.read(MONTHS, partitions)
    month_lookup = LookupTable(months, FILE_KEY)
    pages = month_lines.plan_file_pages(records, order)
    # With no existing lines to interleave, the tasks that number the new lines can also write them.
    pages = pages if store.folders(MONTHS, partitions) else pages.ranged()
    metadata = store.notes(MONTHS)
    metadata[_IS_GZIPPED] = metadata.get(_IS_GZIPPED) or _exceeds_record_limit(records)
    ranges = AccountRanges(
        store, MONTHS.gathered(pages.in_ranges).gzipped(metadata[_IS_GZIPPED])
    )
    new_lines = month_lines.serialize_records(
        month_lookup.join(records, "left_semi"), pages
    )
    unchanged = month_lookup.join(
        month_lines.parse_lines(store.read(MONTHS, partitions)), "left_anti"
    ).select(new_lines.columns)
    if store.has(UNINDEXED_MONTHS):
        store.append(UNINDEXED_MONTHS, months)
    lines = new_lines if pages.in_ranges else new_lines.union(unchanged)
    return ranges.replace(
        lines,
        partitions,
        like=records.select(FILE_KEY).union(unchanged.select(FILE_KEY)),
    )
