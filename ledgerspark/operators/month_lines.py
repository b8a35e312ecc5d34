"""The storage format of published months, and operators for adding records to them.

Each account-month is one JSON array of unbounded length. One file per array would create billions of small files, and
one row per array would make row size unbounded. The arrays are therefore written as sorted text, with one directory
per month and account range, and one record per line. Each line starts with its account, month, ``record_no`` and
ledger ``seq``, separated by tabs::

    7   2025-07   1        [{"date":"2025-07-01",...},
    7   2025-07   2   41   {"date":"2025-07-03",...}]
    8   2025-07            []

Concatenating the last field of an account's lines, in file order, reconstructs its array. Any number of tasks can read
and write it in parallel. Records are passed through as JSON strings, so unknown fields are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions import strict_json
from ledgerspark.functions.dates import leading_day
from ledgerspark.functions.text import null_to_empty
from ledgerspark.operators.common import with_columns_evaluated_once, with_month_key
from ledgerspark.operators.merge import transaction_key
from ledgerspark.operators.month_files import (
    FILE_KEY,
    explode_file_elements,
    parse_record_fields,
)
from ledgerspark.operators.pages import (
    Pages,
    WindowSum,
    apply_paged_windows,
    plan_pages,
)

# SQL expressions that extract the fields of a line.
LINE_ACCOUNT, LINE_RECORD_NO, _LINE_SEQ = (
    f"try_cast(split_part(value, '\\t', {n}) as bigint)" for n in (1, 3, 4)
)
_LINE_MONTH = "split_part(value, '\\t', 2)"
_LINE_RECORD = "nullif(trim(both '[],' from substring_index(value, '\\t', -1)), '')"

ELEMENT_COLUMNS = [*FILE_KEY, "record_no", "seq", "record"]


def record_struct(df: DataFrame, month: Column) -> Column:
    """Build the published struct for a ledger row, including any feature and flag columns present in ``df``."""
    scoring_cols = [
        name
        for name in (*schemas.FEATURE_COLUMNS, *schemas.FLAG_COLUMNS)
        if name != "month_label"
    ]
    return F.struct(
        F.col("txn_date").alias("date"),
        "merchant_clean",
        "amount",
        "category",
        F.col("source_tag").alias("source"),
        month.alias("month"),
        *(name for name in scoring_cols if name in df.columns),
    )


def to_json_records(ledger: DataFrame) -> DataFrame:
    """Convert the dated rows of a scored or unscored ledger to JSON records, with their month and ``seq``."""
    return _encode_record_json(to_struct_records(ledger))


def to_struct_records(ledger: DataFrame) -> DataFrame:
    """Like ``to_json_records``, but keep ``record`` as a struct, which is under half the size to shuffle and sort."""
    dated = with_month_key(ledger).withColumn(
        "merchant_clean", F.trim("merchant_clean")
    )
    record = record_struct(ledger, F.col("month_key")).alias("record")
    return dated.select(
        *FILE_KEY,
        "seq",
        "txn_date",
        "merchant_clean",
        F.col("amount").cast("double"),
        record,
    )


def upsert_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``to_json_records`` output into stored ``parse_elements`` output, keeping each transaction's first record.

    Stored records take precedence and are never updated. ``position`` orders the result, ``is_added`` marks inserted
    records, and ``is_change`` marks those as well as stored records whose stored duplicates were dropped.
    """
    columns = [*FILE_KEY, "seq", "txn_date", "merchant_clean", "amount", "record"]
    combined = stored.selectExpr(
        *columns, "struct(false as is_added, record_no as id) as position"
    ).union(
        incoming.selectExpr(*columns, "struct(true as is_added, seq as id) as position")
    )
    transactions = combined.groupBy(*transaction_key(), "month_key").agg(
        F.min(F.struct("position", "seq", "record")).alias("kept"),
        F.expr("count_if(not position.is_added) != 1").alias("is_change"),
    )
    return transactions.select(
        *FILE_KEY, "kept.*", "kept.position.is_added", "is_change"
    )


def plan_file_pages(records: DataFrame, order: str) -> Pages:
    """Plan the record order within each month and the page boundaries used to serialize oversized months."""
    return plan_pages(records, ["month_key", "account_id"], [order])


def serialize_records(records: DataFrame, pages: Pages) -> DataFrame:
    """Serialize records to ``value`` lines in ``plan_file_pages`` order. A month with only a null record becomes ``[]``."""
    numbered = apply_paged_windows(
        records,
        pages,
        [
            WindowSum("record_no", F.lit(1), running=True),
            WindowSum("last_no", F.lit(1)),
        ],
    )
    key_cols = (
        *map(F.col, FILE_KEY),
        F.expr("if(record is null, null, record_no)"),
        F.col("seq"),
    )
    fields = (
        *(null_to_empty(key.cast("string")) for key in key_cols),
        json_array_line(F.expr("record_no = last_no")),
    )
    return _encode_record_json(numbered).select(
        *FILE_KEY, F.concat_ws("\t", *fields).alias("value")
    )


def json_array_line(is_last: Column) -> Column:
    """Format a numbered ``record`` as one line of a JSON array, adding brackets or a trailing comma as needed."""
    return F.concat_ws(
        "",
        F.when(F.col("record_no") == 1, "["),
        "record",
        F.when(is_last, "]").otherwise(","),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``ELEMENT_COLUMNS`` to published lines. The line of an empty array has a null ``record``."""
    field_exprs = (LINE_ACCOUNT, _LINE_MONTH, LINE_RECORD_NO, _LINE_SEQ, _LINE_RECORD)
    return lines.withColumns(
        {name: F.expr(expr) for name, expr in zip(ELEMENT_COLUMNS, field_exprs)}
    )


def union_file_elements(elements: DataFrame, validated_files: DataFrame) -> DataFrame:
    """Union published elements with the elements of the files that passed validation."""
    return elements.unionByName(
        explode_file_elements(validated_files), allowMissingColumns=True
    ).select(ELEMENT_COLUMNS)


def parse_elements(elements: DataFrame) -> DataFrame:
    """Parse published elements into one typed row per record, with its ``record_no`` in the month and its ``seq``."""
    return parse_record_fields(
        elements.filter("record is not null").select(ELEMENT_COLUMNS)
    )


def scored_records(elements: DataFrame) -> DataFrame:
    """Parse records published from a scored ledger into one row each, including all features and flags."""
    records = with_columns_evaluated_once(
        elements.filter("record is not null"),
        fields=F.from_json("record", schemas.SCORED_RECORD),
    )
    typed = records.select(*FILE_KEY, F.col("record_no").cast("int"), "seq", "fields.*")
    return typed.drop("month").withColumnsRenamed(
        {"date": "txn_date", "source": "source_tag"}
    )


def get_element_months(elements: DataFrame) -> DataFrame:
    """Return the account and month of each array, taken from its first line."""
    return elements.filter("coalesce(record_no, 1) = 1").select(FILE_KEY)


def element_files(elements: DataFrame) -> DataFrame:
    """Reassemble published months into a ``month_files`` table, for jobs that need each month as one string."""
    records = F.sort_array(F.collect_list(F.struct("record_no", "record")))["record"]
    files = elements.groupBy(FILE_KEY).agg(
        F.format_string("[%s]", F.array_join(records, ",")).alias("file_text")
    )
    file_name = F.concat("month_key", F.lit(".json")).alias("file_name")
    return files.select(published_file_id(), "account_id", file_name, "file_text")


def published_file_id() -> Column:
    """Return the ``file_id`` of a published month, a hash of its account and month."""
    return F.xxhash64(*FILE_KEY).alias("file_id")


def describe_months(elements: DataFrame) -> DataFrame:
    """Summarize each non-empty published month: counts, exact net amount, and dates of the first and last records."""
    fields = strict_json.parse(
        F.col("record"), "date string, amount variant, any_anomaly string"
    )
    txn_date = leading_day(F.col("fields.date"))
    amount = strict_json.as_json_number(F.col("fields.amount"))
    by_month = with_columns_evaluated_once(
        elements.filter("record is not null"), fields=fields
    ).groupBy(FILE_KEY)
    return by_month.agg(
        F.count("*").alias("record_count"),
        F.count("seq").alias("added_count"),
        F.zeroifnull(F.sum(amount.try_cast("decimal(38,12)")))
        .cast("double")
        .alias("net_amount"),
        F.count_if(F.col("fields.any_anomaly") == "true").alias("flagged_count"),
        F.min_by(txn_date, "record_no").alias("first_date"),
        F.max_by(txn_date, "record_no").alias("last_date"),
    )


def _encode_record_json(records: DataFrame) -> DataFrame:
    if dict(records.dtypes)["record"] == "string":
        return records
    return records.withColumn(
        "record", F.to_json("record", {"ignoreNullFields": "false"})
    )
