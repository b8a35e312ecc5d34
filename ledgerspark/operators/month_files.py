"""Month files: JSON arrays of transactions, one per account and month, named like ``2025-07.json``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import strict_json
from ledgerspark.functions.dates import leading_day
from ledgerspark.functions.text import null_to_empty
from ledgerspark.operators.common import with_columns_evaluated_once, with_month_key
from ledgerspark.operators.skew import lookup_join

FILE_KEY = ["account_id", "month_key"]
RECORD_COLUMNS = ["txn_date", "merchant_clean", "amount", "category", "source_tag"]

# The declared record fields are parsed as variants so that each value's JSON type can be validated.
_RECORD_SCHEMA = "date variant, merchant_clean variant, amount variant, category variant, source variant"


def validate_files(files: DataFrame) -> DataFrame:
    """Add each month file's ``month_key``, its ``records`` as JSON strings, and any validation error as ``problem``.

    A file is ``wrong_name`` unless named like ``2025-07.json``, and ``unreadable`` unless it is one complete JSON
    array of objects. Truncated files are rejected entirely, even if their first records are valid.
    """
    records = strict_json.parse_object_array(F.col("file_text"))
    problem = F.when(~_has_valid_file_name(), "wrong_name").when(
        F.col("records").isNull(), "unreadable"
    )
    return with_columns_evaluated_once(files, records=records).withColumns(
        {"month_key": _month_from_file_name(), "problem": problem}
    )


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files that pass ``validate_files``."""
    return validate_files(files).filter("problem is null")


def parse_record_fields(elements: DataFrame) -> DataFrame:
    """Parse the compact JSON in ``record`` and add ``RECORD_COLUMNS``. Fields of the wrong type become null."""
    fields = F.col("_fields")
    return elements.withColumn(
        "_fields", strict_json.parse(F.col("record"), _RECORD_SCHEMA)
    ).select(
        *elements.columns,
        leading_day(strict_json.as_string(fields["date"])).alias("txn_date"),
        strict_json.as_string(fields["merchant_clean"]).alias("merchant_clean"),
        strict_json.as_json_number(fields["amount"]).alias("amount"),
        strict_json.as_string(fields["category"]).alias("category"),
        strict_json.as_string(fields["source"]).alias("source_tag"),
    )


def explode_file_elements(inspected: DataFrame) -> DataFrame:
    """Explode the valid files from ``validate_files`` into one row per ``record``, with its ``record_no``.

    An empty array produces one row with both columns null, so that the file is not dropped.
    """
    exploded = F.posexplode_outer("records").alias("place", "record")
    elements = inspected.filter("problem is null").select(
        "file_id", *FILE_KEY, exploded
    )
    return elements.withColumn("record_no", F.col("place") + 1).drop("place")


def file_records(files: DataFrame) -> DataFrame:
    """Return one typed row per element of each valid file. The month comes from the file name, not the record."""
    return parse_record_fields(
        explode_file_elements(validate_files(files)).filter("record is not null")
    )


def filter_well_named_files(files: DataFrame) -> DataFrame:
    """Return the files with a valid name, adding ``month_key``. File contents are not parsed."""
    return files.filter(_has_valid_file_name()).withColumn(
        "month_key", _month_from_file_name()
    )


def filter_misnamed_files(files: DataFrame) -> DataFrame:
    """Return the files with an invalid name, adding ``problem``. File contents are not parsed."""
    return files.filter(~_has_valid_file_name()).withColumn(
        "problem", F.lit("wrong_name")
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the file with the highest ``file_id`` per account and file name. Only ids are compared."""
    partition_cols = ["account_id", "file_name"]
    with_latest_id = files.withColumn(
        "latest_id", F.max("file_id").over(Window.partitionBy(partition_cols))
    )
    superseded = with_latest_id.filter("file_id < latest_id").select("file_id")
    if superseded.isEmpty():
        return files
    return lookup_join(files, superseded, ["file_id"], "left_anti").select(
        files.columns
    )


def problem_list(inspected: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason."""
    return inspected.filter("problem is not null").select(
        "file_id", "account_id", "file_name", "problem"
    )


def to_file_documents(files: DataFrame) -> DataFrame:
    """Convert each valid file to a single document containing its full text."""
    return filter_valid_files(files).select(
        "file_id",
        *FILE_KEY,
        F.col("file_text").alias("doc_text"),
        F.length("file_text").cast("bigint").alias("char_count"),
        F.array_size("records").cast("bigint").alias("record_count"),
    )


def compute_file_drift(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each latest file, if valid, with its ledger month, counting shared, missing and extra transactions."""
    files = get_latest_files(files)
    return compute_element_drift(
        explode_file_elements(validate_files(files)),
        filter_well_named_files(files).select(FILE_KEY),
        ledger,
    )


def compute_element_drift(
    elements: DataFrame, months: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute file drift from ``explode_file_elements`` output, using only ledger rows whose key is in ``months``."""
    published = parse_record_fields(elements)
    ledger_rows = lookup_join(with_month_key(ledger), months, FILE_KEY, "left_semi")

    merchant = F.trim(null_to_empty(F.col("merchant_clean"))).alias("name")
    key_cols = [
        *FILE_KEY,
        "txn_date",
        F.col("amount").cast("double").alias("amount"),
        merchant,
    ]
    file_side = published.select(
        *key_cols,
        F.col("record").isNotNull().alias("is_real"),
        F.lit(True).alias("is_file"),
    )
    ledger_side = ledger_rows.select(
        *key_cols, F.lit(True).alias("is_real"), F.lit(False).alias("is_file")
    )
    transactions = (
        file_side.unionByName(ledger_side)
        .groupBy(*FILE_KEY, "txn_date", "amount", "name", "is_real")
        .agg(
            F.max("is_file").alias("in_file"),
            F.max(~F.col("is_file")).alias("in_ledger"),
        )
    )
    counts = transactions.groupBy(FILE_KEY).agg(
        F.expr("count_if(in_file and in_ledger)").alias("shared_keys"),
        F.expr("count_if(not in_file)").alias("missing_keys"),
        F.expr("count_if(is_real and not in_ledger)").alias("extra_keys"),
        F.max("in_file").alias("has_file"),
    )
    return (
        counts.filter("has_file")
        .drop("has_file")
        .withColumn("is_stale", F.expr("missing_keys + extra_keys > 0"))
    )


def _has_valid_file_name() -> Column:
    return F.col("file_name").rlike(r"\A[0-9]{4}-[0-9]{2}\.json\z")


def _month_from_file_name() -> Column:
    return F.substring("file_name", 1, 7)
