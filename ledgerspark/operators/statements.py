"""Parse bank statement CSV exports into signed transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.dates import statement_day
from ledgerspark.functions.money import is_unparseable_amount, signed_amount
from ledgerspark.functions.text import (
    csv_value,
    is_csv_record,
    null_to_empty,
    split_csv_record,
)
from ledgerspark.operators.common import with_columns_evaluated_once
from ledgerspark.operators.skew import lookup_join
from ledgerspark.sources.workspace import materialize

FILE_KEY = ["account_id", "file_name"]
FIELDS = schemas.column_names(schemas.STATEMENT_FIELDS)


def parse_statement_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into the schema's five string columns, and add its ``status``.

    The status is the first match among ``blank``, ``header``, ``malformed``, ``bad_date`` and ``ok``.
    An empty date is allowed. The columns are null unless the line has five well-formed fields.
    """
    text = F.col("line_text")
    is_blank = null_to_empty(text) == ""
    is_header = F.expr("line_no = 1 and has_header is true")
    fields = F.when(
        ~is_header & is_csv_record(text, len(FIELDS)), split_csv_record(text)
    )
    parsed = with_columns_evaluated_once(lines, _fields=fields).withColumns(
        {name: csv_value(F.col("_fields")[index]) for index, name in enumerate(FIELDS)}
    )
    date_text = F.col("date_text")
    status = (
        F.when(is_blank, "blank")
        .when(is_header, "header")
        .when(F.col("_fields").isNull(), "malformed")
        .when(date_text.isNotNull() & statement_day(date_text).isNull(), "bad_date")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("_fields")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files with parse errors, each with its first invalid line and the failure reason."""
    failure = F.struct(
        "line_no", "line_id", F.col("status").alias("reason"), "line_text"
    )
    first_failures = (
        parsed.filter(_is_invalid_line())
        .groupBy(FILE_KEY)
        .agg(F.min(failure).alias("failure"))
    )
    return first_failures.select(*FILE_KEY, "failure.*")


def to_signed_transactions(parsed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one transaction per data line, excluding rejected files. Card numbers are dropped."""
    transactions = parsed.filter("status = 'ok'").select(
        "line_id",
        *FILE_KEY,
        statement_day(F.col("date_text")).alias("txn_date"),
        "merchant",
        signed_amount(F.col("debit"), F.col("credit")).alias("amount"),
    )
    accepted = lookup_join(
        transactions, rejected.select(FILE_KEY), FILE_KEY, "left_anti"
    )
    return accepted.select(schemas.column_names(schemas.RAW_STAGE))


def load_transactions(lines: DataFrame) -> DataFrame:
    """Parse raw lines and apply ``to_signed_transactions``, for callers that do not track rejected files."""
    parsed = parse_statement_lines(lines)
    return to_signed_transactions(
        parsed, materialize(rejected_files(parsed).select(FILE_KEY), "rejected-files")
    )


def audit_files(parsed: DataFrame) -> DataFrame:
    """Report whether each file would load, its date range, and its counts of missing dates and unparseable amounts."""
    is_ok = F.col("status") == "ok"
    txn_date = statement_day(F.col("date_text"))
    has_invalid_amount = is_unparseable_amount(F.col("debit")) | is_unparseable_amount(
        F.col("credit")
    )
    return parsed.groupBy(FILE_KEY).agg(
        F.count_if(is_ok).alias("ok_lines"),
        F.count_if(_is_invalid_line()).alias("bad_lines"),
        F.min(F.when(_is_invalid_line(), F.col("line_no"))).alias("first_bad_line_no"),
        (F.count_if(_is_invalid_line()) == 0).alias("is_accepted"),
        F.count_if(is_ok & F.col("date_text").isNull()).alias("undated_lines"),
        F.count_if(is_ok & has_invalid_amount).alias("lost_amount_lines"),
        F.min(txn_date).alias("min_date"),
        F.max(txn_date).alias("max_date"),
    )


def _is_invalid_line() -> Column:
    return F.col("status").isin("malformed", "bad_date")
