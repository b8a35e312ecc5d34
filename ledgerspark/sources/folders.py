"""Readers for inputs stored as directories of raw files rather than tables.

A file's account ID is taken from its parent directory name. If ``account_id`` is provided, all files are assigned to
that account and do not need an account subdirectory.
"""

import logging
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators.pages import add_row_number
from ledgerspark.sources.filesystem import FileSystem
from ledgerspark.sources.workspace import materialize

log = logging.getLogger(__name__)

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def scan_statement_csv(
    spark: SparkSession, path: str, header: bool = False
) -> DataFrame:
    """Read bank exports as five positional string columns, failing fast on malformed lines."""
    return spark.read.schema(schemas.STATEMENT_FIELDS).csv(
        path, header=header, escape='"', mode="FAILFAST"
    )


def scan_statement_lines(
    spark: SparkSession, path: str, header: bool = False, account_id: int | None = None
) -> DataFrame:
    """Read an export file or directory as ``statement_lines``, numbered by account, file name and line.

    Files without an account ID are skipped with a warning.
    """
    # Large files are read in splits. IDs increase within a split but may differ between scans, so materialize them.
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    ).alias("place")
    raw_lines = spark.read.text(path, recursiveFileLookup=True)
    lines = materialize(
        raw_lines.select(
            *_file_key_columns(account_id), position, F.col("value").alias("line_text")
        ),
        "export-lines",
    )
    skipped_count, example_file = (
        lines.filter("account_id is null")
        .agg(F.count_distinct("file_name"), F.min("file_name"))
        .first()
    )
    if skipped_count:
        log.warning(
            "passed over %d file(s) outside the accounts' folders in %s, such as %s",
            skipped_count,
            path,
            example_file,
        )
    with_line_no = add_row_number(
        lines.filter("account_id is not null"),
        ["account_id", "file_name"],
        ["place"],
        "line_no",
    )
    with_line_id = add_row_number(
        with_line_no, [], ["account_id", "file_name", "place"], "line_id"
    )
    typed = with_line_id.withColumns(
        {"has_header": F.lit(header), "line_no": F.col("line_no").cast("int")}
    )
    return typed.select(schemas.column_names(schemas.STATEMENT_LINES))


def scan_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Read landed emails as ``alert_messages`` from JSON Lines or any other Spark-supported format.

    ``only`` restricts the read to a subset of the paths returned by ``list_files``.
    """
    reader = (
        spark.read.schema(schemas.ALERT_MESSAGES)
        .format(file_format)
        .option("mode", "FAILFAST")
    )
    if only is None:
        return reader.load(path)
    if FileSystem(spark, path).is_folder(path):
        reader = reader.option("basePath", path)
    return reader.load(
        [_GLOB_CHARACTER.sub(r"\\\g<0>", file_path) for file_path in only]
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of a table's files without opening them."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.selectExpr(
        "path", "length", "unix_millis(modificationTime) as modified"
    )


def scan_month_files(
    spark: SparkSession, folder: str, account_id: int | None = None
) -> DataFrame:
    """Read a directory of JSON files as ``month_files``. ``file_id`` is a hash of the account ID and file name.

    Files without an account ID use their full path as ``file_name``, so they are reported as having invalid names.
    """
    raw_files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    files = raw_files.select(
        *_file_key_columns(account_id), F.col("value").alias("file_text")
    )
    return files.select(F.xxhash64("account_id", "file_name").alias("file_id"), "*")


def _file_key_columns(account_id: int | None) -> list[Column]:
    path = F.col("_metadata.file_path")
    account = (
        F.element_at(F.split(path, "/"), -2)
        if account_id is None
        else F.lit(account_id)
    ).try_cast("bigint")
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return [
        account.alias("account_id"),
        F.when(account.isNull(), path).otherwise(file_name).alias("file_name"),
    ]
