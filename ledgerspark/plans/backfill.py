"""Backfill jobs that load bank exports into the raw, classified and feature stages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import __version__, schemas
from ledgerspark.operators import statements
from ledgerspark.operators.categories import classify_transactions
from ledgerspark.operators.features import plan_account_pages, add_features
from ledgerspark.sources.filesystem import FileSystem
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.tables import Tables

log = logging.getLogger(__name__)

STATEMENT_ORDER = ("txn_date", "line_id")


def ingest_statements(tables: Tables, folder: str) -> DataFrame:
    """Load the bank exports into the ``raw`` CSV stage, and list the rejected files in ``rejected_files``."""
    outputs = Outputs(tables.spark, folder)
    parsed = statements.parse_statement_lines(tables.statement_lines())
    rejected = outputs.write_table("rejected_files", statements.rejected_files(parsed))
    outputs.write_csv("raw", statements.to_signed_transactions(parsed, rejected))
    return outputs.read_csv("raw", schemas.RAW_STAGE)


def classify_statements(tables: Tables, folder: str) -> DataFrame:
    """Clean and categorise the ``raw`` stage into the ``classified`` stage, sorted by account and date."""
    outputs = Outputs(tables.spark, folder)
    raw = outputs.read_csv("raw", schemas.RAW_STAGE).repartitionByRange(
        "account_id", *STATEMENT_ORDER
    )
    classified = classify_transactions(raw, tables.rules()).sortWithinPartitions(
        "account_id", *STATEMENT_ORDER
    )
    return outputs.write_table("classified", classified)


def build_statement_features(tables: Tables, folder: str) -> DataFrame:
    """Build the ``features`` stage by adding budget features and rolling statistics to the ``classified`` stage."""
    outputs = Outputs(tables.spark, folder)
    classified = outputs.read_table("classified", schemas.CLASSIFIED_STAGE)
    features = add_features(
        classified, tables.budgets(), plan_account_pages(classified, STATEMENT_ORDER)
    )
    return outputs.write_table("features", features)


def run_backfill(tables: Tables, folder: str) -> DataFrame:
    """Bring the raw, classified and feature stages up to date, and return the features.

    A completed stage writes a marker with a fingerprint of its input files and is skipped until that changes. A failed
    stage raises without writing a marker, so the next run resumes from it.
    """
    outputs = Outputs(tables.spark, folder)
    fs = FileSystem(tables.spark, folder)

    def get_optional_paths(name: str) -> list[str]:
        return [tables.path(name)] if tables.has(name) else []

    stages: list[tuple[str, Callable, list[str]]] = [
        ("raw", ingest_statements, [tables.path("statement_lines")]),
        (
            "classified",
            classify_statements,
            [outputs.path("raw"), *get_optional_paths("category_rules")],
        ),
        (
            "features",
            build_statement_features,
            [outputs.path("classified"), *get_optional_paths("budgets")],
        ),
    ]
    for name, build, input_paths in stages:
        marker = f"{outputs.path(name)}/_BUILT_FROM_{_fingerprint_files(tables.spark, input_paths)}"
        if fs.exists(marker):
            log.info("stage %s is up to date", name)
            continue
        build(tables, folder)
        fs.create_text(marker, "\n".join(input_paths))
        log.info("stage %s was built", name)
    return outputs.read_table("features", schemas.FEATURE_STAGE)


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the library version and each file's path, size and modification time, without reading file contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    hash_expr = f"bit_xor(xxhash64('{__version__}', path, length, modificationTime))"
    return listing.selectExpr(f"hex(coalesce({hash_expr}, 0))").first()[0]
