"""Helpers for building small test tables and comparing results."""

import math
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark import schemas, session
from ledgerspark.defaults import BANK_SENDER
from ledgerspark.sources.tables import Tables

# Thresholds low enough that a few hundred rows trigger the code paths for hot keys and tables too large to broadcast.
LARGE_DATA_SETTINGS = {
    session.MIN_TASK_ROWS: 8,
    session.MAX_BROADCAST_BYTES: 0,
    session.SEARCH_TILE_ROWS: 9,
    session.RANGE_ROWS: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

RULES = [
    (1, "CORNER MARKET", "Grocery"),
    (2, "PIZZA", "Food"),
    (3, "MARKET", "Food"),
    (4, "PAYMENT", "Bills"),
]
BUDGETS = [
    ("Food", Decimal(120)),
    ("Grocery", Decimal(110)),
    ("Shopping", Decimal(0)),
    ("Bills", Decimal(300)),
    ("Other", Decimal(100)),
]


def require_sample_folder(scale: str) -> str:
    """Return the sample data directory for the given scale, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(spark: SparkSession, base_dir: Path, **tables: list[tuple]) -> Tables:
    """Write the named input tables to Parquet. The first write adds default rules and budgets unless provided."""
    data_dir = base_dir / "tables"
    data_dir.mkdir(exist_ok=True)
    default_tables = (
        {"category_rules": RULES, "budgets": BUDGETS}
        if not any(data_dir.iterdir())
        else {}
    )
    for name, rows in (default_tables | tables).items():
        pq.write_table(
            make_arrow_table(getattr(schemas, name.upper()), rows),
            data_dir / f"{name}.parquet",
        )
    return Tables(spark, str(data_dir))


def entry(
    seq, day, amount, category="Food", merchant="CAFE", tag="historical", account=1
) -> tuple:
    """Build a row for the ledger or alert master table."""
    return (
        seq,
        account,
        day and date.fromisoformat(day),
        merchant,
        Decimal(str(amount)),
        category,
        tag,
    )


def alert(
    message_id, day, amount, merchant="Pizza Place", landed=None, account=1
) -> tuple:
    """Build a synthetic purchase alert row."""
    date_header = date.fromisoformat(day).strftime("%a, %d %b %Y 23:30:00 -0400")
    body = f"Your card was used for ${amount:.2f} at {merchant}."
    return (
        message_id,
        account,
        str(message_id),
        BANK_SENDER,
        date_header,
        body,
        None,
        datetime.fromisoformat(landed or day),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list: scalars for one column, tuples for several."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_file_contents(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(directory.removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB result (floats within 1e-6) and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-6)
    return found == wanted
