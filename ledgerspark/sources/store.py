"""State persisted between job runs: the alert master, the ledger, the published months and job progress.

A job cannot overwrite a folder it is reading, and an interrupted write must not corrupt the previous state.
Every write therefore goes to a new folder, and a small commit file then records the current folders of all
tables along with the job's progress. Nothing is deleted; ``Store.superseded`` lists what a retention policy
may remove. A store supports a single writer at a time.
"""

import json
from collections.abc import Container
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.sources.filesystem import FileSystem
from ledgerspark.sources.outputs import GZIP_OPTIONS

# Increment on any layout change that would cause older state to be misread.
_LAYOUT_VERSION = 3
# When present, this column overrides the table's partitioning expression.
PARTITION_COLUMN = "_partition"
# State is rewritten range by range and never deleted, so use stronger compression than Spark's default.
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}}


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``label=value`` partitioning on a low-cardinality SQL expression.

    Rows are shuffled by partition value before writing to avoid small files. If ``order`` lists SQL sort
    expressions, each partition's rows are sorted across its files when these are read in filename order.
    """

    label: str
    expression: str
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """The name, declared schema and layout of a stored table."""

    name: str
    schema: str
    partitioning: Partitioning | None = None
    format: str = "parquet"
    is_gathered: bool = False
    is_gzipped: bool = False

    def gzipped(self, is_gzipped: bool) -> "Table":
        """Return a copy of this text table with gzip writes on or off. Reads accept both plain and gzipped files."""
        return replace(self, is_gzipped=is_gzipped)

    def gathered(self, is_clustered: bool) -> "Table":
        """Return a copy that skips the write shuffle if the input is already clustered by partition value.

        If the table has a sort order, the input must already be range-partitioned in that order.
        """
        return replace(self, is_gathered=is_clustered)


def partition_by_quarter(date_column: str) -> Partitioning:
    """Return a partitioning by the calendar quarter of a date column."""
    return Partitioning("quarter", f"trunc({date_column}, 'quarter')")


def get_partition_values(df: DataFrame, expression: str) -> list[str]:
    """Collect the distinct values of a partitioning expression, such as the months present in ``df``."""
    return [
        row[0] for row in df.selectExpr(f"string({expression})").distinct().collect()
    ]


class Store:
    """A snapshot of the tables under one folder at the latest commit, plus the writes made through this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.qualified(folder)
        commits = [
            name
            for name in self._files.names(f"{self.folder}/_commits")
            if name.endswith(".json")
        ]
        state = {"version": 0, "tables": {}, "notes": {}, "progress": {}}
        if commits:
            state = json.loads(
                self._files.read_text(f"{self.folder}/_commits/{commits[-1]}")
            )
            if state.get("layout") != _LAYOUT_VERSION:
                raise RuntimeError(
                    f"{self.folder} was written by another version of this library"
                )
        self.version: int = state["version"]
        self.progress: dict = state["progress"]
        self._notes: dict[str, dict] = state["notes"]
        # Only external (adopted) paths are full URIs. The rest are relative, so a store can be copied or restored elsewhere.
        self._tables = {
            name: [path if ":" in path else f"{self.folder}/{path}" for path in paths]
            for name, paths in state["tables"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table has been written or registered with ``adopt``."""
        return table.name in self._tables

    def folders(
        self, table: Table, partitions: Container[str] | None = None
    ) -> list[str]:
        """Return the table's folders, optionally pruned to the given partitions.

        A folder written with a different partitioning may contain any row, so it is never pruned.
        """
        folders = self._tables.get(table.name, [])
        if partitions is None:
            return list(folders)
        parsed = (
            (folder, *folder.rpartition("/")[2].partition("=")) for folder in folders
        )
        return [
            folder
            for folder, label, _, value in parsed
            if label != table.partitioning.label or value in partitions
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted partition values of a partitioned table."""
        names = (
            folder.rpartition("/")[2].partition("=") for folder in self.folders(table)
        )
        return sorted(
            {value for label, _, value in names if label == table.partitioning.label}
        )

    def notes(self, table: Table) -> dict:
        """Return metadata used to avoid scans. It is committed with the table and reset by a full overwrite or clear."""
        return self._notes.setdefault(table.name, {})

    def read(self, table: Table, partitions: Container[str] | None = None) -> DataFrame:
        """Read all rows in ``folders(table, partitions)``. A missing table reads as empty."""
        return self._load(table, self.folders(table, partitions))

    def adopt(self, table: Table, path: str) -> None:
        """Register existing files as the table's initial data. They are never copied or modified."""
        self._tables[table.name] = [FileSystem(self.spark, path).qualified(path)]

    def replace(
        self, table: Table, df: DataFrame, partitions: Container[str] | None = None
    ) -> DataFrame:
        """Replace the rows of ``read(table, partitions)`` with ``df`` and return the written rows."""
        replaced = set(self.folders(table, partitions))
        written = self.append(table, df)
        if partitions is None:
            self.notes(table).clear()
        self._tables[table.name] = [
            folder for folder in self.folders(table) if folder not in replaced
        ]
        return written

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        new_folders = self._write(table, df)
        self._tables[table.name] = self.folders(table) + new_folders
        return self._load(table, new_folders)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._tables[table.name] = []
        self.notes(table).clear()

    def commit(self, **progress) -> None:
        """Atomically commit all pending writes along with the given progress markers."""
        self.version += 1
        self.progress.update(progress)
        prefix = f"{self.folder}/"
        tables = {
            name: [folder.removeprefix(prefix) for folder in folders]
            for name, folders in self._tables.items()
        }
        state = dict(
            layout=_LAYOUT_VERSION,
            version=self.version,
            tables=tables,
            notes=self._notes,
            progress=self.progress,
        )
        self._files.create_text(
            f"{self.folder}/_commits/{self.version:012d}.json",
            json.dumps(state, indent=1),
        )

    def superseded(self, table: Table) -> list[str]:
        """Return the folders of earlier or aborted writes that hold no data the table still references."""
        current = self.folders(table)
        in_use = {*current, *(folder.rpartition("/")[0] for folder in current)}
        root = f"{self.folder}/{table.name}"
        return [
            f"{root}/{name}"
            for name in self._files.names(root)
            if f"{root}/{name}" not in in_use
        ]

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).format(table.format).load(folders)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = (
            f"{self.folder}/{table.name}/v{self.version + 1:06d}-{uuid4().hex[:12]}"
        )
        schema = StructType.fromDDL(table.schema)
        partitioning = table.partitioning
        options = (
            GZIP_OPTIONS if table.is_gzipped else _FORMAT_OPTIONS.get(table.format, {})
        )
        if partitioning is None:
            df.to(schema).write.format(table.format).options(**options).save(folder)
            return [folder]
        value = F.expr(
            PARTITION_COLUMN
            if PARTITION_COLUMN in df.columns
            else partitioning.expression
        ).cast("string")
        df = df.withColumn(partitioning.label, value).to(
            schema.add(partitioning.label, "string")
        )
        if partitioning.order:
            # Precompute the sort keys; otherwise the sort re-evaluates the expressions for every comparison.
            sort_keys = {
                f"_order{index}": F.expr(key)
                for index, key in enumerate(partitioning.order)
            }
            df = df.withColumns(sort_keys)
            df = (
                df
                if table.is_gathered
                else df.repartitionByRange(partitioning.label, *sort_keys)
            )
            df = df.sortWithinPartitions(partitioning.label, *sort_keys).drop(
                *sort_keys
            )
        elif not table.is_gathered:
            df = df.hint("rebalance", partitioning.label)
        df.write.format(table.format).options(**options).partitionBy(
            partitioning.label
        ).save(folder)
        return [
            f"{folder}/{name}"
            for name in self._files.names(folder)
            if name.startswith(f"{partitioning.label}=")
        ]
