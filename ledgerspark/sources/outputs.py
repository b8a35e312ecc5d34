"""Named job outputs for downstream consumers: CSV with a header, JSON Lines and Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledgerspark.schemas import column_names
from ledgerspark.sources.filesystem import FileSystem

# Standard CSV that round-trips strings: quotes are escaped by doubling, and whitespace and newlines are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Multiline CSV is not splittable, so each file is read by a single task.
    "maxRecordsPerFile": "1000000",
}
# JSON is mostly repeated field names and compresses well. Gzip is not splittable, so cap the records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "250000",
}


@dataclass(frozen=True)
class Outputs:
    """A folder of named datasets. A write affects only its own dataset and creates the folder if needed."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the dataset has any files, ignoring hidden ones such as those left by an incomplete write."""
        entries = FileSystem(self.spark, self.folder).names(self.path(name))
        return any(not entry.startswith(("_", ".")) for entry in entries)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite a dataset as CSV with a header."""
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(self.path(name))

    def append_csv(self, name: str, df: DataFrame, schema: str) -> None:
        """Append to a CSV dataset, creating it if needed. Columns are matched by name; existing files are untouched."""
        df.select(column_names(schema)).write.mode("append").options(
            **_CSV_OPTIONS
        ).csv(self.path(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV dataset, failing if the header or a value does not match the schema."""
        return (
            self.spark.read.schema(schema).options(**_CSV_OPTIONS).csv(self.path(name))
        )

    def write_json(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gzip: bool = False,
    ) -> None:
        """Overwrite a dataset as JSON Lines, including null fields."""
        _overwrite_writer(df, partition_by).options(
            **(GZIP_OPTIONS if gzip else {})
        ).json(self.path(name), ignoreNullFields=False)

    def read_json(self, name: str, schema: str) -> DataFrame:
        """Read a JSON Lines dataset, failing if a record does not match the schema."""
        return self.spark.read.schema(schema).json(self.path(name), mode="FAILFAST")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a dataset as Parquet and return a DataFrame backed by the written files."""
        _overwrite_writer(df, partition_by).parquet(self.path(name))
        return self.read_table(name, df.schema)

    def write_text(
        self, name: str, lines: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite a dataset as text. There is no shuffle, so line order is preserved within each task."""
        writer = lines.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).text(self.path(name))

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet dataset."""
        return self.spark.read.schema(schema).parquet(self.path(name))


def _overwrite_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return an overwrite writer, rebalancing partitioned output to avoid small files and split skewed partitions."""
    if not partition_by:
        return df.write.mode("overwrite")
    rebalanced = df.hint("rebalance", *partition_by)
    return (
        rebalanced.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
