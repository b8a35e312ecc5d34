"""Readers and column helpers for the tables in a corpus directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.starter_urls import load_starter_labels
from ledgerspark.sources.filesystem import FileSystem
from ledgerspark.sources.tables import read_parquet_rebalanced

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK = "item_id bigint, text string"
LABELS = "doc_id bigint, quality int, toxic int"
PAGES = "page_id bigint, url string, html string"
URL_LABELS = "url string, blocked boolean"


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory that stores each table as ``<name>.parquet``, either a file or a directory of files."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the training documents."""
        return read_parquet_rebalanced(
            self.spark, f"{self.folder}/documents.parquet", DOCUMENTS
        )

    def embeddings(self) -> DataFrame:
        """Read the embeddings produced by an external encoder: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def pages(self) -> DataFrame:
        """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training data."""
        return self._read("benchmark")

    def labels(self) -> DataFrame:
        """Read the human-annotated labels, which cover a subset of the documents."""
        return self._read("labels")

    def url_labels(self) -> DataFrame:
        """Read URLs with their ``blocked`` label, falling back to the starter labels if the table does not exist."""
        path = f"{self.folder}/url_labels.parquet"
        if FileSystem(self.spark, path).exists(path):
            return self.spark.read.schema(URL_LABELS).parquet(path)
        return load_starter_labels(self.spark)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text`` for use as a join key. Null is hashed as an empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD. Spark allows them in strings, but Python cannot decode them."""
    return F.make_valid_utf8(text)
