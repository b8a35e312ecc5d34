"""Pipeline from raw documents to token ids: quality filtering, near-deduplication, decontamination and tokenization.

Each stage takes a session, the output of the previous stage, and the corpus directory, which also contains ``labels``
and ``benchmark``. Every stage processes texts of any length without truncation and returns empty output for empty
input. The filter stages preserve all input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import null_to_empty
from ledgerspark.llm.corpus import Corpus
from ledgerspark.llm.decontamination import drop_contaminated
from ledgerspark.llm.jaccard_join import JaccardJoin
from ledgerspark.llm.piece_codec import encode_pieces
from ledgerspark.llm.quality import is_held_out, train_quality_model
from ledgerspark.llm.queries import PIECE_TOKENIZER
from ledgerspark.llm.tokenizer import tokenizer_path
from ledgerspark.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on these documents' labels and drop the documents it rejects.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return train_quality_model(
        docs, Corpus(spark, sf_dir).labels().filter(~is_held_out())
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts with no words never count as duplicates."""
    return JaccardJoin().drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Texts with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and ``is_lossless`` (whether decoding restores the text).

    Existing columns with those three names are overwritten. Other columns and duplicates are kept; null encodes as "".
    """
    packed_df = docs.select(F.struct("*").alias("document"), "text")
    other_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", "ids", "n_tokens", "is_lossless")
    ]
    return encode_pieces(
        packed_df, tokenizer_path(PIECE_TOKENIZER), decode=True
    ).select(
        *(F.col("document")[name].alias(name) for name in other_cols),
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == null_to_empty(F.col("text"))).alias("is_lossless"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
