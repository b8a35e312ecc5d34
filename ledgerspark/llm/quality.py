"""Document quality classifier: a small MLP over pooled word vectors, trained only on the corpus and its labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import iter_byte_batches, lists_from_offsets
from ledgerspark.llm.network import MlpClassifier, fit_network
from ledgerspark.llm.random_indexing import (
    POOLED_DIM,
    learn_context_vectors,
    pool_features,
)

# Keep the threshold low so that a document is only rejected when the model is confident.
MIN_SCORE = 0.3
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and an MLP classifier, about 4 MiB in total regardless of corpus size."""

    context_vectors: np.ndarray
    network: MlpClassifier

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null, empty and blank texts score the same."""

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in iter_byte_batches(batch):
                    # Round off floating-point noise that depends on how rows are batched.
                    yield pa.array(
                        self.network.probabilities(
                            pool_features(texts, self.context_vectors)
                        ).round(9)
                    )

        return quality(text)

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, keeping duplicates and all columns. Input may be empty."""
        return docs.filter(self.score() >= min_score)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from every ``text``, and train the MLP on documents whose ``doc_id`` is labelled 0 or 1.

    The MLP is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their ids. Only their pooled
    vectors are collected to the driver. The model does not depend on row order or partitioning.

    Labels with a null id or a value other than 0 or 1 are ignored, and multiple labels for one id are averaged. With no
    training examples (e.g. an empty table), every text scores 0.5. Long texts are pooled into a fixed-size vector
    without truncation. Other columns of both tables are ignored.
    """
    context_vectors = learn_context_vectors(docs)

    @F.arrow_udf("array<float>")
    def pool_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_byte_batches(batch):
                vectors = pool_features(texts, context_vectors).astype(np.float32)
                yield lists_from_offsets(
                    vectors.ravel(), np.arange(len(texts) + 1) * POOLED_DIM
                )

    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.withColumns(
        {"draw": sample_key, "tie": F.xxhash64("text"), "inputs": pool_udf("text")}
    )
    # Deduplicate by id to stay within max_examples even if many documents share an id.
    examples = examples.groupBy("draw").agg(
        F.min("label").alias("label"), F.min_by("inputs", "tie").alias("inputs")
    )
    table = examples.toArrow().sort_by("draw")
    inputs = (
        pc.list_flatten(table["inputs"])
        .to_numpy()
        .reshape(-1, POOLED_DIM)
        .astype(np.float64)
    )
    return QualityModel(
        context_vectors, fit_network(inputs, table["label"].to_numpy(), seed)
    )


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` falls in the fold held out for evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(False),
    )
