"""Classify pages by URL using explicit rules, falling back to logistic regression on character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import sanitize_utf8
from ledgerspark.llm.network import sigmoid
from ledgerspark.llm.words import chain, hash_ngrams

N_FEATURES = 2**18
NGRAM_LENGTHS = (3, 4, 5)
MAX_EXAMPLES = 50_000
_TRAIN_STEPS = 400
_WEIGHT_DECAY = 2e-5


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule matching a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram feature (2 MiB in total)."""

    weights: np.ndarray
    bias: float

    def block_score(self, url: Column) -> Column:
        """Return the probability that a URL should be blocked."""

        @F.arrow_udf("double")
        def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            rows, features, values = _hash_ngram_features(
                hosts.to_pylist(), paths.to_pylist()
            )
            return pa.array(
                sigmoid(
                    np.bincount(rows, self.weights[features] * values, len(hosts))
                    + self.bias
                )
            )

        return score(url_host(url), url_path(url))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, else empty."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``, else empty."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> UrlModel:
    """Train on ``url`` and boolean ``blocked`` columns, using a hash-based sample of at most ``max_examples`` URLs.

    Rows with a null in either column are ignored, and labels are averaged per host and path. With no training
    examples, every URL scores 0.5.
    """
    url = F.col("url")
    grouped = labelled_df.dropna(subset=["url", "blocked"]).groupBy(
        url_host(url).alias("host"), url_path(url).alias("path")
    )
    examples_df = grouped.agg(F.avg(F.col("blocked").cast("int")).alias("label"))
    table = (
        examples_df.orderBy(F.xxhash64("host", "path")).limit(max_examples).toArrow()
    )
    rows, features, values = _hash_ngram_features(
        table["host"].to_pylist(), table["path"].to_pylist()
    )
    active_features, columns = np.unique(features, return_inverse=True)
    coefficients = _fit_logistic(
        rows, columns, values, table["label"].to_numpy(), len(active_features)
    )
    weights = np.zeros(N_FEATURES)
    weights[active_features] = coefficients[:-1]
    return UrlModel(weights, float(coefficients[-1]))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    max_score: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` for each ``url``, without a shuffle.

    The longest matching rule applies, with ties broken by the longer host and then by list order. ``rule`` holds its
    host and path, or null. If no rule matches, a URL is blocked when it scores above ``max_score``. The rules compile
    to a single expression, so they should be a short list of exceptions.

    A null URL, or one without ``://``, is classified with an empty host and path. All rows, including duplicates, and
    other columns are preserved; existing columns with the output names are overwritten. Long URLs are scored without
    truncation, and empty input produces empty output.
    """
    url = F.col("url")
    scored_df = pages_df.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "block_score": model.block_score(url),
        }
    )
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    rule_conditions = [
        (dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path), rule)
        for rule in sorted_rules
    ]
    model_verdict = F.when(F.col("block_score") > max_score, "block").otherwise("allow")
    rule_name = F.coalesce(
        *(
            F.when(condition, rule.host + rule.path)
            for condition, rule in rule_conditions
        ),
        F.lit(None).cast("string"),
    )
    verdict = F.coalesce(
        *(F.when(condition, rule.verdict) for condition, rule in rule_conditions),
        model_verdict,
    )
    return scored_df.withColumns({"rule": rule_name, "verdict": verdict})


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(sanitize_utf8(url), "://([^/?#]*)([^?#]*)", group), F.lit("")
    )


def _hash_ngram_features(
    hosts: list[str], paths: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features as a sparse COO matrix: (rows, features, values).

    Host and path n-grams are hashed separately, and each field is scaled to approximately unit norm.
    """
    rows, features, values = [], [], []
    for field_idx, texts in enumerate((hosts, paths)):
        lengths = np.array([len(text) + 2 for text in texts], np.int64)
        delimited_text = "".join(f"^{text}$" for text in texts)
        code_points = np.frombuffer(
            delimited_text.encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        row_indices = np.repeat(np.arange(len(texts)), lengths)
        for ngram_length in NGRAM_LENGTHS:
            ngram_hashes = chain(hash_ngrams(code_points, ngram_length), field_idx)
            valid_starts = np.flatnonzero(
                row_indices[: len(ngram_hashes)] == row_indices[ngram_length - 1 :]
            )
            rows.append(row_indices[valid_starts])
            features.append(
                (ngram_hashes[valid_starts] % np.uint64(N_FEATURES)).astype(np.intp)
            )
            values.append((len(NGRAM_LENGTHS) * lengths[rows[-1]]) ** -0.5)
    return np.concatenate(rows), np.concatenate(features), np.concatenate(values)


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Minimize L2-regularized log loss with Nesterov's accelerated gradient. Return the weights, with the bias last."""
    weights = lookahead = np.zeros(n_features + 1)
    for step in range(_TRAIN_STEPS if len(labels) else 0):
        logits = (
            np.bincount(rows, lookahead[columns] * values, len(labels)) + lookahead[-1]
        )
        errors = (sigmoid(logits) - labels) / len(labels)
        gradient = (
            np.bincount(columns, errors[rows] * values, n_features)
            + _WEIGHT_DECAY * lookahead[:-1]
        )
        weights, prev_weights = lookahead - np.append(gradient, errors.sum()), weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
