"""Test the URL rules against SQL and the model against a Python reference, and cross-validate on the starter labels."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import queries, queries_sql, url_filter
from ledgerspark.llm.corpus import PAGES, URL_LABELS
from ledgerspark.llm.starter_urls import load_starter_labels
from ledgerspark.llm.url_filter import classify_urls, train_url_model
from ledgerspark.llm.words import chain
from tests.support import make_arrow_table, assert_matches_sql, make_df, values


def extract_features(host: str, path: str) -> Counter:
    features = Counter()
    for field_index, text in enumerate((f"^{host}$", f"^{path}$")):
        for ngram in (
            text[i : i + length]
            for length in (3, 4, 5)
            for i in range(len(text) - length + 1)
        ):
            ngram_hash = reduce(
                chain,
                (
                    np.array([code], np.uint64)
                    for code in (*map(ord, ngram), field_index)
                ),
            )
            features[int(ngram_hash[0]) % url_filter.N_FEATURES] += (
                3 * len(text)
            ) ** -0.5
    return features


def test_scores_match_reference_and_training_converges(spark):
    labels = load_starter_labels(spark).drop("topic")
    model = train_url_model(labels)
    # Synthetic, unlabeled edge-case URLs.
    unlabeled_df = make_df(
        spark,
        URL_LABELS,
        [
            (url, None)
            for url in (None, "x://", "HTTP://É.🧿/ü?q", "a://b/" + "cd" * 400)
        ],
    )
    gradient = url_filter._WEIGHT_DECAY * model.weights
    bias_gradient = 0
    for row in (rows := classify_urls(labels.union(unlabeled_df), model).collect()):
        features = extract_features(row.host, row.path)
        logit = model.bias + sum(
            model.weights[feature] * value for feature, value in features.items()
        )
        assert row.block_score == pytest.approx(1 / (1 + math.exp(-logit)))
        error = (
            0
            if row.blocked is None
            else (row.block_score - row.blocked) / (len(rows) - 4)
        )
        bias_gradient += error
        for feature, value in features.items():
            gradient[feature] += error * value
    assert np.abs(gradient).max() < 1e-4 and abs(bias_gradient) < 1e-4


def test_starter_model_generalizes_to_unseen_hosts_with_few_false_positives(spark):
    labels = load_starter_labels(spark)
    fold = F.crc32(url_filter.url_host(F.col("url"))) % 4
    scores = {True: [], False: []}
    for k in range(4):
        for row in classify_urls(
            labels.filter(fold == k), train_url_model(labels.filter(fold != k))
        ).collect():
            scores[row.blocked].append(row.block_score)
    assert np.greater.outer(scores[True], scores[False]).mean() > 0.7
    true_positives, false_positives = (
        np.greater(scores[blocked], 0.5).sum() for blocked in (True, False)
    )
    assert (
        (len(scores[True]), len(scores[False])) == (72, 150)
        and true_positives >= 21
        and false_positives <= 3
    )


def test_rule_verdicts_match_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule is null, null, verdict) as verdict"
    )
    assert (
        assert_matches_sql(rule_verdicts_df, queries_sql.URL_RULE_VERDICTS, sample_dir)
        > 0
    )
    assert set(values(verdicts_df.filter("rule is null"), "verdict")) == {
        "allow",
        "block",
    }


def test_corpus_labels_override_starter_labels(spark, tmp_path):
    # Synthetic labels that contradict the starter labels.
    labels = [
        (f"http://{name}{i}.org/", name == "library")
        for name in ("library", "casino")
        for i in range(9)
    ]
    pages = [
        (1, "http://mylibrary.org/", ""),
        (2, "http://casino.org/", ""),
        (3, "http://library.com/", ""),
    ]
    pq.write_table(make_arrow_table(PAGES, pages), tmp_path / "pages.parquet")
    assert values(
        queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'"),
        "page_id",
    ) == [2]
    pq.write_table(
        make_arrow_table(URL_LABELS, labels), tmp_path / "url_labels.parquet"
    )
    assert values(
        queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'"),
        "page_id",
    ) == [1]
