"""Small synthetic corpora and shared helpers for the LLM tests."""

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

TEXT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "  two  spaces \n\n and\ttabs \r\n end  ",
    " " * 47 + "x" + " " * 16 + "y" + " " * 15,
    "it's we'll THEY'RE 12 345.6 --- (x) , ,",
    "no\u00a0 break \u00a0space \u2003 em \u3000 wide\u0085 next \u2028 line \u001c \u001f x",
    "café Ünï İstanbul \u212a ß 漢字かな 🧿🧿 e\u0301 \x00 \ufffd",
    "\u2581marked \u2581 \u2581\u2581 text\u2581 x",
    "<s> x</s> <unk> <|endoftext|> a<|endoftext|>b <0x41>",
    "a" * 3000,
]


def require_tokenizers() -> None:
    """Skip the calling module with an explicit reason if TOKENIZER_DIR (the vocabulary directory) is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate reproducible synthetic words from random syllables."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "en",
        "tion",
        "ble",
        "é",
        "ü",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_edge_case_documents(long_text_words: int = 20_000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, null IDs, a duplicate ID and a duplicate row."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(0, long_text_words))])
    )
    return [
        *rows,
        (None, "no id at all"),
        (None, None),
        (3, "same id other text"),
        (90, "twice"),
        (90, "twice"),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a multi-partition documents DataFrame, with optional extra columns to test name collisions."""
    return (
        make_df(spark, TEXT_SCHEMA, rows)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in extra_columns})
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by repr, so that nulls and mixed types order deterministically."""
    return sorted(map(tuple, rows), key=repr)


def smallest_reachable(n_nodes: int, edges) -> list[int]:
    """Return the minimum node index in each node's connected component."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return list(map(min, components))


def smallest_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each row's connected component, or None if there is none."""
    roots = smallest_reachable(len(ids), edges)
    return [
        min(
            (
                key
                for key, row_root in zip(ids, roots)
                if row_root == root and key is not None
            ),
            default=None,
        )
        for root in roots
    ]


def make_labeled_documents(n_docs: int) -> tuple[list[tuple], list[tuple]]:
    """Return documents and their quality labels, with every fourth document corrupted in one of four ways."""
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(word + "#$%&"[len(word) % 4] * 3 for word in words),
        lambda words: " ".join(
            word for word in words[:6] for _ in range(len(words) // 6)
        ),
    ]
    rows = []
    for doc_id in range(n_docs):
        words = random_words(1000 + doc_id, 40 + doc_id % 170)
        rows.append(
            (
                doc_id,
                " ".join(words) if doc_id % 4 else corruptions[doc_id // 4 % 4](words),
            )
        )
    return rows, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(n_docs)]
