"""Main text extraction from web pages, using a wrapper (template) inferred for each host from all of its pages.

Each task reduces its pages to shapes with statistics per text slot and pre-aggregates them by shape, so only shapes
are shuffled. A host's shapes are hash-bucketed and aligned into partial wrappers, which are merged in a tree
aggregation so that no task processes all of a large host. The alignment order depends only on the shapes, which makes
the wrapper independent of the partitioning.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import null_to_empty
from ledgerspark.llm.article_slots import BODY, RECORD, SiteTemplate
from ledgerspark.llm.corpus import sanitize_utf8
from ledgerspark.llm.html_tokens import tokenize
from ledgerspark.llm.url_filter import url_host
from ledgerspark.llm.wrappers import (
    TEXT,
    Term,
    add_alike,
    generalise,
    match,
    serialize_wrapper,
    parse_page,
    prune_wrapper,
    deserialize_wrapper,
)
from ledgerspark.operators.skew import lookup_join
from ledgerspark.sources.workspace import materialize

MAX_TERMS = 2000

_PARTIAL_WRAPPER_SCHEMA = "host string, number bigint, wrapper binary"
# Maximum number of partial wrappers per host after each merge level.
_MERGE_BUCKET_COUNTS = (4096, 64, 1)
_MAX_BUFFERED_SHAPE_CHARS = 1_000_000
_SITE_CACHE_SIZE = 32
_SHAPE_CACHE_SIZE = 256
_ROWS_PER_BATCH = 512


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Infer a serialized ``wrapper`` for each ``host`` in the pages (``url``, ``html``). Save the result to reuse it.

    Each wrapper keeps its ``max_terms`` most frequent terms. Pages without a host are skipped.
    """
    pages_with_host = pages.select(
        _host_or_null().alias("host"), _sanitize_html().alias("html")
    ).filter("host is not null")
    partials = pages_with_host.mapInArrow(
        lambda batches: _to_record_batches(_aggregate_page_shapes(batches, max_terms)),
        _PARTIAL_WRAPPER_SCHEMA,
    )
    for n_buckets in _MERGE_BUCKET_COUNTS:
        bucketed = partials.withColumn(
            "bucket", F.col("number") % n_buckets
        ).repartition("host", "bucket")
        ordered = bucketed.sortWithinPartitions("host", "bucket", "number")
        partials = ordered.mapInArrow(
            lambda batches: _to_record_batches(_merged(batches, max_terms)),
            _PARTIAL_WRAPPER_SCHEMA,
        )
    return partials.drop("number")


def refine_wrappers(
    wrappers: DataFrame, pages: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Incrementally update stored ``wrappers`` from a new crawl, reading only the new pages.

    A wrapper is inferred from each host's new pages and aligned with the stored one, and their statistics are summed.
    Previously constant text therefore becomes a slot once it changes, and even a single page from a known site benefits
    from all earlier pages. New hosts are added, and hosts without new pages keep their wrapper. Pages are not
    deduplicated, so a recrawled page is counted again.
    """
    sources = (wrappers, infer_wrappers(pages, max_terms))
    combined = DataFrame.union(
        *(
            df.selectExpr("host", f"{i}L as number", "wrapper")
            for i, df in enumerate(sources)
        )
    )
    ordered = (
        combined.withColumn("bucket", F.lit(0))
        .repartition("host")
        .sortWithinPartitions("host", "number")
    )
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(_merged(batches, max_terms)),
        _PARTIAL_WRAPPER_SCHEMA,
    ).drop("number")


def describe_wrappers(wrappers: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``n_pages`` and its wrapper as a human-readable ``pattern``."""

    @F.arrow_udf("n_pages bigint, pattern string")
    def describe(serialized: pa.Array) -> pa.Array:
        deserialized = (deserialize_wrapper(value.as_py()) for value in serialized)
        return pa.array(
            [
                {"n_pages": wrapper.pages, "pattern": wrapper.pattern()}
                for wrapper in deserialized
            ]
        )

    return wrappers.select("host", describe("wrapper").alias("site")).select(
        "host", "site.*"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article ``text``, using the given ``wrappers`` or inferring them from ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed; the
    headline is kept. HTML entities are decoded, consecutive Unicode whitespace or ``<br>`` tags in a block collapse to
    one space, and the trimmed blocks are joined with a blank line. Wrappers are broadcast if their measured size is
    small enough; otherwise the pages are shuffled once, with large hosts salted.

    Pages are parsed in full regardless of length or depth. A page with parts missing from its host's wrapper extends a
    copy of that wrapper, and a page without a host or wrapper serves as its own wrapper. A null or empty page, or one
    without an article, yields an empty string. All rows, including duplicates, and all other columns are preserved; an
    existing ``text`` column is replaced. Empty input yields empty output.
    """

    @F.arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_extractor = lru_cache(_SITE_CACHE_SIZE)(_ArticleExtractor)
        for serialized, htmls in batches:
            yield pa.array(
                [
                    get_extractor(wrapper.as_py()).read(html.as_py())
                    for wrapper, html in zip(serialized, htmls)
                ],
                pa.string(),
            )

    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages), "wrappers")
    pages_with_host = pages.select(
        F.struct("*").alias("row"), _host_or_null().alias("host")
    )
    joined = lookup_join(
        pages_with_host, wrappers.select("host", "wrapper"), ["host"], "left"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() != "text"
    ]
    return joined.select(
        *passthrough_cols,
        extract_text("wrapper", _sanitize_html("row.html")).alias("text"),
    )


class _ArticleExtractor:
    """Extracts article text with one serialized wrapper, caching term roles by page shape."""

    def __init__(self, serialized: bytes | None):
        self._packed = serialized
        self._wrapper = serialized and deserialize_wrapper(serialized)
        self._site = serialized and SiteTemplate(self._wrapper)
        self._known_shapes: dict[int, list[str | None]] = {}

    def read(self, html: str) -> str:
        page, shape, texts = parse_page(tokenize(html))
        terms = page.walk()
        roles = dict(zip(terms, self._parts(terms, _number(shape))))
        blocks = [(roles[slot], text) for slot, text in texts if roles[slot]]
        last_body_idx = max(
            (i for i, (role, _) in enumerate(blocks) if role == BODY), default=-1
        )
        return "\n\n".join(
            text
            for i, (role, text) in enumerate(blocks)
            if role != RECORD or i < last_body_idx
        )

    def _parts(self, terms: list[Term], shape_hash: int) -> list[str | None]:
        """Return each page term's role in the article, or None if it is not part of the article."""
        if shape_hash in self._known_shapes:
            return self._known_shapes[shape_hash]
        if self._packed is None:
            return _map_terms_to_article(terms, {}, SiteTemplate(terms[0]))
        matches = dict(match(self._wrapper, terms[0]))
        if any(term.label == TEXT and term not in matches for term in terms):
            matches = {}
            extended = generalise(deserialize_wrapper(self._packed), terms[0], matches)
            return _map_terms_to_article(terms, matches, SiteTemplate(extended))
        roles = _map_terms_to_article(terms, matches, self._site)
        if len(self._known_shapes) < _SHAPE_CACHE_SIZE:
            self._known_shapes[shape_hash] = roles
        return roles


def _map_terms_to_article(
    terms: list[Term], matches: dict[Term, Term], template: SiteTemplate
) -> list[str | None]:
    wrapper_terms = [matches.get(term, term) for term in terms]
    return list(map(template.article(set(wrapper_terms)).get, wrapper_terms))


def _aggregate_page_shapes(
    batches: Iterator[pa.RecordBatch], max_terms: int
) -> Iterator[tuple[str, int, Term]]:
    """Pre-aggregate pages by host and shape, flushing the buffer whenever it exceeds its size limit."""
    buffer, buffered_chars = {}, 0
    for host, html in _rows(batches, "host", "html"):
        page, shape, _ = parse_page(tokenize(html))
        key = host, _number(shape)
        if key in buffer:
            add_alike(buffer[key], page)
        else:
            buffer[key], buffered_chars = page, buffered_chars + len(shape)
        if buffered_chars > _MAX_BUFFERED_SHAPE_CHARS:
            yield from (
                (*key, prune_wrapper(page, max_terms)) for key, page in buffer.items()
            )
            buffer, buffered_chars = {}, 0
    yield from ((*key, prune_wrapper(page, max_terms)) for key, page in buffer.items())


def _merged(
    batches: Iterator[pa.RecordBatch], max_terms: int
) -> Iterator[tuple[str, int, Term]]:
    """Merge sorted rows into one wrapper per host and bucket, holding only two wrappers in memory at a time."""
    for key, rows in groupby(
        _rows(batches, "host", "bucket", "number", "wrapper"), itemgetter(0, 1)
    ):
        partials = (
            reduce(add_alike, (deserialize_wrapper(row[3]) for row in group))
            for _, group in groupby(rows, itemgetter(2))
        )
        yield *key, reduce(
            lambda acc, wrapper: prune_wrapper(generalise(acc, wrapper), max_terms),
            partials,
        )


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.select(columns).columns)
    )


def _to_record_batches(
    wrappers: Iterator[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    serialized = (
        (host, merge_key, serialize_wrapper(wrapper))
        for host, merge_key, wrapper in wrappers
    )
    while rows := list(islice(serialized, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["host", "number", "wrapper"]
        )


def _number(shape: str) -> int:
    return xxhash.xxh3_64_intdigest(shape.encode()) >> 1


def _host_or_null() -> Column:
    return F.nullif(url_host(F.col("url")), F.lit(""))


def _sanitize_html(column: str = "html") -> Column:
    return null_to_empty(sanitize_utf8(column))
