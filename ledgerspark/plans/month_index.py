"""A persistent search index over the published months, with each search scoped to the requesting account.

Every transaction and every whole month is a document. ``index_vectors`` stores one vector per distinct search text,
account and month, and ``index_postings`` maps vectors to their documents. Both are partitioned by month and account
range, so a search reads only the requesting accounts' partitions, and an update rewrites only those of changed months.
``index_files`` stores a digest of each input file to detect external changes. Every write ends with a single commit;
until then, searches use the previous index.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.defaults import RETRIEVAL_TOP_K
from ledgerspark.operators import month_files, month_lines
from ledgerspark.operators.bounded_search import knn_search_with_pruning
from ledgerspark.operators.embedding import (
    Encoder,
    embed_pieces_sparsely,
    embed_sparse,
    record_search_text,
)
from ledgerspark.operators.month_files import FILE_KEY
from ledgerspark.operators.postings import expand_hits
from ledgerspark.operators.retrieval import of_kind
from ledgerspark.operators.skew import LookupTable, lookup_join
from ledgerspark.operators.vectors import SPARSE_COLUMNS, sparse_embedding
from ledgerspark.plans.state import (
    ALL_UNINDEXED,
    UNINDEXED_MONTHS,
    read_current_months,
    read_input_files,
)
from ledgerspark.session import run_concurrently
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.ranges import MONTH_RANGES, AccountRanges, period_of
from ledgerspark.sources.store import Store, Table
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_VECTOR_KEY = "account_id bigint, month_key string, vector_id bigint"
VECTORS = Table(
    "index_vectors",
    f"{_VECTOR_KEY}, doc_kind string, first_no int, token_count int, {SPARSE_COLUMNS}",
    MONTH_RANGES,
)
POSTINGS = Table("index_postings", f"{_VECTOR_KEY}, record_no int", MONTH_RANGES)
FILES = Table(
    "index_files",
    "account_id bigint, month_key string, file_id bigint, file_name string, problem string, digest bigint",
    MONTH_RANGES,
)

# Vectors are single precision, so distances equal to this many decimal places are treated as ties.
_DISTANCE_DECIMALS = 6


def build_month_index(
    tables: Tables, folder: str, encoder: Encoder | None = None
) -> None:
    """Index every transaction and month in the month files, and report invalid files in ``month_file_problems``.

    Files with the same account and name are deduplicated by highest ``file_id``, and a month published in the folder
    takes precedence over input files. A month with no tokens, such as an empty array, produces no document.
    """
    store = Store(tables.spark, folder)
    with scratch_scope(tables.spark):
        entries = _build_index_entries(*read_current_months(store, tables), encoder)
        writes = (
            partial(AccountRanges(store, table).replace, df)
            for table, df in entries.items()
        )
        vectors, *_ = run_concurrently(
            tables.spark,
            *writes,
            lambda: _write_file_problems(store, tables, entries[FILES]),
        )
    store.notes(VECTORS)["is_hashed"] = encoder is None
    _check_dimensions(store, vectors)
    store.clear(UNINDEXED_MONTHS)
    store.commit()
    log.info(
        "indexed %d documents under %d vectors",
        store.read(POSTINGS).count(),
        vectors.count(),
    )


def update_month_index(
    tables: Tables, folder: str, encoder: Encoder | None = None
) -> None:
    """Incrementally reindex the months published since the index was last written.

    Only those months are read, and transaction texts already embedded for a month are not sent to the encoder again.
    The result matches ``build_month_index``, which runs instead if there is no index yet or all months were
    republished. Nothing is written if the index is up to date.
    """
    store = Store(tables.spark, folder)
    if _needs_full_build(store):
        build_month_index(tables, folder, encoder)
    elif index_published_months(store, tables, encoder):
        store.commit()


def index_published_months(
    store: Store, tables: Tables, encoder: Encoder | None = None
) -> bool:
    """Index the months published since the last index write, without committing. Return whether there were any."""
    _check_encoder(store, encoder)
    if not store.folders(UNINDEXED_MONTHS):
        return False
    months = store.read(UNINDEXED_MONTHS).distinct()
    # These months were all published to this store, so no input files need to be read.
    published, files = read_current_months(store, tables, months)
    _reindex_months(store, months, published, files.limit(0), encoder)
    return True


def sync_month_index(
    tables: Tables, folder: str, encoder: Encoder | None = None
) -> None:
    """Update the index, also picking up input month files that were added, edited, superseded or removed.

    Every input file is read to compute its digest, but only changed files are parsed and embedded. A month's documents
    are deleted if its file is missing or no longer readable, and ``month_file_problems`` is rewritten.
    """
    store = Store(tables.spark, folder)
    if _needs_full_build(store):
        build_month_index(tables, folder, encoder)
        return
    _check_encoder(store, encoder)
    with scratch_scope(tables.spark):
        _, files = read_current_months(store, tables)
        digests = files.select(*FILE_KEY, _file_digest()).union(
            store.read(FILES).select(*FILE_KEY, "digest")
        )
        changed = (
            digests.groupBy(digests.columns)
            .count()
            .filter("count = 1")
            .select(FILE_KEY)
        )
        months = materialize(
            changed.union(store.read(UNINDEXED_MONTHS)).distinct(), "changed-months"
        )
        if not months.isEmpty():
            _reindex_months(
                store, months, *read_current_months(store, tables, months), encoder
            )
            store.commit()
    _write_file_problems(store, tables, store.read(FILES))


def embed_requests(
    store: Store, requests: DataFrame, encoder: Encoder | None = None
) -> DataFrame:
    """Add a query ``embedding`` to each request, dropping those with no tokens. The encoder must match the index."""
    if not store.has(VECTORS):
        raise FileNotFoundError(f"{store.folder} holds no index of the months")
    _check_encoder(store, encoder)
    embedded = embed_sparse(
        requests, ["request_id", *FILE_KEY], F.col("query_text"), encoder
    )
    embedded = materialize(embedded, "requests")
    _check_dimensions(store, embedded)
    return embedded.select("request_id", *FILE_KEY, sparse_embedding())


def filter_to_indexed_months(store: Store, requests: DataFrame) -> DataFrame:
    """Keep requests whose month is indexed for any account. This bounds month cardinality regardless of user input."""
    return requests.filter(
        F.col("month_key").isin(sorted({*map(period_of, store.partitions(VECTORS))}))
    )


class IndexSearch:
    """Exact nearest-neighbour search for the output of ``embed_requests``, with partition pruning on the index.

    Each request is scoped to its account's documents, and with ``within_month`` also to its ``month_key``. Hits carry
    the document's ``month_key`` and ``record_no``, which break ties in ``distance``.
    """

    def __init__(self, store: Store, queries: DataFrame, within_month: bool = False):
        self._scope = FILE_KEY if within_month else ["account_id"]
        queries = filter_to_indexed_months(store, queries) if within_month else queries
        self._asking = queries.select("request_id", *self._scope, "embedding")

        def read_pruned(table: Table) -> DataFrame:
            ranges = AccountRanges(store, table)
            return store.read(
                table,
                (
                    ranges.holding(queries)
                    if within_month
                    else ranges.of_accounts(queries)
                ),
            )

        self._vectors = lookup_join(
            read_pruned(VECTORS),
            queries.select(self._scope).distinct(),
            self._scope,
            "left_semi",
        )
        self._postings = read_pruned(POSTINGS)

    def records(self, count: int = RETRIEVAL_TOP_K) -> DataFrame:
        """Return the ``count`` nearest transactions for each request."""
        vector_hits = materialize(self._nearest("transaction", count), "vector-hits")
        return expand_hits(
            vector_hits,
            self._postings,
            [*FILE_KEY, "vector_id"],
            ["month_key", "record_no"],
            count,
        )

    def months(self) -> DataFrame:
        """Return the nearest month for each request, with ``record_no`` set to 0."""
        return (
            self._nearest("month", 1).drop("doc_id").withColumn("record_no", F.lit(0))
        )

    def _nearest(self, kind: str, count: int) -> DataFrame:
        first_doc_id = F.expr(
            "shiftleft(bigint(replace(month_key, '-')), 32) + first_no"
        ).alias("doc_id")
        candidates = of_kind(self._vectors, kind).select(
            *FILE_KEY, "vector_id", first_doc_id, sparse_embedding()
        )
        hits = knn_search_with_pruning(
            candidates, self._asking, self._scope, count, _DISTANCE_DECIMALS
        )
        return hits.withColumn("doc_kind", F.lit(kind))


def search_month_index(
    tables: Tables,
    folder: str,
    encoder: Encoder | None = None,
    count: int = RETRIEVAL_TOP_K,
) -> DataFrame:
    """Write each request's nearest transactions and nearest month within its account to ``month_index_hits``.

    The search is exact. Hits are ranked by ``distance``, ``found_month`` and ``record_no``, which is 0 for a month. A
    request with no tokens gets no hits. The encoder must be the one the index was built with.
    """
    store = Store(tables.spark, folder)
    with scratch_scope(tables.spark):
        search = IndexSearch(store, embed_requests(store, tables.requests(), encoder))
        return _write_hits(
            store,
            "month_index_hits",
            search.records(count).unionByName(search.months()),
        )


def search_asked_months(
    tables: Tables,
    folder: str,
    encoder: Encoder | None = None,
    count: int = RETRIEVAL_TOP_K,
) -> DataFrame:
    """Write each request's nearest transactions within the requested month to ``asked_month_hits``.

    Other months' partitions are not read. A request gets no hits if it lacks tokens, a month, or records in that month.
    """
    store = Store(tables.spark, folder)
    with scratch_scope(tables.spark):
        search = IndexSearch(
            store, embed_requests(store, tables.requests(), encoder), within_month=True
        )
        return _write_hits(store, "asked_month_hits", search.records(count))


def search_month_files(
    tables: Tables, folder: str, encoder: Encoder | None = None
) -> DataFrame:
    """Build an index of the month files in ``folder``, then search it and return the hits for each request."""
    build_month_index(tables, folder, encoder)
    return search_month_index(tables, folder, encoder)


def read_indexed_documents(store: Store) -> DataFrame:
    """Read every indexed document with its ``vectors.SPARSE_COLUMNS``; ``token_count`` is null for month documents."""
    documents = lookup_join(
        store.read(POSTINGS), store.read(VECTORS), [*FILE_KEY, "vector_id"], "inner"
    )
    return documents.drop("vector_id", "first_no")


def build_search_records(own: DataFrame, validated: DataFrame) -> DataFrame:
    """Parse published elements (``own``) and validated files into records with ``wording`` and its ``vector_id``."""
    records = month_lines.parse_elements(
        month_lines.union_file_elements(own, validated)
    )
    records = records.select(
        *FILE_KEY, F.col("record_no").cast("int"), record_search_text().alias("wording")
    )
    return records.withColumn("vector_id", F.xxhash64("wording"))


def _needs_full_build(store: Store) -> bool:
    return not store.has(FILES) or store.notes(UNINDEXED_MONTHS).get(
        ALL_UNINDEXED, False
    )


def _reindex_months(
    store: Store,
    months: DataFrame,
    own: DataFrame,
    files: DataFrame,
    encoder: Encoder | None,
) -> None:
    """Reindex ``months`` from their elements and files, without committing. They must include all unindexed months."""
    month_lookup = LookupTable(months, FILE_KEY)

    def replace_months(table: Table, df: DataFrame) -> None:
        ranges = AccountRanges(store, table)
        partitions = ranges.holding(months)
        ranges.replace(
            month_lookup.join(store.read(table, partitions), "left_anti").unionByName(
                df
            ),
            partitions,
        )

    with scratch_scope(store.spark):
        existing = None
        # Reuse stored vectors only with an encoder: a lookup is cheaper than encoding, but costlier than rehashing.
        if encoder is not None:
            existing = month_lookup.join(
                store.read(VECTORS, AccountRanges(store, VECTORS).holding(months)),
                "left_semi",
            )
        entries = _build_index_entries(own, files, encoder, existing)
        _check_dimensions(store, entries[VECTORS])
        run_concurrently(
            store.spark,
            *(partial(replace_months, table, df) for table, df in entries.items()),
        )
    store.clear(UNINDEXED_MONTHS)


def _build_index_entries(
    own: DataFrame,
    files: DataFrame,
    encoder: Encoder | None,
    existing: DataFrame | None = None,
) -> dict[Table, DataFrame]:
    """Build each index table's rows from published elements (``own``) and input files, encoding each text once."""
    validated = materialize(month_files.validate_files(files), "month-files")
    records = materialize(build_search_records(own, validated), "wordings")
    key = [*FILE_KEY, "vector_id"]
    transactions = _embed_distinct_texts(records, key, encoder, existing)

    texts = validated.filter("problem is null").select(*FILE_KEY, "file_text")
    if encoder is None:
        months = _build_hashed_month_vectors(own, texts)
    else:
        texts = texts.union(
            month_files.filter_well_named_files(month_lines.element_files(own)).select(
                texts.columns
            )
        )
        months = embed_sparse(texts, FILE_KEY, F.col("file_text"), encoder)
    months = months.drop("token_count").selectExpr(
        "*", "0L as vector_id", "0 as first_no", "'month' as doc_kind"
    )

    vectors = transactions.withColumn("doc_kind", F.lit("transaction")).unionByName(
        months, allowMissingColumns=True
    )
    vectors = materialize(vectors, "vectors")
    return {
        VECTORS: vectors,
        POSTINGS: records.select(*key, "record_no").union(
            of_kind(vectors, "month").select(*key, "first_no")
        ),
        FILES: validated.select(
            *FILE_KEY, "file_id", "file_name", "problem", _file_digest()
        ),
    }


def _build_hashed_month_vectors(own: DataFrame, texts: DataFrame) -> DataFrame:
    """Build a hashed vector per month. Single-text months are hashed map-side to avoid shuffling token counts."""
    lines = own.select(*FILE_KEY, F.col("record").alias("file_text"))
    text = F.col("file_text")
    if not texts.groupBy(FILE_KEY).count().filter("count > 1").isEmpty():
        return embed_pieces_sparsely(texts.union(lines), FILE_KEY, text)
    return embed_sparse(texts, FILE_KEY, text).unionByName(
        embed_pieces_sparsely(lines, FILE_KEY, text)
    )


def _embed_distinct_texts(
    records: DataFrame,
    key: list[str],
    encoder: Encoder | None,
    existing: DataFrame | None,
) -> DataFrame:
    """Embed each distinct search text per account and month, reusing ``existing`` vectors where available."""
    texts = records.groupBy(*key, "wording").agg(F.min("record_no").alias("first_no"))
    if existing is None:
        return embed_sparse(texts, [*key, "first_no"], F.col("wording"), encoder)
    stored_vectors = of_kind(existing, "transaction").drop("first_no")
    joined = materialize(texts.join(stored_vectors, key, "left"), "known-wordings")
    new_vectors = embed_sparse(
        joined.filter("doc_kind is null"), [*key, "first_no"], F.col("wording"), encoder
    )
    return new_vectors.union(
        joined.filter("doc_kind is not null").select(new_vectors.columns)
    )


def _file_digest() -> Column:
    return F.xxhash64("file_id", "file_text").alias("digest")


def _write_file_problems(
    store: Store, tables: Tables, indexed_files: DataFrame
) -> None:
    file_dfs = (
        indexed_files,
        month_files.filter_misnamed_files(read_input_files(store, tables)),
    )
    problems = DataFrame.union(*map(month_files.problem_list, file_dfs))
    Outputs(store.spark, store.folder).write_csv("month_file_problems", problems)


def _write_hits(store: Store, name: str, hits: DataFrame) -> DataFrame:
    columns = [
        "request_id",
        "doc_kind",
        "hit_rank",
        "account_id",
        "month_key as found_month",
        "record_no",
        "distance",
    ]
    return Outputs(store.spark, store.folder).write_table(
        name, hits.selectExpr(columns)
    )


def _check_encoder(store: Store, encoder: Encoder | None) -> None:
    if store.notes(VECTORS)["is_hashed"] != (encoder is None):
        raise ValueError(
            f"the index in {store.folder} was built {'with' if encoder is None else 'without'} an encoder"
        )


def _check_dimensions(store: Store, embedded: DataFrame) -> None:
    """Check that all encoder vectors match the index dimension, which is set by the first vectors seen."""
    metadata = store.notes(VECTORS)
    if not metadata["is_hashed"]:
        dimensions = {
            *embedded.agg(F.min("length"), F.max("length")).first(),
            metadata.get("length"),
        } - {None}
        if len(dimensions) > 1:
            raise ValueError(
                f"the vectors of one index must be equally long, not {sorted(dimensions)}"
            )
        metadata["length"] = min(dimensions, default=None)
