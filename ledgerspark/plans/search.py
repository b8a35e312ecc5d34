"""Vector search jobs: embed documents, index the vectors, and query the index.

A search index is built over one of three ``SOURCES``: transaction documents with precomputed embeddings, or the
vectors that ``embed_records`` or ``embed_months`` wrote to the same folder. It serves analysts searching across all
accounts; account owners' searches are served by ``month_index``.
"""

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.defaults import RETRIEVAL_TOP_K, SEARCH_RECALL, EMBEDDING_DIM
from ledgerspark.operators.approximate_search import CellTree, search_exactly
from ledgerspark.operators.clustering import fit_kmeans
from ledgerspark.operators.embedding import (
    Encoder,
    embed_text,
    embed_chunks,
    record_search_text,
)
from ledgerspark.operators.month_files import FILE_KEY, to_file_documents
from ledgerspark.operators.retrieval import of_kind
from ledgerspark.operators.vectors import to_matrix, filter_valid_vectors
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store, Table
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize

log = logging.getLogger(__name__)

SOURCES = ("documents", "records", "months")

_DOCUMENT = "file_id bigint, record_no int, account_id bigint, month_key string"
_LEAF_SIZE = 48
_MAX_CHILDREN = 1024


def embed_records(
    tables: Tables, folder: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed each published transaction and write its vector, account and month to ``record_vectors``."""
    embedded = embed_text(tables.month_records(), record_search_text(), encoder)
    vectors = embedded.select(
        "file_id", F.col("record_no").cast("int"), *FILE_KEY, "token_count", "embedding"
    )
    return Outputs(tables.spark, folder).write_table("record_vectors", vectors)


def embed_months(
    tables: Tables, folder: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed the full text of each published month and write the vectors to ``month_vectors``.

    Hashed vectors are summed over a month's chunks. Only a custom ``encoder`` needs the full text in a single task.
    """
    key_cols = ["file_id", *FILE_KEY]
    text_col = F.col("doc_text")
    if encoder is None:
        embedded = embed_chunks(tables.month_pieces(), key_cols, text_col)
    else:
        embedded = embed_text(
            to_file_documents(tables.month_files()), text_col, encoder
        )
    vectors = embedded.select(
        *key_cols, F.col("token_count").cast("bigint"), "embedding"
    )
    return Outputs(tables.spark, folder).write_table("month_vectors", vectors)


def build_vector_index(
    tables: Tables, folder: str, cell_count: int = 32, length: int = EMBEDDING_DIM
) -> DataFrame:
    """Cluster transaction documents and write ``index_centres`` and ``index_documents`` (partitioned by cell).

    Counts of indexed and invalid vectors are written to ``index_report``.
    """
    documents = of_kind(tables.documents(), "transaction")
    centroids, assignments = fit_kmeans(
        filter_valid_vectors(documents, length), cell_count
    )
    outputs = Outputs(tables.spark, folder)
    indexed = outputs.write_table("index_documents", assignments, ["cell_id"])
    centroids = outputs.write_table("index_centres", centroids.coalesce(1))
    indexed_count = F.zeroifnull(F.sum("documents"))
    report = centroids.agg(
        indexed_count.alias("indexed_vectors"),
        (documents.count() - indexed_count).alias("unusable_vectors"),
    )
    outputs.write_json("index_report", report)
    log.info("built the vector index: %s", report.first().asDict())
    return indexed


def build_search_index(
    tables: Tables, folder: str, source: str = "documents", length: int | None = None
) -> None:
    """Index a source's vectors in a tree of small cells so that searches can prune distant cells.

    Each vector's posting list holds every document that shares it. Only vectors that ``filter_valid_vectors`` rejects
    for dimension ``length`` (default: the most common) are skipped. The indexed and skipped counts are logged and
    saved in the store's progress metadata.
    """
    store, (centroid_table, leaf_table, posting_table) = Store(
        tables.spark, folder
    ), _get_index_tables(source)
    source_vectors = _load_source_vectors(tables, folder, source)
    most_common_dim, source_count = source_vectors.agg(
        F.mode(F.nullif(F.array_size("embedding"), F.lit(0)), True), F.count("*")
    ).first()
    documents = filter_valid_vectors(source_vectors, length or most_common_dim or 1)
    for table in (centroid_table, leaf_table, posting_table):
        store.clear(table)
    if not documents.isEmpty():
        tree = CellTree.build(documents, _LEAF_SIZE, _MAX_CHILDREN)
        root_centroids = pa.table(
            {
                "doc_id": range(len(tree.first_centres)),
                "embedding": tree.first_centres.tolist(),
            }
        )
        levels = [
            tables.spark.createDataFrame(root_centroids).withColumn("cell", F.lit(0)),
            *tree.deeper_centres,
        ]
        numbered_levels = (
            centroids.withColumn("level", F.lit(level))
            for level, centroids in enumerate(levels)
        )
        store.replace(centroid_table, reduce(DataFrame.unionByName, numbered_levels))
        store.replace(
            leaf_table,
            tree.placed.repartitionByRange("cell").sortWithinPartitions("cell"),
        )
        store.replace(posting_table, tree.postings)
        store.notes(centroid_table)["levels"] = len(levels)
    indexed_count = store.read(posting_table).count()
    counts = {"indexed": indexed_count, "unusable": source_count - indexed_count}
    store.commit(**{f"search_index_of_{source}": counts})
    log.info("built the search index of %s: %s", source, counts)


def load_tree(store: Store, source: str) -> CellTree | None:
    """Load the tree written by ``build_search_index``, or return None if no vectors were indexed."""
    centroid_table, leaf_table, posting_table = _get_index_tables(source)
    if not store.has(centroid_table):
        raise FileNotFoundError(f"{store.folder} holds no search index of {source}")
    centroids = store.read(centroid_table)
    level_count = store.notes(centroid_table).get("levels", 0)
    levels = [
        centroids.filter(F.col("level") == level).drop("level")
        for level in range(level_count)
    ]
    if not levels:
        return None
    root_centroids = to_matrix(levels[0].toArrow().sort_by("doc_id")["embedding"])
    return CellTree(
        root_centroids,
        levels[1:],
        store.read(leaf_table),
        store.read(posting_table),
        _MAX_CHILDREN,
    )


def search_index(
    tables: Tables,
    folder: str,
    source: str = "documents",
    encoder: Encoder | None = None,
    leaves: int = 16,
) -> DataFrame:
    """Write each request's top 20 documents across all accounts to ``search_hits``, with a recall of at least 0.9.

    The search probes each request's nearest ``leaves`` first and expands as needed to meet the recall target.
    For records and months, the query text is embedded with ``encoder``, which must match the one used for the source.
    """
    store = Store(tables.spark, folder)
    requests = tables.requests()
    tree = load_tree(store, source)
    if source != "documents" and tree is not None:
        embedded = embed_text(
            requests.filter("query_text is not null"), F.col("query_text"), encoder
        )
        requests = materialize(embedded.select("request_id", "embedding"), "requests")
    query_vectors = requests.select("request_id", "embedding")
    if tree is None:
        leaf_vectors, postings = map(store.read, _get_index_tables(source)[1:])
        empty_documents = (
            leaf_vectors.drop("doc_id").join(postings, "vector_id").drop("vector_id")
        )
        hits = search_exactly(empty_documents, query_vectors.limit(0), RETRIEVAL_TOP_K)
    else:
        query_vectors = filter_valid_vectors(query_vectors, tree.first_centres.shape[1])
        hits = tree.checked_search(
            query_vectors, leaves, RETRIEVAL_TOP_K, SEARCH_RECALL
        )
    return Outputs(tables.spark, folder).write_table(
        "search_hits", hits.withColumnRenamed("cell", "cell_id")
    )


def _load_source_vectors(tables: Tables, folder: str, source: str) -> DataFrame:
    if source == "documents":
        documents = of_kind(tables.documents(), "transaction").select(
            "doc_id", *FILE_KEY, "embedding"
        )
        return documents.selectExpr(
            "*", "bigint(null) as file_id", "int(null) as record_no"
        )
    table_name = "record_vectors" if source == "records" else "month_vectors"
    vectors = Outputs(tables.spark, folder).read_table(
        table_name, f"{_DOCUMENT}, embedding array<float>"
    )
    return vectors.withColumn("doc_id", F.xxhash64("file_id", "record_no"))


def _get_index_tables(source: str) -> tuple[Table, Table, Table]:
    """Return a source's index tables: centroids by tree ``level``, distinct vectors by leaf, and document postings."""
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; choose from {SOURCES}")
    return (
        Table(
            f"search_centres_of_{source}",
            "level int, cell bigint, doc_id bigint, embedding array<float>",
        ),
        Table(
            f"search_leaves_of_{source}",
            "cell bigint, vector_id binary, doc_id bigint, embedding array<float>",
        ),
        Table(
            f"search_postings_of_{source}",
            f"vector_id binary, doc_id bigint, {_DOCUMENT}",
        ),
    )
