"""Predefined corpus reports. Each applies one operator to a full table and summarises the output as scalar columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import Corpus
from ledgerspark.llm.decontamination import find_contamination
from ledgerspark.llm.embedding_dedup import find_duplicate_vectors
from ledgerspark.llm.hilbert_shards import assign_shards
from ledgerspark.llm.html_extraction import extract_main_text
from ledgerspark.llm.jaccard_join import JaccardJoin
from ledgerspark.llm.license_rules import EXACT_NAME, SIGNATURES, Signature
from ledgerspark.llm.license_scan import scan_licenses
from ledgerspark.llm.merkle_manifest import verify_texts
from ledgerspark.llm.piece_codec import encode_pieces
from ledgerspark.llm.quality import MIN_SCORE, is_held_out, train_quality_model
from ledgerspark.llm.source_divergence import audit_sources
from ledgerspark.llm.token_counts import count_tokens
from ledgerspark.llm.token_files import read_token_files, write_token_files
from ledgerspark.llm.tokenizer import tokenizer_path
from ledgerspark.llm.url_filter import UrlRule, classify_urls, train_url_model
from ledgerspark.sources.workspace import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_SHARDS = 40
# Every occurrence of these phrases is reported, even inside a longer license statement.
BASE_LICENSE_SIGNATURES = (
    Signature("mit", "mit", "under the mit license", EXACT_NAME),
    Signature("apache-2", "apache", "apache license version 2", EXACT_NAME),
    Signature("cc-by-nc", "nc", "cc by nc", EXACT_NAME),
)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        Corpus(spark, data_dir).documents(),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, clustered by language, source and length.

    Duplicate texts in the same Hilbert curve cell get consecutive slots.
    """
    text = F.coalesce("text", F.lit(""))
    metric_cols = {
        "size": F.octet_length(text).cast("bigint") + 16,
        "text_crc32": F.crc32(text.cast("binary")),
    }
    doc_metrics = materialize(
        Corpus(spark, data_dir).documents().withColumns(metric_cols).drop("text"),
        "measures",
    )
    sharded = assign_shards(
        doc_metrics,
        ["lang", "source", "size"],
        N_SHARDS,
        tie_breakers=["text_crc32", "doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin().groups(Corpus(spark, data_dir).documents())


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors (cosine similarity of at least 0.95) and flag the one to keep in each cluster."""
    return find_duplicate_vectors(Corpus(spark, data_dir).embeddings())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        Corpus(spark, data_dir).documents(), tokenizer_path(PIECE_TOKENIZER)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last base signature matches."""
    scanned = scan_licenses(
        Corpus(spark, data_dir).documents().select("doc_id", "text"),
        (*BASE_LICENSE_SIGNATURES, *SIGNATURES),
    )
    base_matches = F.col("base")
    return scanned.withColumn(
        "base",
        F.filter(
            "detections",
            lambda detection: detection.rule < len(BASE_LICENSE_SIGNATURES),
        ),
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.start).cast("bigint").alias("first_word"),
        F.array_max(base_matches.start).cast("bigint").alias("last_word"),
        _listed(base_matches.label).alias("base_labels"),
        _listed(F.concat(base_matches.label, "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    model = train_quality_model(docs, corpus.labels().filter(~is_held_out()))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text they decode to."""
    return encode_pieces(
        Corpus(spark, data_dir).documents(),
        tokenizer_path(PIECE_TOKENIZER),
        decode=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(_to_string_array("ids"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to a model trained on the corpus URL labels."""
    corpus = Corpus(spark, data_dir)
    classified = classify_urls(
        corpus.pages(), train_url_model(corpus.url_labels()), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap a benchmark passage, and which items they match."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_listed(_to_string_array("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the extraction wrapper for its host."""
    extracted = extract_main_text(
        Corpus(spark, data_dir).pages().select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and the root recomputed from its witness."""
    return verify_texts(Corpus(spark, data_dir).documents(), presented="text")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report term divergence between sources in the same language, and each source's 200 most overrepresented terms."""
    return audit_sources(Corpus(spark, data_dir).documents())


def _to_string_array(col_name: str) -> Column:
    return F.col(col_name).cast("array<string>")


def _listed(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
