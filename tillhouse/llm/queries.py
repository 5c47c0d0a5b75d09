"""Queries that run each operator on a full table with production settings.

The data directory contains the ``documents``, ``pages`` and ``embeddings`` Parquet tables. The
``TOKENIZER_DIR`` environment variable points to the directory containing the tokenizer files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_lists
from tillhouse.llm.embedding_dedup import group_similar_vectors
from tillhouse.llm.jaccard_join import group_similar_documents
from tillhouse.llm.line_dedup import drop_similar_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import quality_report
from tillhouse.llm.secret_scan import SECRET_PATTERNS, SecretScanner, find_secret_spans
from tillhouse.llm.sentence_pieces import SentencePieceCodec
from tillhouse.llm.url_filter import UrlRule, apply_url_rules
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.operators.lookup import join_lookup
from tillhouse.scratch import materialize, scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Hosts and paths that rarely contain prose. These apply only when no site rule matches.
WILDCARD_RULES = (
    UrlRule("block", "*spam*", priority=-1),
    UrlRule("block", "*casino*", priority=-1),
    UrlRule("block", "ads.*", priority=-1),
    UrlRule("block", "*", "/*wp-admin/", priority=-1),
    UrlRule("block", "*", "/*cgi-bin/", priority=-1),
    UrlRule("block", "*", "/??/login", priority=-1),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or ``wildcard`` rule that produced it."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), [*SITE_RULES, *WILDCARD_RULES]
    )
    is_site_rule = F.col("rule").isin([rule.pattern for rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("wildcard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, repetition metrics and quality filter result."""
    documents = read_table(spark, data_dir, "documents")
    reports = documents.select("doc_id", quality_report("text").alias("report"))
    return reports.select("doc_id", "report.*")


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = SentencePieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    ids_digest = map_lists(
        "ids", lambda ids: hashlib.sha256(ids.astype("<u4")).hexdigest()
    )
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest.alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, get_tokenizer_path(BYTE_TOKENIZER_FILE)).drop(
        "ids"
    )


def documents_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicate lines removed, along with line counts."""
    cleaned = drop_similar_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped_lines", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage and read back their metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(
        read_archives(spark, archive_dir).selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            "coalesce(refers_to_record, record_id) AS response",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    resolved = join_lookup(revisits, originals, ["response"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    clustered = group_similar_documents(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    documents = read_table(spark, data_dir, "documents")
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    secret_spans = find_secret_spans("text", SecretScanner(whole_matches=True))
    return documents.select("doc_id", secret_spans.alias("found")).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster and whether it is retained."""
    clustered = group_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")
