"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output, and the data directory. All but the
last preserve their input columns. Each stage's output is materialized as Parquet in the shared
scratch directory and read back, so upstream stages are never recomputed. All stages accept nulls,
duplicate rows and extra columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.jaccard_join import group_similar_documents
from tillhouse.llm.line_dedup import drop_similar_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import BYTE_TOKENIZER_FILE, read_table, get_tokenizer_path
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.scratch import scratch_path
from tillhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text) or too repetitive."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their lines.

    Documents with null or blank text have no lines to remove and are retained.
    """
    deduped_df = drop_similar_lines(_nest_extra_columns(docs))
    retained_df = deduped_df.filter("n_dropped_lines < greatest(n_lines, 1)")
    return _update_char_count(_restore_columns(retained_df, docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Rows are also deduplicated on ID and text. Texts with no words are never grouped, and a group
    whose IDs are all null retains every distinct text.
    """
    canonical_df = group_similar_documents(_nest_extra_columns(docs)).filter(
        "doc_id <=> component_id"
    )
    return _restore_columns(canonical_df.dropDuplicates(["doc_id", "text"]), docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null text stays null."""
    return _update_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and pack its pieces into 2,048-token sequences."""
    return pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting non-text columns in ``others`` so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "others.*").to(docs.schema.toNullable())


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
