"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage is materialized as
Parquet in the shared directory and read back by the next, so losing an executor recomputes at most
one stage. All stages except the last preserve their input columns, regardless of name. Every stage
processes full texts, accepts null or duplicate ids and duplicate rows, and returns an empty result
for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import exact_dedup, resampling
from threadpulse.llm.frames import apply_preserving_columns, materialize
from threadpulse.llm.jaccard_join import JaccardJoin
from threadpulse.llm.queries import (
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    read_table,
    build_training_chunks,
)
from threadpulse.llm.substring_dedup import remove_duplicate_substrings
from threadpulse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents unlike those labelled high quality, and null or blank texts.

    Duplicate rows are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    return apply_preserving_columns(
        docs, lambda df: resampling.resample_by_quality(df, labels).filter("selected")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_duplicate_docs(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, and all rows without words."""
    return JaccardJoin(docs, n_words=5, threshold=0.8).drop_near_copies()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows pass through unchanged,
    including those with null or empty text.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        is_unchanged = F.size("spans") == 0
        remaining_text = F.col("kept").cast("string")
        updates = {
            "text": F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
        }
        if "n_chars" in df.columns:
            updates["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
                F.length(remaining_text)
            )
        df = remove_duplicate_substrings(
            df, PASSAGE_BYTES, whole_characters=True, min_words=PASSAGE_WORDS
        )
        return df.filter(is_unchanged | remaining_text.rlike(r"\S")).withColumns(
            updates
        )

    return apply_preserving_columns(docs, remove_passages, "n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and pack the token chunks into 4096-token sequences.

    A null or empty text is packed as a single end-of-document token.
    """
    return build_training_chunks(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
