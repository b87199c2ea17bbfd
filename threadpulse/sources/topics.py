"""The topic subscription list, stored as plain text with one name per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def normalize_topic_name(line: Column | str) -> Column:
    """Trim and lowercase a topic name. A blank line becomes an empty string."""
    return F.lower(F.regexp_replace(line, r"(?U)\A\s+|\s+\z", ""))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into one row per ``subreddit``, with its line count in ``n_lines``."""
    return (
        lines_df.select(normalize_topic_name("line_text").alias("subreddit"))
        .filter(F.col("subreddit") != "")
        .groupBy("subreddit")
        .agg(F.count("*").alias("n_lines"))
    )


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """Read topics from a text file or a directory of text files using :func:`parse_lines`."""
    return parse_lines(spark.read.text(path, lineSep="\n").toDF("line_text"))


def append_lines(lines_df: DataFrame, path: str) -> None:
    """Append the ``line_text`` values to a directory of topic files."""
    lines_df.select("line_text").write.mode("append").text(path)
