"""Audience overlap between topics.

Generating all topic pairs per author would be quadratic in a bot's topic count. Instead this uses
an exact set-similarity join with prefix filtering (Chaudhuri et al., ICDE 2006): topics that must
share n authors can each exclude the n - 1 who post in the most topics (the suffix) and still match
on one of the rest (the prefix). Suffix authors are only looked up to verify candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.operators.graphs import connected_components
from threadpulse.operators.joins import join_lookup, salted_join, size_in_bytes
from threadpulse.operators.users import filter_known_authors
from threadpulse.session import materialize

# To limit skew, each author's topics are self-joined in tiles of about this many per side.
TILE_SIZE = 256

# Number of hash buckets used to break ties between authors with the same topic count.
TIE_BREAKERS = 256


def compute_audience_overlap(
    comments: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    """Find all topic pairs that meet both the ``min_shared`` and ``min_jaccard`` thresholds.

    Returns ``topic_a``, ``topic_b``, ``n_shared`` and ``jaccard``.
    """
    return _find_similar_pairs(_rank_topic_authors(comments), min_shared, min_jaccard)


def _meets_overlap_thresholds(
    n_shared: Column, size_sum: Column, min_shared: int, min_jaccard: Fraction
) -> Column:
    meets_jaccard = (
        n_shared * min_jaccard.denominator
        >= (size_sum - n_shared) * min_jaccard.numerator
    )
    return (n_shared >= min_shared) & meets_jaccard


def _find_similar_pairs(
    topic_authors: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    def meets_thresholds(n_shared: Column) -> Column:
        return _meets_overlap_thresholds(
            n_shared, F.col("size_a") + F.col("size_b"), min_shared, min_jaccard
        )

    prefix_bounds = materialize(
        _compute_prefix_bounds(topic_authors, min_shared, min_jaccard)
    )
    lookup_bytes = size_in_bytes(prefix_bounds)
    topic_authors = join_lookup(
        topic_authors.filter(F.col("reach") > 1),
        prefix_bounds,
        ["topic"],
        size=lookup_bytes,
    )
    in_prefix = F.col("rank") <= F.col("cutoff")

    pairs = _meetings(topic_authors.filter(in_prefix))
    for side in "ab":
        side_bounds = prefix_bounds.toDF(
            *[f"{name}_{side}" for name in prefix_bounds.columns]
        )
        pairs = join_lookup(pairs, side_bounds, [f"topic_{side}"], size=lookup_bytes)

    # Shared authors up to the lower cutoff have been counted. Any others are in the suffix of the
    # topic with that cutoff.
    def pick_by_lower_cutoff(col_a: str, col_b: str) -> Column:
        return F.when(F.col("cutoff_a") <= F.col("cutoff_b"), F.col(col_a)).otherwise(
            F.col(col_b)
        )

    max_overlap = F.least(
        F.col("n_met") + pick_by_lower_cutoff("n_aside_a", "n_aside_b"),
        "size_a",
        "size_b",
    )
    candidates = materialize(
        pairs.filter(meets_thresholds(max_overlap)).select(
            pick_by_lower_cutoff("topic_a", "topic_b").alias("topic"),
            pick_by_lower_cutoff("topic_b", "topic_a").alias("other"),
            "n_met",
            "size_a",
            "size_b",
        )
    )
    suffix_overlaps = (
        salted_join(
            candidates,
            topic_authors.filter(~in_prefix).select("topic", "author"),
            ["topic"],
        )
        .join(
            topic_authors.select(F.col("topic").alias("other"), "author"),
            ["other", "author"],
        )
        .groupBy("topic", "other")
        .agg(F.count("*").alias("n_found"))
    )
    n_shared = F.col("n_met") + F.coalesce("n_found", F.lit(0))
    return (
        candidates.join(suffix_overlaps, ["topic", "other"], "left")
        .filter(meets_thresholds(n_shared))
        .select(
            F.least("topic", "other").alias("topic_a"),
            F.greatest("topic", "other").alias("topic_b"),
            n_shared.alias("n_shared"),
            (n_shared / (F.col("size_a") + F.col("size_b") - n_shared)).alias(
                "jaccard"
            ),
        )
    )


def find_communities(
    comments: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return each topic's ``community`` (connected component by audience overlap) and its size.

    Equivalent topics have the same edges, so only one representative is compared with other topics.
    This avoids generating all pairs of the many small topics connected only by a few bots.
    """
    topic_authors = _rank_topic_authors(comments)
    topic_groups = _group_equivalent_topics(topic_authors)
    representatives = topic_groups.filter(F.col("topic") == F.col("first")).select(
        "topic"
    )
    deduplicated = materialize(
        join_lookup(topic_authors, representatives, ["topic"], "left_semi")
    )
    edges = _find_similar_pairs(deduplicated, min_shared, min_jaccard).select(
        "topic_a", "topic_b"
    )
    edges = materialize(edges.toDF("a", "b"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("first"), F.lit(True).alias("has_link")
    )
    is_group_connected = _meets_overlap_thresholds(
        F.col("n_shared"), 2 * F.col("size"), min_shared, min_jaccard
    )
    group_members = join_lookup(topic_groups, endpoints.distinct(), ["first"], "left")
    group_members = group_members.filter(F.col("has_link") | is_group_connected)
    edges = edges.union(group_members.select("first", "topic"))
    components = materialize(connected_components(edges).toDF("subreddit", "community"))
    community_sizes = components.groupBy("community").agg(
        F.count("*").alias("n_topics")
    )
    return (
        comments.select("subreddit")
        .distinct()
        .join(
            join_lookup(components, community_sizes, ["community"]), "subreddit", "left"
        )
        .select(
            "subreddit",
            F.coalesce("community", "subreddit").alias("community"),
            F.coalesce("n_topics", F.lit(1)).alias("n_topics"),
        )
    )


def _rank_topic_authors(comments: DataFrame) -> DataFrame:
    """Return distinct topic-author pairs with the author's topic count (``reach``) and ``rank``."""
    topic_authors = materialize(
        filter_known_authors(comments)
        .select(F.col("subreddit").alias("topic"), "author")
        .distinct()
    )
    topic_counts = topic_authors.groupBy("author").agg(F.count("*").alias("reach"))
    rank = F.col("reach") * TIE_BREAKERS + F.pmod(F.hash("author"), F.lit(TIE_BREAKERS))
    return materialize(
        join_lookup(topic_authors, topic_counts, ["author"]).withColumn("rank", rank)
    )


def _group_equivalent_topics(topic_authors: DataFrame) -> DataFrame:
    """Map each ``topic`` to a representative (``first``) with the same ``size`` and shared authors.

    Shared authors are compared by their count (``n_shared``) and a 128-bit XOR of their hashes.
    """
    is_shared = F.col("reach") > 1
    hashes = [
        F.when(is_shared, F.xxhash64(F.lit(seed), "author")).otherwise(0)
        for seed in (1, 2)
    ]
    signature_cols = ["size", "n_shared", "low", "high"]
    aggregates = [F.count("*"), F.count_if(is_shared), *map(F.bit_xor, hashes)]
    signatures = materialize(
        topic_authors.groupBy("topic").agg(*aggregates).toDF("topic", *signature_cols)
    )
    representatives = signatures.groupBy(signature_cols).agg(
        F.min("topic").alias("first")
    )
    return join_lookup(signatures, representatives, signature_cols)


def _compute_prefix_bounds(
    topic_authors: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each topic's ``size``, prefix ``cutoff`` rank and suffix length (``n_aside``).

    Topics that are too small to meet the thresholds are omitted.
    """
    topic_window = Window.partitionBy("topic")
    cumulative_count = F.col("from_top")
    meets_min_overlap = (cumulative_count >= min_shared) & (
        cumulative_count * min_jaccard.denominator
        >= F.col("size") * min_jaccard.numerator
    )
    return (
        topic_authors.groupBy("topic", "rank")
        .count()
        .withColumn(
            "from_top", F.sum("count").over(topic_window.orderBy(F.desc("rank")))
        )
        .withColumn("size", F.sum("count").over(topic_window))
        .filter(meets_min_overlap)
        .groupBy("topic", "size")
        .agg(
            F.max("rank").alias("cutoff"),
            F.min(cumulative_count - F.col("count")).alias("n_aside"),
        )
    )


def _meetings(prefixes: DataFrame) -> DataFrame:
    """Count the authors common to both prefixes (``n_met``) for each pair of topics."""
    n_bands = F.ceil(F.col("reach") / TILE_SIZE)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return prefixes.select(
            "author",
            F.col("topic").alias(f"topic_{side}"),
            F.pmod(F.xxhash64("topic"), n_bands).alias(f"band_{side}"),
            F.explode(F.sequence(F.lit(0), n_bands - 1)).alias(f"band_{other_side}"),
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["author", "band_a", "band_b"])
        .filter(F.col("topic_a") < F.col("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(F.count("*").alias("n_met"))
    )
