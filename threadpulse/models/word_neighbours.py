"""Approximate nearest neighbour search over unit word vectors, by cosine similarity.

Random words serve as pivots, and every word is assigned to the cell of its nearest pivot. Each
query probes the cells of its several nearest pivots. The number of probes is calibrated on a
sample in every run, so recall holds as the number of cells grows. A first pass over the nearest
cell sets a lower bound on similarity, used to prune candidates that cannot reach the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import nested_literal
from threadpulse.operators.ordering import top_n_per_group
from threadpulse.session import materialize

# Approximate number of queries, and of candidates, compared in one tile.
TILE_SIZE = 2048

# Number of sampled words whose exact neighbours determine how many cells to probe.
SAMPLE_WORDS = 512
TARGET_RECALL = 0.98

# Similarities are ranked after rounding to this many decimals.
DECIMALS = 5

_MATCH_SCHEMA = "ngram string, neighbour string, similarity double, cell long"


def find_nearest_neighbours(
    vectors: DataFrame, count: int = 10, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each word.

    Returns ``ngram``, ``place`` (rank), ``neighbour`` and ``similarity``.
    """
    vectors = materialize(vectors)
    n_words = vectors.count()
    if n_words < 2:
        return _best(
            vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), count
        ).drop("cell")
    # The pivots are sent to every task. Even a billion words need only ten thousand of them.
    n_cells = math.ceil(math.sqrt(n_words / count))
    sample = (
        vectors.orderBy(F.xxhash64("ngram"), "ngram")
        .limit(n_cells + SAMPLE_WORDS)
        .toPandas()
    )
    pivots = np.stack(sample["vector"][:n_cells])
    sample_queries = sample.tail(SAMPLE_WORDS)

    def sort_cells_by_similarity(batch: pd.Series) -> np.ndarray:
        return np.argsort(-np.stack(batch) @ pivots.T, axis=1, kind="stable")

    @F.pandas_udf("long")
    def assign_cell(batch: pd.Series) -> pd.Series:
        return pd.Series((np.stack(batch) @ pivots.T).argmax(axis=1))

    def match_queries(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        cosines = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
        thresholds = queries["floor"].to_numpy()
        active_rows = np.flatnonzero(cosines.max(axis=1) >= thresholds)
        cosines = cosines[active_rows]
        k = min(count + 1, len(candidates))
        top_indices = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        similarities = np.take_along_axis(cosines, top_indices, axis=1)
        meets_threshold = similarities >= thresholds[active_rows, None]
        return pd.DataFrame(
            {
                "ngram": queries["ngram"]
                .to_numpy()[active_rows]
                .repeat(meets_threshold.sum(axis=1)),
                "neighbour": candidates["ngram"].to_numpy()[
                    top_indices[meets_threshold]
                ],
                "similarity": similarities[meets_threshold].clip(-1, 1),
                "cell": candidates["cell"].to_numpy()[top_indices[meets_threshold]],
            }
        )

    def match_sample_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            match_queries(sample_queries.assign(floor=-math.inf), batch)
            for batch in batches
        )

    indexed_vectors = materialize(vectors.withColumn("cell", assign_cell("vector")))
    ground_truth = _best(
        indexed_vectors.mapInPandas(match_sample_queries, _MATCH_SCHEMA), count
    ).collect()
    cell_ranks = dict(
        zip(
            sample_queries["ngram"],
            np.argsort(sort_cells_by_similarity(sample_queries["vector"]), axis=1),
            strict=True,
        )
    )
    max_probe_rank = np.quantile(
        [cell_ranks[row.ngram][row.cell] for row in ground_truth], TARGET_RECALL
    )
    cell_sizes = _count_by_cell(indexed_vectors, n_cells)

    @F.pandas_udf("array<long>")
    def select_probe_cells(batch: pd.Series) -> pd.Series:
        cells = sort_cells_by_similarity(batch)
        needs_more_candidates = (
            cell_sizes[cells].cumsum(axis=1) - cell_sizes[cells] <= count
        )
        should_probe = needs_more_candidates | (
            np.arange(n_cells) <= math.ceil(max_probe_rank)
        )
        return pd.Series(
            np.split(cells[should_probe], should_probe.sum(axis=1).cumsum()[:-1])
        )

    def search_cells(probes: DataFrame) -> DataFrame:
        n_query_tiles = _n_tiles(_count_by_cell(probes, n_cells), tile_size)
        n_candidate_tiles = _n_tiles(cell_sizes, tile_size)
        queries = probes.withColumns(
            {
                "shift": _assign_tile(n_query_tiles),
                "band": _explode_tiles(n_candidate_tiles),
            }
        )
        candidates = indexed_vectors.withColumns(
            {
                "shift": _explode_tiles(n_query_tiles),
                "band": _assign_tile(n_candidate_tiles),
            }
        )
        # Re-alias to stop Spark from pruning columns that both sides derive from the same source.
        candidates = candidates.toDF(*candidates.columns)
        tile_keys = ("cell", "shift", "band")
        cogrouped = queries.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
        return cogrouped.applyInPandas(match_queries, _MATCH_SCHEMA)

    probe_lists = materialize(vectors.withColumn("cell", select_probe_cells("vector")))
    first_probes = probe_lists.withColumns(
        {"cell": F.col("cell")[0], "floor": F.lit(-math.inf)}
    )
    # Lower the threshold slightly to keep words that tie with the k-th neighbour after rounding.
    threshold = (F.col("similarity") - 2 * 10.0**-DECIMALS).alias("floor")
    thresholds = (
        _best(search_cells(first_probes), count)
        .where(F.col("place") == count)
        .select("ngram", threshold)
    )
    probe_lists = materialize(
        probe_lists.join(thresholds, "ngram", "left").fillna({"floor": -math.inf})
    )
    return _best(
        search_cells(probe_lists.withColumn("cell", F.explode("cell"))), count
    ).drop("cell")


def _best(matches: DataFrame, count: int) -> DataFrame:
    neighbours = matches.where(F.col("ngram") != F.col("neighbour"))
    neighbours = neighbours.withColumn("similarity", F.round("similarity", DECIMALS))
    top_neighbours = top_n_per_group(
        neighbours, ["ngram"], [F.desc("similarity"), "neighbour"], count
    )
    return top_neighbours.select("ngram", "place", "neighbour", "similarity", "cell")


def _count_by_cell(df: DataFrame, n_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)])


def _n_tiles(counts: np.ndarray, tile_size: int) -> Column:
    return nested_literal((counts // tile_size + 1).tolist(), "array<bigint>")[
        F.col("cell")
    ]


def _assign_tile(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("ngram", "cell"), n_tiles)


def _explode_tiles(n_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_tiles - 1))
