"""Approximate nearest neighbour search by maximum inner product, with learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is
trained to predict them. Every row is indexed in its most probable partition. A query probes its
most probable partitions and ranks their rows exactly. The probe count is calibrated on recall.

Rows have a ``vec_id`` and an ``embedding``. Those with a null id, or a vector that is null, empty,
zero or has a null or non-finite component, are excluded. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadpulse.llm.batches import from_lists, lengths_to_offsets, to_lists
from threadpulse.llm.frames import (
    n_parts,
    hash_partition_id,
    sample_by_hash,
    materialize,
)
from threadpulse.llm.router import PartitionRouter, normalize_vectors

log = logging.getLogger(__name__)

# Maximum sample size for learning the partitions. The sample is broadcast to every executor.
SAMPLE_ROWS = 16_384

# Maximum number of queries used to measure recall against all rows.
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.95

# Approximate number of indexed rows, and of queries, that one task ranks at a time.
CELL_ROWS = 4096

_GRAPH_DEGREE = 10
_MIN_SAMPLES_PER_PARTITION = 16
_QUERIES_PER_BATCH = 256

_VECTORS_SCHEMA = "vec_id long, vector array<double>"
_HITS_SCHEMA = "query_id long, query_key long, hits array<struct<vec_id: long, score: double, part: long>>"


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for rows with a valid id and embedding."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    df = df.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=n_dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :n_dimensions]


def _rank_top_k(
    queries: pa.Table, candidates: pa.Table, n_dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` ``hits`` among the candidates for each query.

    Matrix multiplication may round equal scores differently, so it is only used to shortlist
    candidates within a tolerance. The final scores are summed in a fixed order.
    """
    ids = candidates["vec_id"].to_numpy()
    partitions = candidates["part"].to_numpy()
    vectors = np.ascontiguousarray(_to_matrix(candidates["vector"], n_dimensions).T)
    for batch in queries.to_batches(_QUERIES_PER_BATCH):
        query_vectors = _to_matrix(batch["vector"], n_dimensions)
        is_not_self = batch["vec_id"].to_numpy()[:, None] != ids
        approx_scores = np.where(is_not_self, query_vectors @ vectors, -np.inf)
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        tolerance = 1e-9 * (np.abs(query_vectors) @ np.abs(vectors).max(axis=1))
        query_idx, row_idx = np.nonzero(
            is_not_self & (approx_scores >= (kth_score - tolerance)[:, None])
        )
        scores = np.zeros(len(row_idx))
        for query_values, row_values in zip(query_vectors.T, vectors):
            scores += query_values[query_idx] * row_values[row_idx]

        order = np.lexsort((ids[row_idx], -scores, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [ids[row_idx[order]], scores[order], partitions[row_idx[order]]]
        hits = pa.StructArray.from_arrays(columns, ["vec_id", "score", "part"])
        hits = to_lists(
            hits,
            lengths_to_offsets(np.bincount(query_idx[order], minlength=len(batch))),
        )
        columns = [batch["vec_id"], batch["query_key"], hits]
        yield pa.record_batch(columns, ["query_id", "query_key", "hits"])


def _best(hits: DataFrame, k: int) -> DataFrame:
    """Return one row for each of a query's top ``k`` hits, with its ``rank``."""
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        hits.select("query_id", "query_key", F.inline("hits"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
    )


def _prune_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors tie, so only their ``k`` smallest ids are needed, plus one in case the query
    has one of those ids. Without pruning, a whole group of duplicates would be compared with each
    query in that group.
    """
    id_window = Window.partitionBy("part", "vector").orderBy("vec_id")
    occurrences = F.sequence(F.lit(1), F.least("count", F.lit(k)))
    return (
        df.groupBy("vec_id", "part", "vector")
        .count()
        .withColumn("place", F.dense_rank().over(id_window))
        .where(F.col("place") <= k + 1)
        .withColumn("occurrence", F.explode(occurrences))
        .select(df.columns)
    )


def _sample_vectors(df: DataFrame, n: int, seed: int) -> pa.Table:
    return sample_by_hash(df, n, F.lit(seed), "vec_id", "vector").toArrow()


def _build_neighbour_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Return the indices of each sample row's nearest neighbours by cosine similarity."""
    degree = min(_GRAPH_DEGREE + 1, len(sample))
    sample_bc = spark.sparkContext.broadcast(
        normalize_vectors(sample).astype(np.float32)
    )

    def find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                nodes = batch["id"][start : start + _QUERIES_PER_BATCH].to_numpy()
                indices = np.argpartition(
                    sample_bc.value[nodes] @ sample_bc.value.T, -degree, axis=1
                )
                columns = [np.repeat(nodes, degree), indices[:, -degree:].ravel()]
                yield pa.record_batch(columns, ["node", "neighbour"])

    edges = (
        spark.range(len(sample))
        .mapInArrow(find_neighbours, "node long, neighbour long")
        .toArrow()
    )
    return edges.sort_by("node")["neighbour"].to_numpy().reshape(-1, degree)


class LearnedIndex:
    """Vector index that assigns every valid row to a partition using a trained classifier."""

    def __init__(
        self, embeddings: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ):
        valid_df = select_valid_vectors(embeddings)
        self._seed = seed
        self.n_rows, n_dimensions = valid_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        sampled_vectors = _sample_vectors(valid_df, sample_rows, seed)["vector"]
        n_dimensions = n_dimensions or 1
        sample = (
            _to_matrix(sampled_vectors, n_dimensions)
            if len(sampled_vectors)
            else np.ones((1, n_dimensions))
        )
        target_partitions = min(
            math.sqrt(self.n_rows), len(sample) / _MIN_SAMPLES_PER_PARTITION
        )
        n_levels = int(math.log2(max(target_partitions, 1)))
        graph = _build_neighbour_graph(valid_df.sparkSession, sample)
        self.router = router = PartitionRouter(sample, graph, n_levels, seed)

        def assign_partitions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partitions = router.home(
                    _to_matrix(batch["vector"], router.n_dimensions)
                )
                yield batch.append_column("part", pa.array(partitions))

        self.rows = materialize(
            valid_df.mapInArrow(assign_partitions, f"{_VECTORS_SCHEMA}, part long"),
            "vector-index",
        )

    def _count_by_part(self, df: DataFrame) -> np.ndarray:
        counts = np.zeros(self.router.n_parts, np.int64)
        for partition, count in df.groupBy("part").count().collect():
            counts[partition] = count
        return counts

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> int:
        """Estimate the minimum probe count for ``recall`` by brute force on sampled queries."""
        query_sample = _sample_vectors(
            _deduplicate_queries(queries), CALIBRATION_QUERIES, self._seed + 1
        )
        n_dimensions = self.router.n_dimensions

        def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rank_top_k(query_sample, pa.table(batch), n_dimensions, k)

        ground_truth = (
            _best(self.rows.mapInArrow(search_exact, _HITS_SCHEMA), k)
            .select("query_key", "part")
            .collect()
        )
        if not ground_truth:
            return 1
        probe_ranks = np.argsort(
            self.router.routes(_to_matrix(query_sample["vector"], n_dimensions)), axis=1
        )
        probe_ranks = dict(zip(query_sample["query_key"].to_pylist(), probe_ranks))
        required_probes = [
            probe_ranks[query_key][partition] + 1
            for query_key, partition in ground_truth
        ]
        n_probes = int(np.quantile(required_probes, recall, method="higher"))
        measured_recall = np.mean(np.array(required_probes) <= n_probes)
        log.info(
            "recall is %.3f with %d of %d parts",
            measured_recall,
            n_probes,
            self.router.n_parts,
        )
        return n_probes

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int | None = None,
        cell_rows: int = CELL_ROWS,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each query's top ``k``.

        Ties go to the smaller id. Rows with the query's own id are excluded, each occurrence of a
        duplicate row is a separate candidate, and queries are deduplicated. A query probes more
        than ``n_probes`` partitions if those contain too few rows.
        """
        n_probes = n_probes or self.probes_for(queries, k)
        candidates = materialize(_prune_duplicate_vectors(self.rows, k), "contenders")
        router = self.router
        partition_sizes = self._count_by_part(candidates)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partitions = router.routes(
                    _to_matrix(batch["vector"], router.n_dimensions)
                )
                sizes = partition_sizes[partitions]
                needs_more_rows = np.cumsum(sizes, axis=1) - sizes <= 2 * k
                probe_mask = (sizes > 0) & (
                    (np.arange(router.n_parts) < n_probes) | needs_more_rows
                )
                yield batch.append_column(
                    "parts",
                    to_lists(
                        partitions[probe_mask], lengths_to_offsets(probe_mask.sum(1))
                    ),
                )

        schema = f"{_VECTORS_SCHEMA}, query_key long, parts array<long>"
        routed_queries = materialize(
            _deduplicate_queries(queries).mapInArrow(route_queries, schema),
            "routed-queries",
        )
        probes = routed_queries.withColumn("part", F.explode("parts")).drop("parts")

        def get_bucket_count(counts: np.ndarray) -> Column:
            return F.lit([n_parts(int(count), cell_rows) for count in counts])[
                F.col("part")
            ]

        # Bucket each partition's rows ("slice") and queries ("shift"); each bucket pair is a cell.
        n_row_buckets = get_bucket_count(partition_sizes)
        n_query_buckets = get_bucket_count(self._count_by_part(probes))
        candidates = candidates.withColumn(
            "slice", hash_partition_id(n_row_buckets, "vec_id")
        )
        candidates = candidates.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), n_query_buckets - 1))
        )
        probes = probes.withColumn(
            "shift", hash_partition_id(n_query_buckets, "query_key")
        )
        probes = probes.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), n_row_buckets - 1))
        )

        def rerank(cell: pa.Table) -> pa.Table:
            is_query = cell["query_key"].is_valid()
            candidates = cell.filter(pc.invert(is_query))
            hits = (
                _rank_top_k(cell.filter(is_query), candidates, router.n_dimensions, k)
                if len(candidates)
                else []
            )
            return pa.Table.from_batches(hits, hits_schema)

        hits_schema = to_arrow_schema(StructType.fromDDL(_HITS_SCHEMA))
        cells = candidates.unionByName(probes, allowMissingColumns=True).groupBy(
            "part", "slice", "shift"
        )
        top_hits = _best(cells.applyInArrow(rerank, _HITS_SCHEMA), k)
        return top_hits.select("query_id", "rank", "vec_id", "score")


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        select_valid_vectors(queries)
        .distinct()
        .withColumn("query_key", F.xxhash64("vec_id", "vector"))
    )
