"""Exact Jaccard self-join on word shingles, using T-occurrence search with DivideSkip.

Sets with enough shared shingles to possibly match are partitioned into segments of bounded size,
with similar sets mostly co-located. Each segment holds the posting lists of its members. A set
probes every segment where a member shares one of its shortest lists, so no link is missed.

A large cluster of near-duplicates would make this quadratic. Connected components are therefore
computed within each segment first. Sets that are already connected need no further comparison,
and only the rest are shuffled to other segments. Counting links does require every pair, so each
task computes its overlaps with one matrix product and returns per-set totals instead of pairs.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated
as a single shingle. Null or blank text has no shingles and matches nothing.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import explode_symmetric_pairs
from threadpulse.llm.batches import RaggedArray, from_lists, offsets_to_row_indices
from threadpulse.llm.components import components
from threadpulse.llm.divide_skip import IndexSegment
from threadpulse.llm.frames import (
    join_aggregate,
    n_parts,
    hash_partition_id,
    row_key,
    get_unused_column_name,
    materialize,
)
from threadpulse.llm.shingle_lists import POSTINGS_PER_BUCKET, index_shingles

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Target number of member sets per segment.
SETS_PER_SEGMENT = 256

# Target number of probes per task, as a multiple of the segment size.
_PROBES_PER_MEMBER = 4

# Number of posting lists (matrix columns) per batch when counting links.
_LISTS_PER_BATCH = 1024

_SET_COLUMNS = ("set_id", "n_shingles", "lists", "weights")


def _search_cell(cell: pa.Table, threshold: Fraction, among_members: bool) -> pa.Table:
    """Find links from query sets to segment members, skipping pairs known to be connected."""
    cell = cell.sort_by(
        [(name, "ascending") for name in ("visits", "home", "component", "set_id")]
    )
    n_members = len(cell) - int(cell["visits"].to_numpy().sum())
    set_ids = cell["set_id"].to_numpy()
    sizes = cell["n_shingles"].to_numpy()
    component_ids = cell["component"].to_numpy().copy()
    (list_ids, offsets), (weights, _) = from_lists(cell["lists"]), from_lists(
        cell["weights"]
    )
    member_lists = RaggedArray(list_ids[: offsets[n_members]], offsets[: n_members + 1])
    segment = IndexSegment(
        sizes[:n_members], member_lists, weights[: offsets[n_members]], threshold
    )

    links = []
    for query in range(0 if among_members else n_members, len(cell)):
        candidate_mask = component_ids[:n_members] != component_ids[query]
        candidate_mask[query:] = False
        query_slice = slice(offsets[query], offsets[query + 1])
        for member in segment.search(
            sizes[query], list_ids[query_slice], weights[query_slice], candidate_mask
        ):
            links.append((set_ids[query], set_ids[member]))
            connected_mask = component_ids == component_ids[member]
            candidate_mask &= ~connected_mask[:n_members]
            if among_members:
                component_ids[connected_mask] = component_ids[query]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _compute_overlaps(cell: pa.Table, n_members: int) -> np.ndarray:
    """Count the shingles each probe shares with each member. Members must come first in ``cell``."""
    (list_ids, offsets), (weights, _) = from_lists(cell["lists"]), from_lists(
        cell["weights"]
    )
    shared_lists = np.intersect1d(*np.split(list_ids, [offsets[n_members]]))
    postings = np.flatnonzero(np.isin(list_ids, shared_lists))
    postings = postings[np.argsort(list_ids[postings])]
    rows = offsets_to_row_indices(offsets)[postings]
    weights = weights[postings]
    columns = np.searchsorted(shared_lists, list_ids[postings])
    overlaps = np.zeros((len(cell) - n_members, n_members))
    for start in range(0, len(shared_lists), _LISTS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _LISTS_PER_BATCH]))
        matrix = np.zeros((len(cell), min(_LISTS_PER_BATCH, len(shared_lists) - start)))
        matrix[rows[batch], columns[batch] - start] = weights[batch]
        overlaps += matrix[n_members:] @ np.sign(matrix[:n_members]).T
    return overlaps.astype(np.int64)


def _count_matches_in_cell(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Count linked rows per set, using only links from a probe to a member with a larger id."""
    cell = cell.sort_by("visits")
    n_members = len(cell) - int(cell["visits"].to_numpy().sum())
    members = slice(n_members)
    probes = slice(n_members, None)
    set_ids, sizes, copies = (
        cell[name].to_numpy() for name in ("set_id", "n_shingles", "copies")
    )
    num, den = threshold.as_integer_ratio()
    size_sum = sizes[probes, None].astype(np.int64) + sizes[members]
    is_linked = (num + den) * _compute_overlaps(cell, n_members) >= num * size_sum
    is_linked &= set_ids[probes, None] < set_ids[members]
    counts = np.concatenate([copies[probes] @ is_linked, is_linked @ copies[members]])
    return pa.table([set_ids[counts > 0], counts[counts > 0]], ["set_id", "n_links"])


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The constructor indexes the corpus. Documents with identical shingle sets, such as duplicate
    rows, are indexed as a single set.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
        segment_sets: int = SETS_PER_SEGMENT,
        bucket_postings: int = POSTINGS_PER_BUCKET,
    ):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        self._docs = docs
        self._segment_sets = segment_sets
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._sets, postings = index_shingles(
            docs, n_words, self._threshold, bucket_postings
        )
        self._candidates = materialize(self._linkable_sets(postings), "linkable-sets")
        self._seats = materialize(self._seat_in_segments(), "seats")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (null for an empty set)."""
        return self._sets.select("doc_id", "n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return all linked pairs of distinct sets as ids ``a`` and ``b``. May be very large."""
        pairs = self._search_across(self._all_apart())
        return (
            pairs.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it links to.

        Duplicates are counted without enumerating pairs. Duplicate rows link to each other, and
        rows with no words have no links.
        """
        return self._with_link_counts(self.membership()).select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

        Every row is returned, including duplicates. ``component_id`` is null only if all ids in
        the component are null. Other input columns are not read, and empty input returns no rows.
        """
        component_id = F.col("first.doc_id").alias("component_id")
        return self._with_first().select("doc_id", "n_shingles", component_id)

    def components_and_link_counts(self) -> DataFrame:
        """Return the columns of ``components`` plus ``n_links`` as defined in ``link_counts``."""
        component_id = F.col("first.doc_id").alias("component_id")
        df = self._with_link_counts(self._with_first())
        return df.select("doc_id", "n_shingles", component_id, "n_links")

    def drop_near_copies(self) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each component.

        Ties and duplicate rows resolve to one row, but rows with no words are all kept. Columns
        are unchanged.
        """
        key_col, keep_col, rank_col = (
            get_unused_column_name(self._docs, name)
            for name in ("key", "stays", "place")
        )
        duplicates = self._with_first().filter(F.col("n_rows") > 1)
        keep_flags = duplicates.select("key", F.col("key") == F.col("first.key")).toDF(
            key_col, keep_col
        )
        keep_flags = materialize(keep_flags.distinct(), "near-copies")
        key_window = Window.partitionBy(key_col).orderBy(key_col)
        return (
            self._docs.withColumn(key_col, row_key())
            .join(keep_flags, key_col, "left")
            .filter(F.coalesce(keep_col, F.lit(True)))
            .withColumn(rank_col, F.row_number().over(key_window))
            .filter(F.col(keep_col).isNull() | (F.col(rank_col) == 1))
            .drop(key_col, keep_col, rank_col)
        )

    def _linkable_sets(self, postings: DataFrame) -> DataFrame:
        """Return sets with enough shared shingles, with their lists, ``prefix`` and ``homes``.

        Uses prefix filtering: with posting lists ordered by increasing length, two linked sets
        both have their first common list in their prefix, the part before the last ``threshold``
        fraction of their shingles. ``homes`` holds up to two min-hashes, used as bucket keys.
        """
        num, den = self._threshold.as_integer_ratio()
        by_size_desc = Window.partitionBy("set_id").orderBy(
            F.desc("list_size"), F.desc("list_id")
        )
        suffix_weight = F.sum("weight").over(
            by_size_desc.rowsBetween(Window.unboundedPreceding, 0)
        )
        posting = F.struct("least", "list_id", "weight", "from_here")
        set_postings = F.col("found")
        prefix = F.filter(
            set_postings, lambda x: den * x["from_here"] >= num * F.col("n_shingles")
        )
        return (
            postings.withColumn("from_here", suffix_weight)
            .groupBy("set_id", "n_shingles")
            .agg(
                F.collect_list(posting).alias("found"),
                F.sum("weight").alias("n_shared"),
            )
            .filter(den * F.col("n_shared") >= num * F.col("n_shingles"))
            .select(
                "set_id",
                "n_shingles",
                set_postings["list_id"].alias("lists"),
                set_postings["weight"].alias("weights"),
                prefix.alias("prefix"),
                F.slice(F.sort_array(set_postings["least"]), 1, 2).alias("homes"),
            )
        )

    def _seat_in_segments(self) -> DataFrame:
        """Give each set two segment assignments (``seat``) by min-hash bucket (``home``).

        Oversized buckets are split by salting, with an independent salt for the second assignment.
        """
        min_hashes = F.array(F.element_at("homes", 1), F.element_at("homes", -1))
        assignments = self._candidates.select(
            "set_id", F.posexplode(min_hashes).alias("seat", "home")
        )
        oversized_buckets = (
            assignments.groupBy("home")
            .count()
            .filter(F.col("count") > self._segment_sets)
        )
        n_salts = F.coalesce(F.ceil(F.col("count") / self._segment_sets), F.lit(1))
        n_segments = n_parts(2 * self._candidates.count(), self._segment_sets)
        segment = hash_partition_id(
            n_segments, "home", hash_partition_id(n_salts, "set_id", "seat")
        )
        return (
            join_aggregate(assignments, oversized_buckets, "home", "left")
            .withColumn("segment", segment)
            .drop("count")
        )

    def _search(self, cells: DataFrame, among_members: bool) -> DataFrame:
        threshold = self._threshold
        return cells.groupBy("segment", "shift").applyInArrow(
            lambda cell: _search_cell(cell, threshold, among_members), "a long, b long"
        )

    def _search_within(self) -> DataFrame:
        """Return enough links to span the connected components within each segment."""
        members = self._seats.dropDuplicates(["set_id", "segment"]).drop("seat")
        cells = members.join(
            self._candidates.select(*_SET_COLUMNS), "set_id"
        ).withColumns(
            {"component": F.col("set_id"), "shift": F.lit(0), "visits": F.lit(False)}
        )
        return self._search(cells, among_members=True)

    def _all_apart(self) -> DataFrame:
        """Assign each set to its own singleton component."""
        return self._candidates.select("set_id", "set_id").toDF("node", "component")

    def _search_across(self, known_components: DataFrame) -> DataFrame:
        """Return at least one link for each directly linked pair of ``known_components``."""
        return self._search(
            self._cells_across(self._candidates, known_components), among_members=False
        )

    def _with_link_counts(self, df: DataFrame) -> DataFrame:
        """Add ``n_links`` to a DataFrame with a ``set_id`` column.

        With singleton components, only the largest id in a posting list skips probing. For any
        linked pair, the smaller id therefore always probes the larger one's segment, and the link
        is counted only there.
        """
        threshold = self._threshold
        non_empty = self._sets.filter(F.col("set_id").isNotNull())
        row_counts = materialize(
            non_empty.groupBy("set_id").agg(F.count("*").alias("copies")), "set-sizes"
        )
        cells = self._cells_across(
            self._candidates.join(row_counts, "set_id"), self._all_apart()
        )
        near_match_counts = cells.groupBy("segment", "shift").applyInArrow(
            lambda cell: _count_matches_in_cell(cell, threshold),
            "set_id long, n_links long",
        )
        exact_match_counts = row_counts.filter(F.col("copies") > 1).select(
            "set_id", F.col("copies") - 1
        )
        link_counts = (
            near_match_counts.union(exact_match_counts)
            .groupBy("set_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return join_aggregate(df, link_counts, "set_id", "left").fillna(0, "n_links")

    def _cells_across(
        self, candidates: DataFrame, known_components: DataFrame
    ) -> DataFrame:
        """Build the cells used to search across ``known_components``.

        A cell holds a segment's members and one shard (``shift``) of the probes from other
        components. ``visits`` is true for probe rows.
        """
        sets = materialize(
            candidates.join(self._seats.filter(F.col("seat") == 0), "set_id")
            .join(known_components.toDF("set_id", "component"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id"))
            .drop("homes", "seat"),
            "seated-sets",
        )
        probe_targets = materialize(self._visits(sets), "visits")
        probes_per_shard = _PROBES_PER_MEMBER * self._segment_sets
        shard_counts = probe_targets.groupBy("segment").agg(
            F.ceil(F.count("*") / probes_per_shard).alias("n_shifts")
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("n_shifts") - 1))
        sets = sets.drop("prefix")
        members = sets.join(shard_counts, "segment").withColumn("shift", shard_ids)
        probes = probe_targets.join(shard_counts, "segment").join(
            sets.drop("segment"), "set_id"
        )
        probes = probes.withColumn(
            "shift", hash_partition_id(F.col("n_shifts"), "set_id")
        )
        return members.withColumn("visits", F.lit(False)).unionByName(
            probes.withColumn("visits", F.lit(True))
        )

    def _visits(self, sets: DataFrame) -> DataFrame:
        """Return the segments each set must probe, as ``set_id`` and ``segment`` pairs.

        If two sets in a posting list belong to different components, at least one is outside the
        list's largest component, so sets in that component can skip probing. A set is also pruned
        if its suffix from that list onward has too few shingles to reach the overlap required by
        even the list's smallest set.
        """
        num, den = self._threshold.as_integer_ratio()
        prefix_postings = sets.select(
            "set_id", "n_shingles", "segment", "component", F.inline("prefix")
        )
        multi_component_lists = (
            prefix_postings.groupBy("list_id", "component")
            .agg(F.count("*").alias("n_sets"), F.min("n_shingles").alias("least_size"))
            .groupBy("list_id")
            .agg(
                F.count("*").alias("n_components"),
                F.min("least_size").alias("least_size"),
                F.max(F.struct("n_sets", "component")).alias("largest"),
            )
            .filter(F.col("n_components") > 1)
        )
        size_sum = F.col("n_shingles") + F.col("least_size")
        can_meet_threshold = (num + den) * F.col("from_here") >= num * size_sum
        candidate_postings = join_aggregate(
            prefix_postings, multi_component_lists, "list_id"
        ).filter(can_meet_threshold)
        candidate_postings = materialize(candidate_postings, "contested-lists")
        probes = candidate_postings.filter(
            F.col("component") != F.col("largest.component")
        )
        target_segments = candidate_postings.groupBy("list_id", "segment").agg(
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only"
            )
        )
        return (
            probes.drop("segment")
            .join(target_segments, "list_id")
            .filter(~F.col("only").eqNullSafe(F.col("component")))
            .select("set_id", "segment")
            .distinct()
        )

    def _with_first(self) -> DataFrame:
        """Add each component's canonical row ``first`` (``doc_id``, ``key``) and size ``n_rows``."""
        local_components = components(self._search_within())
        global_components = components(
            self._search_across(local_components).union(local_components)
        ).toDF("set_id", "component")
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "key"
        )
        non_empty = self._sets.filter(F.col("set_id").isNotNull()).join(
            global_components, "set_id", "left"
        )
        non_empty = non_empty.withColumn("component", F.coalesce("component", "set_id"))
        canonical_rows = non_empty.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
        empty = self._sets.filter(F.col("set_id").isNull())
        empty = empty.withColumns({"first": sort_key, "n_rows": F.lit(1)})
        return (
            join_aggregate(non_empty, canonical_rows, "component")
            .drop("component")
            .unionByName(empty)
        )
