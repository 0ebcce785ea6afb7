"""Exact Jaccard similarity self-join on word shingles, using pigeonhole filtering.

1. Identical shingle sets are deduplicated. Segment statistics prune the sets that cannot have a match.
2. Each remaining set is compared with a pivot: the most central set containing a few of its segments. This groups a
   cluster of near-duplicates with about one comparison per set.
3. An index of segments and deletion variants generates all remaining candidate pairs across groups, and a bitmap
   filter prunes most of them.

The overlap of each surviving candidate pair is computed exactly and only once, and no list is ever truncated. Words are
split on ASCII whitespace, with A to Z lowercased. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from ledgermill.functions.columns import alias_columns, coalesce_zero
from ledgermill.llm.batches import (
    build_list_array,
    prepare_workers,
    stage_arrow_results,
    with_arrow_columns,
)
from ledgermill.llm.frames import text_or_empty, with_column_computed_once
from ledgermill.llm.leaders import MAX_BROADCAST_ROWS, keep_representatives, row_key
from ledgermill.llm.segment_census import SegmentStats, compute_segment_stats
from ledgermill.llm.segment_index import (
    ProbePlan,
    build_index_entries,
    stage_for_skew_join,
)
from ledgermill.llm.set_bitmaps import with_bitmaps
from ledgermill.llm.shingle_segments import SizeBands, ShingleSets
from ledgermill.plans.components import connected_components
from ledgermill.plans.staging import StagedFrame, stage_as_table
from ledgermill.plans.top_rows import first_per_key

_PIVOT_SEGMENTS = 8
_DIGEST_COLUMNS = ["digest", "digest_rest"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches ``documents`` (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text shorter than one shingle becomes a single shingle of all its words. Null or blank text has no shingles and
    matches nothing. Every row counts as a document, even if its id is null or duplicated. Other columns are ignored,
    and empty input gives empty results. The join is computed lazily on first use and cached.
    """

    documents: DataFrame
    words_per_shingle: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words_per_shingle < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
            )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for every row.

        ``component_id`` is the smallest id in the row's connected component, and ``copy_of`` the smallest id with an
        identical shingle set. Both include the row's own id, and are null only if all of those ids are null.
        """
        id_columns = {
            "component_id": col("leader.doc_id"),
            "copy_of": col("first.doc_id"),
        }
        return self._classified.select(
            "row.doc_id", col("size").alias("n_shingles"), *alias_columns(id_columns)
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matching pairs of distinct sets.

        Sets are identified by their ``copy_of`` id. Unlike :meth:`components`, both the cost and the output are
        quadratic in the size of a near-duplicate cluster.
        """
        sets = self._open_sets(self._nodes.withColumn("group", col("node")))
        probe_plan = self._probes(
            build_index_entries(sets, self._bands, deletions=True), sets
        )
        links = self._verified(probe_plan.candidates(), sets)
        id_columns = {
            "left_id": least("a_id", "b_id"),
            "right_id": greatest("a_id", "b_id"),
        }
        return links.select(*alias_columns(id_columns), "similarity")

    def deduplicated(self) -> DataFrame:
        """Return one input row per component: the one with the smallest id, kept once even if it is duplicated."""
        return keep_representatives(
            self.documents, self._classified, MAX_BROADCAST_ROWS
        )

    @cached_property
    def _bands(self) -> SizeBands:
        return SizeBands(self.percent)

    @cached_property
    def _texts(self) -> DataFrame:
        return self.documents.select(
            row_key().alias("row"), text_or_empty("text").cast("binary").alias("text")
        )

    @cached_property
    def _census(self) -> SegmentStats:
        prepare_workers(self.documents.sparkSession)
        return compute_segment_stats(self._texts, self.words_per_shingle, self._bands)

    @cached_property
    def _distinct(self) -> StagedFrame:
        """Each distinct set's ``first`` row and ``node`` id, which is null if segment statistics rule out a match."""
        sets = self._census.rows.filter(col("size") > 0).groupBy(
            *_DIGEST_COLUMNS, "size", "own_slack", "lower_slack"
        )
        sets = sets.agg(F.min("row").alias("first"), F.count("*").alias("copies"))
        stats_df = sets.join(
            self._census.private, col("digest").bitwiseAND(~1) == col("owner"), "left"
        )
        is_isolated = (coalesce_zero("own") > col("own_slack")) & (
            coalesce_zero("lower") > col("lower_slack")
        )
        columns = {
            "node": when(~is_isolated, monotonically_increasing_id()),
            # The original in a near-duplicate cluster has the fewest unique segments, and often the most exact copies.
            "oddness": (coalesce_zero("own") + 1 / col("copies")) / col("size"),
        }
        distinct_df = stats_df.select(
            *_DIGEST_COLUMNS, "first", "size", "own_slack", *alias_columns(columns)
        )
        total_steps = coalesce_zero(
            F.sum(when(isnotnull("node"), col("own_slack") + 1))
        )
        return stage_as_table(distinct_df, nodes=F.count("node"), steps=total_steps)

    @cached_property
    def _nodes(self) -> DataFrame:
        nodes = self._distinct.frame.filter(isnotnull("node"))
        return nodes.select(col("first").alias("row"), "node", "size", "oddness")

    @cached_property
    def _sets(self) -> DataFrame:
        words_per_shingle = self.words_per_shingle

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            sets = ShingleSets.of_texts(texts, words_per_shingle)
            return [build_list_array(sets.shingles.view(np.int64), sets.sizes)]

        texts_df = first_per_key(
            self._texts.join(self._per_node(self._nodes), "row"), ["node"], ["node"]
        )
        sets = with_arrow_columns(
            texts_df, [col("text")], "shingles array<long>", compute_shingles
        )
        return stage_arrow_results(
            sets.select("node", "row.doc_id", "size", "shingles")
        ).frame

    @cached_property
    def _classified(self) -> DataFrame:
        """Each ``row`` with the ``first`` row of its set and its component's representative, ``leader``."""
        groups = self._connected_groups()
        representatives = groups.groupBy("group").agg(F.min("row").alias("leader"))
        assignments = groups.join(self._per_node(representatives), "group").select(
            col("row").alias("first"), "leader"
        )
        sets = self._distinct.frame.join(
            self._per_node(assignments), "first", "left"
        ).select(*_DIGEST_COLUMNS, "first", "leader")
        columns = {
            "first": coalesce("first", "row"),
            "leader": coalesce("leader", "first", "row"),
        }
        return self._census.rows.join(sets, _DIGEST_COLUMNS, "left").select(
            "row", "size", *alias_columns(columns)
        )

    def _connected_groups(self) -> DataFrame:
        """Return the nodes with a ``group`` column that identifies their connected component."""
        pivot_pairs = stage_as_table(self._pivot_candidates()).frame
        pivot_links = stage_as_table(
            self._verified(pivot_pairs, self._sets).select("a", "b", "oddness")
        ).frame
        best_pivots = pivot_links.groupBy(col("b").alias("node")).agg(
            F.min(struct("oddness", "a"))["a"].alias("group")
        )
        groups = self._nodes.join(self._per_node(best_pivots), "node", "left")
        groups = stage_as_table(
            groups.withColumn("group", coalesce("group", "node"))
        ).frame
        pruned_sets, checked_pairs = self._open_sets(groups), pivot_pairs.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )

        def verify_and_merge(
            candidates: DataFrame, current_groups: DataFrame
        ) -> DataFrame:
            nonlocal checked_pairs
            new_pairs = stage_as_table(
                candidates.join(checked_pairs, ["a", "b"], "left_anti")
            ).frame
            matches, checked_pairs = self._verified(
                new_pairs, pruned_sets
            ), checked_pairs.union(new_pairs)
            return self._merged(
                current_groups,
                matches.select("a", "b").union(pivot_links.select("a", "b")),
            )

        probe_plan, previous_cost = (
            self._probes(
                build_index_entries(pruned_sets, self._bands, deletions=True),
                pruned_sets,
            ),
            inf,
        )
        # Probing is expensive while a cluster spans many groups. Merge them in trial rounds until the cost levels off.
        for seed in count():
            if (
                probe_plan.cost <= self._distinct.metrics["steps"]
                or probe_plan.cost > 0.9 * previous_cost
            ):
                break
            groups = verify_and_merge(probe_plan.trial_candidates(seed), groups)
            regrouped_sets = pruned_sets.drop("group").join(
                self._per_node(groups.select("node", "group")), "node"
            )
            previous_cost, probe_plan = probe_plan.cost, self._probes(
                probe_plan.entries, regrouped_sets
            )
        return verify_and_merge(probe_plan.candidates(), groups)

    def _pivot_candidates(self) -> DataFrame:
        """Pair each set ``b`` with the most central set ``a`` for each leading segment, and ``a``'s ``oddness``."""
        entries = build_index_entries(
            self._sets, self._bands, deletions=False, first_segments=_PIVOT_SEGMENTS
        )
        entries = stage_for_skew_join(
            entries.join(self._per_node(self._nodes), "node").select(
                "node", "oddness", "signature"
            )
        )
        most_central = F.min(struct("oddness", "node"))
        pivots = entries.groupBy("signature").agg(
            most_central.alias("pivot"), F.count("*").alias("n")
        )
        hits = entries.join(
            stage_for_skew_join(pivots.filter("n > 1")), "signature"
        ).filter(col("node") != col("pivot.node"))
        hit_counts = hits.groupBy(
            col("pivot.node").alias("a"), col("node").alias("b"), "pivot.oddness"
        ).count()
        # A single shared segment is usually empty or boilerplate. The full index still finds any true match later.
        return hit_counts.filter(col("count") > 1).drop("count")

    def _open_sets(self, groups: DataFrame) -> DataFrame:
        """Prune each set to the shingles that also occur outside its group, dropping sets with too few to match."""
        grouped_sets = self._sets.join(self._per_node(groups), "node")
        exploded_df = grouped_sets.select(
            "node", "group", explode("shingles").alias("shingle")
        )
        shingle_stats = exploded_df.groupBy("shingle").agg(
            (F.min("group") != F.max("group")).alias("several")
        )
        cross_group_df = exploded_df.join(
            stage_for_skew_join(shingle_stats.filter("several")), "shingle", "left_semi"
        ).select("node", "shingle")
        sets = cross_group_df.groupBy("node").agg(
            collect_list("shingle").alias("shingles")
        )
        sets = sets.join(self._per_node(groups), "node").select(
            "node", "row.doc_id", "size", "shingles", "group"
        )
        return stage_as_table(
            sets.filter(
                100 * size("shingles").cast("long") >= self.percent * col("size")
            )
        ).frame

    def _probes(self, entries: DataFrame, pruned_sets: DataFrame) -> ProbePlan:
        mismatch_cost = 100 + self.percent
        budget = (
            col("size") * (100 - self.percent)
            - (col("size") - col("held")) * mismatch_cost
        )
        group_sizes = self._per_node(
            pruned_sets.groupBy("group").agg(F.count("*").alias("group_size"))
        )
        members = with_bitmaps(
            pruned_sets.select("node", "group", "size", "shingles"), self.percent
        )
        members = stage_arrow_results(
            members.withColumn("budget", budget).join(group_sizes, "group")
        )
        return ProbePlan(entries, members, mismatch_cost, self._per_node)

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) that meet the threshold, with their document ids and ``similarity``."""
        pairs = candidates
        sets = sets.select("node", "doc_id", "size", "shingles")
        for side in ("a", "b"):
            pairs = pairs.join(
                sets.toDF(side, f"{side}_id", f"{side}_size", f"{side}_set"), side
            )
        pairs = with_column_computed_once(
            pairs, "shared", size(array_intersect("a_set", "b_set")).cast("long")
        )
        union_size = col("a_size") + col("b_size") - col("shared")
        matches = pairs.filter(100 * col("shared") >= self.percent * union_size)
        return matches.select(
            *candidates.columns,
            "a_id",
            "b_id",
            (col("shared") / union_size).alias("similarity"),
        )

    def _merged(self, groups: DataFrame, links: DataFrame) -> DataFrame:
        """Merge the groups whose nodes are connected by ``links``."""
        for side in ("a", "b"):
            links = links.join(
                self._per_node(
                    groups.select("node", "group").toDF(side, f"group_{side}")
                ),
                side,
            )
        components = connected_components(links, "group_a", "group_b").toDF(
            "group", "component"
        )
        merged_df = groups.join(self._per_node(components), "group", "left")
        return stage_as_table(
            merged_df.withColumn("group", coalesce("component", "group")).drop(
                "component"
            )
        ).frame

    def _per_node(self, lookup_df: DataFrame) -> DataFrame:
        """Broadcast a lookup table of at most one narrow row per node, or stage it for a skew join if too large."""
        return (
            broadcast(lookup_df)
            if self._distinct.metrics["nodes"] <= MAX_BROADCAST_ROWS
            else stage_for_skew_join(lookup_df)
        )
