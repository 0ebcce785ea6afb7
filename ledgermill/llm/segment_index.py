"""Inverted index of segments and their one-deletion neighbourhoods, with a cost-based probe plan that misses no match.

Sets belong to *groups* that are known to be connected, so only matches in other groups are needed. Shingles that occur
in no other group are guaranteed differences. They are dropped, and what remains of a set's share of the slack is its
*budget*. Two matching sets differ by at most the sum of their budgets, and the one with the smaller budget probes.

Looking up a segment among whole segments (step 1) finds all sets that are identical in that segment. Also allowing one
deletion (step 2) finds those that differ by one shingle. A set missed by n steps differs by at least n shingles. Each
set therefore runs its cheapest steps first, and each later step only against sets with enough budget to have been
missed so far.

Texts generated from one template have no cheap steps, because all their posting lists are long. Such lists are split
into blocks of sets, and the index determines which blocks to compare. Each pair of blocks is compared once using
bitmaps, and only the pairs of sets that pass this filter are materialized as rows.
"""

from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from ledgermill.functions.columns import alias_columns, coalesce_zero
from ledgermill.llm.batches import slices
from ledgermill.llm.set_bitmaps import (
    MEMBER_COLUMNS,
    is_candidate_pair,
    find_candidate_pairs,
)
from ledgermill.llm.shingle_segments import SizeBands, ShingleSets
from ledgermill.plans.joins import LookupJoiner, lookup_join
from ledgermill.plans.staging import StagedFrame, stage_as_table

# Posting lists with at most this many sets are joined directly with their lookups, without blocking.
SHORT_LIST = 64
# A block holds about BLOCK_SETS sets, or fewer if their bitmaps would exceed BLOCK_WORDS words in total.
BLOCK_SETS, BLOCK_WORDS = 512, 2**14

_POSTING_BYTES = 48
_NO_HOT_KEY = -1
_POSTING_LIST_KEY = ["signature", "is_whole"]
_BUDGET_LEVEL_KEY = [*_POSTING_LIST_KEY, "budget"]


def build_index_entries(
    sets: DataFrame, bands: SizeBands, *, deletions: bool, first_segments: float = inf
) -> DataFrame:
    """Return one row per segment of each ``node``'s ``shingles``, and optionally one per deletion variant.

    Bands are determined by the set's ``size``. ``segments`` is the segment count in its own or the ``lower`` band.
    """

    def explode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            for lower in (False, True):
                band = bands.band(batch["size"].to_numpy(), lower)
                segments = bands.segments(
                    ShingleSets.of_lists(batch["shingles"]), band, deletions=deletions
                )
                entries = {
                    "node": batch["node"].take(segments.row),
                    "lower": np.full(len(segments.row), lower),
                    "segments": bands.segment_count(band)[segments.row],
                    "segment": segments.number,
                    "signature": segments.signature,
                    "is_whole": segments.is_whole,
                }
                yield pa.record_batch(entries).filter(segments.number < first_segments)

    schema = "node long, lower boolean, segments long, segment long, signature long, is_whole boolean"
    return sets.select("node", "size", "shingles").mapInArrow(explode_segments, schema)


def stage_for_skew_join(df: DataFrame) -> DataFrame:
    """Stage the smaller side of a join. Adaptive execution splits a hot key only if neither side is an aggregate."""
    return stage_as_table(df).frame


class ProbePlan:
    """The index lookups required for each set. ``cost`` estimates how many postings they read.

    ``members`` describes each ``node`` of the entries as in :mod:`set_bitmaps`, and adds its ``group_size``. Only sets
    with a non-negative budget are indexed, since the others are always on the probe side. ``prepare_lookup`` prepares
    a narrow per-node table for use in a lookup join.
    """

    def __init__(
        self,
        entries: DataFrame,
        members: StagedFrame,
        unit: int,
        prepare_lookup: Callable[[DataFrame], DataFrame],
    ):
        self._members = members
        self._unit = unit
        self._per_node = prepare_lookup
        node_attributes = prepare_lookup(
            members.frame.select("node", "group", "group_size", "budget")
        )
        list_lengths = stage_for_skew_join(
            _compute_posting_list_lengths(entries.join(node_attributes, "node"))
        )
        shared_entries = stage_as_table(entries.join(list_lengths, "signature")).frame
        self.entries = shared_entries.select(entries.columns)
        self._postings = (
            self.entries.select(*_POSTING_LIST_KEY, "node")
            .join(node_attributes, "node")
            .filter(col("budget") >= 0)
        )

        group_bounds = {"first_group": F.min("group"), "last_group": F.max("group")}
        budget_levels = self._postings.groupBy(*_BUDGET_LEVEL_KEY).agg(
            _posting_list_stats(lit(True)).alias("length"), *alias_columns(group_bounds)
        )
        lookups = _select_cheapest_lookups(
            shared_entries.join(node_attributes, "node"), unit
        )
        has_other_groups = (col("first_group") != col("group")) | (
            col("last_group") != col("group")
        )
        probes = lookups.join(budget_levels, _POSTING_LIST_KEY).filter(
            (col("budget") >= col("least_budget")) & has_other_groups
        )
        probes = probes.select(
            "node",
            "group",
            *_BUDGET_LEVEL_KEY,
            "length.sets",
            _estimate_lookup_cost(col("length")).alias("cost"),
        )
        staged = stage_as_table(
            probes,
            cost=coalesce_zero(F.sum("cost")),
            longest=coalesce_zero(F.max("sets")),
        )
        self._visits = staged.frame
        self._longest_list = staged.metrics["longest"]
        self.cost: float = staged.metrics["cost"]

    def candidates(self) -> DataFrame:
        """Return all cross-group pairs (``a``, ``b``) that match in a lookup and pass the bitmap filter."""
        probe_joiner = LookupJoiner(
            self._visits.filter(col("sets") <= SHORT_LIST).select(
                *_BUDGET_LEVEL_KEY, "node", "group"
            ),
            _BUDGET_LEVEL_KEY,
        )
        postings = self._postings.select(
            *_BUDGET_LEVEL_KEY,
            col("node").alias("other"),
            col("group").alias("other_group"),
        )
        matches = probe_joiner.join_sized(
            postings, self.entries.count() * _POSTING_BYTES
        ).filter("group != other_group")
        pairs = self._not_ruled_out(_distinct_pairs(matches, "other"))
        return (
            pairs.union(self._pairs_of_long_lists()).distinct()
            if self._longest_list > SHORT_LIST
            else pairs
        )

    def trial_candidates(self, seed: int) -> DataFrame:
        """Like :meth:`candidates`, but use one pivot per posting list: the largest budget, with ties broken by ``seed``."""
        pivot = min_by(struct("node", "group"), xxhash64(lit(seed), "node")).alias(
            "pivot"
        )
        matches = self._visits.join(
            stage_for_skew_join(self._postings.groupBy(*_BUDGET_LEVEL_KEY).agg(pivot)),
            _BUDGET_LEVEL_KEY,
        )
        matches = matches.filter(col("group") != col("pivot.group")).groupBy(
            "node", *_POSTING_LIST_KEY
        )
        return self._not_ruled_out(
            _distinct_pairs(
                matches.agg(max_by("pivot.node", "budget").alias("other")), "other"
            )
        )

    def _not_ruled_out(self, pairs: DataFrame) -> DataFrame:
        members = self._members.frame.select("node", struct("budget", "held", "bitmap"))
        for join_key in ("a", "b"):
            pairs = pairs.join(members.toDF(join_key, f"{join_key}_member"), join_key)
        return pairs.filter(
            is_candidate_pair(col("a_member"), col("b_member"), self._unit)
        ).select("a", "b")

    def _pairs_of_long_lists(self) -> DataFrame:
        """Find candidate pairs by comparing each block that probes a long posting list with each block indexed in it.

        Blocks of the same large group (``crowd``) are not compared. A block is joined to the other crowds in a list
        before they are expanded into blocks, so the blocks of its own crowd are never read.
        """
        probes = self._visits.filter(col("sets") > SHORT_LIST).select(
            *_BUDGET_LEVEL_KEY, "node", "sets"
        )
        postings = lookup_join(
            self._postings.select(*_BUDGET_LEVEL_KEY, "node"),
            probes.drop("node").distinct(),
            _BUDGET_LEVEL_KEY,
        )
        list_nodes = probes.withColumn("visits", lit(True)).unionByName(
            postings.withColumn("visits", lit(False))
        )
        list_nodes = stage_as_table(list_nodes).frame
        block_members = self._in_blocks(list_nodes)
        list_blocks = list_nodes.join(
            self._per_node(block_members.select("node", "crowd", "block")), "node"
        )
        list_blocks = stage_as_table(
            list_blocks.select(
                *_BUDGET_LEVEL_KEY, "visits", "crowd", "block"
            ).distinct()
        ).frame

        indexed_blocks = (
            list_blocks.filter(~col("visits"))
            .drop("visits")
            .toDF(*_BUDGET_LEVEL_KEY, "host_crowd", "host")
        )
        matches = list_blocks.filter("visits").join(
            stage_for_skew_join(indexed_blocks.drop("host").distinct()),
            _BUDGET_LEVEL_KEY,
        )
        matches = matches.filter(
            (col("crowd") == _NO_HOT_KEY) | (col("crowd") != col("host_crowd"))
        )
        block_pairs = _distinct_pairs(
            matches.join(
                indexed_blocks, [*_BUDGET_LEVEL_KEY, "host_crowd"]
            ).withColumnRenamed("block", "node"),
            "host",
        )

        blocks = stage_as_table(
            block_members.groupBy("block").agg(
                collect_list(struct(*MEMBER_COLUMNS)).alias("members")
            )
        ).frame
        for join_key, side in (("a", "left"), ("b", "right")):
            block_pairs = block_pairs.join(blocks.toDF(join_key, side), join_key)
        return find_candidate_pairs(block_pairs, self._unit)

    def _in_blocks(self, list_nodes: DataFrame) -> DataFrame:
        """Assign each member a ``block``, and a ``crowd`` if its group has more than ``SHORT_LIST`` sets.

        The sets in a block share either a crowd or their longest posting list, which keeps block comparisons few.
        """
        longest_lists = list_nodes.groupBy("node").agg(
            F.max(struct("sets", "signature"))["signature"].alias("longest")
        )
        hot_group = when(col("group_size") > SHORT_LIST, col("group"))
        blocking_key = xxhash64(coalesce(hot_group, "longest"), size("bitmap"))
        keyed_members = self._members.frame.join(longest_lists, "node").withColumn(
            "shelf", blocking_key
        )
        keyed_members = stage_as_table(
            keyed_members.withColumn("crowd", coalesce(hot_group, lit(_NO_HOT_KEY)))
        ).frame
        num_blocks = ceil(
            F.sum(greatest(lit(1 / BLOCK_SETS), size("bitmap") / BLOCK_WORDS))
        ).alias("blocks")
        with_block_counts = keyed_members.join(
            self._per_node(keyed_members.groupBy("shelf").agg(num_blocks)), "shelf"
        )
        return with_block_counts.select(
            *MEMBER_COLUMNS,
            "crowd",
            xxhash64("shelf", pmod(F.hash("node"), "blocks")).alias("block"),
        )


def _distinct_pairs(matches: DataFrame, other_col: str) -> DataFrame:
    return matches.select(
        least("node", other_col).alias("a"), greatest("node", other_col).alias("b")
    ).distinct()


def _posting_list_stats(is_included: Column) -> Column:
    """Aggregate a posting list into its set count, approximate group count and maximum budget."""
    stats = {
        "sets": count_if(is_included),
        "groups": F.sum(when(is_included, 1 / col("group_size"))),
        "budget": F.max(when(is_included, col("budget"))),
    }
    return struct(*alias_columns(stats))


def _estimate_lookup_cost(length: Column) -> Column:
    """Estimate the postings read. Only sets in excess of the probing group's size are sure to be from other groups."""
    return length["groups"] + greatest(length["sets"] - col("group_size"), lit(0))


def _compute_posting_list_lengths(entries: DataFrame) -> DataFrame:
    """Return ``wholes`` and ``variants`` posting list statistics for each signature that could match across groups."""
    is_indexed = col("budget") >= 0
    is_whole = col("is_whole")
    lengths = {
        "wholes": _posting_list_stats(is_indexed & is_whole),
        "variants": _posting_list_stats(is_indexed & ~is_whole),
    }
    can_match = (
        (F.min("group") != F.max("group")) & bool_or(is_whole) & bool_or(is_indexed)
    )
    return (
        entries.groupBy("signature")
        .agg(can_match.alias("matters"), *alias_columns(lengths))
        .filter("matters")
        .drop("matters")
    )


def _select_cheapest_lookups(entries: DataFrame, unit: int) -> DataFrame:
    """Return each lookup with the ``least_budget`` a match needs in order to be missed by all the set's cheaper steps.

    Steps that match no other group cost nothing and have no entries. A segment's second step never precedes its first.
    """

    def build_lookup(kind: str, condition: Column) -> Column:
        fields = {
            "is_whole": lit(kind == "wholes"),
            "cost": _estimate_lookup_cost(col(kind)),
            "most_budget": col(kind)["budget"],
        }
        return when(
            condition & (fields["most_budget"] >= F.abs("budget")),
            struct("signature", *alias_columns(fields)),
        )

    is_whole = col("is_whole")
    steps = {
        "step_1": build_lookup("wholes", is_whole),
        "step_2": coalesce(
            build_lookup("variants", is_whole), build_lookup("wholes", ~is_whole)
        ),
    }
    step_costs = {
        "step_1": F.sum("step_1.cost"),
        "step_2": greatest(F.sum("step_1.cost"), F.sum("step_2.cost")),
    }
    step_structs = (
        struct(
            *alias_columns(
                {
                    "step": lit(step),
                    "price": step_costs[step],
                    "lookups": collect_list(step),
                }
            )
        )
        for step in steps
    )
    cost_desc_window = Window.partitionBy("node", "lower").orderBy(
        desc("price"), "segment", desc("step")
    )
    num_cheaper_steps = 2 * col("segments") - row_number().over(cost_desc_window)
    segment_key = [
        "node",
        "group",
        "group_size",
        "budget",
        "lower",
        "segments",
        "segment",
    ]
    return (
        entries.select(*segment_key, *alias_columns(steps))
        .dropna("all", subset=list(steps))
        .repartition("node")
        .groupBy(*segment_key)
        .agg(array(*step_structs).alias("offers"))
        .select(*segment_key, inline("offers"))
        .withColumn(
            "least_budget", greatest(num_cheaper_steps * unit - col("budget"), "budget")
        )
        .select(
            "node",
            "group",
            "group_size",
            "least_budget",
            inline(F.filter("lookups", _is_within_budget)),
        )
    )


def _is_within_budget(lookup: Column) -> Column:
    return lookup["most_budget"] >= col("least_budget")
