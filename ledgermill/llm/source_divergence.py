"""Compute pairwise distances between the term distributions of each language's sources, and find their distinctive terms.

A *group* is a (language, source) pair. Its *share* of a term is a smoothed probability in fixed-point billionths, and
all terms absent from the group have the same share, its *floor*. Groups are compared by the L1 distance of their shares.

The group-term matrix is sparse and is never densified. Distances are first computed as if the two groups had no terms in
common, which only requires each group's histogram of shares, and are then corrected for the common terms. Each term's
nonzero counts, ordered by group, form a path in a frequent-pattern tree (FP-tree), where paths with a common prefix share
nodes. Each (node, ancestor) pair yields a single correction for all terms whose paths contain both.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    stack,
    struct,
    when,
)

from ledgermill.functions.columns import alias_columns, coalesce_zero
from ledgermill.llm.batches import slices, stage_arrow_results
from ledgermill.llm.pattern_tree import PatternTree
from ledgermill.llm.term_counts import (
    GROUP_COLUMNS,
    select_group_and_text,
    count_vocabulary_terms,
)
from ledgermill.plans.joins import LookupJoiner, lookup_join, full_outer_join_all
from ledgermill.plans.staging import StagedFrame, get_shuffle_partitions, stage_as_table
from ledgermill.plans.top_rows import top_n_per_key

FIXED_POINT_SCALE = 1_000_000_000

_SORTED_PREFIXES = (1, 2, 4, 8, 16)


@dataclass(frozen=True)
class SourceAudit:
    """Exact comparison of the sources in ``documents`` (``lang``, ``source``, ``text``) within each language.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows. Given N occurrences of
    vocabulary terms in a group or language, a term's share is
    ``1 + floor(FIXED_POINT_SCALE * (count + smoothing) / (N + smoothing * V))``.

    Nulls are treated as empty strings, so null and empty sources are the same. Duplicate rows are counted, texts are not
    truncated, and groups without terms are still compared. Other columns are ignored, and empty input returns empty
    results. An FP-tree path spans at most two blocks of ``groups_per_block`` groups; this setting only affects how the
    work is partitioned.
    """

    documents: DataFrame
    min_documents: int = 30
    smoothing: int = 5
    groups_per_block: int = 128

    def __post_init__(self) -> None:
        if self.smoothing < 1 or self.groups_per_block < 1:
            raise ValueError("The smoothing and the size of a block must be positive")

    def distances(self) -> DataFrame:
        """Return ``lang``, ``source``, ``other_source``, ``distance`` and ``rank`` (by descending distance per source).

        Ties are broken by the other source's UTF-8 bytes. All distances are 0 for a language with an empty vocabulary.
        """
        partial_distances_df = self._distances_if_disjoint().union(self._corrections())
        pairs_df = partial_distances_df.groupBy("a", "b").agg(
            F.sum("distance").alias("distance")
        )
        pairs_df = pairs_df.select(
            stack(lit(2), "a", "b", "b", "a").alias("group", "other"), "distance"
        )
        names_df = self._groups.frame.select("group", *GROUP_COLUMNS)
        for join_key, lookup_df in (
            ("group", names_df),
            ("other", names_df.drop("lang").toDF("other", "other_source")),
        ):
            pairs_df = LookupJoiner(pairs_df, [join_key]).join_sized(
                lookup_df, self._groups.size_bytes()
            )
        rank_window = Window.partitionBy(*GROUP_COLUMNS).orderBy(
            desc("distance"), "other_source"
        )
        return pairs_df.select(
            *GROUP_COLUMNS,
            "other_source",
            "distance",
            row_number().over(rank_window).alias("rank"),
        )

    def telling_terms(self, top_n: int = 50) -> DataFrame:
        """Return each group's ``top_n`` terms by ``excess`` (group share minus language share), with a 1-based ``rank``.

        Only terms that occur in the group and have a positive excess are included. Ties are broken by the term's UTF-8 bytes.
        """
        excess = col("share") - self._share(col("lang_count"), "lang_total")
        overrepresented_df = self._shares.select(
            *GROUP_COLUMNS, "term", excess.alias("excess")
        ).filter(col("excess") > 0)
        return top_n_per_key(
            overrepresented_df, GROUP_COLUMNS, [desc("excess"), "term"], top_n, "rank"
        )

    @cached_property
    def _counts(self) -> DataFrame:
        return stage_arrow_results(
            count_vocabulary_terms(self.documents, self.min_documents)
        ).frame

    @cached_property
    def _groups(self) -> StagedFrame:
        """One row per group with its totals, its ``floor`` and a ``group`` ID.

        Small groups come first: their counts have few distinct values, which maximizes prefix sharing in the FP-tree.
        """
        totals_df = self._counts.groupBy(GROUP_COLUMNS).agg(
            F.sum("count").alias("total"), count_if("is_first").alias("firsts")
        )
        groups_df = full_outer_join_all(
            [select_group_and_text(self.documents).select(GROUP_COLUMNS), totals_df],
            GROUP_COLUMNS,
        ).fillna(0)
        lang_window = Window.partitionBy("lang")
        return stage_as_table(
            groups_df.withColumns(
                {
                    "lang_total": F.sum("total").over(lang_window),
                    "terms": F.sum("firsts").over(lang_window),
                }
            )
            .sortWithinPartitions("lang", "total", "source")
            .withColumns(
                {
                    "group": monotonically_increasing_id(),
                    "floor": self._share(lit(0), "total"),
                }
            )
        )

    @cached_property
    def _shares(self) -> DataFrame:
        return lookup_join(self._counts, self._groups, GROUP_COLUMNS).withColumn(
            "share", self._share(col("count"), "total")
        )

    def _share(self, count: Column, total_col: str) -> Column:
        """Compute the smoothed share using decimals, since a frequent term's count times ``FIXED_POINT_SCALE`` overflows a long."""
        scaled_count = (count + self.smoothing).cast(
            "decimal(20, 0)"
        ) * FIXED_POINT_SCALE
        return 1 + call_function(
            "div",
            scaled_count,
            greatest(col(total_col) + self.smoothing * col("terms"), lit(1)),
        )

    def _distances_if_disjoint(self) -> DataFrame:
        """Return partial distances for groups ``a`` < ``b``, assuming they have no terms in common.

        The parts are the distance between the floors and the contribution of each group's own terms. The result covers
        every pair of groups, so each group's small histogram is joined with every other group's floor.
        """
        keys = ["lang", "group", "floor"]
        groups_df = self._groups.frame
        histograms_df = self._shares.groupBy(*keys, "share").agg(
            F.count("*").alias("terms")
        )
        histograms_df = histograms_df.unionByName(
            groups_df.select(*keys, "terms"), allowMissingColumns=True
        )
        other_groups_df = groups_df.select(keys).toDF("lang", "other", "other_floor")
        joined_df = (
            LookupJoiner(histograms_df, ["lang"])
            .join_sized(other_groups_df, self._groups.size_bytes(keys))
            .filter("group != other")
        )

        floor_distance = F.abs(col("floor") - col("other_floor"))
        extra_distance = F.abs(col("share") - col("other_floor")) - floor_distance
        term_distance = coalesce(
            extra_distance, when(col("group") < col("other"), floor_distance)
        )
        pair_cols = {"a": least("group", "other"), "b": greatest("group", "other")}
        return joined_df.select(
            *alias_columns(pair_cols),
            coalesce_zero(col("terms") * term_distance).alias("distance"),
        )

    def _corrections(self) -> DataFrame:
        """Return partial distances for groups ``a`` < ``b`` that correct for the terms they have in common.

        Identical paths are aggregated, then range-partitioned and sorted to colocate those with a common prefix. The sort
        key consists of a few prefix hashes, because Spark collects a sample of the keys to choose partition boundaries.
        """
        block = call_function("div", col("group"), lit(self.groups_per_block)).alias(
            "block"
        )
        path = sort_array(
            collect_list(struct("group", "count", "share", "floor"))
        ).alias("path")
        intra_block_df = stage_as_table(
            self._shares.groupBy("lang", "term", block).agg(path)
        ).frame
        cross_block_df = intra_block_df.join(
            intra_block_df.toDF("lang", "term", "later_block", "rest"), ["lang", "term"]
        )
        cross_block_df = cross_block_df.filter("block < later_block").select(
            concat("path", "rest"), col("rest")[0]["group"]
        )
        paths_df = intra_block_df.select(
            "path", lit(None).cast("long").alias("border")
        ).union(cross_block_df)
        path_counts_df = paths_df.groupBy("path", "border").agg(
            F.count("*").alias("multiplicity")
        )
        prefix_hashes = [
            F.hash(F.slice("path", 1, length)) for length in _SORTED_PREFIXES
        ]
        keyed_df = path_counts_df.withColumn(
            "order", array(*prefix_hashes, F.hash("path"))
        )
        sorted_df = keyed_df.repartitionByRange(
            get_shuffle_partitions(paths_df.sparkSession), "order"
        ).sortWithinPartitions("order")
        return sorted_df.drop("order").mapInArrow(
            _compute_tree_corrections, "a long, b long, distance long"
        )


def _compute_tree_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build an FP-tree for each slice of rows and yield its distance corrections.

    A row with a non-null ``border`` only contributes to pairs of groups on opposite sides of that boundary.
    """
    for batch in slices(batches, "path"):
        path_lengths = pc.list_value_length(batch["path"]).to_numpy()
        group, count, share, floor = (
            values.to_numpy() for values in batch["path"].flatten().flatten()
        )
        boundary = np.repeat(batch["border"].fill_null(-1).to_numpy(), path_lengths)
        side = np.where(boundary < 0, 0, np.where(group < boundary, -1, 1))
        group_ids, group = np.unique(group, return_inverse=True)
        item_keys = (
            np.unique(count, return_inverse=True)[1] * len(group_ids) + group
        ) * 3 + side
        _, first_idx, item_ids = np.unique(
            item_keys, return_index=True, return_inverse=True
        )

        tree = PatternTree.of_rows(
            item_ids, path_lengths, batch["multiplicity"].to_numpy()
        )
        group, side, share, floor = (
            values[first_idx[tree.item]] for values in (group, side, share, floor)
        )
        for nodes, ancestors in tree.lineages():
            is_valid_pair = side[ancestors] == -side[nodes]
            a = ancestors[is_valid_pair]
            b = nodes[is_valid_pair]
            disjoint_distance = (
                abs(share[a] - floor[b])
                + abs(floor[a] - share[b])
                - abs(floor[a] - floor[b])
            )
            pair_keys, pair_idx = np.unique(
                group[a] * len(group_ids) + group[b], return_inverse=True
            )
            corrections = np.zeros(len(pair_keys), np.int64)
            np.add.at(
                corrections,
                pair_idx,
                tree.weight[b] * (abs(share[a] - share[b]) - disjoint_distance),
            )
            left_idx, right_idx = np.divmod(pair_keys, len(group_ids))
            yield pa.record_batch(
                {
                    "a": group_ids[left_idx],
                    "b": group_ids[right_idx],
                    "distance": corrections,
                }
            )
