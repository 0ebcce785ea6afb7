"""Maximum inner product search over the one-bit codes of :mod:`bit_codes`, reranked on the original vectors.

A query probes only the cells that :mod:`cell_bounds` cannot prune. Each cell's queries and codes are split into blocks,
and a task scans one block of each, so a skewed cell is spread across tasks. The scans do not read the original vectors.

1. A coarse scan using the queries' sign bits picks initial candidates. Their exact scores set each query's threshold.
2. A finer scan keeps the rows whose estimated score plus error bound reaches the threshold.
3. Only those rows are joined to their original vectors, scored exactly and ranked.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
    zip_with,
)

from ledgermill.functions.columns import coalesce_zero
from ledgermill.llm.batches import stage_arrow_results, with_arrow_columns
from ledgermill.llm.bit_codes import CODE_COLUMNS, CodeBlock, Quantiser, as_matrix
from ledgermill.llm.cell_bounds import ROUNDING_TOLERANCE, CellBounds
from ledgermill.plans.joins import LookupJoiner
from ledgermill.plans.staging import get_shuffle_partitions, stage_as_table
from ledgermill.plans.top_rows import top_n_per_key

BLOCK_VALUES = 2**20
# Broadcast the query vectors for exact scoring if they have at most this many components in total.
MAX_BROADCAST_VALUES = 2**21

_CANDIDATES_PER_MATCH = 5
_QUERY_BIT_PLANES = 3
_MIN_QUERIES_PER_TASK = 256

CandidateSelector = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps score upper bounds and per-query limits to the query and row indices of the pairs to keep."""


@dataclass(frozen=True)
class BitIndex:
    """A binary-quantised vector index: two tables with each vector's ``vec_id`` and a unique ``row`` number.

    ``codes`` adds the code columns and the vector's hash (``digest``), and ``originals`` adds the ``embedding`` itself.
    """

    codes: DataFrame
    originals: DataFrame
    quantiser: Quantiser
    bounds: CellBounds


def build_index(
    vectors: DataFrame,
    min_bits: int = 512,
    cells: int = 16,
    sample_rows: int = 2048,
    seed: int = 0,
) -> BitIndex:
    """Index every valid ``vec_id`` and ``embedding`` row, using centroids fitted on at most ``sample_rows`` rows.

    With a few ``cells`` per cluster of vectors, a query scans little more than its nearby clusters.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Duplicate rows are indexed once. Vectors of different lengths are compared as if zero-padded. Other columns are
    ignored, and empty input gives an empty index that returns no matches.
    """
    id_columns = {"row": monotonically_increasing_id(), "digest": xxhash64("embedding")}
    valid_df = stage_as_table(
        _filter_valid_vectors(vectors).distinct().withColumns(id_columns)
    ).frame
    count, dim = valid_df.agg(
        F.count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    sample_key = pmod(xxhash64(lit(seed), "vec_id", "digest"), lit(count + 1))
    sample = (
        valid_df.filter(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "vec_id", "digest")
        .limit(sample_rows)
        .toArrow()
    )
    sample_matrix = as_matrix(sample["embedding"], dim)
    quantiser = Quantiser.fitted(sample_matrix, cells, min_bits, seed)
    code_schema = ", ".join(map(" ".join, CODE_COLUMNS.items()))
    codes = stage_arrow_results(
        with_arrow_columns(
            valid_df, [col("embedding")], code_schema, quantiser.encode, ["embedding"]
        )
    ).frame
    cell_radii = codes.groupBy("cell").agg(F.max("radius")).toArrow().sort_by("cell")
    nonempty_cells, radii = (column.to_numpy() for column in cell_radii.columns)
    bounds = CellBounds(
        nonempty_cells,
        quantiser.centres[nonempty_cells],
        radii,
        sample_matrix,
        sample["vec_id"].to_numpy(),
    )
    return BitIndex(codes, valid_df.drop("digest"), quantiser, bounds)


@dataclass(frozen=True)
class TopKSearch:
    """Finds the top ``k`` matches in ``index`` for each of the ``queries`` (``vec_id``, ``embedding``).

    Ties go to the smaller id, and rows with the query's own id are excluded. Invalid queries return no rows, and a
    duplicate query id is searched once, using its minimum vector. ``confidence`` is the error bound in standard errors,
    and a block holds about ``block_values`` values.
    """

    index: BitIndex
    queries: DataFrame
    k: int
    confidence: float = 3.0
    block_values: int = BLOCK_VALUES

    def matches(self) -> DataFrame:
        """Return ``query_id``, the 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``."""
        unscored = self.shortlist().join(
            self._leaders, ["query_id", "row"], "left_anti"
        )
        return self._best(self._scored(unscored).union(self._leaders)).select(
            "query_id", "rank", "vec_id", "score"
        )

    def shortlist(self) -> DataFrame:
        """Return ``query_id`` and ``row`` for the candidate pairs that the error bound cannot prune."""

        def select_by_threshold(
            upper_bounds: np.ndarray, thresholds: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.nonzero(
                upper_bounds
                >= (thresholds - ROUNDING_TOLERANCE * np.abs(thresholds))[:, None]
            )

        kth_scores = (
            self._best(self._leaders)
            .filter(col("rank") == self.k)
            .select("query_id", col("score").alias("bar"))
        )
        probes = _visits(self._queries.join(kth_scores, "query_id", "left")).filter(
            "bar IS NULL OR cap >= bar"
        )
        return stage_as_table(
            self._scan(
                probes,
                col("bar"),
                _QUERY_BIT_PLANES,
                self.confidence,
                select_by_threshold,
            )
        ).frame

    def pairs_scanned(self) -> int:
        """Return an upper bound on the query-code pairs that a scan compares, without running the scan."""
        return sum(
            int(num_queries) * int(num_codes)
            for num_queries, num_codes in zip(*self._cell_sizes)
        )

    @cached_property
    def _queries(self) -> DataFrame:
        """``query_id`` and ``query``, with the ``cells`` to probe and their score upper bounds (``caps``)."""
        unique_queries = (
            _filter_valid_vectors(self.queries)
            .groupBy(col("vec_id").alias("query_id"))
            .agg(F.min("embedding").alias("query"))
        )
        inputs = [col("query"), col("query_id")]
        route_queries = partial(self.index.bounds.routes, k=self.k)
        return stage_arrow_results(
            with_arrow_columns(
                unique_queries,
                inputs,
                "cells array<long>, caps array<double>",
                route_queries,
            )
        ).frame

    @cached_property
    def _codes(self) -> DataFrame:
        """The codes, limited to the k + 1 smallest ids per distinct vector, since later duplicates lose every tie."""
        first_copies = top_n_per_key(
            self.index.codes, ["digest", "code"], ["vec_id"], self.k + 1, "copy"
        )
        return stage_as_table(first_copies.drop("digest", "copy")).frame

    @cached_property
    def _counts(self) -> tuple[int, int]:
        """The number of queries and the number of indexed rows."""
        return self._queries.count(), self.index.originals.count()

    @cached_property
    def _cell_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of probing queries and the number of codes per cell."""

        def count_per_cell(df: DataFrame) -> np.ndarray:
            counts = dict(df.groupBy("cell").count().collect())
            return np.array(
                [
                    counts.get(cell, 0)
                    for cell in range(len(self.index.quantiser.centres))
                ]
            )

        return count_per_cell(_visits(self._queries)), count_per_cell(self._codes)

    @cached_property
    def _blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of query blocks and the number of code blocks per cell."""
        (query_counts, code_counts), (dim, bits) = (
            self._cell_sizes,
            self.index.quantiser.rotation.shape,
        )
        code_blocks = (
            code_counts * (bits // 64 + len(CODE_COLUMNS)) // self.block_values + 1
        )
        blocks_for_parallelism = (
            get_shuffle_partitions(self.queries.sparkSession) // code_blocks.sum()
        )
        min_query_blocks = np.minimum(
            blocks_for_parallelism, query_counts // _MIN_QUERIES_PER_TASK
        )
        return (
            np.maximum(query_counts * dim // self.block_values + 1, min_query_blocks),
            code_blocks,
        )

    @cached_property
    def _leaders(self) -> DataFrame:
        """Exact scores of each query's initial candidates.

        The first probed cell may supply all of them, the second half as many, and so on. A cell's codes are
        hash-partitioned into blocks, so its quota is split evenly between them.
        """

        def select_top_estimates(
            estimates: np.ndarray, quotas: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            max_quota = min(int(quotas.max()), estimates.shape[1])
            top_idx = np.argpartition(estimates, -max_quota)[:, -max_quota:]
            descending_order = np.argsort(
                -np.take_along_axis(estimates, top_idx, axis=1)
            )
            query_idx, rank = np.nonzero(np.arange(max_quota) < quotas[:, None])
            return query_idx, top_idx[query_idx, descending_order[query_idx, rank]]

        num_candidates = _CANDIDATES_PER_MATCH * self.k
        quota = ceil(
            num_candidates / (col("turn") + 1) / _lookup_by_cell(self._blocks[1])
        )
        candidates = self._scan(
            _visits(self._queries), quota, 1, 0, select_top_estimates
        )
        top_candidates = top_n_per_key(
            candidates, ["query_id"], [desc("ceiling"), "row"], num_candidates, "place"
        )
        return stage_as_table(
            self._scored(stage_as_table(top_candidates.select("query_id", "row")).frame)
        ).frame

    def _scan(
        self,
        probes: DataFrame,
        limit: Column,
        bit_planes: int,
        confidence: float,
        selector: CandidateSelector,
    ) -> DataFrame:
        """Return ``query_id``, ``row`` and the score upper bound (``ceiling``) for the pairs selected in each cell."""
        quantiser = probes.sparkSession.sparkContext.broadcast(self.index.quantiser)

        def scan_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(list(batches))
            query_table, code_table = (
                tile.filter(pc.is_valid(tile[name])) for name in ("query_id", "row")
            )
            if len(query_table) and len(code_table):
                block = CodeBlock(quantiser.value, code_table)
                matrix = as_matrix(query_table["query"], len(quantiser.value.rotation))
                yield from _select_candidate_pairs(
                    query_table,
                    code_table,
                    block.ceilings(matrix, bit_planes, confidence),
                    selector,
                )

        def assign_tiles(
            df: DataFrame, key: str, partition_col: str, replica_col: str
        ) -> DataFrame:
            df = df.withColumn(
                partition_col,
                pmod(F.hash(key), _lookup_by_cell(block_counts[partition_col])),
            )
            return df.withColumn(
                replica_col,
                explode(
                    sequence(lit(0), _lookup_by_cell(block_counts[replica_col]) - 1)
                ),
            )

        block_counts = dict(zip(("across", "down"), self._blocks))
        queries = probes.select(
            "cell", "query_id", "query", limit.cast("double").alias("limit")
        )
        tiled_queries = assign_tiles(queries, "query_id", "across", "down")
        tiled_codes = assign_tiles(self._codes, "row", "down", "across")
        tiles = tiled_queries.unionByName(
            tiled_codes, allowMissingColumns=True
        ).groupBy("cell", "across", "down")
        return tiles.applyInArrow(scan_tile, "query_id long, row long, ceiling double")

    def _scored(self, pairs: DataFrame) -> DataFrame:
        """Join the pairs to the original vectors and score them exactly, spreading hot rows over several tasks."""
        (num_queries, num_rows), dim = self._counts, len(self.index.quantiser.rotation)

        def join_originals(df: DataFrame) -> DataFrame:
            return LookupJoiner(df, ["row"]).join_sized(
                self.index.originals, 8 * num_rows * (dim + 5)
            )

        pairs = pairs.select("query_id", "row")
        query_vectors = self._queries.select("query_id", "query")
        if num_queries * dim <= MAX_BROADCAST_VALUES:
            pairs = join_originals(pairs).join(broadcast(query_vectors), "query_id")
        else:
            pairs = join_originals(pairs.join(query_vectors, "query_id"))
        products = zip_with(
            "query", "embedding", lambda x, y: coalesce_zero(x.cast("double") * y)
        )
        score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        return pairs.select("query_id", "row", "vec_id", score.alias("score"))

    def _best(self, scored: DataFrame) -> DataFrame:
        return top_n_per_key(
            scored, ["query_id"], [desc("score"), "vec_id"], self.k, "rank"
        )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 3.0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` matches for each query. See :meth:`TopKSearch.matches`."""
    return TopKSearch(index, queries, k, confidence, block_values).matches()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _visits(queries: DataFrame) -> DataFrame:
    """Explode to one row per query and ``cell``, with the 0-based probe order (``turn``) and score bound (``cap``)."""
    return queries.select("*", posexplode("cells").alias("turn", "cell")).withColumn(
        "cap", get("caps", "turn")
    )


def _lookup_by_cell(values: np.ndarray) -> Column:
    return get(lit(values), col("cell").cast("int"))


def _select_candidate_pairs(
    query_table: pa.Table,
    code_table: pa.Table,
    bound_batches: Iterator[tuple[slice, np.ndarray]],
    selector: CandidateSelector,
) -> Iterator[pa.RecordBatch]:
    query_ids = query_table["query_id"].to_numpy()
    limits = query_table["limit"].fill_null(-np.inf).to_numpy()
    vec_ids = code_table["vec_id"].to_numpy()
    row_ids = code_table["row"].to_numpy()
    for query_slice, upper_bounds in bound_batches:
        query_idx, row_idx = selector(upper_bounds, limits[query_slice])
        pairs = {
            "query_id": query_ids[query_slice][query_idx],
            "row": row_ids[row_idx],
            "ceiling": upper_bounds[query_idx, row_idx],
        }
        yield pa.record_batch(pairs).filter(pairs["query_id"] != vec_ids[row_idx])
