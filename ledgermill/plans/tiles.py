"""``ntile`` over a whole table, without a global sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from ledgermill.functions.columns import coalesce_zero
from ledgermill.functions.money import micros
from ledgermill.plans.selection import money_band
from ledgermill.plans.sliced_window import SlicedWindow, row_number


class AmountTiles:
    """Assigns rows to equal-count tiles in ascending order of ``amount``, nulls first.

    A single pass over the amount column builds a histogram. Only rows in the few buckets that contain a tile boundary
    (``is_undecided``) have to be ranked; all other rows get the tile of their bucket.
    """

    def __init__(self, df: DataFrame, amount: str, num_tiles: int):
        self._band = coalesce(money_band(micros(amount)), lit(float("-inf"))) + 0.0
        preceding_buckets = Window.orderBy("band").rowsBetween(
            Window.unboundedPreceding, -1
        )
        total, tile = col("total"), col("tile")
        end_rank = tile * call_function("div", total, lit(num_tiles)) + least(
            tile, total % num_tiles
        )
        self._ends = (
            df.groupBy(self._band.alias("band"))
            .agg(count("*").alias("size"))
            .withColumn("total", F.sum("size").over(Window.partitionBy()))
            .withColumn("before", coalesce_zero(F.sum("size").over(preceding_buckets)))
            .withColumn("tile", explode(sequence(lit(1), lit(num_tiles))))
            .withColumn("row", end_rank - col("before"))
            .filter(col("row").between(1, col("size")))
            .collect()
        )
        self.row_count: int = self._ends[0].total if self._ends else 0
        self._ends = [end for end in self._ends if end.tile < num_tiles]

    @property
    def is_undecided(self) -> Column:
        return self._band.isin([end.band for end in self._ends])

    def assign(
        self, df: DataFrame, boundary_window: SlicedWindow, output_col: str
    ) -> DataFrame:
        """Add each row's 1-based tile. ``boundary_window`` is an unpartitioned window over only ``is_undecided`` rows."""
        sizes = {end.band: end.size for end in self._ends}
        end_ranks = [
            end.row + sum(size for bucket, size in sizes.items() if bucket < end.band)
            for end in self._ends
        ]
        tile_by_bucket = sum(
            ((self._band > end.band).cast("int") for end in self._ends), lit(1)
        )
        tile_by_rank = sum(
            ((col(output_col) > end_rank).cast("int") for end_rank in end_ranks), lit(1)
        )
        ranked_df = boundary_window.running(**{output_col: row_number()}).select(
            *df.columns, tile_by_rank.alias(output_col)
        )
        return (
            df.filter(~self.is_undecided)
            .withColumn(output_col, tile_by_bucket)
            .unionByName(ranked_df)
        )
