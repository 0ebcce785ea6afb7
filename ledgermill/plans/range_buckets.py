"""Like MLlib's ``Bucketizer``, but for multi-column boundaries of any type."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, from_json, get, lit, shiftleft, when
from pyspark.sql.types import ArrayType, StructType

_BITS_PER_LEVEL = 6


class RangeBuckets:
    """Buckets each row by the number of sorted ``boundaries`` less than or equal to it.

    The caller must limit the number of boundaries. They are searched from coarse to fine, in levels that each select
    one of up to 64 ranges. Only the first level is a literal. The others are broadcast, since thousands of literals
    would bloat every plan and every task.
    """

    def __init__(self, spark: SparkSession, boundaries: list[dict], schema: StructType):
        self._tiers: list[tuple[int, Column | DataFrame]] = []
        remaining_bits = len(boundaries).bit_length()
        while remaining_bits:
            bits = min(remaining_bits, _BITS_PER_LEVEL)
            remaining_bits -= bits
            splits = boundaries[2**remaining_bits - 1 :: 2**remaining_bits]
            chunks = [
                json.dumps(splits[i : i + 2**bits - 1], default=str)
                for i in range(0, len(splits), 2**bits)
            ]
            if self._tiers:
                json_df = spark.createDataFrame(
                    pa.table({"_range": range(len(chunks)), "_cuts": chunks})
                )
                self._tiers.append(
                    (
                        bits,
                        json_df.withColumn(
                            "_cuts", from_json("_cuts", ArrayType(schema))
                        ),
                    )
                )
            else:
                self._tiers.append((bits, from_json(lit(chunks[0]), ArrayType(schema))))

    def assign(self, df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
        """Add the bucket index of ``sort_key``, a struct with the boundaries' schema. Nulls go to bucket 0."""
        bucket = col(output_col)
        df = df.withColumns({"_position": sort_key, output_col: lit(0)})
        for bits, boundaries in self._tiers:
            if isinstance(boundaries, DataFrame):
                df = df.join(broadcast(boundaries), bucket == col("_range"), "left")
                boundaries = col("_cuts")
            df = df.withColumn(output_col, shiftleft(bucket, bits))
            # One projection per step keeps this binary search in codegen; a lambda would be interpreted.
            for stride in (2**bit for bit in reversed(range(bits))):
                midpoint = get(
                    boundaries, bucket.bitwiseAND(2**bits - 1).bitwiseOR(stride - 1)
                )
                in_upper_half = midpoint <= col("_position")
                df = df.withColumn(
                    output_col,
                    bucket.bitwiseOR(when(in_upper_half, stride).otherwise(0)),
                )
            df = df.drop("_range", "_cuts")
        return df.drop("_position")
