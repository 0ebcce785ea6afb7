"""Synthetic text data for the tests."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = """
    kept n_words score predicted shard slot ids length secrets redacted row node group size label terms document whole
    _row _place _task _shift _measures _found _scores features c0 dotted.name
    fingerprint first leader weight rank buckets
""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate benign filler text in which every fourth word is a stop word."""
    random = Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 0:
            return random.choice(["the", "of", "and", "to"])
        return "".join(
            random.choices(
                ["ba", "ne", "ti", "ro", "mu", "la", "se", "ko"], k=random.randint(2, 4)
            )
        )

    return " ".join(map(generate_word, range(num_words)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and the ``CLASHING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (5, generate_text(6)),
    (None, generate_text(7)),
    (None, None),
    (-6, "Ünï cödé 😀 漢字 á İ ▁ nul\x00byte \x01 <s> <|endoftext|> next  line \n\n"),
    (7, generate_text(8, 30_000)),
    (8, "again " * 3000),
    (9, "ab" * 3000),
    (2**62, generate_text(5).upper()),
]
