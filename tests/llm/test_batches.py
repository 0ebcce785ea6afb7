import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.batches import (
    SLICE_BYTES,
    slices,
    stage_arrow_results,
    with_arrow_columns,
)
from ledgermill.llm.frames import text_or_empty
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, settings, collect_tuples

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_computation_leaves_session_conf_unchanged(spark, odd_documents):
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "1m"}):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        original_conf = spark.conf.getAll
        lengths_df = with_arrow_columns(
            odd_documents,
            [text_or_empty("text")],
            "n int",
            lambda texts: [pc.utf8_length(texts)],
        )
        lengths = collect_tuples(stage_arrow_results(lengths_df).frame, "doc_id", "n")
        assert spark.conf.getAll == original_conf
    assert_same_rows(
        lengths, [(doc_id, len(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_slices_preserve_row_contents_and_order():
    texts = [
        "a" * size for size in (0, SLICE_BYTES // 2, 3 * SLICE_BYTES, 5, SLICE_BYTES)
    ]
    batches = list(slices(iter([pa.record_batch({"text": texts})]), "text"))
    assert (
        len(batches) > 2
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
