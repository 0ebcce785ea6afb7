import os
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgermill.llm.frames import read_corpus_table
from ledgermill.plans.staging import stage_as_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, stored_rows, collect_tuples

# The insults and the credential are synthetic test data.
SYNTHETIC_DOCUMENTS = {
    100: generate_text(100, 200),
    101: generate_text(100, 200),
    102: generate_text(100, 200) + " with a new ending",
    103: "buy $$$ now ### " * 3 + generate_text(103, 30),
    104: f"{generate_text(104)} stupid idiot, worthless moron and pathetic loser",
    105: f"{generate_text(105)} password=9c41be07d2a85f3e60",
}


def test_each_stage_takes_effect_and_preserves_schema(spark, data_dir):
    docs_df = documents(
        spark, [*SYNTHETIC_DOCUMENTS.items(), *EDGE_CASE_ROWS]
    ).withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_as_table(apply_stage(spark, docs_df, data_dir)).frame
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = sorted(
            doc_id or 0 for (doc_id,) in collect_tuples(docs_df, "doc_id")
        )
    assert ids_by_stage["quality_rules"] == [
        0,
        5,
        5,
        5,
        7,
        100,
        101,
        102,
        104,
        105,
        2**62,
    ]
    assert ids_by_stage["toxicity"] == [0, 5, 5, 5, 7, 100, 101, 102, 105, 2**62]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["secret_scan"]
        == [0, 5, 5, 7, 100, 105]
    )
    redacted = f"{generate_text(105)} password=[SECRET]"
    assert collect_tuples(docs_df.filter("doc_id = 105"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]


@pytest.mark.parametrize(
    "name", ["toxicity", "near_duplicates", "secret_scan", "packing"]
)
def test_downstream_stages_pass_through_null_and_empty_texts(
    spark, odd_documents, data_dir, name
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, odd_documents, data_dir
    ).filter("doc_id IN (1, 2, 3)")
    if name == "packing":
        assert_same_rows(
            collect_tuples(result_df, "doc_id", "length"), [(1, 1), (2, 1), (3, 1)]
        )
    else:
        assert_same_rows(
            collect_tuples(result_df, "doc_id", "text"), EDGE_CASE_ROWS[:3]
        )


@pytest.fixture
def leaky_dir(spark, tiny_dir, tmp_path_factory):
    """Copy the smallest dataset, add a document containing a credential, and return the directory."""
    output_dir = tmp_path_factory.mktemp("leaky")
    credential_df = documents(spark, [(10**9, SYNTHETIC_DOCUMENTS[105])]).select(
        "doc_id", "text"
    )
    corpus_df = read_corpus_table(spark, tiny_dir, "documents").unionByName(
        credential_df, allowMissingColumns=True
    )
    corpus_df.write.parquet(f"{output_dir}/documents.parquet")
    read_corpus_table(spark, tiny_dir, "labels").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_end_to_end_run_writes_sequences_of_redacted_texts(
    spark, leaky_dir, tokenizer_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, leaky_dir)
    retention_rate = (
        packed_df.filter("piece = 0").count()
        / read_corpus_table(spark, leaky_dir, "documents").count()
    )
    assert 0.6 < retention_rate < 0.9
    assert packed_df.filter("offset + length > 2048").count() == 0

    manifest_df = corpus_pipeline.run(spark, leaky_dir, str(tmp_path))
    assert manifest_df.dtypes == packed_df.dtypes
    assert_same_rows(collect_tuples(manifest_df), collect_tuples(packed_df))

    sequences = {
        row["sequence_id"]: array("I", row["ids"])
        for row in stored_rows(str(tmp_path), "sequences")
    }
    stored_tokens = {}
    placements = collect_tuples(
        manifest_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in sorted(placements):
        stored_tokens.setdefault(doc_id, []).extend(
            sequences[sequence_id][offset : offset + length]
        )
    cleaned_texts = {
        row["doc_id"]: row["text"] for row in stored_rows(str(tmp_path), "documents")
    }
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    assert cleaned_texts[10**9] == f"{generate_text(105)} password=[SECRET]"
    expected_tokens = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in cleaned_texts.items()
    }
    assert stored_tokens == {
        doc_id: [*ids, 0] for doc_id, ids in expected_tokens.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, no_documents, tiny_dir, name):
    assert (
        stage_as_table(
            dict(corpus_pipeline.STAGES)[name](spark, no_documents, tiny_dir)
        ).row_count
        == 0
    )
