import re
from collections import Counter
from random import Random

from ledgermill.llm.frames import read_corpus_table
from ledgermill.llm.quality_rules import Rule, apply_rules
from ledgermill.llm.queries import quality_verdicts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = Random(0)
    random_rows = [
        (
            doc_id,
            "".join(rng.choices(["a ", "a ", "#\n", "a\r\n", "\n"], k=doc_id % 90)),
        )
        for doc_id in range(100, 400)
    ]
    rows = EDGE_CASE_ROWS + random_rows
    result_df = apply_rules(documents(spark, rows))
    assert_same_rows(
        collect_tuples(result_df, "doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    # These low-quality texts are synthetic test data.
    lines = [generate_text(seed, 7) for seed in range(12)]
    failing_text_by_rule = {
        "too_short": generate_text(0, 19),
        "repeated_passages": f"{generate_text(0, 40)} {generate_text(1, 10)} {generate_text(1, 10)}",
        "word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in generate_text(0).split()
        ),
        "symbols": generate_text(0).replace("ba", "ba#"),
        "shouting": generate_text(0).replace("a ", "a!!! "),
        "few_stop_words": " ".join(
            word for word in generate_text(0).split() if len(word) > 3
        ),
        "doubled_words": " ".join(
            f"{word} {word}" for word in generate_text(0).split()
        ),
        "repeated_lines": generate_text(0, 200) + "\nmenu\nhome" * 3,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    result_df = apply_rules(
        documents(spark, enumerate([*failing_text_by_rule.values(), "\n".join(lines)]))
    ).orderBy("doc_id")
    assert collect_tuples(result_df, "failed_rules", "kept") == [
        *(([name], False) for name in failing_text_by_rule),
        ([], True),
    ]


def test_stop_word_rule_is_independent_of_text_length(spark):
    # Synthetic Russian text, with and without stop words.
    stop_words = {"the": "и", "of": "на", "and": "не", "to": "что"}
    words = [
        stop_words.get(word, f"слово{i}")
        for i, word in enumerate(generate_text(0, 800).split())
    ]
    content_words = [word for word in words if word not in stop_words.values()]
    rows = [
        (int(variant is words), " ".join(variant[:length]))
        for variant in (words, content_words)
        for length in (20, 49, 50, 500)
    ]
    result_df = apply_rules(documents(spark, rows))
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "failed_rules"),
        [(0, ["few_stop_words"]), (1, [])] * 4,
    )


def test_bullet_and_ellipsis_detection_ignores_surrounding_whitespace(spark):
    paddings = ["", " " * 5, " " * 6, " " * 5000, "\t", " \r", "\N{NO-BREAK SPACE}"]
    texts = [
        f"{padding}- one...{padding}\n{padding}•\ttwo…{padding}\n-three.. ."
        for padding in paddings
    ]
    counts = collect_tuples(
        apply_rules(documents(spark, enumerate(texts))),
        "n_bullet_lines",
        "n_ellipsis_lines",
    )
    assert counts == [(2, 2)] * len(paddings)


def test_job_accepts_custom_rules_and_stop_words(spark, tmp_path):
    documents(spark, [(0, "kot i pies"), (1, "cat and dog")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = quality_verdicts(
        spark, str(tmp_path), [Rule("not_polish", "n_stop_words", at_least=1)], ["i"]
    )
    assert dict(collect_tuples(result_df, "doc_id", "kept")) == {0: True, 1: False}


def test_ratio_threshold_is_inclusive(spark):
    docs_df = documents(
        spark, [(0, "# " * 3 + "a " * 7), (1, "# " * 31 + "a " * 69), (2, None)]
    )
    result_df = apply_rules(
        docs_df, [Rule("symbols", "n_symbols", per="n_words", at_most=0.3)]
    ).orderBy("doc_id")
    assert collect_tuples(result_df, "kept") == [(True,), (False,), (True,)]


def test_filter_plan_splits_text_once_without_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        apply_rules(read_corpus_table(spark, data_dir, "documents")).filter("kept")
    )
    assert plan.count("split(") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_rejects_exactly_low_quality_labels_and_base_rule_failures(spark, data_dir):
    labelled_df = quality_verdicts(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.filter("kept != (quality = 1 AND NOT base_failed)").count() == 0


def test_handles_empty_input_and_empty_rule_list(no_documents, odd_documents):
    assert apply_rules(no_documents).count() == 0
    assert apply_rules(odd_documents, []).filter("kept").count() == len(EDGE_CASE_ROWS)
