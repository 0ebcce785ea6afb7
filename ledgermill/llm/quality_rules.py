"""Filter low-quality text using thresholds on length and on symbol, stop-word and line ratios.

The rules compile to column expressions, so the filter is a single pass over the text with no shuffle or Python UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermill.functions.columns import alias_columns
from ledgermill.llm.frames import (
    let,
    text_or_empty,
    unique_column_name,
    with_column_computed_once,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# All Unicode whitespace characters; the last is the ideographic space (U+3000).
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_BULLETS = [bullet + space for bullet in "-*•" for space in " \t"]

# The most common function words in English, French, German, Spanish and Russian.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have not or
    de la le et les des en un du que une est pour qui dans par sur au pas avec
    der die und den von zu das sich mit für im auf nicht ist ein dem eine als
    el y los se del las por con su una no para es al lo
    и в не на что с по как это он она они к из у за от но для мы
""".split()


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on ``measure``, or on the ratio ``measure / per``, applied regardless of text length."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self) -> Column:
        """Return whether the rule is violated. Uses integer arithmetic, so 0/0 and ratios exactly on a bound pass."""
        out_of_bounds = lit(False)
        if self.at_least is not None:
            out_of_bounds |= self._excess_over(self.at_least) < 0
        if self.at_most is not None:
            out_of_bounds |= self._excess_over(self.at_most) > 0
        return out_of_bounds

    def _excess_over(self, limit: float) -> Column:
        numerator, denominator = (
            Fraction(limit).limit_denominator(1_000_000).as_integer_ratio()
        )
        return (
            col(self.measure) * denominator
            - (col(self.per) if self.per else 1) * numerator
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("shouting", "n_exclamations", per="n_words", at_most=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("doubled_words", "n_doubled_words", per="n_words", at_most=0.25),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the :func:`compute_text_metrics` columns, the ``failed_rules`` names, and ``kept`` (true if none failed).

    Each row is evaluated independently, including duplicates. Null text is treated as empty, so all counts are 0.
    Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    metrics_col = unique_column_name(documents, "_measures")
    metrics_df = with_column_computed_once(
        documents, metrics_col, compute_text_metrics(text_or_empty(text), stop_words)
    )
    counts = {
        name: col(metrics_col)[name]
        for name in metrics_df.schema[metrics_col].dataType.names
    }
    failed_rules = array_compact(
        array(*(when(rule.is_broken(), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    evaluated_df = (
        metrics_df.withColumns(counts)
        .drop(metrics_col)
        .withColumn("failed_rules", failed_rules)
    )
    return evaluated_df.withColumn("kept", size("failed_rules") == 0)


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts that rules use. Words split on ASCII whitespace; lines without one are ignored."""
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        trimmed = transform(lines, lambda line: btrim(line, lit(_WHITE_SPACE)))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(trimmed, lambda line: line.substr(1, 2).isin(_BULLETS))
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    trimmed, lambda line: line.endswith("...") | line.endswith("…")
                )
            ),
        }
        return struct(
            *alias_columns({name: value.cast("long") for name, value in counts.items()})
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once.

    Most texts take the fast path, where all window hashes are distinct. Otherwise the windows are sorted by content to
    find duplicates.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)

    def window_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(window_at(start)))
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", window_at(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )
