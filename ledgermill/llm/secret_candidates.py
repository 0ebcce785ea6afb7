"""Extract candidate credentials from assignments, URLs, commands, private key blocks and long tokens.

Each rule has its own pattern from :mod:`secret_patterns`. Rules are matched independently and may overlap, so a
false positive never masks another candidate nested inside it.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ledgermill.functions.columns import alias_columns
from ledgermill.llm import secret_patterns as patterns
from ledgermill.llm.frames import let, cumulative_sums

CONTEXT_BYTES = 40


class _CandidateRule(NamedTuple):
    """A ``value`` regex with an optional prefix regex (``lead``) and a keyword prefilter (``clues``).

    The rule is skipped unless the lowercased text contains one of the keywords. Keywords avoid the letter i, whose
    lowercasing is locale-dependent. ``lead_groups`` is the number of capturing groups in the prefix. If ``nest`` is
    true, matching resumes inside each value instead of after it.
    """

    value: str
    lead: str = ""
    clues: tuple[str, ...] = ("",)
    lead_groups: int = 0
    nest: bool = False


_CANDIDATE_RULES = (
    _CandidateRule(
        patterns.ASSIGNED_VALUE,
        patterns.ASSIGNMENT,
        patterns.NAME_PART_STEMS,
        nest=True,
    ),
    _CandidateRule(
        patterns.MULTILINE_VALUE, patterns.SETTING, patterns.NAME_PART_STEMS
    ),
    _CandidateRule(
        patterns.BLOCK_VALUE, patterns.BLOCK_SETTING, (": |", ": >"), lead_groups=2
    ),
    _CandidateRule(patterns.URL_PASSWORD, patterns.URL_USER, ("://",)),
    _CandidateRule(patterns.SOCKET_PASSWORD, patterns.SOCKET_USER, ("@tcp(", "@un")),
    _CandidateRule(patterns.SHELL_WORD, patterns.IDIOM, patterns.IDIOM_STEMS),
    _CandidateRule(patterns.PRIVATE_KEY_BLOCK, clues=("-----beg",)),
    _CandidateRule(f"{patterns.JWT}|{patterns.LONG_TOKEN}"),
)


def candidates(text: Column) -> Column:
    """Return the candidates in a valid UTF-8 text, in order, each with its ``value`` and ``before``/``after`` context.

    ``start`` and ``stop`` are byte offsets. ``before`` includes the full name or URL user, however long, with runs of
    whitespace collapsed to one character.
    """

    def build_candidates(spans: Column, utf8: Column) -> Column:
        def is_first_occurrence(span: Column, i: Column) -> Column:
            previous = get(spans, i - 1)
            return (
                (i == 0)
                | (span["start"] != previous["start"])
                | (span["stop"] != previous["stop"])
            )

        def to_candidate(span: Column) -> Column:
            start, stop = span["start"], span["stop"]
            before = slice_utf8(
                utf8, greatest(span["lead_start"] - CONTEXT_BYTES, lit(0)), start
            )
            fields = {
                "value": slice_utf8(utf8, start, stop),
                "before": regexp_replace(before, r"\s+(\s)", "$1"),
                "after": slice_utf8(utf8, stop, stop + CONTEXT_BYTES),
            }
            return struct(*alias_columns(fields | {"start": start, "stop": stop}))

        return transform(F.filter(spans, is_first_occurrence), to_candidate)

    sorted_spans = sort_array(
        let(
            lower(text),
            lambda lower_text: concat(
                *(_spans(text, lower_text, rule) for rule in _CANDIDATE_RULES)
            ),
        )
    )
    return let(
        sorted_spans,
        lambda spans: let(
            text.cast("binary"), lambda utf8: build_candidates(spans, utf8)
        ),
    )


def slice_utf8(utf8: Column, start: Column, stop: Column) -> Column:
    """Slice by byte offsets, which avoids the scan from the start of the text that character offsets would need."""
    return make_valid_utf8(substr(utf8, start + 1, stop - start).cast("string"))


def _spans(text: Column, lower_text: Column, rule: _CandidateRule) -> Column:
    """Compute the byte offsets of each value and its prefix from the lengths of the matches and the gaps between."""
    pattern = lit(
        rule.lead + (f"(?=({rule.value}))" if rule.nest else f"({rule.value})")
    )

    def compute_offsets(matches: Column, values: Column) -> Column:
        def to_span(match_end: Column, i: Column) -> Column:
            match_start = match_end - octet_length(matches[i])
            value_length = octet_length(values[i])
            start = match_end if rule.nest else match_end - value_length
            return struct(
                *alias_columns(
                    {
                        "start": start,
                        "stop": start + value_length,
                        "lead_start": match_start,
                    }
                )
            )

        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: octet_length(gap) + octet_length(match)
        )
        return transform(cumulative_sums(segment_lengths), to_span)

    def build_spans(matches: Column) -> Column:
        values = (
            regexp_extract_all(text, pattern, rule.lead_groups + 1)
            if rule.lead
            else matches
        )
        return when(
            size(matches) > 0,
            let(
                values, lambda matched_values: compute_offsets(matches, matched_values)
            ),
        ).otherwise(array())

    has_keyword = reduce(or_, map(lower_text.contains, rule.clues))
    return when(
        has_keyword, let(regexp_extract_all(text, pattern, 0), build_spans)
    ).otherwise(array())
