"""Allow or block pages using URL rules, falling back to the host's link graph classification when no rule matches.

Seed labels are derived from the rules and host names, and :mod:`link_propagation` propagates them over the host graph.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from ledgermill.functions.columns import alias_columns, coalesce_zero
from ledgermill.llm.frames import text_or_empty
from ledgermill.llm.link_propagation import (
    ALLOW,
    BLOCK,
    SCORE_COLUMNS,
    SUSPECT,
    Propagation,
    classify_hosts,
)
from ledgermill.plans.joins import lookup_join

# Host name keywords that suggest gambling, adult content, pharmacy spam or advertising.
SUSPICIOUS_HOST_KEYWORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = r"""(?i)\bhref\s*+=\s*+["']?(?:https?:)?//([^/?#\s"'<>]++)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    suspicious_keywords: Sequence[str] = SUSPICIOUS_HOST_KEYWORDS,
    propagation: Propagation = Propagation(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the three host scores for each page.

    The longest matching rule applies, and block takes precedence over allow on ties. Unmatched pages inherit their
    host's verdict. ``seeds`` (``host``, ``seed``) lists reviewed hosts and overrides :func:`select_seed_hosts` for them.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. A null
    ``html`` has no links. Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    parsed_pages = pages.select(
        "page_id", "html", *alias_columns(parse_url_parts(text_or_empty("url")))
    )
    rule_matches = parsed_pages.select(
        "page_id", "host", "path", _longest_matching_rule(rules).alias("fit")
    )
    rule_matches = rule_matches.select(
        "page_id", "host", "path", "fit.rule", "fit.ruling"
    )
    all_seeds = select_seed_hosts(rule_matches, suspicious_keywords)
    if seeds is not None:
        reviewed_seeds = (
            seeds.select(_ascii_lower(col("host")).alias("host"), "seed")
            .filter("host != ''")
            .dropna()
        )
        all_seeds = all_seeds.join(reviewed_seeds, "host", "left_anti").union(
            reviewed_seeds
        )
    hosts = classify_hosts(extract_host_links(parsed_pages), all_seeds, propagation)
    output_columns = {"verdict": coalesce("ruling", "verdict", lit(ALLOW))} | {
        name: coalesce_zero(name) for name in SCORE_COLUMNS
    }
    return lookup_join(rule_matches, hosts, ["host"], "left").select(
        "page_id", "host", "path", "rule", *alias_columns(output_columns)
    )


def parse_url_parts(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` host edges from the ``href`` links in ``html``. Plain-text URLs are ignored."""
    targets = array_distinct(
        regexp_extract_all(text_or_empty("html"), lit(_HREF_HOST_PATTERN), 1)
    )
    links = pages.filter(col("host") != "").select("host", explode(targets).alias("to"))
    return links.select(
        col("host").alias("source"), _ascii_lower(col("to")).alias("target")
    )


def select_seed_hosts(
    rule_matches: DataFrame, suspicious_keywords: Sequence[str]
) -> DataFrame:
    """Return ``host`` and ``seed`` for hosts with a majority ``ruling`` across their pages or a suspicious keyword.

    A host whose name contains such a keyword is never a trusted seed.
    """
    majority_flags = {
        verdict: 2 * count_if(col("ruling") == verdict) > count("*")
        for verdict in (ALLOW, BLOCK)
    }
    has_keyword = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(suspicious_keywords)).cast("array<string>")
    )
    seed = when(col(BLOCK), BLOCK).when(has_keyword, SUSPECT).when(col(ALLOW), ALLOW)
    return (
        rule_matches.groupBy("host")
        .agg(*alias_columns(majority_flags))
        .select("host", seed.alias("seed"))
        .dropna()
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("ruling")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, ruling: string>"))


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
