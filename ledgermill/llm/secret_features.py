"""Features for the secret classifier, derived from a finding's value, name, surrounding text and file path."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
)

from ledgermill.llm.frames import let
from ledgermill.llm.secret_patterns import (
    ARGUMENT,
    KEY_IDIOM,
    KEY_NAME_PART,
    NAME,
    NAME_START,
    OPENING_QUOTE,
    NAME_PART_BOUNDARY,
    PASSWORD_IDIOM,
    PASSWORD_NAME_PART,
    QUOTE,
    ASSIGNMENT_SEPARATOR,
    SOCKET,
)

# Words that are common in identifiers, placeholders, messages and file names.
DICTIONARY = """
    access account admin api application auth base build cache change class client code config confirm connection
    content count create current data default demo dummy element empty enter env error event example expired factory
    fake false field file form function get handler hash here hidden home host image incorrect index input insert
    invalid item key label lambda length lib list load local login main manager message missing model module name new
    nil none null number object old optional output page pass password path placeholder private project prompt public
    pwd read redacted replace request required reset resource response result sample secret self server service
    session settings source str string system table test text the time todo token true type undefined unknown update
    user value version view write your
""".split()
# Stop words used to detect natural-language sentences.
STOP_WORDS = """
    a an and are at be by can do for has in is it must no not of on or please that the this to was will with you your
""".split()

# Prefixes of well-known provider keys, JWTs and private key files.
_ISSUER_PREFIX = "^(A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN )"
# A function call, subscript, attribute access, shell or template variable, or the start of a list or block.
_CODE_EXPRESSION = (
    r"^[@$&*]?[A-Za-z_][a-z_]*+(?:[A-Z][a-z_]++)*+(?:[(\[](?:[\w.$()\[\]]*+$|[)\]])|(?:\.|::|->)[A-Za-z_][a-z_]{2})"
    r"|^(?:[$#%]?[{(\[]++|<)[\w .:|$/-]*+(?:[})\]>]|$)|^[$%](?:[A-Z_]++|[a-z_]++(?:[A-Z][a-z]++)*+)\d*+%?$"
)
_DIGEST_CONTEXT = (
    r"(?i)(?<![a-z])(sha\d*|md5|commit|checksum|digest|hash|uuid|id|base64)\W++$"
)
# Name suffixes that indicate credential metadata, and prefixes of non-secret keys such as "primary_key".
_SECRET_METADATA_NAME = (
    rf"{NAME_PART_BOUNDARY}(?i:(?:algorithm|count|dir|endpoint|expiry|field|file|format|header|hint|id|label|length|limit|name"
    r"|path|policy|prefix|size|ttl|type|uri|url|version)s?$|(?:cache|foreign|max|partition|primary|public|sort)[_.-]?"
    r"(?:key|token))"
)


def features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Return the feature vector as an array of doubles. ``value`` must be non-empty and all inputs non-null."""
    length = F.length(value)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def build_feature_array(prefix: Column) -> Column:
        name = regexp_extract(prefix, f"^{NAME}", 0)
        has_password_context = before.rlike(
            rf"(?:://[^\s:/]*+:|{PASSWORD_IDIOM})\z"
        ) | after.rlike(f"^{SOCKET}")
        is_password = name.rlike(PASSWORD_NAME_PART) | has_password_context
        is_key = name.rlike(KEY_NAME_PART) | before.rlike(
            rf"(?:[Bb]earer |Basic |{KEY_IDIOM})\z"
        )
        feature_columns = {
            "length": length,
            "variety": size(array_distinct(split(value, ""))) / least(length, lit(16)),
            "digits": match_coverage("[0-9]+"),
            "capitals": match_coverage("[A-Z]+"),
            "separators": match_coverage("[-_./]+"),
            "symbols": match_coverage(r"[!#$%&*+=?@^~]+"),
            "spaces": match_coverage(r"\s+"),
            "class_transitions": match_rate(
                r"\p{Ll}(?=\P{Ll})|\p{Lu}(?=\P{L})|\d(?=\D)|[^\p{L}\d](?=[\p{L}\d])"
            ),
            "letter_digit_transitions": match_rate(
                "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
            ),
            "dictionary_coverage": match_coverage(f"(?i){dictionary_pattern}"),
            "word_coverage": match_coverage(r"\p{Lu}?[\p{Ll}\p{Lo}]{3,}+|\p{Lu}{4,}+"),
            "is_a_word": value.rlike(
                r"^[(*_]*+(?:\p{L}[\p{Ll}\p{Lo}'’-]*+|\p{Lu}++)[.,:;!?)\]}*_]*+$"
            ),
            "is_a_sentence": value.contains(" ")
            & value.rlike(rf"(?i)(?<!\S)(?:{'|'.join(STOP_WORDS)})(?!\S)"),
            "is_an_expression": value.rlike(_CODE_EXPRESSION)
            | value.rlike(r"^[\s),;+]++(?:[\w.]*+[\s(,+]*+)$"),
            "issuer_prefix": value.rlike(_ISSUER_PREFIX),
            "path_of_samples": path.rlike(
                r"(?i)(^|[^a-z])(test|example|sample|fixture|mock|doc|lock)s?([^a-z]|$)"
            ),
            "path_of_settings": path.rlike(
                r"(?i)\.env|config|settings|credentials|secrets"
            ),
            "named_as_password": is_password,
            "named_as_secret": is_password | is_key,
            "named_as_detail": name.rlike(_SECRET_METADATA_NAME),
            "named_as_digest": before.rlike(_DIGEST_CONTEXT),
            "is_literal": before.rlike(rf"(?:{QUOTE}|\S[=:>])$"),
            "is_an_argument": prefix.rlike(rf"{ARGUMENT}.\z")
            | (before.rlike(r""",\s?["']\z""") & is_password),
            "has_no_sign": before.rlike(r"\w \z"),
            "follows_a_word": left(before, F.length(before) - F.length(prefix)).rlike(
                r"\p{L} $"
            ),
            "goes_on_in_words": after.rlike(r"^[,;]? ++\p{L}"),
            "called_an_example": concat_ws(" ", before, after).rlike(
                r"(?i)\b(for example|dummy|fake|placeholder)\b"
            ),
        }
        return array(*(feature.cast("double") for feature in feature_columns.values()))

    return let(
        regexp_extract(
            before,
            rf"{NAME_START}(?>{NAME}{ASSIGNMENT_SEPARATOR}|--{NAME} ){OPENING_QUOTE}\z",
            0,
        ),
        build_feature_array,
    )
