"""Synthetic labelled findings to bootstrap the secret detection forest until real training data is available.

Findings are generated from well-known credential formats and common false positives. No value is a real credential.
"""

import json
from dataclasses import asdict, dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from ledgermill.llm.secret_features import DICTIONARY, STOP_WORDS

_HEX = tuple(digits + "abcdef")
_BASE32 = tuple(ascii_uppercase + "234567")
_BASE62 = tuple(ascii_letters + digits)
_BASE64 = (*_BASE62, "+", "/")
_SYLLABLES = (
    *"aeiou",
    *(consonant + vowel for consonant in "bcdfghklmnprstvwz" for vowel in "aeinr"),
)
_PASSWORD_CHARS = (*_BASE62, *digits, *"!#$%&*@^?+" * 2, *"-_.()=")
_WORD_STARTS = ("", "", *"ABEST")
_LINKING_WORDS = tuple(f" {word} " for word in STOP_WORDS)
_WORD_SEPARATORS = (*_LINKING_WORDS, *(" ", " ", "\n", ".\n  A") * 6)
_BRACKETS = ("(", "()", "(x)", "[0]", "[", "(32)", "[i])")
_NUMBERS = ("1", "2", "7", "42", "99", "123", "007", "1984", "2020")
_NUMBERED_WORDS = (" 1st", " 2nd", " 3rd", " 7th", " 8px", " 90s", " F5")
_WORDS_WITH_SYMBOL = tuple(
    word + symbol
    for word in ("Fox", "Rose", "Tulip", "Autumn", "Dolphin")
    for symbol in "#@!_-"
)

# Templates for the context preceding a value. Each has a placeholder for a name and represents one kind of syntax.
_QUOTED_TEMPLATES = (
    '{} = "',
    '"{}": "',
    "{} => '",
    '{} := "',
    "{}='",
    "\n{}: '",
    'and then {} = "',
    "const {} = '",
    "<{}>",
)
_SETTING_TEMPLATES = ("{}=", "\n{}=", "export {}=", "?{}=", "log in with {}=", " --{}=")
_SPACED_TEMPLATES = ("{} = ", "{}: ", "\n{} = ", "\n{}: ", "run --{} ")
_SENTENCE_TEMPLATES = (
    "and here is the {}: ",
    "The {}: ",
    "this is our {}:\n",
    "it. {}: ",
)
_RECORD_TEMPLATES = (
    '<add key="{}" value="',
    '"name": "{}", "value": "',
    "- name: {} value: ",
    '<entry key="{}">',
)
_ARGUMENT_TEMPLATES = ('put("{}", "', "set('{}', '", 'client.{}("')
_BLOCK_TEMPLATES = ("{}: |\n", "{}: >- ")
_ASSIGNMENT_TEMPLATES = (
    _QUOTED_TEMPLATES
    + _SETTING_TEMPLATES
    + _SPACED_TEMPLATES
    + _RECORD_TEMPLATES
    + _ARGUMENT_TEMPLATES
)

_GENERIC_KEY_NAMES = ("key", "token", "Key", "keys", "secret", "auth", "credentials")
_API_KEY_NAMES = (
    "api_key",
    "token",
    "SECRET_KEY",
    "client_secret",
    "accessToken",
    "SECRET_OF_THE_BILLING_SERVICE",
    "key",
)
_PASSWORD_FIELD_NAMES = (
    "password",
    "Password",
    "DB_PASSWORD",
    "pwd",
    "adminPass",
    "passphrase",
)
_METADATA_NAMES = (
    "key_id",
    "token_url",
    "password_file",
    "secretName",
    "public_key",
    "cache_key",
    "max_tokens",
)


def _build_contexts(
    templates: tuple[str, ...], names: tuple[str, ...]
) -> tuple[str, ...]:
    return tuple(template.format(name) for template in templates for name in names)


_PROSE_CONTEXTS = (
    "",
    "and then ",
    "it was in the ",
    "see\n",
    "of (",
    'name = "',
    "https://",
)
_URL_USER_CONTEXTS = ("postgres://app:", "redis://:") * 4
_COMMAND_CONTEXTS = (
    "curl -u app:",
    "mysql -p",
    "sshpass -p '",
    "app IDENTIFIED BY '",
    "WITH PASSWORD '",
) * 2
_NO_OPERATOR_CONTEXTS = (
    "login app password ",
    "\nENV DB_PASSWORD ",
    "\nuserpass ",
    "the password ",
    "app identified by ",
) * 3
_HEADER_CONTEXTS = (
    "Authorization: Bearer ",
    "Authorization: Basic ",
    "Cookie: JSESSIONID=",
    "/file?sig=",
)
_KEY_CONTEXTS = (
    _build_contexts(_ASSIGNMENT_TEMPLATES, _API_KEY_NAMES)
    + (*_HEADER_CONTEXTS, "\nENV API_KEY ") * 4
)
_PASSWORD_CONTEXTS = (
    _build_contexts(_ASSIGNMENT_TEMPLATES, _PASSWORD_FIELD_NAMES)
    + _URL_USER_CONTEXTS
    + _COMMAND_CONTEXTS
    + _NO_OPERATOR_CONTEXTS
    + ("the password is ",) * 8
)
_CREDENTIAL_CONTEXTS = _KEY_CONTEXTS + _PASSWORD_CONTEXTS
_SENTENCE_CONTEXTS = (
    _build_contexts(_SENTENCE_TEMPLATES, _GENERIC_KEY_NAMES + _PASSWORD_FIELD_NAMES[:2])
    + ("the password is ",) * 4
)
_MENTION_CONTEXTS = ("your password ", "a token ", "the secret ", "is identified by ")
_LOOKUP_CONTEXTS = _build_contexts(
    _ARGUMENT_TEMPLATES, _GENERIC_KEY_NAMES + _PASSWORD_FIELD_NAMES
)
_STRING_END_CONTEXTS = _build_contexts(
    ('"Enter {}: "', '"&{}="'), _GENERIC_KEY_NAMES + _PASSWORD_FIELD_NAMES
)
_CODE_CONTEXTS = _build_contexts(
    ("{} = ", "rows, {}=", "({}=", "{}: ", "if {} == ", "let {} = "),
    _GENERIC_KEY_NAMES + _PASSWORD_FIELD_NAMES,
)
_DESCRIPTION_CONTEXTS = _build_contexts(
    _QUOTED_TEMPLATES + _BLOCK_TEMPLATES * 4, _GENERIC_KEY_NAMES + _PASSWORD_FIELD_NAMES
)
_DIGEST_CONTEXTS = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5=",
    '"id": "',
    "request_id=",
    "image/png;base64,",
)

_PRODUCTION_PATHS = ("", "", "src/app.py", ".env", "config/production.yml", "notes.txt")
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "yarn.lock",
)


@dataclass(frozen=True)
class _FindingSpec:
    """Specification for generating one kind of finding.

    A value consists of a prefix, ``fewest`` to ``most`` of the ``parts``, and a suffix from ``endings``. Each tuple
    lists the choices to sample from.
    """

    is_secret: bool
    before: tuple[str, ...]
    parts: tuple[str, ...]
    fewest: int
    most: int
    prefixes: tuple[str, ...] = ("",)
    endings: tuple[str, ...] = ("",)
    after: tuple[str, ...] = ("", " and so on", '"\n', "\nport: 5432")
    paths: tuple[str, ...] = _PRODUCTION_PATHS + _SAMPLE_PATHS


def _words(template: str) -> tuple[str, ...]:
    return tuple(
        template.format(lower=word, upper=word.upper(), title=word.title())
        for word in DICTIONARY
    )


_PRIVATE_KEY_HEADERS = (
    "-----BEGIN PRIVATE KEY-----\n",
    "-----BEGIN EC PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n",
)
_CREDENTIAL_SPECS = (
    # Keys with a known provider prefix or header.
    _FindingSpec(
        True,
        _PROSE_CONTEXTS
        + _KEY_CONTEXTS[::8]
        + _build_contexts(_ASSIGNMENT_TEMPLATES, _METADATA_NAMES[:1]),
        _BASE32,
        16,
        16,
        ("AKIA", "ASIA"),
    ),
    _FindingSpec(
        True,
        _PROSE_CONTEXTS + _DIGEST_CONTEXTS,
        tuple(ascii_uppercase),
        16,
        16,
        ("AKIA", "ASIA"),
    ),
    _FindingSpec(
        True,
        _PROSE_CONTEXTS + _KEY_CONTEXTS[::8],
        _BASE62,
        20,
        48,
        ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza"),
    ),
    _FindingSpec(
        True,
        _PROSE_CONTEXTS + _KEY_CONTEXTS[::8],
        (*_BASE62, *"-_."),
        60,
        200,
        ("eyJ",),
    ),
    _FindingSpec(
        True,
        _PROSE_CONTEXTS + _KEY_CONTEXTS[::8],
        (*_BASE64, "\n"),
        40,
        300,
        _PRIVATE_KEY_HEADERS,
        ("", "\n-----END KEY-----"),
    ),
    # Random keys.
    _FindingSpec(True, _CREDENTIAL_CONTEXTS, _HEX, 10, 24),
    _FindingSpec(True, _CREDENTIAL_CONTEXTS, _HEX, 24, 64),
    _FindingSpec(True, _KEY_CONTEXTS, (*_HEX, "-", "-"), 36, 36),
    _FindingSpec(True, _CREDENTIAL_CONTEXTS, _BASE62, 10, 24),
    _FindingSpec(True, _KEY_CONTEXTS, _BASE64, 16, 64, endings=("", "=", "==")),
    _FindingSpec(True, _KEY_CONTEXTS, _PASSWORD_CHARS, 8, 16),
    _FindingSpec(
        True,
        _CREDENTIAL_CONTEXTS,
        tuple(char.lower() for char in _PASSWORD_CHARS),
        12,
        50,
    ),
    _FindingSpec(True, _PROSE_CONTEXTS, _BASE62, 28, 64, paths=_PRODUCTION_PATHS),
    # Random and human-chosen passwords.
    _FindingSpec(True, _PASSWORD_CONTEXTS, _PASSWORD_CHARS, 4, 8),
    _FindingSpec(True, _PASSWORD_CONTEXTS, _PASSWORD_CHARS, 8, 24),
    _FindingSpec(
        True,
        _build_contexts(_QUOTED_TEMPLATES, _PASSWORD_FIELD_NAMES + _API_KEY_NAMES),
        (*_PASSWORD_CHARS, *" " * 12),
        10,
        30,
    ),
    _FindingSpec(
        True,
        _build_contexts(
            _QUOTED_TEMPLATES + _SPACED_TEMPLATES * 2 + _BLOCK_TEMPLATES * 2,
            _PASSWORD_FIELD_NAMES + _API_KEY_NAMES,
        ),
        (*_PASSWORD_CHARS, *"  \n" * 4),
        12,
        60,
    ),
    _FindingSpec(
        True,
        _PASSWORD_CONTEXTS,
        (*_SYLLABLES, *digits * 3),
        4,
        10,
        _WORD_STARTS,
        _NUMBERS,
        paths=_PRODUCTION_PATHS,
    ),
    _FindingSpec(
        True,
        _PASSWORD_CONTEXTS,
        _SYLLABLES,
        2,
        5,
        _WORD_STARTS,
        (*_NUMBERS, "1!", "#12", "@2019"),
        paths=_PRODUCTION_PATHS,
    ),
    _FindingSpec(
        True,
        _PASSWORD_CONTEXTS,
        _words("{lower}") + _words("{title}"),
        1,
        2,
        endings=_NUMBERS[4:],
        paths=_PRODUCTION_PATHS,
    ),
    _FindingSpec(
        True,
        _PASSWORD_CONTEXTS + _NO_OPERATOR_CONTEXTS * 4,
        tuple(digits),
        2,
        4,
        _WORDS_WITH_SYMBOL,
        paths=_PRODUCTION_PATHS,
    ),
    _FindingSpec(
        True, _PASSWORD_CONTEXTS, tuple(digits), 5, 20, paths=_PRODUCTION_PATHS
    ),
    _FindingSpec(
        True,
        _build_contexts(_QUOTED_TEMPLATES + _SETTING_TEMPLATES, _PASSWORD_FIELD_NAMES)
        + _URL_USER_CONTEXTS,
        _SYLLABLES,
        3,
        7,
        paths=_PRODUCTION_PATHS,
    ),
    _FindingSpec(
        True,
        _build_contexts(_QUOTED_TEMPLATES, _PASSWORD_FIELD_NAMES),
        (*_SYLLABLES, *("ter ", "ing ", "ock ") * 12),
        8,
        14,
        paths=_PRODUCTION_PATHS,
    ),
)
_FALSE_POSITIVE_SPECS = (
    # Examples and placeholders.
    _FindingSpec(False, _PASSWORD_CONTEXTS, _SYLLABLES, 4, 6, paths=_SAMPLE_PATHS),
    _FindingSpec(
        False,
        _KEY_CONTEXTS,
        _BASE62,
        16,
        40,
        after=(" (dummy)", '"  # fake', ", for example"),
        paths=_SAMPLE_PATHS,
    ),
    _FindingSpec(
        False,
        _CREDENTIAL_CONTEXTS,
        _words("_{lower}") + _words("-{lower}"),
        1,
        4,
        ("your", "my", "sk-your", "<your"),
    ),
    _FindingSpec(
        False,
        _CREDENTIAL_CONTEXTS,
        _words("_{upper}"),
        1,
        4,
        ("YOUR", "$APP", "${DB", "<MY", "%S3"),
    ),
    _FindingSpec(
        False,
        _CREDENTIAL_CONTEXTS,
        _words("{lower}") + _words("{title}"),
        1,
        1,
        endings=("", "", ")", "):"),
    ),
    _FindingSpec(False, _HEADER_CONTEXTS, _SYLLABLES, 1, 5),
    _FindingSpec(
        False, _PASSWORD_CONTEXTS, _words("{lower}"), 1, 2, endings=("", "", "me")
    ),
    _FindingSpec(
        False,
        _CREDENTIAL_CONTEXTS,
        ("xxxx", "XXXX", "****", "...."),
        1,
        8,
        ("", "", "", "ghp_", "sk-"),
    ),
    _FindingSpec(
        False,
        _build_contexts(_QUOTED_TEMPLATES + _SETTING_TEMPLATES, _PASSWORD_FIELD_NAMES)
        + _URL_USER_CONTEXTS,
        ("x",),
        3,
        24,
    ),
    # Long words, numbers, digests, names and paths.
    _FindingSpec(False, _PROSE_CONTEXTS, (*_SYLLABLES, *"éüñß"), 8, 18, _WORD_STARTS),
    _FindingSpec(False, _PROSE_CONTEXTS, tuple(ascii_lowercase), 16, 70, _WORD_STARTS),
    _FindingSpec(
        False,
        _PROSE_CONTEXTS,
        (*(syllable.upper() for syllable in _SYLLABLES), *"_" * 15),
        8,
        24,
        endings=("", "="),
    ),
    _FindingSpec(False, _PROSE_CONTEXTS + _DIGEST_CONTEXTS, tuple(digits), 16, 24),
    _FindingSpec(False, _PROSE_CONTEXTS + _DIGEST_CONTEXTS, _HEX, 16, 64),
    _FindingSpec(False, _PROSE_CONTEXTS + _DIGEST_CONTEXTS, (*_HEX, "-", "-"), 36, 36),
    _FindingSpec(False, _DIGEST_CONTEXTS, _BASE64, 20, 90),
    _FindingSpec(
        False,
        _PROSE_CONTEXTS,
        _words("{title}") + _words("_{lower}") + _words("-{lower}") + _NUMBERS * 4,
        4,
        9,
    ),
    _FindingSpec(
        False,
        _PROSE_CONTEXTS * 20 + _KEY_CONTEXTS,
        _words("/{lower}") + ("/v2", "/2020") * 9,
        3,
        6,
        ("", "com", "https:/"),
    ),
    _FindingSpec(
        False,
        _build_contexts(_ASSIGNMENT_TEMPLATES, _METADATA_NAMES),
        (*_SYLLABLES, *_HEX * 4, *"-_/." * 4),
        2,
        12,
    ),
    # Prose.
    _FindingSpec(
        False,
        _SENTENCE_CONTEXTS,
        (*_SYLLABLES, *"é-'"),
        1,
        7,
        _WORD_STARTS,
        ("", "", ".", "!", "?", ")"),
    ),
    _FindingSpec(
        False,
        _SENTENCE_CONTEXTS + _CODE_CONTEXTS,
        _SYLLABLES,
        1,
        7,
        _WORD_STARTS,
        after=(" and so on", ", or else"),
    ),
    _FindingSpec(
        False,
        _SENTENCE_CONTEXTS + _CODE_CONTEXTS,
        tuple(digits),
        1,
        4,
        endings=("", "", "", ".", "%", ")", "th", "-A", ".5"),
    ),
    _FindingSpec(
        False,
        _MENTION_CONTEXTS,
        (*digits, *"-./:"),
        1,
        6,
        ("1", "2", "(3", "#4", "$5"),
        ("", "", ".", "x", "FA", "-bit"),
    ),
    _FindingSpec(
        False,
        _MENTION_CONTEXTS,
        tuple(ascii_uppercase),
        2,
        5,
        ("", "", "("),
        ("1", "2)", "-8", "256", "13."),
    ),
    _FindingSpec(
        False,
        _MENTION_CONTEXTS,
        _SYLLABLES,
        2,
        5,
        endings=("@mail.test", ".b7@post.example", "@home.test."),
    ),
    _FindingSpec(
        False,
        tuple(f'{context}"' for context in _MENTION_CONTEXTS[1:]),
        (*_SYLLABLES, *" " * 20),
        1,
        9,
        _WORD_STARTS,
    ),
    _FindingSpec(
        False,
        _build_contexts(
            _QUOTED_TEMPLATES + _ARGUMENT_TEMPLATES,
            _GENERIC_KEY_NAMES + _PASSWORD_FIELD_NAMES,
        ),
        _words(" {lower}"),
        1,
        2,
        _words("{title}"),
    ),
    _FindingSpec(
        False,
        _build_contexts(
            _QUOTED_TEMPLATES + _ARGUMENT_TEMPLATES,
            _GENERIC_KEY_NAMES + _PASSWORD_FIELD_NAMES,
        ),
        _SYLLABLES + _LINKING_WORDS,
        2,
        24,
        ("Do not ", "must be ", "The "),
        ("", ".", "!", " 8 times"),
    ),
    _FindingSpec(
        False,
        _DESCRIPTION_CONTEXTS,
        _SYLLABLES + _WORD_SEPARATORS,
        15,
        90,
        _WORD_STARTS,
    ),
    _FindingSpec(
        False,
        _SENTENCE_CONTEXTS + _CODE_CONTEXTS,
        (*digits, " 1", " 2", ", 3", ".", "% 4", "-A, 5"),
        3,
        16,
        ("1 2",),
    ),
    _FindingSpec(
        False,
        _build_contexts(_SPACED_TEMPLATES, _GENERIC_KEY_NAMES),
        _NUMBERED_WORDS,
        1,
        6,
        ("4th",),
    ),
    _FindingSpec(
        False,
        _build_contexts(_QUOTED_TEMPLATES, _METADATA_NAMES),
        _PASSWORD_CHARS + _LINKING_WORDS,
        9,
        40,
        ("It is ",),
    ),
    # Code.
    _FindingSpec(
        False,
        _build_contexts(_ASSIGNMENT_TEMPLATES, _GENERIC_KEY_NAMES),
        _SYLLABLES,
        1,
        6,
        _WORD_STARTS,
        ("", "", ")", "1", "_2", "-10"),
    ),
    _FindingSpec(
        False,
        _build_contexts(_ASSIGNMENT_TEMPLATES, _GENERIC_KEY_NAMES),
        (*_SYLLABLES, *("_", "-", ".", "Co", "Li", "Re") * 5),
        3,
        12,
    ),
    _FindingSpec(
        False,
        _LOOKUP_CONTEXTS,
        (*_SYLLABLES, *("_", "/", ".", "Co", "Re") * 3),
        1,
        10,
        _WORD_STARTS,
    ),
    _FindingSpec(False, _CODE_CONTEXTS, tuple(ascii_letters + "{}[]()?*%<>/"), 1, 2),
    _FindingSpec(
        False,
        _CREDENTIAL_CONTEXTS,
        _words("{title}"),
        1,
        4,
        ("get", "self.", "os.environ.", "new"),
    ),
    _FindingSpec(
        False, _CODE_CONTEXTS, _SYLLABLES, 1, 5, ("", "re.", "args.", "a_"), _BRACKETS
    ),
    _FindingSpec(
        False,
        _CREDENTIAL_CONTEXTS,
        _SYLLABLES,
        2,
        5,
        ("$", "${", "{", "{{ ", "<", "$(", "%(", "this.", "$row->"),
        ("", "}"),
    ),
    _FindingSpec(
        False, _STRING_END_CONTEXTS, _SYLLABLES, 0, 3, (") ", " + "), (" + ",)
    ),
)
_FINDING_SPECS = _CREDENTIAL_SPECS + _FALSE_POSITIVE_SPECS
_FINDING_SPECS_SCHEMA = """array<struct<
    is_secret: boolean, before: array<string>, parts: array<string>, fewest: int, most: int,
    prefixes: array<string>, endings: array<string>, after: array<string>, paths: array<string>
>>"""


def generate_starter_findings(
    spark: SparkSession, rows_per_spec: int = 150, seed: int = 0
) -> DataFrame:
    """Generate ``rows_per_spec`` findings per spec, with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    specs = from_json(
        lit(json.dumps([asdict(spec) for spec in _FINDING_SPECS])),
        _FINDING_SPECS_SCHEMA,
    )
    df = spark.range(rows_per_spec * len(_FINDING_SPECS), numPartitions=1)
    df = df.select(
        "id",
        inline(F.slice(specs, (col("id") % len(_FINDING_SPECS) + 1).cast("int"), 1)),
    )

    def random_int(upper_bound: Column, salt: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), "id", lit(salt)), upper_bound).cast("int")

    def random_choice(choices_col: str, salt: Column | None = None) -> Column:
        return get(
            choices_col,
            random_int(size(choices_col), choices_col if salt is None else salt),
        )

    num_parts = col("fewest") + random_int(col("most") - col("fewest") + 1, "count")
    parts = transform(sequence(lit(1), num_parts), lambda i: random_choice("parts", i))
    value = concat_ws("", random_choice("prefixes"), parts, random_choice("endings"))
    columns = [
        value,
        random_choice("before"),
        random_choice("after"),
        random_choice("paths"),
        "is_secret",
    ]
    return df.select(columns).toDF("value", "before", "after", "path", "is_secret")
