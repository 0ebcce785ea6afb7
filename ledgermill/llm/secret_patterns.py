"""Java regular expressions for detecting credentials.

A *prefix* is the text that introduces a value, such as a name and its separator. Every prefix pattern also matches at
the end of the input, so the same pattern can find a candidate and later classify the text before it. All patterns scan
forwards, run in linear time and have no length limits.
"""

# Names.

# The boundary between two parts of an identifier, in snake case, camel case or any other convention.
NAME_PART_BOUNDARY = (
    r"(?:(?<![A-Za-z])|(?![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z]))"
)
# Identifier parts that indicate a password or key, including common compounds such as "dbpass" and "apikey".
PASSWORD_NAME_PART = (
    r"(?:(?i:pass(?:word|wd|phrase|code)s?)"
    rf"|{NAME_PART_BOUNDARY}(?i:(?:admin|bind|db|key|require|root|store|user)?(?:pass|psk|pwd?))){NAME_PART_BOUNDARY}"
)
KEY_NAME_PART = (
    rf"{NAME_PART_BOUNDARY}(?i:(?:master)?auth|(?:access|api|app|auth|client|jwt|master|private|refresh|secret|session)?"
    rf"(?:credential|key|secret|token)s?){NAME_PART_BOUNDARY}"
)
# Every password or key name part contains one of these substrings.
NAME_PART_STEMS = ("auth", "credent", "key", "pass", "psk", "pw", "secret", "token")
# "Password" in German, French, Spanish, Portuguese, Dutch, Russian, Chinese and Japanese.
_PASSWORD_WORDS = (
    "passwort",
    "kennwort",
    "mot de passe",
    "contraseña",
    "senha",
    "wachtwoord",
    "пароль",
    "密码",
    "パスワード",
)

NAME_START = r"(?<![\w.-])"
NAME = r"[\w.-]++"

# Separators between a name and its value.

_NAME_END = r"""(?:\\?["'`”]|&quot;|\*\*)?(?:\[\d*+)?\]?"""
_DECLARED_TYPE = r"(?:(?::[ \t]*+(?:&'static |[&\w.\[<]*?)| )(?i:string|str|bytes)[\]>?]*+(?: \| \w++)*+(?=[ \t]*+=))?+"
# Operators used in code, config files and Markdown, followed by XML tags.
_OPERATOR = (
    rf"{_NAME_END}{_DECLARED_TYPE}\s*+"
    r"(?>=>|:=|<-|===?|(?:\?\??|\|\|)?=|：|:\*\*(?= )|:(?: [|>][+-]?(?=\s))?+(?!:|//))"
)
_TAG = r""">(?=[^<>\n]++</|\z)|["']>(?=[^<>\n]++</(?:entry|param|prop)|\z)"""
# A record with the name in one field and the value in the next.
_NEXT_FIELD = (
    r"""(?:</name>\s*+<value>|(?:["'],?)?+\s*+["']?+(?i:value)["']?+[ \t]*+[=:])"""
)
# The last argument of a call, where the name is either the function or the first argument.
ARGUMENT = r"""(?:\(|["'],)[ \t]*+(?=["'])"""
_CALL_END_LOOKAHEAD = r"""(?=(?:"[^"\n]++"|'[^'\n]++')[ \t]*+\)|["']\z)"""
# The default literal for a missing setting.
_FALLBACK = r"""(?:(?:["'][)\]])?+[ \t]*+(?:\|\||\?[?:])|["'][)\]] or)(?=[ \t]*+["'])"""
# Whitespace is a separator only if the value is quoted or has a digit or symbol. Anything else is treated as prose.
_SPACE_SEPARATOR = r"""[ \t]++(?=["'`]|[^\s\d#$%&*@^=]*+[\d#$%&*@^]|\z)"""
_SECRET_KEYWORD_LOOKBEHIND = r"(?<=(?i:pass|passwd|password|secret|token|auth|_key))"
_WORD_OR_CELL_SEPARATOR = (
    rf"{_SECRET_KEYWORD_LOOKBEHIND}(?:[ \t]++\|(?!\S))?+{_SPACE_SEPARATOR}"
)
_IS_SEPARATOR = r" is(?<=(?i:password) is)[:\s]"
ASSIGNMENT_SEPARATOR = rf"(?:{_OPERATOR}|{_TAG}|{_NEXT_FIELD}|{ARGUMENT}{_CALL_END_LOOKAHEAD}|{_FALLBACK}|{_IS_SEPARATOR}|{_WORD_OR_CELL_SEPARATOR})"
QUOTE = r"""(?:["'`“‘]|&quot;)"""
OPENING_QUOTE = rf"""\s*+(?>"{{3}}|'{{3}}|[bru@\\]?["'`]|{QUOTE})?+"""

# Prefixes.


def _build_assignment_pattern(separator: str) -> str:
    """Build a pattern for a password or key name that is followed by ``separator`` or used as a CLI option."""
    secret_name_lookahead = rf"(?=[\w.-]*?(?:{PASSWORD_NAME_PART}|{KEY_NAME_PART}))"
    return rf"{NAME_START}(?={NAME}{separator}|--){secret_name_lookahead}(?>{NAME}{separator}|--{NAME}[ \t]++(?!-))"


def _build_cli_option_pattern(
    command: str, option: str, gap_pattern: str = r"\\\r?\n|[^\n]"
) -> str:
    """Build a pattern for a command line up to ``option``. It stops at a repeated ``command`` to avoid rescanning."""
    return (
        rf"{NAME_START}{command}(?:(?!{command}| {option})(?:{gap_pattern}))*+ {option}"
    )


def _build_literal_argument_pattern(function: str, position: int) -> str:
    """Build a pattern for a call up to the quoted argument at ``position``. Earlier ones must be quoted or names."""
    return rf"""(?i:{function})\((?:(?:"[^"\n]*+"|'[^'\n]*+'|[\w.]++),\s*+){{{position - 1}}}(?=["'])"""


ASSIGNMENT = _build_assignment_pattern(ASSIGNMENT_SEPARATOR) + OPENING_QUOTE
SETTING = _build_assignment_pattern(_OPERATOR) + OPENING_QUOTE
# A YAML key with a block scalar value. The two groups capture the indentation of the key and of the block.
BLOCK_SETTING = (
    r"(?<![^\n])([ \t]*+)"
    + _build_assignment_pattern(r": [|>][+-]?[ \t]*+\r?\n")
    + r"(\1[ \t]++)"
)
URL_USER = r"""://[^\s:/"'<>]*+:"""
SOCKET_USER = rf"{NAME_START}{NAME}:"

_LOCALIZED_SEPARATOR = (
    rf"""(?:["']?+[ \t]*+[:=：][ \t]*+| (?:es|est|ist|lautet){_SPACE_SEPARATOR})"""
)

# Special-case credential prefixes, keyed by a short substring that each match contains.
_KEY_IDIOMS = {
    # Headers, cookies and URLs.
    "author": r"""(?i:authorization["']?+\]?+[ \t]*+[:=,][ \t]*+["']?+(?:basic|bearer|token) )""",
    "sess": r"(?i:sess(?:ion)?id)=",
    "g=": r"[?&]sig=",
    "gnature=": r"[?&](?i:x-\w++-)?+[Ss]ignature=",
}
_PASSWORD_IDIOMS = {
    # Commands.
    "curl ": _build_cli_option_pattern("curl(?= )", "(?:-u ?+|--user[ =])")
    + r"""["']?+[^\s:"']++:""",
    "mysql": _build_cli_option_pattern("mysql", "-p") + r"(?!\s|\d++:\d)",
    "sshpass ": _build_cli_option_pattern("sshpass(?= )", "-p ?+"),
    " -p ": "|".join(
        [
            _build_cli_option_pattern("(?:login|mongo(?:sh|dump)?)(?= )", "-p "),
            _build_cli_option_pattern("(?:sqlcmd|unzip)", "-P "),
        ]
    ),
    " -a ": _build_cli_option_pattern("redis-cli", "-a "),
    "ldap": _build_cli_option_pattern("ldap(?:add|modify|search)", "-w "),
    "sqlplus ": r"sqlplus (?:-\w )*+\w++/",
    "-secure": r"""(?i:ConvertTo-SecureString (?:-String )?+)(?=["'])""",
    # SQL statements, function calls and connection strings.
    "dent": rf"(?i:identified (?:with \w++ )?by){_SPACE_SEPARATOR}",
    "auth": _build_literal_argument_pattern("auth(?: ?= ?)?|authenticate", 2),
    "credent": _build_literal_argument_pattern("credentials?", 2),
    "n(": _build_literal_argument_pattern("login", 2),
    "getconn": _build_literal_argument_pattern("getConnection", 3),
    "jdbc:": r"jdbc:oracle:\w++:\w++/",
    # Prose and non-English labels.
    "password ": _build_cli_option_pattern(
        "(?i:password) (?:for|of|on|to)(?= )", "is:?(?= )", r"[^\n.]|\.(?=\w)"
    )
    + _SPACE_SEPARATOR,
    **{word: f"(?iu:{word}){_LOCALIZED_SEPARATOR}" for word in _PASSWORD_WORDS},
}
KEY_IDIOM, PASSWORD_IDIOM = (
    rf"""(?:{"|".join(idioms.values())})["']?+"""
    for idioms in (_KEY_IDIOMS, _PASSWORD_IDIOMS)
)
IDIOM = f"(?:{KEY_IDIOM}|{PASSWORD_IDIOM})"
IDIOM_STEMS = (*_KEY_IDIOMS, *_PASSWORD_IDIOMS)

# Values.

_SINGLE_LINE_QUOTED_VALUE = "|".join(
    [
        r'(?<=\\")(?:[^"\\\n]|\\[^"\n])++(?=\\")',
        *(
            rf"(?<={quote}{{3}})(?:[^{quote}]|{quote}(?!{quote}{quote}))++(?={quote})"
            for quote in "\"'"
        ),
        *(
            rf"(?<={quote})(?:[^{quote}\\\n]|\\.|{quote}{quote})++(?={quote})"
            for quote in "\"'`"
        ),
        *(
            rf"(?<={opening})[^{opening}{closing}\n]++(?={closing})"
            for opening, closing in ("“”", "‘’")
        ),
        r"(?<=&quot;)(?:(?!&quot;)[^\n])++(?=&quot;)",
    ]
)
# A value between XML tags, or in braces in a connection string.
_ENCLOSED_VALUE = r"""(?<=\w>)[^<>\n]++(?=</)|(?<=\w=)\{[^{}\n]++\}(?=;)"""
# An unquoted value ends at whitespace, a closing quote or tag, or the next key-value pair.
_UNQUOTED_VALUE = (
    rf"(?:(?![,;](?!\S)|[,;&][A-Za-z_]{NAME}=|</|&quot;|{_build_assignment_pattern(_OPERATOR)}\s*+\S)"
    r"""(?:[^\s"'`”]|(?<!["'`])["'`](?=\w)))++"""
)
ASSIGNED_VALUE = f"{_SINGLE_LINE_QUOTED_VALUE}|{_ENCLOSED_VALUE}|{_UNQUOTED_VALUE}"

_LINE_END = r"(?=[ \t]*+(?:\r?\n|\z|(?<=\s)#\s))"
_NON_WORD_TOKEN = r"""(?=[^\s\d#$%&*@^=:：<]*+[\d#$%&*@^])[A-Za-z\d][^\s=:：<"']*+"""
# A quoted value may extend to a closing quote that ends a later line. An unquoted value may extend to the end of its
# line if it contains no plain words.
MULTILINE_VALUE = "|".join(
    [
        *(
            rf"(?<=[^\\]{quote})(?![\s),;+])(?:[^{quote}\\]|\\(?s:.))++(?={quote}[),;]*+{_LINE_END})"
            for quote in "\"'"
        ),
        rf"{_NON_WORD_TOKEN}(?:[ \t]++{_NON_WORD_TOKEN})++{_LINE_END}",
    ]
)
# Stop at a line that starts another block, to avoid rescanning text.
_BLOCK_LINE = r"(?![^\n]*?: [|>])[^\r\n]++"
BLOCK_VALUE = rf"{_BLOCK_LINE}(?:\r?\n\2{_BLOCK_LINE})*+"

SHELL_WORD = r"""(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|(?<=/)[^\s@"']++|(?:(?![,;](?!\S)|&\w++=)[^\s"'`，。])++"""
URL_PASSWORD = r"""(?!\d++/)(?:[^\s:@"<>]|:(?!//)|@(?=[^\s@/"<>]*+@))++(?=@)"""
SOCKET = r"@(?:tcp|unix)\("
SOCKET_PASSWORD = rf"(?:(?!{SOCKET})[^\s:])++(?={SOCKET})"

_LINE_BREAK = r"(?:\s|\\++[rn])"
PRIVATE_KEY_BLOCK = (
    r"-----BEGIN (?:(?!PRIVATE )[A-Z0-9]++ )*+PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]++-----"
    # For a truncated block, match headers, long base64 runs, and short runs that end a line.
    rf"""|(?:{_LINE_BREAK}*+(?:[A-Z][\w-]*+: [^\r\n\\]++|[\w+/=]{{16,}}+|[\w+/=]++(?=[\r\n\\"']|$)))*+)"""
)
JWT = r"(?<![\w-])eyJ[\w-]++(?:\.[\w-]++){2,}+"
LONG_TOKEN = r"""[\w+/-]{16,}+(?:==?+(?![A-Za-z0-9"']))?"""
