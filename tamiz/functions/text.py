"""Reading hand-typed text."""

import string
from collections.abc import Iterable
from itertools import product

from tamiz.functions import sql

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Words that stand for a missing value in CSV extracts.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Lower-case spellings of yes and no, in English and Spanish.
TRUE_TOKENS = ("yes", "y", "true", "t", "si", "sí", "1")
FALSE_TOKENS = ("no", "n", "false", "f", "0")

# Whole values that count as numbers or truth values. A decimal comma is as good as a point.
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?[0-9]+([.,][0-9]+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"

# Numbers as programs print them, exponents and infinities included.
EXTENDED_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+[.,]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
)


def strip_whitespace(text: str) -> str:
    """The text without outer Unicode white space."""
    return f"btrim({text}, {sql.literal(WHITE_SPACE)})"


def trimmed(text: str) -> str:
    """The text without outer white space, or null if nothing is left."""
    return f"nullif({strip_whitespace(text)}, '')"


def unless_missing(text: str) -> str:
    """The text, or null if it is empty or exactly a word for "missing"."""
    return f"CASE WHEN {text} NOT IN ('', {sql.listed(NULL_TOKENS)}) THEN {text} END"


def ascii_lower(text: str) -> str:
    """ASCII letters in lower case, whatever the JVM's locale."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def matches(text: str, pattern: str) -> str:
    """Whether the whole text matches the pattern."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {sql.literal(anchored)})"


def number(text: str) -> str:
    """Already trimmed text as a double, or null if it isn't a plain number."""
    return f"CASE WHEN {matches(text, NUMBER_PATTERN)} THEN try_cast(replace({text}, ',', '.') AS DOUBLE) END"


def infer_type(text: str, number_pattern: str = NUMBER_PATTERN) -> str:
    """An aggregate: the first of empty, bigint, double, boolean and string that fits all values."""
    patterns = {
        "bigint": INTEGER_PATTERN,
        "double": number_pattern,
        "boolean": BOOLEAN_PATTERN,
    }
    cases = " ".join(
        f"WHEN every({matches(text, pattern)}) THEN '{kind}'"
        for kind, pattern in patterns.items()
    )
    return f"CASE WHEN count({text}) = 0 THEN 'empty' {cases} ELSE 'string' END"


def is_in_ignore_case(text: str, *words: str) -> str:
    """Whether the text is one of some short words in any case. Listing their spellings makes it one lookup."""
    spellings = {
        "".join(letters)
        for word in words
        for letters in product(*zip(word.lower(), word.upper()))
    }
    return f"({text} IN ({sql.listed(sorted(spellings))}))"


def parse_yes_no(text: str) -> str:
    """1 for an already trimmed yes, 0 for a no, null for anything else."""
    return f"CASE WHEN {is_in_ignore_case(text, *TRUE_TOKENS)} THEN 1 WHEN {is_in_ignore_case(text, *FALSE_TOKENS)} THEN 0 END"


def non_empty_array(texts: Iterable[str]) -> str:
    """An array of those texts that are neither null nor empty. Unlike `array_compact`, it compiles to JVM code."""
    entries = (f"nvl({text}, '')" for text in texts)
    return f"array_remove(CAST({sql.array(entries)} AS ARRAY<STRING>), '')"


def sanitize_column_name(text: str) -> str:
    """A header as a column name: inner white space becomes `_`; only ASCII word characters stay."""
    joined = f"regexp_replace({strip_whitespace(text)}, {sql.literal(f'[{WHITE_SPACE}]+')}, '_')"
    return f"regexp_replace({joined}, '[^0-9A-Za-z_]', '')"
