"""SQL expressions for cleaning and matching manually entered text."""

from collections.abc import Iterable

from tamiz.functions.sql import all_of, is_in, literal

# Characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Common missing-value markers in delimited files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_INLINE_WHITESPACE = (
    "[" + "".join(char for char in WHITESPACE if char not in " \r\n") + "]"
)


def strip_whitespace(text: str) -> str:
    """Trim Unicode whitespace, with a fast path for the common case of text that starts and ends in visible ASCII."""
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITESPACE)}))"


def strip_and_lower(text: str) -> str:
    """Trim whitespace and convert to lowercase."""
    return f"lower({strip_whitespace(text)})"


def normalize_inline_whitespace(text: str) -> str:
    """Replace each whitespace character other than CR and LF with an ASCII space."""
    return f"regexp_replace({text}, {literal(_INLINE_WHITESPACE)}, ' ')"


def replace_with_underscores(text: str) -> str:
    """Replace each space and slash with an underscore."""
    return f"replace(replace({text}, ' ', '_'), '/', '_')"


def collation_key(text: str) -> str:
    """Build a comparison key that emulates a case-insensitive, accent-sensitive PAD SPACE collation."""
    return f"rtrim(lower({text}))"


def matches_fully(text: str, pattern: str) -> str:
    """Check that a regular expression matches the entire string."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def contains_all(text: str, keywords: Iterable[str]) -> str:
    """Check that the text contains every keyword."""
    return all_of(f"contains({text}, {literal(keyword)})" for keyword in keywords)


def null_if_missing(text: str) -> str:
    """Replace common missing-value markers with null."""
    return f"if({is_in(text, MISSING_TOKENS)}, NULL, {text})"


def is_informative(
    text: str, excluded_values: Iterable[str], strip: bool = True
) -> str:
    """Check that text is non-null and, ignoring case, not in ``excluded_values``, which must be lowercase."""
    normalized = strip_and_lower(text) if strip else f"lower({text})"
    return f"({text} IS NOT NULL AND NOT {is_in(normalized, excluded_values)})"
