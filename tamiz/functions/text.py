"""Column expressions for cleaning and validating text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters other than tab, LF and CR, plus the replacement character left by decoding errors.
ILLEGAL_CHAR_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffd]"
# Substituted for an accented letter when it is stored in a character set that cannot represent it.
CORRUPTION_MARK = "?"
# Accepted email address format; one trailing line feed is allowed.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?"
# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# ILLEGAL_CHAR_PATTERN with every character listed explicitly, which Java matches about twice as fast as ranges.
_ILLEGAL_CODE_POINTS = map(
    ord, re.findall(ILLEGAL_CHAR_PATTERN, "".join(map(chr, range(0x10000))))
)
_EXPANDED_ILLEGAL_CHAR_PATTERN = (
    "[" + "".join(rf"\x{{{code:x}}}" for code in _ILLEGAL_CODE_POINTS) + "]"
)


def has_illegal_chars(text: Column) -> Column:
    return text.rlike(_EXPANDED_ILLEGAL_CHAR_PATTERN)


def strip_illegal(text: Column) -> Column:
    """Remove illegal characters from `text`. If nothing remains, the result is an empty string, not null.

    Nearly all values are clean, so checking first avoids an unnecessary copy.
    """
    return F.when(
        has_illegal_chars(text),
        F.regexp_replace(text, _EXPANDED_ILLEGAL_CHAR_PATTERN, ""),
    ).otherwise(text)


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit("".join(map(chr, WHITESPACE_CODE_POINTS))))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, this does not allow a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of `pattern`, or return null if it is empty or unmatched."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def is_corrupt(text: Column) -> Column:
    return text.contains(CORRUPTION_MARK)


def is_email(text: Column) -> Column:
    return is_full_match(text, EMAIL_PATTERN)
