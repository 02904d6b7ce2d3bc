"""Column expressions for comment text: stripping, count parsing and tokenising.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as one regex class that both
# Java (Spark) and RE2 (DuckDB) read the same way.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters, one by one.
WHITESPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A class code 0..3 written as a whole number, optionally padded or with zero decimals.
CODE_PATTERN = rf"^{WHITESPACE_CLASS}*\+?0*([0-3])(?:\.0*)?{WHITESPACE_CLASS}*$"

# At each position, a token starts when an ASCII letter/digit run starts there, when two Han
# characters follow, or when a lone Han character stands there.  Java looks behind by one UTF-16 unit
# unless the class names a character of two units, hence the literal U+20000.
TOKEN_PATTERN = (r"(?=((?<![A-Za-z0-9])[A-Za-z0-9]+|\p{IsHan}\p{IsHan}"
                 "|(?<![\\p{IsHan}\U00020000])\\p{IsHan}(?!\\p{IsHan})))")


def _decimal_digit_tables() -> tuple[str, str]:
    """Every non-ASCII decimal digit (category Nd) and its ASCII value."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


NON_ASCII_DIGITS, ASCII_DIGIT_VALUES = _decimal_digit_tables()


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tab, newline, U+3000...)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def parse_count(col: Column | str, unreadable: float | None = 0.0) -> Column:
    """Read a scraped engagement count as a double.

    Only decimal digits (of any script) and dots are kept, the rest is read as a
    decimal number; NULL, empty or unreadable input gives ``unreadable``.  So ``'1.2万'`` is
    1.2, ``'-5'`` is 5, ``'1,234'`` is 1234 and ``'1.2.3'`` is 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    kept = F.regexp_replace(c, r"[^\p{Nd}.]", "")
    ascii_digits = F.translate(kept, NON_ASCII_DIGITS, ASCII_DIGIT_VALUES)
    return F.coalesce(ascii_digits.try_cast("double"), F.lit(unreadable))


def parse_int_code(col: Column | str) -> Column:
    """A class code stored as text, as an int: whole numbers 0..3 (``'1'``, ``' 1'``, ``'2.0'``), else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    digit = F.regexp_extract(c, CODE_PATTERN, 1)
    return F.when(digit != "", digit.cast("int"))


def tokens(col: Column | str) -> Column:
    """Split text into an ``array<string>`` of tokens, left to right.

    Each run of ASCII letters and digits is one token as written.  Each run of
    Han characters gives its overlapping character pairs, or the character
    itself when the run has one.  Everything else only separates.  One
    regular expression with a zero-width look-ahead yields the tokens in text
    order, so tokenising is a single code-generated expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), F.lit(1))


def is_all_digits(col: Column) -> Column:
    return col.rlike(r"^[0-9]+$")


def is_all_ascii(col: Column) -> Column:
    return col.rlike(r"^[\x00-\x7F]+$")


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is left alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
