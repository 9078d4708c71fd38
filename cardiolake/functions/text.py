"""Column expressions that read dirty source text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolake.schema import EMPTY_SENTINEL, NULL_TOKENS

# What surrounds values without meaning anything: blanks, tabs and line breaks.
WHITE_SPACE = " \t\n\r\x0b\x0c"

# A numeric text: optional sign, digits, optional fraction ("12", "12.5", "-3", ".5").
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without white space of any kind at either end."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def null_token(c: Column | str) -> Column:
    """True when the text is one of the tokens that mean 'missing' (NA, N/A, NULL, NaN, blank)."""
    return F.upper(trimmed(c)).isin(*NULL_TOKENS)


def clean_text(c: Column | str) -> Column:
    """Trimmed text with missing-value tokens turned into null."""
    t = trimmed(c)
    return F.when(~null_token(t), t)


def is_sentinel(c: Column | str) -> Column:
    """The EMPTY sentinel with any surrounding white space, case ignored."""
    return F.upper(trimmed(c)) == F.lit(EMPTY_SENTINEL)


def _numeric_chars(t: Column) -> Column:
    """Only digits, sign, point and white space: a cheap pre-check before any parse."""
    return F.length(F.translate(t, "0123456789.+-" + WHITE_SPACE, "")) == 0


def is_numeric(c: Column | str) -> Column:
    """Null-safe test that a text reads as a plain decimal number."""
    return to_number(c).isNotNull()


def to_number(c: Column | str) -> Column:
    """Decimal text to double; sentinels, NaN, units, free text and nulls become null.

    Only texts made of digits, signs, points and white space reach the parse. It
    skips white space at the ends and accepts exactly the plain decimal forms
    (`12`, `12.5`, `-3`, `.5`); exponents, `NaN`, `Infinity` and unit suffixes
    never get that far.
    """
    t = col_of(c)
    return F.when(_numeric_chars(t), t.try_cast("double"))


def to_whole(c: Column | str) -> Column:
    """Numeric text to an int, truncating any fraction; junk and overflow become null."""
    return to_number(c).try_cast("int")


def to_flag(c: Column | str) -> Column:
    """A 0/1 flag: 1 exactly when the text is a number of at least 1, junk and null are 0.

    The texts "0" and "1", nearly every value, are answered by an equality test;
    only the rest are read as numbers. This keeps a projection of dozens of
    flags small enough for the JIT compiler.
    """
    x = col_of(c)
    slow = F.when(F.coalesce(to_number(x) >= 1, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return F.when(x == "0", F.lit(0)).when(x == "1", F.lit(1)).otherwise(slow)


def to_key(c: Column | str) -> Column:
    """Serial-number text, with or without white space around it, to a bigint key."""
    return col_of(c).try_cast("bigint")


def admission_key() -> Column:
    """What tells one admission from another in export lines: the serial number, or its text where
    that is no number, or the line itself where there is no text."""
    text = trimmed("sno")
    return F.coalesce(to_key("sno").cast("string"), F.when(text != "", F.concat(F.lit("text "), text)),
                      F.concat_ws(" ", F.lit("line"), "source_file", F.col("source_line").cast("string")))
