"""Scalar string and number expressions shared by tables, reports and rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.strip`` understands it: every Unicode space or
# line-break character plus the information separators U+001C-U+001F. Spark's
# ``trim`` only removes the ASCII space.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WHITESPACE = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware), keep inner text."""
    return F.regexp_replace(_as_column(c), _EDGE_WHITESPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is empty after stripping white space; null stays null."""
    return strip_whitespace(c) == F.lit("")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.trim(_as_column(c))


def lease_id(district_code: Column | str, lease_nbr: Column | str) -> Column:
    """The public lease identifier, district and lease joined by '-' (08-000042).

    Null when either part is null.
    """
    return F.concat(_as_column(district_code), F.lit("-"), _as_column(lease_nbr))


def pad_lease_number(c: Column | str, width: int = 6) -> Column:
    """Left-pad a lease number with zeros to ``width`` characters."""
    return F.lpad(_as_column(c), width, "0")


def county_fips(county_code: Column | str, state_prefix: str = "48") -> Column:
    """The county's FIPS code: the state prefix then the county code; null stays null."""
    return F.concat(F.lit(state_prefix), _as_column(county_code))


def flag_is(c: Column | str, value: str) -> Column:
    """A one-character flag as a boolean: true exactly when it equals ``value``."""
    return F.coalesce(_as_column(c) == F.lit(value), F.lit(False))


def padded_int(c: Column | str) -> Column:
    """Text to INT with surrounding spaces ignored; null when not a whole number."""
    return F.trim(_as_column(c)).try_cast("int")


def decimal_label(c: Column | str, places: int = 7) -> Column:
    """A number rounded to ``places`` decimals, written without trailing zeros.

    31.5 gives '31.5', 32.0 gives '32', 0.0001 gives '0.0001', zero gives '0'.
    """
    fixed = F.format_string(f"%.{places}f", _as_column(c))
    trimmed = F.regexp_replace(fixed, r"\.?0+$", "")
    # "-0.0000000" trims to "-"; a bare sign or nothing left means zero.
    return F.when(trimmed.isin("", "-", "-0"), F.lit("0")).otherwise(trimmed)
