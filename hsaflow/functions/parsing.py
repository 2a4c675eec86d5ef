"""Column expressions that turn feed text into typed values.

The feeds arrive as text. These rules are applied in every reader so that a
bad value becomes null instead of failing the job (ANSI casts would throw):

* text is trimmed of spaces and an empty string is null;
* timestamps must have exact digit counts in one of three layouts, and
  impossible calendar values (``2013-02-30``, month 13) are null;
* money is an optional minus, digits and up to three decimals, as
  DECIMAL(18,3);
* person ids are digits only and read as integers, so ``02`` equals ``2``.

All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp layouts: yyyy-MM-dd HH:mm:ss.SSS, yyyy-MM-dd HH:mm:ss and
# yyyy-MM-dd (midnight), with exactly these digit counts and clock fields in range.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?)?$"
# Money: optional minus sign, digits, optionally a point and one to three digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,3})?$"
# Person ids: digits only.
PERSON_ID_PATTERN = r"^[0-9]+$"

MONEY_TYPE = "decimal(18,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trimmed text with the empty string turned into null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def parse_timestamp(c: Column | str) -> Column:
    """Feed timestamp text as TIMESTAMP_NTZ, null when it does not follow the rules."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_money(c: Column | str) -> Column:
    """Money text as DECIMAL(18,3), null when malformed."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))


def parse_person_id(c: Column | str) -> Column:
    """Person id text as an integer: digits only, leading zeros ignored."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PERSON_ID_PATTERN), t.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """Id column as BIGINT whether it arrives typed or as text."""
    return F.trim(_col(c).cast("string")).try_cast("bigint")


def parse_int(c: Column | str) -> Column:
    """Integer column as INT whether it arrives typed or as text."""
    return F.trim(_col(c).cast("string")).try_cast("int")
