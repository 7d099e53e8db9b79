"""Column expressions that turn raw till text into typed values.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.specs import MISSING_TOKENS

# Every character Python's str.isspace() accepts: all Unicode white space,
# including tabs, no-break spaces and the separators U+001C to U+001F.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Day-first till time, d/M/yyyy H:mm with optional :ss, as capture groups.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2}(?::\d{2})?)\z"

# Decimal digits with an optional sign, fraction and exponent; no type suffixes or hexadecimals.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Wide enough for any bigint integer part plus a fraction.
_NUMBER_TYPE = "decimal(38,18)"
_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """The raw text, or null when it is one of the missing-value spellings."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_whitespace(c: Column | str) -> Column:
    """Strip all Unicode white space from both ends; null stays null.

    Text that begins and ends with a visible ASCII character, as most does, has none to strip.
    """
    c = _col(c)
    visible = lambda character: (character >= "!") & (character <= "~")
    return F.when(visible(F.substring(c, 1, 1)) & visible(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(UNICODE_WHITESPACE)))


def parse_day_first_timestamp(c: Column | str) -> Column:
    """Parse ``d/M/yyyy H:mm`` or ``d/M/yyyy H:mm:ss`` into a zone-less timestamp.

    One regular-expression pass rewrites the text to ``yyyy-M-d H:mm[:ss]``,
    which Spark's own string-to-timestamp cast validates; text the pattern
    does not match is left unchanged and rejected. Any other text, and
    impossible dates such as 30 February, give null. The session time zone
    plays no part.
    """
    c = _col(c)
    iso = F.regexp_replace(c, DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    # ``nullif`` evaluates the rewritten text only once.
    return F.nullif(iso, c).try_cast("timestamp_ntz")


def parse_price(c: Column | str) -> Column:
    """Read a price as a binary double and round it to cents, halves to even.

    ``1.015`` gives 1.01 and ``0.005`` gives 0.00, as rounding ``x * 100`` to
    the nearest integer does. Non-numbers, NaN and infinities give null.
    """
    c = _col(c)
    x = F.when(c.cast("string").rlike(NUMBER_PATTERN), c.try_cast("double"))
    return (F.rint(x * 100) / 100).try_cast("decimal(10,2)")


def parse_whole_number(c: Column | str) -> Column:
    """Read an integer written as text (``12`` or ``12.0``); null otherwise or out of int range.

    Plain integers take the fast integer cast; only other spellings go
    through an exact decimal.
    """
    c = _col(c)
    x = c.try_cast(_NUMBER_TYPE)
    whole = F.when((x == F.floor(x)) & (F.abs(x) <= _INT_MAX), x.cast("int"))
    return F.coalesce(c.try_cast("int"), whole)


def parse_customer_id(c: Column | str) -> Column:
    """Read a customer number written as an integer or a float; truncates ``10012345.0``.

    Goes through an exact decimal: a failed integer cast of ``10012345.0``
    costs an exception per row, which is far slower on real extracts.
    """
    return _col(c).try_cast(_NUMBER_TYPE).try_cast("bigint")
