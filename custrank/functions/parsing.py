"""Column expressions that turn exported text into typed values.

All are built-in Catalyst expressions (no Python UDFs), so they stay inside
whole-stage codegen and are evaluated once per row on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exported timestamps: 'yyyy-MM-dd HH:mm:ss' or a bare 'yyyy-MM-dd' (midnight).
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# Exported amounts: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"

MICROS_PER_DAY = 86_400_000_000


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_export_timestamp(text: Column) -> Column:
    """Exported timestamp text to timestamp_ntz; other text, or an impossible date, is null.

    One regular expression validates the shape; the fields then sit at fixed
    offsets, so they are cut out with plain substrings.
    """
    has_time = F.length(text) > 10
    clock = lambda start: F.when(has_time, _field(text, start, 2)).otherwise(F.lit(0))
    parsed = F.try_make_timestamp_ntz(
        _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2), clock(12), clock(15), clock(18)
    )
    return F.when(text.rlike(TIMESTAMP_TEXT), parsed)


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_plain_decimal(text: Column) -> Column:
    """Plain decimal text to double; other text is null."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def non_negative(value: Column) -> Column:
    """Clip below at 0, keeping null as null (``greatest`` would turn null into 0)."""
    return F.when(value < 0, F.lit(0)).otherwise(value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip to [low, high], keeping null as null."""
    return F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)


def whole_days_between(start: Column, end: Column) -> Column:
    """Floor of (end - start) in days, for timestamp_ntz values, as int."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def lower_equals(text: Column, value: str) -> Column:
    """Case-insensitive equality without trimming; null is false."""
    return F.coalesce(F.lower(text) == F.lit(value), F.lit(False))
