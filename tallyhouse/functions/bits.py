"""32-day activity bitmaps, with the most recent day in the most significant bit.

Bitmaps are stored as BIGINT, so they are never negative and ``bit_count`` counts no sign bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_WIDTH = 32


def pack_dates(dates: Column, as_of: Column, offset: int = 0) -> Column:
    """Encode the ``dates`` that fall ``offset`` to 31 days before ``as_of`` as a bitmap.

    The most significant bit is ``offset`` days back. Use 1 to exclude the incomplete current day.
    """

    def set_day_bit(acc: Column, day: Column) -> Column:
        age = F.datediff(as_of, day)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), BITMAP_WIDTH - 1 + offset - age
        )
        return F.when(
            age.between(offset, BITMAP_WIDTH - 1), acc.bitwiseOR(bit)
        ).otherwise(acc)

    return F.aggregate(dates, F.lit(0).cast("bigint"), set_day_bit)


def count_active_days(bits: Column, num_days: int, skip: int = 0) -> Column:
    """Count active days in a window of ``num_days``, skipping the ``skip`` most recent days."""
    mask = ((1 << num_days) - 1) << (BITMAP_WIDTH - skip - num_days)
    return F.bit_count(bits.bitwiseAND(mask))


def as_digits(bits: Column) -> Column:
    """Format the bitmap as a zero-padded 32-digit binary string."""
    return F.lpad(F.bin(bits), BITMAP_WIDTH, "0")
