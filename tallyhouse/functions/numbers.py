"""Numeric expressions that handle dirty input without failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes, optionally followed by a colon and seconds. Either may have a decimal fraction.
CLOCK_PATTERN = r"\A\d+(\.\d+)?(:\d+(\.\d+)?)?\z"


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide in double precision, treating a divisor of 0 as 1."""
    return dividend.cast("double") / F.when(divisor == 0, 1.0).otherwise(
        divisor.cast("double")
    )


def nearest_int(value: Column) -> Column:
    """Round half to even and cast to INT. Return null on NaN or overflow."""
    return F.rint(value).try_cast("int")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def clock_minutes(text: Column) -> Column:
    """Parse a duration such as ``12:30`` or ``12`` into minutes. Return null for other formats."""
    minutes, seconds = (
        F.split_part(text, F.lit(":"), F.lit(n)).try_cast("double") for n in (1, 2)
    )
    return F.when(text.rlike(CLOCK_PATTERN), minutes + F.zeroifnull(seconds) / 60)
