"""Keyed permutation of mixed-radix numbers using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
# Number of hex digits taken from a hash: fits in a BIGINT with no measurable modulo bias.
HASH_DIGITS = 15


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(
    digits: Column, radices: Column, key: Column, *, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of digits, each less than its radix.

    Uses a Feistel network whose halves are the even and odd positions. Each round adds a keyed
    SHA-256 of one entire half to each digit of the other, modulo the digit's radix. The result is
    therefore format-preserving, and is inverted by subtracting in reverse round order.
    """
    rounds, sign = (range(ROUNDS - 1, -1, -1), -1) if inverse else (range(ROUNDS), 1)

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_number) % 2 == 0

        def shift_active_half(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                digest = F.sha2(F.concat(seed, position.cast("string")), 256)
                offset = F.conv(F.substring(digest, 1, HASH_DIGITS), 16, 10).cast(
                    "bigint"
                )
                shifted = F.pmod(digit + sign * offset, F.get(radices, position))
                return F.when(is_active(position), shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        inactive_half = F.filter(state, lambda _, position: ~is_active(position))
        seed_parts = (
            part.cast("string") for part in (round_number, radices, inactive_half)
        )
        return bind(F.sha2(F.concat_ws("|", key, *seed_parts), 256), shift_active_half)

    return F.aggregate(F.lit(list(rounds)), digits.cast("array<bigint>"), apply_round)
