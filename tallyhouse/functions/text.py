"""Text classification and normalisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_by_substring(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the label of the first matching ``(substring, label)`` rule, or ``text`` if none."""
    return F.coalesce(
        *(F.when(text.contains(substr), label) for substr, label in rules), text
    )


def unicode_upper(text: Column) -> Column:
    """Convert to upper case using Unicode rules, regardless of the executor's locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")
