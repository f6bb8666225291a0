"""Lifecycle states for growth accounting.

A state depends on whether the entity is active in the current period (``is_active``) and on the
number of periods since its previous activity (``gap``), which is null if there was none.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class StateNames(NamedTuple):
    """Report labels for the five lifecycle states."""

    new: str
    retained: str
    resurrected: str
    churned: str
    stale: str


STATES = StateNames("New", "Retained", "Resurrected", "Churned", "Stale")


def period_state(is_active: Column, gap: Column, labels: StateNames = STATES) -> Column:
    """Return the period-over-period state, counting a single inactive period as churn."""
    return (
        F.when(gap.isNull(), labels.new)
        .when(gap == 1, F.when(is_active, labels.retained).otherwise(labels.churned))
        .when(is_active, labels.resurrected)
        .otherwise(labels.stale)
    )


def trailing_state(is_active: Column, gap: Column, grace: int) -> Column:
    """Return the state, treating an entity as retained for ``grace`` periods after any activity."""
    return (
        F.when(gap.isNull(), STATES.new)
        .when(gap <= grace, STATES.retained)
        .when(is_active, STATES.resurrected)
        .when(gap == grace + 1, STATES.churned)
        .otherwise(STATES.stale)
    )
