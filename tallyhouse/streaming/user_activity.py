"""Incrementally maintain each user's active dates from a stream of web events.

Each batch writes a layer (a table partition) with rows for only the users it saw, and layers are
merged on read. Compaction is tiered: every eighth batch merges the previous seven layers, every
64th also merges the previous seven compacted layers, and so on. Write and read amplification
therefore grow only logarithmically with the number of batches. A batch never overwrites an active
layer, so it can safely fail or be retried.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.sources.warehouse import MissingPartitionError, Table, Warehouse
from tallyhouse.streaming.run import StreamRun

FAN_IN = 8

USER_ACTIVITY = Table(
    "users_cumulated_live",
    "user_id bigint, dates_active array<date>, num_hits bigint, layer int",
    partition_by=("layer",),
    personal=True,
)


def read_current_activity(warehouse: Warehouse) -> DataFrame:
    """Return each user's activity as of the last committed batch."""
    return _merge_user_activity(
        _read_layers(warehouse, _get_active_layers(_count_committed_batches(warehouse)))
    ).select(
        "user_id",
        "dates_active",
        F.array_min("dates_active").alias("first_active_date"),
        F.array_max("dates_active").alias("last_active_date"),
        "num_hits",
    )


def apply_batch(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Merge the next batch into the table, or do nothing if it has been merged already."""
    last_batch_id = _count_committed_batches(warehouse) - 1
    if batch_id == last_batch_id:
        return
    if batch_id != last_batch_id + 1:
        raise MissingPartitionError(
            f"{USER_ACTIVITY.name} is at batch {last_batch_id}, not {batch_id - 1}"
        )
    activity = (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", F.array(F.to_date("event_time")).alias("dates_active"))
        .agg(F.count("*").alias("num_hits"))
    )
    current_layers = _get_active_layers(batch_id)
    next_layers = _get_active_layers(batch_id + 1)
    if layers_to_compact := current_layers - next_layers:
        activity = activity.unionByName(_read_layers(warehouse, layers_to_compact))
    (target_layer,) = next_layers - current_layers
    warehouse.load_partition(
        USER_ACTIVITY,
        target_layer,
        _merge_user_activity(activity),
        note=str(batch_id + 1),
    )


def start_user_activity(
    run: StreamRun, web_events: DataFrame, warehouse: Warehouse
) -> list[StreamingQuery]:
    """Start or resume the job that updates the user activity table."""
    writer = web_events.writeStream.foreachBatch(partial(apply_batch, warehouse))
    return [run.start(USER_ACTIVITY.name, writer)]


def _get_active_layers(num_batches: int) -> set[int]:
    """Return the active layers. Each base-``FAN_IN`` digit of ``num_batches`` is a level's count."""
    layers = set()
    for level in count():
        num_batches, digit = divmod(num_batches, FAN_IN)
        layers.update(range(level * FAN_IN, level * FAN_IN + digit))
        if not num_batches:
            return layers


def _count_committed_batches(warehouse: Warehouse) -> int:
    batch_counts = warehouse.partition_notes(USER_ACTIVITY).values()
    return max((int(batch_count or 0) for batch_count in batch_counts), default=0)


def _read_layers(warehouse: Warehouse, layers: set[int]) -> DataFrame:
    return (
        warehouse.read(USER_ACTIVITY).filter(F.col("layer").isin(layers)).drop("layer")
    )


def _merge_user_activity(df: DataFrame) -> DataFrame:
    """Merge each user's rows (at most one per layer and one per day), regardless of order."""
    dates = F.sort_array(F.array_distinct(F.flatten(F.collect_list("dates_active"))))
    return df.groupBy("user_id").agg(
        dates.alias("dates_active"), F.sum("num_hits").alias("num_hits")
    )
