"""Run a windowed aggregation as a streaming job, with a watermark, backlog staging and metrics.

The query emits both incoming events and closed windows. Each micro-batch writes the windows and
records counts for both. During staging, incoming events go to the backlog instead of the windows.
Both modes share one query and checkpoint, so a live run resumes exactly where staging stopped.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming.backlog import STAGING
from tallyhouse.streaming.run import TOTALS, StreamRun
from tallyhouse.streaming.sinks import Sink
from tallyhouse.streaming.totals import Totals
from tallyhouse.streaming.windows import TIME, WEIGHT, Windows

CLOCK_TIME_COLUMN = "reading"


def start_windows(
    run: StreamRun,
    events: DataFrame,
    windows: Windows,
    sink: Sink,
    table: Table,
    derived_columns: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Start or resume a query that aggregates events and appends closed ``windows`` to a table.

    ``events`` must contain ``windows.columns``, ``received_at`` and a non-null ``event_timestamp``.
    ``derived_columns`` defines the table columns that the aggregation does not produce.
    """
    job_name = table.name
    write_batch = sink.batch_writer(run, table)
    clock = run.clock(job_name)
    backlog = run.backlog_of(job_name)
    clock_time = clock.reading(F.col(TIME), F.col("received_at")).alias(
        CLOCK_TIME_COLUMN
    )
    incoming_df = events.select(
        *windows.columns, TIME, clock_time, F.lit(1).cast("bigint").alias(WEIGHT)
    )

    def process_batch(staging: bool, batch_df: DataFrame, batch_id: int) -> None:
        # Spark drops late events using the previous batch's watermark. Staged events reach the
        # aggregation later, so they are checked against a newer one.
        watermark = run.closed_until(job_name, batch_id if staging else batch_id - 1)
        watermark = max(watermark, clock.told_until) if staging else watermark
        is_late = F.unix_micros(windows.deadline()) <= watermark
        stored_count = F.zeroifnull(F.sum("num_events"))
        max_clock_time = F.unix_micros(F.max(CLOCK_TIME_COLUMN))
        batch_df.persist()
        try:
            totals = Totals(
                *batch_df.agg(
                    F.count(TIME), stored_count, F.count_if(is_late), max_clock_time
                ).first()
            )
            if totals.stored:
                write_batch(
                    batch_df.filter(F.isnull(TIME)).withColumns(
                        dict(derived_columns or {})
                    ),
                    batch_id,
                )
            if staging and totals.arrived > totals.dropped:
                backlog.stage(windows.condensed(batch_df.filter(~is_late)), batch_id)
            totals.add_to(run.checkpoints / TOTALS / job_name, batch_id)
        finally:
            batch_df.unpersist()

    def build_writer(staging: bool) -> DataStreamWriter:
        # The checkpoint records every use of a source, so an idle source must stay in the plan.
        live_df = incoming_df.limit(0) if staging else incoming_df
        backlog_df = backlog.released(
            incoming_df.drop(CLOCK_TIME_COLUMN).schema
        ).withColumn(CLOCK_TIME_COLUMN, F.col(TIME))
        closed_df = windows.closed(
            clock.follow(union_by_name(live_df, backlog_df), TIME, CLOCK_TIME_COLUMN)
        )
        return union_by_name(incoming_df, closed_df).writeStream.foreachBatch(
            partial(process_batch, staging)
        )

    if run.staging and backlog.phase != STAGING:
        # Finish an interrupted batch in its original mode, as its windows may already be written.
        run.complete_last_batch(job_name, partial(build_writer, staging=False))
        backlog.enter(STAGING)
    return run.start(job_name, build_writer(run.staging))
