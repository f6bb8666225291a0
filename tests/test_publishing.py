"""Tests for parallel reads of large CSV files and the write-audit-publish workflow."""

from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import publishing
from tallyhouse.plans.event_log import read_event_files
from tallyhouse.plans.publishing import EVENT_LOG, SET_ASIDE, publish_event_files
from tallyhouse.scratch import staged
from tallyhouse.session import SHUFFLE_PARTITIONS_SETTING, setting, shuffle_partitions
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.versions import VersionedTable
from tests.odd_rows import TEXTS
from tests.support import assert_rows, assert_stored, physical_plan, stopped_before


def january(day: int) -> date:
    return date(2023, 1, day)


def event(url: str | None, day: int | None, referrer: str | None = None) -> tuple:
    return (url, referrer, 1, None, "h", day and datetime(2023, 1, day, 10))


def as_stored(*events: tuple) -> list[tuple]:
    return [(*row, row[-1].date()) for row in events]


@pytest.fixture
def one_file(frame, tmp_path):
    def write_single_csv(rows, line_end=b"\n") -> str:
        write_csv(
            frame(SCHEMAS["web_events"], rows).coalesce(1), str(tmp_path / "parts")
        )
        (part_file,) = (tmp_path / "parts").glob("part-*")
        (tmp_path / "events.csv").write_bytes(
            part_file.read_bytes().replace(b"\n", line_end)
        )
        return str(tmp_path / "events.csv")

    return write_single_csv


@pytest.mark.parametrize(
    ("quoted_line_breaks", "line_end"),
    [(False, b"\n"), (False, b"\r\n"), (True, b"\n")],
)
def test_csv_file_is_splittable_only_without_quoted_line_breaks(
    spark, one_file, quoted_line_breaks, line_end
):
    texts = [*TEXTS, '"', '""', "\\", '\\"', "#", "a\nb", "\t x ", "\0", "x" * 5000]
    texts = [text for text in texts if quoted_line_breaks or "\n" not in (text or "")]
    rows = [event(text or "/", 1 + i % 28, text) for i, text in enumerate(texts * 30)]
    path = one_file(rows, line_end)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        events_df = read_event_files(spark, path, quoted_line_breaks=quoted_line_breaks)
        num_partitions = events_df.select(F.spark_partition_id()).distinct().count()
        assert_rows(events_df, [(*row, None, None) for row in rows])
    assert num_partitions == 1 if quoted_line_breaks else num_partitions > 20


def test_large_export_is_audited_in_parallel_and_deduplicated_across_partitions(
    spark, warehouse, frame, tmp_path
):
    path = str(tmp_path / "csv")
    url_col = F.concat(F.lit("/two\nlines/"), F.col("id") % 149_000)
    template_df = frame(SCHEMAS["web_events"], [event("/", 1)])
    events_df = spark.range(0, 150_000, 1, 1).crossJoin(F.broadcast(template_df))
    write_csv(events_df.withColumn("url", url_col).drop("id"), path)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        partition_counts = (
            read_event_files(spark, path).groupBy(F.spark_partition_id()).count()
        )
        assert_rows(partition_counts.select("count"), [(50_000,), (100_000,)])
        audit = publish_event_files(warehouse, path, "d1")
    assert_rows(audit, [(january(1), 150_000, 1_000, "added", "d1")])
    assert warehouse.read(EVENT_LOG).count() == 149_000


def test_large_batch_scales_up_shuffle_partitions_for_deduplication(
    spark, warehouse, frame, tmp_path, monkeypatch
):
    task_bytes = []

    @contextmanager
    def staged_spy(df):
        with staged(df) as staged_df:
            if "url" in staged_df.columns:
                task_sizes = staged_df.groupBy("_metadata.file_name").agg(
                    F.sum(F.length("url"))
                )
                task_bytes.extend(size for _, size in task_sizes.collect())
            yield staged_df

    # Synthetic 4 KB URLs that compress poorly. The last 250 are duplicates of the first 250.
    url_sql = "concat_ws('\\n', transform(sequence(1, 32), n -> sha2(id % 17750 || '/' || n, 512)))"
    path = str(tmp_path / "csv")
    template_df = frame(SCHEMAS["web_events"], [event("/", 1)])
    events_df = spark.range(0, 18_000, 1, 1).crossJoin(F.broadcast(template_df))
    write_csv(events_df.withColumn("url", F.expr(url_sql)).drop("id"), path)
    monkeypatch.setattr(publishing, "staged", staged_spy)
    with shuffle_partitions(spark, 1):
        audit = publish_event_files(warehouse, path, "d1")
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "1"
    assert max(task_bytes) < 64 * 2**20
    assert_rows(audit, [(january(1), 18_000, 250, "added", "d1")])
    assert warehouse.read(EVENT_LOG).count() == 17_750


def test_unexpected_quoted_line_break_fails_without_loading_partial_record(
    warehouse, one_file
):
    path = one_file([event("/two\nlines", 1)])
    with pytest.raises(Exception, match="has a line break inside quotes"):
        publish_event_files(warehouse, path, "d1", 1.0, quoted_line_breaks=False)
    assert warehouse.read(EVENT_LOG).isEmpty()


def test_publishes_valid_days_atomically_and_quarantines_other_rows(
    warehouse, frame, one_file
):
    existing = [event("/old", day) for day in (1, 1, 2, 3)]
    publishing.load_event_log(
        warehouse, frame(SCHEMAS["web_events"], existing), january(3)
    )
    at_threshold = [event("/a", 2), event("/a", 2, ""), event("/b", 2), event("/a", 2)]
    over_threshold = [event("/a", 3), event("/b", 3), event(None, 3)]
    path = one_file([*at_threshold, *over_threshold, event("/a", 4), event("/a", None)])
    with stopped_before(
        VersionedTable, "_show", lambda versioned, *_: versioned.table == EVENT_LOG
    ):
        publish_event_files(warehouse, path, "d1", max_rejected_share=0.25)
    assert_stored(warehouse, EVENT_LOG, as_stored(*existing))

    publish_event_files(warehouse, path, "d1", max_rejected_share=0.25)
    assert_rows(
        publishing.build_delivery_report(warehouse, "d1"),
        [
            (None, 1, 1, "held", 0, 0),
            (january(1), 0, 0, "untouched", 2, 1),
            (january(2), 4, 1, "replaced", 3, 2),
            (january(3), 3, 1, "held", 1, 1),
            (january(4), 1, 0, "added", 1, 1),
        ],
    )
    publish_event_files(warehouse, path, "d1", max_rejected_share=0.25)
    published = as_stored(*existing[:2], *at_threshold[:3], existing[3], event("/a", 4))
    assert_stored(warehouse, EVENT_LOG, published)
    assert_rows(
        warehouse.read(SET_ASIDE).groupBy("reason").sum("copies"),
        [
            ("day_held", 2),
            ("not_null(event_time)", 1),
            ("not_null(url)", 1),
            ("repeated", 1),
        ],
    )


def test_rejected_and_held_rows_are_quarantined_in_one_scan(
    warehouse, one_file, monkeypatch
):
    scan_counts = {}
    load_partition = warehouse.load_partition

    def load_partition_spy(table, value, df):
        scan_counts[table] = physical_plan(df).count("FileScan")
        return load_partition(table, value, df)

    valid_day = [event("/a", 1), event("/a", 1), event("/a", 1, ""), event("/b", 1)]
    held_day = [*[event("/a", 2)] * 3, event("/b", 2), event(None, 2), event(None, 2)]
    monkeypatch.setattr(warehouse, "load_partition", load_partition_spy)
    publish_event_files(
        warehouse, one_file([*valid_day, *held_day, event("", None)]), "d1", 0.25
    )
    quarantined_df = warehouse.read(SET_ASIDE)
    assert_rows(
        quarantined_df.select(
            "url", "event_date", "reason", "copies", F.isnotnull("record")
        ),
        [
            ("/a", january(1), "repeated", 1, False),
            ("/a", january(2), "repeated", 2, False),
            ("/a", january(2), "day_held", 1, False),
            ("/b", january(2), "day_held", 1, False),
            (None, january(2), "not_null(url)", 2, True),
            ("", None, "not_null(event_time)", 1, True),
        ],
    )
    assert scan_counts[SET_ASIDE] == 1


@pytest.mark.parametrize("delivered", [[], [event("/a", 1)]])
def test_first_batch_publishes_without_existing_event_log(
    warehouse, one_file, delivered
):
    audit = publish_event_files(warehouse, one_file(delivered), "d1")
    assert_rows(audit.select("outcome"), [("added",)] * len(delivered))
    assert_stored(warehouse, EVENT_LOG, as_stored(*delivered))
