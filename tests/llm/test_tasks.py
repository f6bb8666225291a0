"""Test that map_partitions bounds batch size and map_groups does not split groups."""

from tallyhouse.llm.tasks import BATCH_BYTES, keep, map_groups, map_partitions
from tests.support import assert_rows, collect_sorted_rows

TEXT_BYTES = 2**20


def test_long_texts_use_bounded_batches_without_splitting_groups(spark):
    df = spark.range(0, 30, 1, 1).selectExpr(
        "0 AS key", f"repeat(id % 10, {TEXT_BYTES}) AS text"
    )
    counts_df = map_partitions(
        df, lambda batches: ([[len(batch)]] for batch in batches), "rows int"
    )
    batch_sizes = [size for (size,) in collect_sorted_rows(keep(counts_df))]
    assert sum(batch_sizes) == 30
    assert max(batch_sizes) <= BATCH_BYTES // TEXT_BYTES + 1
    assert_rows(
        keep(map_groups(df, ["key"], lambda group: [[len(group)]], "rows int")), [(30,)]
    )
