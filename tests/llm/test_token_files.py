"""Test tokenization, PFOR block compression and token file round trips."""

from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import pfor
from tallyhouse.llm.reports import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tallyhouse.llm.token_files import read_token_range, read_tokens, write_tokens
from tallyhouse.llm.token_ids import Encoder, Tokenizer
from tallyhouse.llm.tokenizer_files import tokenizer_path
from tallyhouse.session import setting
from tests.llm.corpus import EDGE_CASE_TEXT_BY_ID, tricky_texts
from tests.support import assert_rows, physical_plan, collect_sorted_rows


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_encoder_matches_library_when_word_cache_overflows(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, cache_bytes=20_000)
    reference = Tokenizer.from_str(tokenizer_json)
    for texts in [[""], *map(tricky_texts, (900, 901, 900))]:
        ids, offsets = encoder.encode(pa.array(texts), end_id=2)
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 1000])
def test_pfor_round_trips_arbitrary_values_and_ranges(count, percentile):
    rng = np.random.default_rng(count)
    mixed_width_values = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    for values in (
        mixed_width_values,
        np.full(count, 7),
        rng.choice([0, 2**32 - 1], count),
    ):
        segment = pfor.encode(values.astype(np.uint32), percentile)
        for start, stop in [
            (0, None),
            (5, 5),
            (127, 129),
            (128, 256),
            (900, 2000),
            (300, 200),
        ]:
            assert (
                pfor.decode(segment, start, stop).tolist()
                == values[start:stop].tolist()
            )


def test_pfor_block_uses_percentile_bit_width_and_patches_outlier():
    values = np.array([1000, 1003] * 64, np.uint32)
    values[5] = 1000 + 0x1234 * 4
    segment = pfor.encode(values)
    assert segment[:16] == b"PFR1" + as_bytes([128, 0, 42])
    assert segment[16:23] == as_bytes([1000]) + bytes([2, 1, 3])
    assert segment[23 + 2 * 16 :] == bytes([5, 0x34, 0x12])
    with pytest.raises(ValueError, match="not as long"):
        pfor.decode(segment[:-1])


def test_edge_case_rows_form_one_stream_ordered_by_id_across_files(
    spark, odd_docs, tokenizer, library_ids, tmp_path
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_tokens(odd_docs, str(tmp_path), tokenizer, end_id=2)
    assert spark.read.parquet(f"{tmp_path}/parts").count() > 1
    ids_by_doc = {
        doc_id: [*library_ids(text), 2]
        for doc_id, text in sorted(EDGE_CASE_TEXT_BY_ID.items())
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (n, start, len(ids), as_bytes(ids))
        for (n, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert_rows(read_tokens(spark, str(tmp_path)), expected)

    stream = list(chain.from_iterable(ids_by_doc.values()))
    chunks = collect_sorted_rows(
        read_token_range(spark, str(tmp_path), 1000, len(stream) - 20)
    )
    assert b"".join(content for _, content in chunks) == as_bytes(stream[1000:-20])


def test_range_read_prunes_unneeded_files(spark, documents, tokenizer, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_tokens(documents([""] * 30), str(tmp_path), tokenizer, end_id=2)
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        range_df = read_token_range(spark, str(tmp_path), 14, 16)
        assert "GreaterThanOrEqual(part,1), LessThanOrEqual(part,1)" in physical_plan(
            range_df
        )
    assert_rows(range_df, [(14, as_bytes([2, 2]))])
    for start, stop in [(15, 15), (16, 14), (30, 40)]:
        assert read_token_range(spark, str(tmp_path), start, stop).isEmpty()


def test_empty_input_produces_empty_stream(spark, no_docs, tokenizer, tmp_path):
    write_tokens(no_docs, str(tmp_path), tokenizer, end_id=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
