"""Test the ID handling shared by the operators. All texts are synthetic."""

from tallyhouse.llm import tables
from tallyhouse.llm.tables import get_texts_by_id, prefilter_by_ids
from tests.llm.corpus import SCHEMA, EDGE_CASE_TEXT_BY_ID
from tests.support import assert_rows, collect_sorted_rows

ROWS = [(None, "no id"), *((n, f"text {n}") for n in range(500))]


def test_selects_max_text_per_id(odd_docs):
    assert_rows(get_texts_by_id(odd_docs), EDGE_CASE_TEXT_BY_ID.items())


def test_prefilter_separates_matching_rows_including_null_ids(frame):
    candidates_df, unmatched_df = prefilter_by_ids(
        frame(SCHEMA, ROWS), frame(SCHEMA, ROWS[:4]), "doc_id"
    )
    assert_rows(candidates_df, ROWS[:4])
    assert_rows(unmatched_df, ROWS[4:])


def test_saturated_filter_has_false_positives_but_loses_no_rows(frame, monkeypatch):
    monkeypatch.setattr(tables, "FILTER_WORDS", 1)
    splits = prefilter_by_ids(frame(SCHEMA, ROWS), frame(SCHEMA, ROWS[:50]), "doc_id")
    assert {*ROWS[:50]} < {*collect_sorted_rows(splits[0])}
    assert_rows(splits[0].union(splits[1]), ROWS)
