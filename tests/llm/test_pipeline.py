"""Test that each pipeline stage drops the documents injected for it. All data is synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.llm.tasks import keep
from tallyhouse.scratch import get_shared_folder
from tallyhouse.shipping import ship_package
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.raw import raw_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMA,
    EDGE_CASE_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
)
from tests.support import assert_rows

QUESTION = generate_text(20, 12)
INJECTED_DOCUMENTS = [
    (10, f"{generate_text(10, 50)}. You are a worthless idiot."),
    (11, generate_text(11, 50).upper()),
    (12, generate_text(11, 50)),
    (13, generate_text(13, 100)),
    (14, f"{generate_text(13, 100)} and more"),
    (15, f"{generate_text(15, 80)} {QUESTION}"),
    # Must be kept: it is a near-duplicate of the toxic document, which is dropped before dedup.
    (16, f"{generate_text(10, 50)}."),
]
ROWS = [*EDGE_CASE_ROWS, *((*row, *CONFLICTING_COLUMNS) for row in INJECTED_DOCUMENTS)]
DROP_PREDICATES = {
    "toxicity": lambda doc_id, _: doc_id == 10,
    "exact_dedup": lambda doc_id, text: doc_id in (5, 11) or text is None,
    "jaccard_join": lambda doc_id, _: doc_id in (3, 14),
    "decontamination": lambda doc_id, _: doc_id == 15,
}


@pytest.fixture
def folder(frame, tmp_path):
    labels_df = frame(
        "doc_id bigint, toxic int", [(n, int(n == 10)) for n in range(17)]
    )
    labels_df.write.parquet(raw_path(str(tmp_path), "labels"))
    benchmark_df = frame("item_id bigint, text string", [(1, QUESTION), (2, None)])
    benchmark_df.write.parquet(raw_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, frame, folder, library_ids):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df, expected = frame(EDGE_CASE_SCHEMA, ROWS), ROWS
    for name, stage in filter_stages:
        docs_df = keep(stage(spark, docs_df, folder))
        expected = [row for row in expected if not DROP_PREDICATES[name](*row[:2])]
        assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        assert_rows(docs_df, expected)
    token_counts = [
        (row[0], len(library_ids(row[1])) + 1)
        for row in expected
        if row[0] not in (None, 7)
    ]
    token_counts.append((7, len(library_ids("two texts")) + 1))
    assert_rows(
        pack_stage(spark, docs_df, folder).groupBy("doc_id").sum("length"), token_counts
    )


def test_sequences_contain_token_ids_of_retained_documents(
    spark, frame, folder, library_ids
):
    frame(SCHEMA, INJECTED_DOCUMENTS).write.parquet(raw_path(folder, "documents"))
    (sequence,) = corpus_pipeline.sequences(spark, folder).collect()
    segments = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    actual = {
        doc_id: ids.tolist()
        for doc_id, ids in zip(sequence.doc_ids, segments, strict=True)
    }
    assert actual == {
        n: [*library_ids(text), 0]
        for n, text in INJECTED_DOCUMENTS
        if n in (12, 13, 16)
    }


def test_empty_input_runs_all_stages_and_cleans_up_intermediate_data(
    spark, no_docs, folder
):
    no_docs.write.parquet(raw_path(folder, "documents"))
    ship_package(spark)
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = shared_folder.names()
    assert corpus_pipeline.run(spark, folder).isEmpty()
    assert len(shared_folder.names() ^ names_before) == 1
