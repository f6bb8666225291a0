"""Validate reports on the test corpus against SQL, the tokenizers library and held-out labels."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter
from functools import reduce
from itertools import cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import reports, reports_sql
from tallyhouse.llm.tokenizer_files import tokenizer_path
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.sources.raw import raw_path
from tests.llm.test_jaccard_join import brute_force
from tests.llm.test_merkle import (
    path_digest,
    reference_leaf_digest,
    build_reference_manifest,
    sha256,
)
from tests.llm.test_mixing import redistribute_budget
from tests.llm.test_toxicity import NON_TOXIC_TEXTS, TOXIC_TEXTS
from tests.support import assert_rows, get_test_data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def folder():
    return get_test_data_dir("sf0.01")


@pytest.fixture
def with_rows(folder, tmp_path):
    """Provide a function that copies a table to tmp_path with extra rows and returns all rows."""

    def copy_with_extra_rows(name, rows):
        base_table = pq.read_table(raw_path(folder, name))
        table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )
        pq.write_table(table, raw_path(str(tmp_path), name))
        return table.to_pylist()

    return copy_with_extra_rows


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark"):
        connection.read_parquet(raw_path(folder, name)).create_view(name)
    return connection.sql


@pytest.fixture(scope="module")
def texts(sql):
    return dict(
        sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1").fetchall()
    )


@pytest.mark.parametrize(
    "name", ["exact_copies", "repeated_passages", "benchmark_overlaps"]
)
def test_report_matches_reference_sql(spark, folder, sql, name):
    result = getattr(reports, name)(spark, folder).toArrow()
    expected = sql(getattr(reports_sql, name.upper())).to_arrow_table()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows(result, collect_sorted_rows(expected))


def test_near_duplicates_match_brute_force(spark, folder, texts):
    expected = brute_force(texts)
    assert_rows(reports.near_copies(spark, folder), expected)
    assert any(
        texts[doc_id].lower() != texts[min_id].lower()
        for doc_id, min_id, *_ in expected
    )


def test_token_counts(spark, folder, texts):
    reference = Tokenizer.from_file(tokenizer_path(reports.COUNTING_TOKENIZER))
    counts = {
        n: len(reference.encode(text, add_special_tokens=False))
        for n, text in texts.items()
    }
    expected = [
        (n, len(texts[n].encode()), count, count > 2048) for n, count in counts.items()
    ]
    assert_rows(reports.token_counts(spark, folder), expected)


def test_stored_tokens(spark, folder, texts, library_ids):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(reports.stored_tokens(spark, folder), expected)


def test_packing_is_near_optimal(spark, folder, texts, library_ids):
    ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    segments = reports.packed_pieces(spark, folder).collect()
    assert all(
        s.ids_crc32 == zlib.crc32(ids[s.doc_id][s.start :][: s.length])
        for s in segments
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert len({segment.sequence_id for segment in segments}) <= 1.005 * math.ceil(
        total_tokens / 2048
    )


def test_archived_pages(spark, folder, sql):
    query = """SELECT page_id, encode(coalesce(html, '')) AS payload,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) FROM pages"""
    expected = []
    for page_id, payload, refers_to in sql(query).fetchall():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if refers_to is None else "revisit"
        expected.append((page_id, len(payload), digest, record_type, refers_to))
    assert_rows(reports.archived_pages(spark, folder).drop("url"), expected)


def test_toxicity_f1_on_held_out_labels(spark, folder, sql):
    labels = dict(sql("SELECT doc_id, toxic FROM labels").fetchall())
    rows = reports.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * outcomes.count((1, 1)) / (2 * outcomes.count((1, 1)) + errors) >= 0.8


def test_fitted_toxicity_model_uses_clause_context(spark, folder, documents):
    docs_df = spark.read.parquet(raw_path(folder, "documents"))
    model = fit_toxicity(docs_df, reports.training_labels(spark, folder))
    non_toxic_df = drop_toxic(documents(TOXIC_TEXTS + NON_TOXIC_TEXTS), model)
    assert sorted(row.text for row in non_toxic_df.collect()) == sorted(NON_TOXIC_TEXTS)


def test_pii_is_replaced_and_other_documents_are_unchanged(spark, folder, texts):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b"
    )
    with pytest.raises(ValueError, match="secret key"):
        reports.pseudonymised_documents(spark, folder)
    rows = reports.trial_pseudonyms(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
        assert not any(
            value in row.text for value in pii_pattern.findall(texts[row.doc_id])
        )


def test_mixed_sources(spark, tmp_path, with_rows):
    docs = with_rows(
        "documents", [{"doc_id": -1}, {"doc_id": -2, "text": "no\N{EN SPACE}source"}]
    )
    sizes = {doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in docs}
    sources = {doc["doc_id"]: doc["source"] for doc in docs}
    totals = Counter()
    sampled_totals = Counter()
    for doc_id, size in sizes.items():
        totals[sources[doc_id]] += size
    weights = dict(zip([*sorted(filter(None, totals)), None], cycle([3, 1, 2])))
    targets = redistribute_budget(totals, weights, 1.5 * totals.total(), 2)
    result_df = reports.mixed_sources(spark, str(tmp_path))
    expected = [
        (n, size, totals[sources[n]], targets[sources[n]]) for n, size in sizes.items()
    ]
    assert_rows(result_df.select("doc_id", "size", "source_size", "target"), expected)
    for row in result_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_totals[sources[row.doc_id]] += row.taken
    assert sampled_totals == pytest.approx(targets, rel=0.002)


def test_whitened_embeddings(spark, tmp_path, with_rows):
    edge_cases = [
        None,
        [0.25] * 64,
        [0.251] * 64,
        [math.nan] * 64,
        [None] * 64,
        [math.inf] * 64,
    ]
    rows = with_rows(
        "embeddings",
        [{"vec_id": -n, "embedding": v} for n, v in enumerate(edge_cases, 1)],
    )
    vectors = {row["vec_id"]: np.array(row["embedding"], float) for row in rows}
    valid_ids = sorted(n for n, vector in vectors.items() if np.isfinite(vector).all())
    quantized = (
        np.floor(64 * np.array([vectors[n] for n in valid_ids])).astype(int) + 1_000_000
    )
    distinct = np.unique(quantized, axis=0)
    offsets = len(distinct) * quantized - distinct.sum(0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (offsets / len(distinct) @ axes / np.sqrt(variances))[:, :-17:-1]
    result_df = reports.whitened_embeddings(spark, str(tmp_path))
    whitened = np.array(
        collect_sorted_rows(result_df.select("vec_id", "component", "whitened"))
    )[:, 2]
    whitened = whitened.reshape(-1, 16)
    assert np.allclose(
        whitened, expected * np.sign((whitened * expected).sum(0)), 0, 1e-9
    )
    assert result_df.first().identity_error < 1e-12
    assert_rows(
        result_df.drop("whitened", "identity_error"),
        [
            (n, k, len(distinct), int(offset @ offset), variances[-k] / variances.sum())
            for n, offset in zip(valid_ids, offsets, strict=True)
            for k in range(1, 17)
        ],
    )


def test_manifest_proofs(spark, tmp_path, with_rows):
    docs = with_rows("documents", [{"doc_id": -n} for n in range(1, 9)])

    def hash_leaf(doc, text):
        return reference_leaf_digest(
            doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], text
        )

    leaves = [
        (doc["source"], doc["doc_id"], hash_leaf(doc, doc["text"])) for doc in docs
    ]
    root, entries = build_reference_manifest(leaves, 3)
    no_newline_leaves = {
        d["doc_id"]: hash_leaf(d, d["text"] and d["text"].replace("\n", ""))
        for d in docs
    }
    expected = []
    for doc_id, stored_leaf, subroot, path in entries:
        candidate_leaf = (
            stored_leaf if zlib.crc32(b"%d" % doc_id) % 2 else no_newline_leaves[doc_id]
        )
        computed_root = reduce(
            lambda node, step: sha256(*step[0], node, *step[1]), path, candidate_leaf
        )
        expected.append(
            (
                doc_id,
                stored_leaf,
                subroot,
                root,
                path_digest(path),
                computed_root,
                computed_root == root,
            )
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows(reports.manifest_proofs(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "name", ["mixed_sources", "whitened_embeddings", "manifest_proofs"]
)
def test_empty_tables_produce_empty_report(spark, folder, tmp_path, name):
    for table in ("documents", "embeddings"):
        pq.write_table(
            pq.read_table(raw_path(folder, table))[:0], raw_path(str(tmp_path), table)
        )
    assert getattr(reports, name)(spark, str(tmp_path)).count() == 0
