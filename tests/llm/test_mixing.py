"""Test data mixing against pure-Python reference implementations.

These compute targets by budget redistribution, rates by bisection and copy counts by enumeration.
"""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import MixConfig, measure, repeat
from tests.llm.corpus import EDGE_CASE_TEXT_BY_ID
from tests.support import assert_rows, collect_sorted_rows

SIZES_SCHEMA = "doc_id bigint, source string, size bigint, prior double"
WEIGHTS = {
    "hot": 5.0,
    "small": 9.0,
    None: 1.0,
    "nearly full": 2.0,
    "unwanted": 0.0,
    "absent": 4.0,
}
COUNTS = {
    "hot": 600,
    "small": 15,
    None: 200,
    "nearly full": 110,
    "unwanted": 9,
    "unlisted": 9,
}


def generate_documents():
    rng = random.Random(3)
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    return [
        (
            doc_id,
            source,
            int(rng.lognormvariate(4, 1.6)),
            rng.choice([0.25, 1.0, 1.0, 5.0]),
        )
        for doc_id, source in enumerate(sources)
    ]


def redistribute_budget(sizes, weights, budget, max_copies):
    capped_targets = {}
    while True:
        uncapped_weights = {
            s: weights.get(s, 0) for s in sizes if s not in capped_targets
        }
        budget_per_weight = (budget - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            s
            for s, weight in uncapped_weights.items()
            if weight * budget_per_weight > max_copies * sizes[s]
        ]
        if not over_cap:
            return capped_targets | {
                s: weight * budget_per_weight for s, weight in uncapped_weights.items()
            }
        capped_targets |= {s: float(max_copies * sizes[s]) for s in over_cap}


def find_rates_by_bisection(docs, target, config):
    def compute_rates(tilt):
        uncapped_rates = (
            d.prior * math.exp(min(tilt * d.size**config.length_power, 50))
            for d in docs
        )
        return [min(rate, config.max_copies) for rate in uncapped_rates]

    low, high = -1000.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        total_words = sum(
            rate * d.size for rate, d in zip(compute_rates(mid), docs, strict=True)
        )
        low, high = (mid, high) if total_words < target else (low, mid)
    return compute_rates(high)


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def sizes(frame):
    return frame(SIZES_SCHEMA, generate_documents()).repartition(4)


@pytest.fixture(scope="module")
def weights(frame):
    return frame("source string, weight double", WEIGHTS.items())


@pytest.mark.parametrize("epochs", [0.0, 0.3, 1.5, 9.0])
def test_redistributes_excess_budget_from_capped_sources(sizes, weights, epochs):
    totals = Counter()
    for _, source, size, _ in generate_documents():
        totals[source] += size
    targets = redistribute_budget(totals, WEIGHTS, epochs * totals.total(), 2)
    expected = [(source, totals[source], target) for source, target in targets.items()]
    assert_rows(MixConfig(epochs, max_copies=2).targets(sizes, weights), expected)


@pytest.mark.parametrize("length_power", [0.0, 1.0])
def test_sampling_rates_are_optimal_and_copies_meet_targets(
    sizes, weights, length_power
):
    config = MixConfig(epochs=0.9, max_copies=2, length_power=length_power)
    for docs in group_by_source(config.plan(sizes, weights)).values():
        target, non_empty_docs = docs[0].target, [doc for doc in docs if doc.size]
        errors = (
            abs(doc.rate - rate) * doc.size
            for doc, rate in zip(
                non_empty_docs,
                find_rates_by_bisection(non_empty_docs, target, config),
                strict=True,
            )
        )
        assert sum(errors) <= 0.51
        assert all(
            math.floor(doc.rate) <= doc.copies <= math.ceil(doc.rate) <= 2
            for doc in docs
        )
        assert abs(sum(doc.size * doc.copies for doc in docs) - target) <= 2


def test_rounding_is_unbiased_and_deterministic_per_seed(frame):
    rows = [(n, "web", 10, 1.1 if n % 2 else 0.9, 40_000.0) for n in range(4000)]
    rates = frame(
        "doc_id bigint, source string, size bigint, rate double, target double", rows
    )
    baseline = collect_sorted_rows(MixConfig().rounded(rates))
    assert baseline == collect_sorted_rows(MixConfig().rounded(rates.repartition(7)))
    assert baseline != collect_sorted_rows(MixConfig(seed=1).rounded(rates))
    for rate in (0.9, 1.1):
        assert (
            abs(sum(row[-1] for row in baseline if row[3] == rate) / 2000 - rate)
            <= 0.02
        )


def test_small_source_rounding_error_is_at_most_half_largest_document(frame):
    rng = random.Random(5)
    sources = [
        [(rng.randrange(1, 900), rng.random()) for _ in range(8)] for _ in range(40)
    ]
    targets = [sum(size * rate for size, rate in docs) for docs in sources]
    rows = [
        (8 * source_id + n, source_id, size, rate, targets[source_id])
        for source_id, docs in enumerate(sources)
        for n, (size, rate) in enumerate(docs)
    ]
    rates = frame(
        "doc_id bigint, source int, size bigint, rate double, target double", rows
    )
    for source_id, docs in group_by_source(MixConfig().rounded(rates)).items():
        choices = product(*((0, doc.size) for doc in docs))
        min_error = min(abs(sum(choice) - targets[source_id]) for choice in choices)
        error = abs(sum(doc.size * doc.copies for doc in docs) - targets[source_id])
        assert min_error <= error <= max(doc.size for doc in docs) / 2


def test_handles_edge_case_rows(odd_docs, frame):
    docs = odd_docs.withColumns(dict.fromkeys(["source", "size", "copy"], F.col("row")))
    sizes = measure(docs, prior=F.when(F.col("doc_id") == 5, math.nan).otherwise(-1))
    word_counts = {
        doc_id: len(text.split()) for doc_id, text in EDGE_CASE_TEXT_BY_ID.items()
    }
    assert_rows(
        sizes.drop("source"),
        [(doc_id, size, 1.0) for doc_id, size in word_counts.items()],
    )
    plan = MixConfig(epochs=3, max_copies=3).plan(
        sizes, frame("source string, weight int", [("row", 1)])
    )
    assert_rows(
        plan.select("doc_id", "copies"),
        [(doc_id, 3 * bool(size)) for doc_id, size in word_counts.items()],
    )
    mixed_df = repeat(docs, plan)
    sampled_rows = [
        row for row in docs.drop("copy").collect() if word_counts.get(row.doc_id)
    ]
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df, [(*row, copy) for row in sampled_rows for copy in (1, 2, 3)])


def test_handles_empty_input(no_docs, weights):
    docs = no_docs.withColumn("source", F.lit("hot"))
    plan = MixConfig().plan(measure(docs), weights)
    assert plan.isEmpty() and repeat(docs, plan).isEmpty()
