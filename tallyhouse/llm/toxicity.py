"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The weight of a match is its term weight multiplied by the factors of its context flags. Matches
are treated as independent causes of toxicity (noisy-OR), so the score is
``1 - exp(-sum of the weights)``. The score depends only on the text.

Unambiguous targeted attacks count anywhere in the document. All other matches count only within
the highest-weighted passage, so they do not accumulate with document length. Negated, reported and
ambiguous matches (such as an isolated word) are weak evidence: they can push a borderline score
over the threshold, but cannot make a text toxic on their own.

Null and empty texts have no matches and get the base score. Each row is scored independently and
without truncation, regardless of id or length, so duplicate rows get the same score. Empty input
produces empty output.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.clause_grammar import (
    AMBIGUOUS,
    BARE,
    INITIAL_FACTORS,
    TARGETED,
    ContextFlag,
)
from tallyhouse.llm.tables import null_to_empty
from tallyhouse.llm.tasks import Columns, make_arrow_udf, keep, map_texts
from tallyhouse.llm.toxic_lexicon import (
    INITIAL_WEIGHTS,
    ClauseParser,
    extract_candidate_terms,
    stems_of,
)

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
PASSAGE_CHARACTERS = 2_000
MAX_WEAK_WEIGHT = 0.4
# A term is selected if at least this count and fraction of the examples containing it are toxic.
MIN_TOXIC_EXAMPLES = 3
MIN_TOXIC_SHARE = 0.4
# Smoothing pseudocount. The prior is zero for new terms and the initial weight for seed terms.
PRIOR_COUNT = 1.0
EM_ITERATIONS = 300
NEGLIGIBLE_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Term ``weights``, a ``base`` weight added to every document, and context flag ``factors``."""

    weights: Mapping[str, float] = field(default_factory=INITIAL_WEIGHTS.copy)
    base: float = 0.01
    factors: Mapping[ContextFlag, float] = field(default_factory=INITIAL_FACTORS.copy)

    def weight(self, term: str, flags: ContextFlag) -> float:
        """Return the weight of a single match."""
        return self.weights[term] * math.prod(map(self.factors.get, flags))

    def evidence(self, parser: ClauseParser, text: str | None) -> Counter:
        """Count the matches that contribute to the score, keyed by term and context flags."""
        attacks = list(parser.attacks(text))
        others = [attack for attack in attacks if attack[2] != TARGETED]
        starts = [start for start, _, _ in others]
        sums = [0, *accumulate(self.weight(*attack[1:]) for attack in others)]
        ends = (bisect_left(starts, start + PASSAGE_CHARACTERS) for start in starts)
        first, end = max(
            enumerate(ends), key=lambda p: sums[p[1]] - sums[p[0]], default=(0, 0)
        )
        ambiguity_flag = AMBIGUOUS if len({*starts[first:end]}) == 1 else BARE
        passage = (
            (term, flags | ambiguity_flag) for _, term, flags in others[first:end]
        )
        return Counter(
            attack[1:] for attack in attacks if attack[2] == TARGETED
        ) + Counter(passage)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Score a text column from 0 to 1. Supports batch and streaming DataFrames."""

        def compute_score(evidence: Counter) -> float:
            strong, weak = [], []
            for (term, flags), count in evidence.items():
                bucket = strong if flags in (BARE, TARGETED) else weak
                bucket.append(count * self.weight(term, flags))
            return -math.expm1(
                -self.base - sum(strong) - min(sum(weak), MAX_WEAK_WEIGHT)
            )

        def score_batch(texts: pa.Array) -> Columns:
            parser = ClauseParser(self.weights)
            return [
                [
                    compute_score(self.evidence(parser, text))
                    for text in texts.to_pylist()
                ]
            ]

        return make_arrow_udf(spark, score_batch, "score double")(text)["score"]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. Other columns are ignored."""
    return docs.select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns regardless of name."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn new insult terms in any language, then fit all term weights and context factors.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Up to ``max_examples`` labels are
    sampled by id hash, and null labels are ignored. Examples are deduplicated by id and by text,
    and are toxic if any duplicate is labelled toxic. With no examples, the model is untrained.
    """
    label_sample = (
        labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", null_to_empty()).join(
        F.broadcast(label_sample), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = keep(deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic")))
    if examples.isEmpty():
        return ToxicityModel()
    terms = sorted({*INITIAL_WEIGHTS, *_select_predictive_terms(examples)})
    return _fit_weights(
        terms, _extract_features(examples, terms).toArrow().combine_chunks()
    )


def _select_predictive_terms(examples: DataFrame) -> set[str]:
    def count_terms(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        doc_terms = [
            pa.array(list(extract_candidate_terms(text)), pa.string()) for text in texts
        ]
        encoded = pa.concat_arrays(doc_terms).dictionary_encode()
        terms = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        toxic_ids = term_ids[
            np.repeat(batch["toxic"].to_pylist(), list(map(len, doc_terms)))
        ]
        return [
            terms,
            *(np.bincount(ids, minlength=len(terms)) for ids in (toxic_ids, term_ids)),
        ]

    term_counts = (
        map_texts(examples, count_terms, "term string, toxic bigint, seen bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    )
    min_support = F.greatest(F.lit(MIN_TOXIC_EXAMPLES), MIN_TOXIC_SHARE * F.col("seen"))
    predictive_terms = term_counts.filter(F.col("toxic") >= min_support)
    support = {row.term: row.toxic for row in predictive_terms.collect()}
    # If "path*" matches no more toxic examples than "pathetic", it can only add false positives.
    redundant_stems = {
        stem
        for term in support
        for stem in stems_of(term.removesuffix("*"))
        if support.get(stem) == support[term]
    }
    return support.keys() - redundant_stems


def _extract_features(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Return each example's label and its matches as (term id, context flags, count) triples."""
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    unweighted = ToxicityModel(dict.fromkeys(terms, 1.0))

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        parser = ClauseParser(terms)
        rows = (
            unweighted.evidence(parser, text).items()
            for text in batch["text"].to_pylist()
        )
        return [
            batch["toxic"],
            [[[term_ids[t], f.value, n] for (t, f), n in row] for row in rows],
        ]

    return map_texts(
        examples, extract_batch, "toxic boolean, readings array<array<int>>"
    )


def _fit_weights(terms: list[str], features: pa.Table) -> ToxicityModel:
    """Fit the model by expectation maximisation (EM).

    Each iteration distributes every toxic label across the example's matches, then updates the
    weights. A term that only co-occurs with real insults is explained away, so its weight decays.
    """
    labels = features["toxic"].to_numpy().astype(float)
    matches = features["readings"].chunk(0)
    row_ids = matches.value_parent_indices().to_numpy()
    term_ids, flags, counts = matches.flatten().flatten().to_numpy().reshape(-1, 3).T
    flag_masks = {flag: flags & flag.value > 0 for flag in INITIAL_FACTORS}
    prior = PRIOR_COUNT * np.array([INITIAL_WEIGHTS.get(term, 0) for term in terms])

    weights = np.ones(len(terms))
    base = ToxicityModel.base
    factors = INITIAL_FACTORS.copy()
    for _ in range(EM_ITERATIONS):
        scales = counts * math.prod(
            factors[flag] ** mask for flag, mask in flag_masks.items()
        )
        rates = weights[term_ids] * scales
        label_ratios = labels / -np.expm1(
            -base - np.bincount(row_ids, rates, len(labels))
        )
        expected = rates * label_ratios[row_ids]
        exposure = np.bincount(term_ids, scales, len(terms))
        weights = (np.bincount(term_ids, expected, len(terms)) + prior) / (
            exposure + PRIOR_COUNT
        )
        base = (base * label_ratios.sum() + ToxicityModel.base) / (len(labels) + 1)
        for flag, mask in flag_masks.items():
            scales[mask] /= factors[flag]
            flag_expected = expected[mask].sum() + PRIOR_COUNT * INITIAL_FACTORS[flag]
            flag_exposure = weights[term_ids[mask]] @ scales[mask] + PRIOR_COUNT
            factors[flag] = flag_expected / flag_exposure
            scales[mask] *= factors[flag]
    fitted_weights = zip(terms, weights.round(6).tolist(), strict=True)
    return ToxicityModel(
        {term: weight for term, weight in fitted_weights if weight > NEGLIGIBLE_WEIGHT},
        round(float(base), 6),
        {flag: round(float(factor), 6) for flag, factor in factors.items()},
    )
