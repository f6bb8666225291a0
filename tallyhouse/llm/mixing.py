"""Mix sources to target weights using entropy balancing.

The mix uses the per-document sampling rates that meet each source's target word count while
minimising relative entropy (KL divergence) from the prior rates. These rates have the form
``min(max_copies, prior * exp(multiplier * size**length_power))``, with one multiplier per source,
found by Newton's method on the convex dual. The rates are then rounded to integer copy counts.

Per-source state stays in DataFrames, so any number of sources and any skew between them is
supported. Only global aggregates are collected to the driver.

Null is treated as a regular source. Null texts have zero words, and zero-word documents are never
sampled. Long texts are not truncated. Identical texts count as separate documents, with ties broken
by id. Rows are deduplicated by id, and rows with a null id are dropped. Other columns are ignored
regardless of their names, and empty input produces empty output.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import deduplicate_by_id
from tallyhouse.llm.tasks import keep
from tallyhouse.operators.joins import attach
from tallyhouse.operators.ranking import top_k_per_key
from tallyhouse.operators.sequences import with_preceding_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A source has converged once it is within half a word or this relative tolerance of its target.
TOLERANCE = 1e-7
MAX_ITERATIONS = 200
# Documents per size class whose rounding may be flipped, and the size ratio between classes.
RESERVE_PER_CLASS = 4
CLASS_RATIO = math.sqrt(2)


def measure(
    docs: DataFrame, size: Column | None = None, prior: Column | None = None
) -> DataFrame:
    """Materialise the per-document statistics used for mixing: ``doc_id, source, size, prior``.

    ``size`` defaults to the word count of ``text``, but can be a token count. ``prior`` is the
    sampling rate before targets are applied, and falls back to 1 unless positive and finite.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN)) if size is None else size
    prior = F.lit(prior).cast("double")
    return keep(
        deduplicate_by_id(
            docs,
            "doc_id",
            F.col("source"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            F.when((prior > 0) & (prior < math.inf), prior)
            .otherwise(1.0)
            .alias("prior"),
        )
    )


def repeat(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its planned copy count, numbered from 1 in ``copy``."""
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    sampled = attach(
        rows, plan.filter(F.col("copies") > 0).select("doc_id", "copies"), ["doc_id"]
    )
    copies = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return copies.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``epochs`` times the corpus size, with up to ``max_copies`` per document.

    Each document's multiplier is scaled by ``size**length_power``. At 1, documents are weighted
    equally in the entropy, so long ones absorb most of the adjustment and the rest stay near their
    prior. At 0, words are weighted equally, which preserves each source's length distribution.
    The mix is deterministic for a given ``seed``.
    """

    epochs: float = 1.0
    max_copies: int = 4
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.epochs < 0 or self.max_copies < 1:
            raise ValueError(f"{self} can take no documents")

    def plan(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` to the output of ``measure``.

        ``weights`` has a ``weight`` per ``source``. Only sources with positive weight are sampled.
        """
        return self.rounded(self.rates(sizes, self.targets(sizes, weights)))

    def targets(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the ``source_size`` and ``target`` word count for each ``source``.

        Any shortfall caused by ``max_copies`` is redistributed to the other sources by weight.
        """
        source_weights = weights.select("source", F.col("weight").cast("double"))
        weight = F.col("weight")
        cap = F.col("source_size") * self.max_copies
        sources = keep(
            sizes.unionByName(
                source_weights.filter(weight > 0), allowMissingColumns=True
            )
            .groupBy("source")
            .agg(
                F.sum("size").alias("source_size"),
                F.zeroifnull(F.max(weight)).alias("weight"),
            )
            .filter(F.isnotnull("source_size"))
        )
        words_per_weight, previous = 0.0, -1.0
        while words_per_weight > previous:
            previous = words_per_weight
            at_cap = weight * previous >= cap
            budget = F.sum("source_size") * self.epochs - F.zeroifnull(
                F.sum(F.when(at_cap, cap))
            )
            (estimate,) = sources.agg(
                F.try_divide(budget, F.sum(F.when(~at_cap, weight)))
            ).first()
            words_per_weight = max(previous, estimate or 0.0)
        target = F.least(cap, weight * words_per_weight)
        return sources.select("source", "source_size", target.alias("target"))

    def rates(self, sizes: DataFrame, targets: DataFrame) -> DataFrame:
        """Join documents to their source's targets and add each document's sampling ``rate``."""
        target = F.col("target")
        # The optimal multiplier is infinite when a source's target is zero or at its cap.
        boundary = F.when(target <= 0, -math.inf).when(
            target >= F.col("source_size") * self.max_copies, math.inf
        )
        grouped = sizes.filter(F.col("size") > 0).groupBy("source", "size", "prior")
        strata = _join_on_source(
            grouped.agg(F.sum("size").alias("words")), targets.filter(boundary.isNull())
        )
        multipliers = _join_on_source(targets, self._multipliers(keep(strata)), "left")
        joined = _join_on_source(
            sizes, multipliers.withColumn("tilt", F.coalesce(boundary, "tilt"))
        )
        rate = F.when(F.col("size") > 0, self._rate).otherwise(0.0)
        return joined.withColumn("rate", rate).drop("tilt")

    def rounded(self, rates: DataFrame) -> DataFrame:
        """Add ``copies`` by rounding each rate up or down, keeping every source near its target.

        Documents are ranked in a random order that favours large fractional parts (Pareto
        sampling) and rounded up while they fit the source's remaining word budget. A few decisions
        per size class near the cutoff are then flipped. The residual error is at most half a
        document, and usually half of a very short one.
        """
        size, base = F.col("size"), F.floor("rate")
        fraction = F.col("rate") - base
        uniform = (F.pmod(F.xxhash64("doc_id", F.lit(self.seed)), 2**52) + 0.5) / 2**52
        rank_key = F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
        keyed = keep(rates.withColumn("turn", rank_key))
        budgets = keyed.groupBy("source").agg(
            (F.max("target") - F.sum(base * size)).alias("owed")
        )
        ranked = keyed.filter(F.isnotnull("turn"))
        ranked = with_preceding_sum(ranked, "source", ["turn", "doc_id"], size, "ahead")
        ranked = _join_on_source(ranked, budgets).withColumn(
            "drawn", F.col("ahead") + size <= F.col("owed")
        )
        ranked = keep(ranked)
        extra = F.coalesce("settled", "drawn", F.lit(False)).cast("int")
        return (
            ranked.join(_round_reserve(ranked), "doc_id", "left")
            .unionByName(keyed.filter(F.isnull("turn")), allowMissingColumns=True)
            .select(*rates.columns, (base + extra).cast("int").alias("copies"))
        )

    @property
    def _lever(self) -> Column:
        return F.pow("size", self.length_power)

    @property
    def _rate(self) -> Column:
        uncapped_rate = F.col("prior") * F.exp(F.col("tilt") * self._lever)
        return F.least(uncapped_rate, F.lit(float(self.max_copies)))

    def _multipliers(self, strata: DataFrame) -> DataFrame:
        """Minimise the dual over each source's ``tilt``, using one aggregation per iteration.

        The gradient is a source's excess word count, and the Hessian is diagonal because each
        document has one source. Capped rates add no curvature, so a Newton step can overshoot.
        If a step leaves the interval that brackets the optimum, bisection is used instead.
        """
        tilt = F.col("tilt")
        target = F.col("target")
        excess = F.col("excess")
        mean_rate_tilt = (
            F.log(target / F.col("source_size") / F.col("prior")) / self._lever
        )
        state = (
            strata.groupBy("source")
            .agg(
                F.min(mean_rate_tilt).alias("low"), F.max(mean_rate_tilt).alias("high")
            )
            .withColumn("tilt", F.least("high", F.greatest("low", F.lit(0.0))))
        )
        expected_words = F.col("words") * self._rate
        curvature = F.sum(
            F.when(self._rate < self.max_copies, expected_words * self._lever)
        )
        converged = F.abs(excess) <= F.greatest(F.lit(0.5), TOLERANCE * target)
        low = F.when(excess < 0, tilt).otherwise(F.col("low"))
        high = F.when(excess > 0, tilt).otherwise(F.col("high"))
        newton = tilt - F.try_divide(excess, "curvature")
        next_tilt = F.when(converged, tilt).when(
            (low < newton) & (newton < high), newton
        )
        for _ in range(MAX_ITERATIONS):
            state = keep(
                _join_on_source(strata, state)
                .groupBy("source", "target", "tilt", "low", "high")
                .agg(
                    (F.sum(expected_words) - target).alias("excess"),
                    curvature.alias("curvature"),
                )
                .select(
                    "source",
                    next_tilt.otherwise((low + high) / 2),
                    low,
                    high,
                    converged,
                )
                .toDF("source", "tilt", "low", "high", "is_balanced")
            )
            if state.filter(~F.col("is_balanced")).isEmpty():
                return state.select("source", "tilt")
        raise ArithmeticError(
            f"The rates are not balanced after {MAX_ITERATIONS} iterations"
        )


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``sources`` on ``source``, wrapping the join key in a struct to make it null-safe."""
    df, sources = (side.withColumn("key", F.struct("source")) for side in (df, sources))
    return attach(df, sources.drop("source"), ["key"], how).drop("key")


def _round_reserve(ranked: DataFrame) -> DataFrame:
    """Decide which documents near each source's cutoff to round up, flagged in ``settled``.

    Documents are processed longest first. Each keeps its initial rounding unless the shorter ones
    could no longer make up the difference. There are at most 126 size classes.
    """
    size = F.col("size")
    selected_words = F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))
    nearest_first = [F.abs(F.col("ahead") + size / 2 - F.col("owed")), F.col("doc_id")]
    binned = ranked.withColumn("class", F.floor(F.log(CLASS_RATIO, size)))
    longest_first = F.sort_array(
        F.collect_list(F.struct("size", "doc_id", "drawn")), asc=False
    )
    reserves = (
        top_k_per_key(binned, ["source", "class"], nearest_first, RESERVE_PER_CLASS)
        .groupBy("source")
        .agg(
            longest_first.alias("reserve"),
            F.sum(size).alias("left"),
            selected_words.alias("freed"),
        )
    )
    residuals = ranked.groupBy("source").agg(
        (F.max("owed") - selected_words).alias("gap")
    )

    def round_document(acc: Column, doc: Column) -> Column:
        budget = acc["owed"]
        remaining = acc["left"] - doc["size"]
        over, under = (
            F.greatest(error, F.lit(0.0))
            for error in (doc["size"] - budget, budget - remaining)
        )
        round_up = F.when(over == under, doc["drawn"]).otherwise(over < under)
        decision = F.struct(doc["doc_id"].alias("doc_id"), round_up.alias("settled"))
        return F.struct(
            (budget - round_up.cast("int") * doc["size"]).alias("owed"),
            remaining.alias("left"),
            F.array_append(acc["decided"], decision).alias("decided"),
        )

    initial_state = F.struct(
        (F.col("gap") + F.col("freed")).alias("owed"),
        "left",
        F.array()
        .cast("array<struct<doc_id: bigint, settled: boolean>>")
        .alias("decided"),
    )
    decisions = F.aggregate("reserve", initial_state, round_document)["decided"]
    return _join_on_source(reserves, residuals).select(F.inline(decisions))
