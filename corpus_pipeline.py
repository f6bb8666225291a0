"""Filter raw documents and build a packing plan for training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--sequences]

Each stage consumes the previous stage's output. Results are materialised as Parquet in the shared
directory and read back, so losing an executor recomputes at most part of one stage.

The four filters return ``documents`` rows unchanged and preserve all columns, regardless of their
names. Every stage treats null text as empty, processes long text without truncation, and returns
no rows for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.reports import (
    build_packing_plan,
    training_labels,
    build_training_sequences,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tasks import shuffle_cleanup
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.scratch import releasing_scratch, stage_result
from tallyhouse.session import build_session

type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or higher under a toxicity model fitted on ``labels``.

    The score depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null ids sort lowest. Exactly one row is kept on a tie, including between identical rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (5-gram similarity >= 0.8).

    Texts with no words form one cluster. Rows that share an id are kept or dropped together, and
    rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that quotes a ``benchmark`` item.

    The whole document is dropped because the text around a test question often contains its answer.
    Matching depends only on each row's text, and texts or items with no words never match.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens.

    Rows that share an id are treated as one document, using the text that sorts last. Rows with a
    null id cannot be referenced and are excluded.
    """
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan.

    Once a stage's output is written, its scratch tables and the previous output are deleted. The
    shared directory therefore holds at most two stage outputs, and only the last one at the end.
    """
    with shuffle_cleanup(spark):
        return _run_stages(STAGES, spark, sf_dir)


def sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return one row per training sequence with its token ids."""
    *filter_stages, _ = STAGES
    with shuffle_cleanup(spark):
        return build_training_sequences(_run_stages(filter_stages, spark, sf_dir))


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, stage_fn) = stages
    return stage_result(
        lambda: stage_fn(spark, _run_stages(upstream, spark, sf_dir), sf_dir)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--sequences", action="store_true", help="write token ids, not the plan"
    )
    args = parser.parse_args()
    spark = build_session("corpus_pipeline")
    pipeline_fn = sequences if args.sequences else run
    with releasing_scratch(spark):
        pipeline_fn(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
