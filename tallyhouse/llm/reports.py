"""Reports that run each operator on the full tables in a data directory, with production settings.

Texts and token ids are reported as digests, so that two runs are cheap to compare.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_overlaps
from tallyhouse.llm.exact_dedup import find_duplicate_groups
from tallyhouse.llm.jaccard_join import cluster_near_duplicates
from tallyhouse.llm.merkle import (
    Manifest,
    as_hex,
    root_from_proof,
    leaf_digest,
    proof_digest,
)
from tallyhouse.llm.mixing import MixConfig, measure
from tallyhouse.llm.packing import (
    SEQUENCE_LENGTH,
    assemble_sequences,
    split_documents,
    pack,
)
from tallyhouse.llm.pseudonyms import pseudonymise
from tallyhouse.llm.substring_dedup import drop_duplicate_spans
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tasks import keep
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_tokens, write_tokens
from tallyhouse.llm.tokenizer_files import tokenizer_path
from tallyhouse.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tallyhouse.llm.warc_store import archive_pages, list_pages, read_archive
from tallyhouse.llm.whitening import fit_whitening, is_finite
from tallyhouse.operators.sequences import with_global_row_number
from tallyhouse.scratch import new_scratch_path, stage_result

log = logging.getLogger(__name__)

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STREAM_END_ID = 2
FOLDS = 5
SOURCE_WEIGHTS = [3, 1, 2]
TRAINING_MIX = MixConfig(epochs=1.5, max_copies=2)
# Embeddings are quantised to an integer grid with this many steps per unit and a large offset.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
COMPONENTS = 16
MANIFEST_ARITY = 3
KEY_SETTING = "spark.tallyhouse.pseudonyms.secret"
TRIAL_KEY = "public trial key"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    docs = read_table(spark, data_dir, "documents")
    over_limit = F.col("n_tokens") > SEQUENCE_LENGTH
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the rest."""
    single_spaced = F.regexp_replace("text", r"\s{2,}|[\t-\r]", " ")
    return drop_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list them from the reconstructed records."""
    archive_dir = new_scratch_path(spark)
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_pages(read_archive(spark, archive_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return stage_result(
        lambda: cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the fold held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key configured in ``KEY_SETTING``."""
    if not (key := spark.conf.get(KEY_SETTING, None)):
        raise ValueError(f"Set {KEY_SETTING} to a secret key")
    return _pseudonymise_documents(spark, data_dir, key)


def trial_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview pseudonymisation using a publicly known key, which provides no protection."""
    log.warning(
        "Anyone can undo these pseudonyms. Use pseudonymised_documents for real data"
    )
    return _pseudonymise_documents(spark, data_dir, TRIAL_KEY)


def _pseudonymise_documents(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    result = pseudonymise(
        read_table(spark, data_dir, "documents"), key, mistyped_cards=True
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("kinds")), ",").alias("kinds")
    n_replaced = F.size("kinds").cast("bigint").alias("n_replaced")
    return result.select("doc_id", "text", n_replaced, kinds)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign the chunks of ``docs`` to sequences, replacing their token ids with a checksum."""
    return pack(
        _tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by ``build_packing_plan``, including their token ids."""
    return assemble_sequences(pack(_tokenize_and_split(docs)))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and checksum the token ids."""
    docs = read_table(spark, data_dir, "documents")
    tokens_dir = new_scratch_path(spark)
    write_tokens(docs, tokens_dir, tokenizer_path(TRAINING_TOKENIZER), STREAM_END_ID)
    return (
        read_tokens(spark, tokens_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document adds to a mix whose source weights cycle through 3, 1, 2."""

    def build_plan() -> DataFrame:
        sizes = measure(read_table(spark, data_dir, "documents"))
        sources = with_global_row_number(
            sizes.select("source").distinct(), [F.asc_nulls_last("source")]
        )
        weight_index = ((F.col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
        return TRAINING_MIX.plan(
            sizes, sources.withColumn("weight", F.lit(SOURCE_WEIGHTS)[weight_index])
        )

    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return stage_result(build_plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, fitted on distinct quantised vectors.

    ``deviation`` is the squared distance from the mean times ``n`` squared. It is exact, or null
    on BIGINT overflow.
    """
    quantised = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.try_add(F.floor(x * GRID_STEPS), F.lit(GRID_ORIGIN)),
    )
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    embeddings = embeddings.select("vec_id", quantised.alias("point"))
    distinct_points = keep(embeddings.select("point").distinct())
    model = fit_whitening(distinct_points, "point", COMPONENTS)
    totals = (
        distinct_points.select(F.posexplode("point"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
    )
    sums = F.lit([total for _, total in sorted(totals.collect())]).cast("array<bigint>")
    n = F.lit(model.count).cast("bigint")
    zero = F.lit(0).cast("bigint")
    offsets = F.zip_with(
        "point", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    deviation = F.aggregate(
        offsets, zero, lambda total, x: F.try_add(total, F.try_multiply(x, x))
    )
    whitened = model.apply(embeddings.withColumn("deviation", deviation), "point")
    return whitened.select(
        "*", F.posexplode("point").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error(distinct_points, "point")).alias("identity_error"),
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus's Merkle manifest and verify each document's inclusion proof.

    To test tamper detection, about half of the documents, selected by a hash of their id, are
    verified with their line breaks removed.
    """
    text = F.col("text")
    fields = ("doc_id", "source", "lang", "n_chars")
    in_tamper_sample = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    tampered_leaf = F.when(
        in_tamper_sample, leaf_digest(*fields, F.replace(text, F.lit("\n")))
    )
    leaves = read_table(spark, data_dir, "documents").select(
        "source",
        "doc_id",
        leaf_digest(*fields, text).alias("leaf"),
        tampered_leaf.alias("checked"),
    )
    manifest = Manifest.write(leaves, new_scratch_path(spark), MANIFEST_ARITY)
    proof = F.col("proof")
    proofs = manifest.proofs().select(
        "row.doc_id",
        as_hex("row.leaf").alias("leaf"),
        as_hex("subroot").alias("subroot"),
        F.lit(manifest.root).cast("string").alias("root"),
        as_hex(proof_digest(proof)).alias("proof_sha256"),
        as_hex(root_from_proof(F.coalesce("row.checked", "row.leaf"), proof)).alias(
            "folded_root"
        ),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def _tokenize_and_split(docs: DataFrame) -> DataFrame:
    return split_documents(docs, tokenizer_path(TRAINING_TOKENIZER), PACKING_END_ID)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
