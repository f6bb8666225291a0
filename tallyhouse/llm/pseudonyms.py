"""Format-preserving pseudonymisation of PII, using only built-in Spark functions.

Card numbers, bank accounts, social security and phone numbers, IPv4 addresses, dates, email local
parts and credentials are validated and then replaced using a keyed permutation. A pseudonym keeps
the layout of the original and passes the same validation. The mapping is deterministic and
one-to-one, and needs no shuffle or lookup table. Values that fail validation, such as numbers with
an incorrect check digit, are left unchanged.

Candidates are matched at every position, including inside other candidates, and are validated
before overlaps are resolved, so an invalid match never hides a valid one. When valid matches
overlap, the first is used.

Null and empty texts are returned unchanged. Each row is processed independently and in full,
regardless of its id or length, so duplicate rows get identical results. Empty input returns no
rows.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.feistel import bind, permute
from tallyhouse.llm.pii_formats import (
    FORMATS,
    MAX_MATCH_LENGTH,
    MISTYPED_CARD,
    PiiFormat,
)

# Every format except access keys contains one of these characters. Most texts contain none.
PII_PREFILTER_PATTERN = "[0-9@]"
ACCESS_KEY_PREFIXES = ("AKIA", "ASIA")
SEGMENTS_SCHEMA = "array<struct<raw: string, format: int, kind: string>>"


def pseudonymise(
    docs: DataFrame, key: str, *, mistyped_cards: bool = False, inverse: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, and the ``kinds`` of PII replaced.

    With ``mistyped_cards``, all 16-digit numbers are replaced, valid or not. ``inverse`` restores
    the originals, given the same key and options, unless a pseudonym happens to form a valid value
    together with the preceding digits. The key's hash appears in the query plan, so plans and
    event logs are as sensitive as the key. Other columns are dropped; use ``pseudonymise_text`` to
    keep them.
    """
    result = pseudonymise_text(
        F.col("text"), key, mistyped_cards=mistyped_cards, inverse=inverse
    )
    return docs.select("doc_id", F.inline(F.array(result)))


def pseudonymise_text(
    text: Column, key: str, *, mistyped_cards: bool = False, inverse: bool = False
) -> Column:
    """Return a struct of the new ``text`` and the ``kinds`` replaced, in order of occurrence."""
    if not key:
        raise ValueError("Pseudonyms need a secret key")
    key_hash = hashlib.sha256(key.encode()).hexdigest()
    formats = (*FORMATS, MISTYPED_CARD) if mistyped_cards else FORMATS

    def pseudonymise_segment(segment: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return _case_when(
                [
                    (segment["format"] == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                ]
            )

        def to_mixed_radix(fmt: PiiFormat) -> Column:
            digits, radices = (
                part.cast("array<bigint>") for part in fmt.read(segment["raw"])
            )
            return F.struct(digits.alias("digits"), radices.alias("radices"))

        def permute_digits(encoded: Column) -> Column:
            tweaked_key = F.concat(F.lit(key_hash), segment["kind"])
            return permute(
                encoded["digits"], encoded["radices"], tweaked_key, inverse=inverse
            )

        def format_digits(digits: Column) -> Column:
            return dispatch_by_format(lambda fmt: fmt.write(segment["raw"], digits))

        pseudonym = bind(
            bind(dispatch_by_format(to_mixed_radix), permute_digits), format_digits
        )
        return F.when(segment["format"].isNotNull(), pseudonym).otherwise(
            segment["raw"]
        )

    def split_mistyped_cards(segment: Column) -> Column:
        subsegments = _split_segments(
            segment["raw"], [MISTYPED_CARD], first_number=len(FORMATS)
        )
        return F.when(segment["format"].isNull(), subsegments).otherwise(
            F.array(segment)
        )

    def build_result(segments: Column) -> Column:
        new_text = F.when(
            F.size(segments) > 1,
            F.array_join(F.transform(segments, pseudonymise_segment), ""),
        )
        kinds = F.array_compact(segments["kind"])
        return F.struct(new_text.otherwise(text).alias("text"), kinds.alias("kinds"))

    may_contain_pii = text.rlike(PII_PREFILTER_PATTERN)
    for prefix in ACCESS_KEY_PREFIXES:
        may_contain_pii |= text.contains(prefix)
    segments = _split_segments(text, FORMATS)
    if mistyped_cards:
        segments = F.flatten(F.transform(segments, split_mistyped_cards))
    return bind(F.when(may_contain_pii, segments).otherwise(F.array()), build_result)


def _split_segments(
    text: Column, formats: Sequence[PiiFormat], first_number: int = 0
) -> Column:
    """Split ``text`` into valid PII values and the gaps between them, which have a null format.

    Offsets are in bytes, because indexing by character requires a linear scan of the text.
    """
    start_pattern = r"(?<!\w)(?=" + "|".join(fmt.delimited for fmt in formats) + ")"
    excerpts = F.regexp_extract_all(
        text, F.lit(f"{start_pattern}(?=((?s).{{1,{MAX_MATCH_LENGTH}}}))"), 1
    )
    # Prepend a space so that a candidate at offset 0 also gets an offset delta.
    offset_deltas = F.transform(
        F.split(F.concat(F.lit(" "), text), start_pattern), F.octet_length
    )

    def find_first_valid_match(excerpt: Column, offset_delta: Column) -> Column:
        cases = []
        for format_index, fmt in enumerate(formats, first_number):
            raw = F.regexp_extract(excerpt, rf"\A{fmt.delimited}", 0)
            cases.append(
                (
                    F.when(raw != "", fmt.is_valid(raw)),
                    _segment_struct(raw, format_index, fmt.kind),
                )
            )
        return F.struct(offset_delta.alias("lead"), _case_when(cases).alias("value"))

    def build_segments(text_bytes: Column) -> Column:
        def make_state(offset: Column, consumed: Column, segments: Column) -> Column:
            return F.struct(
                offset.alias("place"), consumed.alias("taken"), segments.alias("pieces")
            )

        def append_gap(acc: Column, offset: Column) -> Column:
            gap = F.substr(text_bytes, acc["taken"] + 1, offset - acc["taken"])
            return F.array_append(acc["pieces"], _segment_struct(gap.cast("string")))

        def merge_candidate(acc: Column, candidate: Column) -> Column:
            offset = acc["place"] + candidate["lead"]
            segment = candidate["value"]
            segments = F.array_append(append_gap(acc, offset), segment)
            accepted = make_state(
                offset, offset + F.octet_length(segment["raw"]), segments
            )
            skipped = make_state(offset, acc["taken"], acc["pieces"])
            return F.when(
                segment.isNotNull() & (offset >= acc["taken"]), accepted
            ).otherwise(skipped)

        initial_state = make_state(F.lit(-1), F.lit(0), F.array().cast(SEGMENTS_SCHEMA))
        candidates = F.zip_with(excerpts, offset_deltas, find_first_valid_match)
        return F.aggregate(
            candidates,
            initial_state,
            merge_candidate,
            lambda acc: append_gap(acc, F.length(text_bytes)),
        )

    return bind(text.cast("binary"), build_segments)


def _segment_struct(
    raw: Column, format_index: int | None = None, kind: str | None = None
) -> Column:
    format_fields = F.lit(format_index).cast("int").alias("format"), F.lit(kind).cast(
        "string"
    ).alias("kind")
    return F.struct(raw.alias("raw"), *format_fields)


def _case_when(cases: Sequence[tuple[Column, Column]]) -> Column:
    expr = F.when(*cases[0])
    for condition, value in cases[1:]:
        expr = expr.when(condition, value)
    return expr
