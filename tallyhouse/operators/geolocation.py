"""IPv4 geolocation against a table of address ranges, for DataFrames, streams and SQL.

A range join would compare every address with every range, so the ranges are indexed by blocks
of 4,096 addresses, one row per block. A lookup is then a stateless equi-join with no fan-out,
so it also works on streams.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach_to_stream
from tallyhouse.operators.ranking import first_per_key, order_desc_nulls_last

MAX_IPV4_ADDRESS = 2**32 - 1
BLOCK_BITS = 12
COARSE_BLOCK_BITS = 22

# The expressions are SQL strings so that ``geolocate`` and the SQL function can share them.
_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IS_IPV4 = rf"{{ip}} RLIKE r'\A{'[.]'.join([_OCTET] * 4)}\z'"
_OCTET_SUM = " + ".join(
    f"try_cast(split_part({{ip}}, '.', {n}) AS BIGINT) * {256 ** (4 - n)}"
    for n in (1, 2, 3, 4)
)
_IP_NUMBER = f"CASE WHEN {_IS_IPV4} THEN {_OCTET_SUM} END"
_BLOCK = f"shiftright(ip_number, {BLOCK_BITS})"
_GEODATA = """coalesce(
    to_json(get(filter({ranges}, r -> ip_number >= r.low AND ip_number <= r.high), 0).location),
    '{{}}')"""


def index_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Return the ``ranges`` overlapping each ``block``, sorted by ``ip_from`` descending.

    Ranges may overlap and be of any width. They are split at coarse block boundaries first, and
    segments with equal bounds are deduplicated (keeping the highest ``ip_from``) before being
    split further, so nested wide ranges do not cause a row explosion.
    """
    fields = {"country": "country_code", "state": "region_name", "city": "city_name"}
    location = F.struct(
        *(F.coalesce(old, F.lit("")).alias(new) for new, old in fields.items())
    )
    segments = ip_ranges.select(
        "ip_from",
        F.greatest("ip_from", F.lit(0)).alias("low"),
        F.least("ip_to", F.lit(MAX_IPV4_ADDRESS)).alias("high"),
        location.alias("location"),
    ).filter(F.col("low") <= F.col("high"))
    ranges = F.sort_array(F.collect_list(F.struct(*segments.columns)), asc=False).alias(
        "ranges"
    )
    # Every step after the first split stays within a coarse block, so one shuffle is enough.
    dedup_keys = ["coarse", "low", "high"]
    dedup_order = order_desc_nulls_last("ip_from")
    return (
        _split_ranges_by_block(segments, "coarse", COARSE_BLOCK_BITS)
        .repartition("coarse")
        .transform(first_per_key, dedup_keys, dedup_order)
        .transform(_split_ranges_by_block, "block", BLOCK_BITS)
        .transform(first_per_key, dedup_keys, dedup_order)
        .groupBy("coarse", "block")
        .agg(ranges)
        .drop("coarse")
    )


def _split_ranges_by_block(pieces: DataFrame, block: str, bits: int) -> DataFrame:
    block_ids = F.sequence(F.shiftright("low", bits), F.shiftright("high", bits))
    start = F.shiftleft(block, bits)
    return pieces.withColumn(block, F.explode(block_ids)).withColumns(
        {
            "low": F.greatest("low", start),
            "high": F.least("high", start + (2**bits - 1)),
        }
    )


def geolocate(
    df: DataFrame, index: DataFrame, ip_col: str, row_id_col: str
) -> DataFrame:
    """Add ``geodata``: the address's country, state and city as a JSON object.

    The object is empty for malformed or unmatched addresses. ``row_id_col`` is any column that
    distinguishes rows with the same address, and is used to spread hot keys across tasks.
    """
    return (
        df.withColumn("ip_number", F.expr(_IP_NUMBER.format(ip=f"`{ip_col}`")))
        .withColumn("_block", F.expr(_BLOCK))
        .transform(
            attach_to_stream, index.toDF("_block", "_ranges"), "_block", row_id_col
        )
        .select(*df.columns, F.expr(_GEODATA.format(ranges="_ranges")).alias("geodata"))
    )


def with_location_fields(df: DataFrame) -> DataFrame:
    """Add ``country``, ``state`` and ``city`` from ``geodata``. They are null if it is empty."""
    location = F.from_json("geodata", "country string, state string, city string")
    return df.withColumn("_location", location).select(*df.columns, "_location.*")


def register_sql_functions(index: DataFrame, name: str = "locate_ip") -> None:
    """Register temporary SQL functions ``ipv4_number(ip)`` and ``name(ip)`` (returns ``geodata``).

    Spark inlines them, so a call costs the same join as ``geolocate`` and has no Python overhead.
    """
    index.createOrReplaceTempView(f"{name}_index")
    ranges_subquery = f"(SELECT ranges FROM {name}_index WHERE block = {_BLOCK})"
    for signature, body in {
        "ipv4_number(ip STRING)": _IP_NUMBER.format(ip="ip"),
        f"{name}_ranges(ip_number BIGINT)": ranges_subquery,
        f"{name}_number(ip_number BIGINT)": _GEODATA.format(
            ranges=f"{name}_ranges(ip_number)"
        ),
        f"{name}(ip STRING)": f"{name}_number(ipv4_number(ip))",
    }.items():
        index.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
        )
