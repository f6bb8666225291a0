"""Cumulative table of actors' films with yearly snapshots, and its SCD Type 2 history.

Actors are keyed by ``actorid``, never by name. Films with a null year are ignored. An actor
appears in every snapshot from their first film onward, and their quality class is carried forward
from their last active year.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.tiers import Tiers
from tallyhouse.operators.calendars import forward_fill
from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.quality import NotNull, AcceptedValues
from tallyhouse.operators.scd import Type2History
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse

LATEST_YEAR = 2021

# The mean rating that a year's films must exceed for each quality class.
QUALITY_CLASSES = Tiers(above={"star": 8, "good": 7, "average": 6}, otherwise="bad")

FILMOGRAPHIES = CumulativeDimension(
    key="actorid", period="current_year", history="films", latest=("quality_class",)
)
STATUS_RUNS = Type2History(
    key="actorid",
    period="current_year",
    tracked=("quality_class", "is_active"),
    start="start_date",
    end="end_date",
)

ACTORS = Table(
    "actors",
    """actorid string, films array<struct<film: string, votes: int, rating: float, filmid: string>>,
    quality_class string, is_active boolean, current_year int""",
    partition_by=("current_year",),
    rules=(NotNull("actorid"), AcceptedValues("quality_class", QUALITY_CLASSES.labels)),
)
ACTORS_HISTORY = Table(
    "actors_history_scd",
    """actorid string, quality_class string, is_active boolean,
    start_date int, end_date int, current_year int""",
    partition_by=("current_year",),
)


def aggregate_actor_years(actor_films: DataFrame) -> DataFrame:
    """Collect films per actor and active year, and derive a quality class from the mean rating."""
    film = F.struct("film", "votes", "rating", "filmid").alias("film")
    return actor_films.groupBy("actorid", F.col("film_year").alias("current_year")).agg(
        F.sort_array(F.collect_list(F.struct("filmid", film)))["film"].alias("films"),
        QUALITY_CLASSES.classify(F.avg("rating")).alias("quality_class"),
    )


def build_actor_statuses(actor_films: DataFrame, through: int) -> DataFrame:
    """Return each actor's yearly quality class and active flag since their debut, without films."""
    quality_classes = aggregate_actor_years(actor_films).drop("films")
    return forward_fill(quality_classes, ["actorid"], "current_year", through)


def seed_actors(warehouse: Warehouse, actor_films: DataFrame, year: int) -> DataFrame:
    """Write the snapshot for ``year`` from the full history, as the base for incremental loads."""
    return warehouse.seed(
        ACTORS, year, FILMOGRAPHIES.snapshot(aggregate_actor_years(actor_films), year)
    )


def update_actors(warehouse: Warehouse, actor_films: DataFrame, year: int) -> DataFrame:
    """Write the snapshot for ``year`` by merging its films into the previous stored snapshot."""
    actor_years = aggregate_actor_years(actor_films)
    return warehouse.advance(
        ACTORS, year, lambda previous: FILMOGRAPHIES.step(previous, actor_years, year)
    )


def backfill_actor_history(
    warehouse: Warehouse, actor_films: DataFrame, year: int
) -> DataFrame:
    """Backfill the SCD Type 2 history of quality class and active status as of ``year``."""
    history = STATUS_RUNS.backfill(build_actor_statuses(actor_films, year))
    return warehouse.seed(ACTORS_HISTORY, year, history)


def update_actor_history(warehouse: Warehouse, year: int) -> DataFrame:
    """Merge the stored snapshot for ``year`` into the previous year's SCD Type 2 history."""
    snapshot = warehouse.read_partition(ACTORS, year)
    return warehouse.advance(
        ACTORS_HISTORY, year, lambda history: STATUS_RUNS.step(history, snapshot, year)
    )


def actors_cumulative_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest year's snapshot incrementally from the previous year's stored snapshot."""
    warehouse = Warehouse.scratch(spark)
    films = read_raw(spark, data_dir, "actor_films")
    seed_actors(warehouse, films, LATEST_YEAR - 1)
    return update_actors(warehouse, films, LATEST_YEAR)


def actors_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one SCD Type 2 row per actor and span of unchanged quality class and active status."""
    films = read_raw(spark, data_dir, "actor_films")
    return backfill_actor_history(Warehouse.scratch(spark), films, LATEST_YEAR)


def actors_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actors' SCD Type 2 history after incrementally merging the latest year."""
    warehouse = Warehouse.scratch(spark)
    films = read_raw(spark, data_dir, "actor_films")
    backfill_actor_history(warehouse, films, LATEST_YEAR - 1)
    seed_actors(warehouse, films, LATEST_YEAR)
    return update_actor_history(warehouse, LATEST_YEAR)
