"""Expected results of the actor reports, as DuckDB SQL over the raw tables."""

_SNAPSHOTS = """
WITH rated AS (
    SELECT *, avg(rating::DOUBLE) OVER (PARTITION BY actorid, film_year) AS mean FROM actor_films
), snapshots AS (
    SELECT actorid,
        list(struct_pack(film, votes, rating, filmid) ORDER BY film_year, filmid) AS films,
        arg_max(CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good'
            WHEN mean > 6 THEN 'average' ELSE 'bad' END, film_year) AS quality_class,
        max(film_year) = as_of AS is_active,
        as_of::INT AS current_year
    FROM (SELECT *, unnest(generate_series(film_year, 2021)) AS as_of FROM rated)
    GROUP BY actorid, as_of
)"""

ACTORS_CUMULATIVE_STEP = (
    f"{_SNAPSHOTS} SELECT * FROM snapshots WHERE current_year = 2021"
)

ACTORS_SCD_BACKFILL = f"""{_SNAPSHOTS}
SELECT actorid, quality_class, is_active,
    min(current_year) AS start_date, max(current_year) AS end_date, 2021 AS current_year
FROM (
    SELECT *, current_year - row_number() OVER (
        PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS island
    FROM snapshots
) GROUP BY actorid, quality_class, is_active, island
"""

ACTORS_SCD_INCREMENTAL = ACTORS_SCD_BACKFILL
