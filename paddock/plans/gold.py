"""Gold: the nationality lookup, three dimensions and the session results fact.

Gold tables are rebuilt in full from silver on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.flags import outcome_flags
from paddock.functions.text import TITLE_CASE_SQL
from paddock.operators.lookup import add_lookup
from paddock.operators.sinks import write_table
from paddock.plans import bronze, silver
from paddock.plans.concurrency import run_all
from paddock.plans.entities import ENTITIES, NATIONALITY_REGIONS
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed

FACT_COLUMNS = (
    "round",
    "season",
    "constructor_id",
    "driver_id",
    "grid_position",
    "completed_laps",
    "car_number",
    "points",
    "final_position",
    "final_position_text",
    "status",
    "session_type",
    "is_win",
    "is_podium",
    "has_points",
)


def nationality_regions(spark: SparkSession) -> DataFrame:
    """The 45-row nationality -> region lookup as a local relation."""
    pairs = [(n, region) for region, names in NATIONALITY_REGIONS.items() for n in names]
    return spark.createDataFrame(pairs, "nationality string, region string")


def races_dimension(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each race with its circuit's name, locality and country; races without a known circuit drop."""
    c = circuits.select("circuit_id", "circuit_name", "locality", "country")
    return races.join(c, "circuit_id", "inner").select(
        "season", "round", "race_name", "race_date", "circuit_name", "locality", "country"
    )


def constructors_dimension(constructors: DataFrame, regions: DataFrame) -> DataFrame:
    """Each constructor with the region of its nationality (exact match; unmatched gives NULL)."""
    return add_lookup(constructors, regions, "nationality", "region", "nationality_region").select(
        "constructor_id", "constructor_name", "nationality", "nationality_region"
    )


def drivers_dimension(drivers: DataFrame, regions: DataFrame) -> DataFrame:
    """Each driver with the region of its nationality (exact match; unmatched gives NULL)."""
    return add_lookup(drivers, regions, "nationality", "region", "nationality_region").select(
        "driver_id", "driver_name", "date_of_birth", "nationality", "nationality_region"
    )


def session_fact(results: DataFrame, sprints: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Race and sprint results in one table, tagged by session type, with outcome flags.

    The union is by column name and needs no shuffle; the same flag rule
    applies to both session types.
    """
    cols = [c for c in FACT_COLUMNS if c not in ("session_type", "is_win", "is_podium", "has_points")]

    def tagged(df: DataFrame, session: str) -> DataFrame:
        return df.select(*cols, *keep).withColumn("session_type", F.lit(session))

    fact = tagged(results, "RACE").unionByName(tagged(sprints, "SPRINT"))
    return outcome_flags(fact).select(*FACT_COLUMNS, *keep)


# ---------------------------------------------------------------- jobs over one delivery


def build_lookup(lh: Lakehouse) -> str:
    table = lh.table("gold", "ref_nationality_region")
    write_table(nationality_regions(lh.spark), table)
    return table


def _one_delivery_silver(lh: Lakehouse, tables_dir: str, name: str, batch_id: str) -> DataFrame:
    entity = ENTITIES[name]
    feed = read_feed(lh.spark, tables_dir, entity.feed)
    btable = bronze.load_full(lh, entity, bronze.feed_batch(feed, entity, batch_id))
    return lh.spark.table(silver.load_silver(lh, entity, btable))


def dim_races(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Race dimension: silver races of one delivery joined to the upserted silver circuits."""
    lh = Lakehouse.fresh(spark, "dim_races")
    for layer in ("bronze", "silver", "ops"):
        lh.database(layer)
    loaded = run_all(
        {
            "races": lambda: _one_delivery_silver(lh, tables_dir, "races", batch_id),
            "circuits": lambda: _upserted(lh, tables_dir, "circuits"),
        }
    )
    table = lh.table("gold", "dim_races")
    write_table(races_dimension(loaded["races"], loaded["circuits"]), table)
    return spark.table(table)


def dim_constructors(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Constructor dimension with the world region of each nationality."""
    lh = Lakehouse.fresh(spark, "dim_constructors")
    constructors = _one_delivery_silver(lh, tables_dir, "constructors", batch_id)
    regions = spark.table(build_lookup(lh))
    table = lh.table("gold", "dim_constructors")
    write_table(constructors_dimension(constructors, regions), table)
    return spark.table(table)


def dim_drivers(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Driver dimension with the world region of each nationality."""
    lh = Lakehouse.fresh(spark, "dim_drivers")
    drivers = _one_delivery_silver(lh, tables_dir, "drivers", batch_id)
    regions = spark.table(build_lookup(lh))
    table = lh.table("gold", "dim_drivers")
    write_table(drivers_dimension(drivers, regions), table)
    return spark.table(table)


def fact_session_results(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Session results fact over the silver results and sprints of one delivery."""
    lh = Lakehouse.fresh(spark, "fact_session_results")
    for layer in ("bronze", "silver", "ops"):
        lh.database(layer)
    loaded = run_all({n: (lambda n=n: _one_delivery_silver(lh, tables_dir, n, batch_id)) for n in ("results", "sprints")})
    table = lh.table("gold", "fact_session_results")
    write_table(session_fact(loaded["results"], loaded["sprints"]), table)
    return spark.table(table)


def fact_session_results_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session results fact rebuilt from the upserted silver results and sprints (every batch applied)."""
    lh = Lakehouse.fresh(spark, "fact_current")
    for layer in ("bronze", "silver", "ops"):
        lh.database(layer)
    loaded = run_all(
        {
            name: (lambda name=name: silver.apply_batches(lh, ENTITIES[name], read_feed(spark, tables_dir, ENTITIES[name].feed)))
            for name in ("results", "sprints")
        }
    )
    results, sprints = loaded["results"], loaded["sprints"]
    table = lh.table("gold", "fact_session_results_current")
    write_table(session_fact(spark.table(results), spark.table(sprints), keep=("batch_id",)), table)
    return spark.table(table)


def current_session_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state fact computed straight from the landing tables, without storing silver."""
    results = silver.current_feed_rows(spark, tables_dir, "results")
    sprints = silver.current_feed_rows(spark, tables_dir, "sprints")
    return session_fact(results, sprints, keep=("batch_id",))


# ---------------------------------------------------------------- dimensions over every delivery


def _upserted(lh: Lakehouse, tables_dir: str, name: str) -> DataFrame:
    entity = ENTITIES[name]
    return lh.spark.table(silver.apply_batches(lh, entity, read_feed(lh.spark, tables_dir, entity.feed)))


def dim_races_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race dimension over the upserted races and circuits, every delivery applied."""
    lh = Lakehouse.fresh(spark, "dim_races_current")
    loaded = run_all({n: (lambda n=n: _upserted(lh, tables_dir, n)) for n in ("races", "circuits")})
    table = lh.table("gold", "dim_races_current")
    write_table(races_dimension(loaded["races"], loaded["circuits"]), table)
    return spark.table(table)


def dim_constructors_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructor dimension over the upserted constructors, every delivery applied."""
    lh = Lakehouse.fresh(spark, "dim_constructors_current")
    table = lh.table("gold", "dim_constructors_current")
    write_table(constructors_dimension(_upserted(lh, tables_dir, "constructors"), spark.table(build_lookup(lh))), table)
    return spark.table(table)


def dim_drivers_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver dimension over the upserted drivers, every delivery applied."""
    lh = Lakehouse.fresh(spark, "dim_drivers_current")
    table = lh.table("gold", "dim_drivers_current")
    write_table(drivers_dimension(_upserted(lh, tables_dir, "drivers"), spark.table(build_lookup(lh))), table)
    return spark.table(table)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the gold jobs return for delivery 2025-01, over the landing tables.
# Where a key holds differing rows the jobs keep the greatest row column by
# column (NULL lowest); the SQL ranks the same way.

_REGIONS_SQL = "regions AS (SELECT * FROM (VALUES {pairs}) AS t(nationality, region))".format(
    pairs=", ".join(f"('{n}', '{r}')" for r, names in NATIONALITY_REGIONS.items() for n in names)
)
_KEYS_PRESENT = "season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL"
_FLAGS_SQL = (
    "position = 1 AS is_win, position BETWEEN 1 AND 3 AS is_podium, points > 0 AS has_points"
)
_FACT_SELECT = (
    "round, season, constructorId AS constructor_id, driverId AS driver_id, grid AS grid_position, "
    "laps AS completed_laps, number AS car_number, points, position AS final_position, "
    "positionText AS final_position_text, status"
)

DIM_CONSTRUCTORS_SQL = f"""WITH s AS (
  SELECT constructorId AS constructor_id, name AS constructor_name, {TITLE_CASE_SQL.format(v="nationality")} AS nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY constructorId
          ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM constructor_feed WHERE batch_id = '2025-01') WHERE rn = 1),
{_REGIONS_SQL}
SELECT s.constructor_id, s.constructor_name, s.nationality, r.region AS nationality_region
FROM s LEFT JOIN regions r ON s.nationality = r.nationality"""

DIM_DRIVERS_SQL = f"""WITH s AS (
  SELECT driverId AS driver_id, concat_ws(' ', name.givenName, name.familyName) AS driver_name,
         dateOfBirth AS date_of_birth, {TITLE_CASE_SQL.format(v="nationality")} AS nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId
          ORDER BY dateOfBirth DESC NULLS LAST, nationality DESC NULLS LAST, source_file DESC NULLS LAST,
                   concat_ws(' ', name.givenName, name.familyName) DESC NULLS LAST) AS rn
        FROM driver_feed WHERE batch_id = '2025-01') WHERE rn = 1),
{_REGIONS_SQL}
SELECT s.driver_id, s.driver_name, s.date_of_birth, s.nationality, r.region AS nationality_region
FROM s LEFT JOIN regions r ON s.nationality = r.nationality"""

DIM_RACES_SQL = f"""WITH races AS (
  SELECT season, round, raceName, date, circuitId
  FROM (SELECT *, row_number() OVER (PARTITION BY season, round
          ORDER BY raceName DESC NULLS LAST, date DESC NULLS LAST, circuitId DESC NULLS LAST,
                   source_file DESC NULLS LAST) AS rn
        FROM race_feed WHERE batch_id = '2025-01') WHERE rn = 1),
circuits AS (
  SELECT circuitId, circuitName, locality, country
  FROM (SELECT *, row_number() OVER (PARTITION BY circuitId
          ORDER BY batch_id DESC, circuitName DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST,
                   locality DESC NULLS LAST, country DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM circuit_feed WHERE circuitId IS NOT NULL) WHERE rn = 1)
SELECT r.season, r.round, {TITLE_CASE_SQL.format(v="r.raceName")} AS race_name, r.date AS race_date,
       {TITLE_CASE_SQL.format(v="c.circuitName")} AS circuit_name, {TITLE_CASE_SQL.format(v="c.locality")} AS locality,
       c.country
FROM races r JOIN circuits c ON r.circuitId = c.circuitId"""

FACT_SESSION_RESULTS_SQL = f"""WITH race AS (
  SELECT DISTINCT date, raceName, round, season, url, constructorId, driverId, grid, laps, number, points,
         position, positionText, status, source_file
  FROM result_feed WHERE batch_id = '2025-01' AND {_KEYS_PRESENT}),
sprint AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season, round, constructorId, driverId
          ORDER BY date DESC NULLS LAST, raceName DESC NULLS LAST, grid DESC NULLS LAST, laps DESC NULLS LAST,
                   number DESC NULLS LAST, points DESC NULLS LAST, position DESC NULLS LAST,
                   positionText DESC NULLS LAST, status DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM sprint_feed WHERE batch_id = '2025-01' AND {_KEYS_PRESENT}) WHERE rn = 1)
SELECT {_FACT_SELECT}, 'RACE' AS session_type, {_FLAGS_SQL} FROM race
UNION ALL
SELECT {_FACT_SELECT}, 'SPRINT' AS session_type, {_FLAGS_SQL} FROM sprint"""

_CURRENT_FACT_COLUMNS = [
    "race_date", "race_name", "grid_position", "completed_laps", "car_number", "points",
    "final_position", "final_position_text", "status",
]
_CURRENT_FACT_SELECT = (
    "round, season, constructor_id, driver_id, grid_position, completed_laps, car_number, points, "
    "final_position, final_position_text, status"
)
_CURRENT_FLAGS_SQL = (
    "final_position = 1 AS is_win, final_position BETWEEN 1 AND 3 AS is_podium, points > 0 AS has_points"
)

FACT_SESSION_RESULTS_CURRENT_SQL = f"""WITH {silver.current_sql("results", _CURRENT_FACT_COLUMNS)},
{silver.current_sql("sprints", _CURRENT_FACT_COLUMNS)}
SELECT {_CURRENT_FACT_SELECT}, 'RACE' AS session_type, {_CURRENT_FLAGS_SQL}, batch_id FROM cur_results
UNION ALL
SELECT {_CURRENT_FACT_SELECT}, 'SPRINT' AS session_type, {_CURRENT_FLAGS_SQL}, batch_id FROM cur_sprints"""

# Dimensions over every delivery: each key's row from its greatest batch, and
# within that batch the row a keyed upsert keeps (greatest column by column).
DIM_RACES_CURRENT_SQL = f"""WITH races AS (
  SELECT season, round, raceName, date, circuitId
  FROM (SELECT *, row_number() OVER (PARTITION BY season, round
          ORDER BY batch_id DESC, raceName DESC NULLS LAST, date DESC NULLS LAST, circuitId DESC NULLS LAST,
                   source_file DESC NULLS LAST) AS rn
        FROM race_feed WHERE season IS NOT NULL AND round IS NOT NULL) WHERE rn = 1),
circuits AS (
  SELECT circuitId, circuitName, locality, country
  FROM (SELECT *, row_number() OVER (PARTITION BY circuitId
          ORDER BY batch_id DESC, circuitName DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST,
                   locality DESC NULLS LAST, country DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM circuit_feed WHERE circuitId IS NOT NULL) WHERE rn = 1)
SELECT r.season, r.round, {TITLE_CASE_SQL.format(v="r.raceName")} AS race_name, r.date AS race_date,
       {TITLE_CASE_SQL.format(v="c.circuitName")} AS circuit_name, {TITLE_CASE_SQL.format(v="c.locality")} AS locality,
       c.country
FROM races r JOIN circuits c ON r.circuitId = c.circuitId"""

DIM_CONSTRUCTORS_CURRENT_SQL = f"""WITH s AS (
  SELECT constructorId AS constructor_id, name AS constructor_name, {TITLE_CASE_SQL.format(v="nationality")} AS nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY constructorId
          ORDER BY batch_id DESC, name DESC NULLS LAST, nationality DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM constructor_feed WHERE constructorId IS NOT NULL) WHERE rn = 1),
{_REGIONS_SQL}
SELECT s.constructor_id, s.constructor_name, s.nationality, r.region AS nationality_region
FROM s LEFT JOIN regions r ON s.nationality = r.nationality"""

DIM_DRIVERS_CURRENT_SQL = f"""WITH s AS (
  SELECT driverId AS driver_id, concat_ws(' ', name.givenName, name.familyName) AS driver_name,
         dateOfBirth AS date_of_birth, {TITLE_CASE_SQL.format(v="nationality")} AS nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId
          ORDER BY batch_id DESC, dateOfBirth DESC NULLS LAST, nationality DESC NULLS LAST, source_file DESC NULLS LAST,
                   concat_ws(' ', name.givenName, name.familyName) DESC NULLS LAST) AS rn
        FROM driver_feed WHERE driverId IS NOT NULL) WHERE rn = 1),
{_REGIONS_SQL}
SELECT s.driver_id, s.driver_name, s.date_of_birth, s.nationality, r.region AS nationality_region
FROM s LEFT JOIN regions r ON s.nationality = r.nationality"""
