"""Analytics over the current state of results: standings, careers, outcomes.

Every job reads *current* rows: each (season, round, constructor_id,
driver_id) key's row from its greatest delivered batch, which is what the
upserted silver tables hold after every delivery is applied.  The ``*_of``
functions take those DataFrames (for example ``spark.table`` of the upserted
silver tables); the ``(spark, tables_dir)`` jobs derive them from the landing
tables in one grouped pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.dates import parse_mixed_date, whole_years_between
from paddock.functions.text import TITLE_CASE_SQL
from paddock.operators.lookup import add_lookup
from paddock.plans import gold, silver
from paddock.plans.silver import current_sql
from paddock.plans.entities import ENTITIES, NATIONALITY_REGIONS


def _current(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Current rows of one entity, keeping only the key, ``batch_id`` and ``columns``."""
    return silver.current_feed_rows(spark, tables_dir, name, columns)


def _points() -> F.Column:
    return F.col("points").cast("double")


def _is_win() -> F.Column:
    return F.col("final_position") == 1


def _is_podium() -> F.Column:
    return F.col("final_position").between(1, 3)


# ---------------------------------------------------------------- careers


def career_summary_of(results: DataFrame) -> DataFrame:
    return results.groupBy("driver_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("starts"),
        F.count_if(_is_win()).alias("wins"),
        F.count_if(_is_podium()).alias("podiums"),
        F.sum(_points()).alias("points"),
        F.count_if(F.col("final_position").isNull()).alias("not_classified"),
    )


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's span, starts, wins, podiums, points and non-classified finishes."""
    return career_summary_of(_current(spark, tables_dir, "results", ["points", "final_position"]))


def constructor_career_of(results: DataFrame) -> DataFrame:
    return results.groupBy("constructor_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_if(_is_win()).alias("wins"),
        F.count_if(_is_podium()).alias("podiums"),
        F.sum(_points()).alias("points"),
        F.count_if(F.col("final_position").isNull()).alias("not_classified"),
    )


def constructor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each constructor's span, entries, distinct drivers, wins, podiums, points and non-classified finishes."""
    return constructor_career_of(_current(spark, tables_dir, "results", ["points", "final_position"]))


def first_win_of(results: DataFrame) -> DataFrame:
    wins = results.where(_is_win() & F.col("race_date").isNotNull())
    first = wins.groupBy("driver_id").agg(F.min(F.struct("race_date", "season", "round")).alias("w"))
    return first.select("driver_id", "w.season", "w.round", "w.race_date")


def first_win_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's earliest race win (by date, then season, then round)."""
    return first_win_of(_current(spark, tables_dir, "results", ["race_date", "final_position"]))


def podium_streaks_of(results: DataFrame) -> DataFrame:
    """Longest run of consecutive podium rows per driver (gaps and islands over the driver's races).

    The window is per driver, so a task holds one driver's career at most.
    """
    rows = results.where(F.col("race_date").isNotNull()).select(
        "driver_id", "race_date", "season", "round", "constructor_id",
        F.coalesce(_is_podium(), F.lit(False)).alias("podium"),
    )
    order = Window.partitionBy("driver_id").orderBy("race_date", "season", "round", "constructor_id")
    islands = rows.withColumn("non_podiums_before", F.sum(F.when(F.col("podium"), 0).otherwise(1)).over(order))
    runs = (
        islands.where("podium")
        .groupBy("driver_id", "non_podiums_before")
        .agg(F.count(F.lit(1)).alias("run"))
    )
    return runs.groupBy("driver_id").agg(
        F.sum("run").alias("podiums"), F.max("run").cast("int").alias("longest_streak")
    )


def podium_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's podium count and longest run of consecutive podiums."""
    return podium_streaks_of(_current(spark, tables_dir, "results", ["race_date", "final_position"]))


def cumulative_points_of(results: DataFrame) -> DataFrame:
    per_round = (
        results.where(F.col("season").isNotNull() & F.col("race_date").isNotNull())
        .groupBy("season", "driver_id", "round")
        .agg(F.min("race_date").alias("race_date"), F.sum(_points()).alias("race_points"))
    )
    season_so_far = (
        Window.partitionBy("season", "driver_id")
        .orderBy("race_date", "round")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_round.withColumn("running_points", F.sum("race_points").over(season_so_far)).select(
        "season", "driver_id", "round", "race_date", "race_points", "running_points"
    )


def cumulative_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's running race-points total through each season, round by round."""
    return cumulative_points_of(_current(spark, tables_dir, "results", ["race_date", "points"]))


def age_at_debut_of(results: DataFrame, drivers: DataFrame) -> DataFrame:
    debut = (
        results.where(F.col("race_date").isNotNull())
        .groupBy("driver_id")
        .agg(F.min("race_date").alias("debut_date"))
    )
    born = drivers.select("driver_id", parse_mixed_date("date_of_birth").alias("birth_date"))
    return born.join(debut, "driver_id", "inner").select(
        "driver_id", "birth_date", "debut_date",
        whole_years_between("birth_date", "debut_date").alias("age_years"),
    )


def driver_age_at_debut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's age in whole years at their first race, from mixed-format birth dates."""
    return age_at_debut_of(
        _current(spark, tables_dir, "results", ["race_date"]), _current(spark, tables_dir, "drivers", ["date_of_birth"])
    )


# ---------------------------------------------------------------- seasons and races


def season_summary_of(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Per season over current race and sprint rows: rounds, entries, drivers, constructors, points."""
    cols = ["season", "round", "constructor_id", "driver_id", _points().alias("pts")]
    both = results.select(*cols, F.lit(True).alias("race")).unionByName(sprints.select(*cols, F.lit(False).alias("race")))
    return both.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.count_distinct(F.when(F.col("race"), F.col("round"))).alias("race_rounds"),
        F.count_distinct(F.when(~F.col("race"), F.col("round"))).alias("sprint_rounds"),
        F.count_if(F.col("race")).alias("race_entries"),
        F.count_if(~F.col("race")).alias("sprint_entries"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("constructor_id").alias("constructors"),
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("points_awarded"),
    )


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season at a glance: race and sprint rounds and entries, drivers, constructors, points awarded."""
    return season_summary_of(
        _current(spark, tables_dir, "results", ["points"]), _current(spark, tables_dir, "sprints", ["points"])
    )


def pole_conversion_of(results: DataFrame) -> DataFrame:
    per_season = results.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.count_if(F.col("grid_position") == 1).alias("poles"),
        F.count_if((F.col("grid_position") == 1) & _is_win()).alias("pole_wins"),
    )
    return per_season.withColumn(
        "rate", F.when(F.col("poles") > 0, F.col("pole_wins") / F.col("poles"))
    )


def pole_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, how often the driver starting first went on to win."""
    return pole_conversion_of(_current(spark, tables_dir, "results", ["grid_position", "final_position"]))


def circuit_usage_of(races: DataFrame, circuits: DataFrame) -> DataFrame:
    joined = races.join(circuits.select("circuit_id", "circuit_name"), "circuit_id", "inner")
    return joined.groupBy("circuit_id", "circuit_name").agg(
        F.count_distinct("season", "round").alias("races"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def circuit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many races each circuit hosted and over which seasons."""
    return circuit_usage_of(
        _current(spark, tables_dir, "races", ["circuit_id"]), _current(spark, tables_dir, "circuits", ["circuit_name"])
    )


def points_percentiles_of(results: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per season.

    ``percentile_disc`` keeps a value -> count map per group, so memory grows
    with the distinct point values of a season, not with its rows.
    """
    rows = results.where(F.col("season").isNotNull() & F.col("points").isNotNull())
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY points)").cast("float").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY points)").cast("float").alias("p90"),
    )


def points_percentiles_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of points per race entry, per season."""
    return points_percentiles_of(_current(spark, tables_dir, "results", ["points"]))


def race_winners_of(results: DataFrame) -> DataFrame:
    return results.where(_is_win()).select(
        "season", "round", "driver_id", "constructor_id", "points", "race_name"
    )


def race_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winner of every race, with team, points and race name."""
    return race_winners_of(_current(spark, tables_dir, "results", ["race_name", "points", "final_position"]))


def grid_gain_of(results: DataFrame) -> DataFrame:
    rows = results.where((F.col("grid_position") > 0) & F.col("final_position").isNotNull())
    gain = F.col("grid_position") - F.col("final_position")
    return rows.groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.avg(gain).alias("avg_gain"),
        F.max(gain).cast("int").alias("best_gain"),
    )


def grid_to_finish_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained from grid to finish per driver and season (pit-lane starts left out)."""
    return grid_gain_of(_current(spark, tables_dir, "results", ["grid_position", "final_position"]))


def dnf_rate_of(results: DataFrame) -> DataFrame:
    per = results.where(F.col("season").isNotNull()).groupBy("season", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("final_position").isNull()).alias("not_classified"),
    )
    return per.withColumn("rate", F.col("not_classified") / F.col("entries"))


def dnf_rate_by_constructor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each constructor's share of race entries that were not classified, per season."""
    return dnf_rate_of(_current(spark, tables_dir, "results", ["final_position"]))


def status_breakdown_of(results: DataFrame) -> DataFrame:
    return (
        results.where(F.col("season").isNotNull())
        .groupBy("season", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race outcomes counted by exact status text per season."""
    return status_breakdown_of(_current(spark, tables_dir, "results", ["status"]))


def drivers_per_constructor_of(results: DataFrame, sprints: DataFrame) -> DataFrame:
    both = results.select("season", "constructor_id", "driver_id").unionByName(
        sprints.select("season", "constructor_id", "driver_id")
    )
    return both.where(F.col("season").isNotNull()).groupBy("season", "constructor_id").agg(
        F.count_distinct("driver_id").alias("drivers"), F.count(F.lit(1)).alias("entries")
    )


def drivers_per_constructor_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drivers and entries per constructor and season over races and sprints."""
    return drivers_per_constructor_of(_current(spark, tables_dir, "results", []), _current(spark, tables_dir, "sprints", []))


# ---------------------------------------------------------------- championship tables


STANDINGS_RESULT_COLUMNS = ["points", "final_position"]
STANDINGS_SPRINT_COLUMNS = ["points"]


def standings_of(results: DataFrame, sprints: DataFrame, entrant: str) -> DataFrame:
    """Season table per ``entrant`` (driver_id or constructor_id) over race and sprint rows.

    Rows are pre-aggregated per (season, entrant) before the ranking window,
    so the window sees one row per entrant of a season.
    """
    rows = results.select(
        "season", entrant, "round", _points().alias("pts"), F.lit(True).alias("race"), _is_win().alias("win")
    ).unionByName(
        sprints.select(
            "season", entrant, "round", _points().alias("pts"), F.lit(False).alias("race"), F.lit(None).cast("boolean").alias("win")
        )
    )
    per = rows.where(F.col("season").isNotNull()).groupBy("season", entrant).agg(
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("points"),
        F.count_if(F.col("race") & F.col("win")).alias("wins"),
        F.count_distinct(F.when(F.col("race"), F.col("round"))).alias("starts"),
    )
    by_points = Window.partitionBy("season").orderBy(F.col("points").desc())
    return per.withColumn("rank", F.rank().over(by_points).cast("int"))


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's driver championship table: points, wins, starts and rank."""
    return standings_of(
        _current(spark, tables_dir, "results", STANDINGS_RESULT_COLUMNS),
        _current(spark, tables_dir, "sprints", STANDINGS_SPRINT_COLUMNS),
        "driver_id",
    ).select("season", "driver_id", "points", "wins", "starts", "rank")


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's constructor championship table: points, wins, starts and rank."""
    return standings_of(
        _current(spark, tables_dir, "results", STANDINGS_RESULT_COLUMNS),
        _current(spark, tables_dir, "sprints", STANDINGS_SPRINT_COLUMNS),
        "constructor_id",
    ).select("season", "constructor_id", "points", "wins", "starts", "rank")


def top_drivers_by_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten of each season's driver table, everyone tied at the cut included."""
    return driver_standings(spark, tables_dir).where(F.col("rank") <= 10).select(
        "season", "driver_id", "points", "rank"
    )


def points_by_session_of(fact: DataFrame) -> DataFrame:
    """Per season and session type over fact rows (``session_type``, ``points``, ``has_points``)."""
    return fact.where(F.col("season").isNotNull()).groupBy("season", "session_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(_points()).alias("points"),
        F.count_if(F.col("has_points")).alias("scorers"),
    )


def points_by_session_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and sprint sessions compared per season: entries, points awarded and scorers."""
    def tagged(name: str, session: str) -> DataFrame:
        rows = _current(spark, tables_dir, name, ["points"])
        return rows.select("season", "points", F.lit(session).alias("session_type"), (F.col("points") > 0).alias("has_points"))

    return points_by_session_of(tagged("results", "RACE").unionByName(tagged("sprints", "SPRINT")))


def wins_by_region_of(results: DataFrame, drivers: DataFrame, regions: DataFrame) -> DataFrame:
    wins = results.where(_is_win()).select("driver_id")
    nat = drivers.select("driver_id", "nationality")
    joined = wins.join(nat, "driver_id", "left")
    tagged = add_lookup(joined, regions, "nationality", "region", "nationality_region")
    return tagged.groupBy("nationality_region").agg(
        F.count(F.lit(1)).alias("wins"), F.count_distinct("driver_id").alias("winning_drivers")
    )


def wins_by_nationality_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race wins and distinct winners per world region of the driver's nationality."""
    return wins_by_region_of(
        _current(spark, tables_dir, "results", ["final_position"]),
        _current(spark, tables_dir, "drivers", ["nationality"]),
        gold.nationality_regions(spark),
    )


def podiums_by_country_of(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    r = results.select("season", "round", "final_position")
    where = races.select("season", "round", "circuit_id").join(
        circuits.select("circuit_id", "country"), "circuit_id", "inner"
    )
    joined = r.join(where, ["season", "round"], "inner")
    return joined.groupBy("country").agg(
        F.count_distinct("season", "round").alias("races"),
        F.count_if(_is_podium()).alias("podium_rows"),
    )


def circuit_winners_of(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per circuit, the driver or drivers with the most race wins there (ties kept).

    Wins are counted per (circuit, driver) first, so the ranking window sees
    one row per winning driver of a circuit.
    """
    wins = results.where(_is_win()).select("season", "round", "driver_id")
    where = races.select("season", "round", "circuit_id").join(
        circuits.select("circuit_id", "circuit_name"), "circuit_id", "inner"
    )
    per = wins.join(where, ["season", "round"], "inner").groupBy("circuit_id", "circuit_name", "driver_id").agg(
        F.count(F.lit(1)).alias("wins")
    )
    best = Window.partitionBy("circuit_id").orderBy(F.col("wins").desc())
    return per.withColumn("_r", F.rank().over(best)).where(F.col("_r") == 1).drop("_r")


def circuit_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each circuit's most successful race winners, with their win counts there."""
    return circuit_winners_of(
        _current(spark, tables_dir, "results", ["final_position"]),
        _current(spark, tables_dir, "races", ["circuit_id"]),
        _current(spark, tables_dir, "circuits", ["circuit_name"]),
    )


def podiums_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races held and podium finishes per circuit country."""
    return podiums_by_country_of(
        _current(spark, tables_dir, "results", ["final_position"]),
        _current(spark, tables_dir, "races", ["circuit_id"]),
        _current(spark, tables_dir, "circuits", ["country"]),
    )


# ---------------------------------------------------------------- teammates


def head_to_head_of(results: DataFrame) -> DataFrame:
    """Teammate pairs per season and constructor, with who finished ahead how often.

    Pairs are formed inside one race and team (season, round, constructor_id),
    so a join task holds the entries of one team in one race, never a whole
    team's season.
    """
    r = results.where(F.col("final_position").isNotNull()).select(
        "season", "round", "constructor_id", "driver_id", "final_position"
    )
    a = r.select("season", "round", "constructor_id", F.col("driver_id").alias("driver_a"), F.col("final_position").alias("pa"))
    b = r.select("season", "round", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("final_position").alias("pb"))
    pairs = a.join(b, ["season", "round", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("season", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
        F.count_if(F.col("pb") < F.col("pa")).alias("b_ahead"),
    )


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of teammates in a season, how often each finished ahead of the other."""
    return head_to_head_of(_current(spark, tables_dir, "results", ["final_position"]))


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# Independent statements of what each job returns, over the landing tables
# registered as views under their names.  Where a key's greatest batch holds
# rows that differ, the jobs keep the row that is greatest column by column
# (NULL lowest); the SQL below ranks the same way.



def _both_sql(result_columns: list[str], sprint_columns: list[str]) -> str:
    """Current race and sprint rows side by side, tagged ``race``."""
    cols = ["season", "round", "constructor_id", "driver_id", "points", "final_position"]

    def pick(have: list[str]) -> str:
        return ", ".join(c if c in have or c in ENTITIES["results"].keys else f"NULL AS {c}" for c in cols)

    return (
        f"{current_sql('results', result_columns)}, {current_sql('sprints', sprint_columns)}, "
        f"both_sessions AS (SELECT {pick(result_columns)}, TRUE AS race FROM cur_results "
        f"UNION ALL SELECT {pick(sprint_columns)}, FALSE AS race FROM cur_sprints)"
    )



DRIVER_CAREER_SUMMARY_SQL = f"""WITH {current_sql('results', ['points', 'final_position'])}
SELECT driver_id, min(season) AS first_season, max(season) AS last_season, count(*) AS starts,
       count(*) FILTER (WHERE final_position = 1) AS wins,
       count(*) FILTER (WHERE final_position BETWEEN 1 AND 3) AS podiums,
       sum(CAST(points AS DOUBLE)) AS points,
       count(*) FILTER (WHERE final_position IS NULL) AS not_classified
FROM cur_results GROUP BY driver_id"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = f"""WITH {current_sql('results', ['points', 'final_position'])}
SELECT constructor_id, min(season) AS first_season, max(season) AS last_season, count(*) AS entries,
       count(DISTINCT driver_id) AS drivers,
       count(*) FILTER (WHERE final_position = 1) AS wins,
       count(*) FILTER (WHERE final_position BETWEEN 1 AND 3) AS podiums,
       sum(CAST(points AS DOUBLE)) AS points,
       count(*) FILTER (WHERE final_position IS NULL) AS not_classified
FROM cur_results GROUP BY constructor_id"""

FIRST_WIN_PER_DRIVER_SQL = f"""WITH {current_sql('results', ['race_date', 'final_position'])}
SELECT driver_id, season, round, race_date FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, season, round) AS k
  FROM cur_results WHERE final_position = 1 AND race_date IS NOT NULL) WHERE k = 1"""

SEASON_SUMMARY_SQL = f"""WITH {_both_sql(["points"], ["points"])}
SELECT season,
       count(DISTINCT CASE WHEN race THEN round END) AS race_rounds,
       count(DISTINCT CASE WHEN NOT race THEN round END) AS sprint_rounds,
       count(*) FILTER (WHERE race) AS race_entries,
       count(*) FILTER (WHERE NOT race) AS sprint_entries,
       count(DISTINCT driver_id) AS drivers,
       count(DISTINCT constructor_id) AS constructors,
       coalesce(sum(CAST(points AS DOUBLE)), 0) AS points_awarded
FROM both_sessions WHERE season IS NOT NULL GROUP BY season"""

POLE_CONVERSION_SQL = f"""WITH {current_sql('results', ['grid_position', 'final_position'])}
SELECT season, count(*) FILTER (WHERE grid_position = 1) AS poles,
       count(*) FILTER (WHERE grid_position = 1 AND final_position = 1) AS pole_wins,
       CASE WHEN count(*) FILTER (WHERE grid_position = 1) > 0
            THEN (count(*) FILTER (WHERE grid_position = 1 AND final_position = 1))::DOUBLE
                 / count(*) FILTER (WHERE grid_position = 1) END AS rate
FROM cur_results WHERE season IS NOT NULL GROUP BY season"""

POINTS_PERCENTILES_BY_SEASON_SQL = f"""WITH {current_sql('results', ['points'])},
ranked AS (
  SELECT season, points, row_number() OVER (PARTITION BY season ORDER BY points) AS k,
         count(*) OVER (PARTITION BY season) AS n
  FROM cur_results WHERE season IS NOT NULL AND points IS NOT NULL)
SELECT season, max(n) AS rows,
       min(points) FILTER (WHERE 2 * k >= n) AS p50,
       min(points) FILTER (WHERE 10 * k >= 9 * n) AS p90
FROM ranked GROUP BY season"""

RACE_WINNERS_SQL = f"""WITH {current_sql('results', ['race_name', 'points', 'final_position'])}
SELECT season, round, driver_id, constructor_id, points, race_name
FROM cur_results WHERE final_position = 1"""

GRID_TO_FINISH_GAIN_SQL = f"""WITH {current_sql('results', ['grid_position', 'final_position'])}
SELECT season, driver_id, count(*) AS finishes, avg(grid_position - final_position) AS avg_gain,
       max(grid_position - final_position)::INTEGER AS best_gain
FROM cur_results WHERE grid_position > 0 AND final_position IS NOT NULL GROUP BY season, driver_id"""

DNF_RATE_BY_CONSTRUCTOR_SQL = f"""WITH {current_sql('results', ['final_position'])}
SELECT season, constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE final_position IS NULL) AS not_classified,
       (count(*) FILTER (WHERE final_position IS NULL))::DOUBLE / count(*) AS rate
FROM cur_results WHERE season IS NOT NULL GROUP BY season, constructor_id"""

STATUS_BREAKDOWN_SQL = f"""WITH {current_sql('results', ['status'])}
SELECT season, status, count(*) AS rows FROM cur_results WHERE season IS NOT NULL GROUP BY season, status"""

DRIVERS_PER_CONSTRUCTOR_SEASON_SQL = f"""WITH {_both_sql([], [])}
SELECT season, constructor_id, count(DISTINCT driver_id) AS drivers, count(*) AS entries
FROM both_sessions WHERE season IS NOT NULL GROUP BY season, constructor_id"""

_STANDINGS_SQL = """WITH {ctes},
per AS (
  SELECT season, {who}, coalesce(sum(CAST(points AS DOUBLE)), 0) AS points,
         count(*) FILTER (WHERE race AND final_position = 1) AS wins,
         count(DISTINCT CASE WHEN race THEN round END) AS starts
  FROM both_sessions WHERE season IS NOT NULL GROUP BY season, {who})
SELECT season, {who}, points, wins, starts,
       (rank() OVER (PARTITION BY season ORDER BY points DESC))::INTEGER AS rank
FROM per"""

_STANDINGS_CTES = _both_sql(STANDINGS_RESULT_COLUMNS, STANDINGS_SPRINT_COLUMNS)
DRIVER_STANDINGS_SQL = _STANDINGS_SQL.format(ctes=_STANDINGS_CTES, who="driver_id")
CONSTRUCTOR_STANDINGS_SQL = _STANDINGS_SQL.format(ctes=_STANDINGS_CTES, who="constructor_id")
TOP_DRIVERS_BY_POINTS_SQL = f"SELECT season, driver_id, points, rank FROM ({DRIVER_STANDINGS_SQL}) WHERE rank <= 10"

POINTS_BY_SESSION_TYPE_SQL = f"""WITH {_both_sql(["points"], ["points"])}
SELECT season, CASE WHEN race THEN 'RACE' ELSE 'SPRINT' END AS session_type, count(*) AS entries,
       sum(CAST(points AS DOUBLE)) AS points, count(*) FILTER (WHERE points > 0) AS scorers
FROM both_sessions WHERE season IS NOT NULL GROUP BY ALL"""

WINS_BY_NATIONALITY_REGION_SQL = """WITH {ctes},
regions AS (SELECT * FROM (VALUES {pairs}) AS t(nationality, region))
SELECT r.region AS nationality_region, count(*) AS wins, count(DISTINCT w.driver_id) AS winning_drivers
FROM cur_results w LEFT JOIN cur_drivers d ON w.driver_id = d.driver_id
LEFT JOIN regions r ON {title} = r.nationality
WHERE w.final_position = 1 GROUP BY r.region"""

PODIUMS_BY_COUNTRY_SQL = f"""WITH {current_sql('results', ['final_position'])}, {current_sql('races', ['circuit_id'])}, {current_sql('circuits', ['country'])}
SELECT c.country, count(DISTINCT (r.season, r.round)) AS races,
       count(*) FILTER (WHERE r.final_position BETWEEN 1 AND 3) AS podium_rows
FROM cur_results r JOIN cur_races ra ON r.season = ra.season AND r.round = ra.round
JOIN cur_circuits c ON ra.circuit_id = c.circuit_id GROUP BY c.country"""

CIRCUIT_WINNERS_SQL = f"""WITH {current_sql('results', ['final_position'])}, {current_sql('races', ['circuit_id'])},
{current_sql('circuits', ['circuit_name'])},
per AS (SELECT c.circuit_id, c.circuit_name, r.driver_id, count(*) AS wins
        FROM cur_results r JOIN cur_races ra ON r.season = ra.season AND r.round = ra.round
        JOIN cur_circuits c ON ra.circuit_id = c.circuit_id
        WHERE r.final_position = 1 GROUP BY ALL)
SELECT circuit_id, circuit_name, driver_id, wins FROM per
QUALIFY rank() OVER (PARTITION BY circuit_id ORDER BY wins DESC) = 1"""

CIRCUIT_USAGE_SQL = f"""WITH {current_sql('races', ['circuit_id'])}, {current_sql('circuits', ['circuit_name'])}
SELECT c.circuit_id, c.circuit_name,
       count(DISTINCT (ra.season, ra.round)) AS races, min(ra.season) AS first_season, max(ra.season) AS last_season
FROM cur_races ra JOIN cur_circuits c ON ra.circuit_id = c.circuit_id GROUP BY ALL"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""WITH {current_sql('results', ['final_position'])},
r AS (SELECT season, round, constructor_id, driver_id, final_position FROM cur_results WHERE final_position IS NOT NULL)
SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.final_position < b.final_position) AS a_ahead,
       count(*) FILTER (WHERE b.final_position < a.final_position) AS b_ahead
FROM r a JOIN r b ON a.season = b.season AND a.round = b.round AND a.constructor_id = b.constructor_id
 AND a.driver_id < b.driver_id
GROUP BY a.season, a.constructor_id, a.driver_id, b.driver_id"""

PODIUM_STREAKS_SQL = f"""WITH {current_sql('results', ['race_date', 'final_position'])},
o AS (SELECT driver_id, coalesce(final_position BETWEEN 1 AND 3, FALSE) AS podium,
             sum(CASE WHEN coalesce(final_position BETWEEN 1 AND 3, FALSE) THEN 0 ELSE 1 END)
               OVER (PARTITION BY driver_id ORDER BY race_date, season, round, constructor_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM cur_results WHERE race_date IS NOT NULL),
runs AS (SELECT driver_id, grp, count(*) AS run FROM o WHERE podium GROUP BY driver_id, grp)
SELECT driver_id, sum(run)::BIGINT AS podiums, max(run)::INTEGER AS longest_streak FROM runs GROUP BY driver_id"""

CUMULATIVE_POINTS_SQL = f"""WITH {current_sql('results', ['race_date', 'points'])},
per AS (SELECT season, driver_id, round, min(race_date) AS race_date, sum(CAST(points AS DOUBLE)) AS race_points
        FROM cur_results WHERE season IS NOT NULL AND race_date IS NOT NULL GROUP BY season, driver_id, round)
SELECT season, driver_id, round, race_date, race_points,
       sum(race_points) OVER (PARTITION BY season, driver_id ORDER BY race_date, round
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_points
FROM per"""

DRIVER_AGE_AT_DEBUT_SQL = f"""WITH {current_sql('results', ['race_date'])}, {current_sql('drivers', ['date_of_birth'])},
debut AS (SELECT driver_id, min(race_date) AS debut_date FROM cur_results WHERE race_date IS NOT NULL GROUP BY driver_id),
born AS (SELECT driver_id,
           CASE WHEN regexp_full_match(date_of_birth, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(date_of_birth, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(date_of_birth, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime(date_of_birth, '%d/%m/%Y')::DATE
           END AS birth_date
         FROM cur_drivers)
SELECT b.driver_id, b.birth_date, d.debut_date,
       (year(d.debut_date) - year(b.birth_date)
        - CASE WHEN month(d.debut_date) < month(b.birth_date)
                 OR (month(d.debut_date) = month(b.birth_date) AND day(d.debut_date) < day(b.birth_date))
               THEN 1 ELSE 0 END)::INTEGER AS age_years
FROM born b JOIN debut d ON b.driver_id = d.driver_id"""

WINS_BY_NATIONALITY_REGION_SQL = WINS_BY_NATIONALITY_REGION_SQL.format(
    ctes=current_sql("results", ["final_position"]) + ", " + current_sql("drivers", ["nationality"]),
    pairs=", ".join(
        f"('{n}', '{region}')" for region, names in NATIONALITY_REGIONS.items() for n in names
    ),
    title=TITLE_CASE_SQL.format(v="d.nationality"),
)
