"""Data quality reports over the landing tables: nulls, keys, references, deliveries.

Each report is a handful of grouped aggregates and semi/anti joins on the
landing tables; reference key sets are de-duplicated before they are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import title_case
from paddock.operators.conform import key_present
from paddock.plans.entities import ENTITIES, NATIONALITY_REGIONS
from paddock.plans.gold import nationality_regions
from paddock.sources.feeds import FEEDS, LINE_FEEDS, read_feed

ALL_LANDING = FEEDS + LINE_FEEDS
SESSION_FEEDS = ("result_feed", "sprint_feed")
SESSION_KEY = ("season", "round", "constructorId", "driverId")
FEED_KEYS = {e.feed: e.delivered_keys for e in ENTITIES.values()}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_out() -> list[F.Column]:
    return [
        F.col("season"), F.col("round"),
        F.col("constructorId").alias("constructor_id"), F.col("driverId").alias("driver_id"),
    ]


def batch_audit_of(feed: DataFrame, name: str) -> DataFrame:
    return feed.groupBy("batch_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).select(F.lit(name).alias("feed"), "*")


def dq_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and landing window of each delivery of each landing table."""
    return _union([batch_audit_of(read_feed(spark, tables_dir, n), n) for n in ALL_LANDING])


def not_null_of(feed: DataFrame, name: str) -> DataFrame:
    """NULL counts of every top-level column, in one aggregate, unpivoted to one row per column."""
    cols = feed.columns
    wide = feed.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows")) for i, c in enumerate(cols)]
    )
    return wide.select(F.col("__total").alias("total_rows"), F.explode(pairs).alias("p")).select(
        F.lit(name).alias("feed"), "p.column_name", "p.null_rows", "total_rows"
    )


def dq_not_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column of every landing table (empty strings are not NULL)."""
    return _union([not_null_of(read_feed(spark, tables_dir, n), n) for n in ALL_LANDING])


def _all_fields(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in ("batch_id", "source_file", "landed_at")]


def duplicate_keys_of(feed: DataFrame, name: str) -> DataFrame:
    version = F.struct(*_all_fields(feed))
    dup = (
        feed.where(key_present(SESSION_KEY))
        .groupBy("batch_id", *SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(version).alias("version_count"))
        .where(F.col("row_count") > 1)
    )
    return dup.select(F.lit(name).alias("feed"), "batch_id", *_key_out(), "row_count", "version_count")


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result and sprint keys delivered more than once in one batch, copies told from conflicts."""
    return _union([duplicate_keys_of(read_feed(spark, tables_dir, n), n) for n in SESSION_FEEDS])


def conflicting_results_of(feed: DataFrame) -> DataFrame:
    version = ["grid", "laps", "number", "points", "position", "positionText", "status"]
    # Rows meet by key once; both groupings below then work where the rows lie.
    rows = feed.where(key_present(SESSION_KEY)).select(*SESSION_KEY, "batch_id", *version).repartition(*SESSION_KEY)
    versions = rows.groupBy(*SESSION_KEY, *version).agg(F.collect_set("batch_id").alias("batches"))
    per_key = versions.groupBy(*SESSION_KEY).agg(
        F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"), F.count(F.lit(1)).alias("version_count")
    ).withColumns({
        "batch_count": F.size("batches").cast("long"), "first_batch": F.array_min("batches"), "last_batch": F.array_max("batches"),
    })
    return per_key.where((F.col("batch_count") >= 2) & (F.col("version_count") >= 2)).select(
        *_key_out(), "batch_count", "version_count", "first_batch", "last_batch"
    )


def dq_conflicting_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result keys whose values differ between deliveries, with the batches that disagree."""
    return conflicting_results_of(read_feed(spark, tables_dir, "result_feed"))


def orphan_races_of(races: DataFrame, circuits: DataFrame) -> DataFrame:
    known = circuits.where(F.col("circuitId").isNotNull()).select("circuitId").distinct()
    orphans = races.where(F.col("circuitId").isNotNull()).join(known, "circuitId", "left_anti")
    return orphans.groupBy("season", "round", F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def dq_orphan_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races whose circuit id matches no delivered circuit."""
    return orphan_races_of(read_feed(spark, tables_dir, "race_feed"), read_feed(spark, tables_dir, "circuit_feed"))


def orphans_of(rows: DataFrame, name: str, known: dict[str, tuple[list[str], DataFrame]]) -> DataFrame:
    """Checked and orphan rows of one feed against every reference.

    Rows are counted per reference key before the join, so a key that many
    rows name is looked up once; a row whose reference columns hold a NULL is
    not checked.
    """

    def checked(ref: str, ref_cols: list[str], keys: DataFrame) -> DataFrame:
        named = rows.where(key_present(ref_cols)).groupBy(*ref_cols).agg(F.count(F.lit(1)).alias("n"))
        found = named.join(keys.withColumn("known", F.lit(True)), ref_cols, "left")
        return found.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("checked_rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"),
        ).select(F.lit(name).alias("feed"), F.lit(ref).alias("reference"), "checked_rows", "orphan_rows")

    return reduce(DataFrame.unionByName, [checked(ref, *found) for ref, found in known.items()])


def dq_orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result and sprint rows whose driver, constructor or race is missing from the reference feeds."""
    refs = {
        "driver": (["driverId"], read_feed(spark, tables_dir, "driver_feed")),
        "constructor": (["constructorId"], read_feed(spark, tables_dir, "constructor_feed")),
        "race": (["season", "round"], read_feed(spark, tables_dir, "race_feed")),
    }
    known = {r: (c, df.where(key_present(c)).select(*c).distinct()) for r, (c, df) in refs.items()}
    return _union([orphans_of(read_feed(spark, tables_dir, n), n, known) for n in SESSION_FEEDS])


def position_text_mismatch_of(feed: DataFrame, name: str) -> DataFrame:
    pos, text = F.col("position"), F.col("positionText")
    bad = F.when(pos.isNotNull(), text.isNull() | (text != pos.cast("string"))).otherwise(
        F.coalesce(text.rlike(r"^[0-9]+$"), F.lit(False))
    )
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if(bad).alias("mismatched")
    ).select(F.lit(name).alias("feed"), "batch_id", "rows_checked", "mismatched")


def dq_position_text_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose finishing position and its text form disagree, per delivery."""
    return _union([position_text_mismatch_of(read_feed(spark, tables_dir, n), n) for n in SESSION_FEEDS])


def stale_deliveries_of(feed: DataFrame, name: str) -> DataFrame:
    """Batches whose last file landed after the first file of a greater batch id.

    Works on one summary row per batch, so the self-join is over deliveries, not rows.
    """
    b = feed.groupBy("batch_id").agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
    )
    x, y = b.alias("x"), b.alias("y")
    pairs = x.join(
        y, (F.col("y.batch_id") > F.col("x.batch_id")) & (F.col("y.first_landed") < F.col("x.last_landed"))
    )
    return pairs.groupBy(F.col("x.batch_id").alias("batch_id"), F.col("x.last_landed").alias("last_landed")).agg(
        F.max("y.batch_id").alias("newer_batch")
    ).select(F.lit(name).alias("feed"), "batch_id", "last_landed", "newer_batch")


def dq_stale_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that landed after a newer delivery of the same table."""
    return _union([stale_deliveries_of(read_feed(spark, tables_dir, n), n) for n in ALL_LANDING])


def unmapped_nationalities_of(rows: DataFrame, entity: str, regions: DataFrame) -> DataFrame:
    nat = rows.where(F.col("nationality").isNotNull()).select(
        F.col("nationality").alias("raw"), title_case("nationality").alias("nationality")
    )
    known = F.broadcast(regions.select("nationality").distinct())
    unmapped = nat.join(known, "nationality", "left_anti")
    return unmapped.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("raw").alias("raw_values")
    ).select(F.lit(entity).alias("entity"), "nationality", "rows", "raw_values")


def dq_unmapped_nationalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-cased nationalities the region lookup cannot map."""
    regions = nationality_regions(spark)
    return unmapped_nationalities_of(
        read_feed(spark, tables_dir, "constructor_feed"), "constructor", regions
    ).unionByName(unmapped_nationalities_of(read_feed(spark, tables_dir, "driver_feed"), "driver", regions))


def rejected_counts_of(feed: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~key_present(keys)).alias("null_key_rows"),
        (F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("rejected_rows"),
    ).select(F.lit(name).alias("feed"), "batch_id", "input_rows", "null_key_rows", "rejected_rows")


def rejected_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and delivery: rows read, rows with a NULL key part, rows key checks and de-dup reject."""
    return _union(
        [rejected_counts_of(read_feed(spark, tables_dir, n), n, FEED_KEYS[n]) for n in FEEDS]
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _per_table_sql(template: str, tables: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in tables)


DQ_BATCH_AUDIT_SQL = _per_table_sql(
    "SELECT '{t}' AS feed, batch_id, count(DISTINCT source_file) AS files, count(*) AS rows, "
    "min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM {t} GROUP BY batch_id",
    ALL_LANDING,
)

# Column lists of the landing tables, for the per-column NULL counts.
LANDING_COLUMNS = {
    "circuit_feed": ("batch_id", "circuitId", "url", "circuitName", "lat", "long", "locality", "country", "source_file", "landed_at"),
    "race_feed": ("batch_id", "season", "round", "url", "raceName", "date", "circuitId", "source_file", "landed_at"),
    "constructor_feed": ("batch_id", "constructorId", "url", "name", "nationality", "source_file", "landed_at"),
    "driver_feed": ("batch_id", "driverId", "name", "url", "dateOfBirth", "nationality", "source_file", "landed_at"),
    "result_feed": ("batch_id", "date", "raceName", "round", "season", "url", "constructorId", "driverId", "grid",
                    "laps", "number", "points", "position", "positionText", "status", "source_file", "landed_at"),
    "sprint_feed": ("batch_id", "date", "raceName", "round", "season", "url", "constructorId", "driverId", "grid",
                    "laps", "number", "points", "position", "positionText", "status", "source_file", "landed_at"),
    "result_lines": ("source_file", "line_no", "batch_id", "landed_at", "line"),
}

DQ_NOT_NULL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM {t}"
    for t, cols in LANDING_COLUMNS.items()
    for c in cols
)

DQ_DUPLICATE_KEYS_SQL = _per_table_sql(
    "SELECT '{t}' AS feed, batch_id, season, round, constructorId AS constructor_id, driverId AS driver_id, "
    "count(*) AS row_count, count(DISTINCT (date, raceName, round, season, url, constructorId, driverId, grid, laps, "
    "number, points, position, positionText, status)) AS version_count "
    "FROM {t} WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL "
    "GROUP BY batch_id, season, round, constructorId, driverId HAVING count(*) > 1",
    SESSION_FEEDS,
)

DQ_CONFLICTING_RESULTS_SQL = """
SELECT season, round, constructorId AS constructor_id, driverId AS driver_id,
       count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT (grid, laps, number, points, position, positionText, status)) AS version_count,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM result_feed
WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT batch_id) >= 2
   AND count(DISTINCT (grid, laps, number, points, position, positionText, status)) >= 2"""

DQ_ORPHAN_RACES_SQL = """
SELECT season, round, circuitId AS circuit_id, count(*) AS rows FROM race_feed r
WHERE circuitId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM circuit_feed c WHERE c.circuitId = r.circuitId)
GROUP BY ALL"""

DQ_ORPHAN_RESULTS_SQL = _per_table_sql(
    "SELECT '{t}' AS feed, 'driver' AS reference, count(*) AS checked_rows, "
    "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM driver_feed d WHERE d.driverId = x.driverId)) AS orphan_rows "
    "FROM {t} x WHERE driverId IS NOT NULL "
    "UNION ALL SELECT '{t}', 'constructor', count(*), "
    "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM constructor_feed c WHERE c.constructorId = x.constructorId)) "
    "FROM {t} x WHERE constructorId IS NOT NULL "
    "UNION ALL SELECT '{t}', 'race', count(*), "
    "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM race_feed r WHERE r.season = x.season AND r.round = x.round)) "
    "FROM {t} x WHERE season IS NOT NULL AND round IS NOT NULL",
    SESSION_FEEDS,
)

DQ_POSITION_TEXT_MISMATCH_SQL = _per_table_sql(
    "SELECT '{t}' AS feed, batch_id, count(*) AS rows_checked, count(*) FILTER (WHERE CASE "
    "WHEN position IS NOT NULL THEN positionText IS NULL OR positionText <> CAST(position AS VARCHAR) "
    "ELSE coalesce(regexp_full_match(positionText, '[0-9]+'), FALSE) END) AS mismatched FROM {t} GROUP BY batch_id",
    SESSION_FEEDS,
)

DQ_STALE_DELIVERIES_SQL = _per_table_sql(
    "SELECT '{t}' AS feed, x.batch_id, x.last_landed, max(y.batch_id) AS newer_batch FROM "
    "(SELECT batch_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM {t} GROUP BY batch_id) x "
    "JOIN (SELECT batch_id, min(landed_at) AS first_landed FROM {t} GROUP BY batch_id) y "
    "ON y.batch_id > x.batch_id AND y.first_landed < x.last_landed GROUP BY x.batch_id, x.last_landed",
    ALL_LANDING,
)

REJECTED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, batch_id, count(*) AS input_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in keys)}) AS null_key_rows, "
    f"count(*) - count(DISTINCT CASE WHEN {' AND '.join(f'{k} IS NOT NULL' for k in keys)} "
    f"THEN ({', '.join(keys)}) END) AS rejected_rows FROM {feed} GROUP BY batch_id"
    for feed, keys in FEED_KEYS.items()
)

DQ_UNMAPPED_NATIONALITIES_SQL = """WITH regions AS (SELECT * FROM (VALUES {pairs}) AS t(nationality, region)),
nat AS (
  SELECT 'constructor' AS entity, nationality AS raw, {title} AS nationality FROM constructor_feed WHERE nationality IS NOT NULL
  UNION ALL
  SELECT 'driver', nationality, {title} FROM driver_feed WHERE nationality IS NOT NULL)
SELECT entity, nationality, count(*) AS rows, count(DISTINCT raw) AS raw_values FROM nat
WHERE nationality NOT IN (SELECT nationality FROM regions) GROUP BY entity, nationality""".format(
    pairs=", ".join(f"('{n}', '{r}')" for r, names in NATIONALITY_REGIONS.items() for n in names),
    title="array_to_string(list_transform(string_split(lower(nationality), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')",
)
