"""Points-finish model: the chance that a race entry scores, from what is known before the start.

Features are the starting slot (and whether it is a pit-lane start) and the
prior scoring form of the driver and of the constructor.  Form is taken from
training seasons only and, within them, only from seasons before the row's
own, so no outcome of a scored row (or of any later season) reaches a
feature.  A logistic regression is fitted on the training seasons with
Spark ML and applied to the later seasons.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans import silver
from paddock.session import discard, stored

FIRST_TEST_SEASON = 2015
FEATURES = ("grid_position", "pit_lane_start", "driver_form", "driver_history", "team_form", "team_history")


def _prior_form(rows: DataFrame, who: str, first_test_season: int) -> DataFrame:
    """Per (who, season): scoring rate and entries over training seasons before that season."""
    per = rows.groupBy(who, "season").agg(
        F.sum(F.when(F.col("season") < first_test_season, 1).otherwise(0)).alias("n"),
        F.sum(F.when((F.col("season") < first_test_season) & F.col("label"), 1).otherwise(0)).alias("k"),
    )
    before = Window.partitionBy(who).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    prefix = "driver" if who == "driver_id" else "team"
    n, k = F.coalesce(F.sum("n").over(before), F.lit(0)), F.coalesce(F.sum("k").over(before), F.lit(0))
    return per.select(
        who, "season",
        ((k + F.lit(1.0)) / (n + F.lit(4.0))).alias(f"{prefix}_form"),
        F.log1p(n.cast("double")).alias(f"{prefix}_history"),
    )


def features_of(results: DataFrame, first_test_season: int = FIRST_TEST_SEASON) -> DataFrame:
    """Label and features of every usable race entry, written once, as fitting and scoring read them several times."""
    rows = results.where(
        F.col("season").isNotNull() & F.col("grid_position").isNotNull() & F.col("points").isNotNull()
    ).select("season", "round", "constructor_id", "driver_id", "grid_position", (F.col("points") > 0).alias("label"))
    rows = stored(rows)  # read three times below
    out = rows.join(_prior_form(rows, "driver_id", first_test_season), ["driver_id", "season"]).join(
        _prior_form(rows, "constructor_id", first_test_season), ["constructor_id", "season"]
    )
    features = stored(out.withColumns(
        {
            "grid_position": F.col("grid_position").cast("double"),
            "pit_lane_start": (F.col("grid_position") == 0).cast("double"),
            "label": F.col("label").cast("double"),
        }
    ))
    discard(rows)
    return features


def fit_and_score(features: DataFrame, first_test_season: int = FIRST_TEST_SEASON) -> DataFrame:
    train = features.where(F.col("season") < first_test_season)
    test = features.where(F.col("season") >= first_test_season).drop("label")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    ).fit(train)
    scored = model.transform(test)
    return scored.select(
        "season", "round", "constructor_id", "driver_id",
        vector_to_array("probability")[1].alias("probability"),
    )


def points_finish_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a points finish for each race entry of the test seasons."""
    current = silver.current_feed_rows(spark, tables_dir, "results", ["grid_position", "points"])
    return fit_and_score(features_of(current))
