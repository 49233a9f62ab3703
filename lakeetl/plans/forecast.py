"""Forecast of a trending video's views on its next day.

Views grow fastest in a video's first days on the list, and a day far above the video's own recent level is
mostly followed by a weaker one.  So the model is a table of median growth by these two: the number of days
the video was seen, and how far its views lead its recent level.  Medians suit the error measured, the mean absolute
difference of logarithms, and make the model independent of the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.plans.video import with_trending_day
from lakeetl.session import discard, fresh_dir, materialize, table_path

#: Forecasts start here; the model learns from the days before.
FIRST_DAY = "2024-05-01"
#: Days seen are told apart up to this number.
MOST_SEEN = 8
#: The recent level is the mean logarithm of this many earlier observations.
RECENT = 5
#: The lead over the recent level is taken in steps of this size, up to ``MOST_STEPS`` either way.
STEP, MOST_STEPS = 0.2, 8
#: Growth is counted in thousandths, so the counts that medians are taken from stay small.
UNIT = 0.001


def _log(views: Column | str) -> Column:
    return F.log1p(F.col(views) if isinstance(views, str) else views)


def view_observations(stats: DataFrame) -> DataFrame:
    """One row per video, region and trending day with its largest ``views``, ``next_views``, ``seen`` and ``lead``.

    ``next_views`` are those one calendar day later, or NULL; ``seen`` and ``lead`` use no later day.  Rows without a
    valid day or count, and those whose video id was lost (``#NAME?``), are left out.
    """
    valid = with_trending_day(stats).where("trending_day is not null and views >= 0 and video_id <> '#NAME?'")
    days = valid.groupBy("video_id", "region", "trending_day").agg(F.max("views").alias("views"))
    order = Window.partitionBy("video_id", "region").orderBy("trending_day")
    level = F.avg(_log("views")).over(order.rowsBetween(-RECENT, -1))
    steps = F.floor((_log("views") - F.coalesce(level, _log("views"))) / STEP)
    following = F.lead("trending_day").over(order) == F.date_add("trending_day", 1)
    return days.select(
        "*", F.when(following, F.lead("views").over(order)).alias("next_views"),
        F.least(F.row_number().over(order), F.lit(MOST_SEEN)).alias("seen"),
        F.greatest(F.lit(-MOST_STEPS), F.least(F.lit(MOST_STEPS), steps)).cast("int").alias("lead"),
    )


def learn_growth(observations: DataFrame, before: str = FIRST_DAY, least_rows: int = 20) -> DataFrame:
    """The model: median ``growth`` of the logarithm by ``seen`` and ``lead``, from days before ``before`` only.

    Rows without ``lead`` hold for all leads, and the one without both for everything.  Combinations with
    fewer than ``least_rows`` observations are left to these.
    """
    pairs = observations.where((F.col("next_views").isNotNull()) & (F.date_add("trending_day", 1) < F.lit(before).cast("date")))
    growth = F.round((_log("next_views") - _log("views")) / UNIT).cast("long").alias("growth")
    counts = pairs.select("seen", "lead", growth).groupBy("seen", "lead", "growth").agg(F.count("*").alias("n"))
    levels = F.array(F.struct("seen", "lead"), F.struct("seen", F.lit(None).cast("int").alias("lead")),
                     F.struct(F.lit(None).cast("int").alias("seen"), F.lit(None).cast("int").alias("lead")))
    counts = counts.select(F.inline(levels), "growth", "n").groupBy("seen", "lead", "growth").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("seen", "lead")
    ranked = counts.withColumns({"reached": F.sum("n").over(group.orderBy("growth")), "rows": F.sum("n").over(group)})
    medians = ranked.where("2 * reached >= rows").groupBy("seen", "lead", "rows").agg((F.min("growth") * UNIT).alias("growth"))
    return medians.where((F.col("rows") >= least_rows) | F.col("seen").isNull())


def forecast_views(observations: DataFrame, model: DataFrame, start: str = FIRST_DAY) -> DataFrame:
    """Each observation from ``start`` on with ``predicted_views`` for its next day.

    A model that learned nothing predicts unchanged views.
    """
    rows = observations.where(F.col("trending_day") >= F.lit(start).cast("date"))
    # The model has at most MOST_SEEN * (2 * MOST_STEPS + 2) + 1 rows.
    exact = model.where("lead is not null").select("seen", "lead", F.col("growth").alias("exact"))
    by_days = model.where("lead is null and seen is not null").select("seen", F.col("growth").alias("by_days"))
    overall = model.where("seen is null").agg(F.max("growth").alias("overall"))
    rows = rows.join(F.broadcast(exact), ["seen", "lead"], "left").join(F.broadcast(by_days), "seen", "left").join(F.broadcast(overall))
    growth = F.coalesce("exact", "by_days", "overall", F.lit(0.0))
    predicted = F.greatest(F.lit(0.0), (F.col("views") + 1.0) * F.exp(growth) - 1.0)
    return rows.select("video_id", "region", "trending_day", "views", "next_views", predicted.alias("predicted_views"))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """``rows`` with known next views, the ``error`` of their forecasts, and the ``unchanged_error`` of expecting no change."""
    return forecasts.where("next_views is not null").agg(
        F.count("*").alias("rows"), F.avg(F.abs(_log("predicted_views") - _log("next_views"))).alias("error"),
        F.avg(F.abs(_log("views") - _log("next_views"))).alias("unchanged_error"),
    )


def refresh_forecast(stats: DataFrame, root: str, start: str = FIRST_DAY, learn: bool = True) -> DataFrame:
    """Forecast from ``start`` on and store the ``model``, the ``forecasts`` and their ``error`` in folders below ``root``.

    Without ``learn`` the model stored by an earlier run is used.
    """
    spark, root = stats.sparkSession, root.rstrip("/")
    observations = materialize(view_observations(stats), "view-observations")
    if learn:
        learn_growth(observations, start).coalesce(1).write.mode("overwrite").parquet(f"{root}/model")
    forecast_views(observations, spark.read.parquet(f"{root}/model"), start).write.mode("overwrite").parquet(f"{root}/forecasts")
    discard(observations)
    forecasts = spark.read.parquet(f"{root}/forecasts")
    forecast_error(forecasts).write.mode("overwrite").parquet(f"{root}/error")
    return forecasts


def video_views_forecast(spark: SparkSession, tables_root: str) -> DataFrame:
    """Forecasts of the stored statistics, with a model learned from their earlier days."""
    return refresh_forecast(spark.read.parquet(table_path(tables_root, "trending_stats")), fresh_dir(spark, "views-forecast"))
