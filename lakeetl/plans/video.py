"""Video trending statistics: region cleanse, category documents, storage
notifications, and the reports built on them.

``trending_stats`` holds one row per video, trending day and region as
scraped (``trending_date`` is ``yy.dd.mm`` text; ``captured_at`` is when the
row arrived).  Category documents list ``items`` per region file
(``<REGION>_category_id.json``).  Storage notifications carry one or more
``Records`` with a URL-encoded object key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.functions.nested import explode_records, flatten_structs, sanitize_names
from lakeetl.functions.scalars import (
    iso_instant, month_start, split_tags, trending_day, url_form_decode, utc_date,
)
from lakeetl.operators.relational import apply_mapping, desc_nulls_last_key, keep_values, pick_one_per_key
from lakeetl.session import materialize, table_path
from lakeetl.sinks.writers import write_compacted, write_dataset, write_partitioned
from lakeetl.sources.readers import read_json_documents, read_parquet, read_partitions
from lakeetl.spec import CATEGORY_DOCUMENT_SCHEMA, STATISTICS_MAPPING, STATISTICS_REGIONS

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _read(spark: SparkSession, tables_root: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_root, table))


def _stats(spark: SparkSession, tables_root: str) -> DataFrame:
    return _read(spark, tables_root, "trending_stats")


def with_trending_day(df: DataFrame) -> DataFrame:
    """Add ``trending_day``, the date of the ``yy.dd.mm`` trending date text."""
    return df.withColumn("trending_day", trending_day("trending_date"))


# -- cleanse ----------------------------------------------------------------------


def statistics_mapping() -> list[tuple[str, str, str, str]]:
    """The 17 mapped columns, each kept under its name and type."""
    return [(name, typ, name, typ) for name, typ in STATISTICS_MAPPING]


def cleanse_statistics(raw: DataFrame, regions=STATISTICS_REGIONS) -> DataFrame:
    """Rows of the listed regions (exact, case-sensitive) with the 17 mapped
    columns; anything not mapped is dropped."""
    return apply_mapping(keep_values(raw, "region", regions), statistics_mapping())


def cleanse_statistics_table(spark: SparkSession, raw_table: str, sink: str,
                             regions=STATISTICS_REGIONS) -> DataFrame:
    """Scan only the listed region partitions of a raw catalog table, map the
    17 columns and append Snappy Parquet under ``region=<value>`` folders."""
    raw = read_partitions(spark, raw_table, F.col("region").isin(list(regions)))
    write_partitioned(cleanse_statistics(raw, regions), sink, ["region"], mode="append")
    return read_parquet(spark, sink)


def replace_region_partitions(batch: DataFrame, sink: str) -> DataFrame:
    """Overwrite only the region partitions present in ``batch``; other
    regions keep their files."""
    write_partitioned(batch, sink, ["region"], mode="overwrite_partitions")
    return read_parquet(batch.sparkSession, sink)


def compact_dataset(spark: SparkSession, source: str, sink: str, num_files: int = 1) -> DataFrame:
    """Rewrite a Parquet dataset into exactly ``num_files`` files, rows unchanged."""
    write_compacted(read_parquet(spark, source), sink, num_files)
    return read_parquet(spark, sink)


# -- category documents ------------------------------------------------------------


def flatten_categories(docs: DataFrame) -> DataFrame:
    """One row per item of every document, six flat columns, no region.

    ``snippet.channelId`` becomes ``snippet_channelid``; a NULL snippet gives
    NULL snippet columns; empty ``items`` give no row.
    """
    items = explode_records(docs, "items")
    return sanitize_names(flatten_structs(items, sep="."))


def load_category_documents(spark: SparkSession, docs_path: str, table: str, table_path: str,
                            mode: str = "append") -> dict:
    """Flatten the category documents under ``docs_path`` into catalog table
    ``table`` (Parquet at ``table_path``) and return the write summary."""
    docs = read_json_documents(spark, docs_path, CATEGORY_DOCUMENT_SCHEMA).drop("file_name")
    return write_dataset(flatten_categories(docs), table, table_path, mode)


def document_region(file_name: Column | str) -> Column:
    """Region of a category document: its file name, lower-cased, up to the first ``_``."""
    return F.split(F.lower(F.col(file_name) if isinstance(file_name, str) else file_name), "_", 2)[0]


def category_items(docs: DataFrame) -> DataFrame:
    """``region, id, id_number, snippet_title, has_snippet`` per item."""
    return docs.select(document_region("file_name").alias("region"), F.inline("items")).select(
        "region", "id", F.col("id").try_cast("bigint").alias("id_number"),
        F.col("snippet.title").alias("title"), F.col("snippet").isNotNull().alias("has_snippet"))


def category_titles(docs: DataFrame) -> DataFrame:
    """Known ``(region, category_id) -> category_title``, smallest title per pair."""
    items = category_items(docs).where(F.col("has_snippet") & F.col("id_number").isNotNull())
    return (items.groupBy("region", F.col("id_number").alias("category_id"))
            .agg(F.min("title").alias("category_title")))


# -- reports on trending rows ------------------------------------------------------------


def trending_with_categories(cleansed: DataFrame, docs: DataFrame) -> DataFrame:
    """Each cleansed row with its trending day and its region's category title."""
    rows = cleansed.select("video_id", "region", trending_day("trending_date").alias("trending_day"),
                           "channel_title", "category_id", "views")
    return rows.join(category_titles(docs), ["region", "category_id"], "left").select(
        "video_id", "region", "trending_day", "channel_title", "category_id", "views", "category_title")


def trending_with_category(spark: SparkSession, tables_root: str) -> DataFrame:
    """Cleansed trending rows of ca, gb and us with their region's category title."""
    return trending_with_categories(cleanse_statistics(_stats(spark, tables_root)),
                                    _read(spark, tables_root, "category_docs"))


def category_views(with_titles: DataFrame) -> DataFrame:
    """Rows, distinct videos and views per region and category, with its title."""
    return (with_titles.groupBy("region", "category_id", "category_title")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"),
                 F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views")))


def category_views_by_region(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows, distinct videos and views per region and category, with its title."""
    return category_views(trending_with_category(spark, tables_root))


def latest_video_stats(stats: DataFrame) -> DataFrame:
    """One row per (video, region): counts of the latest trending row and the
    span of trending days."""
    rows = with_trending_day(stats).select(
        "video_id", "region", "trending_day", "views", "captured_at", "title", "channel_title",
        "likes", "dislikes", "comment_count")
    order = [desc_nulls_last_key("trending_day", "date"), desc_nulls_last_key("views", "long"),
             desc_nulls_last_key("captured_at"), F.col("title")]
    # Days per (video, region) are bounded by the calendar, so the distinct
    # set is collected in the same single-shuffle aggregation as the pick.
    picked = pick_one_per_key(rows, ["video_id", "region"], order, extra=[
        F.size(F.collect_set("trending_day")).cast("long").alias("days_trending"),
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
    ])
    return picked.select("video_id", "region", "title", "channel_title", "views", "likes", "dislikes",
                         "comment_count", "days_trending", "first_day", "last_day")


def video_latest_stats(spark: SparkSession, tables_root: str) -> DataFrame:
    """Latest trending counts and trending-day span per video and region."""
    return latest_video_stats(_stats(spark, tables_root))


def trending_streaks(stats: DataFrame) -> DataFrame:
    """Runs of consecutive trending days per (video, region).

    Distinct non-NULL trending days are numbered in order; days of one run
    share ``day - number``.  Per (video, region): the number of runs and the
    longest run (the earliest when tied) with its first and last day.  Days
    per video are bounded by the calendar, so each group is small.
    """
    days = (with_trending_day(stats).where(F.col("trending_day").isNotNull())
            .select("video_id", "region", "trending_day").distinct())
    order = Window.partitionBy("video_id", "region").orderBy("trending_day")
    island = F.unix_date("trending_day") - F.row_number().over(order)
    runs = (days.withColumn("island", island)
            .groupBy("video_id", "region", "island")
            .agg(F.count(F.lit(1)).alias("days"), F.min("trending_day").alias("start"),
                 F.max("trending_day").alias("end")))
    longest = F.min_by(F.struct("days", "start", "end"),
                       F.struct((-F.col("days")).alias("neg_days"), F.col("start")))
    return (runs.groupBy("video_id", "region")
            .agg(F.count(F.lit(1)).alias("streaks"), longest.alias("best"))
            .select("video_id", "region", "streaks", F.col("best.days").alias("longest_streak_days"),
                    F.col("best.start").alias("longest_start"), F.col("best.end").alias("longest_end")))


def video_trending_streaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Runs of consecutive trending days per video and region."""
    return trending_streaks(_stats(spark, tables_root))


def engagement(latest: DataFrame) -> DataFrame:
    """Like ratio and comment rate from each pair's latest counts."""
    likes, dislikes = F.col("likes"), F.col("dislikes")
    like_ratio = F.when(likes + dislikes != 0, likes.cast("double") / (likes + dislikes))
    comment_rate = F.when(F.col("views") != 0, F.col("comment_count").cast("double") / F.col("views"))
    return latest.select("video_id", "region", "views", like_ratio.alias("like_ratio"),
                         comment_rate.alias("comment_rate"))


def video_engagement(spark: SparkSession, tables_root: str) -> DataFrame:
    """Like ratio and comment rate per video and region from its latest trending row."""
    return engagement(latest_video_stats(_stats(spark, tables_root)))


def top_channels(stats: DataFrame, top: int = 10) -> DataFrame:
    """Top channels per region by the summed peak views of their videos.

    Two partial aggregations (per video, then per channel) shrink the data
    before the per-region ranking, so a channel holding a large share of the
    rows is combined on the map side rather than in one task.
    """
    per_video = (stats.where(F.col("views").isNotNull())
                 .groupBy("region", "channel_title", "video_id").agg(F.max("views").alias("views")))
    per_channel = per_video.groupBy("region", "channel_title").agg(
        F.sum("views").cast("long").alias("total_views"), F.count(F.lit(1)).alias("videos"))
    w = Window.partitionBy("region").orderBy(F.col("total_views").desc(), F.col("channel_title").asc())
    return (per_channel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("region", "rank", "channel_title", "total_views", "videos"))


def channel_top_views(spark: SparkSession, tables_root: str) -> DataFrame:
    """Top ten channels per region by summed peak views of their videos."""
    return top_channels(_stats(spark, tables_root))


def category_share(stats: DataFrame) -> DataFrame:
    """Rows, distinct videos and share of the region's rows per category."""
    per = stats.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"))
    region_rows = F.sum("rows").over(Window.partitionBy("region"))
    return per.select("region", "category_id", "rows", "videos",
                      (F.col("rows") / region_rows).alias("share"))


def category_share_by_region(spark: SparkSession, tables_root: str) -> DataFrame:
    """Share of trending rows each category takes in each region."""
    return category_share(_stats(spark, tables_root))


def daily_counts(stats: DataFrame) -> DataFrame:
    """Rows, distinct videos and total views per region and trending day."""
    return (with_trending_day(stats).groupBy("region", "trending_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"),
                 F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views")))


def trending_daily_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows, distinct videos and total views per region and trending day."""
    return daily_counts(_stats(spark, tables_root))


def duplicate_rows(stats: DataFrame) -> DataFrame:
    """Per region: sets of identical rows, their extra copies and all rows.

    One aggregation over every column (NULL equals NULL), then one per region.
    """
    copies = stats.groupBy(*stats.columns).agg(F.count(F.lit(1)).alias("n"))
    per_region = copies.groupBy("region").agg(
        F.count_if(F.col("n") >= 2).alias("groups"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n") - 1)), F.lit(0)).cast("long").alias("extra_rows"),
        F.sum("n").cast("long").alias("rows"))
    return per_region.where(F.col("groups") > 0)


def video_duplicate_rows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Sets of identical raw rows, their extra copies and all rows per region."""
    return duplicate_rows(_stats(spark, tables_root))


def tag_counts(stats: DataFrame) -> DataFrame:
    """Distinct videos and rows carrying each tag per region."""
    tagged = stats.select("region", "video_id",
                          F.explode(F.array_distinct(split_tags("tags"))).alias("tag"))
    return tagged.groupBy("region", "tag").agg(
        F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("rows"))


def tag_frequency(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many trending videos and rows carry each tag, per region."""
    return tag_counts(_stats(spark, tables_root))


def unknown_categories(stats: DataFrame, docs: DataFrame) -> DataFrame:
    """Trending rows whose (region, category_id) no document of that region lists."""
    known = (category_items(docs).where(F.col("id_number").isNotNull())
             .select("region", F.col("id_number").alias("category_id")).distinct())
    rows = stats.where(F.col("category_id").isNotNull()).join(known, ["region", "category_id"], "left_anti")
    return rows.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"))


def stats_unknown_categories(spark: SparkSession, tables_root: str) -> DataFrame:
    """Trending rows per region and category id that no document of the region lists."""
    return unknown_categories(_stats(spark, tables_root), _read(spark, tables_root, "category_docs"))


def title_conflicts(docs: DataFrame) -> DataFrame:
    """Item ids with two or more distinct titles across the category documents."""
    items = docs.select("file_name", F.inline("items")).where(
        F.col("snippet").isNotNull() & F.col("snippet.title").isNotNull())
    per_id = items.groupBy("id").agg(
        F.count_distinct("snippet.title").alias("distinct_titles"),
        F.count_distinct("file_name").alias("documents"),
        F.array_sort(F.collect_set("snippet.title")).alias("titles"))
    return per_id.where(F.col("distinct_titles") >= 2)


def category_title_conflicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Category ids whose title differs between or within the regional documents."""
    return title_conflicts(_read(spark, tables_root, "category_docs"))


def trend_lag(stats: DataFrame) -> DataFrame:
    """Days from first publication to first trending day per video and region."""
    per = (stats.groupBy("video_id", "region")
           .agg(F.min(iso_instant("publish_time")).alias("published"),
                F.min(trending_day("trending_date")).alias("first_day"))
           .where(F.col("published").isNotNull() & F.col("first_day").isNotNull()))
    return per.select("video_id", "region", "published", "first_day",
                      F.datediff("first_day", utc_date("published")).alias("lag_days"))


def publish_to_trend_lag(spark: SparkSession, tables_root: str) -> DataFrame:
    """Days from a video's publication to its first trending day, per region."""
    return trend_lag(_stats(spark, tables_root))


def region_spread(stats: DataFrame) -> DataFrame:
    """Ordered pairs of regions with the videos that trended in the first on an earlier day, and the mean days between.

    A video starts in a region on its first trending day there; a start on the same day counts for
    neither direction.  Regions compare without regard to case.  Rows of unknown videos
    (``#NAME?``) or days are left out; repeated rows change nothing.
    """
    rows = with_trending_day(stats).where("trending_day is not null and video_id <> '#NAME?'")
    starts = rows.groupBy("video_id", F.lower("region").alias("region")).agg(F.min("trending_day").alias("day"))
    # A video has one start for each region at most.
    spread = starts.groupBy("video_id").agg(F.collect_list(F.struct("region", "day")).alias("starts")).where("size(starts) > 1")
    earlier = spread.select("starts", F.inline("starts")).select(F.col("region").alias("from_region"), F.col("day").alias("from_day"), F.inline("starts"))
    lag = F.datediff("day", "from_day")
    return (earlier.where(lag > 0).groupBy("from_region", F.col("region").alias("to_region"))
            .agg(F.count("*").alias("videos"), F.avg(lag).alias("mean_lag_days")))


def video_region_spread(spark: SparkSession, tables_root: str) -> DataFrame:
    """In which regions videos trend first and where they follow."""
    return region_spread(_stats(spark, tables_root))


def late_rows(stats: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Rows captured more than ``lateness_hours`` after their trending day ended."""
    rows = with_trending_day(stats).where(F.col("trending_day").isNotNull())
    day_end = (F.unix_date("trending_day").cast("long") + 1) * F.lit(_MICROS_PER_DAY)
    delay = F.unix_micros("captured_at") - day_end
    return (rows.groupBy("region", "trending_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > F.lit(lateness_hours * _MICROS_PER_HOUR)).alias("late_rows"),
                 (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours")))


def late_row_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows and late rows (over 48 hours after their day ended) per region and day."""
    return late_rows(_stats(spark, tables_root))


# -- approximate reports ---------------------------------------------------------------


def distinct_videos_estimate(stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct videos per region and month (relative SD ``rsd``)."""
    rows = with_trending_day(stats).where(F.col("trending_day").isNotNull())
    return (rows.groupBy("region", month_start("trending_day").alias("month"))
            .agg(F.approx_count_distinct("video_id", rsd).alias("approx_videos")))


def approx_distinct_videos(spark: SparkSession, tables_root: str) -> DataFrame:
    """Estimated distinct videos per region and month (HyperLogLog++)."""
    return distinct_videos_estimate(_stats(spark, tables_root))


def view_quantiles(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of views per category from mergeable
    quantile summaries (rank error about ``1/accuracy``)."""
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return (stats.where(F.col("views").isNotNull()).groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("category_id", "rows", F.col("q")[0].cast("long").alias("median_views"),
                    F.col("q")[1].cast("long").alias("p90_views")))


def approx_view_quantiles(spark: SparkSession, tables_root: str) -> DataFrame:
    """Approximate median and 90th percentile of views per category."""
    return view_quantiles(_stats(spark, tables_root))


def heavy_hitters(stats: DataFrame, share: float = 0.01) -> DataFrame:
    """Channels holding at least ``share`` of the titled rows.

    One scan: rows are counted per channel with a partial (map-side)
    aggregation, so a channel with a large share is combined before the
    shuffle and its count is exact.  The per-channel counts are written to
    the shared folder once; the total is summed from them, not from the raw
    rows.
    """
    counts = materialize(
        stats.where(F.col("channel_title").isNotNull())
        .groupBy("channel_title").agg(F.count(F.lit(1)).alias("approx_rows")),
        "channel-counts")
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return (counts.where(F.col("approx_rows") >= F.lit(share * total))
            .select("channel_title", "approx_rows",
                    (F.col("approx_rows") / F.lit(float(max(total, 1)))).alias("approx_share")))


def approx_channel_heavy_hitters(spark: SparkSession, tables_root: str) -> DataFrame:
    """Channels holding at least one percent of the titled rows, with their counts."""
    return heavy_hitters(_stats(spark, tables_root))


# -- storage notifications -----------------------------------------------------------------


def object_records(notices: DataFrame) -> DataFrame:
    """One row per record of every notice: bucket, decoded key, URI and size."""
    records = notices.select("notice_id", F.explode("Records").alias("r"))
    bucket = F.col("r.s3.bucket.name")
    raw_key = F.col("r.s3.object.key")
    decoded = url_form_decode(raw_key)
    return records.select(
        "notice_id",
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventTime").alias("event_time"),
        bucket.alias("bucket"),
        raw_key.alias("raw_key"),
        decoded.alias("object_key"),
        F.concat(F.lit("s3://"), bucket, F.lit("/"), decoded).alias("uri"),
        F.col("r.s3.object.size").alias("size"),
    )


def object_paths(notices: DataFrame) -> DataFrame:
    """One row per record of every notice: bucket, decoded key and URI."""
    return object_records(notices).drop("size")


def notification_object_paths(spark: SparkSession, tables_root: str) -> DataFrame:
    """One row per notification record with bucket, decoded key and URI."""
    return object_paths(_read(spark, tables_root, "object_events"))


def object_inventory(records: DataFrame) -> DataFrame:
    """The objects that exist after all ``records``, each as its last creation left it.

    The latest event of an object decides, whenever its notice arrived; of equal times a removal, then the
    largest size.  Only one state per object and map task is shuffled.
    """
    removed = F.col("event_name").startswith("ObjectRemoved")
    events = records.where(removed | F.col("event_name").startswith("ObjectCreated"))
    events = events.where("event_time is not null and bucket is not null and object_key is not null")
    state = F.struct("event_time", removed.alias("removed"), "size", "uri")
    last = events.groupBy("bucket", "object_key").agg(F.max(state).alias("last")).where("not last.removed")
    return last.select("bucket", "object_key", "last.uri", "last.size", F.col("last.event_time").alias("modified_at"))


def lake_object_inventory(spark: SparkSession, tables_root: str) -> DataFrame:
    """Which objects each bucket holds now, worked out from the notification feed."""
    return object_inventory(object_records(_read(spark, tables_root, "object_events")))


CATEGORY_SUFFIX = "_category_id.json"


def created_category_objects(paths: DataFrame) -> DataFrame:
    """Records that create a ``*_category_id.json`` object."""
    return paths.where(F.col("event_name").startswith("ObjectCreated")
                       & F.col("object_key").endswith(CATEGORY_SUFFIX))


def files_to_ingest(paths: DataFrame) -> DataFrame:
    """Each created category document once, however often it was announced."""
    return (created_category_objects(paths).groupBy("bucket", "object_key")
            .agg(F.min("uri").alias("uri"), F.min("event_time").alias("first_event"),
                 F.count_distinct("notice_id").alias("notices"), F.count(F.lit(1)).alias("deliveries"))
            .select("bucket", "object_key", "uri", "first_event", "notices", "deliveries"))


def category_files_to_ingest(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each announced category document once, with first event, notices and deliveries."""
    return files_to_ingest(object_paths(_read(spark, tables_root, "object_events")))


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

TRENDING_DAY_SQL = ("(CASE WHEN regexp_matches(trending_date, '^[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}$') "
                    "THEN CAST(TRY_STRPTIME('20' || substr(trending_date, 1, 2) || '-' || "
                    "substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END)")

PUBLISHED_SQL = ("(CASE WHEN regexp_matches(publish_time, "
                 "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z$') "
                 "THEN TRY_CAST(replace(publish_time, 'Z', '+00') AS TIMESTAMPTZ) END)")

_REGION_SQL = "split_part(lower(file_name), '_', 1)"
_ITEMS_SQL = (f"(SELECT file_name, {_REGION_SQL} AS region, it.id AS id, TRY_CAST(it.id AS BIGINT) AS id_number, "
              "it.snippet.title AS title, it.snippet IS NOT NULL AS has_snippet "
              "FROM category_docs, unnest(items) AS u(it))")
_CLEANSED_SQL = ("(SELECT video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, "
                 "likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled, "
                 "video_error_or_removed, description, region FROM trending_stats "
                 "WHERE region IN ('ca', 'gb', 'us'))")

TRENDING_WITH_CATEGORY_SQL = f"""
WITH t AS (SELECT region, id_number AS category_id, min(title) AS category_title FROM {_ITEMS_SQL}
           WHERE has_snippet AND id_number IS NOT NULL GROUP BY 1, 2)
SELECT c.video_id, c.region, {TRENDING_DAY_SQL} AS trending_day, c.channel_title, c.category_id, c.views,
       t.category_title
FROM {_CLEANSED_SQL} c LEFT JOIN t ON t.region = c.region AND t.category_id = c.category_id
"""

VIDEO_LATEST_STATS_SQL = f"""
WITH r AS (SELECT *, {TRENDING_DAY_SQL} AS trending_day FROM trending_stats),
k AS (SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY trending_day DESC NULLS LAST,
                 views DESC NULLS LAST, captured_at DESC NULLS LAST, title ASC NULLS FIRST) AS rn
      FROM r),
g AS (SELECT video_id, region, count(DISTINCT trending_day) AS days_trending, min(trending_day) AS first_day,
             max(trending_day) AS last_day FROM r GROUP BY 1, 2)
SELECT k.video_id, k.region, title, channel_title, views, likes, dislikes, comment_count, days_trending,
       first_day, last_day
FROM k JOIN g ON g.video_id = k.video_id AND g.region = k.region WHERE rn = 1
"""

VIDEO_ENGAGEMENT_SQL = f"""
SELECT video_id, region, views,
       CASE WHEN likes + dislikes <> 0 THEN CAST(likes AS DOUBLE) / (likes + dislikes) END AS like_ratio,
       CASE WHEN views <> 0 THEN CAST(comment_count AS DOUBLE) / views END AS comment_rate
FROM ({VIDEO_LATEST_STATS_SQL})
"""

CHANNEL_TOP_VIEWS_SQL = """
WITH v AS (SELECT region, channel_title, video_id, max(views) AS views FROM trending_stats
           WHERE views IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT region, channel_title, sum(views) AS total_views, count(*) AS videos FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_views DESC, channel_title ASC) AS rank
      FROM c)
SELECT region, CAST(rank AS INTEGER) AS rank, channel_title, CAST(total_views AS BIGINT) AS total_views, videos
FROM r WHERE rank <= 10
"""

CATEGORY_SHARE_BY_REGION_SQL = """
WITH c AS (SELECT region, category_id, count(*) AS rows, count(DISTINCT video_id) AS videos
           FROM trending_stats GROUP BY 1, 2)
SELECT region, category_id, rows, videos, rows / sum(rows) OVER (PARTITION BY region) AS share FROM c
"""

TRENDING_DAILY_COUNTS_SQL = f"""
SELECT region, {TRENDING_DAY_SQL} AS trending_day, count(*) AS rows, count(DISTINCT video_id) AS videos,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views
FROM trending_stats GROUP BY 1, 2
"""

VIDEO_DUPLICATE_ROWS_SQL = """
SELECT region, count(*) FILTER (WHERE n >= 2) AS groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n >= 2), 0) AS BIGINT) AS extra_rows, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT region, count(*) AS n FROM trending_stats
      GROUP BY video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, likes,
               dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
               video_error_or_removed, description, region, captured_at)
GROUP BY region HAVING count(*) FILTER (WHERE n >= 2) > 0
"""

TAG_FREQUENCY_SQL = """
WITH p AS (
  SELECT rid, region, video_id, unnest(string_split(tags, '|')) AS piece FROM (
    SELECT row_number() OVER () AS rid, region, video_id, tags FROM trending_stats WHERE tags IS NOT NULL)),
t AS (SELECT DISTINCT rid, region, video_id, regexp_replace(piece, '^"|"$', '', 'g') AS tag FROM p)
SELECT region, tag, count(DISTINCT video_id) AS videos, count(*) AS rows
FROM t WHERE tag NOT IN ('[none]', '') GROUP BY region, tag
"""

STATS_UNKNOWN_CATEGORIES_SQL = f"""
WITH k AS (SELECT DISTINCT region, id_number FROM {_ITEMS_SQL} WHERE id_number IS NOT NULL)
SELECT s.region, s.category_id, count(*) AS rows, count(DISTINCT s.video_id) AS videos
FROM trending_stats s
WHERE s.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.region = s.region AND k.id_number = s.category_id)
GROUP BY 1, 2
"""

CATEGORY_TITLE_CONFLICTS_SQL = f"""
SELECT id, count(DISTINCT title) AS distinct_titles, count(DISTINCT file_name) AS documents,
       list_sort(list_distinct(list(title))) AS titles
FROM {_ITEMS_SQL} WHERE has_snippet AND title IS NOT NULL
GROUP BY id HAVING count(DISTINCT title) >= 2
"""

PUBLISH_TO_TREND_LAG_SQL = f"""
WITH g AS (SELECT video_id, region, min({PUBLISHED_SQL}) AS published, min({TRENDING_DAY_SQL}) AS first_day
           FROM trending_stats GROUP BY 1, 2)
SELECT video_id, region, published, first_day,
       CAST(first_day - CAST(timezone('UTC', published) AS DATE) AS INTEGER) AS lag_days
FROM g WHERE published IS NOT NULL AND first_day IS NOT NULL
"""

LATE_ROW_REPORT_SQL = f"""
WITH r AS (SELECT region, {TRENDING_DAY_SQL} AS trending_day, captured_at FROM trending_stats),
d AS (SELECT region, trending_day,
             epoch_us(captured_at) - (CAST(trending_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000 AS delay
      FROM r WHERE trending_day IS NOT NULL)
SELECT region, trending_day, count(*) AS rows, count(*) FILTER (WHERE delay > 48 * 3600000000) AS late_rows,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1, 2
"""

OBJECT_RECORDS_SQL = """
WITH r AS (SELECT notice_id, unnest(Records) AS rec FROM object_events),
k AS (SELECT notice_id, rec.eventName AS event_name, rec.eventTime AS event_time, rec.s3.bucket.name AS bucket,
             rec.s3.object.key AS raw_key, rec.s3.object.size AS size FROM r),
d AS (SELECT *, CASE WHEN regexp_matches(raw_key, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                     THEN raw_key ELSE coalesce(TRY(url_decode(replace(raw_key, '+', ' '))), raw_key) END AS object_key
      FROM k)
SELECT notice_id, event_name, event_time, bucket, raw_key, object_key, 's3://' || bucket || '/' || object_key AS uri, size
FROM d
"""

NOTIFICATION_OBJECT_PATHS_SQL = f"SELECT * EXCLUDE (size) FROM ({OBJECT_RECORDS_SQL})"

LAKE_OBJECT_INVENTORY_SQL = f"""
SELECT bucket, object_key, uri, size, event_time AS modified_at FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, object_key
                                 ORDER BY event_time DESC, starts_with(event_name, 'ObjectRemoved') DESC, size DESC NULLS LAST) AS n
    FROM ({OBJECT_RECORDS_SQL})
    WHERE (starts_with(event_name, 'ObjectCreated') OR starts_with(event_name, 'ObjectRemoved'))
      AND event_time IS NOT NULL AND bucket IS NOT NULL AND object_key IS NOT NULL)
WHERE n = 1 AND starts_with(event_name, 'ObjectCreated')
"""

CATEGORY_FILES_TO_INGEST_SQL = f"""
SELECT bucket, object_key, min(uri) AS uri, min(event_time) AS first_event, count(DISTINCT notice_id) AS notices,
       count(*) AS deliveries
FROM ({NOTIFICATION_OBJECT_PATHS_SQL})
WHERE starts_with(event_name, 'ObjectCreated') AND ends_with(object_key, '_category_id.json')
GROUP BY bucket, object_key
"""

CATEGORY_VIEWS_BY_REGION_SQL = f"""
SELECT region, category_id, category_title, count(*) AS rows, count(DISTINCT video_id) AS videos,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views
FROM ({TRENDING_WITH_CATEGORY_SQL}) GROUP BY 1, 2, 3
"""

VIDEO_TRENDING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT video_id, region, {TRENDING_DAY_SQL} AS day FROM trending_stats),
i AS (SELECT video_id, region, day,
             (day - DATE '1970-01-01') - row_number() OVER (PARTITION BY video_id, region ORDER BY day) AS island
      FROM d WHERE day IS NOT NULL),
r AS (SELECT video_id, region, count(*) AS days, min(day) AS s, max(day) AS e FROM i GROUP BY 1, 2, island),
k AS (SELECT *, count(*) OVER (PARTITION BY video_id, region) AS streaks,
             row_number() OVER (PARTITION BY video_id, region ORDER BY days DESC, s ASC) AS rn FROM r)
SELECT video_id, region, streaks, days AS longest_streak_days, s AS longest_start, e AS longest_end
FROM k WHERE rn = 1
"""

VIDEO_REGION_SPREAD_SQL = f"""
WITH s AS (SELECT video_id, lower(region) AS region, min({TRENDING_DAY_SQL}) AS day FROM trending_stats
           WHERE video_id <> '#NAME?' AND {TRENDING_DAY_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT a.region AS from_region, b.region AS to_region, count(*) AS videos, avg(b.day - a.day) AS mean_lag_days
FROM s a JOIN s b ON a.video_id = b.video_id AND a.day < b.day GROUP BY 1, 2
"""
