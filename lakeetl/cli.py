"""Command-line entry point for scheduled runs (``spark-submit -m`` or ``python -m``).

Examples::

    python -m lakeetl.cli refresh-bookings --requests r.csv --movements m.csv \\
        --airports a.csv --zones s3a://lake/bookings --table group_booking \\
        --warehouse s3a://warehouse/group_booking
    python -m lakeetl.cli load-star --files s3a://landing/shop --ledger s3a://lake/ledger \\
        --warehouse s3a://lake/star --database shop
    python -m lakeetl.cli refresh-video-report --files s3a://landing/statistics \\
        --docs s3a://landing/categories --root s3a://lake/video-report --table video_report
    python -m lakeetl.cli cleanse-statistics --raw-table raw_statistics --out s3a://lake/stats
    python -m lakeetl.cli report booking_route_summary --tables s3a://lake/typed --out s3a://reports/routes

The session comes from ``SparkSession.builder.getOrCreate()`` (with the web
UI off), so master, ``spark.checkpoint.dir`` and other settings are given to
``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeetl.plans import bookings, sales, star, video
from lakeetl.plans.forecast import FIRST_DAY, forecast_error, refresh_forecast
from lakeetl.plans.star_quarantine import load_outcomes, load_star_with_quarantine
from lakeetl.sources.readers import read_json_documents
from lakeetl.spec import CATEGORY_DOCUMENT_SCHEMA, RAW_STATISTICS_SCHEMA
from lakeetl.streaming import jobs
from lakeetl.streaming.customer_history import files_without_date, refresh_customer_history
from lakeetl.streaming.video_report import refresh_video_report

# Reports that read typed tables stored as <tables>/<name>.parquet.
REPORTS = {
    "booking_orphan_movements": bookings.booking_orphan_movements,
    "booking_unknown_airports": bookings.booking_unknown_airports,
    "airport_duplicate_codes": bookings.airport_duplicate_codes,
    "booking_route_summary": bookings.booking_route_summary,
    "booking_latest_status": bookings.booking_latest_status,
    "booking_daily_requests": bookings.booking_daily_requests,
    "booking_movement_last": bookings.booking_movement_last,
    "booking_movement_transitions": bookings.booking_movement_transitions,
    "booking_rejects_summary": bookings.booking_rejects_summary,
    "booking_seats_by_origin_month": bookings.booking_seats_by_origin_month,
    "booking_hub_traffic": bookings.booking_hub_traffic,
    "sales_enriched": star.sales_enriched,
    "sales_units_by_territory_month": star.sales_units_by_territory_month,
    "customer_order_summary": star.customer_order_summary,
    "product_revenue_rank": star.product_revenue_rank,
    "sales_monthly_subcategory_revenue": star.sales_monthly_subcategory_revenue,
    "sales_profit_as_sold": sales.sales_profit_as_sold,
    "sales_daily_monitor": sales.sales_daily_monitor,
    "products_bought_together": sales.products_bought_together,
    "customer_cohort_retention": sales.customer_cohort_retention,
    "booking_conversion": bookings.booking_conversion,
    "video_region_spread": video.video_region_spread,
    "trending_with_category": video.trending_with_category,
    "category_views_by_region": video.category_views_by_region,
    "video_latest_stats": video.video_latest_stats,
    "video_engagement": video.video_engagement,
    "video_trending_streaks": video.video_trending_streaks,
    "channel_top_views": video.channel_top_views,
    "category_share_by_region": video.category_share_by_region,
    "trending_daily_counts": video.trending_daily_counts,
    "video_duplicate_rows": video.video_duplicate_rows,
    "tag_frequency": video.tag_frequency,
    "stats_unknown_categories": video.stats_unknown_categories,
    "category_title_conflicts": video.category_title_conflicts,
    "publish_to_trend_lag": video.publish_to_trend_lag,
    "late_row_report": video.late_row_report,
    "approx_distinct_videos": video.approx_distinct_videos,
    "approx_view_quantiles": video.approx_view_quantiles,
    "approx_channel_heavy_hitters": video.approx_channel_heavy_hitters,
    "notification_object_paths": video.notification_object_paths,
    "category_files_to_ingest": video.category_files_to_ingest,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakeetl", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh-bookings", help="land, curate, build the mart and publish it")
    r.add_argument("--requests", required=True)
    r.add_argument("--movements", required=True)
    r.add_argument("--airports", required=True)
    r.add_argument("--zones", required=True)
    r.add_argument("--table", required=True)
    r.add_argument("--warehouse", required=True)

    s = sub.add_parser("load-star", help="load unseen shop files into the star tables, all or nothing")
    s.add_argument("--files", required=True)
    s.add_argument("--ledger", required=True)
    s.add_argument("--warehouse", required=True)
    s.add_argument("--database", default=None)

    s.add_argument("--quarantine", default=None, help="set rows that break a rule aside here instead of refusing the load")

    b = sub.add_parser("publish-bookings", help="publish the files of a mart folder, if it has any")
    b.add_argument("--mart", required=True)
    b.add_argument("--table", required=True)
    b.add_argument("--warehouse", required=True)

    n = sub.add_parser("new-statistics", help="cleanse and append the statistics files that no earlier run took")
    n.add_argument("--files", required=True)
    n.add_argument("--out", required=True)
    n.add_argument("--checkpoint", required=True)

    v = sub.add_parser("refresh-video-report", help="bring the trending report up to date with new statistics files")
    v.add_argument("--files", required=True)
    v.add_argument("--docs", required=True)
    v.add_argument("--root", required=True)
    v.add_argument("--table", default=None)

    h = sub.add_parser("refresh-customer-history", help="add new customer files to the history of customer records")
    h.add_argument("--files", required=True)
    h.add_argument("--root", required=True)

    f = sub.add_parser("forecast-views", help="forecast each trending video's views on its next day")
    f.add_argument("--statistics", required=True)
    f.add_argument("--root", required=True)
    f.add_argument("--start", default=FIRST_DAY, help="first day to forecast from; the model learns from the days before")
    f.add_argument("--keep-model", action="store_true", help="use the model that an earlier run stored")

    i = sub.add_parser("new-categories", help="flatten and append the category documents that no earlier run took")
    i.add_argument("--docs", required=True)
    i.add_argument("--table", required=True)
    i.add_argument("--path", required=True)
    i.add_argument("--checkpoint", required=True)

    c = sub.add_parser("cleanse-statistics", help="append the three regions' cleansed statistics")
    c.add_argument("--raw-table", required=True)
    c.add_argument("--out", required=True)

    g = sub.add_parser("load-categories", help="flatten category documents into a catalog table")
    g.add_argument("--docs", required=True)
    g.add_argument("--table", required=True)
    g.add_argument("--path", required=True)
    g.add_argument("--mode", default="append", choices=["append", "overwrite", "overwrite_partitions"])

    q = sub.add_parser("report", help="run one report and write it as Parquet")
    q.add_argument("name", choices=sorted(REPORTS))
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = (SparkSession.builder.appName(f"lakeetl-{args.command}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    if args.command == "refresh-bookings":
        bookings.refresh_bookings(
            spark, {bookings.REQUESTS: args.requests, bookings.MOVEMENTS: args.movements,
                    bookings.AIRPORTS: args.airports},
            args.zones, args.table, args.warehouse)
    elif args.command == "publish-bookings":
        bookings.publish_bookings(spark, args.mart, args.table, args.warehouse)
    elif args.command == "new-statistics":
        jobs.process_new_data(spark, args.files, RAW_STATISTICS_SCHEMA, video.cleanse_statistics, args.out, args.checkpoint, partition_by=["region"])
    elif args.command == "refresh-video-report":
        docs = read_json_documents(spark, args.docs, CATEGORY_DOCUMENT_SCHEMA)
        refresh_video_report(spark, args.files, docs, args.root, args.table)
    elif args.command == "refresh-customer-history":
        refresh_customer_history(spark, args.files, args.root)
        files_without_date(spark, args.root).show(truncate=False)
    elif args.command == "forecast-views":
        forecast_error(refresh_forecast(spark.read.parquet(args.statistics), args.root, args.start, not args.keep_model)).show()
    elif args.command == "new-categories":
        jobs.ingest_on_arrival(spark, args.docs, CATEGORY_DOCUMENT_SCHEMA, video.flatten_categories, args.path, args.checkpoint, table=args.table)
    elif args.command == "load-star" and args.quarantine:
        load_star_with_quarantine(spark, args.files, args.ledger, args.warehouse, args.quarantine, args.database).files.show(truncate=False)
        load_outcomes(spark, args.ledger, args.quarantine, args.database).show(truncate=False)
    elif args.command == "load-star":
        result = star.load_star(spark, args.files, args.ledger, args.warehouse, args.database)
        result.status.show(truncate=False)
        if result.violations is not None:
            result.violations.show(50, truncate=False)
            return 1
    elif args.command == "cleanse-statistics":
        video.cleanse_statistics_table(spark, args.raw_table, args.out)
    elif args.command == "load-categories":
        print(video.load_category_documents(spark, args.docs, args.table, args.path, args.mode))
    else:
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
