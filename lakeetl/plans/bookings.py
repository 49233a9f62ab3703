"""Group-booking pipeline: landing, curated and functional zones, publishing,
and the reports built on the curated zone.

Zones (one Parquet dataset per table and zone):

* landing    - the three CSV files converted to typed Parquet, no row dropped
* curated    - rows passing the validation rules; the others go to a
               quarantine dataset beside them, each with the first rule broken
* functional - ``group_booking``: every valid request movement with both
               airports' codes and names
* warehouse  - the published catalog table, replaced only after every zone
               was written

The jobs named after a dataset take ``(spark, tables_root)``, read the typed
booking tables below ``tables_root`` and replace their dataset in a zone
folder below the session's shared folder (``spark.checkpoint.dir``); the
same tables always map to the same zone folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.functions.scalars import month_start, utc_date
from lakeetl.operators.relational import (
    anti_join, desc_nulls_last_key, join_roles, max_length_rule, min_value_rule, not_null_rule,
    pick_one_per_key, split_by_rules,
)
from lakeetl.operators.temporal import dense_days, exact_median
from lakeetl.session import table_path, zone_dir
from lakeetl.sinks.writers import publish_if_present, write_compacted, write_overwrite
from lakeetl.sources.readers import read_csv_typed, read_parquet
from lakeetl.spec import (
    AIRPORT_SCHEMA, BOOKING_MOVEMENT_SCHEMA, BOOKING_REQUEST_SCHEMA, GROUP_BOOKING_COLUMNS,
    GROUP_BOOKING_PUBLISHED_SCHEMA,
)

REQUESTS, MOVEMENTS, AIRPORTS = "booking_requests", "booking_movements", "airports"
SCHEMAS = {REQUESTS: BOOKING_REQUEST_SCHEMA, MOVEMENTS: BOOKING_MOVEMENT_SCHEMA,
           AIRPORTS: AIRPORT_SCHEMA}
MART = "group_booking"

# -- validation rules, in the order a rejected row reports them ---------------

def request_rules():
    """Request rules in reporting order: id, request date, point of sale, seats."""
    return [
        ("null_id_request", not_null_rule("id_request")),
        ("null_request_date", not_null_rule("request_date")),
        ("bad_pos", max_length_rule("pos", 6)),
        ("bad_seats", min_value_rule("seats", 0)),
    ]


def movement_rules():
    """Movement rules in reporting order: request id, movement id, movement date."""
    return [
        ("null_id_request", not_null_rule("id_request")),
        ("null_id_request_movement", not_null_rule("id_request_movement")),
        ("null_movement_date", not_null_rule("movement_date")),
    ]


def airport_rules():
    """Airport rule: IATA, ICAO, name and country are all set."""
    return [("incomplete_airport", not_null_rule("IATA", "ICAO", "NAME", "COUNTRY"))]


def curate_requests(requests: DataFrame) -> DataFrame:
    """Requests with an id, a request date, a point of sale of at most 6
    characters (untrimmed) and a non-negative seat count.  No deduplication."""
    return split_by_rules(requests, request_rules())[0]


def reject_requests(requests: DataFrame) -> DataFrame:
    """Requests curation drops, each with the first rule it breaks."""
    return split_by_rules(requests, request_rules())[1]


def curate_movements(movements: DataFrame) -> DataFrame:
    """Movements with a request id, a movement id and a movement date."""
    return split_by_rules(movements, movement_rules())[0]


def reject_movements(movements: DataFrame) -> DataFrame:
    """Movements curation drops, each with the first missing field."""
    return split_by_rules(movements, movement_rules())[1]


def curate_airports(airports: DataFrame) -> DataFrame:
    """Airports with IATA, ICAO, name and country; codes are not trimmed."""
    return split_by_rules(airports, airport_rules())[0]


def booking_mart_rows(requests: DataFrame, movements: DataFrame, airports: DataFrame) -> DataFrame:
    """The 15-column group-booking table from curated inputs.

    Airports are attached to requests before the movements are joined, so the
    role joins see one row per request rather than one per movement.  Codes
    match exactly; a code listed n times multiplies rows by n.
    """
    with_airports = join_roles(
        requests, airports.select("IATA", "NAME"), "IATA",
        roles={"origin": "airport_origin", "destination": "airport_destination"},
        dim_columns={"IATA": "iata_code", "NAME": "airport_name"},
    )
    return with_airports.join(movements, "id_request", "inner").select(*GROUP_BOOKING_COLUMNS)


# -- zone jobs -----------------------------------------------------------------


def land_bookings(spark: SparkSession, csv_files: Mapping[str, str], landing_root: str) -> DataFrame:
    """Convert the three booking CSV files to typed Parquet landing datasets.

    ``csv_files`` maps ``booking_requests``, ``booking_movements`` and
    ``airports`` to their CSV path.  Each dataset is replaced on a rerun; the
    three independent writes are submitted together.  Returns
    ``(table_name, landed_rows)`` counted from the written data.
    """
    targets = {table: table_path(landing_root, table) for table in (REQUESTS, MOVEMENTS, AIRPORTS)}
    _run_together([(write_overwrite, read_csv_typed(spark, csv_files[t], SCHEMAS[t]), targets[t])
                   for t in targets])
    counts = [read_parquet(spark, targets[t]).groupBy().agg(F.count(F.lit(1)).alias("landed_rows"))
              .select(F.lit(t).alias("table_name"), "landed_rows") for t in targets]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def _run_together(calls) -> list:
    """Run independent Spark writes from a small thread pool so the scheduler
    can overlap them; errors are raised after all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, len(calls))) as pool:
        futures = [pool.submit(fn, *args) for fn, *args in calls]
        return [f.result() for f in futures]


def curate_zone(spark: SparkSession, landing_root: str, curated_root: str) -> dict[str, str]:
    """Validate the landed tables into curated datasets plus quarantine datasets."""
    calls, written = [], {}
    for table, rules in ((REQUESTS, request_rules()), (MOVEMENTS, movement_rules()),
                         (AIRPORTS, airport_rules())):
        kept, rejected = split_by_rules(read_parquet(spark, table_path(landing_root, table)), rules)
        written[table] = table_path(curated_root, table)
        calls.append((write_compacted, kept, written[table]))
        calls.append((write_compacted, rejected, table_path(curated_root, f"{table}_rejected")))
    _run_together(calls)
    return written


def build_mart(spark: SparkSession, curated_root: str, functional_root: str) -> str:
    """Write the functional ``group_booking`` dataset from the curated zone."""
    rows = booking_mart_rows(*(read_parquet(spark, table_path(curated_root, t))
                               for t in (REQUESTS, MOVEMENTS, AIRPORTS)))
    return write_compacted(rows, table_path(functional_root, MART))


def refresh_bookings(spark: SparkSession, csv_files: Mapping[str, str], zones_root: str,
                     table: str, warehouse_path: str) -> DataFrame:
    """End-to-end booking job: land, curate, build the mart, then publish.

    Publishing runs only when every zone was written; any failure before it
    raises and leaves the published table as it was.  Every zone write is an
    overwrite, so running twice on the same files gives the same table.
    """
    land_bookings(spark, csv_files, f"{zones_root}/landing").collect()
    curate_zone(spark, f"{zones_root}/landing", f"{zones_root}/curated")
    mart_path = build_mart(spark, f"{zones_root}/curated", f"{zones_root}/functional")
    publish_if_present(spark, mart_path, table, GROUP_BOOKING_PUBLISHED_SCHEMA, warehouse_path)
    return spark.table(table)


def publish_bookings(spark: SparkSession, mart_folder: str, table: str,
                     warehouse_path: str) -> DataFrame:
    """Replace the warehouse table from every Parquet file under ``mart_folder``,
    or keep it when the folder holds none."""
    publish_if_present(spark, mart_folder, table, GROUP_BOOKING_PUBLISHED_SCHEMA, warehouse_path)
    return spark.table(table)


# -- jobs over the typed tables ------------------------------------------------------


def _read(spark: SparkSession, tables_root: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_root, table))


def _write_and_read(spark: SparkSession, df: DataFrame, zone: str, name: str, tables_root: str) -> DataFrame:
    """Replace one zone dataset of the tables under ``tables_root`` and read it back."""
    path = write_compacted(df, table_path(f"{zone_dir(spark, 'bookings', tables_root)}/{zone}", name))
    return read_parquet(spark, path)


def booking_request_curated(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the curated requests dataset and return its rows."""
    return _write_and_read(spark, curate_requests(_read(spark, tables_root, REQUESTS)), "curated", REQUESTS,
                           tables_root)


def booking_movement_curated(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the curated movements dataset and return its rows."""
    return _write_and_read(spark, curate_movements(_read(spark, tables_root, MOVEMENTS)), "curated", MOVEMENTS,
                           tables_root)


def airport_curated(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the curated airports dataset and return its rows."""
    return _write_and_read(spark, curate_airports(_read(spark, tables_root, AIRPORTS)), "curated", AIRPORTS,
                           tables_root)


def booking_request_rejects(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the quarantined requests, each with the first rule it breaks."""
    return _write_and_read(spark, reject_requests(_read(spark, tables_root, REQUESTS)), "curated",
                           f"{REQUESTS}_rejected", tables_root)


def booking_movement_rejects(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the quarantined movements, each with the first missing field."""
    return _write_and_read(spark, reject_movements(_read(spark, tables_root, MOVEMENTS)), "curated",
                           f"{MOVEMENTS}_rejected", tables_root)


def curated_tables(spark: SparkSession, tables_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Curated requests, movements and airports of the typed tables, as lazy plans."""
    return (curate_requests(_read(spark, tables_root, REQUESTS)),
            curate_movements(_read(spark, tables_root, MOVEMENTS)),
            curate_airports(_read(spark, tables_root, AIRPORTS)))


def booking_mart(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the functional group_booking dataset and return its rows."""
    return _write_and_read(spark, booking_mart_rows(*curated_tables(spark, tables_root)), "functional", MART,
                           tables_root)


# -- reports ---------------------------------------------------------------------------


def orphan_movements(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Curated movements whose request id is on no curated request."""
    return anti_join(movements, requests.select("id_request"), "id_request")


def booking_orphan_movements(spark: SparkSession, tables_root: str) -> DataFrame:
    """Curated movements whose request id is on no curated request; the mart loses them."""
    requests, movements, _ = curated_tables(spark, tables_root)
    return orphan_movements(requests, movements)


def unknown_airports(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """(code, role, requests) for request codes matching no airport IATA."""
    roles = requests.select(F.inline(F.array(
        F.struct(F.col("airport_origin").alias("code"), F.lit("origin").alias("role")),
        F.struct(F.col("airport_destination").alias("code"), F.lit("destination").alias("role")),
    )))
    counted = roles.groupBy("code", "role").agg(F.count(F.lit(1)).alias("requests"))
    known = airports.select(F.col("IATA").alias("code")).distinct()
    return counted.join(known, "code", "left_anti")


def booking_unknown_airports(spark: SparkSession, tables_root: str) -> DataFrame:
    """Request codes per role that match no curated airport, with request counts."""
    requests, _, airports = curated_tables(spark, tables_root)
    return unknown_airports(requests, airports)


def duplicate_airport_codes(airports: DataFrame) -> DataFrame:
    """IATA codes on two or more airport rows, with the number of rows and distinct names."""
    return (airports.groupBy(F.col("IATA").alias("iata"))
            .agg(F.count(F.lit(1)).alias("airport_rows"),
                 F.count_distinct("NAME").alias("distinct_names"))
            .where(F.col("airport_rows") >= 2))


def airport_duplicate_codes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Curated IATA codes listed more than once; each multiplies mart rows."""
    return duplicate_airport_codes(curate_airports(_read(spark, tables_root, AIRPORTS)))


def route_summary(requests: DataFrame, movements: DataFrame, airports: DataFrame) -> DataFrame:
    """Requests and mart rows per (origin, destination) pair of the mart.

    Computed without building the mart: movements are first counted per
    request id and airports per code, so each request row is joined once and
    its mart-row count is a product of multiplicities.
    """
    moves = movements.groupBy("id_request").agg(F.count(F.lit(1)).alias("n_moves"))
    codes = airports.groupBy(F.col("IATA").alias("code")).agg(F.count(F.lit(1)).alias("n_codes"))
    origin = codes.select(F.col("code").alias("iata_code_origin"), F.col("n_codes").alias("n_origin"))
    dest = codes.select(F.col("code").alias("iata_code_destination"), F.col("n_codes").alias("n_dest"))
    rows = (requests.select("id_request", "request_date",
                            F.col("airport_origin").alias("iata_code_origin"),
                            F.col("airport_destination").alias("iata_code_destination"))
            .join(origin, "iata_code_origin")
            .join(dest, "iata_code_destination")
            .join(moves, "id_request"))
    return (rows.groupBy("iata_code_origin", "iata_code_destination")
            .agg(F.count_distinct("id_request").alias("requests"),
                 F.sum(F.col("n_moves") * F.col("n_origin") * F.col("n_dest")).alias("mart_rows"),
                 F.min("request_date").alias("first_request"),
                 F.max("request_date").alias("last_request")))


def booking_route_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Requests, mart rows and first/last request date per origin-destination pair."""
    return route_summary(*curated_tables(spark, tables_root))


REQUEST_TIEBREAK = ["pos", "office_type", "airport_origin", "airport_destination", "flight_date",
                    "seats", "booking", "request_date"]


def latest_status(requests: DataFrame) -> DataFrame:
    """Per request id the most recently sent distinct version, plus ``versions``.

    Latest ``sent_date`` first (NULL last), then ``request_status`` and the
    other columns ascending.  The rows are hashed once on ``id_request``;
    the de-duplication and the pick reuse that partitioning.
    """
    distinct_rows = requests.repartition("id_request").dropDuplicates()
    order = [desc_nulls_last_key("sent_date"), F.col("request_status"),
             *[F.col(c) for c in REQUEST_TIEBREAK]]
    return pick_one_per_key(distinct_rows, ["id_request"], order,
                            extra=[F.count(F.lit(1)).alias("versions")])


def booking_latest_status(spark: SparkSession, tables_root: str) -> DataFrame:
    """The most recently sent version of each curated request, with its version count."""
    return latest_status(curate_requests(_read(spark, tables_root, REQUESTS)))


def daily_requests(requests: DataFrame) -> DataFrame:
    """Requests and seats per UTC request day and office type."""
    return (requests.groupBy(utc_date("request_date").alias("request_day"), "office_type")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("seats").cast("long").alias("seats")))


def booking_daily_requests(spark: SparkSession, tables_root: str) -> DataFrame:
    """Daily curated requests and seats asked per office type."""
    return daily_requests(curate_requests(_read(spark, tables_root, REQUESTS)))


def last_movement(movements: DataFrame) -> DataFrame:
    """Per request id its latest movement (then largest movement id, then
    movement code ascending) and its number of movements."""
    order = [desc_nulls_last_key("movement_date"), desc_nulls_last_key("id_request_movement", "long"),
             F.col("movement")]
    picked = pick_one_per_key(
        movements.select("id_request", "id_request_movement", "movement_date", "movement"),
        ["id_request"], order, extra=[F.count(F.lit(1)).alias("movements")])
    return picked


def booking_movement_last(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each request's latest curated movement and its number of movements."""
    return last_movement(curate_movements(_read(spark, tables_root, MOVEMENTS)))


def seats_by_origin_month(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Monthly requests and seats per origin code, with the airport's name
    (the smallest when a code is listed more than once)."""
    monthly = (requests.groupBy("airport_origin",
                                month_start(utc_date("request_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("requests"), F.sum("seats").cast("long").alias("seats")))
    names = airports.groupBy(F.col("IATA").alias("airport_origin")).agg(F.min("NAME").alias("airport_name"))
    return (monthly.join(names, "airport_origin", "left")
            .select("airport_origin", "month", "airport_name", "requests", "seats"))


def booking_seats_by_origin_month(spark: SparkSession, tables_root: str) -> DataFrame:
    """Monthly curated requests and seats per origin airport, with its name."""
    requests, _, airports = curated_tables(spark, tables_root)
    return seats_by_origin_month(requests, airports)


def hub_traffic(requests: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code with a dense traffic rank.

    Counting is a partial aggregation per code; only the per-code totals
    (one row per distinct code) meet in the final ranking step.
    """
    ends = requests.select(F.inline(F.array(
        F.struct(F.col("airport_origin").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("airport_destination").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(F.col("code").isNotNull())
    totals = ends.groupBy("code").agg(F.sum("dep").cast("long").alias("departures"),
                                      F.sum("arr").cast("long").alias("arrivals"))
    rank = F.dense_rank().over(Window.orderBy((F.col("departures") + F.col("arrivals")).desc()))
    return totals.select("code", "departures", "arrivals", rank.alias("traffic_rank"))


def booking_hub_traffic(spark: SparkSession, tables_root: str) -> DataFrame:
    """Departures, arrivals and dense traffic rank per airport code."""
    return hub_traffic(curate_requests(_read(spark, tables_root, REQUESTS)))


def movement_transitions(movements: DataFrame) -> DataFrame:
    """Life-cycle transitions between consecutive movements of a request.

    Exact repeated rows count once.  Movements of a request are ordered by
    date, then movement id, code, comment and flag; each movement forms a
    transition from the one before it (NULL for the first).  One row per
    (from_movement, to_movement): transitions counted, and distinct requests.
    """
    distinct_rows = movements.repartition("id_request").dropDuplicates()
    order = Window.partitionBy("id_request").orderBy(
        "movement_date", "id_request_movement", "movement", F.col("comments").asc_nulls_first(),
        F.col("movement_error_flag").asc_nulls_first())
    steps = distinct_rows.select("id_request", F.lag("movement").over(order).alias("from_movement"),
                                 F.col("movement").alias("to_movement"))
    return steps.groupBy("from_movement", "to_movement").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id_request").alias("requests"))


def rejects_summary(requests: DataFrame, movements: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows each curation rule sends to quarantine, per table and rule."""
    parts = [
        split_by_rules(requests, request_rules())[1].select(F.lit(REQUESTS).alias("table_name"), "reason"),
        split_by_rules(movements, movement_rules())[1].select(F.lit(MOVEMENTS).alias("table_name"), "reason"),
        split_by_rules(airports, airport_rules())[1].select(F.lit(AIRPORTS).alias("table_name"), "reason"),
    ]
    rejected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejected.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def booking_rejects_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows each curation rule sends to quarantine, per table and rule."""
    return rejects_summary(_read(spark, tables_root, REQUESTS), _read(spark, tables_root, MOVEMENTS),
                           _read(spark, tables_root, AIRPORTS))


def booking_movement_transitions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Transitions between consecutive curated movements of each request."""
    return movement_transitions(curate_movements(_read(spark, tables_root, MOVEMENTS)))


#: Stages of a request's life that the funnel counts, by the movement that reaches them.
FUNNEL = {"quoted": "QUOTE_SENT", "deposited": "DEPOSIT", "ticketed": "TICKETED", "cancelled": "CANCELLED"}
_MICROS_PER_DAY = 86_400_000_000


def movement_code() -> Column:
    """The movement's code in upper case, with ``_`` for each blank."""
    return F.upper(F.replace("movement", F.lit(" "), F.lit("_")))


def conversion(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Requests that reach each stage, per month of the request and office type, and the median days to ticketing.

    A request counts once in a group, from its earliest request date there.  Movement codes compare
    without regard to case, a blank being the same as ``_``.  Repeated rows change nothing.
    """
    code = movement_code()
    reached = movements.where(code.isin(*FUNNEL.values())).groupBy("id_request").agg(
        *(F.max(code == c).alias(stage) for stage, c in FUNNEL.items()),
        F.min(F.when(code == FUNNEL["ticketed"], F.col("movement_date"))).alias("ticket_date"),
    )
    group = ["request_month", "office_type"]
    asked = requests.groupBy("id_request", month_start(utc_date("request_date")).alias("request_month"), "office_type").agg(F.min("request_date").alias("asked"))
    lives = asked.join(reached, "id_request", "left").withColumn("micros", F.unix_micros("ticket_date") - F.unix_micros("asked"))
    counts = lives.groupBy(*group).agg(F.count("*").alias("requests"), *(F.count_if(F.col(stage)).alias(stage) for stage in FUNNEL))
    medians = exact_median(lives, group, "micros", _MICROS_PER_DAY)
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in group]
    return counts.alias("c").join(medians.alias("m"), same, "left").select("c.*", (F.col("median") / _MICROS_PER_DAY).alias("median_days_to_ticket"))


def booking_conversion(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many requests reach quote, deposit and ticketing, and how long ticketing takes."""
    requests, movements, _ = curated_tables(spark, tables_root)
    return conversion(requests, movements)


#: Days that the report on open stages covers.
FIRST_STAGE_DAY, LAST_STAGE_DAY = "2023-01-01", "2024-12-31"


def stages_by_day(requests: DataFrame, movements: DataFrame, first: str = FIRST_STAGE_DAY, last: str = LAST_STAGE_DAY) -> DataFrame:
    """Requests that stand at each movement code at the end of every day, and for how many days on average.

    A request enters a code on one day and leaves it on another, so adding up the entries and exits gives the
    numbers of all days: no row is made for each request and day.  Of movements at the same time the highest id, then the
    last code counts.  Repeated rows change nothing.
    """
    start, end = (F.lit(d).cast("date") for d in (first, last))
    state = F.struct(F.unix_micros("movement_date").alias("since"), "id_request_movement", movement_code().alias("movement"))
    known = movements.join(requests, "id_request", "left_semi")
    daily = known.groupBy("id_request", utc_date("movement_date").alias("day")).agg(F.max(state).alias("state"))
    left = F.lead("day").over(Window.partitionBy("id_request").orderBy("day"))
    stays = daily.select(F.greatest("day", start).alias("entered"), left.alias("left"), "state.movement", F.col("state.since").cast("decimal(20,0)").alias("since"))
    stays = stays.where(F.col("left").isNull() | (F.col("left") > F.col("entered")))
    entry = F.struct(F.col("entered").alias("day"), F.lit(1).alias("requests"), F.col("since"))
    leave = F.struct(F.col("left").alias("day"), F.lit(-1).alias("requests"), (-F.col("since")).alias("since"))
    changes = stays.select("movement", F.inline(F.array(entry, leave))).where(F.col("day") <= end)
    changes = changes.groupBy("day", "movement").agg(F.sum("requests").alias("requests"), F.sum("since").alias("since"))
    days = dense_days(changes.select("movement").distinct(), first, last).join(changes, ["day", "movement"], "left")
    so_far = Window.partitionBy("movement").orderBy("day")
    standing = days.select("day", "movement", *(F.sum(c).over(so_far).alias(c) for c in ("requests", "since"))).where("requests > 0")
    day_end = ((F.unix_date("day") + 1) * F.lit(_MICROS_PER_DAY)).cast("decimal(20,0)")
    waited = (day_end * F.col("requests") - F.col("since")).cast("double")
    return standing.select("day", "movement", "requests", (waited / F.col("requests") / _MICROS_PER_DAY).alias("mean_days"))


def booking_stage_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many requests stand at each stage at the end of every day, and for how long."""
    requests, movements, _ = curated_tables(spark, tables_root)
    return stages_by_day(requests, movements)


# -- reference SQL (DuckDB) over the typed tables, used by the tests -------------------

CURATED_REQUESTS_SQL = """
SELECT * FROM booking_requests
WHERE id_request IS NOT NULL AND request_date IS NOT NULL
  AND length(pos) <= 6 AND seats >= 0
"""

CURATED_MOVEMENTS_SQL = """
SELECT * FROM booking_movements
WHERE id_request IS NOT NULL AND id_request_movement IS NOT NULL AND movement_date IS NOT NULL
"""

CURATED_AIRPORTS_SQL = """
SELECT * FROM airports
WHERE IATA IS NOT NULL AND ICAO IS NOT NULL AND NAME IS NOT NULL AND COUNTRY IS NOT NULL
"""

REQUEST_REJECTS_SQL = """
SELECT *, CASE WHEN id_request IS NULL THEN 'null_id_request'
               WHEN request_date IS NULL THEN 'null_request_date'
               WHEN pos IS NULL OR length(pos) > 6 THEN 'bad_pos'
               ELSE 'bad_seats' END AS reason
FROM booking_requests
WHERE NOT (id_request IS NOT NULL AND request_date IS NOT NULL
           AND coalesce(length(pos) <= 6, false) AND coalesce(seats >= 0, false))
"""

MOVEMENT_REJECTS_SQL = """
SELECT *, CASE WHEN id_request IS NULL THEN 'null_id_request'
               WHEN id_request_movement IS NULL THEN 'null_id_request_movement'
               ELSE 'null_movement_date' END AS reason
FROM booking_movements
WHERE id_request IS NULL OR id_request_movement IS NULL OR movement_date IS NULL
"""

_CURATED_CTES = f"""
WITH r AS ({CURATED_REQUESTS_SQL}), m AS ({CURATED_MOVEMENTS_SQL}), a AS ({CURATED_AIRPORTS_SQL})
"""

BOOKING_MART_SQL = _CURATED_CTES + """
SELECT r.id_request, r.office_type, o.IATA AS iata_code_origin, d.IATA AS iata_code_destination,
       o.NAME AS airport_name_origin, d.NAME AS airport_name_destination, r.seats, r.booking,
       r.request_status, r.request_date, m.id_request_movement, m.movement_date, m.movement,
       m.comments, m.movement_error_flag
FROM r JOIN m ON r.id_request = m.id_request
       JOIN a o ON o.IATA = r.airport_origin
       JOIN a d ON d.IATA = r.airport_destination
"""

ORPHAN_MOVEMENTS_SQL = _CURATED_CTES + """
SELECT m.* FROM m WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id_request = m.id_request)
"""

UNKNOWN_AIRPORTS_SQL = _CURATED_CTES + """
SELECT code, role, count(*) AS requests FROM (
  SELECT airport_origin AS code, 'origin' AS role FROM r
  UNION ALL SELECT airport_destination, 'destination' FROM r) x
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.IATA = x.code)
GROUP BY code, role
"""

DUPLICATE_AIRPORT_CODES_SQL = _CURATED_CTES + """
SELECT IATA AS iata, count(*) AS airport_rows, count(DISTINCT NAME) AS distinct_names
FROM a GROUP BY IATA HAVING count(*) >= 2
"""

ROUTE_SUMMARY_SQL = f"""
WITH mart AS ({BOOKING_MART_SQL})
SELECT iata_code_origin, iata_code_destination, count(DISTINCT id_request) AS requests,
       count(*) AS mart_rows, min(request_date) AS first_request, max(request_date) AS last_request
FROM mart GROUP BY iata_code_origin, iata_code_destination
"""

LATEST_STATUS_SQL = _CURATED_CTES + """
, d AS (SELECT DISTINCT * FROM r),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id_request) AS versions,
         row_number() OVER (PARTITION BY id_request ORDER BY sent_date DESC NULLS LAST,
             request_status ASC NULLS FIRST, pos ASC NULLS FIRST, office_type ASC NULLS FIRST,
             airport_origin ASC NULLS FIRST, airport_destination ASC NULLS FIRST,
             flight_date ASC NULLS FIRST, seats ASC NULLS FIRST, booking ASC NULLS FIRST,
             request_date ASC NULLS FIRST) AS rn
  FROM d)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

DAILY_REQUESTS_SQL = _CURATED_CTES + """
SELECT CAST(timezone('UTC', request_date) AS DATE) AS request_day, office_type,
       count(*) AS requests, sum(seats) AS seats
FROM r GROUP BY 1, 2
"""

MOVEMENT_LAST_SQL = _CURATED_CTES + """
, ranked AS (
  SELECT id_request, id_request_movement, movement_date, movement,
         count(*) OVER (PARTITION BY id_request) AS movements,
         row_number() OVER (PARTITION BY id_request ORDER BY movement_date DESC,
             id_request_movement DESC, movement ASC) AS rn
  FROM m)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

SEATS_BY_ORIGIN_MONTH_SQL = _CURATED_CTES + """
, monthly AS (
  SELECT airport_origin, date_trunc('month', CAST(timezone('UTC', request_date) AS DATE))::DATE AS month,
         count(*) AS requests, sum(seats) AS seats
  FROM r GROUP BY 1, 2),
names AS (SELECT IATA, min(NAME) AS airport_name FROM a GROUP BY IATA)
SELECT airport_origin, month, airport_name, requests, seats
FROM monthly LEFT JOIN names ON names.IATA = monthly.airport_origin
"""

HUB_TRAFFIC_SQL = _CURATED_CTES + """
, t AS (
  SELECT code, sum(dep) AS departures, sum(arr) AS arrivals FROM (
    SELECT airport_origin AS code, 1 AS dep, 0 AS arr FROM r
    UNION ALL SELECT airport_destination, 0, 1 FROM r) x
  WHERE code IS NOT NULL GROUP BY code)
SELECT code, departures, arrivals,
       CAST(dense_rank() OVER (ORDER BY departures + arrivals DESC) AS INTEGER) AS traffic_rank
FROM t
"""

MOVEMENT_TRANSITIONS_SQL = _CURATED_CTES + """
, d AS (SELECT DISTINCT * FROM m),
s AS (SELECT id_request, lag(movement) OVER (PARTITION BY id_request ORDER BY movement_date, id_request_movement,
             movement, comments ASC NULLS FIRST, movement_error_flag ASC NULLS FIRST) AS from_movement,
             movement AS to_movement FROM d)
SELECT from_movement, to_movement, count(*) AS transitions, count(DISTINCT id_request) AS requests
FROM s GROUP BY 1, 2
"""

REJECTS_SUMMARY_SQL = f"""
SELECT 'booking_requests' AS table_name, reason, count(*) AS rows FROM ({REQUEST_REJECTS_SQL}) GROUP BY reason
UNION ALL
SELECT 'booking_movements', reason, count(*) FROM ({MOVEMENT_REJECTS_SQL}) GROUP BY reason
UNION ALL
SELECT 'airports', 'incomplete_airport', count(*) FROM airports
WHERE IATA IS NULL OR ICAO IS NULL OR NAME IS NULL OR COUNTRY IS NULL HAVING count(*) > 0
"""

BOOKING_CONVERSION_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', request_date) AS DATE) AS request_month, office_type, id_request, min(request_date) AS asked
           FROM ({CURATED_REQUESTS_SQL}) GROUP BY ALL),
m AS (SELECT id_request, replace(upper(movement), ' ', '_') AS code, min(movement_date) AS moved FROM ({CURATED_MOVEMENTS_SQL}) GROUP BY ALL),
f AS (SELECT r.*, {", ".join(f"coalesce(bool_or(code = '{c}'), false) AS {stage}" for stage, c in FUNNEL.items())},
             min(moved) FILTER (WHERE code = 'TICKETED') AS ticket_date
      FROM r LEFT JOIN m USING (id_request) GROUP BY ALL)
SELECT request_month, office_type, count(*) AS requests, {", ".join(f"count(*) FILTER (WHERE {stage}) AS {stage}" for stage in FUNNEL)},
       median(date_diff('microsecond', asked, ticket_date)) / 86400000000 AS median_days_to_ticket
FROM f GROUP BY 1, 2
"""

BOOKING_STAGE_DAILY_SQL = f"""
WITH m AS (SELECT DISTINCT id_request, id_request_movement, movement_date, replace(upper(movement), ' ', '_') AS movement
           FROM ({CURATED_MOVEMENTS_SQL}) WHERE id_request IN (SELECT id_request FROM ({CURATED_REQUESTS_SQL}))),
s AS (SELECT CAST(d AS DATE) AS day, date_diff('microsecond', CAST(movement_date AS TIMESTAMP), d + INTERVAL 1 DAY) AS waited, movement,
             row_number() OVER (PARTITION BY d, id_request ORDER BY movement_date DESC, id_request_movement DESC, movement DESC) AS n
      FROM range(TIMESTAMP '{FIRST_STAGE_DAY}', TIMESTAMP '{LAST_STAGE_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
      JOIN m ON CAST(movement_date AS TIMESTAMP) < d + INTERVAL 1 DAY)
SELECT day, movement, count(*) AS requests, avg(waited) / 86400000000 AS mean_days FROM s WHERE n = 1 GROUP BY 1, 2
"""
