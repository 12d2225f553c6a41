"""Incident reports over the road-event feed.

Five grouped counts (by location, organization, day, route and area), each
ordered largest first, their top-20 views, the distinct event types and the
complete-row filter the clustering jobs start from.  Counting follows one
rule throughout: a group's count is the number of its rows whose counted
column is not null, so the null group of a counted column reports 0.

Each query is a function ``(spark, root)`` reading ``<root>/road_events.parquet``;
the ``*_SQL`` constants state the same result in plain SQL over a table named
``road_events`` and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import clock_seconds, month_day_year
from quarry.operators.prepare import complete_rows, distinct_values
from quarry.operators.reports import count_by, ranked, ranked_order, top
from quarry.session import work_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

# Jobs this module offers, by name.
JOBS = [
    "incidents_by_location",
    "incidents_by_organization",
    "incidents_per_day",
    "incidents_by_route",
    "incidents_by_area",
    "top_incident_locations",
    "top_organizations",
    "top_incident_routes",
    "top_incident_areas",
    "recent_incident_days",
    "event_type_values",
    "complete_road_events",
    "road_event_reports",
    "event_type_variants",
    "event_clearance_times",
]


LOCATION_KEYS = ["event_type", "event_description", "latitude", "longitude"]
ROUTE_KEYS = ["event_type", "facility_name", "direction"]
AREA_KEYS = ["city", "county", "state"]
TOP_N = 20


def road_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_events")


def _by_location(events: DataFrame) -> DataFrame:
    return ranked(count_by(events, LOCATION_KEYS, "event_type"), "event_count", LOCATION_KEYS)


def _by_organization(events: DataFrame) -> DataFrame:
    return ranked(count_by(events, ["organization_name"], "organization_name"), "event_count", ["organization_name"])


def _per_day(events: DataFrame) -> DataFrame:
    days = events.select(month_day_year("create_time").alias("day"), "create_time")
    return count_by(days, ["day"], "create_time").orderBy(F.col("day").desc_nulls_last())


def _by_route(events: DataFrame) -> DataFrame:
    return ranked(count_by(events, ROUTE_KEYS, "event_type"), "event_count", ROUTE_KEYS)


def _by_area(events: DataFrame) -> DataFrame:
    return ranked(count_by(events, AREA_KEYS, "city"), "event_count", AREA_KEYS)


def incidents_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Events per (type, description, latitude, longitude), most frequent first."""
    return _by_location(road_events(spark, root))


def incidents_by_organization(spark: SparkSession, root: str) -> DataFrame:
    """Events per handling organization, most frequent first; the null name counts 0."""
    return _by_organization(road_events(spark, root))


def incidents_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Events created per calendar day, newest first; unreadable dates form the null day."""
    return _per_day(road_events(spark, root))


def incidents_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Events per (type, facility, direction), most frequent first."""
    return _by_route(road_events(spark, root))


def incidents_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Events per (city, county, state), most frequent first; a null city counts 0."""
    return _by_area(road_events(spark, root))


def top_incident_locations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent (type, description, coordinates) groups with their rank."""
    counts = count_by(road_events(spark, root), LOCATION_KEYS, "event_type")
    return top(counts, TOP_N, ranked_order("event_count", LOCATION_KEYS))


def top_organizations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 organizations handling the most events, with their rank."""
    counts = count_by(road_events(spark, root), ["organization_name"], "organization_name")
    return top(counts, TOP_N, ranked_order("event_count", ["organization_name"]))


def top_incident_routes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent (type, facility, direction) groups with their rank."""
    counts = count_by(road_events(spark, root), ROUTE_KEYS, "event_type")
    return top(counts, TOP_N, ranked_order("event_count", ROUTE_KEYS))


def top_incident_areas(spark: SparkSession, root: str) -> DataFrame:
    """The 20 (city, county, state) areas with the most events, with their rank."""
    counts = count_by(road_events(spark, root), AREA_KEYS, "city")
    return top(counts, TOP_N, ranked_order("event_count", AREA_KEYS))


def recent_incident_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of the 20 latest days; the null day only if fewer real days exist."""
    events = road_events(spark, root)
    days = count_by(events.select(month_day_year("create_time").alias("day"), "create_time"), ["day"], "create_time")
    return top(days, TOP_N, [F.col("day").desc_nulls_last()])


def event_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event types exactly as stored (case and spaces significant), null included."""
    return distinct_values(road_events(spark, root), "event_type")


def event_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Event types grouped by their normalised form (lower case, outer white space removed).

    One row per normalised type with its raw spellings (sorted), how many
    there are and how many events use any of them; null types are left out.
    Shows which categories the exact-text reports split into several rows.
    """
    events = road_events(spark, root).where(F.col("event_type").isNotNull())
    norm = F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", ""))
    per_spelling = events.groupBy(norm.alias("event_type_normalized"), "event_type").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("event_type_normalized").agg(
        F.array_sort(F.collect_list("event_type")).alias("spellings"),
        F.count(F.lit(1)).cast("int").alias("spelling_count"),
        F.sum("n").alias("event_count"),
    )


def event_clearance_times(spark: SparkSession, root: str) -> DataFrame:
    """How long events stay open, per organization and event type: median and 90th percentile in seconds.

    Events without two readable times in order are counted as untimed.  The
    percentiles are exact durations of the group; partial aggregation counts
    each duration once per task, so a large group is never gathered row by row.
    """
    open_for = clock_seconds("close_time") - clock_seconds("create_time")
    events = road_events(spark, root).select("organization_name", "event_type", open_for.alias("seconds"))
    timed = events.withColumn("seconds", F.when(F.col("seconds") >= 0, F.col("seconds")))

    def duration(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY seconds)").cast("bigint")

    return timed.groupBy("organization_name", "event_type").agg(
        F.count("seconds").alias("timed_events"),
        F.count_if(F.col("seconds").isNull()).alias("untimed_events"),
        duration(0.5).alias("median_seconds"),
        duration(0.9).alias("p90_seconds"),
    )


def complete_road_events(spark: SparkSession, root: str) -> DataFrame:
    """Road events with every column present (no null, no NaN coordinate), unchanged."""
    return complete_rows(road_events(spark, root))


def road_event_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reporting job: read the feed once and write the five reports as Parquet tables.

    Returns one row per report with its name, folder and row count.  The feed
    is scanned once per report; each report reads only the columns it needs.
    """
    events = road_events(spark, root)
    out = work_dir(spark, "road_event_reports")
    reports = {
        "incidents_by_location": _by_location(events),
        "incidents_by_organization": _by_organization(events),
        "incidents_per_day": _per_day(events),
        "incidents_by_route": _by_route(events),
        "incidents_by_area": _by_area(events),
    }
    written = []
    for name, report in reports.items():
        path = f"{out}/{name}"
        write_parquet(report, path)
        written.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"))
    result = written[0]
    for w in written[1:]:
        result = result.unionByName(w)
    return result


# ---------------------------------------------------------------------------
# The same results in SQL over a table named road_events (test oracles).

INCIDENTS_BY_LOCATION_SQL = """
SELECT event_type, event_description, latitude, longitude, COUNT(event_type) AS event_count
FROM road_events
GROUP BY event_type, event_description, latitude, longitude
ORDER BY event_count DESC, event_type NULLS LAST, event_description NULLS LAST,
         latitude NULLS LAST, longitude NULLS LAST
"""

INCIDENTS_BY_ORGANIZATION_SQL = """
SELECT organization_name, COUNT(organization_name) AS event_count
FROM road_events
GROUP BY organization_name
ORDER BY event_count DESC, organization_name NULLS LAST
"""

_DAY_SQL = """
CASE WHEN regexp_matches(split_part(create_time, ' ', 1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
     THEN CAST(try_strptime(split_part(create_time, ' ', 1), '%m/%d/%Y') AS DATE) END
"""

INCIDENTS_PER_DAY_SQL = f"""
SELECT {_DAY_SQL} AS day, COUNT(create_time) AS event_count
FROM road_events
GROUP BY 1
ORDER BY day DESC NULLS LAST
"""

INCIDENTS_BY_ROUTE_SQL = """
SELECT event_type, facility_name, direction, COUNT(event_type) AS event_count
FROM road_events
GROUP BY event_type, facility_name, direction
ORDER BY event_count DESC, event_type NULLS LAST, facility_name NULLS LAST, direction NULLS LAST
"""

INCIDENTS_BY_AREA_SQL = """
SELECT city, county, state, COUNT(city) AS event_count
FROM road_events
GROUP BY city, county, state
ORDER BY event_count DESC, city NULLS LAST, county NULLS LAST, state NULLS LAST
"""


def _top_sql(report_sql: str, order: str, columns: str) -> str:
    return f"""
SELECT CAST(rank AS INTEGER) AS rank, {columns} FROM (
  SELECT row_number() OVER (ORDER BY {order}) AS rank, {columns}
  FROM ({report_sql}) AS report
) AS numbered
WHERE rank <= {TOP_N}
ORDER BY rank
"""


TOP_INCIDENT_LOCATIONS_SQL = _top_sql(
    INCIDENTS_BY_LOCATION_SQL,
    "event_count DESC, event_type NULLS LAST, event_description NULLS LAST, latitude NULLS LAST, longitude NULLS LAST",
    "event_type, event_description, latitude, longitude, event_count",
)
TOP_ORGANIZATIONS_SQL = _top_sql(
    INCIDENTS_BY_ORGANIZATION_SQL, "event_count DESC, organization_name NULLS LAST", "organization_name, event_count"
)
TOP_INCIDENT_ROUTES_SQL = _top_sql(
    INCIDENTS_BY_ROUTE_SQL,
    "event_count DESC, event_type NULLS LAST, facility_name NULLS LAST, direction NULLS LAST",
    "event_type, facility_name, direction, event_count",
)
TOP_INCIDENT_AREAS_SQL = _top_sql(
    INCIDENTS_BY_AREA_SQL,
    "event_count DESC, city NULLS LAST, county NULLS LAST, state NULLS LAST",
    "city, county, state, event_count",
)
RECENT_INCIDENT_DAYS_SQL = _top_sql(INCIDENTS_PER_DAY_SQL, "day DESC NULLS LAST", "day, event_count")

EVENT_TYPE_VALUES_SQL = "SELECT DISTINCT event_type FROM road_events"

EVENT_TYPE_VARIANTS_SQL = """
SELECT event_type_normalized, list_sort(list(event_type)) AS spellings,
       CAST(COUNT(*) AS INTEGER) AS spelling_count, SUM(n) AS event_count
FROM (
  SELECT lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS event_type_normalized, event_type,
         COUNT(*) AS n
  FROM road_events WHERE event_type IS NOT NULL
  GROUP BY 1, 2
) AS spellings
GROUP BY event_type_normalized
"""

COMPLETE_ROAD_EVENTS_SQL = """
SELECT * FROM road_events
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_description IS NOT NULL
  AND organization_name IS NOT NULL AND facility_name IS NOT NULL AND direction IS NOT NULL
  AND city IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL
  AND create_time IS NOT NULL AND close_time IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""

ORGANIZATION_TOTALS_SQL = f"""
SELECT organization_name, COUNT(*) AS total_events
FROM ({COMPLETE_ROAD_EVENTS_SQL}) AS complete
GROUP BY organization_name
"""

_CLOCK_SQL = """
CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]')
     THEN epoch(try_strptime(upper({c}), '%m/%d/%Y %I:%M:%S %p'))::BIGINT END
"""

EVENT_CLEARANCE_TIMES_SQL = f"""
WITH timed AS (
  SELECT organization_name, event_type, {_CLOCK_SQL.format(c="close_time")} - {_CLOCK_SQL.format(c="create_time")} AS seconds
  FROM road_events)
SELECT organization_name, event_type,
       COUNT(*) FILTER (WHERE seconds >= 0) AS timed_events,
       COUNT(*) FILTER (WHERE seconds IS NULL OR seconds < 0) AS untimed_events,
       quantile_disc(seconds, 0.5) FILTER (WHERE seconds >= 0) AS median_seconds,
       quantile_disc(seconds, 0.9) FILTER (WHERE seconds >= 0) AS p90_seconds
FROM timed
GROUP BY organization_name, event_type
"""
