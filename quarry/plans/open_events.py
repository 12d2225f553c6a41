"""How many road events each organization has open at the same time.

``ORGANIZATION_OPEN_LOAD_SQL`` states the same result in SQL over a table
``road_events``, as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import clock_seconds
from quarry.plans.road_reports import road_events
from quarry.session import cut_lineage

# Jobs this module offers, by name.
JOBS = ["organization_open_load"]

DAY = 86400


def organization_open_load(spark: SparkSession, root: str) -> DataFrame:
    """Per organization, the time with one event open and with several, the most open at once, and when that first was.

    An opening adds one and a closing takes one away, so the number open is a running sum over
    time.  It runs over days first and then within each day, so no task needs all
    events of a large organization.
    """
    events = (
        road_events(spark, root)
        .select("event_id", F.struct("organization_name").alias("organization"), clock_seconds("create_time").alias("opened"), clock_seconds("close_time").alias("closed"))
        .where("closed > opened")
        .distinct()
    )
    changes = F.explode(F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")), F.struct(F.col("closed").alias("at"), F.lit(-1).alias("change"))))
    moments = events.select("organization", changes.alias("moment")).groupBy("organization", "moment.at").agg(F.sum("moment.change").alias("change"))
    moments = cut_lineage(moments.withColumn("day", F.floor(F.col("at") / DAY)), "event_changes")
    days = moments.groupBy("organization", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    by_day = Window.partitionBy("organization").orderBy("day")
    before = F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("organization", "day", before.alias("before"), F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy("organization", "day").orderBy("at")
    # An organization is a struct, which is never null, so that events without one are joined too.
    running = moments.join(days, ["organization", "day"]).select(
        "organization",
        "at",
        (F.col("before") + F.sum("change").over(within)).alias("open"),
        (F.coalesce(F.lead("at").over(within), F.col("next_day"), F.col("at")) - F.col("at")).alias("seconds"),
    )
    most = F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak")
    loads = running.groupBy("organization").agg(
        F.coalesce(F.sum(F.when(F.col("open") > 0, F.col("seconds"))), F.lit(0)).alias("open_seconds"),
        F.coalesce(F.sum(F.when(F.col("open") > 1, F.col("seconds"))), F.lit(0)).alias("overlap_seconds"),
        most,
    )
    # A time without a zone, as the clock times are.
    start = F.expr("cast(timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, -peak.earliest) as string)")
    return loads.select(
        "organization.organization_name", "open_seconds", "overlap_seconds", F.col("peak.open").alias("peak_open"), start.alias("peak_start")
    )


_TIME = "TRY_STRPTIME(CASE WHEN regexp_full_match({0}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]') THEN upper({0}) END, '%m/%d/%Y %I:%M:%S %p')"

ORGANIZATION_OPEN_LOAD_SQL = f"""
WITH events AS (
    SELECT DISTINCT event_id, organization_name, {_TIME.format('create_time')} AS opened, {_TIME.format('close_time')} AS closed
    FROM road_events),
moments AS (
    SELECT organization_name, moment, sum(change) AS change
    FROM (SELECT organization_name, opened AS moment, 1 AS change FROM events WHERE closed > opened
          UNION ALL SELECT organization_name, closed, -1 FROM events WHERE closed > opened)
    GROUP BY ALL),
running AS (
    SELECT organization_name, moment, sum(change) OVER w AS open, epoch(lead(moment) OVER w) - epoch(moment) AS seconds
    FROM moments WINDOW w AS (PARTITION BY organization_name ORDER BY moment))
SELECT organization_name, CAST(sum(seconds) FILTER (open > 0) AS BIGINT) AS open_seconds,
       CAST(coalesce(sum(seconds) FILTER (open > 1), 0) AS BIGINT) AS overlap_seconds,
       CAST(max(open) AS BIGINT) AS peak_open, strftime(arg_max(moment, (open, -epoch(moment))), '%Y-%m-%d %H:%M:%S') AS peak_start
FROM running GROUP BY organization_name
"""
