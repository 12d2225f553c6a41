"""Road-event reports against SQL over the same tables, plus small hand-made cases."""

from __future__ import annotations

import datetime

import pytest
from oracle_compare import assert_same_rows, duck_for

from quarry.functions.dates import month_day_year
from quarry.operators.reports import count_by
from quarry.plans import road_reports as rr

CASES = [
    (rr.incidents_by_location, rr.INCIDENTS_BY_LOCATION_SQL),
    (rr.incidents_by_organization, rr.INCIDENTS_BY_ORGANIZATION_SQL),
    (rr.incidents_per_day, rr.INCIDENTS_PER_DAY_SQL),
    (rr.incidents_by_route, rr.INCIDENTS_BY_ROUTE_SQL),
    (rr.incidents_by_area, rr.INCIDENTS_BY_AREA_SQL),
    (rr.top_incident_locations, rr.TOP_INCIDENT_LOCATIONS_SQL),
    (rr.top_organizations, rr.TOP_ORGANIZATIONS_SQL),
    (rr.top_incident_routes, rr.TOP_INCIDENT_ROUTES_SQL),
    (rr.top_incident_areas, rr.TOP_INCIDENT_AREAS_SQL),
    (rr.recent_incident_days, rr.RECENT_INCIDENT_DAYS_SQL),
    (rr.event_type_values, rr.EVENT_TYPE_VALUES_SQL),
    (rr.complete_road_events, rr.COMPLETE_ROAD_EVENTS_SQL),
    (rr.event_type_variants, rr.EVENT_TYPE_VARIANTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_reports_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_for(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_reports_match_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck_for(odd), sql)


@pytest.mark.parametrize(
    "query,sql",
    [(rr.incidents_by_organization, rr.INCIDENTS_BY_ORGANIZATION_SQL), (rr.top_incident_areas, rr.TOP_INCIDENT_AREAS_SQL),
     (rr.recent_incident_days, rr.RECENT_INCIDENT_DAYS_SQL)],
)
def test_report_order(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_for(sf001), sql, ordered=True)


def test_null_group_counts_zero(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "organization_name string")
    got = {r[0]: r[1] for r in count_by(df, ["organization_name"], "organization_name").collect()}
    assert got == {"x": 2, "y": 1, None: 0}


def test_month_day_year(spark):
    df = spark.createDataFrame(
        [("03/15/2019 01:02:03 PM",), ("02/30/2019",), ("junk",), ("1/5/2019 7:00",), ("2016-05-04T10:15:00",), ("",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(month_day_year("t")).collect()]
    assert got == [datetime.date(2019, 3, 15), None, None, datetime.date(2019, 1, 5), None, None, None]


def test_top_has_at_most_twenty_ranked_rows(spark, sf001):
    got = rr.top_organizations(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert len(got) <= 20
    counts = [r["event_count"] for r in got]
    assert counts == sorted(counts, reverse=True)


def test_road_event_reports_writes_five_tables(spark, sf001):
    rows = {r["report"]: r["rows"] for r in rr.road_event_reports(spark, sf001).collect()}
    assert set(rows) == {
        "incidents_by_location", "incidents_by_organization", "incidents_per_day",
        "incidents_by_route", "incidents_by_area",
    }
    assert rows["incidents_by_organization"] == rr.incidents_by_organization(spark, sf001).count()


def test_complete_rows_drop_nan(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0), (3, None)], "id long, x double")
    from quarry.operators.prepare import complete_rows

    assert [r.id for r in complete_rows(df).collect()] == [2]


def test_event_type_variants_small_case(spark):
    import os
    import tempfile

    from quarry.sources.schemas import schema_of

    # Spellings made up for the test.
    types = ["Accident", "accident ", "accident", "  ACCIDENT", "fire", None, "accident"]
    fields = schema_of("road_events").fieldNames()
    rows = [tuple([i, t] + [None] * (len(fields) - 2)) for i, t in enumerate(types)]
    root = tempfile.mkdtemp(prefix="run-variants-")
    spark.createDataFrame(rows, schema_of("road_events")).write.parquet(os.path.join(root, "road_events.parquet"))
    got = {r.event_type_normalized: (r.spellings, r.spelling_count, r.event_count)
           for r in rr.event_type_variants(spark, root).collect()}
    assert got == {
        "accident": (["  ACCIDENT", "Accident", "accident", "accident "], 4, 5),
        "fire": (["fire"], 1, 1),
    }
