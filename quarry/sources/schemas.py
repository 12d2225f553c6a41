"""Explicit schemas of the input tables, so no read has to infer types.

Each schema is written in Spark DDL, column order as stored.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Traffic events from a road-information feed; times are month/day/year text.
ROAD_EVENTS = (
    "event_id bigint, event_type string, event_description string, organization_name string, "
    "facility_name string, direction string, city string, county string, state string, "
    "create_time string, close_time string, latitude double, longitude double"
)

# Retail invoice lines, one row per line; cancellations carry a C prefix.
INVOICE_LINES = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id bigint, country string"
)

# Movie catalogue: id, title and nineteen descriptive attributes.
MOVIES = (
    "movie_id bigint, title string, imdb_id string, spanish_title string, imdb_picture_url string, "
    "year int, rt_id string, rt_all_critics_rating double, rt_all_critics_num_reviews int, "
    "rt_all_critics_num_fresh int, rt_all_critics_num_rotten int, rt_all_critics_score int, "
    "rt_top_critics_rating double, rt_top_critics_num_reviews int, rt_top_critics_num_fresh int, "
    "rt_top_critics_num_rotten int, rt_top_critics_score int, rt_audience_rating double, "
    "rt_audience_num_ratings int, rt_audience_score int, rt_picture_url string"
)

# Explicit movie ratings; timestamp is epoch milliseconds.
RATINGS = "user_id bigint, movie_id bigint, rating double, timestamp bigint"

# Crime reports with a "(lat, lon)" text location.
CRIME_REPORTS = (
    "dr_number bigint, date_reported string, date_occurred string, time_occurred int, "
    "area_id int, area_name string, reporting_district int, crime_code int, "
    "crime_code_description string, mo_codes string, victim_age int, victim_sex string, "
    "premise_description string, weapon_description string, status_code string, "
    "status_description string, address string, location string"
)

# Messages of a topic as a broker delivers them (the Kafka source's row shape).
TOPIC_MESSAGES = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "timestamp timestamp, timestamp_type int"
)

# New shopping carts to complete with association rules.
CART_PROBES = "probe_id string, items array<string>"

# Requests to the recommender: a user, a movie and a list length.
RATING_REQUESTS = "request_id bigint, user_id bigint, movie_id bigint, list_size int"

# Lookups of a crime record in a numbered count batch.
POINT_LOOKUPS = "lookup_id bigint, batch_no int, dr_number bigint"

TABLE_SCHEMAS: dict[str, str] = {
    "road_events": ROAD_EVENTS,
    "invoice_lines": INVOICE_LINES,
    "movies": MOVIES,
    "ratings": RATINGS,
    "crime_reports": CRIME_REPORTS,
    "crime_messages": TOPIC_MESSAGES,
    "cart_probes": CART_PROBES,
    "rating_requests": RATING_REQUESTS,
    "point_lookups": POINT_LOOKUPS,
}


def schema_of(name: str) -> StructType:
    """The StructType of a known table."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])
