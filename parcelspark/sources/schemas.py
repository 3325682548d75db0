"""Declared schemas of the stored tables.

Each table is read with its declared columns and types; a missing column is
an error that names it. The schemas are DDL strings so they read like the
table documentation.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

SHIPMENTS = (
    "order_id string, customer_id string, order_date date, is_prime_member boolean, "
    "expected_delivery_date date, actual_delivery_date date, delivery_status string, carrier string, "
    "delivery_cost double, product_id string, order_quantity int, price_usd double, "
    "line_item_total_usd double, destination_zip_code string, destination_city string, "
    "destination_state_code string, destination_latitude double, destination_longitude double, "
    "customer_lifetime_value_tier string, customer_churn_risk_score int, order_is_gift_purchase boolean, "
    "customer_past_return_rate_for_delayed_items double"
)

ROUTE_OPS = (
    "route_id string, order_date date, city string, station_code string, route_score string, "
    "origin_latitude double, origin_longitude double, vehicle_capacity_cm3 double, num_deliveries int, "
    "total_calculated_volume_cm3 double, actual_route_duration_hours double, actual_route_distance_km double"
)

PURCHASES_RAW = (
    "order_date string, purchase_price_per_unit string, quantity string, shipping_address_state string, "
    "title string, product_code string, category string, survey_response_id string"
)

ROUTE_DOCUMENTS = "source string, kind string, route_id string, body string"

FEED_PAYLOADS = (
    "payload_id bigint, feed string, origin string, destination string, state string, "
    "fetched_at timestamp, body string"
)

WEATHER_ALERTS = (
    "alert_id bigint, city string, state string, event string, severity string, description string, "
    "start_ts timestamp, end_ts timestamp, source_api string"
)

NEWS_ALERTS = (
    "news_id bigint, title string, source string, published_at timestamp, url string, source_api string, "
    "city string, score int"
)

TRAFFIC_LANES = (
    "lane_id bigint, origin_city string, destination_city string, duration_in_traffic_seconds bigint, "
    "distance_km double, incident_present int, source_api string"
)

SCORE_REQUESTS = "request_id bigint, received_at timestamp, body string"

CITIES = "city string, state string, lat double, lon double"
FACILITIES = "fc_id string, position int, lat double, lon double"
ZIP_CODES = "position bigint, zip string, city string, state_id string"

TABLES: dict[str, str] = {
    "shipments": SHIPMENTS,
    "route_ops": ROUTE_OPS,
    "purchases_raw": PURCHASES_RAW,
    "route_documents": ROUTE_DOCUMENTS,
    "feed_payloads": FEED_PAYLOADS,
    "weather_alerts": WEATHER_ALERTS,
    "news_alerts": NEWS_ALERTS,
    "traffic_lanes": TRAFFIC_LANES,
    "score_requests": SCORE_REQUESTS,
    "cities": CITIES,
    "facilities": FACILITIES,
    "zip_codes": ZIP_CODES,
}

# Tables whose absence acts as an empty table: a feed that was not polled.
OPTIONAL_TABLES = frozenset({"weather_alerts", "news_alerts", "traffic_lanes"})


def struct(ddl: str) -> StructType:
    """The StructType of a DDL column list."""
    return _parse_datatype_string(ddl)


def schema_of(table: str) -> StructType:
    return struct(TABLES[table])
