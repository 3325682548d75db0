"""Defaults shared by the jobs: thresholds, word lists and fixed instants.

Every operator takes its constants as parameters; the values here are the
defaults a caller gets when it passes nothing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

UTC = _dt.timezone.utc

# The instant that replaces "now" in every time-relative rule.
DEFAULT_AS_OF = _dt.datetime(2024, 6, 30, 12, 0, 0, tzinfo=UTC)
DEFAULT_AS_OF_DATE = _dt.date(2024, 6, 30)

# The in-house carrier.
OWN_CARRIER = "OWNFLEET"

# Supply-chain disruption words, matched as case-insensitive substrings of a title.
DISRUPTION_KEYWORDS = (
    "accident", "fire", "strike", "closure", "disruption",
    "outage", "collapse", "flood", "tornado", "blizzard",
)

# US federal holidays of 2024.
US_HOLIDAYS_2024 = (
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19", "2024-07-04",
    "2024-09-02", "2024-10-14", "2024-11-11", "2024-11-28", "2024-12-25",
)

# The 50 US state codes and DC.
US_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC",
)

# Weather severity on the model scale; the alert scale is one higher and 1 for anything else.
MODEL_SEVERITY = {"Minor": 1, "Moderate": 2, "Severe": 3, "Extreme": 4}
ALERT_SEVERITY = {"Minor": 2, "Moderate": 3, "Severe": 4, "Extreme": 5}

# Model feature columns: 18 numeric and 6 categorical, in this order.
NUMERIC_FEATURES = (
    "delivery_cost", "order_quantity", "customer_churn_risk_score",
    "customer_past_return_rate_for_delayed_items", "destination_latitude", "destination_longitude",
    "is_severe_weather_alert", "weather_severity_score", "is_supply_chain_news_alert",
    "news_disruption_score", "incident_present", "duration_in_traffic_seconds",
    "distance_km_traffic", "is_us_holiday", "distance_to_nearest_fc_km",
    "order_month", "order_day_of_week", "order_hour_of_day",
)
CATEGORICAL_FEATURES = (
    "is_prime_member", "carrier", "destination_state_code", "destination_city",
    "customer_lifetime_value_tier", "order_is_gift_purchase",
)

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Thresholds:
    """Bounds used by the finding and alert rules."""

    on_time_error: float = 0.85
    carrier_cost_warning: float = 12.0
    city_on_time_error: float = 0.80
    carrier_switch_gap: float = 2.0
    high_cost_order: float = 10.0
    high_cost_share_pct: float = 10.0
    service_gap: float = 1.0
    dispatch_carrier_cost: float = 10.0
    dispatch_city_cost: float = 8.0
    cost_drift: float = 0.5
    low_daily_volume: float = 100.0
    weather_alert_min: int = 3
    weather_alert_error: int = 4
    news_alert_min_score: int = 4
    predicted_share: float = 0.5
    far_facility_km: float = 500.0
    poor_coverage_km: float = 200.0
    long_route_km: float = 500.0
    long_route_hours: float = 8.0
    slow_route_kmh: float = 40.0
    detour_ratio: float = 1.3
    keywords: tuple = field(default=DISRUPTION_KEYWORDS)


DEFAULT_THRESHOLDS = Thresholds()
