"""Features as known when an order was placed, models tested on later months, and reports from daily totals."""

import datetime as dt
import json
import os
import threading

import pytest
from pyspark.sql import functions as F
from parcelspark.operators import cube
from parcelspark.operators.shipments import filter_scope


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scope", [{}, {"date_from": "2024-02-10", "date_to": "2024-04-05"}, {"city": "Oakmere", "date_to": "2024-03-01"}])
def test_reports_from_daily_totals(spark, sf001, scope):
    shipments = spark.read.parquet(os.path.join(sf001, "shipments.parquet"))
    totals = cube.delivery_cube(shipments)
    part = filter_scope(shipments, **scope)
    got = cube.cube_summary(filter_scope(totals, **scope)).first()
    want = part.agg(F.count("*"), 100 * F.avg((F.coalesce(F.col("delivery_status"), F.lit("")) == "On-Time").cast("int")),
                    F.avg("delivery_cost"), F.avg(F.datediff("actual_delivery_date", "order_date"))).first()
    assert tuple(got) == pytest.approx(tuple(want)) and got.orders > 0
