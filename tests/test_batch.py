"""The nightly batch, the report on its kind of model, and reports narrowed to a scope."""

import shutil

import pytest
from pyspark.sql import functions as F

from parcelspark.plans import insights, service
from parcelspark.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_reports_keep_to_their_scope(spark, small):
    s = read_table(spark, small, "shipments")
    city = s.where("destination_city is not null").agg(F.min("destination_city")).first()[0]
    scope = dict(date_from="2024-01-01", date_to="2024-06-30", city=city)
    inside = s.where((F.col("destination_city") == city) & F.col("order_date").between("2024-01-01", "2024-06-30"))
    found = service.delivery_performance(spark, small, **scope).where("level = 'overall'").first()
    assert (found.orders if found else 0) == inside.count()
    assert {r.value for r in insights.value_frequencies(spark, small, **scope).collect()} <= {city}
