"""File and database edges: typed CSV, keyed JSON documents, CSV folders per city, reporting tables."""

import os

import pytest

from parcelspark.sources import files
from parcelspark.sources.tables import MissingColumnsError, conform


def test_typed_csv_quotes_and_bad_values(spark, tmp_path):
    # Rows made up for the test: a quoted comma, doubled quotes, an impossible date and a bad number.
    p = tmp_path / "orders.csv"
    p.write_text('order_id,order_date,delivery_cost,note\n'
                 '"A,1",2024-01-05,4.5,"he said ""hi"""\n'
                 'B2,2024-02-30,abc,plain\n'
                 'C3,,7,\n')
    df = files.read_typed_csv(spark, str(p), "order_id string, order_date date, delivery_cost double, note string")
    rows = sorted(df.collect())
    assert rows[0].order_id == "A,1" and str(rows[0].order_date) == "2024-01-05" and rows[0].note == 'he said "hi"'
    assert rows[1].order_date is None and rows[1].delivery_cost is None
    assert rows[2].order_date is None and rows[2].delivery_cost == 7.0


def test_typed_csv_names_missing_columns(spark, tmp_path):
    p = tmp_path / "x.csv"
    p.write_text("a\n1\n")
    with pytest.raises(ValueError, match="b"):
        files.read_typed_csv(spark, str(p), "a int, b string")


def test_conform_names_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "order_id int")
    with pytest.raises(MissingColumnsError, match="carrier"):
        conform(df, "order_id string, carrier string", "shipments")


def test_keyed_json_documents(spark, tmp_path):
    # Documents made up for the test, one of them deliberately truncated and one empty.
    d = tmp_path / "docs"
    d.mkdir()
    (d / "a.json").write_text('{"R1": {"city": "X", "stops": {"A": 1}}, "R2": {"city": "Y"}}')
    (d / "b.json").write_text('{"R3": {"city": "Z"}')
    (d / "c.json").write_text('')
    df = files.read_keyed_json(spark, str(d))
    rows = {r.route_id: r.body for r in df.collect()}
    assert set(rows) == {"R1", "R2"}
    assert '"city":"X"' in rows["R1"].replace(" ", "")


def test_csv_folder_per_city(spark, tmp_path):
    df = spark.createDataFrame([("X", "r1", 1.0), ("X", "r2", 2.0), ("Y", "r3", 3.0)], "city string, route_id string, v double")
    out = files.write_csv_by(df, str(tmp_path / "by_city"), "city")
    folders = sorted(x for x in os.listdir(out) if x.startswith("city="))
    assert folders == ["city=X", "city=Y"]
    back = spark.read.option("header", True).schema("route_id string, v double, city string").csv(out)
    assert back.count() == 3


def test_route_records_lines_and_documents(spark, tmp_path):
    lines = tmp_path / "lines.jsonl"
    lines.write_text('{"route_id": "R1", "city": "X"}\n{"RouteID": "R2"}\nnot json\n{"city": "Y"}\n')
    rows = sorted((r.route_id or "", r.body) for r in files.read_route_records(spark, str(lines)).collect())
    assert [r[0] for r in rows] == ["", "R1", "R2"]
    doc = tmp_path / "doc.json"
    doc.write_text('[{"route_id": "R3"}, {"RouteID": "R4", "city": "Z"}]')
    ids = sorted(r.route_id for r in files.read_route_records(spark, str(doc), multi_line=True).collect())
    assert ids == ["R3", "R4"]
