"""Files read in small byte ranges against Python's own CSV and JSON readers. All texts are made up for the tests."""

import csv
import io
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcelspark.functions.json_text import split_object
from parcelspark.sources import ranges

FIELDS = st.text(alphabet=',"\n\\ aé日', max_size=6)


def placed(path, split, count):
    """The ranges of a file with what lies before each, as the Spark job hands them on."""
    size = path.stat().st_size
    rows = [{"path": str(path), "size": size, "start": a, "end": min(a + split, size)} for a in range(0, size, split)]
    with ranges._open(f"file://{path}") as file:
        yield file, rows, [count(file, r) for r in rows]


@given(st.lists(st.tuples(FIELDS, FIELDS), max_size=8), st.integers(1, 40), st.sampled_from(["\n", "\r\n"]), st.booleans())
@settings(deadline=None, max_examples=300, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_csv_records_of_all_ranges(tmp_path, rows, split, line_end, ends):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=line_end).writerows([("x", "y\ny"), *rows])
    path = tmp_path / "a.csv"
    path.write_bytes((out.getvalue() if ends else out.getvalue().removesuffix(line_end)).encode())
    for file, parts, quotes in placed(path, split, lambda f, r: ranges._read(f, r["start"], r["end"]).count(b'"')):
        text = b"".join(ranges._records(file, r | {"inside": sum(quotes[:i]) % 2 == 1}) for i, r in enumerate(parts))
        assert [tuple(r) for r in csv.reader(io.StringIO(text.decode(), newline=""))] == rows
        assert ranges._header(file) == ["x", "y\ny"]


VALUES = st.recursive(st.sampled_from(['"a"', '"}{"', '"\\""', '"\\\\"', "1.50", "1e3", "NaN", "null", '"é,"', "{}", "[ ]"]), lambda v: st.one_of(
    st.lists(v, max_size=3).map(lambda x: f"[{' , '.join(x)}]"), st.lists(v, max_size=3).map(
        lambda x: "{" + ",".join(f'"k{i}": {y}' for i, y in enumerate(x)) + " }")), max_leaves=6)


def members(path, split):
    found = []
    for file, parts, counts in placed(path, split, lambda f, r: ranges._count_marks(f, r).to_pylist()[0]):
        quotes = depth = solid = 0
        for part, count in zip(parts, counts, strict=True):
            found.append(ranges._members(file, part | {"quoted": quotes % 2, "depth": depth, "first": solid == 0}))
            depth += count["inside" if quotes % 2 else "outside"]
            quotes += count["quotes"]
            solid += count["solid"]
        if quotes % 2 or depth:
            return None
    return None if None in found else [m for part in found for m in part]


@given(st.lists(VALUES, max_size=5), st.integers(1, 60))
@settings(deadline=None, max_examples=300, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_json_members_of_all_ranges(tmp_path, values, split):
    text = " {" + " ,\n".join(f'"R\\"{i}" : {v}' for i, v in enumerate(values)) + "} \n"
    path = tmp_path / "a.json"
    path.write_text(text)
    want = [(f'R"{i}', v) for i, v in enumerate(values)]
    assert members(path, split) == want == split_object(text)


@given(st.text(alphabet='{}[]",:1 \\a', max_size=14), st.integers(1, 20))
@settings(deadline=None, max_examples=500, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_only_whole_json_objects_are_read(tmp_path, text, split):
    text = f'{{"a":{text}'
    path = tmp_path / "a.json"
    path.write_text(text)
    try:
        valid = isinstance(json.loads(text), dict)
    except ValueError:
        valid = False
    assert (members(path, split) is not None) == valid == (split_object(text) is not None)


@pytest.mark.parametrize("split", [5, 1 << 20])
def test_files_with_other_column_orders(spark, tmp_path, split):
    (tmp_path / "a.csv").write_text('b,a\n"two\nlines",NA\n,"say ""hi"""\n')
    (tmp_path / "b.csv").write_text("﻿a,more,b\n 1 ,x,null\n")
    found = sorted(tuple(r) for r in ranges.read_csv(spark, str(tmp_path), ["a", "b"], split).collect())
    assert found == [(" 1 ", "null"), ("NA", "two\nlines"), ('say "hi"', "")]
    with pytest.raises(Exception, match="missing required columns: c"):
        ranges.read_csv(spark, str(tmp_path), ["a", "c"], split).collect()


@pytest.mark.parametrize("split", [3, 1 << 20])
def test_unreadable_json_files_are_named(spark, tmp_path, split):
    for name, text in {"good": '{"R1": {"x": 1.50}, "R2": {}}', "cut": '{"R3": {"x": 1}, "R4": {"x"', "empty": "",
                       "list": "[1, 2]", "two": '{"R5": {}} {"R6": {}}'}.items():
        (tmp_path / f"{name}.json").write_text(text)
    rows = ranges.read_json_members(spark, str(tmp_path), split).collect()
    assert sorted((r.key, r.value) for r in rows if r.key) == [("R1", '{"x": 1.50}'), ("R2", "{}")]
    assert sorted(r.path.rsplit("/")[-1] for r in rows if r.key is None) == ["cut.json", "list.json", "two.json"]
