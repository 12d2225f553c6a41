"""Delivered text files: exact round trips and column profiles."""

from __future__ import annotations

import pytest

from quarry.plans.delivered_files import delivered_files_profile, profile
from quarry.session import work_dir
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import read_exact, read_table

# Made up for the test: everything that could be mistaken for a delimiter, quote, null or line end.
TEXTS = [
    None, "", " ", " a ", "\t", ",", '"', '""', "a\"b", "\\", "a\\", '\\"', "a\nb", "\n", "\r", "a\r\nb", "a\r", "\r\n", "#x",
    "null", "NULL", "\\N", "é 漢 😀", "'", "a\tb,c\"d\\e\n", " ", " x", "NaN", '",', '"\n"', "x\"", "\ttab first",
]


@pytest.mark.parametrize("sep,header", [("\t", True), (",", False)])
def test_every_value_comes_back(spark, sep, header):
    schema = "n bigint, a string, x double, b string"
    rows = [(i if i % 5 else None, a, [None, 0.1, float("inf"), -1e-300][i % 4], TEXTS[-i]) for i, a in enumerate(TEXTS)]
    rows += [(None, None, None, None), rows[3]]
    path = work_dir(spark, "exact-text")
    write_delimited(spark.createDataFrame(rows, schema).repartition(3), path, sep, header)
    found = [tuple(r) for r in read_exact(spark, path, schema, sep, header).collect()]
    assert sorted(found, key=repr) == sorted(rows, key=repr)


def test_profile_counts(spark):
    df = spark.createDataFrame([(1, ""), (1, None), (2, "a"), (2, "A")], "n int, t string")
    assert [tuple(r) for r in profile(df, "f").collect()] == [("f", 1, "n", "int", 4, 0, 2), ("f", 2, "t", "string", 4, 1, 3)]


def test_delivered_tables_are_profiled(spark, sf0001):
    folder = work_dir(spark, "delivered")
    tables = {name: read_table(spark, sf0001, name) for name in ("ratings", "movies")}
    for name, df in tables.items():
        write_delimited(df, f"{folder}/{name}", sep="\t")
    points = spark.createDataFrame([(1, 1.5, None), (1, 1.5, None)], "dr_number bigint, lat double, lon double")
    write_delimited(points, f"{folder}/crime_points", header=False)
    tables["crime_points"] = points
    expected = [tuple(r) for name, df in tables.items() for r in profile(df, name).collect()]
    assert [tuple(r) for r in delivered_files_profile(spark, folder).collect()] == expected
