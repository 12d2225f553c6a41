"""Readers, writers and preparation operators: round trips and edge cases."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions.coordinates import shortest_decimal
from quarry.functions.messages import encode_point_line
from quarry.operators.prepare import (
    clean_points,
    conform,
    dense_sequence,
    enrich,
    flatten_ranked,
    project,
    remove_text,
    split_into,
    to_double,
    where_any,
    where_key,
)
from quarry.sources import as_json, literal_table, query, read_delimited, read_table, write_csv, write_json


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-io-")


def test_csv_round_trip_with_awkward_text(spark):
    rows = [(1, "plain", 1.5), (2, "comma, inside", None), (3, 'quote " inside', -0.25), (4, None, 0.0)]
    df = spark.createDataFrame(rows, "id long, `Location ` string, x double")
    path = os.path.join(_fresh(), "out")
    write_csv(df, path)
    back = read_delimited(spark, path, schema="id long, `Location ` string, x double")
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_delimited(spark, path)
    assert inferred.columns == ["id", "Location ", "x"]
    assert dict(inferred.dtypes)["x"] == "double"


def test_tab_separated_and_headerless(spark):
    folder = _fresh()
    # Both files are made up for the test.
    with open(os.path.join(folder, "movies.dat"), "w") as f:
        f.write("id\ttitle\n1\tToy Story (1995)\n2\tJumanji, the game\n")
    with open(os.path.join(folder, "batch.txt"), "w") as f:
        f.write("7,34.05,-118.25\n8,,\n")
    tsv = read_delimited(spark, os.path.join(folder, "movies.dat"), sep="\t")
    assert [tuple(r) for r in tsv.orderBy("id").collect()] == [(1, "Toy Story (1995)"), (2, "Jumanji, the game")]
    plain = read_delimited(spark, os.path.join(folder, "batch.txt"), schema="a long, b double, c double", header=False,
                           names=["dr_number", "lat", "lon"])
    assert [tuple(r) for r in plain.orderBy("dr_number").collect()] == [(7, 34.05, -118.25), (8, None, None)]


def test_json_records(spark):
    df = spark.createDataFrame([(1, "é title", [1, 2])], "id long, title string, xs array<int>")
    assert json.loads(as_json(df).first()[0]) == {"id": 1, "title": "é title", "xs": [1, 2]}
    path = os.path.join(_fresh(), "json")
    write_json(df, path)
    assert spark.read.json(path).first()["title"] == "é title"


def test_query_binds_parameters_and_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id long, k string")
    got = query(spark, "SELECT id FROM {t} WHERE k = :k AND id > :low", {"t": df}, {"k": "a", "low": 1})
    assert [r.id for r in got.collect()] == [3]


def test_projection_and_filters(spark):
    df = spark.createDataFrame([(1, "x", "2.5"), (2, "y", "bad")], "`DR Number` long, `Location ` string, v string")
    assert project(df, {"DR Number": "id", "Location ": "loc"}).columns == ["id", "loc"]
    assert project(df, ["Location "]).columns == ["Location "]
    assert [r.v for r in to_double(df, ["v"]).collect()] == [2.5, None]
    assert where_key(df, "DR Number", 2).count() == 1
    assert where_any(df, "DR Number", [1, 2, 3]).count() == 2
    assert conform(df, {"v": "value"}, ["Location "]).columns == ["DR Number", "value"]


def test_split_remove_and_flatten(spark):
    df = spark.createDataFrame([("(1.5, 2.5)",), ("3",)], "loc string")
    split = split_into(remove_text(remove_text(df, "loc", "("), "loc", ")"), "loc", ",", ["a", "b"])
    assert [(r.a, r.b) for r in split.collect()] == [("1.5", " 2.5"), ("3", None)]
    nested = spark.createDataFrame([(7, [(10, 0.9), (11, 0.5)])], "user_id long, recs array<struct<item_id:int,rating:float>>")
    flat = flatten_ranked(nested, "recs", keep=["user_id"])
    assert [tuple(r) for r in flat.collect()] == [(7, 1, 10, 0.8999999761581421), (7, 2, 11, 0.5)]


def test_enrich_drops_unmatched(spark):
    facts = spark.createDataFrame([(1, 10), (2, 99)], "user_id long, movie_id long")
    dim = spark.createDataFrame([(10, "t")], "movie_id long, title string")
    assert [tuple(r) for r in enrich(facts, dim, "movie_id").collect()] == [(10, 1, "t")]


def test_literal_table(spark):
    df = literal_table(spark, [("p1", ["a", "b"])], "id string, items array<string>")
    assert df.first()["items"] == ["a", "b"]


def test_dense_sequence_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("x")).repartition(7)
    numbered = dense_sequence(df, [F.col("x").asc()], "seq").collect()
    assert sorted((r.seq, r.x) for r in numbered) == [(i, i) for i in range(5000)]


def test_shortest_decimal_and_message_encoding(spark):
    df = spark.createDataFrame([(40.391, -74.5, 0.0), (1e-5, 12345678.0, None)], "a double, b double, c double")
    texts = [[r[0], r[1], r[2]] for r in df.select(*[shortest_decimal(F.col(c)) for c in "abc"]).collect()]
    assert texts == [["40.391", "-74.5", "0.0"], ["0.00001", "12345678.0", None]]
    line = df.select(encode_point_line(F.lit(7).cast("long"), F.col("a"), F.col("c"))).first()[0]
    assert line == '"7,40.391,0.0\\n"'


def test_clean_points_keeps_amended_locations(spark):
    df = spark.createDataFrame([(1, "(1.0, 2.0)"), (1, "(1.5, 2.0)"), (1, "(1.0, 2.0)")], "id long, loc string")
    assert clean_points(df, "id", "loc").count() == 2


def test_read_table_uses_declared_schema(spark, sf001):
    df = read_table(spark, sf001, "crime_messages")
    assert dict(df.dtypes)["value"] == "binary"


def test_shortest_decimal_round_trips_across_magnitudes(spark):
    import random

    rng = random.Random(1)
    values = [rng.uniform(1, 10) * 10**e * rng.choice([1, -1]) for e in range(-12, 12) for _ in range(20)]
    values += [0.0, 1e-5, 1.2345678901234567e-5, 1e7, 2e-3, 1.7976931348623157e308, 123456789012345678.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", shortest_decimal(F.col("x")).alias("s")).collect():
        assert float(r.s) == r.x
        assert "e" not in r.s.lower() and "." in r.s
        digits = r.s.replace("-", "").replace(".", "").strip("0")
        assert digits == repr(r.x).lower().split("e")[0].replace("-", "").replace(".", "").strip("0")


def test_header_check_rejects_a_mismatched_file(spark):
    import pytest

    path = os.path.join(_fresh(), "points")
    spark.createDataFrame([(1, 2.0, 3.0)], "dr_number long, lon double, lat double").write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_delimited(spark, path, schema="dr_number long, lat double, lon double", check_header=True).collect()
    ok = read_delimited(spark, path, schema="dr_number long, lon double, lat double", check_header=True)
    assert ok.first().lon == 2.0
