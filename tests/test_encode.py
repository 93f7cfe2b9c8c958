"""Encoders: indicator names from data, NULL handling, first-appearance codes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relfeat.operators.encode import apply_codes, category_dictionary, factorize, one_hot
from relfeat.operators.ordering import number_rows
from relfeat.operators.rollup import rollup


def test_all_null_column(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, c string")
    assert one_hot(df, ["c"]).columns == ["k", "c"]
    df = df.withColumn("_pos", F.col("k"))
    coded, dictionary = factorize(df, ["c"], ["_pos"])
    assert dictionary.count() == 0
    assert [r.c for r in coded.collect()] == [-1, -1]


def test_awkward_values_keep_their_names(spark):
    values = ["a.b", "c,d", "e f", "g`h", "it's"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(9, None)],
                               "k long, c string")
    out = one_hot(df, ["c"], {"c": "p_"})
    assert out.columns[2:] == ["p__" + v for v in sorted(values)]
    row = out.where(F.col("k") == 9).collect()[0]
    assert all(row[n] == 0 for n in out.columns[2:])
    shares = rollup(df.withColumn("g", F.lit(1)), "g", categories={"c": "p_"}).collect()[0]
    assert shares["p__a.b"] == pytest.approx(1 / 6)


def test_case_clash_raises(spark):
    df = spark.createDataFrame([(1, "Yes"), (2, "yes")], "k long, c string")
    with pytest.raises(ValueError):
        one_hot(df, ["c"])


def test_first_appearance_codes(spark):
    rows = [(5, "b"), (1, "a"), (3, None), (2, "b"), (4, "c"), (6, "A")]
    df = spark.createDataFrame(rows, "pos long, c string").repartition(3)
    coded, dictionary = factorize(df, ["c"], ["pos"])
    codes = {r.value: r.code for r in dictionary.collect()}
    assert codes == {"a": 0, "b": 1, "c": 2, "A": 3}
    got = {r.pos: r.c for r in coded.collect()}
    assert got == {1: 0, 2: 1, 3: -1, 4: 2, 5: 1, 6: 3}


def test_large_dictionary_path(spark):
    """The dictionary is numbered in order of first appearance by a distributed sort."""
    df = spark.range(3000).select(F.col("id").alias("pos"),
                                  F.concat(F.lit("v"), (2999 - F.col("id")).cast("string")).alias("c"))
    small = {r.value: r.code for r in category_dictionary(df, ["c"], ["pos"]).collect()}
    assert small == {f"v{2999 - i}": i for i in range(3000)}
    assert small["v2999"] == 0 and small["v0"] == 2999


def test_number_rows_across_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("x"),
                                     (F.col("id") % 3).alias("g")).repartition(7)
    out = number_rows(df, ["x"], ["g"], name="n").collect()
    for g in range(3):
        xs = sorted((r.x, r.n) for r in out if r.g == g)
        assert [n for _, n in xs] == list(range(len(xs)))


def test_joined_codes_equal_literal_codes(spark):
    df = spark.createDataFrame([("a", "x y", 1), ("b", None, 2), ("new", "z", 3), ("a", "x y", 1)], "p string, `q r` string, n int")
    codes = spark.createDataFrame([("p", "a", 0), ("p", "b", 1), ("q r", "x y", 0)], "column_name string, value string, code long")
    literal, joined = (apply_codes(df, ["p", "q r"], codes, max_literal=n) for n in (10, 0))
    assert joined.columns == df.columns
    assert sorted(joined.collect()) == sorted(literal.collect()) == [(-1, -1, 3), (0, 0, 1), (0, 0, 1), (1, -1, 2)]
