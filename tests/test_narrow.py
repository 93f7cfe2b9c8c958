"""Type narrowing: integer limits, float tiers and half-precision rounding."""

from __future__ import annotations

import numpy as np
import pytest

from relfeat.functions.expressions import round_half_precision
from relfeat.operators import narrow as N
from pyspark.sql import functions as F


@pytest.mark.parametrize("values,expected", [
    ([-127, 126], "tinyint"),
    ([-128, 0], "smallint"),
    ([0, 127], "smallint"),
    ([0, 32767], "int"),
    ([0, 2147483647], "bigint"),
    ([1, None], "tinyint"),
])
def test_integer_rule(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    out, chosen = N.narrow_table(df)
    assert chosen["x"] == ("bigint", expected)
    assert out.schema["x"].dataType.simpleString() == expected
    # Narrowing an integer never changes its value.
    assert sorted(out.collect(), key=lambda r: (r.x is None, r.x)) == \
        sorted(df.collect(), key=lambda r: (r.x is None, r.x))


@pytest.mark.parametrize("values,tier", [
    ([0.1, 1234.56, 2049.0, 2051.0], "half"),
    ([0.0, 65504.0], "float"),
    ([1e39], "double"),
    ([float("inf")], "double"),
    ([None, None], "double"),
])
def test_float_tiers(spark, values, tier):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    _, chosen = N.narrow_table(df)
    assert chosen["x"][1] == tier


def test_half_values(spark):
    df = spark.createDataFrame([(0.1,), (1234.56,), (2049.0,), (2051.0,)], "x double")
    out, _ = N.narrow_table(df)
    assert out.schema["x"].dataType.simpleString() == "float"
    got = sorted(r.x for r in out.collect())
    assert got == [0.0999755859375, 1235.0, 2048.0, 2052.0]


def test_half_rounding_matches_numpy(spark):
    """Brute force against NumPy's float16 over values of every magnitude."""
    rng = np.random.default_rng(5)
    mags = rng.uniform(-26, 16, 4000)
    values = np.concatenate([np.sign(rng.standard_normal(4000)) * 2.0 ** mags,
                             [0.0, -0.0, 65503.9, -65503.9, 2.0 ** -24, 2.0 ** -25, 3 * 2.0 ** -26,
                              1024.5, 1025.5, 2048.0, 0.5, 1.0, 2.0 ** 15]])
    values = values[np.abs(values) < 65504]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r.y for r in df.select("x", round_half_precision(F.col("x")).alias("y"))
           .orderBy("x").collect()]
    want = [float(np.float16(v)) for v in sorted(values)]
    assert got == want


def test_fit_rule():
    assert N.fits("smallint", "tinyint")
    assert not N.fits("tinyint", "smallint")
    assert N.fits("float", "half")
    assert not N.fits("half", "double")
    assert not N.fits("int", "half")
