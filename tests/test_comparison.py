"""Correlations and drift of features against brute-force versions. All rows are made up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from relfeat.plans import comparison


def numeric_rows() -> list[tuple]:
    draw, rows = random.Random(5), []
    for k in range(600):
        x = draw.gauss(0, 1)
        half = k % 2 == 0
        rows.append((x, 1e9 + 3 * x + draw.gauss(0, 1), None if half else -x, 7.5, None,
                     365000.0 if half else draw.random(), 1.0 if half else None, 1e6 + (k % 4) * 1e-1 if half else -1e12,
                     5.0 if k in (3, 4) else None, x * 1e-12, 0.1 + 0.2 if k % 3 else 0.3))
    return rows


def test_correlations_equal_brute_force(spark):
    rows = numeric_rows()
    names = [f"name.{chr(97 + i)}" for i in range(len(rows[0]))]
    frame = spark.createDataFrame(rows, ", ".join(f"f{i} double" for i in range(len(names))))
    got = {(r.feature_a, r.feature_b): (r.rows, r.correlation) for r in comparison.correlations(frame, names).collect()}
    assert len(got) == math.comb(len(names), 2)
    for i, j in itertools.combinations(range(len(names)), 2):
        both = np.array([(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]).reshape(-1, 2)
        n, found = got[names[i], names[j]]
        assert n == len(both)
        flat = n < 2 or any(np.ptp(c) <= 1e-9 * np.abs(c).max() for c in both.T)
        want = None if flat else np.corrcoef((both - both.mean(axis=0)).T)[0, 1]
        assert found is None if flat else found == pytest.approx(want, abs=1e-6), (names[i], names[j])


def test_drift_equals_brute_force(spark):
    draw = random.Random(6)
    rows = [(draw.gauss(0, 1) + (k % 7 == 0), float(draw.randint(0, 2)), 1.0 if k % 7 else None, None, None if k % 5 else 2.0,
             draw.choice("aab" if k % 7 else "abc"), None, k % 7 != 0) for k in range(9000)]
    numbers, texts = list("abcde"), ["t", "u"]
    frame = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, f3 double, f4 double, f5 string, f6 string, side boolean")
    got = {r.feature: r for r in comparison.drift(frame, numbers, texts, "side").collect()}
    assert len(got) == 7
    for i, name in enumerate(numbers + texts):
        train, test = ([r[i] for r in rows if r[-1] is s] for s in (True, False))
        a, b = ([v for v in side if v is not None] for side in (train, test))
        assert (got[name].train_filled, got[name].test_filled) == pytest.approx((len(a) / len(train), len(b) / len(test)))
        if not a or not b:
            assert got[name].drift is None
        elif name in texts:
            assert got[name].drift == pytest.approx(sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in set(a + b)) / 2)
        else:
            points = np.sort(a + b)
            want = np.abs(np.searchsorted(np.sort(a), points, "right") / len(a) - np.searchsorted(np.sort(b), points, "right") / len(b)).max()
            assert got[name].drift == pytest.approx(want, abs=0.01)


def test_registered_features(spark, data_root):
    pairs = comparison.feature_correlations(spark, f"{data_root}/sf0.001")
    features = {r.feature_a for r in pairs.select("feature_a").distinct().collect()}
    assert "TARGET" in features and pairs.where("abs(correlation) > 1 or feature_a >= feature_b").isEmpty()
    assert pairs.count() == math.comb(len(features) + 1, 2)
    moved = comparison.feature_drift(spark, f"{data_root}/sf0.001").collect()
    assert {"CODE_GENDER", "AMT_CREDIT"} < {r.feature for r in moved} and "TARGET" not in {r.feature for r in moved}
    assert all(r.drift is None or 0 <= r.drift <= 1 for r in moved)
