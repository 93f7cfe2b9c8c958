"""Feature importance and contributions against the fitted model, used as a black box. All rows are made up."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from relfeat.plans import explanations, model

NAMES = {"f0": "strong", "f1": "gaps", "f2": "constant", "f3": "empty"}


def with_missing(frame):
    return frame.select("*", *[F.col(f).isNull().cast("double").alias("m" + f[1:]) for f in NAMES])


@pytest.fixture(scope="module")
def frame(spark):
    draw, rows = random.Random(3), []
    for k in range(1_200):
        x, gap = draw.gauss(0, 1), draw.random() < 0.3
        label = float(draw.random() < 1 / (1 + math.exp(1 - 2 * x - 2 * gap)))
        train = k < 1_180
        rows.append((k, label if train else None, train, x, None if gap else draw.gauss(5, 2), 3.5, None))
    columns = "SK_ID_CURR long, label double, is_train boolean, " + ", ".join(f"{f} double" for f in NAMES)
    return with_missing(spark.createDataFrame(rows, columns)).checkpoint()


def test_importance_is_the_area_lost(frame):
    got = {r.feature: r.importance for r in explanations.importances(frame, NAMES, folds=2).collect()}
    assert got["constant"] == got["empty"] == 0
    assert got["strong"] > 0.15 and 0.01 < got["gaps"] < got["strong"]
    assert got == {r.feature: r.importance for r in explanations.importances(frame, NAMES, folds=2).collect()}
    # The strong feature alone, exchanged, leaves about the area of a model without it.
    without = frame.withColumn("f0", F.lit(0.0))
    whole, rest = (model.area_under_roc(model.out_of_fold_scores(f, NAMES, folds=2)) for f in (frame, without))
    assert got["strong"] == pytest.approx(whole - rest, abs=0.06)


def test_every_value_goes_to_one_row(frame, monkeypatch):
    monkeypatch.setattr(explanations, "EXCHANGED_TOGETHER", 100)
    rows = explanations._exchanged(frame.select("SK_ID_CURR", F.array("f0", "f1").alias("x")), 1).collect()
    assert sorted(map(str, (r.x for r in rows))) == sorted(map(str, (r.y for r in rows)))
    assert sum(r.x == r.y for r in rows) == 0


def test_contributions_are_shapley_values(spark, frame):
    fitted = model.fit_full(frame, NAMES)
    got = {(r.SK_ID_CURR, r.feature): r.contribution for r in explanations.contributions(frame, NAMES, fitted).collect()}
    assert len(got) == 20 * len(NAMES)
    # Log-odds of every mixture of a scoring row's features with a labeled row's, averaged over all labeled rows.
    base = frame.where("is_train").select(*NAMES)
    own = frame.where("SK_ID_CURR in (1180, 1190)").select("SK_ID_CURR", *[F.col(f).alias("own" + f) for f in NAMES])
    sets = spark.createDataFrame([(k,) for k in range(4)], "set int")
    mixed = base.crossJoin(own).crossJoin(sets).select("SK_ID_CURR", "set", F.lit(0.0).alias("label"), *[
        F.when(F.expr(f"(set >> {k}) & 1 = 1"), F.col("own" + f)).otherwise(F.col(f)).alias(f) for k, f in enumerate(NAMES)])
    odds = F.log(F.col("p")[1] / F.col("p")[0])
    value = {(r.SK_ID_CURR, r.set): r.odds for r in fitted.transform(with_missing(mixed)).withColumn("p", vector_to_array("probability"))
             .groupBy("SK_ID_CURR", "set").agg(F.avg(odds).alias("odds")).collect()}
    for row in (1180, 1190):
        for k, name in enumerate(["strong", "gaps"]):
            orders = [sum(1 << f for f in order[:order.index(k)]) for order in itertools.permutations(range(2))]
            want = sum(value[row, before | 1 << k] - value[row, before] for before in orders) / len(orders)
            assert got[row, name] == pytest.approx(want, abs=1e-6)
        assert got[row, "constant"] == got[row, "empty"] == 0
