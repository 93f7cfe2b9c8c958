"""Properties of the pipelines and of their physical plans."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from relfeat.plans import credit as K
from relfeat.plans import jobs
from relfeat.sources.tables import read_table


def rows_close(a, b):
    a = sorted(tuple(r) for r in a)
    b = sorted(tuple(r) for r in b)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert u == v


def test_rollup_does_not_depend_on_partitioning(spark, sf_dir):
    inst = read_table(spark, sf_dir, K.INSTALLMENTS)
    one = K.installments_rollup(inst.coalesce(1)).collect()
    many = K.installments_rollup(inst.repartition(13)).collect()
    rows_close(one, many)


def test_shares_sum_to_non_null_fraction(spark, data_root):
    bb = read_table(spark, os.path.join(data_root, "odd"), K.BUREAU_BALANCE)
    out = K.bureau_balance_rollup(bb)
    shares = [c for c in out.columns if "status__" in c]
    nulls = (bb.where(F.col("SK_ID_BUREAU").isNotNull()).groupBy("SK_ID_BUREAU")
             .agg(F.avg(F.col("STATUS").isNull().cast("double")).alias("null_share")))
    joined = out.join(nulls, "SK_ID_BUREAU").select(
        sum(F.col(f"`{c}`") for c in shares).alias("total"), "null_share").collect()
    for r in joined:
        assert r.total == pytest.approx(1 - r.null_share)


def test_feature_matrix_one_row_per_application(spark, sf_dir):
    matrix = jobs.feature_matrix(spark, sf_dir)
    apps = read_table(spark, sf_dir, K.APPLICATION_TRAIN)
    stats = matrix.agg(F.count(F.lit(1)).alias("n"),
                       F.countDistinct("SK_ID_CURR").alias("d")).collect()[0]
    assert stats.n == stats.d == apps.count()


def test_wide_join_size_predicts_wide_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tables = {n: read_table(spark, folder, n) for n in K.FEATURE_TABLES}
    predicted = {r.SK_ID_CURR: r.rows for r in K.wide_join_size(tables).collect()}
    actual = {r.SK_ID_CURR: r["count"] for r in
              K.wide_join(tables).groupBy("SK_ID_CURR").count().collect()}
    assert predicted == actual


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["feature_matrix", "bureau_rollup", "previous_rollup",
                                  "key_integrity_report", "applicant_child_counts",
                                  "wide_join_size", "text_vocabulary", "null_profile"])
def test_no_python_in_plans(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_shuffles_without_broadcast(spark, sf_dir):
    """With broadcasts off, each rollup shuffles once and the matrix joins add
    one shuffle of the applications only (rollups arrive partitioned by key)."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        one = _plan(jobs.installments_rollup(spark, sf_dir))
        matrix = _plan(jobs.feature_matrix(spark, sf_dir))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert one.count("Exchange hashpartitioning") == 1
    # 5 rollups + 2 for the bureau-balance join + 1 for the applications.
    assert matrix.count("Exchange hashpartitioning") == 8
    assert "Window" not in matrix


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(jobs.label_distribution(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(TARGET)]" in plan
    assert "ReadSchema: struct<TARGET:int>" in plan


def test_scoring_matrix_matches_training_codes(spark, sf_dir):
    train = jobs.feature_matrix(spark, sf_dir)
    test = jobs.scoring_features(spark, sf_dir)
    assert test.columns == train.columns
    assert test.count() == read_table(spark, sf_dir, K.APPLICATION_TEST).count()
    # The same text value gets the same code in both matrices.
    apps = read_table(spark, sf_dir, K.APPLICATION_TRAIN).select("SK_ID_CURR", "CODE_GENDER")
    tests = read_table(spark, sf_dir, K.APPLICATION_TEST).select("SK_ID_CURR", "CODE_GENDER")
    pairs = (apps.join(train.select("SK_ID_CURR", F.col("CODE_GENDER").alias("code")), "SK_ID_CURR")
             .unionByName(tests.join(test.select("SK_ID_CURR", F.col("CODE_GENDER").alias("code")),
                                     "SK_ID_CURR")))
    per_value = pairs.groupBy("CODE_GENDER").agg(F.countDistinct("code").alias("n")).collect()
    assert all(r.n == 1 for r in per_value)
