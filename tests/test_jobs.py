"""Jobs whose result has no single reference SQL: estimates, samples, written copies, model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from relfeat.operators import narrow as N
from relfeat.operators.columns import text_columns
from relfeat.plans import credit as K
from relfeat.plans import jobs, model
from relfeat.plans.integrity import child_counts
from relfeat.sources.tables import read_table


def test_cardinality_estimates_within_five_percent(spark, sf_dir):
    est = {(r.table_name, r.column_name): r.distinct_estimate
           for r in jobs.text_cardinality_estimate(spark, sf_dir).collect()}
    for table in K.FEATURE_TABLES:
        df = read_table(spark, sf_dir, table)
        for c in text_columns(df):
            exact = df.select(c).where(F.col(c).isNotNull()).distinct().count()
            assert abs(est[(table, c)] - exact) <= 0.05 * exact, (table, c)


def test_narrow_table_keeps_integers_and_rounds_floats(spark, sf_dir):
    bureau = read_table(spark, sf_dir, K.BUREAU)
    out = jobs.narrow_bureau(spark, sf_dir)
    types = dict(out.dtypes)
    assert types["SK_ID_BUREAU"] == "bigint" and types["CREDIT_ACTIVE"] == "string"
    joined = bureau.alias("a").join(out.alias("b"), "SK_ID_BUREAU")
    ints = [c for c, t in bureau.dtypes if t == "bigint" and c != "SK_ID_BUREAU"]
    bad = joined.where(" OR ".join(f"NOT (a.{c} <=> CAST(b.{c} AS BIGINT))" for c in ints)).count()
    assert bad == 0
    # Each stored value is the source rounded to its tier's precision.
    tiers = {c: t for c, (_, t) in N.choose_types(bureau).items() if t in ("half", "float")}
    assert tiers
    pairs = joined.select(*[F.col(f"a.{c}").alias(f"a_{c}") for c in tiers],
                          *[F.col(f"b.{c}").alias(f"b_{c}") for c in tiers]).collect()
    for r in pairs:
        for c, tier in tiers.items():
            a, b = r[f"a_{c}"], r[f"b_{c}"]
            if a is None:
                assert b is None
            else:
                want = np.float16(a) if tier == "half" else np.float32(a)
                assert b == float(want), (c, a, b)


def test_compact_dataset_writes_copies(spark, sf_dir, tmp_out):
    types = jobs.compact_dataset(spark, sf_dir, tmp_out, tables=[K.BUREAU, K.INSTALLMENTS])
    chosen = {(r.table_name, r.column_name): r.narrow_type for r in types.collect()}
    copy = spark.read.parquet(f"{tmp_out}/{K.BUREAU}.parquet")
    assert copy.count() == read_table(spark, sf_dir, K.BUREAU).count()
    assert dict(copy.dtypes)["SK_ID_CURR"] == chosen[(K.BUREAU, "SK_ID_CURR")] == "int"
    check = jobs.narrowing_fit_check(spark, sf_dir, types)
    assert all(r.fits for r in check.collect())


def test_fit_check_flags_growth(spark, sf_dir):
    stored = spark.createDataFrame(
        [(K.BUREAU, "CNT_CREDIT_PROLONG", "tinyint"), (K.BUREAU, "DAYS_CREDIT", "tinyint"),
         (K.BUREAU, "NO_SUCH_COLUMN", "int")],
        "table_name string, column_name string, narrow_type string")
    got = {r.column_name: r.fits for r in jobs.narrowing_fit_check(spark, sf_dir, stored).collect()}
    assert got == {"CNT_CREDIT_PROLONG": True, "DAYS_CREDIT": False, "NO_SUCH_COLUMN": None}
    with pytest.raises(jobs.NarrowingMisfit):
        jobs.narrowing_fit_check(spark, sf_dir, stored, fail_on_misfit=True)


def test_types_of_a_small_load_misfit_the_whole_table(spark, sf_dir, tmp_out):
    def small(table, n):
        return jobs.first_rows(spark, sf_dir, table, n)

    tables = {K.BUREAU: small(K.BUREAU, 5), K.POS_CASH: small(K.POS_CASH, 0)}
    stored = jobs.store_narrow_types(spark, tables, tmp_out + "/types")
    found = {(r.table_name, r.column_name): r for r in jobs.narrowing_fit_check(spark, sf_dir, stored).collect()}
    assert all(r.narrow_type is None and r.fits is None for (t, c), r in found.items() if t == K.POS_CASH and c != "CNT_INSTALMENT" and "CNT" not in c)
    assert found[K.POS_CASH, "CNT_INSTALMENT"].narrow_type == "double"
    misfits = [c for (t, c), r in found.items() if t == K.BUREAU and r.fits is False]
    assert misfits
    with pytest.raises(jobs.NarrowingMisfit, match=misfits[0]):
        jobs.load_narrowed(spark, sf_dir, K.BUREAU, stored)
    fitting = jobs.store_narrow_types(spark, {K.BUREAU: read_table(spark, sf_dir, K.BUREAU)}, tmp_out + "/whole")
    loaded = jobs.load_narrowed(spark, sf_dir, K.BUREAU, fitting)
    assert dict(loaded.dtypes)["SK_ID_CURR"] == "int" and loaded.count() == read_table(spark, sf_dir, K.BUREAU).count()


def test_loads_report_types(spark, sf_dir, tmp_out):
    narrowed = jobs.narrow_bureau(spark, sf_dir, tmp_out + "/types")
    report = {r.column_name: r.narrow_type for r in spark.read.parquet(tmp_out + "/types").collect()}
    assert {c: "half" if report[c] == "half" else t for c, t in narrowed.dtypes if c in report} == report


def test_applicant_sample(spark, sf_dir, tmp_out):
    fraction = 0.3
    out = jobs.applicant_sample(spark, sf_dir, fraction=fraction, seed=3, out_dir=tmp_out)
    ids = (read_table(spark, sf_dir, K.APPLICATION_TRAIN).select(K.CURR)
           .unionByName(read_table(spark, sf_dir, K.APPLICATION_TEST).select(K.CURR)).distinct())
    n = ids.count()
    kept = out.count()
    assert abs(kept - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction))
    # Counts equal the full data's counts for the kept applicants.
    full = child_counts({t: read_table(spark, sf_dir, t) for t in
                         (K.APPLICATION_TRAIN, K.APPLICATION_TEST) + K.HISTORY_TABLES})
    want = {r[K.CURR]: tuple(r)[2:8] for r in full.join(out.select(K.CURR), K.CURR).collect()}
    got = {r[K.CURR]: tuple(r)[1:] for r in out.collect()}
    assert got == want
    again = jobs.applicant_sample(spark, sf_dir, fraction=fraction, seed=3,
                                  out_dir=tmp_out + "/again")
    assert sorted(r[K.CURR] for r in again.collect()) == sorted(got)
    # The sampled tables hold only kept applicants.
    sampled = spark.read.parquet(f"{tmp_out}/{K.INSTALLMENTS}.parquet")
    assert sampled.join(out.select(K.CURR), K.CURR, "left_anti").count() == 0


def test_model_scores_every_labeled_row(spark, sf_dir, tmp_out):
    scores = model.train_default_model(spark, sf_dir, tmp_out)
    labeled = read_table(spark, sf_dir, K.APPLICATION_TRAIN).where(F.col(K.LABEL).isNotNull())
    rows = scores.collect()
    assert len(rows) == labeled.count() == len({r[K.CURR] for r in rows})
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    report = spark.read.parquet(f"{tmp_out}/report").collect()[0]
    assert 0.0 <= report.out_of_fold_auc <= 1.0


def test_submission_covers_scoring_applications(spark, data_root, tmp_out):
    import os
    folder = os.path.join(data_root, "sf0.001")
    sub = model.score_submission(spark, folder, tmp_out)
    ids = sorted(r[K.CURR] for r in read_table(spark, folder, K.SAMPLE_SUBMISSION).collect())
    assert sorted(r[K.CURR] for r in sub.collect()) == ids
    written = spark.read.option("header", "true").csv(f"{tmp_out}/submission")
    assert written.columns == [K.CURR, K.LABEL] and written.count() == len(ids)
    assert all(0.0 <= r[K.LABEL] <= 1.0 for r in sub.collect())


def test_key_integrity_quarantine_holds_the_orphans(spark, data_root, tmp_out):
    import os
    folder = os.path.join(data_root, "odd")
    report = {r.link: r for r in jobs.key_integrity_report(spark, folder, tmp_out).collect()}
    assert len(report) == 9
    for link, r in report.items():
        child, rest = link.split(".", 1)
        column = rest.split("->")[0]
        written = spark.read.parquet(f"{tmp_out}/{child}.{column}")
        assert written.count() == r.orphan_rows, link
        assert written.select(column).distinct().count() == r.orphan_keys, link
        assert r.child_rows == read_table(spark, folder, child).count()
