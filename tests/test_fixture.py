"""Hand-computed fixture for the credit pipelines.

The rows are made up for the test; every expected value below was worked out
by hand from the rules the pipelines follow (means skip NULL, shares count
NULL categories in the denominator, counts are NULL for applicants without
rows, the bureau rollup is a mean of per-credit means).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relfeat.plans import credit as K


@pytest.fixture(scope="module")
def tables(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    apps = df([(1, 1, "Revolving", 100.0, "f", 0), (2, 0, "Cash", 200.0, "f", 1),
               (3, 0, None, None, "f", 2), (4, 0, "Revolving", 400.0, "f", 3)],
              "SK_ID_CURR long, TARGET int, KIND string, AMT_A double, _file string, _pos long")
    return {
        K.APPLICATION_TRAIN: apps,
        K.BUREAU: df([(1, 10, "Active", "c1", "Card", 100.0), (1, 11, "Closed", "c1", "Car loan", 300.0),
                      (1, 12, "Closed", "c2", "Card", None), (2, 20, None, "c1", "Card", 50.0),
                      (9, 90, "Active", "c1", "Card", 1.0)],
                     "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, "
                     "CREDIT_CURRENCY string, CREDIT_TYPE string, AMT_B double"),
        K.BUREAU_BALANCE: df([(10, 0, "C"), (10, -1, "C"), (10, -2, "0"), (10, None, None),
                              (11, 0, "X"), (20, 0, "C")],
                             "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string"),
        K.PREVIOUS: df([(100, 1, "Approved", 10.0), (101, 1, "Refused", 30.0),
                        (200, 3, "Approved", None)],
                       "SK_ID_PREV long, SK_ID_CURR long, OUTCOME string, AMT_P double"),
        K.POS_CASH: df([(100, 1, -1, "Active", 0), (100, 1, -2, "Active", 6),
                        (100, 1, -3, "Completed", 3)],
                       "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, "
                       "NAME_CONTRACT_STATUS string, DPD long"),
        K.CREDIT_CARD: df([(200, 3, -1, "Active", 500.0), (200, 3, -2, "Active", 700.0)],
                          "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, "
                          "NAME_CONTRACT_STATUS string, AMT_C double"),
        K.INSTALLMENTS: df([(100, 1, 5.0), (100, 1, 15.0), (None, 1, 40.0)],
                           "SK_ID_PREV long, SK_ID_CURR long, AMT_I double"),
    }


def same(got, want) -> bool:
    if got is None or want is None:
        return got is None and want is None
    return abs(got - want) < 1e-12


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_bureau_balance_rollup(tables):
    out = K.bureau_balance_rollup(tables[K.BUREAU_BALANCE])
    p = K.BUREAU_BALANCE_PREFIX
    # Status codes come in their documented order (C, X, then the arrears levels).
    assert out.columns == ["SK_ID_BUREAU", p + "bureau_bal_status__C", p + "bureau_bal_status__X",
                           p + "bureau_bal_status__0", p + "bureau_bal_count"]
    rows = by_key(out, "SK_ID_BUREAU")
    assert rows[10][p + "bureau_bal_status__0"] == 0.25
    assert rows[10][p + "bureau_bal_status__C"] == 0.5
    assert rows[10][p + "bureau_bal_count"] == 3.0
    assert rows[11][p + "bureau_bal_status__X"] == 1.0
    assert rows[20][p + "bureau_bal_status__C"] == 1.0 and rows[20][p + "bureau_bal_count"] == 1.0


def test_feature_matrix_values(tables):
    matrix, labels, dictionary = K.feature_matrix(tables)
    assert len(matrix.columns) == 28
    assert sorted(tuple(r) for r in labels.collect()) == [(1, 1), (2, 0), (3, 0), (4, 0)]
    rows = by_key(matrix, "SK_ID_CURR")
    assert sorted(rows) == [1, 2, 3, 4]
    expect = {
        "KIND": [0, 1, -1, 0],
        "avg_bureau_AMT_B": [200.0, 50.0, None, None],
        "avg_bureau_cr_act__Active": [1 / 3, 0.0, None, None],
        "avg_bureau_avg_bureau_bal_bureau_bal_status__C": [0.25, 1.0, None, None],
        "avg_bureau_avg_bureau_bal_bureau_bal_count": [2.0, 1.0, None, None],
        "avg_bureau_count_bureau_per_curr": [3.0, 1.0, None, None],
        "avg_prev_app_AMT_P": [20.0, None, None, None],
        "avg_prev_app_OUTCOME_Approved": [0.5, None, 1.0, None],
        "avg_prev_app_count_prev_per_curr": [2.0, None, 1.0, None],
        "avg_pos_cash_pos_cash_name_contract_status__Active": [2 / 3, None, None, None],
        "avg_pos_cash_count_prev_per_curr": [3.0, None, None, None],
        "cc_bal_AMT_C": [None, None, 600.0, None],
        "inst_pay_AMT_I": [20.0, None, None, None],
        "inst_pay_count_prev_per_curr": [2.0, None, None, None],
    }
    for column, values in expect.items():
        got = [rows[k][column] for k in (1, 2, 3, 4)]
        assert all(same(g, v) for g, v in zip(got, values)), (column, got, values)
    codes = {r["value"]: r["code"] for r in dictionary.collect()}
    assert codes == {"Revolving": 0, "Cash": 1}


def test_feature_matrix_has_no_orphans(tables):
    matrix, _, _ = K.feature_matrix(tables)
    assert matrix.where(F.col("SK_ID_CURR") == 9).count() == 0


def test_wide_join_rows(tables):
    wide = K.wide_join(tables)
    counts = {r["SK_ID_CURR"]: r["count"] for r in wide.groupBy("SK_ID_CURR").count().collect()}
    assert counts == {1: 42, 2: 1, 3: 2, 4: 1}
    assert len(set(c.lower() for c in wide.columns)) == len(wide.columns)
    # Applicants without earlier applications meet the instalment row without a loan id.
    two = wide.where(F.col("SK_ID_CURR") == 2).collect()[0]
    assert two["AMT_I"] == 40.0
    sizes = {r["SK_ID_CURR"]: r["rows"] for r in K.wide_join_size(tables).collect()}
    assert sizes == counts
