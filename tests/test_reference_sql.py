"""Every job with reference SQL agrees with DuckDB over the same tables.

Runs on the sf0.01 tables and on the small copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from relfeat.plans import categories, histories, jobs, neighbours
from relfeat.plans import reference_sql as R
from tests.sql_compare import compare, duck

CASES = {
    "bureau_balance_rollup": (jobs.bureau_balance_rollup, R.BUREAU_BALANCE_ROLLUP_SQL),
    "installments_rollup": (jobs.installments_rollup, R.INSTALLMENTS_ROLLUP_SQL),
    "left_join_rollup": (jobs.left_join_installments, R.LEFT_JOIN_ROLLUP_SQL),
    "bureau_branch_join": (jobs.bureau_branch_join, R.BUREAU_BRANCH_JOIN_SQL),
    "wide_join_size": (jobs.wide_join_size, R.WIDE_JOIN_SIZE_SQL),
    "label_distribution": (jobs.label_distribution, R.LABEL_DISTRIBUTION_SQL),
    "split_label": (jobs.split_label, R.SPLIT_LABEL_SQL),
    "group_count": (jobs.group_count_installments, R.GROUP_COUNT_SQL),
    "group_mean": (jobs.group_mean_credit_card, R.GROUP_MEAN_SQL),
    "attach_group_count": (jobs.attach_group_count, R.ATTACH_GROUP_COUNT_SQL),
    "prefix_columns": (jobs.prefix_installments, R.PREFIX_COLUMNS_SQL),
    "key_lookup": (jobs.income_lookup, R.KEY_LOOKUP_SQL),
    "drop_columns": (jobs.drop_pos_cash_columns, R.DROP_COLUMNS_SQL),
    "head_rows": (jobs.head_installments, R.HEAD_ROWS_SQL),
    "factorize": (jobs.factorize_previous, R.FACTORIZE_SQL),
    "category_dictionary": (jobs.application_dictionary, R.CATEGORY_DICTIONARY_SQL),
    "narrow_integers": (jobs.narrow_integers, R.NARROW_INTEGERS_SQL),
    "column_ranges": (jobs.column_ranges, R.COLUMN_RANGES_SQL),
    "compact_dataset": (jobs.compact_dataset, R.COMPACT_DATASET_SQL),
    "table_shape": (jobs.table_shape, R.TABLE_SHAPE_SQL),
    "select_by_type": (jobs.select_by_type, R.SELECT_BY_TYPE_SQL),
    "null_profile": (jobs.null_profile, R.NULL_PROFILE_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, R.DUPLICATE_ROWS_REPORT_SQL),
    "text_vocabulary": (jobs.text_vocabulary, R.TEXT_VOCABULARY_SQL),
    "indicator_name_collisions": (jobs.indicator_name_collisions, R.INDICATOR_NAME_COLLISIONS_SQL),
    "hot_key_report": (jobs.hot_key_report, R.HOT_KEY_REPORT_SQL),
    "data_dictionary": (jobs.data_dictionary, R.DATA_DICTIONARY_SQL),
    "key_integrity_report": (jobs.key_integrity_report, R.KEY_INTEGRITY_REPORT_SQL),
    "applicant_child_counts": (jobs.applicant_child_counts, R.APPLICANT_CHILD_COUNTS_SQL),
    "select_columns": (jobs.monthly_counted_columns, R.SELECT_COLUMNS_SQL),
    "left_join": (jobs.applications_with_credits, R.LEFT_JOIN_SQL),
    "category_shares": (jobs.contract_status_shares, R.CATEGORY_SHARES_SQL),
    "append_columns": (jobs.instalments_with_arrears, R.APPEND_COLUMNS_SQL),
    "join_suffixes": (jobs.card_months_with_applications, R.JOIN_SUFFIXES_SQL),
    "applicant_category_profile": (categories.applicant_category_profile, R.APPLICANT_CATEGORY_PROFILE_SQL),
    "category_default_rates": (categories.category_default_rates, R.CATEGORY_DEFAULT_RATES_SQL),
    "bureau_balance_latest": (categories.latest_monthly_statuses, R.BUREAU_BALANCE_LATEST_SQL),
    "instalment_settlement": (histories.instalment_settlement, R.INSTALMENT_SETTLEMENT_SQL),
    "history_trends": (histories.history_trends, R.HISTORY_TRENDS_SQL),
    "neighbour_default_rates": (neighbours.neighbour_default_rates, R.NEIGHBOUR_DEFAULT_RATES_SQL),
    "status_migration": (histories.status_migration, R.STATUS_MIGRATION_SQL),
}
ORDERED = {"label_distribution", "head_rows"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, folder), sql, folder, ordered=name in ORDERED, con=con)
    assert ok, message
