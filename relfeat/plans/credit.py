"""The credit-risk pipelines: child-table rollups, the feature matrix, wide joins.

Table layout (keys are longs):

    application_train / application_test   SK_ID_CURR (TARGET on train)
    bureau                 SK_ID_BUREAU, on SK_ID_CURR
      bureau_balance       on SK_ID_BUREAU
    previous_application   SK_ID_PREV, on SK_ID_CURR
      pos_cash_balance     on SK_ID_PREV, also carries SK_ID_CURR
      installments_payments
      credit_card_balance

Every rollup is one aggregate keyed by SK_ID_CURR (or SK_ID_BUREAU), so the
joins that build the feature matrix meet inputs that are already
hash-partitioned on the join key and add no further exchange of the rollups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.operators.columns import split_label, text_columns
from relfeat.operators.encode import (apply_codes, category_dictionary,
                                      collect_table_vocabularies, one_hot)
from relfeat.operators.joins import chain_left_joins, left_join
from relfeat.operators.rollup import rollup
from relfeat.sources.tables import FILE_ORDER

APPLICATION_TRAIN = "application_train"
APPLICATION_TEST = "application_test"
SAMPLE_SUBMISSION = "sample_submission"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
POS_CASH = "pos_cash_balance"
CREDIT_CARD = "credit_card_balance"
INSTALLMENTS = "installments_payments"
COLUMN_DESCRIPTIONS = "column_descriptions"

CURR = "SK_ID_CURR"
BUREAU_ID = "SK_ID_BUREAU"
PREV = "SK_ID_PREV"
LABEL = "TARGET"

DATA_TABLES = (APPLICATION_TRAIN, APPLICATION_TEST, SAMPLE_SUBMISSION, BUREAU,
               BUREAU_BALANCE, PREVIOUS, POS_CASH, CREDIT_CARD, INSTALLMENTS)
ALL_TABLES = DATA_TABLES + (COLUMN_DESCRIPTIONS,)
# Tables of the applicant hierarchy (the applications and their histories).
HISTORY_TABLES = (BUREAU, BUREAU_BALANCE, PREVIOUS, POS_CASH, CREDIT_CARD, INSTALLMENTS)
FEATURE_TABLES = (APPLICATION_TRAIN,) + HISTORY_TABLES

# Output names of the rollups. Hand-written indicator prefixes end in "_" and
# the separator adds another, giving a double underscore (status "C" becomes
# bureau_bal_status__C); the previous-application encoder uses the column
# name itself and a single underscore.
BUREAU_BALANCE_CATEGORIES = {"STATUS": "bureau_bal_status_"}
# Monthly bureau status codes in their documented order: C closed, X unknown,
# 0 no delay, 1 to 5 months in arrears. The share columns follow it; codes
# outside the list come after, sorted.
BUREAU_STATUS_ORDER = {"STATUS": ["C", "X", "0", "1", "2", "3", "4", "5"]}
BUREAU_CATEGORIES = {"CREDIT_ACTIVE": "cr_act_", "CREDIT_CURRENCY": "cr_ccy_",
                     "CREDIT_TYPE": "cr_typ_"}
POS_CASH_CATEGORIES = {"NAME_CONTRACT_STATUS": "pos_cash_name_contract_status_"}
CREDIT_CARD_CATEGORIES = {"NAME_CONTRACT_STATUS": "cc_bal_name_contract_status_"}
BUREAU_BALANCE_PREFIX = "avg_bureau_bal_"
BUREAU_PREFIX = "avg_bureau_"
PREVIOUS_PREFIX = "avg_prev_app_"
POS_CASH_PREFIX = "avg_pos_cash_"
CREDIT_CARD_PREFIX = "cc_bal_"
INSTALLMENTS_PREFIX = "inst_pay_"


def bureau_balance_rollup(bureau_balance: DataFrame, vocabularies=None) -> DataFrame:
    """Per bureau credit: share of months in each status and months reported."""
    return rollup(bureau_balance, BUREAU_ID, categories=BUREAU_BALANCE_CATEGORIES,
                  count=("bureau_bal_count", "MONTHS_BALANCE"), drop=["MONTHS_BALANCE"],
                  prefix=BUREAU_BALANCE_PREFIX, vocabularies=vocabularies,
                  value_order=BUREAU_STATUS_ORDER)


def bureau_encoded(bureau: DataFrame, vocabularies=None) -> DataFrame:
    """Bureau credits with three category columns replaced by 0/1 indicators."""
    return one_hot(bureau, list(BUREAU_CATEGORIES), BUREAU_CATEGORIES,
                   vocabularies=vocabularies, drop_source=True)


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame, vocabularies=None) -> DataFrame:
    """Per applicant: means over the applicant's credits of their features.

    The balance summary is attached to each credit first, so the result is an
    unweighted mean of per-credit means: each credit counts once however many
    months it reported, and a credit without monthly rows is skipped in the
    balance means but still counted in ``count_bureau_per_curr``.
    """
    encoded = bureau_encoded(bureau, vocabularies)
    per_credit = bureau_balance_rollup(bureau_balance, vocabularies)
    full = left_join(encoded, per_credit, BUREAU_ID, suffixes=("", "_bur_bal"))
    return rollup(full, CURR, count=("count_bureau_per_curr", BUREAU_ID), drop=[BUREAU_ID],
                  prefix=BUREAU_PREFIX)


def previous_rollup(previous: DataFrame, vocabularies=None) -> DataFrame:
    """Per applicant: numeric means, the share of every text value, number of applications."""
    return rollup(previous, CURR, encode_all_text=True, count=("count_prev_per_curr", PREV),
                  drop=[PREV], prefix=PREVIOUS_PREFIX, vocabularies=vocabularies)


def pos_cash_rollup(pos_cash: DataFrame, vocabularies=None) -> DataFrame:
    """Per applicant: numeric means, contract status shares, rows with a loan id."""
    return rollup(pos_cash, CURR, categories=POS_CASH_CATEGORIES,
                  count=("count_prev_per_curr", PREV), drop=["MONTHS_BALANCE", PREV],
                  prefix=POS_CASH_PREFIX, vocabularies=vocabularies)


def credit_card_rollup(credit_card: DataFrame, vocabularies=None) -> DataFrame:
    """As the POS/cash rollup, for card months (names carry no ``avg_``)."""
    return rollup(credit_card, CURR, categories=CREDIT_CARD_CATEGORIES,
                  count=("count_prev_per_curr", PREV), drop=["MONTHS_BALANCE", PREV],
                  prefix=CREDIT_CARD_PREFIX, vocabularies=vocabularies)


def installments_rollup(installments: DataFrame) -> DataFrame:
    """Per applicant: means of the payment columns and payment rows tied to a loan.

    Rows without a loan id take part in the means but not in the count.
    """
    return rollup(installments, CURR, count=("count_prev_per_curr", PREV), drop=[PREV],
                  prefix=INSTALLMENTS_PREFIX)


def history_vocabularies(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, list[str]]]:
    """Every encoded column's values, per table, discovered in a single job."""
    return collect_table_vocabularies({
        BUREAU: (tables[BUREAU], list(BUREAU_CATEGORIES)),
        BUREAU_BALANCE: (tables[BUREAU_BALANCE], list(BUREAU_BALANCE_CATEGORIES)),
        PREVIOUS: (tables[PREVIOUS], [c for c in text_columns(tables[PREVIOUS]) if c != CURR]),
        POS_CASH: (tables[POS_CASH], list(POS_CASH_CATEGORIES)),
        CREDIT_CARD: (tables[CREDIT_CARD], list(CREDIT_CARD_CATEGORIES)),
    })


def history_rollups(tables: Mapping[str, DataFrame],
                    vocabularies: Mapping[str, Mapping[str, list[str]]] | None = None
                    ) -> list[DataFrame]:
    """The five per-applicant rollups, in the order the matrix joins them.

    ``vocabularies`` holds per-table vocabularies; when absent they are
    discovered for all tables in one job.
    """
    v = vocabularies if vocabularies is not None else history_vocabularies(tables)
    bureau_vocab = {**v[BUREAU], **v[BUREAU_BALANCE]}
    return [bureau_rollup(tables[BUREAU], tables[BUREAU_BALANCE], bureau_vocab),
            previous_rollup(tables[PREVIOUS], v[PREVIOUS]),
            pos_cash_rollup(tables[POS_CASH], v[POS_CASH]),
            credit_card_rollup(tables[CREDIT_CARD], v[CREDIT_CARD]),
            installments_rollup(tables[INSTALLMENTS])]


def coded_applications(applications: DataFrame, dictionary: DataFrame | None = None,
                       order_by=FILE_ORDER) -> tuple[DataFrame, DataFrame]:
    """(applications with text columns as first-appearance codes, dictionary).

    ``applications`` carries its file order (``_file``, ``_pos``). A given
    ``dictionary`` is reused, so new applications are coded like the training
    ones; values it lacks, and NULL, become -1.
    """
    texts = text_columns(applications, exclude=order_by)
    if dictionary is None:
        dictionary = category_dictionary(applications, texts, order_by)
    body = applications.drop(*[c for c in order_by if c in applications.columns])
    coded = apply_codes(body, texts, dictionary)
    return coded, dictionary


def feature_matrix(tables: Mapping[str, DataFrame], dictionary: DataFrame | None = None,
                   applications: str = APPLICATION_TRAIN, vocabularies=None,
                   order_by=FILE_ORDER) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features, labels, dictionary) with one feature row per application.

    The label is split off by key, text columns are coded, and the five
    rollups are left-joined in order. Unmatched applicants keep NULL in every
    rollup column, counts included; nothing is imputed.
    """
    apps = tables[applications]
    if LABEL in apps.columns:
        features, labels = split_label(apps, CURR, LABEL)
    else:
        features, labels = apps, None
    coded, dictionary = coded_applications(features, dictionary, order_by)
    matrix = chain_left_joins(coded, history_rollups(tables, vocabularies), CURR)
    return matrix, labels, dictionary


def scoring_feature_matrix(tables: Mapping[str, DataFrame], dictionary: DataFrame | None = None,
                           vocabularies=None) -> DataFrame:
    """One feature row per scoring application, coded like the training rows.

    Text columns use the training dictionary (built from the training
    applications in file order when not given), so a code means the same
    value in both matrices; values the training rows never had become -1.
    """
    if dictionary is None:
        train = tables[APPLICATION_TRAIN]
        features = train.drop(LABEL) if LABEL in train.columns else train
        _, dictionary = coded_applications(features)
    coded, _ = coded_applications(tables[APPLICATION_TEST], dictionary)
    return chain_left_joins(coded, history_rollups(tables, vocabularies), CURR)


def wide_join(tables: Mapping[str, DataFrame], with_previous: bool = True) -> DataFrame:
    """Denormalise without aggregating: every application with all history rows.

    Joins applications, bureau, bureau balance, then previous applications,
    POS/cash, instalments and card months, each a left join with NULL keys
    matching each other. A right-side name already present gets the suffix
    ``_<table>``.

    The three loan tables multiply per loan, so the result grows with the
    product of their counts; ``wide_join_size`` tells its size beforehand.
    """
    steps = [(BUREAU, CURR), (BUREAU_BALANCE, BUREAU_ID)]
    if with_previous:
        steps += [(PREVIOUS, CURR), (POS_CASH, PREV), (INSTALLMENTS, PREV), (CREDIT_CARD, PREV)]
    out = tables[APPLICATION_TRAIN]
    for name, key in steps:
        # Child tables joined on the applicant key can hold hot applicants.
        out = left_join(out, tables[name], key, suffixes=("", f"_{name}"), null_safe=True,
                        skewed_right=(key == CURR))
    return out


def _null_safe_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key value, with NULL as a key of its own."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(name))


def wide_join_size(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(SK_ID_CURR, rows): the rows ``wide_join`` gives each application.

    rows = B x P with B = sum over the applicant's credits of max(1, monthly
    rows) and P = sum over the applicant's earlier applications of the
    product of max(1, rows) over the three loan tables; an applicant without
    credits or earlier applications meets the NULL-key rows instead (and
    counts 1 when there are none). Only per-key counts are shuffled, never
    the product.
    """
    apps = tables[APPLICATION_TRAIN].select(CURR)
    bb = _null_safe_counts(tables[BUREAU_BALANCE], BUREAU_ID, "_bb")
    per_credit = (tables[BUREAU].select(CURR, BUREAU_ID).alias("b")
                  .join(bb.alias("c"), F.col(f"b.{BUREAU_ID}").eqNullSafe(F.col("c._key")), "left")
                  .select(F.col(f"b.{CURR}").alias(CURR),
                          F.greatest(F.coalesce(F.col("c._bb"), F.lit(0)), F.lit(1)).alias("_m")))
    b = per_credit.groupBy(CURR).agg(F.sum("_m").alias("_b"))

    loan_counts = None
    for name, tag in ((POS_CASH, "_pos"), (INSTALLMENTS, "_inst"), (CREDIT_CARD, "_card")):
        c = tables[name].select(F.col(PREV).alias("_key"), F.lit(1).alias("_t"), F.lit(tag).alias("_tbl"))
        loan_counts = c if loan_counts is None else loan_counts.unionByName(c)
    # One shuffle for the three loan tables: rows per (loan, table), pivoted.
    per_loan = (loan_counts.groupBy("_key").agg(
        *[F.sum(F.when(F.col("_tbl") == t, 1).otherwise(0)).alias(t)
          for t in ("_pos", "_inst", "_card")])
        .select("_key", (F.greatest("_pos", F.lit(1)) * F.greatest("_inst", F.lit(1))
                         * F.greatest("_card", F.lit(1))).alias("_m")))
    p = (tables[PREVIOUS].select(CURR, PREV).alias("p")
         .join(per_loan.alias("l"), F.col(f"p.{PREV}").eqNullSafe(F.col("l._key")), "left")
         .select(F.col(f"p.{CURR}").alias(CURR), F.coalesce(F.col("l._m"), F.lit(1)).alias("_m"))
         .groupBy(CURR).agg(F.sum("_m").alias("_p")))
    # Applicants without credits or earlier applications meet the rows whose
    # key is NULL; those two multipliers are single numbers.
    b0 = max(_scalar(bb.where(F.col("_key").isNull()).agg(F.max("_bb"))), 1)
    p0 = max(_scalar(per_loan.where(F.col("_key").isNull()).agg(F.max("_m"))), 1)
    out = apps.join(b, CURR, "left").join(p, CURR, "left")
    return out.select(CURR, (F.coalesce("_b", F.lit(b0)) * F.coalesce("_p", F.lit(p0)))
                      .cast("bigint").alias("rows"))


def _scalar(df: DataFrame) -> int:
    value = df.collect()[0][0]
    return int(value) if value is not None else 0
