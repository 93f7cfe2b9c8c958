"""What happened over time within one loan or credit: settled instalments, trends, changes of status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relfeat.functions.expressions import is_numeric, quote
from relfeat.plans import credit as K
from relfeat.plans.categories import latest_monthly_statuses
from relfeat.sources.tables import read_table

MONTH = "MONTHS_BALANCE"
PAYMENT = ("DAYS_ENTRY_PAYMENT", "AMT_PAYMENT")
# Amounts are rounded to cents, so an instalment is settled if less than half a cent is open.
OPEN_AT_MOST = 0.005
# Payments that one task settles, which bounds its memory.
PAYMENTS_AT_ONCE = 1 << 18


def settled_instalments(payments: DataFrame) -> DataFrame:
    """One row for each instalment with ``paid``, the sum of its payments, and ``days_late``, when they first covered it.

    An instalment is what all columns but those of the payment tell apart.
    Equal rows are one payment. ``days_late`` is negative if the instalment was covered early and null if it
    never was; payments without a day count in ``paid`` only.
    """
    instalment = [c for c in payments.columns if c not in PAYMENT]
    day, amount = PAYMENT
    parts = payments.count() // PAYMENTS_AT_ONCE + 1
    # All further steps group by this hash as well, so rows move once.
    keys = ["_instalment", *instalment]
    rows = payments.withColumn("_instalment", F.xxhash64(*instalment)).repartition(parts, "_instalment")
    daily = rows.distinct().groupBy(*keys, day).agg(F.sum(amount).alias("_amount"))
    until = Window.partitionBy(*keys).orderBy(F.col(day).asc_nulls_last())
    covered = F.expr(f"_amount is not null and _until >= AMT_INSTALMENT - {OPEN_AT_MOST}D")
    return (daily.withColumn("_until", F.sum("_amount").over(until)).groupBy(*keys)
            .agg(F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("paid"),
                 (F.min(F.when(covered, F.col(day))) - F.col("DAYS_INSTALMENT")).alias("days_late")).drop("_instalment"))


def instalment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much was paid on every instalment, and how late it was settled."""
    found = settled_instalments(read_table(spark, data_dir, K.INSTALLMENTS))
    return found.select(K.CURR, K.PREV, *[c for c in found.columns if c not in (K.CURR, K.PREV)])


def mean_trends(history: DataFrame, prefix: str) -> DataFrame:
    """Per applicant, the change per month of every numeric column: the mean over loans of each loan's least-squares slope.

    A loan counts if it has values in two different months.
    """
    columns = [f.name for f in history.schema if is_numeric(f) and f.name not in (K.CURR, K.PREV, MONTH)]
    slopes = history.where(F.col(K.CURR).isNotNull()).groupBy(K.CURR, K.PREV).agg(
        *[F.expr(f"regr_slope({quote(c)}, {MONTH})").alias(c) for c in columns])
    return slopes.groupBy(K.CURR).agg(*[F.expr(f"avg({quote(c)})").alias(prefix + c) for c in columns])


def history_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each applicant's balances, payments and arrears rise or fall towards the application."""
    cash = mean_trends(read_table(spark, data_dir, K.POS_CASH), "trend_pos_cash_")
    cards = mean_trends(read_table(spark, data_dir, K.CREDIT_CARD), "trend_cc_bal_")
    return cash.join(cards, K.CURR, "full")


def status_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a bureau credit in one payment status is in another, or the same, a month later.

    The last delivered status of a month counts. A month that is missing or has no status ends the chain.
    """
    months = Window.partitionBy(K.BUREAU_ID).orderBy(MONTH)
    following = F.lead(F.struct(MONTH, "STATUS")).over(months)
    moves = (latest_monthly_statuses(spark, data_dir).where(f"{MONTH} is not null").withColumn("_next", following)
             .where(f"_next.{MONTH} = {MONTH} + 1 and STATUS is not null and _next.STATUS is not null")
             .groupBy(F.col("STATUS").alias("from_status"), F.col("_next.STATUS").alias("to_status"))
             .agg(F.count("*").alias("transitions")))
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))
