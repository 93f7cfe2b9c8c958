"""Category values over the whole table hierarchy, in long form.

One row for each value, instead of one column, so a text column may have any
number of distinct values and nothing about them passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.functions.expressions import col
from relfeat.operators.columns import text_columns
from relfeat.operators.profile import union_all
from relfeat.plans import credit as K
from relfeat.sources.tables import FILE_COL, POS_COL, read_table, read_table_in_file_order

APPLICANT_TABLES = (K.BUREAU, K.PREVIOUS, K.POS_CASH, K.CREDIT_CARD)


def held_values(df: DataFrame, key: str) -> DataFrame:
    """(key, column_name, value) for every non-null text value of every row that has a key."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value"))
                                 for c in text_columns(df, exclude=[key])]))
    return (df.where(col(key).isNotNull()).select(col(key), values.alias("_v"))
            .select(key, "_v.column_name", "_v.value").where("value is not null"))


def value_shares(df: DataFrame, key: str) -> DataFrame:
    """(key, column_name, value, share): each value's share of the key's rows, nulls counted as rows."""
    held = held_values(df, key).groupBy(key, "column_name", "value").agg(F.count("*").alias("_n"))
    rows = df.where(col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    return held.join(rows, key).select(key, "column_name", "value", (F.col("_n") / F.col("_rows")).alias("share"))


def applicant_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, history table, text column and value: the share of the applicant's rows with it.

    Shares of monthly bureau rows are taken per credit first and then averaged
    over the applicant's credits that have monthly rows.
    """
    parts = [value_shares(read_table(spark, data_dir, name), K.CURR).withColumn("table_name", F.lit(name))
             for name in APPLICANT_TABLES]
    monthly = read_table(spark, data_dir, K.BUREAU_BALANCE)
    owners = read_table(spark, data_dir, K.BUREAU).select(K.CURR, K.BUREAU_ID).where(
        col(K.CURR).isNotNull()).distinct()
    reported = owners.join(monthly.select(K.BUREAU_ID).distinct(), K.BUREAU_ID).groupBy(K.CURR).agg(
        F.count("*").alias("_credits"))
    summed = value_shares(monthly, K.BUREAU_ID).join(owners, K.BUREAU_ID).groupBy(
        K.CURR, "column_name", "value").agg(F.sum("share").alias("_sum"))
    parts.append(summed.join(reported, K.CURR).select(
        K.CURR, "column_name", "value", (F.col("_sum") / F.col("_credits")).alias("share"),
        F.lit(K.BUREAU_BALANCE).alias("table_name")))
    return union_all(parts).select(K.CURR, "table_name", "column_name", "value", "share")


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, text column and value: the training applicants who hold it and how many of them defaulted.

    An applicant counts once for a value, however many rows repeat it.
    """
    monthly = held_values(read_table(spark, data_dir, K.BUREAU_BALANCE), K.BUREAU_ID).distinct()
    owners = read_table(spark, data_dir, K.BUREAU).select(K.CURR, K.BUREAU_ID)
    held = {name: held_values(read_table(spark, data_dir, name), K.CURR)
            for name in (K.APPLICATION_TRAIN, *APPLICANT_TABLES)}
    held[K.BUREAU_BALANCE] = monthly.join(owners, K.BUREAU_ID).select(K.CURR, "column_name", "value")
    each = union_all([df.select(K.CURR, F.lit(name).alias("table_name"), "column_name", "value")
                      for name, df in held.items()]).distinct()
    labels = read_table(spark, data_dir, K.APPLICATION_TRAIN).groupBy(K.CURR).agg(
        F.max(F.coalesce(F.col(K.LABEL) == 1, F.lit(False))).alias("_default"))
    return (each.join(labels, K.CURR).groupBy("table_name", "column_name", "value")
            .agg(F.count("*").alias("applicants"), F.count_if("_default").alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("applicants")))


def latest_monthly_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bureau rows with only the last delivered status of each credit and month.

    Rows without a month name none and are all kept.
    """
    rows = read_table_in_file_order(spark, data_dir, K.BUREAU_BALANCE)
    last = (rows.where("MONTHS_BALANCE is not null").groupBy(K.BUREAU_ID, "MONTHS_BALANCE")
            .agg(F.max(F.struct(FILE_COL, POS_COL, "STATUS")).alias("_last"))
            .select(K.BUREAU_ID, "MONTHS_BALANCE", "_last.STATUS"))
    return last.unionByName(rows.where("MONTHS_BALANCE is null").select(K.BUREAU_ID, "MONTHS_BALANCE", "STATUS"))
