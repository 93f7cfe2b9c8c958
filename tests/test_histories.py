"""Settled instalments on made-up payments."""

from __future__ import annotations

from pyspark.sql import functions as F

from relfeat.plans import histories


def test_tasks_settle_a_bounded_number_of_payments(spark, monkeypatch):
    monkeypatch.setattr(histories, "PAYMENTS_AT_ONCE", 100)
    payments = spark.range(4_000).select(
        (F.col("id") % 2_000).alias("SK_ID_CURR"), F.lit(-30.0).alias("DAYS_INSTALMENT"), F.lit(10.0).alias("AMT_INSTALMENT"),
        F.when(F.col("id") < 2_000, -40.0).otherwise(-20.0).alias("DAYS_ENTRY_PAYMENT"), F.lit(5.0).alias("AMT_PAYMENT"))
    settled = histories.settled_instalments(payments)
    tasks = settled.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 30 and max(r["count"] for r in tasks) < 150
    assert {(r.paid, r.days_late) for r in settled.collect()} == {(10.0, 10.0)}
