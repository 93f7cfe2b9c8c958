"""The training feature matrix fed by streams of the six history tables.

Each history table is a stream: the single-level rollups (previous
applications, POS/cash, card months, instalments) and the per-credit
bureau-balance summary are streamed rollups; bureau credits are landed as
rows, because the bureau rollup averages per-credit values and needs each
credit with its summary. Applications are plain files. ``refresh`` joins the
current results into the matrix with the batch operators, so after all rows
have arrived it equals the batch feature matrix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from relfeat.operators.joins import chain_left_joins, left_join
from relfeat.operators.rollup import rollup
from relfeat.plans import credit as K
from relfeat.plans.schemas import struct_of
from relfeat.streaming import rollups as R
from relfeat.streaming.batches import read_batches

STREAMED_ROLLUPS = {
    K.BUREAU_BALANCE: R.BUREAU_BALANCE_SPEC,
    K.PREVIOUS: R.PREVIOUS_SPEC,
    K.POS_CASH: R.POS_CASH_SPEC,
    K.CREDIT_CARD: R.CREDIT_CARD_SPEC,
    K.INSTALLMENTS: R.INSTALLMENTS_SPEC,
}


def start_feature_streams(spark: SparkSession, sources: Mapping[str, str], out_dir: str,
                          files_per_trigger: int = 1, available_now: bool = True
                          ) -> list[StreamingQuery]:
    """Start one stream per history table; ``sources`` maps table -> arriving files."""
    queries = []
    for table, spec in STREAMED_ROLLUPS.items():
        queries.append(R.start_rollup_stream(
            spark, sources[table], struct_of(table), spec, f"{out_dir}/{table}/result",
            f"{out_dir}/{table}/checkpoint", files_per_trigger, available_now=available_now))
    queries.append(R.start_landing_stream(
        spark, sources[K.BUREAU], struct_of(K.BUREAU), f"{out_dir}/{K.BUREAU}/rows",
        f"{out_dir}/{K.BUREAU}/checkpoint", files_per_trigger, available_now=available_now))
    return queries


def refresh(spark: SparkSession, applications: DataFrame, out_dir: str) -> DataFrame:
    """The feature matrix from what the streams have written so far.

    ``applications`` carries its file order (``_file``, ``_pos``), as the
    batch matrix expects.
    """
    results = {t: R.read_rollup(spark, f"{out_dir}/{t}/result", spec, struct_of(t))
               for t, spec in STREAMED_ROLLUPS.items()}
    bureau = read_batches(spark, f"{out_dir}/{K.BUREAU}/rows", struct_of(K.BUREAU))
    encoded = K.bureau_encoded(bureau)
    full = left_join(encoded, results[K.BUREAU_BALANCE], K.BUREAU_ID, suffixes=("", "_bur_bal"))
    bureau_rollup = rollup(full, K.CURR, count=("count_bureau_per_curr", K.BUREAU_ID),
                           drop=[K.BUREAU_ID], prefix=K.BUREAU_PREFIX)
    features = applications.drop(K.LABEL) if K.LABEL in applications.columns else applications
    coded, _ = K.coded_applications(features)
    return chain_left_joins(coded, [bureau_rollup, results[K.PREVIOUS], results[K.POS_CASH],
                                    results[K.CREDIT_CARD], results[K.INSTALLMENTS]], K.CURR)
