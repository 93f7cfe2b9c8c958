"""Streamed rollups and the folder ingest equal their batch versions, across restarts."""

from __future__ import annotations

import math
import os
from pyspark.sql import types as T

from pyspark.sql import functions as F

from relfeat.plans import credit as K
from relfeat.plans import jobs
from relfeat.plans.schemas import struct_of
from relfeat.sources.tables import read_table, read_table_in_file_order
from relfeat.streaming import ingest as IS
from relfeat.streaming import features as FS
from relfeat.streaming import rollups as R
from relfeat.streaming.batches import read_batches, write_batch


def close_rows(a, b):
    a, b = sorted(map(tuple, a)), sorted(map(tuple, b))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)


def _pieces(df, n):
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.monotonically_increasing_id()),
               F.lit(n))
    tagged = df.select("*", h.alias("_p"))
    return [tagged.where(F.col("_p") == i).drop("_p") for i in range(n)]


def _run(spark, root, table, spec, late=None):
    src = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), table)
    if late is not None:
        src = src.unionByName(late)
    pieces = _pieces(src, 4)
    for phase in ((0, 1), (2, 3)):
        for i in phase:
            pieces[i].write.parquet(f"{root}/in/p{i}")
        R.start_rollup_stream(spark, f"{root}/in/*", struct_of(table), spec,
                              f"{root}/result", f"{root}/ck").awaitTermination()
    return src, R.read_rollup(spark, f"{root}/result", spec, struct_of(table))


def test_installments_stream_equals_batch(spark, tmp_out):
    src, out = _run(spark, tmp_out, K.INSTALLMENTS, R.INSTALLMENTS_SPEC)
    batch = K.installments_rollup(src)
    assert out.columns == batch.columns
    close_rows(out.collect(), batch.select(*out.columns).collect())


def test_bureau_balance_stream_with_late_value(spark, tmp_out):
    # A status value that appears only in late rows (made up for the test).
    late = spark.createDataFrame([(1, -1, "Z"), (1, None, None)],
                                 "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    src, out = _run(spark, tmp_out, K.BUREAU_BALANCE, R.BUREAU_BALANCE_SPEC, late)
    batch = K.bureau_balance_rollup(src)
    assert sorted(out.columns) == sorted(batch.columns)
    assert "avg_bureau_bal_bureau_bal_status__Z" in out.columns
    close_rows(out.select(*batch.columns).collect(), batch.collect())


def test_partial_sums_grow_with_keys_and_values_only(spark, tmp_out):
    """A key has one row for all numeric columns, and one for each category value it has."""
    spec = R.RollupSpec("k", "avg_", categories={"c": "c"}, count=("rows_with_d", "d"))
    rows = spark.createDataFrame([(1, 2.0, 10, "x", None), (1, 4.0, None, "x", 5), (1, None, 20, "Y", 6), (2, float("nan"), None, None, 7),
                                  (None, 1.0, 1, "z", 1)], "k long, a double, b long, c string, d long")
    sums = R.partial_sums(rows, spec)
    assert sorted((r["key"], r["value"] or "", r["n"]) for r in sums.collect()) == [(1, "", 3), (1, "Y", 1), (1, "x", 2), (2, "", 1)]
    for batch in (0, 1):
        write_batch(sums, tmp_out, batch)
    out = R.read_rollup(spark, tmp_out, spec, rows.schema)
    assert out.columns == ["k", "avg_a", "avg_b", "avg_d", "avg_c_Y", "avg_c_x", "avg_rows_with_d"]
    assert sorted(map(tuple, out.collect())) == [(1, 3.0, 15.0, 5.5, 1 / 3, 2 / 3, 4.0), (2, None, None, 7.0, 0.0, 0.0, 2.0)]


def test_folder_ingest_stream_takes_each_file_once(spark, tmp_out):
    folder = os.path.join(tmp_out, "landing")
    os.makedirs(folder)
    # Made-up CSV files; the second holds a bad number.
    files = {"a.csv": "x,y\n1,2.5\n2,3.5\n", "b 2%20.csv": "x,y\n3,oops\n4,4.5\n"}
    schema = T.StructType.fromDDL("x bigint, y double")

    def run():
        IS.start_csv_folder_ingest(spark, folder, schema, f"{tmp_out}/table",
                                   f"{tmp_out}/quarantine", f"{tmp_out}/ck").awaitTermination()

    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
        run()
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(files["a.csv"])
    run()
    rows = sorted(tuple(r) for r in read_batches(spark, f"{tmp_out}/table", schema).collect())
    assert rows == [(1, 2.5), (2, 3.5), (4, 4.5)]
    bad = [(r.line_number, r.line) for r in read_batches(spark, f"{tmp_out}/quarantine", IS.QUARANTINE).collect()]
    assert bad == [(2, "3,oops")]


def test_replayed_and_unfinished_batches_count_once(spark, tmp_out):
    rows = spark.range(5)
    for _ in range(2):
        write_batch(rows, tmp_out, 0)
    write_batch(rows, tmp_out, 1)
    write_batch(rows, tmp_out, 2)
    # An attempt without the mark that Spark writes last.
    os.remove(os.path.join(tmp_out, "batch=2", os.listdir(os.path.join(tmp_out, "batch=2"))[0], "_SUCCESS"))
    assert sorted(r.id for r in read_batches(spark, tmp_out, "id bigint").collect()) == sorted([*range(5)] * 2)
    assert read_batches(spark, f"{tmp_out}/none", "id bigint").count() == 0


def test_streamed_feature_matrix_equals_batch(spark, data_root, tmp_out):
    folder = os.path.join(data_root, "sf0.001")
    for table in K.HISTORY_TABLES:
        for i, piece in enumerate(_pieces(read_table(spark, folder, table), 2)):
            piece.write.parquet(f"{tmp_out}/in/{table}/p{i}")
    for query in FS.start_feature_streams(spark, {t: f"{tmp_out}/in/{t}/*" for t in K.HISTORY_TABLES},
                                          f"{tmp_out}/out", files_per_trigger=100):
        query.awaitTermination()
    streamed = FS.refresh(spark, read_table_in_file_order(spark, folder, K.APPLICATION_TRAIN), f"{tmp_out}/out")
    batch = jobs.feature_matrix(spark, folder)
    assert sorted(streamed.columns) == sorted(batch.columns)
    names = [K.CURR, *sorted(set(batch.columns) - {K.CURR})]
    key = names.index(K.CURR)
    a, b = (sorted(map(tuple, df.select(*names).collect()), key=lambda r: r[key]) for df in (streamed, batch))
    assert len(a) == len(b)
    for x, y in zip(a, b, strict=True):
        assert all(u == v or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9) for u, v in zip(x, y, strict=True))
