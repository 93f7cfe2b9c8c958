"""Loads and encoders on inputs that once lost rows or were refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relfeat.operators.encode import factorize, one_hot
from relfeat.plans import credit as K
from relfeat.plans import model
from relfeat.plans.integrity import sample_applicants
from relfeat.sources.csv import ingest_csv, leading_rows, read_csv_text
from relfeat.streaming.batches import read_batches
from relfeat.streaming.ingest import start_csv_folder_ingest

SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])


@pytest.fixture
def cores(spark):
    def use(n: int) -> None:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(n))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield use
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_all_rows_survive_a_change_of_cores(spark, tmp_path, cores):
    path = tmp_path / "rows.csv"
    path.write_text("a,b\n" + "".join(f"{i},x{i}\n" for i in range(60_000)))
    cores(4)
    valid, invalid = ingest_csv(spark, str(path), SCHEMA)
    first = leading_rows(read_csv_text(spark, str(path)), 30_000)
    cores(7)
    assert (valid.count(), invalid.count()) == (60_000, 0)
    assert first.agg(F.count("*"), F.max(F.col("a").cast("int"))).first()[:] == (30_000, 29_999)


def test_columns_follow_the_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("b,a\nx,1\n")
    (tmp_path / "two.csv").write_text("a,b\n2,y\n")
    valid, _ = ingest_csv(spark, [str(tmp_path / "one.csv"), str(tmp_path / "two.csv")], SCHEMA)
    assert sorted(map(tuple, valid.collect())) == [(1, "x"), (2, "y")]
    (tmp_path / "three.csv").write_text("a,c\n2,y\n")
    with pytest.raises(ValueError, match="three.csv"):
        ingest_csv(spark, str(tmp_path / "three.csv"), SCHEMA)


def test_stream_takes_file_names_with_spaces(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "new file.csv").write_text("a,b\n1,x\n")
    out = [str(tmp_path / n) for n in ("table", "bad", "state")]
    start_csv_folder_ingest(spark, str(folder), SCHEMA, *out).awaitTermination()
    assert [tuple(r) for r in read_batches(spark, out[0], SCHEMA).collect()] == [(1, "x")]


def test_many_values_are_coded(spark):
    df = spark.range(12_000).select("id", F.concat(F.lit("v"), "id").alias("c"))
    coded, dictionary = factorize(df, ["c"], ["id"])
    assert dictionary.count() == 12_000
    assert coded.where("id <> c").count() == 0
    few = one_hot(df.where("id < 3"), ["c"])
    assert few.columns == ["id", "c", "c_v0", "c_v1", "c_v2"]


def test_sample_holds_no_applicant_without_application(spark):
    row = spark.createDataFrame([(1, 10, 100), (2, 20, 200)], "SK_ID_CURR long, SK_ID_BUREAU long, SK_ID_PREV long")
    tables = {name: row for name in K.HISTORY_TABLES}
    tables |= {K.APPLICATION_TRAIN: row.where("SK_ID_CURR = 1"), K.APPLICATION_TEST: row.where("false")}
    ids, sampled = sample_applicants(tables, 1.0, 3)
    assert [r[0] for r in ids.collect()] == [1]
    assert {name: df.count() for name, df in sampled.items() if name != K.APPLICATION_TEST} == {
        name: 1 for name in K.FEATURE_TABLES}


def test_model_takes_a_feature_without_values(spark):
    rows = spark.range(200).select(
        F.col("id").alias(K.CURR), (F.col("id") % 2).cast("double").alias("label"), F.lit(True).alias("is_train"),
        (F.col("id") % 2 + F.rand(1)).alias("f0"), F.lit(None).cast("double").alias("f1"),
        F.lit(0.0).alias("m0"), F.lit(1.0).alias("m1"))
    scores = model.out_of_fold_scores(rows, ["f0", "f1"], folds=2)
    assert scores.where("probability between 0 and 1").count() == 200


def test_fitting_reads_its_rows_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(200).select((F.col("id") % 2).cast("double").alias("label"), (F.col("id") % 7 + F.col("id") % 2).cast("double").alias("f0"),
                                   F.lit(0.0).alias("m0"))
    model.fit(["f0"], rows.mapInArrow(counted, rows.schema))
    assert read.value == 2 * 200
