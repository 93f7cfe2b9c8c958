"""CSV sources: missing tokens, encodings, quoting, line counts, prefixes, ingest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from relfeat.sources import csv as S


def write(tmp_path, name, data: bytes) -> str:
    path = os.path.join(str(tmp_path), name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_missing_tokens_and_types(spark, tmp_path):
    tokens = [t for t in S.NULL_TOKENS if t]
    lines = ["i,f,s,t,d"] + [f"{k},{k}.5,{tok},XNA,2020-01-01" for k, tok in enumerate(tokens)]
    lines.append(f"{len(tokens)},,x,,2020-01-02")
    path = write(tmp_path, "a.csv", ("\n".join(lines) + "\n").encode())
    df = S.read_csv(spark, path)
    types = dict(df.dtypes)
    assert types == {"i": "bigint", "f": "double", "s": "string", "t": "string", "d": "string"}
    rows = df.orderBy("i").collect()
    assert [r.s for r in rows] == [None] * len(tokens) + ["x"]
    assert rows[0].t == "XNA" and rows[-1].t is None and rows[-1].f is None
    assert rows[0].d == "2020-01-01"


def test_quotes_and_spaces(spark, tmp_path):
    path = write(tmp_path, "q.csv", b'a,b\n1,"a ""x"", b"\n2,  padded  \n')
    rows = S.read_csv(spark, path).orderBy("a").collect()
    assert rows[0].b == 'a "x", b'
    assert rows[1].b == "  padded  "


def test_latin1(spark, tmp_path):
    path = write(tmp_path, "l.csv", b"id,name\n1,caf\xe9\n2,\xa3 5\n")
    rows = S.read_csv(spark, path, "latin1").orderBy("id").collect()
    assert [r.name for r in rows] == ["café", "£ 5"]


def test_line_count(spark, tmp_path):
    path = write(tmp_path, "n.csv", b"a,b\n1,x\ry\n\n2,z")
    assert S.total_lines(spark, path) == 4


@pytest.mark.parametrize("data_rows,fraction,kept", [
    (98, 0.01, 0), (99, 0.01, 1), (1500, 0.01, 15), (1500, 0.001, 1), (150, 0.001, 0)])
def test_leading_fraction(spark, tmp_path, data_rows, fraction, kept):
    body = "".join(f"{i},{i * 2}\n" for i in range(data_rows))
    path = write(tmp_path, "f.csv", ("k,v\n" + body).encode())
    df = S.read_csv(spark, path, fraction=fraction)
    rows = sorted(r.k for r in df.collect())
    assert rows == list(range(kept))


def test_prefix_across_many_splits(spark, tmp_path):
    """A file split across many partitions still yields its leading rows."""
    body = "".join(f"{i},{'x' * 50}\n" for i in range(20000))
    path = write(tmp_path, "big.csv", ("k,v\n" + body).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = S.read_csv_text(spark, path)
        assert raw.rdd.getNumPartitions() > 4
        got = sorted(int(r.k) for r in S.leading_rows(raw, 7777).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(range(7777))


def test_ingest_quarantine(spark, tmp_path):
    # Made-up lines: one with a bad number, one with a field too many.
    path = write(tmp_path, "i.csv",
                 b'a,b,c\n1,2.5,x\n2,"12,5x",y\n3,NA,z\n4,1.0,w,extra\n\n5,1e3,"q, r"\nx,1,y\n')
    schema = T.StructType.fromDDL("a bigint, b double, c string")
    valid, invalid = S.ingest_csv(spark, path, schema)
    assert sorted(tuple(r) for r in valid.collect()) == [
        (1, 2.5, "x"), (3, None, "z"), (5, 1000.0, "q, r")]
    bad = sorted((r.line_number, r.line) for r in invalid.collect())
    assert bad == [(3, '2,"12,5x",y'), (5, "4,1.0,w,extra"), (8, "x,1,y")]
    assert all(r.file_path.endswith("i.csv") for r in invalid.collect())


def test_text_round_trip(spark, tmp_path):
    """Random text written by Spark's CSV writer reads back unchanged."""
    import random
    rng = random.Random(11)
    alphabet = 'ab ,"\';:|/é€\t-+.()xyz09\\'
    values = set()
    while len(values) < 400:
        v = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))
        if v not in S.NULL_TOKENS and not v.strip(" \t").replace(".", "").isdigit():
            values.add(v)
    rows = [(i, v) for i, v in enumerate(sorted(values))]
    out = os.path.join(str(tmp_path), "rt")
    (spark.createDataFrame(rows, "k long, v string").coalesce(1).write
     .options(header="true", escape='"', quote='"', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false").csv(out))
    back = S.read_csv(spark, out)
    assert dict(back.dtypes)["v"] == "string"
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_declared_schema_skips_inference(spark, tmp_path):
    path = write(tmp_path, "s.csv", b"a,b\n1,2\n3,NA\n")
    df = S.read_csv(spark, path, schema="a int, b double")
    assert df.dtypes == [("a", "int"), ("b", "double")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.0), (3, None)]


def test_compact_prefix_matches_brute_force(spark, sf_dir, tmp_path):
    """The compacted leading rows equal the first rows of the table, narrowed by hand."""
    import numpy as np
    from pyspark.sql import functions as F

    from relfeat.operators import narrow as N
    src = spark.read.parquet(os.path.join(sf_dir, "installments_payments.parquet"))
    ordered = src.select("*", F.col("_metadata.row_index").alias("_i")).orderBy("_i").drop("_i")
    out = os.path.join(str(tmp_path), "inst.csv")
    (ordered.coalesce(1).write.options(header="true", escape='"', quote='"',
                                       ignoreLeadingWhiteSpace="false",
                                       ignoreTrailingWhiteSpace="false").csv(out))
    lines = src.count() + 1
    n = int(lines * 0.01)
    df = S.read_csv(spark, out, fraction=0.01)
    chosen = N.choose_types(df)
    narrowed, _ = N.narrow_table(df)
    head = ordered.limit(n).collect()
    got = sorted(tuple(r) for r in narrowed.collect())
    want = []
    for r in head:
        row = []
        for c in src.columns:
            v, tier = r[c], chosen[c][1]
            if v is None or tier in ("tinyint", "smallint", "int", "bigint", "double"):
                row.append(v)
            else:
                row.append(float(np.float16(v)) if tier == "half" else float(np.float32(v)))
        want.append(tuple(row))
    assert len(got) == n
    assert got == sorted(want)


def test_prefix_across_files(spark, tmp_path):
    folder = os.path.join(str(tmp_path), "many")
    os.makedirs(folder)
    for f, start in (("a.csv", 0), ("b.csv", 60), ("c.csv", 130)):
        n = {"a.csv": 60, "b.csv": 70, "c.csv": 40}[f]
        write(tmp_path, os.path.join("many", f),
              ("k\n" + "".join(f"{start + i}\n" for i in range(n))).encode())
    raw = S.read_csv_text(spark, folder)
    got = sorted(int(r.k) for r in S.leading_rows(raw, 100).collect())
    assert got == list(range(100))


def test_prefix_stores_only_its_splits_and_survives_another_cut(spark, tmp_path):
    """Splits depend on the number of cores; the prefix must not, and what is stored follows its length."""
    folder = os.path.join(str(tmp_path), "cut")
    os.makedirs(folder)
    for f in range(3):
        write(tmp_path, os.path.join("cut", f"{f}.csv"), ("k,v\n" + "".join(f"{f * 10000 + i},{'x' * 50}\n" for i in range(10000))).encode())
    raw = S.read_csv_text(spark, folder)
    try:
        for n, most in ((1, 1300), (700, 2600), (10_000, 11_300), (10_001, 11_300), (29_999, 30_000), (30_000, 30_000), (40_000, 30_000)):
            spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
            held = S.holding_prefix(raw, n)
            assert min(n, 30_000) <= held.count() <= most
            spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
            got = S.with_positions(held).where(f"{S.POSITION} < {n}").select("k").collect()
            assert sorted(int(r.k) for r in got) == list(range(min(n, 30_000)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_of_a_folder_are_matched_by_their_own_header(spark, tmp_path):
    folder = os.path.join(str(tmp_path), "mixed files")
    os.makedirs(folder)
    for name, data in (("1.csv", b"a,b\n1,x\n2,y\n"), ("2.csv", b"b,a\r\nz,3\r\n"), ("3.csv", b"a,b\n4,w\n")):
        write(tmp_path, os.path.join("mixed files", name), data)
    want = [(1, "x"), (2, "y"), (3, "z"), (4, "w")]
    assert sorted(tuple(r) for r in S.read_csv(spark, folder).collect()) == want
    assert sorted(tuple(r) for r in S.read_csv(spark, folder, fraction=0.5).collect()) == want[:3]
    valid, invalid = S.ingest_csv(spark, folder, T.StructType.fromDDL("a bigint, b string"))
    assert sorted(tuple(r) for r in valid.collect()) == want and invalid.count() == 0
    write(tmp_path, os.path.join("mixed files", "4.csv"), b"a,c\n5,v\n")
    with pytest.raises(ValueError, match="4.csv"):
        S.read_csv(spark, folder)
