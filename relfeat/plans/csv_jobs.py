"""Jobs over a folder of CSV exports, one file (or folder) per table.

These are the project's development loads: each table is cut to the leading
fraction of its lines, optionally compacted, and fed to the same pipelines as
the Parquet tables. With ``in_parts`` each table's folder is one file stored in
parts, of which only the first has the header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.operators import narrow as N
from relfeat.operators.profile import shapes
from relfeat.plans import credit as K
from relfeat.plans.schemas import struct_of
from relfeat.session import new_shared_dir
from relfeat.sources import csv as S

# Source file names of the tables in a CSV export, and their encodings.
CSV_FILE_NAMES = {
    K.APPLICATION_TRAIN: "application_train.csv",
    K.APPLICATION_TEST: "application_test.csv",
    K.SAMPLE_SUBMISSION: "sample_submission.csv",
    K.BUREAU: "bureau.csv",
    K.BUREAU_BALANCE: "bureau_balance.csv",
    K.PREVIOUS: "previous_application.csv",
    K.POS_CASH: "POS_CASH_balance.csv",
    K.CREDIT_CARD: "credit_card_balance.csv",
    K.INSTALLMENTS: "installments_payments.csv",
    K.COLUMN_DESCRIPTIONS: "HomeCredit_columns_description.csv",
}
CSV_ENCODINGS = {K.COLUMN_DESCRIPTIONS: "latin1"}
# Tables of the exploration load, in load order; the last one is read whole.
EXPLORATION_TABLES = (K.APPLICATION_TRAIN, K.BUREAU_BALANCE, K.BUREAU, K.CREDIT_CARD,
                      K.POS_CASH, K.INSTALLMENTS, K.PREVIOUS, K.SAMPLE_SUBMISSION,
                      K.COLUMN_DESCRIPTIONS)


def csv_path(csv_dir: str, table: str) -> str:
    return f"{csv_dir.rstrip('/')}/{CSV_FILE_NAMES[table]}"


def load_csv_table(spark: SparkSession, csv_dir: str, table: str,
                   fraction: float | None = None, compact: bool = False,
                   keep_order: bool = False, in_parts: bool = False) -> DataFrame:
    """One table of the export: leading fraction, inferred types, optional narrowing.

    Narrow types are chosen from the loaded rows only.
    """
    df = S.read_csv(spark, csv_path(csv_dir, table), CSV_ENCODINGS.get(table, "UTF-8"),
                    fraction=fraction, keep_order=keep_order, in_parts=in_parts)
    if compact:
        order = [c for c in S.ORDER_COLS if c in df.columns]
        chosen = N.choose_types(df.drop(*order))
        df = df.select(*[N.convert(f.name, chosen[f.name][1]) if f.name in chosen
                         else F.col(f"`{f.name}`") for f in df.schema.fields])
    return df


def compact_load(spark: SparkSession, csv_dir: str, table: str, fraction: float | None = 0.001,
                 report_dir: str | None = None, in_parts: bool = False) -> tuple[DataFrame, tuple[int, int]]:
    """The standard development load: leading fraction, narrowed; with its shape.

    Each load writes its shape to ``report_dir`` (table_name, rows, columns).
    """
    df = load_csv_table(spark, csv_dir, table, fraction, compact=True, in_parts=in_parts)
    shape = (df.count(), len(df.columns))
    spark.createDataFrame([(table, *shape)], "table_name string, rows bigint, columns int") \
        .write.parquet(report_dir or new_shared_dir(spark, "load_report"))
    return df, shape


def dataset_shapes(spark: SparkSession, csv_dir: str, fraction: float = 0.01,
                   tables: Sequence[str] = EXPLORATION_TABLES, in_parts: bool = False) -> DataFrame:
    """(table_name, rows, columns): the exploration load, each table cut to its prefix.

    The column description table is read whole, as Latin-1.
    """
    loaded = {t: load_csv_table(spark, csv_dir, t,
                                fraction=None if t == K.COLUMN_DESCRIPTIONS else fraction, in_parts=in_parts)
              for t in tables}
    return shapes(loaded)


def development_feature_matrix(spark: SparkSession, csv_dir: str, fraction: float = 0.001,
                               in_parts: bool = False) -> DataFrame:
    """The development run: prefixes of every input, compacted, then the feature matrix."""
    tables: dict[str, DataFrame] = {}
    for t in K.HISTORY_TABLES:
        tables[t] = load_csv_table(spark, csv_dir, t, fraction, compact=True, in_parts=in_parts)
    apps = load_csv_table(spark, csv_dir, K.APPLICATION_TRAIN, fraction, compact=True,
                          keep_order=True, in_parts=in_parts)
    tables[K.APPLICATION_TRAIN] = apps
    matrix, _, _ = K.feature_matrix(tables, order_by=S.ORDER_COLS)
    return matrix


def ingest_table(spark: SparkSession, path: str, table: str, out_dir: str,
                 quarantine_dir: str, report_dir: str, encoding: str = "UTF-8", in_parts: bool = False) -> dict[str, int]:
    """Ingest CSV files of ``table`` with its declared schema.

    Valid rows are written as Parquet to ``out_dir``, invalid lines with file
    name and line number to ``quarantine_dir``, and the counts of both to
    ``report_dir`` (one row: table_name, valid, quarantined). None of these
    folders may exist. Returns the counts.
    """
    valid, invalid = S.ingest_csv(spark, path, struct_of(table), encoding, in_parts=in_parts)
    valid.write.parquet(out_dir)
    invalid.write.parquet(quarantine_dir)
    counts = {"valid": spark.read.parquet(out_dir).count(),
              "quarantined": spark.read.parquet(quarantine_dir).count()}
    spark.createDataFrame([(table, *counts.values())], "table_name string, valid bigint, quarantined bigint") \
        .write.parquet(report_dir)
    return counts


def line_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """(table_name, lines) for CSV exports given as table -> path."""
    parts = [S.count_lines(spark, p).agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint")
                                         .alias("lines"))
             .select(F.lit(t).alias("table_name"), "lines") for t, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
