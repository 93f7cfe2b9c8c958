"""CSV sources: typed scans, line counts, leading-fraction cuts, checked ingest.

A headed CSV file is read as text columns first; the missing-value tokens
are turned into NULL, and one aggregate over the loaded rows decides per
column whether it is integer, floating, boolean or text. Spark's own
``inferSchema`` differs (it keeps ``NA`` columns as text and infers dates), so
inference is done here with built-in expressions in a single pass.

File order is kept without sorting: every row carries its file, the start of
its input split and an id that increases inside the split, and positions come
from a small table with one row per split.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relfeat.functions.expressions import col, exprs, sql_ident, sql_string
from relfeat.operators.ordering import materialize, positions_in_file_order, positions_in_scan, store

# Field values read as missing: the empty field and the default NA tokens of
# the pandas CSV reader.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null")
# Text read as booleans.
TRUE_TOKENS = ("True", "TRUE", "true")
FALSE_TOKENS = ("False", "FALSE", "false")
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"

# Encoding names Spark's CSV reader does not accept, and what they mean.
ENCODING_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "l1": "ISO-8859-1",
                    "iso8859-1": "ISO-8859-1", "utf8": "UTF-8"}

FILE, BLOCK, SEQ, POSITION = "_file", "_block", "_seq", "_position"
ORDER_COLS = (FILE, BLOCK, SEQ)

# Reader options shared by scans and ingest: doubled quotes inside quoted
# fields, white space kept, one line per record.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "multiLine": "false", "mode": "PERMISSIVE"}


def spark_encoding(encoding: str) -> str:
    return ENCODING_ALIASES.get(encoding.lower(), encoding)


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, lines) per file: newline-terminated lines, plus a final unterminated one.

    Blank lines count; a lone carriage return does not end a line. The text
    source splits files across tasks, so this is a parallel count.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return (lines.groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("lines")))


def total_lines(spark: SparkSession, path: str) -> int:
    row = count_lines(spark, path).agg(F.sum("lines").alias("n")).collect()[0]
    return int(row["n"] or 0)


def header_columns(spark: SparkSession, path: str, encoding: str = "UTF-8") -> list[str]:
    """Column names from the header line (reads only the first lines)."""
    reader = spark.read.options(**CSV_OPTIONS).option("encoding", spark_encoding(encoding))
    return reader.option("inferSchema", "false").csv(path).columns


def files_by_header(spark: SparkSession, path: str | Sequence[str], encoding: str = "UTF-8"
                    ) -> list[tuple[list[str], list[str] | None]]:
    """(column names, files) for each different header among the files of ``path``.

    With one header for all, the files are None, which means every file. A folder of several files is
    read once as text to find each file's first line.
    """
    lines = spark.read.option("lineSep", "\n").option("encoding", spark_encoding(encoding)).text(path)
    if len(lines.inputFiles()) > 1:
        first = (lines.select(F.regexp_replace("value", "\r$", "").alias("line"), F.col("_metadata.file_path").alias(FILE),
                              F.col("_metadata.file_block_start").alias(BLOCK), F.monotonically_increasing_id().alias(SEQ))
                 .where((F.col(BLOCK) == 0) & (F.length("line") > 0))
                 .groupBy(FILE).agg(F.min_by("line", SEQ).alias("line")))
        headers = first.groupBy("line").agg(F.sort_array(F.collect_list(FILE)).alias("files")).collect()
        if len(headers) > 1:
            return [(next(csv.reader([r["line"].removeprefix("\ufeff")])), r["files"]) for r in sorted(headers, key=lambda r: r["files"])]
    return [(header_columns(spark, path, encoding), None)]


def first_part(spark: SparkSession, path: str, encoding: str = "UTF-8") -> tuple[str, list[str]]:
    """(file name, column names) of the part with the header, the first by name, of a file stored in parts."""
    lines = spark.read.option("lineSep", "\n").option("encoding", spark_encoding(encoding)).text(path)
    name = unquote(min(lines.inputFiles()).rsplit("/", 1)[-1])
    line = (lines.where((F.col("_metadata.file_name") == name) & (F.col("_metadata.file_block_start") == 0))
            .select(F.regexp_replace("value", "\r$", "").alias("line"), F.monotonically_increasing_id().alias(SEQ))
            .where(F.length("line") > 0).agg(F.min_by("line", SEQ)).first()[0])
    return name, next(csv.reader([line.removeprefix("\ufeff")]))


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8",
                  columns: Sequence[str] | None = None, in_parts: bool = False) -> DataFrame:
    """Every field as text, with file-order columns ``_file``, ``_block``, ``_seq``.

    Each file's columns are matched by its own header; the first file's header
    gives their order, and a file with other names is an error. Given ``columns`` name the
    fields of every file by position instead. ``_seq`` is taken at the scan, so it increases row by row inside each
    input split; with ``_file`` and ``_block`` it orders rows as in the files.

    With ``in_parts`` the folder ``path`` is one file cut between lines: its
    parts follow each other by name, and only the first begins with the header.
    """
    if in_parts:
        begin, first = first_part(spark, path, encoding)
        begins = F.col("_metadata.file_name") == begin
        scans = [(list(columns or first), begins, "true"), (list(columns or first), ~begins, "false")]
    else:
        headers = [(list(columns), None)] if columns is not None else files_by_header(spark, path, encoding)
        for names, files in headers:
            if sorted(names) != sorted(headers[0][0]):
                raise ValueError(f"{files[0]} has the columns {names}, not {headers[0][0]}")
        scans = [(names, F.lit(True) if files is None else F.col("_metadata.file_path").isin(files), "true") for names, files in headers]
    first, parts = scans[0][0], []
    for names, chosen, header in scans:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = (spark.read.options(**CSV_OPTIONS).option("header", header).option("encoding", spark_encoding(encoding))
              .option("enforceSchema", "true").schema(schema).csv(path).where(chosen))
        parts.append(df.select(*[col(n) for n in first], F.col("_metadata.file_path").alias(FILE),
                               F.col("_metadata.file_block_start").alias(BLOCK),
                               F.monotonically_increasing_id().alias(SEQ)))
    return reduce(DataFrame.union, parts)


def with_positions(df: DataFrame) -> DataFrame:
    """Add ``_position``, the 0-based row position in file order."""
    return positions_in_file_order(df, [FILE, BLOCK], SEQ, name=POSITION)


def holding_prefix(df: DataFrame, n: int) -> DataFrame:
    """The rows of the input splits that hold the first ``n`` rows in file order, and of no later ones.

    Rows are counted per split without storing any. The result is bounded by
    the byte where the last needed split ends, so it holds the prefix
    without gaps also if a later scan cuts the files elsewhere.
    """
    splits = store(df.groupBy(FILE, BLOCK).agg(F.count(F.lit(1)).alias("_n")))
    files = splits.groupBy(FILE).agg(F.sum("_n").alias("_n"))
    ahead = files.withColumn("_until", F.sum("_n").over(Window.orderBy(FILE)))
    last = ahead.where(F.col("_until") >= n).orderBy(FILE).first()
    if last is None:
        return df
    inside = splits.where(F.col(FILE) == last[FILE])
    starts = inside.withColumn("_before", F.sum("_n").over(Window.orderBy(BLOCK)) - F.col("_n"))
    end = starts.where(F.col("_before") >= n - last["_until"] + last["_n"]).agg(F.min(BLOCK)).first()[0]
    within = F.lit(True) if end is None else F.col(BLOCK) < end
    return df.where((F.col(FILE) < last[FILE]) | ((F.col(FILE) == last[FILE]) & within))


def leading_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in file order, found by position rather than a sort.

    Only the splits that hold them are stored, so disk use follows the prefix, not the source.
    """
    if n <= 0:
        return df.limit(0)
    return with_positions(holding_prefix(df, n)).where(F.col(POSITION) < n).drop(POSITION)


def null_tokens(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def _is_int(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def _is_float(c: Column) -> Column:
    return c.rlike(FLOAT_PATTERN) & c.try_cast("double").isNotNull()


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """column -> bigint | double | boolean | string, from one aggregate.

    A column whose non-NULL fields are all integers is bigint; all numbers,
    double; all true/false words, boolean; anything else is text. A column
    with no values at all is double, as an all-missing numeric column.

    Each field is classified once (a CASE that stops at the first match) and
    the classes seen are OR-ed into one bit set per column.
    """
    if not columns:
        return {}
    words = ", ".join(sql_string(t) for t in TRUE_TOKENS + FALSE_TOKENS)
    aggs = []
    for i, c in enumerate(columns):
        v = sql_ident(c)
        aggs.append(
            f"bit_or(CASE WHEN {v} IS NULL THEN 0"
            f" WHEN {v} RLIKE {sql_string(INTEGER_PATTERN)} AND try_cast({v} AS BIGINT) IS NOT NULL"
            f" THEN 1 WHEN {v} RLIKE {sql_string(FLOAT_PATTERN)}"
            f" AND try_cast({v} AS DOUBLE) IS NOT NULL THEN 2"
            f" WHEN {v} IN ({words}) THEN 4 ELSE 8 END) AS _k{i}")
    row = df.agg(*exprs(aggs)).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        seen = row[f"_k{i}"] or 0
        if seen == 0 or seen in (2, 3):
            out[c] = "double"
        elif seen == 1:
            out[c] = "bigint"
        elif seen == 4:
            out[c] = "boolean"
        else:
            out[c] = "string"
    return out


def typed_value(c: Column, data_type: str) -> Column:
    """A text field converted to ``data_type``; fields that do not parse give NULL."""
    if data_type == "string":
        return c
    if data_type == "boolean":
        return (F.when(c.isin(list(TRUE_TOKENS)), F.lit(True))
                .when(c.isin(list(FALSE_TOKENS)), F.lit(False)))
    if data_type in ("bigint", "int", "smallint", "tinyint"):
        return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(data_type))
    return F.when(c.rlike(FLOAT_PATTERN), c.try_cast(data_type))


def read_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
             fraction: float | None = None, tokens: Sequence[str] = NULL_TOKENS,
             keep_order: bool = False, schema: T.StructType | str | None = None, in_parts: bool = False) -> DataFrame:
    """A headed CSV file (or folder of them, or of its parts: ``in_parts``) as a typed table.

    With ``fraction`` only the first ``int(lines * fraction)`` data rows are
    kept, ``lines`` being the physical line count of the files, header
    included; types are then inferred from the kept rows only, and the kept
    rows are materialised once so inference and the result do not scan the
    files again. A given ``schema`` (names and types of the header's
    columns) replaces inference. The result is not ordered; with
    ``keep_order`` the file-order columns stay on it.
    """
    raw = read_csv_text(spark, path, encoding, in_parts=in_parts)
    names = [c for c in raw.columns if c not in ORDER_COLS]
    if fraction is not None:
        raw = materialize(leading_rows(raw, int(total_lines(spark, path) * fraction)))
    cleaned = raw.select(*[null_tokens(col(c), tokens).alias(c) for c in names],
                         *ORDER_COLS)
    if schema is not None:
        declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        types = {f.name: f.dataType.simpleString() for f in declared.fields}
        missing = [c for c in names if c not in types]
        if missing:
            raise KeyError(f"schema lacks header columns {missing}")
    else:
        types = infer_types(cleaned, names)
    out = cleaned.select(*[typed_value(col(c), types[c]).alias(c) for c in names],
                         *(ORDER_COLS if keep_order else ()))
    return out


def ingest_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
               encoding: str = "UTF-8", tokens: Sequence[str] = NULL_TOKENS, in_parts: bool = False
               ) -> tuple[DataFrame, DataFrame]:
    """(valid rows typed by ``schema``, invalid lines) of headed CSV files.

    Columns are matched by the header's names, so their order in a file is
    free; a header with other names than the schema's is an error. With
    ``in_parts`` the folder ``path`` is one file stored in parts (see
    ``read_csv_text``), and its lines are numbered across them.
    """
    parts = []
    source = path if isinstance(path, str) else list(path)
    for names, files in [(first_part(spark, source, encoding)[1], None)] if in_parts else files_by_header(spark, source, encoding):
        if sorted(names) != sorted(schema.names):
            raise ValueError(f"{files[0] if files else path} has the columns {names}, not {schema.names}")
        parts.append(_ingest(spark, path, files, T.StructType([schema[n] for n in names]), encoding, tokens, in_parts))
    valid, invalid = zip(*parts, strict=True)
    return (reduce(DataFrame.union, [v.select(*[col(n) for n in schema.names]) for v in valid]),
            reduce(DataFrame.union, invalid))


def _ingest(spark: SparkSession, path: str | Sequence[str], files: list[str] | None, schema: T.StructType,
            encoding: str, tokens: Sequence[str], in_parts: bool) -> tuple[DataFrame, DataFrame]:
    """Valid rows and invalid lines of the ``files`` (None: all) below ``path``, whose columns stand in the schema's order.

    Files are read as text lines, so every line keeps its file and 1-based
    line number (the header is line 1). A line is valid when its field count
    matches the header and every non-missing field parses as its column's
    type. Invalid lines are returned with file_path, line_number and the raw
    line text. Blank lines are neither. Every line is parsed once and stored
    with its outcome; only invalid lines are numbered.
    """
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields) + ", `_bad` string"
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    opts["columnNameOfCorruptRecord"] = "_bad"
    lines = (spark.read.option("lineSep", "\n").option("encoding", spark_encoding(encoding))
             .text(path if isinstance(path, str) else list(path))
             .where(F.lit(True) if files is None else F.col("_metadata.file_path").isin(files))
             .select(F.regexp_replace("value", "\r$", "").alias("_line"),
                     F.col("_metadata.file_path").alias(FILE),
                     F.col("_metadata.file_block_start").alias(BLOCK),
                     F.monotonically_increasing_id().alias(SEQ)))
    # ``inline`` (a generator) keeps the parse in its own operator, so the
    # checks below reuse its output instead of re-parsing the line per field.
    parsed = lines.select("*", F.inline(F.array(F.from_csv("_line", text_schema, opts))))
    ok, row = F.col("_bad").isNull(), []
    for f in schema.fields:
        field = null_tokens(col(f.name), tokens)
        value = typed_value(field, f.dataType.simpleString())
        ok = ok & (field.isNull() | value.isNotNull())
        row.append(value.alias(f.name))
    checked = store(parsed.select(FILE, BLOCK, SEQ, F.when(F.length("_line") > 0, ok).alias("_ok"),
                                  F.when(~ok, F.col("_line")).alias("_line"), F.struct(*row).alias("_row")))
    headers = checked.where(F.col(BLOCK) == 0).groupBy(FILE).agg(F.min(SEQ).alias("_header"))
    headers = store(headers.orderBy(FILE).limit(1) if in_parts else headers)
    body = checked.join(headers.select("_header"), F.col(SEQ) == F.col("_header"), "left_anti")
    invalid = positions_in_scan(body.where("not _ok").select(FILE, BLOCK, SEQ, "_line"), checked, [FILE, BLOCK], SEQ,
                                name=POSITION, group_cols=[] if in_parts else [FILE])
    file_path = F.regexp_replace(FILE, "/[^/]*$", "") if in_parts else F.col(FILE)
    return (body.where("_ok").select("_row.*"),
            invalid.select(file_path.alias("file_path"), (F.col(POSITION) + 1).alias("line_number"),
                           F.col("_line").alias("line")))
