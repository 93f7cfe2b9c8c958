"""Jobs over a data set folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``<table>.parquet``). Jobs that
also write tables (dictionaries, quarantines, compacted copies) take an
``out_dir`` and otherwise write below the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relfeat.functions.expressions import is_text
from relfeat.operators import columns as C
from relfeat.operators import narrow as N
from relfeat.operators import profile as P
from relfeat.operators.encode import category_dictionary, factorize, vocabulary
from relfeat.operators.joins import left_join, left_join_rollup, lookup
from relfeat.operators.rollup import group_count, group_mean, with_group_count
from relfeat.plans import credit as K
from relfeat.session import new_shared_dir
from relfeat.sources.tables import (FILE_ORDER, read_table, read_table_in_file_order,
                                    without_order)



def _tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


# ---------------------------------------------------------------- rollups

def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bureau credit: status shares and months reported."""
    return K.bureau_balance_rollup(read_table(spark, data_dir, K.BUREAU_BALANCE))


def bureau_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits with their category columns one-hot encoded."""
    return K.bureau_encoded(read_table(spark, data_dir, K.BUREAU))


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: mean over credits of the encoded bureau and balance features."""
    t = _tables(spark, data_dir, [K.BUREAU, K.BUREAU_BALANCE])
    return K.bureau_rollup(t[K.BUREAU], t[K.BUREAU_BALANCE])


def previous_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.previous_rollup(read_table(spark, data_dir, K.PREVIOUS))


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.pos_cash_rollup(read_table(spark, data_dir, K.POS_CASH))


def credit_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.credit_card_rollup(read_table(spark, data_dir, K.CREDIT_CARD))


def installments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.installments_rollup(read_table(spark, data_dir, K.INSTALLMENTS))


def feature_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven feature inputs; applications carry their file order."""
    t = _tables(spark, data_dir, K.HISTORY_TABLES)
    t[K.APPLICATION_TRAIN] = read_table_in_file_order(spark, data_dir, K.APPLICATION_TRAIN)
    return t


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per training application (label split off)."""
    matrix, _, _ = K.feature_matrix(feature_tables(spark, data_dir))
    return matrix


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per scoring application, coded with the training dictionary."""
    t = feature_tables(spark, data_dir)
    t[K.APPLICATION_TEST] = read_table(spark, data_dir, K.APPLICATION_TEST)
    return K.scoring_feature_matrix(t)


def left_join_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications with the instalment rollup attached."""
    apps = read_table(spark, data_dir, K.APPLICATION_TRAIN)
    return left_join_rollup(apps, installments_rollup(spark, data_dir), K.CURR)


def bureau_branch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training application with its bureau credits and their monthly rows."""
    t = _tables(spark, data_dir, [K.APPLICATION_TRAIN, K.BUREAU, K.BUREAU_BALANCE])
    return K.wide_join(t, with_previous=False)


def wide_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full denormalised table; check ``wide_join_size`` before running it."""
    return K.wide_join(_tables(spark, data_dir, K.FEATURE_TABLES))


def wide_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.wide_join_size(_tables(spark, data_dir, K.FEATURE_TABLES))


# ---------------------------------------------------------------- single operators

def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distribution(read_table(spark, data_dir, K.APPLICATION_TRAIN), K.LABEL)


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label side: SK_ID_CURR and TARGET."""
    _, labels = C.split_label(read_table(spark, data_dir, K.APPLICATION_TRAIN), K.CURR, K.LABEL)
    return labels


def group_count_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, instalment rows that carry a loan id."""
    return group_count(read_table(spark, data_dir, K.INSTALLMENTS), K.CURR, K.PREV,
                       "count_prev_per_curr")


def group_mean_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card, the mean of every numeric column."""
    return group_mean(read_table(spark, data_dir, K.CREDIT_CARD), K.PREV, exclude=[K.CURR])


def attach_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly bureau row with the number of months its credit reported."""
    return with_group_count(read_table(spark, data_dir, K.BUREAU_BALANCE), K.BUREAU_ID,
                            "MONTHS_BALANCE", "bureau_bal_count")


def prefix_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.prefix_columns(read_table(spark, data_dir, K.INSTALLMENTS),
                            K.INSTALLMENTS_PREFIX, keep=[K.CURR])


def income_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bureau credit with its applicant's income from either application table."""
    bureau = read_table(spark, data_dir, K.BUREAU).select(K.BUREAU_ID, K.CURR)
    apps = (read_table(spark, data_dir, K.APPLICATION_TRAIN).select(K.CURR, "AMT_INCOME_TOTAL")
            .unionByName(read_table(spark, data_dir, K.APPLICATION_TEST)
                         .select(K.CURR, "AMT_INCOME_TOTAL")))
    return lookup(bureau, K.CURR, apps, "AMT_INCOME_TOTAL")


def drop_pos_cash_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_columns(read_table(spark, data_dir, K.POS_CASH),
                          ["NAME_CONTRACT_STATUS", "MONTHS_BALANCE"])


def first_rows(spark: SparkSession, data_dir: str, table: str, n: int) -> DataFrame:
    """The first n rows of a table in file order.

    Row counts come from the files' footers; only the first files, until they
    hold n rows, are read.
    """
    df = read_table(spark, data_dir, table)
    sizes = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("file")) - F.col("rows")
    first = [r["file"] for r in sizes.withColumn("before", before).where(F.col("before") < n).select("file").collect()]
    rows = df.where(F.col("_metadata.file_path").isin(first) & (F.col("_metadata.row_index") < n))
    return rows.orderBy("_metadata.file_path", "_metadata.row_index").limit(n)


def head_installments(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first n instalment rows in file order."""
    return first_rows(spark, data_dir, K.INSTALLMENTS, n)


def factorize_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous applications with every text column as first-appearance codes."""
    df = read_table_in_file_order(spark, data_dir, K.PREVIOUS)
    coded, _ = factorize(df, C.text_columns(df, exclude=FILE_ORDER), FILE_ORDER)
    return without_order(coded)


def application_dictionary(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The code dictionary of every training-application text column, written for reuse."""
    df = read_table_in_file_order(spark, data_dir, K.APPLICATION_TRAIN)
    d = category_dictionary(df, C.text_columns(df, exclude=FILE_ORDER), FILE_ORDER)
    path = out_dir or new_shared_dir(spark, "category_dictionary")
    d.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- narrowing

def narrow_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer column of every table: range and narrowest integer type."""
    parts = []
    for name in K.ALL_TABLES:
        df = read_table(spark, data_dir, name)
        ints = [n for n, k in N.numeric_columns(df) if k == "integer"]
        if not ints:
            continue
        r = N.ranges_long(df, ints, as_type="bigint")
        parts.append(r.select(F.lit(name).alias("table_name"), "column_name", "min_value",
                              "max_value",
                              N.integer_type_expr(F.col("min_value"), F.col("max_value"))
                              .alias("narrow_type")))
    return P.union_all(parts)


def narrow_credit_card_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = N.narrow_floats(read_table(spark, data_dir, K.CREDIT_CARD))
    return out


def narrow_bureau(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Bureau credits with every numeric column narrowed.

    The chosen types are written to ``report_dir`` (column_name, source_type, narrow_type).
    """
    out, chosen = N.narrow_table(read_table(spark, data_dir, K.BUREAU))
    spark.createDataFrame([(c, *types) for c, types in chosen.items()], "column_name string, source_type string, narrow_type string") \
        .write.parquet(report_dir or new_shared_dir(spark, "narrow_types"))
    return out


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in K.ALL_TABLES:
        df = read_table(spark, data_dir, name)
        cols = [f.name for f in df.schema.fields if not is_text(f)]
        if cols:
            parts.append(N.ranges_long(df, cols).select(F.lit(name).alias("table_name"), "*"))
    return P.union_all(parts)




def compact_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    tables: Sequence[str] = K.ALL_TABLES) -> DataFrame:
    """Write a compacted copy of every table and the chosen types; return the types.

    Each table is profiled once and written once; the types table is written
    beside the copies so later loads can check new data against it.
    """
    root = out_dir or new_shared_dir(spark, "compact_dataset")
    rows = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        narrowed, chosen = N.narrow_table(df)
        narrowed.write.parquet(f"{root}/{name}.parquet")
        rows += [(name, c, src, dst) for c, (src, dst) in chosen.items()]
    types = spark.createDataFrame(
        rows, "table_name string, column_name string, source_type string, narrow_type string")
    types.write.parquet(f"{root}/_narrow_types.parquet")
    return spark.read.parquet(f"{root}/_narrow_types.parquet")


class NarrowingMisfit(ValueError):
    pass


def store_narrow_types(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the narrow type of every numeric column (table_name, column_name, narrow_type) for later loads.

    An integer column without values has none yet; a floating one is stored as double.
    """
    rows = []
    for name, df in tables.items():
        empty = {r["column_name"] for r in N.ranges_long(df).where("min_value is null").collect()}
        kinds = dict(N.numeric_columns(df))
        rows += [(name, c, None if c in empty and kinds[c] == "integer" else narrow)
                 for c, (_, narrow) in N.choose_types(df).items()]
    spark.createDataFrame(rows, "table_name string, column_name string, narrow_type string").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def load_narrowed(spark: SparkSession, data_dir: str, table: str, stored: DataFrame) -> DataFrame:
    """A table cast to its stored narrow types; fails if any column no longer fits.

    Columns without a stored type keep their own.
    """
    own = stored.where((F.col("table_name") == table) & F.col("narrow_type").isNotNull())
    narrowing_fit_check(spark, data_dir, own, fail_on_misfit=True)
    return N.narrow_table(read_table(spark, data_dir, table), {r["column_name"]: r["narrow_type"] for r in own.collect()})[0]


def narrowing_fit_check(spark: SparkSession, data_dir: str, stored: DataFrame,
                        fail_on_misfit: bool = False) -> DataFrame:
    """Check current tables against stored narrow types before casting.

    ``stored`` has (table_name, column_name, narrow_type). For each stored
    column: the current range and whether the type the same rule picks now is
    the stored one or narrower. A column the table no longer has gives NULL.
    With ``fail_on_misfit`` any misfit raises instead of returning.
    """
    names = [r["table_name"] for r in stored.select("table_name").distinct().collect()]
    parts = []
    for name in names:
        df = read_table(spark, data_dir, name)
        cols = N.numeric_columns(df)
        kinds = dict(cols)
        r = N.ranges_long(df, [n for n, _ in cols]) if cols else None
        if r is None:
            continue
        lo, hi = F.col("min_value"), F.col("max_value")
        kmap = F.create_map(*[x for n, k in cols for x in (F.lit(n), F.lit(k))])
        parts.append(r.select(
            F.lit(name).alias("table_name"), "column_name", "min_value", "max_value",
            F.when(kmap[F.col("column_name")] == "integer", N.integer_type_expr(lo, hi))
            .otherwise(N.float_tier_expr(lo, hi)).alias("_current")))
    schema = "table_name string, column_name string, min_value double, max_value double, _current string"
    current = P.union_all(parts) if parts else spark.createDataFrame([], schema)
    order = F.create_map(*[x for i, t in enumerate(N.INTEGER_ORDER)
                           for x in (F.lit(t), F.lit(i))],
                         *[x for i, t in enumerate(N.FLOAT_ORDER)
                           for x in (F.lit(t), F.lit(10 + i))])
    s = stored.select("table_name", "column_name", "narrow_type").alias("s")
    c = current.alias("c")
    joined = s.join(c, ["table_name", "column_name"], "left")
    rank_s, rank_c = order[F.col("narrow_type")], order[F.col("_current")]
    out = joined.select(
        "table_name", "column_name", "narrow_type", "min_value", "max_value",
        F.when(F.col("_current").isNull(), F.lit(None).cast("boolean"))
        .otherwise(((rank_s < 10) == (rank_c < 10)) & (rank_c <= rank_s)).alias("fits"))
    if fail_on_misfit:
        bad = out.where(~F.col("fits")).collect()
        if bad:
            raise NarrowingMisfit(
                "columns no longer fit their stored types: "
                + ", ".join(f"{r['table_name']}.{r['column_name']}" for r in bad))
    return out


# ---------------------------------------------------------------- reports

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.shapes(_tables(spark, data_dir, K.ALL_TABLES))


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of every table: position and whether it is text (schemas only)."""
    rows = []
    for name in K.ALL_TABLES:
        rows += [(name, c, p, t) for c, p, t in C.columns_by_type(read_table(spark, data_dir, name))]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, is_text boolean")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([P.null_counts(read_table(spark, data_dir, n), n) for n in K.ALL_TABLES])


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.repeated_rows(_tables(spark, data_dir, K.ALL_TABLES))


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in K.FEATURE_TABLES:
        df = read_table(spark, data_dir, name)
        texts = C.text_columns(df)
        if texts:
            parts.append(vocabulary(df, texts).select(F.lit(name).alias("table_name"), "*"))
    return P.union_all(parts)


def text_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in K.FEATURE_TABLES:
        df = read_table(spark, data_dir, name)
        if C.text_columns(df):
            parts.append(P.distinct_estimates(df, name))
    return P.union_all(parts)


def indicator_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values that differ only in case, per text column."""
    vocab = text_vocabulary(spark, data_dir)
    return (vocab.groupBy("table_name", "column_name", F.lower("value").alias("folded"))
            .agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") >= 2))


ID_COLUMNS = (K.CURR, K.PREV, K.BUREAU_ID)


def hot_key_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    parts = []
    for name in K.FEATURE_TABLES:
        df = read_table(spark, data_dir, name)
        for c in ID_COLUMNS:
            if c in df.columns:
                parts.append(P.top_keys(df, c, n).select(
                    F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*"))
    return P.union_all(parts)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the data tables with its type and description.

    The schema side is one row per column (metadata only); descriptions are
    matched on the file name the description table uses and the column name
    trimmed and compared without case, taking the smallest DESC_ID.
    """
    rows = []
    for name in K.DATA_TABLES:
        df = read_table(spark, data_dir, name)
        rows += [(name, description_file(name), f.name, f.dataType.simpleString())
                 for f in df.schema.fields]
    cols = spark.createDataFrame(
        rows, "table_name string, _file string, column_name string, data_type string")
    desc = read_table(spark, data_dir, K.COLUMN_DESCRIPTIONS)
    best = (desc.groupBy(F.col("TABLE_NAME").alias("_file"),
                         F.lower(F.trim("COLUMN_NAME")).alias("_name"))
            .agg(F.min(F.struct("DESC_ID", F.trim("DESCRIPTION").alias("d"))).alias("_m"))
            .select("_file", "_name", F.col("_m.d").alias("description")))
    return (cols.join(best, (cols["_file"] == best["_file"])
                      & (F.lower(cols["column_name"]) == best["_name"]), "left")
            .select("table_name", "column_name", "data_type", "description"))


def description_file(table: str) -> str:
    """The source file name the description table uses for a table."""
    if table in (K.APPLICATION_TRAIN, K.APPLICATION_TEST):
        return "application_{train|test}.csv"
    if table == K.POS_CASH:
        return "POS_CASH_balance.csv"
    return f"{table}.csv"


# ---------------------------------------------------------------- key checks

def _hierarchy(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _tables(spark, data_dir, (K.APPLICATION_TRAIN, K.APPLICATION_TEST) + K.HISTORY_TABLES)


def key_integrity_report(spark: SparkSession, data_dir: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Per link: child rows, NULL keys, orphan rows and keys; orphans are written out."""
    from relfeat.plans.integrity import key_integrity
    return key_integrity(_hierarchy(spark, data_dir),
                         quarantine_dir or new_shared_dir(spark, "key_integrity_quarantine"))


def applicant_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from relfeat.plans.integrity import child_counts
    return child_counts(_hierarchy(spark, data_dir))


def applicant_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                     seed: int = 7, out_dir: str | None = None) -> DataFrame:
    """Sample applicants with all their rows; write the sampled tables and count them.

    The returned counts are computed from the written copies, so they show
    exactly what the sample holds.
    """
    from relfeat.plans.integrity import child_counts, sample_applicants
    root = out_dir or new_shared_dir(spark, "applicant_sample")
    ids, sampled = sample_applicants(_hierarchy(spark, data_dir), fraction, seed)
    for name, df in sampled.items():
        df.write.parquet(f"{root}/{name}.parquet")
    ids.write.parquet(f"{root}/_applicants.parquet")
    written = _hierarchy(spark, root)
    counts = child_counts(written).drop("in_application", "distinct_loans")
    kept = spark.read.parquet(f"{root}/_applicants.parquet")
    cols = [c for c in counts.columns if c != K.CURR]
    return (kept.join(counts, K.CURR, "left")
            .select(K.CURR, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in cols]))


# ---------------------------------------------------------------- building blocks on the tables

def monthly_counted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two columns the monthly count reads: credit id and month."""
    return C.select_columns(read_table(spark, data_dir, K.BUREAU_BALANCE),
                            [K.BUREAU_ID, "MONTHS_BALANCE"])


def status_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bureau rows with one 0/1 column per status appended (originals kept)."""
    from relfeat.operators.encode import one_hot
    bb = read_table(spark, data_dir, K.BUREAU_BALANCE)
    return one_hot(bb, ["STATUS"], K.BUREAU_BALANCE_CATEGORIES, value_order=K.BUREAU_STATUS_ORDER)


def previous_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications with every text column one-hot encoded (originals kept)."""
    from relfeat.operators.encode import one_hot
    prev = read_table(spark, data_dir, K.PREVIOUS)
    return one_hot(prev, C.text_columns(prev))


def card_months_with_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card months with the application that opened the card.

    Both tables have an applicant and a contract status; those of the
    application are suffixed ``_application``.
    """
    t = _tables(spark, data_dir, [K.CREDIT_CARD, K.PREVIOUS])
    return left_join(t[K.CREDIT_CARD], t[K.PREVIOUS], K.PREV, suffixes=("", "_application"))


def instalments_with_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments with days late and amount unpaid appended; NULL where no payment is known."""
    return C.append_columns(read_table(spark, data_dir, K.INSTALLMENTS), [
        (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("DAYS_LATE"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("AMT_UNPAID")])


def applications_with_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications left-joined one-to-many with their bureau credits."""
    t = _tables(spark, data_dir, [K.APPLICATION_TRAIN, K.BUREAU])
    return left_join(t[K.APPLICATION_TRAIN], t[K.BUREAU], K.CURR, suffixes=("", "_bureau"),
                     null_safe=True, skewed_right=True)


def contract_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the share of POS/cash months in each contract status."""
    from relfeat.operators.rollup import rollup
    pos = read_table(spark, data_dir, K.POS_CASH).select(K.CURR, "NAME_CONTRACT_STATUS")
    return rollup(pos, K.CURR, categories=K.POS_CASH_CATEGORIES)
