"""Rollups kept current while child rows arrive as a stream.

Each micro-batch is summed up on its own: per key, one row with the sum and count
of every numeric column, the counted column and all rows, and one row per category
value with its number of rows. Only these partial sums are written, so a batch
costs what its own rows cost, however many keys came before. ``read_rollup`` adds
the partial sums and turns them into the wide rollup (means, shares, count) with
the same names and NULL rules as the batch rollup. Progress is kept in the stream's
checkpoint, and a replayed batch counts once.

Category values are read from the partial sums, so a value first seen late
adds its share column for every key (0 where the key has no such rows).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from relfeat.functions.expressions import col, is_numeric, is_text, missing_as_null
from relfeat.operators.encode import one_hot_exprs, order_values
from relfeat.plans import credit as K
from relfeat.streaming.batches import read_batches, write_batch


@dataclass(frozen=True)
class RollupSpec:
    """What a rollup computes; mirrors the arguments of ``operators.rollup.rollup``."""
    key: str
    prefix: str = ""
    categories: Mapping[str, str] = field(default_factory=dict)
    encode_all_text: bool = False
    sep: str = "_"
    count: tuple[str, str] | None = None
    drop: Sequence[str] = ()
    value_order: Mapping[str, Sequence[str]] = field(default_factory=dict)


INSTALLMENTS_SPEC = RollupSpec(K.CURR, K.INSTALLMENTS_PREFIX,
                               count=("count_prev_per_curr", K.PREV), drop=(K.PREV,))
BUREAU_BALANCE_SPEC = RollupSpec(K.BUREAU_ID, K.BUREAU_BALANCE_PREFIX,
                                 categories=K.BUREAU_BALANCE_CATEGORIES,
                                 count=("bureau_bal_count", "MONTHS_BALANCE"),
                                 drop=("MONTHS_BALANCE",), value_order=K.BUREAU_STATUS_ORDER)
PREVIOUS_SPEC = RollupSpec(K.CURR, K.PREVIOUS_PREFIX, encode_all_text=True,
                           count=("count_prev_per_curr", K.PREV), drop=(K.PREV,))
POS_CASH_SPEC = RollupSpec(K.CURR, K.POS_CASH_PREFIX, categories=K.POS_CASH_CATEGORIES,
                           count=("count_prev_per_curr", K.PREV),
                           drop=("MONTHS_BALANCE", K.PREV))
CREDIT_CARD_SPEC = RollupSpec(K.CURR, K.CREDIT_CARD_PREFIX, categories=K.CREDIT_CARD_CATEGORIES,
                              count=("count_prev_per_curr", K.PREV),
                              drop=("MONTHS_BALANCE", K.PREV))


def _categories(spec: RollupSpec, schema: T.StructType) -> dict[str, str]:
    cats = dict(spec.categories)
    if spec.encode_all_text:
        for f in schema.fields:
            if is_text(f) and f.name != spec.key and f.name not in spec.drop:
                cats.setdefault(f.name, f.name)
    return cats


def _numeric(spec: RollupSpec, schema: T.StructType, cats) -> list[T.StructField]:
    skip = set(spec.drop) | {spec.key} | set(cats)
    return [f for f in schema.fields if f.name not in skip and is_numeric(f)]


def partial_sums(rows: DataFrame, spec: RollupSpec) -> DataFrame:
    """What a rollup needs to know about some of its rows.

    ``column`` and ``value`` name a category value and ``n`` its rows. Where ``column`` is NULL, ``n`` counts all
    rows of the key, ``counted`` those of the counted column, and ``total{i}`` and ``n{i}`` sum up the i-th numeric column.
    """
    cats = _categories(spec, rows.schema)
    nums = _numeric(spec, rows.schema, cats)
    counted = F.lit(None) if spec.count is None else col(spec.count[1])
    whole = F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value"))
    values = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("value")) for c in cats]
    exploded = (rows.where(col(spec.key).isNotNull())
                .select(col(spec.key).alias("key"), counted.isNotNull().alias("counted"),
                        *[missing_as_null(f.name, f.dataType).cast("double").alias(f"v{i}") for i, f in enumerate(nums)],
                        F.inline(F.array(whole, *values)))
                .where(F.col("column").isNull() | F.col("value").isNotNull()))
    once = [F.when(F.col("column").isNull(), F.col(f"v{i}")) for i in range(len(nums))]
    return (exploded.groupBy("key", "column", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("column").isNull() & F.col("counted")).alias("counted"),
                 *[F.sum(v).alias(f"total{i}") for i, v in enumerate(once)],
                 *[F.count(v).alias(f"n{i}") for i, v in enumerate(once)]))


def read_rollup(spark: SparkSession, result_dir: str, spec: RollupSpec, schema: T.StructType) -> DataFrame:
    """The rollup of every row the stream has processed so far; ``schema`` is that of the rows.

    Only the vocabulary of the category columns reaches the driver. Category counts are dealt out by key once and
    then pivoted, so a row costs the same however many values there are.
    """
    cats = _categories(spec, schema)
    nums = _numeric(spec, schema, cats)
    state = read_batches(spark, result_dir, ", ".join(
        [f"key {schema[spec.key].dataType.simpleString()}, column string, value string, n bigint, counted bigint",
         *[f"total{i} double, n{i} bigint" for i in range(len(nums))]]))
    vocab: dict[str, list[str]] = {c: [] for c in cats}
    for r in state.where(F.col("column").isNotNull()).select("column", "value").distinct().collect() if cats else []:
        vocab[r["column"]].append(r["value"])
    specs = one_hot_exprs({c: order_values(vocab[c], spec.value_order.get(c, ())) for c in cats},
                          cats, spec.sep)

    out = (state.where(F.col("column").isNull()).groupBy("key")
           .agg(F.sum("n").alias("rows"), F.sum("counted").alias("counted"),
                *[(F.sum(f"total{i}") / F.nullif(F.sum(f"n{i}"), F.lit(0))).alias(f"mean{i}") for i in range(len(nums))]))
    if specs:
        slots = spark.createDataFrame([(c, v, i) for i, (c, v, _) in enumerate(specs)], "column string, value string, slot int").coalesce(1)
        counts = (state.join(F.broadcast(slots), ["column", "value"]).select("key", "slot", "n").repartition("key")
                  .groupBy("key").pivot("slot", list(range(len(specs)))).agg(F.sum("n")))
        out = out.join(counts, "key", "left")
    columns = [F.col("key").alias(spec.key)]
    columns += [F.col(f"mean{i}").alias(spec.prefix + f.name) for i, f in enumerate(nums)]
    columns += [(F.coalesce(col(str(i)), F.lit(0)) / F.col("rows")).alias(spec.prefix + name)
                for i, (_, _, name) in enumerate(specs)]
    if spec.count is not None:
        columns.append(F.col("counted").cast("double").alias(spec.prefix + spec.count[0]))
    return out.select(*columns)


def start_rollup_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                        spec: RollupSpec, result_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1, source_format: str = "parquet",
                        available_now: bool = True) -> StreamingQuery:
    """Start the streamed rollup of the files arriving in ``source_dir``.

    The source is read with the declared ``schema``; progress is kept in
    ``checkpoint_dir`` and the partial sums in ``result_dir``, from where
    ``read_rollup`` gives the rollup of every row seen so far.
    """
    return _start(spark, source_dir, schema, lambda rows: partial_sums(rows, spec), result_dir, checkpoint_dir,
                  files_per_trigger, source_format, available_now)


def start_landing_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                         table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Keep arriving rows as they are; ``read_batches`` gives those taken in so far."""
    return _start(spark, source_dir, schema, lambda rows: rows, table_dir, checkpoint_dir, files_per_trigger, "parquet",
                  available_now)


def _start(spark: SparkSession, source_dir: str, schema: T.StructType, change: Callable[[DataFrame], DataFrame],
           out_dir: str, checkpoint_dir: str, files_per_trigger: int, source_format: str,
           available_now: bool) -> StreamingQuery:
    rows = (spark.readStream.format(source_format).schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).load(source_dir))
    writer = (rows.writeStream.foreachBatch(lambda batch, batch_id: write_batch(change(batch), out_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
