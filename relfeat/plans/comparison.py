"""Features compared with each other and between training and scoring applications.

Both jobs see each application once: tasks hand on sums or counts whose number
depends on the features, not on the applications, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.functions.expressions import exprs, is_text
from relfeat.operators.joins import chain_left_joins
from relfeat.operators.ordering import materialize
from relfeat.operators.profile import union_all
from relfeat.plans import credit as K
from relfeat.sources.tables import read_table

# Values that differ by at most this part are equal.
EQUAL = 1e-9
# A variance below this part of the second moment is worked out anew around the pair's own means.
UNSURE = 1e-6
# Steps by which a feature's values are compared, and the precision of their places.
STEPS, ACCURACY = 250, 1000


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in (K.APPLICATION_TRAIN, K.APPLICATION_TEST, *K.HISTORY_TABLES)}


def _with_history(applications: DataFrame, tables: Mapping[str, DataFrame], kept: tuple[str, ...] = ()) -> tuple[DataFrame, list[str], list[str]]:
    """(frame, numeric features, text features); feature i of the two lists together is column ``f{i}``, numbers as doubles without NaN."""
    matrix = chain_left_joins(applications, K.history_rollups(tables), K.CURR)
    texts = sorted(f.name for f in matrix.schema if is_text(f) and f.name not in kept)
    numbers = sorted(f.name for f in matrix.schema if not is_text(f) and f.name not in (K.CURR, *kept))
    columns = [F.nullif(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))).alias(f"f{i}") for i, c in enumerate(numbers)]
    columns += [F.col(f"`{c}`").alias(f"f{len(numbers) + i}") for i, c in enumerate(texts)]
    return materialize(matrix.select(*kept, *columns)), numbers, texts


def _matrix(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(n)], axis=1)


def correlations(frame: DataFrame, names: list[str]) -> DataFrame:
    """(feature_a, feature_b, rows, correlation) for every pair of the double columns ``f0``, ``f1``, ... named ``names``.

    Pearson's coefficient over the rows where both have a value; null if these
    are fewer than two or one feature is constant in them. Sums over pairs are
    matrix products of standardised values, of which every task returns one row for each pair. Where a pair's rows
    lie so close together that sums lose their variance, a second pass works with the pair's own means.
    """
    n, spark = len(names), frame.sparkSession
    if n < 2:
        return spark.createDataFrame([], "feature_a string, feature_b string, rows bigint, correlation double")
    spread = frame.agg(*exprs([f"{f}(f{i})" for i in range(n) for f in ("avg", "stddev_pop")])).first()
    centre, scale = (np.array([spread[2 * i + k] or 0.0 for i in range(n)]) for k in (0, 1))
    scale[scale == 0] = 1
    first, second = np.triu_indices(n, 1)
    sums = ("n", "x", "y", "xx", "yy", "xy")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, n, n))
        for batch in batches:
            values = (_matrix(batch, n) - centre) / scale
            given = ~np.isnan(values)
            values, given = np.where(given, values, 0), given.astype(float)
            total += np.stack([given.T @ given, values.T @ given, (values ** 2).T @ given, values.T @ values])
        both, once, twice, mixed = total
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (
            first, second, both[first, second], once[first, second], once[second, first],
            twice[first, second], twice[second, first], mixed[first, second]))), ["i", "j", *sums])

    numbers = frame.select(*[f"f{i}" for i in range(n)])
    pairs = materialize(numbers.mapInArrow(add_up, "i bigint, j bigint" + "".join(f", {c} double" for c in sums))
                        .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in sums])
                        .withColumn("vx", F.expr("xx - x * x / nullif(n, 0)")).withColumn("vy", F.expr("yy - y * y / nullif(n, 0)")))
    # Where zero lies on the standardised scale tells how large a pair's values are against their spread.
    zero = F.array(*[F.lit(float(z)) for z in centre / scale])

    def narrow(at: str, v: str) -> Column:
        size = F.col(v) / F.col("n") + zero[F.col(at).cast("int")]
        return (F.col(f"v{v}") <= UNSURE * F.col(v + v)) | (F.col(f"v{v}") <= UNSURE ** 2 * F.col("n") * size * size)

    unsure = (F.col("n") >= 2) & (narrow("i", "x") | narrow("j", "y"))
    # As many as there are pairs of features at most.
    close = [(r.i, r.j, r.x / r.n * scale[r.i] + centre[r.i], r.y / r.n * scale[r.j] + centre[r.j])
             for r in pairs.where(unsure).select("i", "j", "n", "x", "y").collect()]

    def look_closely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            values = _matrix(batch, n)
            given = ~np.isnan(values)
            for i, j, x_mean, y_mean in close:
                both = given[:, i] & given[:, j]
                if both.any():
                    x, y = values[both, i], values[both, j]
                    dx, dy = x - x_mean, y - y_mean
                    out.append((i, j, x.min(), x.max(), y.min(), y.max(), dx.sum(), dy.sum(), dx @ dx, dy @ dy, dx @ dy))
        yield pa.RecordBatch.from_pylist([dict(zip(closer, map(float, r), strict=True)) for r in out], pa.schema([(c, pa.float64()) for c in closer]))

    closer = ["i", "j", "x0", "x1", "y0", "y1", "dx", "dy", "dxx", "dyy", "dxy"]
    kinds = ", ".join(f"{c} double" for c in closer)
    seen = (numbers.mapInArrow(look_closely, kinds) if close else spark.createDataFrame([], kinds)).groupBy(
        F.col("i").cast("bigint").alias("i"), F.col("j").cast("bigint").alias("j")).agg(
        *[(F.min if c in ("x0", "y0") else F.max if c in ("x1", "y1") else F.sum)(c).alias(c) for c in closer[2:]])
    constant = " or ".join(f"{v}1 - {v}0 <= {EQUAL} * greatest(abs({v}0), abs({v}1))" for v in "xy")
    exact = F.expr(f"if({constant}, null, (dxy - dx * dy / n) / sqrt((dxx - dx * dx / n) * (dyy - dy * dy / n)))")
    found = F.when(F.col("n") >= 2, F.when(unsure, exact).otherwise(F.expr("(xy - x * y / n) / sqrt(vx * vy)")))
    labels = F.array(*map(F.lit, names))
    return pairs.join(seen, ["i", "j"], "left").withColumn("found", found).select(
        labels[F.col("i").cast("int")].alias("feature_a"), labels[F.col("j").cast("int")].alias("feature_b"),
        F.col("n").cast("bigint").alias("rows"),
        F.when(F.col("found").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "found"))).alias("correlation"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every pair of numeric features, label included, moves together among the training applications."""
    tables = _tables(spark, data_dir)
    train = tables[K.APPLICATION_TRAIN]
    frame, names, _ = _with_history(train.select(*[f.name for f in train.schema if not is_text(f)]), tables)
    return correlations(frame, names)


def drift(frame: DataFrame, numbers: list[str], texts: list[str], side: str) -> DataFrame:
    """(feature, train_filled, test_filled, drift) between the rows where ``side`` is true and the others.

    Columns ``f0``, ``f1``, ... hold the numeric features, then the text ones.
    Text drifts by half the summed differences of its values' shares. Numbers
    drift by the largest difference between the shares of values up to some
    point, looked up at quantiles of either side, between which no side has more than 0.6 % of its values.
    """
    n, spark = len(numbers), frame.sparkSession
    every = range(n + len(texts))
    counts = frame.groupBy(side).agg(F.count("*").alias("n"), *[F.count(f"f{i}").alias(f"f{i}") for i in every]).collect()
    by_side = {r[side]: r.asDict() for r in counts}
    have = {s: [by_side.get(s, {}).get(f"f{i}", 0) for i in every] for s in (True, False)}
    shares = F.array(*[F.lit(k / STEPS) for k in range(STEPS + 1)])
    cuts = [np.zeros(0)] * n
    for row in frame.groupBy(side).agg(*[F.percentile_approx(f"f{i}", shares, ACCURACY).alias(f"f{i}") for i in range(n)]).collect() if n else []:
        cuts = [np.union1d(c, row[f"f{i}"] or []) for i, c in enumerate(cuts)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros((2, len(c) + 1), np.int64) for c in cuts]
        for batch in batches:
            own = batch.column(n).to_numpy(zero_copy_only=False).astype(bool)
            for i, c in enumerate(cuts):
                values = batch.column(i).to_numpy(zero_copy_only=False).astype(float)
                for s in (0, 1):
                    here = values[(own == bool(s)) & ~np.isnan(values)]
                    seen[i][s] += np.bincount(np.searchsorted(c, here), minlength=len(c) + 1)
        for i, (test, train) in enumerate(seen):
            at = np.flatnonzero(test + train)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (np.full(len(at), i), at, train[at], test[at]))), ["i", "at", "train", "test"])

    kinds = "i bigint, at bigint, train bigint, test bigint"
    parts = []
    sizes = F.array(*[F.struct(F.lit(have[True][i]).cast("double").alias("train"), F.lit(have[False][i]).cast("double").alias("test")) for i in every])
    size = sizes[F.col("i").cast("int")]
    gap = F.col("train") / F.nullif(size["train"], F.lit(0.0)) - F.col("test") / F.nullif(size["test"], F.lit(0.0))
    if n:
        placed = frame.select(*[f"f{i}" for i in range(n)], side).mapInArrow(place, kinds).groupBy("i", "at").agg(
            F.sum("train").alias("train"), F.sum("test").alias("test"))
        # At most two places for each step of a feature.
        steps = placed.select("i", *[F.expr(f"sum({s}) over (partition by i order by at)").alias(s) for s in ("train", "test")])
        parts.append(steps.groupBy("i").agg(F.max(F.abs(gap)).alias("drift")))
    if texts:
        values = F.explode(F.array(*[F.struct(F.lit(n + i).cast("bigint").alias("i"), F.col(f"f{n + i}").alias("value")) for i in range(len(texts))]))
        shown = frame.select(side, values.alias("v")).where("v.value is not null").groupBy("v.i", "v.value").agg(
            F.count_if(F.col(side)).alias("train"), F.count_if(~F.col(side)).alias("test"))
        parts.append(shown.groupBy("i").agg((F.sum(F.abs(gap)) / 2).alias("drift")))
    total = [by_side.get(s, {}).get("n", 0) for s in (True, False)]
    filled = [(i, name, *[have[s][i] / t if t else None for s, t in zip((True, False), total, strict=True)]) for i, name in enumerate([*numbers, *texts])]
    named = spark.createDataFrame(filled, "i bigint, feature string, train_filled double, test_filled double")
    return named.join(union_all(parts), "i", "left").drop("i") if parts else named.withColumn("drift", F.lit(None).cast("double")).drop("i")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's values have shifted from the training to the scoring applications."""
    tables = _tables(spark, data_dir)
    train, test = tables[K.APPLICATION_TRAIN], tables[K.APPLICATION_TEST]
    shared = [c for c in train.columns if c in test.columns]
    both = train.select(*shared, F.lit(True).alias("is_train")).unionByName(test.select(*shared, F.lit(False).alias("is_train")))
    frame, numbers, texts = _with_history(both, tables, ("is_train",))
    return drift(frame, numbers, texts, "is_train")
