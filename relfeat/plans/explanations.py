"""What the default model relies on, as a whole and for one application.

The model is linear in the log-odds, so each feature adds a term of its own to
them. Terms make both jobs one pass over the applications, however many features there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relfeat.functions.expressions import exprs
from relfeat.operators.ordering import materialize
from relfeat.plans import credit as K
from relfeat.plans.model import FOLDS, fit, fit_full, labeled_folds, model_tables, modelling_frame, stored_frame

# Values are exchanged among about so many randomly chosen applications at a time.
EXCHANGED_TOGETHER = 10_000
# Scores are ranked in steps of log-odds this small, up to the limit on both sides.
STEPS, LIMIT = 1 << 14, 16.0


class Terms(NamedTuple):
    """What each feature adds to the log-odds: ``slope`` times its value, or ``missing`` if it has none."""
    constant: float
    slope: np.ndarray
    missing: np.ndarray


def linear_terms(model: PipelineModel, names: Iterable[str]) -> Terms:
    """The terms of the features in columns ``names`` (``f0``, ``f1``, ...)."""
    imputer, assembler, scaler, regression = model.stages
    spread = scaler.std.toArray()
    weights = np.divide(regression.coefficients.toArray(), spread, out=np.zeros(len(spread)), where=spread > 0)
    of_input = dict(zip(assembler.getInputCols(), weights.tolist(), strict=True))
    middle = imputer.surrogateDF.first().asDict()
    slope = np.array([of_input.get("v" + n[1:], 0.0) for n in names])
    filled = np.array([middle.get(n) or 0.0 for n in names])
    return Terms(float(regression.intercept), slope,
                 slope * filled + np.array([of_input["m" + n[1:]] for n in names]))


def _exchanged(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``y``, the values ``x`` of another row, so that every row's values go to one row, at random."""
    parts = max(1, round(rows.count() / EXCHANGED_TOGETHER))
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit("exchange"), F.lit(seed), K.CURR))
    part = Window.partitionBy(F.expr(f"pmod(_draw, {parts})")).orderBy("_draw", "x")
    first = F.first("x").over(part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return drawn.withColumn("y", F.coalesce(F.lead("x").over(part), first))


def importances(frame: DataFrame, names: Mapping[str, str], seed: int = 11, folds: int = FOLDS) -> DataFrame:
    """(feature, importance): the area under the ROC curve that held-out predictions lose if one feature's values change places.

    ``names`` gives the feature in each column of a modelling frame. Features that no fold's
    model uses have importance 0, as has every feature if all labels are equal.
    """
    labeled = labeled_folds(frame, seed, folds)
    terms = [linear_terms(fit(names, labeled.where(F.col("_fold") != k)), names) for k in range(folds)]
    constant = np.array([t.constant for t in terms])
    slope, missing = (np.stack([getattr(t, side) for t in terms]) for side in ("slope", "missing"))
    used = np.flatnonzero((slope != 0).any(axis=0) | (missing != 0).any(axis=0))
    slope, missing = slope[:, used], missing[:, used]
    columns = list(names)
    spark = frame.sparkSession
    every = spark.createDataFrame([(int(np.searchsorted(used, i)) + 1 if i in used else -1, names[c]) for i, c in enumerate(columns)],
                                  "i int, feature string")
    if not len(used):
        return every.select("feature", F.lit(0.0).alias("importance"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Row 0 counts the model's own scores, row i those with other values of the i-th used feature.
        seen = np.zeros((2, len(used) + 1, STEPS), np.int64)
        for batch in batches:
            fold, label = (batch.column(c).to_numpy() for c in ("fold", "label"))

            def added(side: str, batch: pa.RecordBatch = batch, fold: np.ndarray = fold) -> np.ndarray:
                values = batch.column(side).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(used))
                return np.where(np.isnan(values), missing[fold], slope[fold] * np.nan_to_num(values))

            own, other = added("x"), added("y")
            odds = (constant[fold] + own.sum(axis=1))[:, None] + np.column_stack([np.zeros(len(own)), other - own])
            step = np.clip((odds + LIMIT) * (STEPS / 2 / LIMIT), 0, STEPS - 1).astype(np.int64)
            at = step + STEPS * np.arange(len(used) + 1)
            for value in (0, 1):
                seen[value] += np.bincount(at[label == value].ravel(), minlength=seen[0].size).reshape(seen[0].shape)
        i, step = np.nonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(step, pa.int32()), *map(pa.array, seen[:, i, step])],
                                         ["i", "step", "negative", "positive"])

    values = F.array(*[F.col(columns[i]) for i in used]).alias("x")
    rows = _exchanged(labeled.select(K.CURR, F.col("_fold").cast("int").alias("fold"), F.col("label").cast("int").alias("label"), values), seed)
    steps = (rows.select("fold", "label", "x", "y").mapInArrow(rank, "i int, step int, negative bigint, positive bigint")
             .groupBy("i", "step").agg(F.sum("negative").cast("double").alias("negative"), F.sum("positive").cast("double").alias("positive")))
    below = F.sum("negative").over(Window.partitionBy("i").orderBy("step")) - F.col("negative") / 2
    areas = materialize(steps.withColumn("_below", below).groupBy("i").agg(
        F.expr("sum(positive * _below) / nullif(sum(positive) * sum(negative), 0)").alias("area")))
    whole = areas.where("i = 0").first()["area"]
    return every.join(areas, "i", "left").select("feature", F.coalesce(F.lit(whole) - F.col("area"), F.lit(0.0)).alias("importance"))


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """How much the default model's held-out predictions rely on each feature."""
    frame, names = modelling_frame(model_tables(spark, data_dir))
    return importances(stored_frame(frame, names), names, seed)


def contributions(frame: DataFrame, names: Mapping[str, str], model: PipelineModel) -> DataFrame:
    """(SK_ID_CURR, feature, contribution) for every scoring row and feature.

    A contribution is the feature's Shapley value against the labeled rows: its term less the mean of its terms there.
    """
    terms = linear_terms(model, names)

    def term(name: str, slope: float, missing: float) -> str:
        return f"coalesce({slope!r}D * {name}, {missing!r}D)" if slope or missing else "0D"

    each = [term(n, float(s), float(m)) for n, s, m in zip(names, terms.slope, terms.missing, strict=True)]
    labeled = frame.where("is_train and label is not null")
    means = labeled.agg(*exprs([f"coalesce(avg({t}), 0D)" for t in each])).first()
    less = F.expr("array({})".format(", ".join(f"{t} - {m!r}D" for t, m in zip(each, means, strict=True))))
    features = F.array(*map(F.lit, names.values()))
    return frame.where("not is_train").select(K.CURR, F.posexplode(less).alias("_i", "contribution")).select(
        K.CURR, features[F.col("_i")].alias("feature"), "contribution")


def score_explanations(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """How much each feature raises or lowers the predicted default risk of every scoring application."""
    frame, names = modelling_frame(model_tables(spark, data_dir))
    frame = stored_frame(frame, names)
    return contributions(frame, names, fit_full(frame, names, seed))
