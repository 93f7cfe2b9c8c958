"""Default-risk model on the feature matrix: out-of-fold scores, fitted model, submission.

The feature matrix is built once for training and scoring applications
together (scoring rows are coded with the training dictionary) and stored, so
the many passes of fitting do not run the rollups again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.functions.expressions import exprs
from relfeat.operators.joins import chain_left_joins
from relfeat.operators.ordering import materialize
from relfeat.operators.profile import union_all
from relfeat.plans import credit as K

FOLDS = 5
# L1-regularised logistic regression: most of the several hundred features are
# rollups with little signal, and the penalty keeps only the useful ones.
REG_PARAM = 0.02
ELASTIC_NET = 1.0
# Medians are off by at most one in so many ranks.
MEDIAN_ACCURACY = 1_000


def modelling_frame(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, str]]:
    """(frame, feature of each column): SK_ID_CURR, label, is_train and the features.

    Feature i is column ``f{i}``, the i-th feature-matrix column after
    SK_ID_CURR as a double (NULL kept), and ``m{i}`` is 1.0 where it is NULL.

    Training and scoring applications share one plan: text codes come from
    the training dictionary, and the five rollups are computed and joined
    once for both.
    """
    train = tables[K.APPLICATION_TRAIN]
    coded_train = K.coded_applications(train.drop(K.LABEL))
    coded_test = K.coded_applications(tables[K.APPLICATION_TEST], coded_train[1])
    cols = coded_train[0].columns
    label = F.col(K.LABEL).cast("double").alias("label")
    apps = union_all([
        coded_train[0].join(train.select(K.CURR, label), K.CURR, "left")
        .withColumn("is_train", F.lit(True)),
        coded_test[0].select(*cols).withColumn("label", F.lit(None).cast("double"))
        .withColumn("is_train", F.lit(False))])
    matrix = chain_left_joins(apps, K.history_rollups(tables), K.CURR)
    sources = [c for c in matrix.columns if c not in (K.CURR, "label", "is_train")]
    # Feature names come from data (dots, spaces); the vector stages get plain ones.
    names = [f"f{i}" for i in range(len(sources))]
    filled = matrix.select(K.CURR, "label", "is_train",
                           *[F.col(f"`{c}`").cast("double").alias(n)
                             for c, n in zip(sources, names)],
                           *[F.col(f"`{c}`").isNull().cast("double").alias("m" + n[1:])
                             for c, n in zip(sources, names)])
    return filled, dict(zip(names, sources, strict=True))


def stored_frame(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """The same modelling frame, read from a stored copy.

    The copy is half as wide, since the missing indicators follow from the features.
    """
    stored = materialize(frame.select(K.CURR, "label", "is_train", *names))
    return stored.selectExpr("*", *[f"CAST({n} IS NULL AS DOUBLE) AS m{n[1:]}" for n in names])


def fit(names: Iterable[str], rows: DataFrame) -> PipelineModel:
    """Median imputation, missing indicators, standardisation, logistic regression.

    Medians are fitted on the training rows of each fit, so a held-out row's
    own values never shape its imputation. A feature without any value in
    ``rows`` has no median and is left to its missing indicator.

    One pass over ``rows`` finds the medians, and one assembles the vectors.
    These are kept on disk for the stages that learn from them.
    """
    names = list(names)
    medians = rows.agg(*exprs([f"percentile_approx(nanvl({n}, CAST(NULL AS DOUBLE)), 0.5, {MEDIAN_ACCURACY}) AS {n}"
                               for n in names])).first()
    given = [n for n in names if medians[n] is not None]
    filled = ["v" + n[1:] for n in given]
    missing = ["m" + n[1:] for n in names]
    # The median of a single row is that row.
    imputer = Imputer(inputCols=given, outputCols=filled, strategy="median").fit(
        rows.sparkSession.range(1).select(*[F.lit(medians[n]).alias(n) for n in given]))
    assembler = VectorAssembler(inputCols=filled + missing, outputCol="raw", handleInvalid="keep")
    vectors = assembler.transform(imputer.transform(rows)).select("label", "raw").persist(StorageLevel.DISK_ONLY)
    try:
        # The regression centres features itself; centred here, no zero could be left out of the vectors.
        scaler = StandardScaler(inputCol="raw", outputCol="features").fit(vectors)
        regression = LogisticRegression(labelCol="label", featuresCol="features", regParam=REG_PARAM,
                                        elasticNetParam=ELASTIC_NET, maxIter=200).fit(scaler.transform(vectors))
    finally:
        vectors.unpersist()
    return PipelineModel([imputer, assembler, scaler, regression])


def _probability(pred: DataFrame) -> DataFrame:
    return pred.select(K.CURR, "label",
                       vector_to_array("probability")[1].alias("probability"))


def fold_of(seed: int, folds: int = FOLDS):
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(K.CURR)), F.lit(folds))


def labeled_folds(frame: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """The labeled rows of a stored frame with the number of the fold that holds each out."""
    return (frame.where(F.col("is_train") & F.col("label").isNotNull())
            .withColumn("_fold", fold_of(seed, folds)))


def out_of_fold_scores(frame: DataFrame, names: Iterable[str], seed: int = 11,
                       folds: int = FOLDS) -> DataFrame:
    """(SK_ID_CURR, label, probability) for every labeled row, each scored by a
    model fitted on the other folds only."""
    labeled = labeled_folds(frame, seed, folds)
    parts = []
    for k in range(folds):
        model = fit(names, labeled.where(F.col("_fold") != k))
        parts.append(_probability(model.transform(labeled.where(F.col("_fold") == k))))
    return union_all(parts)


def area_under_roc(scores: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                       metricName="areaUnderROC")
    return float(ev.evaluate(scores))


def fit_full(frame: DataFrame, names: Iterable[str], seed: int = 11) -> PipelineModel:
    labeled = frame.where(F.col("is_train") & F.col("label").isNotNull())
    return fit(names, labeled)


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """(SK_ID_CURR, TARGET): predicted chance of payment difficulties for scoring rows."""
    rows = frame.where(~F.col("is_train"))
    return _probability(model.transform(rows)).select(
        K.CURR, F.col("probability").alias(K.LABEL))


def holdout_auc(frame: DataFrame, names: Iterable[str], seed: int = 11) -> float:
    """AUC on a random fifth of the labeled rows, fitted on the rest."""
    labeled = labeled_folds(frame, seed + 1)
    model = fit(names, labeled.where(F.col("_fold") != 0))
    return area_under_roc(_probability(model.transform(labeled.where(F.col("_fold") == 0))))


def train_default_model(spark, data_dir: str, out_dir: str | None = None,
                        seed: int = 11) -> DataFrame:
    """Out-of-fold default probabilities for every labeled training application.

    Also fits the model on all labeled rows and stores it, with the held-out
    area under the ROC curve, below ``out_dir``.
    """
    from relfeat.session import new_shared_dir
    root = out_dir or new_shared_dir(spark, "default_model")
    frame, names = modelling_frame(model_tables(spark, data_dir))
    frame = stored_frame(frame, names)
    scores = materialize(out_of_fold_scores(frame, names, seed))
    auc = area_under_roc(scores)
    fit_full(frame, names, seed).write().save(f"{root}/model")
    spark.createDataFrame([(auc, FOLDS)], "out_of_fold_auc double, folds int") \
        .write.parquet(f"{root}/report")
    return scores.select(K.CURR, "probability")


def score_submission(spark, data_dir: str, out_dir: str | None = None,
                     seed: int = 11) -> DataFrame:
    """Score every scoring application and write the submission as headed CSV.

    The model is fitted on all labeled rows; the written file has the columns
    SK_ID_CURR,TARGET. A held-out check (fit without a random fifth, score it)
    is stored beside it.
    """
    from relfeat.session import new_shared_dir
    root = out_dir or new_shared_dir(spark, "default_submission")
    frame, names = modelling_frame(model_tables(spark, data_dir))
    frame = stored_frame(frame, names)
    model = fit_full(frame, names, seed)
    submission = materialize(score(model, frame))
    submission.write.option("header", "true").csv(f"{root}/submission")
    spark.createDataFrame([(holdout_auc(frame, names, seed),)], "holdout_auc double") \
        .write.parquet(f"{root}/report")
    return submission


def model_tables(spark, data_dir: str) -> dict[str, DataFrame]:
    from relfeat.sources.tables import read_table, read_table_in_file_order
    t = {n: read_table(spark, data_dir, n) for n in K.HISTORY_TABLES + (K.APPLICATION_TEST,)}
    t[K.APPLICATION_TRAIN] = read_table_in_file_order(spark, data_dir, K.APPLICATION_TRAIN)
    return t
