"""Fraud detection on new payments: fit once, save, and judge what arrives later.

``fit_detectors`` writes everything that scoring needs into one folder: the category and
gender dictionaries, the principal components, the scaling, the network and the tree.
``Detectors.load`` reads it back, in this process or another, and scores without fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import encode, evaluation, models, rules, trees
from txnscope.operators import features as fx
from txnscope.operators.prepare import MODEL_COLUMNS, with_age, with_calendar
from txnscope.plans import modelling, neighbors
from txnscope.plans import preparation as prep
from txnscope.plans import sqlparts as q
from txnscope.plans.rules import test_lines
from txnscope.session import new_work_dir, stored
from txnscope.sources.tables import TRAIN

CODED = ["category", "gender"]
SCORES = ["network_probability", "network_prediction", "tree_prediction"]


@dataclass
class Detectors:
    """Saved fits, ready to score."""

    levels: dict[str, list[str]]
    pca: fx.PcaModel
    scaler: fx.ScalerModel
    network: models.Network
    tree: trees.FraudTree

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Detectors:
        dictionary = spark.read.parquet(f"{folder}/dictionary")
        return Detectors(encode.dictionary_levels(dictionary, CODED),
                         fx.PcaModel.load(spark, f"{folder}/pca"),
                         fx.ScalerModel.load(spark, f"{folder}/scaler"),
                         models.Network.load(spark, f"{folder}/network"),
                         trees.FraudTree.load(spark, f"{folder}/tree"))

    def score(self, rows: DataFrame, kept: list[str] | None = None) -> DataFrame:
        """``rows`` with the network's probability and class and the tree's class.

        ``rows`` has the model's input columns. The three results are null where one of
        these is null, or the category or gender did not occur in training. With ``kept``
        only these columns of ``rows`` come back, and no others are written on the way.
        """
        kept = kept or rows.columns
        known = F.lit(True)
        for name in CODED:
            known &= F.col(name).isin(self.levels[name])
        for name in encode.NUMERIC_FEATURES:
            known &= F.col(name).isNotNull()
        known = F.coalesce(known, F.lit(False))
        vector = F.concat(F.array(*[F.col(name).cast("double") for name in encode.NUMERIC_FEATURES]),
                          *[encode.one_hot(F.col(name), self.levels[name]) for name in CODED])
        scored = (rows.where(known).withColumn("_raw", vector)
                  .withColumn("_scores", fx.project(F.col("_raw"), self.pca))
                  .select(*kept, fx.standardise(F.col("_scores"), self.scaler).alias("_vector")))
        scored = models.network_scores(self.network, scored, "_vector")
        scored = self.tree.predictions(scored, "_vector", "_tree").select(
            *kept, *[F.col(old).alias(new) for old, new in zip(
                ("probability", "prediction", "_tree"), SCORES)])
        unknown = rows.where(~known).select(*kept, F.lit(None).cast("double").alias(SCORES[0]), *[
            F.lit(None).cast("int").alias(name) for name in SCORES[1:]])
        return scored.union(unknown)


def fit_detectors(train: DataFrame, folder: str) -> None:
    """Fits both classifiers to prepared model rows and saves all of it in a new ``folder``.

    The rows are reduced to principal components, rebalanced and scaled first. Rows with a
    null among the model's inputs are left out.
    """
    spark = train.sparkSession
    table, dictionary = prep.model_feature_table_of(train)
    vectors = stored(table.select(*modelling.KEY, encode.feature_array(table).alias("features"),
                                  "is_fraud"), "vectors")
    dictionary.write.parquet(f"{folder}/dictionary")
    pca = fx.fit_pca(vectors, "features", modelling.N_COMPONENTS)
    pca.save(spark, f"{folder}/pca")
    balanced, _ = modelling.rebalanced(vectors, pca, folder)
    balanced = balanced.checkpoint(eager=True)
    network, _ = models.fit_network(balanced, "features", "is_fraud", modelling.EPOCHS)
    network.save(spark, f"{folder}/network")
    trees.fit_tree(balanced, "features", "is_fraud", f"{folder}/tree", modelling.TREE_SEED)


def fitted_folder(spark: SparkSession, data_dir: str) -> str:
    """A new folder with the detectors fitted to the train file."""
    folder = new_work_dir(spark, "detectors")
    fit_detectors(prep.prepare_model(spark, data_dir).where(F.col("source") == TRAIN), folder)
    return folder


def later_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid lines of the test file with the model's inputs and what the night rule needs."""
    return with_calendar(with_age(test_lines(spark, data_dir))).select(
        F.col("rownum").alias("line_no"), "trans_num", "trans_ts", *MODEL_COLUMNS)


def score_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers, fitted once on the train file and saved, judge the later test file."""
    detectors = Detectors.load(spark, fitted_folder(spark, data_dir))
    return detectors.score(later_payments(spark, data_dir), ["line_no", "trans_num", "is_fraud"]).select(
        "line_no", "trans_num", *SCORES, "is_fraud")


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night rule, neighbour vote, network and tree on the same later payments.

    They are compared on the payments that the classifiers can score.
    """
    detectors = Detectors.load(spark, fitted_folder(spark, data_dir))
    scored = detectors.score(later_payments(spark, data_dir), ["line_no", "trans_ts", "amt", "is_fraud"]) \
        .where(F.col(SCORES[0]).isNotNull())
    votes = neighbors.knn_classify(spark, data_dir).select("line_no", F.col("prediction").alias("vote"))
    return evaluation.detector_counts(scored.join(votes, "line_no", "left"), {
        "night_rule": rules.night_amount_flag(F.col("trans_ts"), F.col("amt")),
        "neighbours": F.col("vote"), "network": F.col("network_prediction"),
        "tree": F.col("tree_prediction")}, "is_fraud")


# The two detectors that nothing random goes into.
FIXED_DETECTORS_SQL = f"""
WITH trained AS (SELECT category, gender FROM ({prep.MODEL_FEATURE_TABLE_ROWS_SQL}) WHERE source = 'train'),
judged AS (
  SELECT p.is_fraud = 1 AS fraud, v.prediction = 1 AS vote,
         l.amt BETWEEN 600 AND 1300 AND (p.hour >= 22 OR p.hour <= 4) AS night
  FROM ({prep.MODEL_FEATURE_TABLE_ROWS_SQL}) p
  JOIN {q.both_lines()} l ON l.source = p.source AND l.rownum = p.line_no
  LEFT JOIN ({neighbors.KNN_CLASSIFY_SQL}) v ON v.line_no = p.line_no
  WHERE p.source = 'test' AND p.category IN (SELECT category FROM trained)
    AND p.gender IN (SELECT gender FROM trained)),
flags AS (SELECT 'night_rule' AS detector, night AS flag, fraud FROM judged
          UNION ALL SELECT 'neighbours', coalesce(vote, false), fraud FROM judged)
SELECT detector, count(*) FILTER (WHERE flag AND fraud) AS true_positives,
       count(*) FILTER (WHERE flag AND NOT fraud) AS false_positives,
       count(*) FILTER (WHERE NOT flag AND fraud) AS false_negatives,
       count(*) FILTER (WHERE NOT flag AND NOT fraud) AS true_negatives,
       count(*) FILTER (WHERE flag AND fraud) / nullif(count(*) FILTER (WHERE flag), 0) AS precision,
       count(*) FILTER (WHERE flag AND fraud) / nullif(count(*) FILTER (WHERE fraud), 0) AS recall
FROM flags GROUP BY detector
"""


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each alert threshold of the network would catch on the validation split."""
    balanced, network, _ = modelling.fit_network(spark, data_dir)
    scores = models.network_scores(network, balanced.rows.where(F.col("role") == "validation"), "features")
    return evaluation.threshold_counts(scores, "probability", "is_fraud")
