"""Modelling jobs: principal components, scaling, rebalancing, the tree and the network.

The end-to-end path follows the published modelling script: append both files,
prepare and one-hot encode, reduce to 20 principal components (fitted on all
rows, as published; ``pca_features_train_fit`` avoids that leak), split 70/15/15
with seed 2, keep every fraud and at most 50,000 non-frauds of the train split,
raise the smaller class with synthetic rows, standardise, then fit and evaluate.
Intermediate tables are written to the shared checkpoint folder, which cuts
the lineage between the fits and lets a lost executor recompute one stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.parsing import hour_of, month_of, weekday_of
from txnscope.operators import features as fx
from txnscope.operators import models, rebalance, rules, sampling, trees
from txnscope.plans import preparation as prep
from txnscope.session import new_work_dir, stored

KEY = ["source", "line_no"]
N_COMPONENTS = 20
SPLIT_SEED = 2
MAJORITY_SIZE = 50_000
TREE_SEED = 42
EPOCHS = 4


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature vectors, written once to the checkpoint folder.

    A fit reads its input several times (width, mean, covariance, split sizes);
    reading the written vectors spares each pass the parsing and the shuffle
    that removes replayed lines.
    """
    return stored(prep.feature_vectors(spark, data_dir), "vectors")


def pca_features(spark: SparkSession, data_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Model features of both files reduced to k centred principal components."""
    vecs = _vectors(spark, data_dir)
    model = fx.fit_pca(vecs, "features", k)
    model.save(spark, f"{new_work_dir(spark, 'pca')}/model")
    return vecs.select(*KEY, fx.project(F.col("features"), model).alias("components"),
                       "is_fraud")


def pca_features_train_fit(spark: SparkSession, data_dir: str,
                           k: int = N_COMPONENTS) -> DataFrame:
    """Components fitted on the train split only and applied to every model row."""
    vecs = _vectors(spark, data_dir)
    split = stored(sampling.train_val_test_split(vecs, SPLIT_SEED, KEY), "split")
    model = fx.fit_pca(split.where(F.col("split") == "train"), "features", k)
    model.save(spark, f"{new_work_dir(spark, 'pca')}/model")
    return split.select(*KEY, "split", fx.project(F.col("features"), model).alias("components"),
                        "is_fraud")


# The eleven exploration features of the two-component projection, codes included.
PCA_2D_FEATURES = ["category", "amt", "gender", "age_when_trans", "city_pop", "merch_lat",
                   "merch_long", "merchant", "hour", "wday", "month"]


def pca_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train payments projected on two principal components of eleven unscaled features."""
    enc = prep.exploration_tables(spark, data_dir).where(F.col("source") == "train")
    ts = F.col("trans_date_trans_time")
    rows = enc.withColumns({"hour": hour_of(ts), "wday": weekday_of(ts), "month": month_of(ts)})
    cond = F.lit(True)
    for c in PCA_2D_FEATURES:
        cond = cond & F.col(c).isNotNull()
    vecs = rows.where(cond).select(
        "line_no", F.array(*[F.col(c).cast("double") for c in PCA_2D_FEATURES]).alias("f"),
        "is_fraud")
    model = fx.fit_pca(vecs, "f", 2)
    scores = fx.project(F.col("f"), model)
    return vecs.select("line_no", scores[0].alias("PCA1"), scores[1].alias("PCA2"), "is_fraud")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features standardised with the train file's mean and population deviation."""
    vecs = _vectors(spark, data_dir)
    model = fx.fit_scaler(vecs.where(F.col("source") == "train"), "features")
    model.save(spark, f"{new_work_dir(spark, 'scaler')}/model")
    return vecs.select(*KEY, fx.standardise(F.col("features"), model).alias("scaled"),
                       "is_fraud")


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train feature vectors with the smaller class raised by SMOTE to the larger's size.

    Every input row is kept (``synthetic`` false, ``line_no`` its line number);
    synthetic rows lie between a row of the smaller class and one of its five
    nearest class neighbours and carry a null ``line_no``.
    """
    train = _vectors(spark, data_dir).where(F.col("source") == "train").select(
        "line_no", "features", "is_fraud")
    return rebalance.smote(train, "features", "is_fraud", seed, id_col="line_no").select(
        "line_no", "synthetic", "features", "is_fraud")


@dataclass
class BalancedSet:
    rows: DataFrame          # role, source, line_no, synthetic, features, is_fraud
    pca: fx.PcaModel
    scaler: fx.ScalerModel
    folder: str


def rebalanced(train: DataFrame, pca: fx.PcaModel, folder: str, size: int = MAJORITY_SIZE,
               seed: int = SPLIT_SEED) -> tuple[DataFrame, fx.ScalerModel]:
    """Undersampled and SMOTE-filled components of the train vectors, and their saved scaler.

    The sample depends on the keys only, so no more than its rows are projected.
    """
    reduced = sampling.undersample_majority(train, size, seed, KEY)
    # SMOTE reads its input several times (class sizes, neighbours, copies,
    # partners): the undersampled rows are written once.
    reduced = reduced.withColumns({
        "_row_id": F.col("line_no") * 2 + (F.col("source") == "test").cast("long"),
        "features": fx.project(F.col("features"), pca)}).checkpoint(eager=True)
    balanced = (rebalance.smote(reduced, "features", "is_fraud", seed, id_col="_row_id")
                .drop("_row_id").checkpoint(eager=True))
    scaler = fx.fit_scaler(balanced, "features")
    scaler.save(train.sparkSession, f"{folder}/scaler")
    return balanced.withColumn("features", fx.standardise(F.col("features"), scaler)), scaler


def build_balanced_set(spark: SparkSession, data_dir: str, size: int = MAJORITY_SIZE,
                       seed: int = SPLIT_SEED) -> BalancedSet:
    """Components, split, undersampling, SMOTE and scaling; persisted to a work folder.

    Besides the roles 'train' and 'test' it holds the split's validation part, prepared
    like the test rows.
    """
    folder = new_work_dir(spark, "balanced")
    vecs = _vectors(spark, data_dir)
    pca = fx.fit_pca(vecs, "features", N_COMPONENTS)
    pca.save(spark, f"{folder}/pca")
    split = stored(sampling.train_val_test_split(vecs, seed, KEY), "split")
    balanced, scaler = rebalanced(split.where(F.col("split") == "train").drop("split"), pca, folder,
                                  size, seed)
    scaled_train = balanced.select(F.lit("train").alias("role"), *KEY, "synthetic", "features",
                                   "is_fraud")
    held_out = split.where(F.col("split") != "train").withColumn(
        "features", fx.project(F.col("features"), pca)).select(
        F.col("split").alias("role"), *KEY, F.lit(False).alias("synthetic"),
        fx.standardise(F.col("features"), scaler).alias("features"), "is_fraud")
    scaled_train.unionByName(held_out).write.mode("overwrite").partitionBy("role") \
        .parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows").select(
        "role", *KEY, "synthetic", "features", "is_fraud")
    return BalancedSet(rows, pca, scaler, folder)


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled, rebalanced training rows (role 'train') and scaled test rows (role 'test')."""
    return build_balanced_set(spark, data_dir).rows.where(F.col("role").isin("train", "test"))


# --- decision tree ---------------------------------------------------------------


def _tree(spark: SparkSession, data_dir: str) -> tuple[BalancedSet, trees.FraudTree]:
    bal = build_balanced_set(spark, data_dir)
    return bal, trees.fit_tree(bal.rows.where(F.col("role") == "train"), "features", "is_fraud",
                               f"{bal.folder}/tree", TREE_SEED)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the tree and reports its size: nodes, depth, features and training rows."""
    _, tree = _tree(spark, data_dir)
    nodes, depth = tree.size()
    return spark.createDataFrame([(nodes, depth, tree.width, int(tree.top.rows[0]))],
                                 "num_nodes long, depth int, num_features int, training_rows long")


def _tree_test_predictions(bal: BalancedSet, tree: trees.FraudTree) -> DataFrame:
    return tree.predictions(bal.rows.where(F.col("role") == "test"), "features")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's class for each test-split row."""
    return _tree_test_predictions(*_tree(spark, data_dir)).select(*KEY, "prediction", "is_fraud")


def _importances(spark: SparkSession, tree: trees.FraudTree) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(tree.importances())],
                                 "component int, importance double")


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity decrease per principal component in the fitted tree."""
    return _importances(spark, _tree(spark, data_dir)[1])


def tree_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: the tree's confusion matrix on the held-out test split."""
    bal, tree = _tree(spark, data_dir)
    _importances(spark, tree).write.mode("overwrite").parquet(f"{bal.folder}/importances")
    confusion = rules.crosstab(_tree_test_predictions(bal, tree), "is_fraud", "prediction",
                               levels=[0, 1])
    confusion.write.mode("overwrite").parquet(f"{bal.folder}/tree_confusion")
    return spark.read.parquet(f"{bal.folder}/tree_confusion")


# --- dense network -----------------------------------------------------------------


def fit_network(spark: SparkSession, data_dir: str, seed: int = 0):
    """The balanced set, the network trained on it (and saved beside it), and its history."""
    bal = build_balanced_set(spark, data_dir)
    net, history = models.fit_network(bal.rows.where(F.col("role") == "train"), "features",
                                      "is_fraud", EPOCHS, seed)
    net.save(spark, f"{bal.folder}/network")
    return bal, net, history


def neural_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the network on the balanced rows; mean loss and accuracy per epoch."""
    return fit_network(spark, data_dir)[2]


def _network_test_scores(bal: BalancedSet, net: models.Network) -> DataFrame:
    return models.network_scores(net, bal.rows.where(F.col("role") == "test"), "features")


def neural_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability and class of each test-split row from the trained network."""
    bal, net, _ = fit_network(spark, data_dir)
    return _network_test_scores(bal, net).select(*KEY, "probability", "prediction", "is_fraud")


def neural_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: the network's confusion matrix on the held-out test split."""
    bal, net, _ = fit_network(spark, data_dir)
    confusion = rules.crosstab(_network_test_scores(bal, net), "is_fraud", "prediction",
                               levels=[0, 1])
    confusion.write.mode("overwrite").parquet(f"{bal.folder}/network_confusion")
    return spark.read.parquet(f"{bal.folder}/network_confusion")
