"""Models trained and applied with Spark ML: fraud scoring, churn prediction, customer segments.

Feature preparation is DataFrame work (joins and aggregations), fitting uses
``pyspark.ml`` estimators that run distributed, and scoring is a ``transform``
over the whole table. Rows whose id is divisible by 5 form the test split and
never reach ``fit``; the fitted pipeline is saved and the test-split ROC AUC
returned with the scores.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TEST_MODULUS = 5


@dataclass
class Scored:
    """Scores of a fitted classifier with its test-split ROC AUC and saved model path."""
    scores: DataFrame
    test_auc: float
    model_path: str


def split_col(id_col: str) -> Column:
    """'test' for ids divisible by the test modulus, else 'train'."""
    return F.when(F.pmod(F.col(id_col), F.lit(TEST_MODULUS)) == 0, "test").otherwise("train")


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(_num(c), F.lit(0.0)))


def _classifier(categorical: list[str], numeric: list[str], label: str, reg: float = 0.01) -> Pipeline:
    # One indexer for all categorical columns: a single pass over the data to fit.
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol="_weight",
                            regParam=reg, elasticNetParam=0.0, maxIter=50, tol=1e-5)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, lr])


def _balanced(train: DataFrame, label: str) -> DataFrame:
    """Weight classes inversely to their frequency so the rare class is not ignored."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    total = sum(counts.values())
    w = {k: total / (2.0 * v) for k, v in counts.items() if v}
    expr = F.lit(1.0)
    for k, v in w.items():
        expr = F.when(F.col(label) == k, F.lit(v)).otherwise(expr)
    return train.withColumn("_weight", expr)


def _fit_and_score(data: DataFrame, id_col: str, label: str, categorical: list[str], numeric: list[str],
                   model_path: str, out_col: str) -> Scored:
    # The joins leave all rows of a busy account in one partition, which every pass of the fit would read
    # in one task. Rebalanced partitions have a bounded size, whatever the keys and however many rows.
    data = data.withColumn("split", split_col(id_col)).hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    train = _balanced(data.where(F.col("split") == "train"), label)
    model: PipelineModel = _classifier(categorical, numeric, label).fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(data.withColumn("_weight", F.lit(1.0)))
    prob = vector_to_array(F.col("probability"))[1]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label,
                                              metricName="areaUnderROC")
    auc = evaluator.evaluate(scored.where(F.col("split") == "test"))
    log.info("%s test ROC AUC %.4f (model saved to %s)", out_col, auc, model_path)
    result = scored.select(id_col, "split", prob.alias(out_col))
    return Scored(result, auc, model_path)


def fraud_features(fact: DataFrame, accounts: DataFrame, customers: DataFrame, channels: DataFrame,
                   labels: DataFrame) -> DataFrame:
    """One row per fact row: transaction, account, customer and channel features plus the label."""
    confirmed = labels.where(F.col("confirmed")).select("transaction_id", F.lit(1.0).alias("_pos"))
    ts = F.col("transaction_at")
    f = fact.join(confirmed, "transaction_id", "left").select(
        "transaction_id", "account_id", "customer_id", "channel_id", "transaction_type", "status",
        F.coalesce(F.col("_pos"), F.lit(0.0)).alias("label"),
        _log1p(F.col("amount")).alias("log_amount"),
        _log1p(F.col("balance_before")).alias("log_balance"),
        F.coalesce(F.hour(ts), F.lit(12)).cast("string").alias("hour"),
        F.coalesce(F.weekday(ts), F.lit(0)).cast("string").alias("weekday"),
        F.when(F.hour(ts) < 6, 1.0).otherwise(0.0).alias("night"),
    )
    acc = accounts.select("account_id", "account_type", "currency")
    cus = customers.select("customer_id", "segment", _num(F.col("age")).alias("age"),
                           _num(F.col("credit_score")).alias("credit_score"))
    ch = channels.select("channel_id", F.coalesce(F.col("channel_name"), F.lit("?")).alias("channel_name"))
    return (
        f.join(acc, "account_id", "left").join(cus, "customer_id", "left").join(ch, "channel_id", "left")
        .withColumn("channel_key", F.coalesce(F.col("channel_id").cast("string"), F.lit("none")))
        .fillna({"age": 0.0, "credit_score": 0.0})
    )


def fraud_classifier(fact: DataFrame, accounts: DataFrame, customers: DataFrame, channels: DataFrame,
                     labels: DataFrame, model_path: str) -> Scored:
    """Fit a fraud model on the train split and score every transaction."""
    data = fraud_features(fact, accounts, customers, channels, labels)
    categorical = ["transaction_type", "channel_key", "hour", "weekday", "account_type", "currency",
                   "segment", "status"]
    numeric = ["log_amount", "log_balance", "night", "age", "credit_score"]
    return _fit_and_score(data, "transaction_id", "label", categorical, numeric, model_path, "fraud_probability")


def churn_features(churn: DataFrame) -> DataFrame:
    """Model features of churn records with a known exit label."""
    c = churn.where(F.col("exited").isNotNull())
    age = _num(F.col("age"))
    return c.select(
        "customer_id",
        F.col("exited").cast("double").alias("label"),
        F.lower(F.coalesce(F.col("geography"), F.lit("?"))).alias("geo"),
        F.lower(F.coalesce(F.col("gender"), F.lit("?"))).alias("sex"),
        F.coalesce(F.col("num_of_products").cast("string"), F.lit("?")).alias("products"),
        F.coalesce(F.col("is_active_member").cast("string"), F.lit("?")).alias("active"),
        F.coalesce(F.col("has_cr_card").cast("string"), F.lit("?")).alias("card"),
        age.alias("age"), (age * age / 100.0).alias("age_sq"),
        _num(F.col("credit_score")).alias("credit_score"),
        _num(F.col("tenure")).alias("tenure"),
        _log1p(F.col("balance")).alias("log_balance"),
        F.when(F.col("balance") == 0, 1.0).otherwise(0.0).alias("zero_balance"),
        _num(F.col("estimated_salary")).alias("salary"),
    )


def churn_classifier(churn: DataFrame, model_path: str) -> Scored:
    """Fit a churn model on the train split and score every labelled record."""
    data = churn_features(churn)
    categorical = ["geo", "sex", "products", "active", "card"]
    numeric = ["age", "age_sq", "credit_score", "tenure", "log_balance", "zero_balance", "salary"]
    return _fit_and_score(data, "customer_id", "label", categorical, numeric, model_path, "churn_probability")


def customer_features(customers: DataFrame, accounts: DataFrame, fact: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Per-customer activity and profile features for segmentation."""
    tx = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("value"),
        F.max("transaction_date").alias("last_date"),
        F.countDistinct("channel_id").alias("channels"),
    )
    acc = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts")
    )
    recency = F.datediff(F.expr(f"DATE'{as_of}'"), F.col("last_date"))
    return customers.select("customer_id", "age", "credit_score", "estimated_salary").join(
        tx, "customer_id", "left"
    ).join(acc, "customer_id", "left").select(
        "customer_id",
        _log1p(F.col("transactions")).alias("log_transactions"),
        _log1p(F.col("value")).alias("log_value"),
        F.coalesce(recency.cast("double"), F.lit(3650.0)).alias("recency_days"),
        _num(F.col("channels")).alias("channels"),
        _num(F.col("accounts")).alias("accounts"),
        _num(F.col("age")).alias("age"),
        _num(F.col("credit_score")).alias("credit_score"),
        _log1p(F.col("estimated_salary")).alias("log_salary"),
    )


SEGMENT_FEATURES = ["log_transactions", "log_value", "recency_days", "channels", "accounts", "age",
                    "credit_score", "log_salary"]


def customer_kmeans_segments(customers: DataFrame, accounts: DataFrame, fact: DataFrame, model_path: str,
                             k: int = 5, seed: int = 42) -> DataFrame:
    """Behavioural segments: k-means on standardized activity and profile features."""
    data = customer_features(customers, accounts, fact).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment_id", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(data)
    model.write().overwrite().save(model_path)
    return model.transform(data).select("customer_id", F.col("segment_id").cast("int"), *SEGMENT_FEATURES)

