"""A fraud-review score for transactions, learned from past review labels.

Features come from the transaction, its account and its customer, built with
DataFrame expressions and left joins so every transaction is scored.
Training uses Spark ML's distributed gradient-boosted trees on the labelled
rows outside the held-out set; the held-out AUC is reported with the scores.
The review label itself is never a feature.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import Calendar
from ledgerflow.session import stored
from ledgerflow.sources.tables import Warehouse

MAX_LABELLED = 1_000_000

log = logging.getLogger(__name__)

CATEGORICAL = ("type_key", "account_type", "risk_level", "segment", "processing_hour")
NUMERIC = (
    "log_amount", "is_negative", "above_threshold", "teller_missing", "branch_mismatch",
    "processing_delay_hours", "balance_after_missing", "customer_years",
)


def holdout_rule(transaction_id: Column, modulus: int = 5) -> Column:
    """Rows kept out of training: transaction ids divisible by ``modulus``."""
    return F.pmod(transaction_id, F.lit(modulus)) == 0


def transaction_features(wh: Warehouse, cal: Calendar) -> DataFrame:
    """One row per distinct transaction id with model features and the label (may be null)."""
    t = wh.transactions.dropDuplicates(["transaction_id"])
    a = wh.account.select("account_id", "customer_id", "account_type", F.col("branch_id").alias("home_branch"))
    c = wh.customer.select("customer_id", "risk_level", "segment", "customer_since")
    joined = t.join(a, "account_id", "left").join(c, "customer_id", "left")
    day = cal.day(F.col("transaction_date_id"))
    delay_hours = (F.unix_seconds(F.col("processed_at").cast("timestamp")) - F.unix_seconds(day.cast("timestamp"))) / 3600.0
    amount = F.col("amount").cast("double")
    return joined.select(
        "transaction_id",
        F.col("is_suspicious").cast("double").alias("label"),
        F.coalesce(F.col("transaction_type_id").cast("string"), F.lit("none")).alias("type_key"),
        F.coalesce("account_type", F.lit("none")).alias("account_type"),
        F.coalesce("risk_level", F.lit("none")).alias("risk_level"),
        F.coalesce("segment", F.lit("none")).alias("segment"),
        F.coalesce(F.hour("processed_at").cast("string"), F.lit("none")).alias("processing_hour"),
        F.log1p(F.abs(amount)).alias("log_amount"),
        (amount < 0).cast("double").alias("is_negative"),
        (amount > 10000).cast("double").alias("above_threshold"),
        F.col("teller_id").isNull().cast("double").alias("teller_missing"),
        F.coalesce((F.col("branch_id") != F.col("home_branch")).cast("double"), F.lit(0.5)).alias("branch_mismatch"),
        F.coalesce(delay_hours, F.lit(-1.0)).alias("processing_delay_hours"),
        F.col("balance_after").isNull().cast("double").alias("balance_after_missing"),
        F.coalesce(F.datediff(day, F.col("customer_since")) / 365.25, F.lit(-1.0)).alias("customer_years"),
    )


def _pipeline(seed: int) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, gbt])


@dataclass
class SuspicionModel:
    scores: DataFrame
    holdout_auc: float
    train_rows: int


def train_and_score(features: DataFrame, seed: int = 7, max_labelled: int = MAX_LABELLED) -> SuspicionModel:
    """Fit on labelled, non-held-out rows; score every row; AUC on labelled held-out rows.

    About ``max_labelled`` labelled rows at most, drawn by a hash of the
    transaction id, are used to fit and to measure.  Every row is scored.
    """
    labelled = features.where(F.col("label").isNotNull())
    share = min(1.0, max_labelled / max(labelled.count(), 1))
    drawn = F.pmod(F.xxhash64(F.col("transaction_id")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = stored(labelled.where(drawn), "labelled")
    train = sample.where(~holdout_rule(F.col("transaction_id")))
    model = _pipeline(seed).fit(train)

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(rows).select("transaction_id", "label", vector_to_array("probability").getItem(1).alias("score"))

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    auc = evaluator.evaluate(scored(sample.where(holdout_rule(F.col("transaction_id")))))
    n_train = train.count()
    log.info("suspicion model: %d training rows, held-out AUC %.4f", n_train, auc)
    return SuspicionModel(scores=scored(features).select("transaction_id", "score"), holdout_auc=auc, train_rows=n_train)
