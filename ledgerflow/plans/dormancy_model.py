"""Which open accounts will have no transaction in the coming months.

The model may know nothing after the cut-off.  It therefore learns one horizon
earlier: features as known ``horizon`` days before the cut-off, and whether the
account was then silent until the cut-off.  Held-out accounts are never learned
from; what they do after the cut-off only measures the scores.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import Calendar, as_date
from ledgerflow.session import stored
from ledgerflow.sources.tables import Warehouse

log = logging.getLogger(__name__)

# The time since the last transaction means the same at every cut-off; counts and rates follow the length of the
# history and the bank's growth, and what they tell at an earlier day misleads at a later one.
FEATURES = ["silence"]
UNUSED = 720


@dataclass
class DormancyModel:
    scores: DataFrame
    holdout_auc: float


def account_features(wh: Warehouse, cal: Calendar, day: dt.date) -> DataFrame:
    """``silence``, the logarithm of the days since an account's last transaction.

    Rests on accounts opened by ``day`` and transactions up to that day alone.
    """
    today = cal.id_of(day)
    past = wh.transactions.where(cal.covers(F.col("transaction_date_id")) & (F.col("transaction_date_id") <= today) & F.col("account_id").isNotNull())
    used = past.groupBy("account_id").agg((F.lit(today) - F.max("transaction_date_id")).alias("ago"))
    rows = wh.account.where(F.col("open_date") <= F.lit(day)).select("account_id", "close_date").join(used, "account_id", "left")
    return rows.select("account_id", "close_date", F.log1p(F.coalesce("ago", F.lit(UNUSED)).cast("double")).alias("silence"))


def with_label(features: DataFrame, wh: Warehouse, cal: Calendar, day: dt.date, horizon: int) -> DataFrame:
    """``label`` is 1 for accounts without a transaction in the ``horizon`` days after ``day``."""
    later = wh.transactions.where(cal.ids_between(F.col("transaction_date_id"), day + dt.timedelta(1), day + dt.timedelta(horizon)))
    active = later.where("account_id is not null").select("account_id").distinct().withColumn("active", F.lit(True))
    return features.join(active, "account_id", "left").withColumn("label", F.col("active").isNull().cast("double")).drop("active")


def _probability(scaler: StandardScalerModel, model: LogisticRegressionModel) -> Column:
    """The model's probability as plain arithmetic, so that scoring ships no fitted model to the tasks."""
    margin = F.lit(float(model.intercept))
    for name, weight, mean, deviation in zip(FEATURES, model.coefficients, scaler.mean, scaler.std):
        scale = float(weight / deviation) if deviation else 0.0
        margin = margin + (F.col(name) - F.lit(float(mean))) * F.lit(scale)
    return 1 / (1 + F.exp(-margin))


def dormancy_risk(wh: Warehouse, cal: Calendar, cut_off="2024-06-30", horizon: int = 180, held_out: int = 5) -> DormancyModel:
    """A score from 0 to 1 for every account open at ``cut_off``, higher for accounts likelier to fall dormant.

    Accounts whose id is divisible by ``held_out`` are kept out of learning.
    If the past knows only one outcome, that outcome is everyone's score.
    """
    day = as_date(cut_off)
    before = day - dt.timedelta(horizon)
    kept_out = F.pmod("account_id", F.lit(held_out)) == 0
    past = stored(with_label(account_features(wh, cal, before), wh, cal, before, horizon).where(~kept_out), "dormancy-past")
    now = stored(account_features(wh, cal, day).where(F.col("close_date").isNull() | (F.col("close_date") > F.lit(day))), "dormancy-now")
    outcomes = [r["label"] for r in past.select("label").distinct().collect()]
    if len(outcomes) < 2:
        return DormancyModel(now.select("account_id", F.lit((outcomes or [0.0])[0]).alias("score")), float("nan"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True)]
    _, scaler, model = Pipeline(stages=[*steps, LogisticRegression(maxIter=50, regParam=0.001)]).fit(past).stages
    scored = now.select("account_id", _probability(scaler, model).alias("score"))
    measured = stored(with_label(scored.where(kept_out), wh, cal, day, horizon), "dormancy-measured")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", metricName="areaUnderROC").evaluate(measured)
    log.info("dormancy model: held-out AUC %.4f", auc)
    return DormancyModel(scored, auc)
