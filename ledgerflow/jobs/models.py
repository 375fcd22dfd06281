"""Record-linkage and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.reports import open_warehouse
from ledgerflow.operators.linkage import customer_duplicate_clusters as clusters
from ledgerflow.plans.dormancy_model import dormancy_risk
from ledgerflow.plans.forecast import branch_volume_forecast as forecast_volume
from ledgerflow.plans.forecast import forecast_errors
from ledgerflow.plans.fraud_model import train_and_score, transaction_features
from ledgerflow.session import scratch_path, use_utc
from ledgerflow.sources.tables import read_parquet_table

FORECAST_MONTH = ("2024-12-01", "2024-12-31")


def customer_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return clusters(read_parquet_table(spark, base_dir, "src_customers"))


def suspicious_transaction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every transaction; the held-out AUC is written next to the scores."""
    wh, cal = open_warehouse(spark, base_dir)
    model = train_and_score(transaction_features(wh, cal))
    out = scratch_path(spark, "suspicion-model")
    spark.createDataFrame(
        [(model.holdout_auc, model.train_rows)], "holdout_auc double, train_rows long"
    ).coalesce(1).write.parquet(out + "/metrics")
    model.scores.write.parquet(out + "/scores")
    return spark.read.parquet(out + "/scores")


def dormancy_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores the accounts open at the cut-off; the held-out AUC is written next to the scores."""
    model = dormancy_risk(*open_warehouse(spark, base_dir))
    out = scratch_path(spark, "dormancy-model")
    spark.createDataFrame([(model.holdout_auc,)], "holdout_auc double").coalesce(1).write.parquet(out + "/metrics")
    model.scores.write.parquet(out + "/scores")
    return spark.read.parquet(out + "/scores")


def branch_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts every branch's last month; its error and that of a simple forecast are written next to it."""
    wh, cal = open_warehouse(spark, base_dir)
    out = scratch_path(spark, "branch-forecast")
    forecast_volume(wh, cal, *FORECAST_MONTH).write.parquet(out + "/forecast")
    forecast = spark.read.parquet(out + "/forecast")
    forecast_errors(forecast, wh, cal, *FORECAST_MONTH).write.parquet(out + "/errors")
    return forecast
