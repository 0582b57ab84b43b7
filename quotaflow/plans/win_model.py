"""Conversion likelihood: a learned probability that an opportunity closes won.

A logistic regression (Spark ML, trained with distributed L-BFGS) over
features known when the opportunity is open: the rep, campaign and its
account's territory and industry (one-hot, unseen values mapped to an extra
slot), the amount, the creation month and weekday, and the account's size,
revenue potential and historical conversion rate (missing values imputed,
with an indicator).  Stage, probability, close date and outcome are never
used as features.  Training uses closed opportunities of the training split
only; the held-out split measures the area under the ROC curve.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.session import materialize
from quotaflow.sources.loaders import load_accounts

log = logging.getLogger(__name__)

CATEGORICAL = ["Rep_Name", "Campaign_Type", "Territory", "Industry"]
NUMERIC = ["log_amount", "created_month", "created_dow", "log_size", "log_revenue_potential", "conversion_rate"]


def holdout_flag(ids: Column, folds: int = 5) -> Column:
    """Rows whose id falls in the held-out fold (id modulo ``folds`` is 0)."""
    return (ids % F.lit(folds)) == 0


def log1p_or_null(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d) & (d >= 0), F.log1p(d))


def share_or_null(c: Column) -> Column:
    """A rate between 0 and 1; rates above 1 were entered in percent, others are no rates."""
    rate = c.cast("double")
    return F.when(~F.isnan(rate) & (rate >= 0) & (rate <= 1), rate).when(~F.isnan(rate) & (rate > 1) & (rate <= 100), rate / 100.0)


def opportunity_features(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per opportunity with raw model features (nulls allowed) and the label."""
    acc = load_accounts(
        accounts, ["Territory", "Industry", "Company_Size", "Revenue_Potential", "Historical_Conversion_Rate"]
    ).where(F.col("Account_ID").isNotNull()).select(
        F.col("Account_ID").alias("_acc"), "Territory", "Industry",
        F.col("Company_Size").alias("_size"), F.col("Revenue_Potential").alias("_rp"),
        F.col("Historical_Conversion_Rate").alias("_hcr"))
    joined = opportunities.join(acc, opportunities["Account_ID"] == acc["_acc"], "left")
    return joined.select(
        "Opportunity_ID",
        *[F.coalesce(F.col(c).cast("string"), F.lit("<none>")).alias(c) for c in CATEGORICAL],
        log1p_or_null(F.col("Amount")).alias("log_amount"),
        F.month("Created_Date").cast("double").alias("created_month"),
        F.dayofweek("Created_Date").cast("double").alias("created_dow"),
        log1p_or_null(F.col("_size")).alias("log_size"),
        log1p_or_null(F.col("_rp")).alias("log_revenue_potential"),
        share_or_null(F.col("_hcr")).alias("conversion_rate"),
        F.col("Is_Won").cast("double").alias("label"),
    )


def logistic_pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    """Logistic regression over text columns without nulls and numeric columns with a ``_missing`` flag each."""
    indexed = [f"{c}_idx" for c in categorical]
    onehot = [f"{c}_vec" for c in categorical]
    imputed = [f"{c}_imp" for c in numeric]
    return Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=onehot + imputed + [f"{c}_missing" for c in numeric], outputCol="_raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0, standardization=False),
    ])


def with_missing_flags(df: DataFrame, numeric: list[str]) -> DataFrame:
    return df.select("*", *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in numeric])


def area_under_curve(scored: DataFrame, probability: str) -> float | None:
    """Area under the ROC curve of a probability against ``label``; none without rows."""
    if scored.isEmpty():
        return None
    return float(BinaryClassificationEvaluator(
        rawPredictionCol=probability, labelCol="label", metricName="areaUnderROC").evaluate(scored))


def train_win_model(features: DataFrame, folds: int = 5) -> PipelineModel:
    """Fit the model on closed opportunities outside the held-out fold."""
    train = features.where(F.col("label").isNotNull() & ~holdout_flag(F.col("Opportunity_ID"), folds))
    return logistic_pipeline(CATEGORICAL, NUMERIC).fit(with_missing_flags(train, NUMERIC))


def score_win_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(Opportunity_ID, Win_Probability, label)`` for every opportunity."""
    scored = model.transform(with_missing_flags(features, NUMERIC))
    return scored.select("Opportunity_ID", vector_to_array("probability")[1].alias("Win_Probability"), "label")


def train_and_score(opportunities: DataFrame, accounts: DataFrame, folds: int = 5) -> tuple[DataFrame, float | None]:
    """Train once; return every opportunity's win probability and the held-out area under the ROC curve."""
    features = materialize(opportunity_features(opportunities, accounts), "win-features")
    scored = score_win_probability(train_win_model(features, folds), features)
    held = scored.where(F.col("label").isNotNull() & holdout_flag(F.col("Opportunity_ID"), folds))
    return scored.select("Opportunity_ID", "Win_Probability"), area_under_curve(held, "Win_Probability")


def conversion_likelihood(opportunities: DataFrame, accounts: DataFrame, folds: int = 5) -> DataFrame:
    """Win probability of every opportunity; the log says how well the model ranks those held out of training."""
    scored, area = train_and_score(opportunities, accounts, folds)
    log.info("Win model: area under the curve of held-out opportunities %s", area)
    return scored
