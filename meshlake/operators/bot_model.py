"""Bot-traffic scoring: learn ``is_akamaibot`` from events whose flag is known, score the others.

Features are built with DataFrame operations only: the event's categorical fields (one-hot),
hour of day, arrival delay, whether it names an ad, and the activity of its seller and ad on that
day (counts from two aggregations joined back on their keys). A Spark ML logistic regression is
trained with a deterministic hash split that holds out a fraction of the labelled events for
evaluation, so training, evaluation and scoring all run distributed on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("topic", "namespace", "demand_type", "ci_name", "publisher", "publisher_wm", "feature")
NUMERIC = ("hour", "log_delay_s", "has_ad", "log_seller_day_events", "log_ad_day_events")
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def bot_features(events: DataFrame) -> DataFrame:
    """Events (as landed) with the model's feature columns and ``label`` (NULL when unknown)."""
    seller_day = events.groupBy("sellerid", "date").agg(F.count("*").alias("seller_day_events"))
    ad_day = events.where(F.col("ad_id").isNotNull()).groupBy("ad_id", "date").agg(
        F.count("*").alias("ad_day_events")
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1_000_000)
    out = (
        events.join(seller_day, ["sellerid", "date"], "left")
        .join(ad_day, ["ad_id", "date"], "left")
        .withColumns(
            {
                "hour": F.pmod(F.floor(F.unix_micros("event_ts") / F.lit(3_600_000_000)), F.lit(24)).cast("double"),
                "log_delay_s": F.log1p(F.greatest(delay, F.lit(0.0))),
                "has_ad": F.col("ad_id").isNotNull().cast("double"),
                "log_seller_day_events": F.log1p(F.coalesce("seller_day_events", F.lit(0)).cast("double")),
                "log_ad_day_events": F.log1p(F.coalesce("ad_day_events", F.lit(0)).cast("double")),
                "label": F.col("is_akamaibot").cast("double"),
                "holdout": F.pmod(F.xxhash64("event_id"), F.lit(HOLDOUT_BUCKETS)) == 0,
            }
        )
    )
    return out.fillna("(none)", subset=list(CATEGORICAL))


def _pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def train_bot_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled events outside the held-out buckets."""
    return _pipeline().fit(features.where(F.col("label").isNotNull() & ~F.col("holdout")))


def evaluate_bot_model(model: PipelineModel, features: DataFrame) -> dict[str, float]:
    """Held-out area under ROC, log loss, and the log loss of always predicting the base rate."""
    held = model.transform(features.where(F.col("label").isNotNull() & F.col("holdout")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(held)
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-12)), F.lit(1 - 1e-12))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    stats = held.select(F.avg(ll).alias("log_loss"), F.avg("label").alias("rate"), F.count("*").alias("n")).first()
    rate = min(max(stats["rate"] or 0.0, 1e-12), 1 - 1e-12)
    base = held.select(
        F.avg(-(F.col("label") * F.log(F.lit(rate)) + (1 - F.col("label")) * F.log(F.lit(1 - rate))))
    ).first()[0]
    return {"auc": auc, "log_loss": stats["log_loss"], "base_rate_log_loss": base, "holdout_rows": stats["n"]}


def score_unlabelled(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Events with a NULL bot flag, with ``bot_score`` (probability of bot) and the verdict."""
    scored = model.transform(features.where(F.col("label").isNull()))
    return scored.select(
        "event_id", "date", "sellerid", "ad_id", "topic", "demand_type", "publisher",
        vector_to_array("probability")[1].alias("bot_score"),
        (vector_to_array("probability")[1] >= threshold).alias("is_bot_predicted"),
    )


def request_features(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Events with what is known of their web request as features; events without one keep zeros and
    a client of their own."""
    joined = events.select("event_id", "date", "is_akamaibot").join(requests, "event_id", "left")
    rate = F.coalesce("requests_last_minute", F.lit(0)).cast("double")
    age = F.greatest(F.coalesce("session_age_s", F.lit(0)), F.lit(0)).cast("double")
    return joined.select(
        "event_id", "date", "is_akamaibot", F.col("is_akamaibot").cast("double").alias("label"),
        F.coalesce("client", F.lit("(none)")).alias("client"), rate.alias("rate"), F.log1p(F.greatest(rate, F.lit(0.0))).alias("log_rate"),
        F.log1p(age).alias("log_age"), F.col("session_age_s").isNull().cast("double").alias("no_age"),
        F.coalesce(F.col("has_referrer").cast("double"), F.lit(0.5)).alias("referrer"),
    )


def score_requests(learned: DataFrame, scored: DataFrame) -> DataFrame:
    """Bot probability (event_id, is_akamaibot, score) of ``scored`` from a model fitted on
    ``learned``; the same for every event when ``learned`` does not hold both flags."""
    if learned.agg(F.count_distinct("label")).first()[0] < 2:
        return scored.select("event_id", "is_akamaibot", F.lit(0.5).alias("score"))
    stages = [
        StringIndexer(inputCol="client", outputCol="client_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["client_idx"], outputCols=["client_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["client_vec", "rate", "log_rate", "log_age", "no_age", "referrer"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(learned)
    return model.transform(scored).select("event_id", "is_akamaibot", vector_to_array("probability")[1].alias("score"))


def holdout_report(scored: DataFrame, threshold: float = 0.5) -> dict[str, float | None]:
    """Precision and recall at ``threshold`` and area under the ROC curve of scored events; None
    where there is nothing to divide by."""
    flagged = F.col("score") >= threshold
    n = scored.agg(
        F.count_if(flagged & F.col("is_akamaibot")).alias("hits"), F.count_if(flagged).alias("flagged"),
        F.count_if("is_akamaibot").alias("bots"), F.count("*").alias("events"),
    ).first()
    area = None
    if 0 < n["bots"] < n["events"]:
        labelled = scored.select("score", F.col("is_akamaibot").cast("double").alias("label"))
        area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(labelled)
    return {
        "precision": n["hits"] / n["flagged"] if n["flagged"] else None,
        "recall": n["hits"] / n["bots"] if n["bots"] else None,
        "area_under_roc": area,
    }
