"""Learned views of the election: turnout propensity, automated-voter scores
and a vote arrival forecast. All training and scoring runs on Spark (Spark ML
or aggregations); nothing is pulled to the driver but model coefficients."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.functions.hashing import seeded_hash
from pollwise.functions.text import age_band
from pollwise.functions.times import utc_floor
from pollwise.operators.registry import registered_voters
from pollwise.session import written_once

# --- Turnout propensity ------------------------------------------------------

HOLDOUT_BUCKETS = 2  # of 10 hash buckets of the voter id, held out for evaluation
_CATEGORIES = ["age_bucket", "gender_norm", "state_norm"]


def turnout_training_set(registry: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per registered voter: categorical attributes, the ``voted``
    label, and a reproducible train/hold-out split by hashed id."""
    voters = registered_voters(registry)
    voted_ids = votes.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_v", F.lit(1.0))
    return voters.join(voted_ids, "id", "left").select(
        "id",
        age_band(F.col("age")).alias("age_bucket"),
        F.coalesce(F.lower(F.trim(F.col("gender"))), F.lit("unknown")).alias("gender_norm"),
        F.coalesce(F.col("state"), F.lit("unknown")).alias("state_norm"),
        F.coalesce(F.col("_v"), F.lit(0.0)).alias("voted"),
        (F.pmod(seeded_hash(F.col("id")), F.lit(10)) < HOLDOUT_BUCKETS).alias("held_out"),
    )


def turnout_pipeline() -> Pipeline:
    """Index and one-hot encode age band, gender and state, then fit a
    regularised logistic regression on the ``voted`` label."""
    # One indexer over all categorical columns: a single pass over the data.
    indexer = StringIndexer(inputCols=_CATEGORIES, outputCols=[f"{c}_ix" for c in _CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORIES], outputCols=[f"{c}_vec" for c in _CATEGORIES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in _CATEGORIES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="voted", regParam=0.01, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def turnout_propensity(registry: DataFrame, votes: DataFrame) -> DataFrame:
    """Fit on the training ids and score every registered voter."""
    data = written_once(turnout_training_set(registry, votes), "turnout")
    fitted = turnout_pipeline().fit(data.where(~F.col("held_out")))
    scored = fitted.transform(data).withColumn("propensity", vector_to_array("probability")[1])
    return scored.select(
        "id", "age_bucket", F.col("gender_norm").alias("gender"), F.col("state_norm").alias("state"),
        F.col("voted").cast("boolean").alias("voted"), "held_out", "propensity",
    )


def held_out_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of the propensity on the held-out ids; kept
    apart from scoring so a job that only publishes scores does not pay for
    the evaluation pass."""
    held = scores.where(F.col("held_out")).select("propensity", F.col("voted").cast("double").alias("label"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="propensity").evaluate(held)


# --- Automated-voter scores ----------------------------------------------------

# Behaviour features; each is 0 for a voter who sent one ordinary vote and
# grows with suspicious behaviour.
BOT_FEATURES = ["extra_records", "same_choice_repeats", "log_rate_per_hour", "retry_share", "bad_time_share"]


def voter_activity(votes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per voter id, features of its sending behaviour. Every feature is an
    aggregate (combined map-side), so a flooding id never lands whole in one
    task. ``votes`` has id, voted_to, vote_timestamp, msg_timestamp and
    ``payload_hash``, a 64-bit hash of the raw payload (resent copies of a
    message share it)."""
    known = votes.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    per_choice = known.groupBy("id", "voted_to").agg(F.count(F.lit(1)).alias("n"))
    top_choice = per_choice.groupBy("id").agg(F.max("n").alias("top_n"))
    per_payload = known.groupBy("id", "payload_hash").agg(F.count(F.lit(1)).alias("n"))
    retries = per_payload.groupBy("id").agg(F.sum(F.col("n") - 1).alias("retries"))
    per_id = known.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("voted_to").alias("distinct_candidates"),
        F.count(F.when(F.col("vote_timestamp").isNull(), True)).alias("bad_times"),
        ((F.unix_micros(F.max("msg_timestamp")) - F.unix_micros(F.min("msg_timestamp"))) / F.lit(3.6e9)).alias("span_hours"),
    )
    registered = registry.select("id").where(F.col("id").isNotNull()).distinct().withColumn("registered", F.lit(True))
    joined = per_id.join(top_choice, "id").join(retries, "id").join(registered, "id", "left")
    return joined.select(
        "id", "records", "distinct_candidates",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.log1p(F.col("records") - 1).alias("extra_records"),
        F.log1p(F.col("top_n") - 1).alias("same_choice_repeats"),
        F.log1p((F.col("records") - 1) / F.greatest(F.col("span_hours"), F.lit(1.0 / 60))).alias("log_rate_per_hour"),
        (F.col("retries") / F.col("records")).alias("retry_share"),
        (F.col("bad_times") / F.col("records")).alias("bad_time_share"),
    )


def bot_scores(activity: DataFrame, flag_quantile: float = 0.999) -> DataFrame:
    """Score each id: the mean of its features as z-scores against all ids
    (means and deviations learned from the topic), plus one unit for a sender
    missing from the registry. ``flagged`` marks scores above the
    ``flag_quantile`` of all scores among ids with more than one record.

    The per-id activity is checkpointed to the shared folder first, so the
    statistics, the scoring and the cut-off do not recompute it.
    """
    activity = activity.checkpoint()
    stats = activity.agg(*[F.mean(c).alias(f"m_{c}") for c in BOT_FEATURES],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in BOT_FEATURES]).first()
    parts = []
    for c in BOT_FEATURES:
        mean, dev = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        parts.append((F.col(c) - F.lit(mean)) / F.lit(dev) if dev > 0 else F.lit(0.0))
    score = sum(parts[1:], parts[0]) / F.lit(len(parts)) + F.when(~F.col("registered"), 1.0).otherwise(0.0)
    scored = activity.withColumn("score", score)
    cut = scored.where(F.col("records") > 1).agg(F.percentile_approx("score", flag_quantile, 10_000)).first()[0]
    flagged = (F.col("records") > 1) & (F.col("score") >= F.lit(cut)) if cut is not None else F.lit(False)
    return scored.withColumn("flagged", flagged)


# --- Vote arrival forecast ----------------------------------------------------

#: Age in minutes at which an arrival count weighs half as much as the latest.
HALF_LIFE_MINUTES = 30
HORIZON_MINUTES = 60


def arrivals_per_minute(records: DataFrame) -> DataFrame:
    """Records per minute of arrival (broker time), with empty minutes as 0
    from the first to the last minute of traffic. The minute grid is built
    from the per-minute counts, a table of one row per minute."""
    per = records.groupBy(utc_floor(F.col("msg_timestamp"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    span = per.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    grid = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return grid.join(per, "minute", "left").select(
        "minute", F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals"))


def arrival_forecast(per_minute: DataFrame, half_life: float = HALF_LIFE_MINUTES, horizon: int = HORIZON_MINUTES) -> DataFrame:
    """Least-squares line through all minutes of arrivals, recent ones weighing
    most, extended ``horizon`` minutes past the last one, with a band of two
    (equally weighted) residual standard deviations. The per-minute series is small (one row per
    minute) and cached; the fit is a handful of sums, and only the two
    coefficients and the residual spread reach the driver."""
    series = per_minute.cache()
    last = series.agg(F.max("minute")).first()[0]
    if last is None:
        series.unpersist()
        return per_minute.sparkSession.createDataFrame(
            [], "minute timestamp, forecast_votes double, lower double, upper double")
    last_lit = F.lit(last).cast("timestamp")
    x = (F.unix_seconds(F.col("minute")) - F.unix_seconds(last_lit)) / F.lit(60.0)
    points = series.select(x.alias("x"), F.col("arrivals").cast("double").alias("y"), F.pow(F.lit(2.0), x / half_life).alias("w"))
    weighted = lambda value: F.sum(F.col("w") * value)
    sums = points.agg(F.sum("w").alias("n"), weighted(F.col("x")).alias("sx"), weighted(F.col("y")).alias("sy"),
                      weighted(F.col("x") * F.col("x")).alias("sxx"), weighted(F.col("x") * F.col("y")).alias("sxy")).first()
    denom = sums.n * sums.sxx - sums.sx * sums.sx
    slope = (sums.n * sums.sxy - sums.sx * sums.sy) / denom if denom else 0.0
    intercept = (sums.sy - slope * sums.sx) / sums.n
    off = F.col("y") - (F.lit(intercept) + F.lit(slope) * F.col("x"))
    resid = points.agg(F.sqrt(weighted(off * off) / F.sum("w"))).first()[0]
    series.unpersist()
    steps = per_minute.sparkSession.range(1, horizon + 1).select(F.col("id").alias("step"))
    point = F.greatest(F.lit(intercept) + F.lit(slope) * F.col("step"), F.lit(0.0))
    return steps.select(
        F.timestamp_seconds(F.unix_seconds(last_lit) + F.col("step") * F.lit(60)).alias("minute"),
        point.alias("forecast_votes"),
        F.greatest(point - F.lit(2.0 * resid), F.lit(0.0)).alias("lower"),
        (point + F.lit(2.0 * resid)).alias("upper"),
    )
