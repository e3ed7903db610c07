"""Named jobs that learn from the election data. Each takes
``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import models as md
from pollwise.operators.decode import decode_votes
from pollwise.plans.common import registry, vote_records
from pollwise.session import ensure_utc
from pollwise.sources.tables import VOTE_MESSAGES, distinct_records, read_table, spread_single_split

_KEYS = ["log_partition", "log_offset"]


def turnout_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered voter with its modelled chance of voting, learned by
    logistic regression from age band, gender and state; ``held_out`` marks
    the ids kept out of training for evaluation."""
    return md.turnout_propensity(registry(spark, tables_dir), vote_records(spark, tables_dir, ["id"], _KEYS))


def bot_voter_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per voter id, behaviour features (records, same-choice repeats, rate, resends, bad times) and a score learned from all ids; the top tail is flagged."""
    ensure_utc(spark)
    raw = spread_single_split(read_table(spark, tables_dir, VOTE_MESSAGES)).withColumn("payload_hash", F.xxhash64("value"))
    votes = distinct_records(decode_votes(raw, ["id", "voted_to", "vote_timestamp"], _KEYS + ["msg_timestamp", "payload_hash"]))
    return md.bot_scores(md.voter_activity(votes, registry(spark, tables_dir)))


def vote_arrival_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per minute for the next hour, from a line fitted to the last hour of arrivals, with a band."""
    ensure_utc(spark)
    records = distinct_records(read_table(spark, tables_dir, VOTE_MESSAGES).select(*_KEYS, "msg_timestamp"))
    return md.arrival_forecast(md.arrivals_per_minute(records))
