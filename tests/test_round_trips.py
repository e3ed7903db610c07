"""Exact round trips: encoded votes decode back to the same fields, and the
producer's messages decode back to the assigned choices."""

import json

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from pollwise.operators.decode import VOTE_FIELDS, decode_votes
from pollwise.plans import registration, tallies
from pollwise.streaming.sources import to_broker_messages


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_encoded_votes_decode_to_the_same_fields(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    decoded = tallies.decode_votes(spark, folder)
    encoded = tallies.encode_vote_messages(spark, folder)
    again = decode_votes(encoded.withColumn("value", F.col("value").cast("binary")), keep=["log_partition", "log_offset"])
    cols = ["log_partition", "log_offset", *VOTE_FIELDS]
    assert normalized(tuple(r[c] for c in cols) for r in again.collect()) == normalized(
        tuple(r[c] for c in cols) for r in decoded.collect())


def test_malformed_record_encodes_as_empty_object(spark, data_root):
    encoded = tallies.encode_vote_messages(spark, f"{data_root}/odd")
    assert "{}" in {r.value for r in encoded.collect()}


def test_producer_messages_decode_to_the_assigned_choice(spark, data_root):
    folder = f"{data_root}/sf0.001"
    events = registration.assign_vote_choices(spark, folder)
    messages = registration.publish_vote_events(spark, folder)
    sample = json.loads(messages.first().value)
    assert list(sample) == VOTE_FIELDS and all(isinstance(v, str) for v in sample.values())
    back = decode_votes(messages.withColumn("value", F.col("value").cast("binary")), ["id", "voted_to", "vote_timestamp"],
                        keep=[])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        map(tuple, events.select(F.coalesce("id", F.lit("")), "voted_to", "vote_timestamp").collect()), key=str)


def test_broker_messages_carry_key_value_and_batch_header(spark):
    batch = spark.createDataFrame([('{"candidate_id":"c1"}', '{"candidate_id":"c1","total_votes":3}', 7)],
                                  "key string, value string, batch_id long")
    out = to_broker_messages(batch, "votes_per_candidate").first()
    assert bytes(out.key) == b'{"candidate_id":"c1"}' and out.topic == "votes_per_candidate"
    assert [(h.key, bytes(h.value)) for h in out.headers] == [("batch_id", b"7")]
