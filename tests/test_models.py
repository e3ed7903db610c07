"""Learned views checked on made-up data with a known answer: held-out
accuracy for the turnout model, an exact line for the forecast, and a
flooding sender for the bot scores."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pollwise.operators import models as md


def test_turnout_model_learns_a_clear_signal(spark):
    # Made-up registry: four in five of the young vote, the old never do.
    reg_rows, vote_rows = [], []
    for i in range(2000):
        age = 20 if i % 2 == 0 else 70
        reg_rows.append((f"v{i}", str(age), "female" if i % 3 else "male", "S" + str(i % 5)))
        if age == 20 and i % 10 != 0:
            vote_rows.append((f"v{i}",))
    registry = spark.createDataFrame(reg_rows, "id string, age string, gender string, state string")
    votes = spark.createDataFrame(vote_rows, "id string")
    scores = md.turnout_propensity(registry, votes)
    assert md.held_out_auc(scores) > 0.9
    by_band = {r.age_bucket: r.p for r in scores.groupBy("age_bucket").agg(F.avg("propensity").alias("p")).collect()}
    assert abs(by_band["18-24"] - 0.8) < 0.05 and by_band["65+"] < 0.05
    assert scores.count() == 2000


def test_forecast_extends_an_exact_line(spark):
    start = datetime(2026, 11, 3, 11, 0)
    # Made-up arrivals: minute k carries k + 1 records.
    rows = [(start + timedelta(minutes=k), k + 1) for k in range(90)]
    per_minute = spark.createDataFrame(rows, "minute timestamp, arrivals long")
    out = md.arrival_forecast(per_minute, horizon=5).orderBy("minute").collect()
    assert [round(r.forecast_votes, 6) for r in out] == [91.0, 92.0, 93.0, 94.0, 95.0]
    assert all(round(r.upper - r.lower, 6) == 0 for r in out)


def test_forecast_of_a_held_out_hour_beats_the_mean_of_the_history(spark):
    start = datetime(2026, 11, 3, 11, 0)
    # Made-up arrivals that rise slowly for six hours, then fall faster; the last hour is held out.
    counts = [200 + k // 2 + k % 7 if k < 360 else 380 - (k - 360) + k % 7 for k in range(540)]
    rows = [(start + timedelta(minutes=k), n) for k, n in enumerate(counts[:480])]
    out = md.arrival_forecast(spark.createDataFrame(rows, "minute timestamp, arrivals long")).orderBy("minute").collect()
    off = lambda guesses: sum(abs(guess - n) for guess, n in zip(guesses, counts[480:], strict=True))
    assert off([r.forecast_votes for r in out]) < off([sum(counts[:480]) / 480] * 60) / 2


def test_arrivals_fill_empty_minutes(spark):
    t = datetime(2026, 11, 3, 11, 0, 30)
    records = spark.createDataFrame([(t,), (t,), (t + timedelta(minutes=3),)], "msg_timestamp timestamp")
    got = [(r.minute.minute, r.arrivals) for r in md.arrivals_per_minute(records).orderBy("minute").collect()]
    assert got == [(0, 2), (1, 0), (2, 0), (3, 1)]


def test_flooding_sender_scores_highest(spark):
    base = datetime(2026, 11, 3, 12, 0)
    rows = [(f"v{i}", "c1", base, base + timedelta(seconds=i), i) for i in range(300)]
    # A made-up flooding sender: 200 votes for one candidate in ten minutes.
    rows += [("bot", "c2", base, base + timedelta(seconds=3 * i), 1000 + i) for i in range(200)]
    votes = spark.createDataFrame(rows, "id string, voted_to string, vote_timestamp timestamp, "
                                        "msg_timestamp timestamp, payload_hash long")
    registry = spark.createDataFrame([(f"v{i}",) for i in range(300)], "id string")
    top = md.bot_scores(md.voter_activity(votes, registry)).orderBy(F.desc("score")).first()
    assert top.id == "bot" and top.flagged
