"""Named batch jobs before a result is certified: completeness of the vote topic,
a ruling on every vote, double voters, and repair of published totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators import canvass as cv
from pollwise.operators.areas import area_results
from pollwise.operators.changelog import TALLY_KEYS, decode_tally_feed
from pollwise.operators.clusters import registration_clusters
from pollwise.operators.decode import VOTER_FIELDS
from pollwise.operators.offsets import offset_ranges
from pollwise.operators.recovery import recover_votes, recovered_messages
from pollwise.operators.repair import correction_messages, total_corrections
from pollwise.operators.results import merged_latest_totals
from pollwise.operators.roll import altered_votes, electoral_roll, persons
from pollwise.operators.tallies import enrich_votes, tallies_by_topic
from pollwise.plans.common import DECODED_VOTES_SQL, registry, vote_records
from pollwise.plans.results import MERGED_LATEST_TOTALS_SQL
from pollwise.plans.tallies import (
    VOTES_BY_GENDER_SQL,
    VOTES_PER_CANDIDATE_BY_GENDER_SQL,
    VOTES_PER_CANDIDATE_SQL,
    checked_roster,
)
from pollwise.session import ensure_utc, new_work_dir, written_once
from pollwise.sources.files import csv_scan_inferred, csv_sink
from pollwise.sources.tables import RECORD_KEYS, TALLY_FEED, VOTE_MESSAGES, read_table
from pollwise.streaming.tables import is_directory


def check_vote_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken offset ranges of the landed vote topic, so that lost records show as gaps."""
    return offset_ranges(read_table(spark, tables_dir, VOTE_MESSAGES).select("log_partition", "log_offset"))


def canvass_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ruling on every vote record: counted, once per registered voter, or rejected with the reason."""
    work = new_work_dir(spark, "canvass")
    write_canvass(spark, tables_dir, work)
    return spark.read.parquet(f"{work}/rulings")


def write_canvass(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write every record's ruling, the certified result per roster candidate, and
    the rejected records as a table of their own."""
    cands = checked_roster(spark, tables_dir)
    votes = written_once(vote_records(spark, tables_dir, ["id", "voted_to"]), "votes")
    cv.canvass_votes(votes, registry(spark, tables_dir), cands).write.parquet(f"{out_dir}/rulings")
    rulings = spark.read.parquet(f"{out_dir}/rulings")
    cv.certified_result(rulings, cands).write.parquet(f"{out_dir}/result")
    rulings.where(rulings["ruling"] != cv.COUNTED).write.parquet(f"{out_dir}/rejected")


def double_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who probably voted under several voter ids: ids of one registration cluster that each sent votes."""
    return cv.double_voters(registration_clusters(registry(spark, tables_dir)), vote_records(spark, tables_dir, ["id"]))


def votes_with_altered_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes whose voter details contradict the registry line they should be copied from: forged or altered messages."""
    return altered_votes(written_once(vote_records(spark, tables_dir, VOTER_FIELDS), "votes"), registry(spark, tables_dir))


def build_electoral_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll for election day: one clean line per person, with repeated registrations merged."""
    work = new_work_dir(spark, "roll")
    roll = write_electoral_roll(spark, tables_dir, work)
    return csv_scan_inferred(spark, f"{work}/voters", roll.schema)


def write_electoral_roll(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the roll as a voters file, and a table that leads from every registry id to its person's id."""
    lines = registry(spark, tables_dir)
    persons(lines, registration_clusters(lines)).write.parquet(f"{out_dir}/persons")
    roll = electoral_roll(lines, spark.read.parquet(f"{out_dir}/persons"))
    csv_sink(roll, f"{out_dir}/voters")
    return roll


def publish_area_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's votes by city, places with too few voters merged into larger areas, as written to the published table."""
    votes = vote_records(spark, tables_dir, ["id", "state", "city", "voted_to"], [])
    return written_once(area_results(votes, checked_roster(spark, tables_dir)), "area-results")


def correct_published_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published total that a recount of the vote topic contradicts, with the right one, which is published."""
    return publish_corrections(spark, tables_dir, f"{new_work_dir(spark, 'corrections')}/changelog")


def publish_corrections(spark: SparkSession, tables_dir: str, changelog_dir: str) -> DataFrame:
    """Compare the latest published totals with a recount, and append the right total of
    every key that differs to ``changelog_dir``, the continuation of the landed changelog.
    Stop a running tally first: it would publish its own totals again."""
    ensure_utc(spark)
    cands, feed = checked_roster(spark, tables_dir), read_table(spark, tables_dir, TALLY_FEED)
    votes = enrich_votes(vote_records(spark, tables_dir, ["gender", "voted_to"], []), cands)
    latest = merged_latest_totals(decode_tally_feed(feed))
    corrections = written_once(total_corrections(latest, tallies_by_topic(votes, TALLY_KEYS)), "corrections")
    correction_messages(corrections, feed, cands).write.mode("append").parquet(changelog_dir)
    return corrections


def recover_rejected_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote that the tallies give to no candidate, with what can still be read of it and whom it was for."""
    return send_recovered_votes(spark, tables_dir, new_work_dir(spark, "recovered")).select(
        "log_partition", "log_offset", "id", "voted_to", "candidate_id")


def send_recovered_votes(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Send the restored votes to the count again, as messages in the topic folder
    ``out_dir``/votes, and set the others aside in a quarantine table of this run.

    A message keeps the place of the record it restores, so another run with the same
    ``out_dir`` sends only what has not been sent."""
    ensure_utc(spark)
    votes = read_table(spark, tables_dir, VOTE_MESSAGES)
    recovered = written_once(recover_votes(votes, checked_roster(spark, tables_dir)), "recovered")
    messages = recovered_messages(recovered)
    if is_directory(spark, f"{out_dir}/votes"):
        messages = messages.join(spark.read.schema(messages.schema).parquet(f"{out_dir}/votes"), RECORD_KEYS, "left_anti")
    messages.write.mode("append").parquet(f"{out_dir}/votes")
    recovered.where("candidate_id is null").write.parquet(f"{out_dir}/quarantine-{uuid.uuid4().hex[:12]}")
    return recovered


# --- The same results in plain SQL (DuckDB), used to check the plans. ------

OFFSET_RANGES_SQL = """
WITH o AS (SELECT log_partition, log_offset, count(*) AS n FROM vote_messages GROUP BY ALL),
r AS (SELECT *, log_offset - row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS run FROM o),
g AS (SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
      CAST(sum(n - 1) AS BIGINT) AS extra_rows FROM r GROUP BY log_partition, run)
SELECT log_partition, first_offset, last_offset,
       first_offset - lag(last_offset) OVER (PARTITION BY log_partition ORDER BY first_offset) - 1 AS missing_before,
       extra_rows
FROM g
"""

CANVASSED_VOTES_SQL = "WITH " + DECODED_VOTES_SQL + """,
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_timestamp, log_partition, log_offset) AS nth FROM votes)
SELECT log_partition, log_offset, id, voted_to, CASE
  WHEN coalesce(id, '') = '' THEN 'no_voter'
  WHEN id NOT IN (SELECT id FROM voter_registry) THEN 'unregistered'
  WHEN nth > 1 THEN 'repeat'
  WHEN voted_to IS NULL OR voted_to NOT IN (SELECT candidate_id FROM candidate_roster) THEN 'unknown_candidate'
  ELSE 'counted' END AS ruling
FROM f
"""

CORRECTED_TOTALS_SQL = f"""
WITH counted AS (
  SELECT 'votes_per_candidate' AS topic, candidate_id, NULL AS gender, total_votes FROM ({VOTES_PER_CANDIDATE_SQL})
  UNION ALL SELECT 'votes_per_candidates_by_gender', candidate_id, gender, total_votes FROM ({VOTES_PER_CANDIDATE_BY_GENDER_SQL})
  UNION ALL SELECT 'votes_by_gender', NULL, gender, total_votes FROM ({VOTES_BY_GENDER_SQL})),
sides AS (
  SELECT topic, candidate_id, gender, total_votes AS p, CAST(NULL AS BIGINT) AS c FROM ({MERGED_LATEST_TOTALS_SQL})
  UNION ALL SELECT topic, candidate_id, gender, NULL, total_votes FROM counted)
SELECT topic, candidate_id, gender, max(p) AS published_total, coalesce(max(c), 0) AS total_votes
FROM sides GROUP BY topic, candidate_id, gender HAVING max(p) IS DISTINCT FROM coalesce(max(c), 0)
"""

_DETAILS = [name for name in VOTER_FIELDS if name != "id"]
_READ_AGE = "CASE WHEN regexp_matches(age, '^\\s*-?[0-9]+\\s*$') THEN try_cast(trim(age, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END"
_SAME = {name: f"coalesce(v.{name}, '') = coalesce(r.{name}, '')" if name != "age" else "v.age IS NOT DISTINCT FROM r.age" for name in _DETAILS}

ALTERED_VOTES_SQL = "WITH " + DECODED_VOTES_SQL + f""",
r AS (SELECT DISTINCT * REPLACE ({_READ_AGE} AS age) FROM voter_registry),
c AS (SELECT v.log_partition, v.log_offset, v.id, {", ".join(f"{same} AS {name}" for name, same in _SAME.items())}
      FROM votes v JOIN r ON r.id = v.id)
SELECT log_partition, log_offset, id, CAST(min({" + ".join(f"(NOT {name})::INT" for name in _DETAILS)}) AS INTEGER) AS differences,
  concat_ws(',', {", ".join(f"CASE WHEN NOT bool_or({name}) THEN '{name}' END" for name in _DETAILS)}) AS unknown_details
FROM c GROUP BY log_partition, log_offset, id HAVING min({" + ".join(f"(NOT {name})::INT" for name in _DETAILS)}) > 0
"""
