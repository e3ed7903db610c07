"""Named batch jobs over the raw vote topic: decoding, enrichment and the
tallies. Each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import decode as dec
from pollwise.operators import tallies as tal
from pollwise.operators.joins import require_unique
from pollwise.plans.common import DECODED_VOTES_SQL, roster, vote_records
from pollwise.session import ensure_utc, written_once
from pollwise.sources.tables import VOTE_MESSAGES, distinct_records, read_table, spread_single_split


_KEYS = ["log_partition", "log_offset"]


def checked_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster, after checking that no candidate id repeats."""
    cands = roster(spark, tables_dir)
    require_unique(cands, "candidate_id", "candidate roster")
    return cands


def decode_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote record decoded into its 13 fields, one row per record."""
    return vote_records(spark, tables_dir)


def encode_vote_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded votes encoded back into one compact JSON message each, as written to a folder."""
    return written_once(dec.encode_vote_messages(vote_records(spark, tables_dir)), "vote-messages")


def enrich_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes with the roster columns of the chosen candidate (NULL if none)."""
    votes = vote_records(spark, tables_dir, ["id", "gender", "voted_to", "vote_timestamp"], ["log_partition", "log_offset"])
    return tal.enrich_votes(votes, checked_roster(spark, tables_dir)).select(
        "log_partition", "log_offset", "id", "gender", "voted_to", "vote_timestamp", *tal.CANDIDATE_COLUMNS
    )


def _enriched(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    votes = vote_records(spark, tables_dir, fields, ["log_partition", "log_offset"])
    return tal.enrich_votes(votes, checked_roster(spark, tables_dir))


def tagged_records(
    spark: SparkSession, tables_dir: str, fields: list[str], how: str = "left"
) -> tuple[DataFrame, DataFrame]:
    """Decoded ``fields`` of every record with the chosen candidate's roster
    ordinal, copies of a record collapsed after the candidate lookup so the
    deduplicating shuffle moves integers instead of id texts. Returns the
    records and the roster with its ordinals."""
    ensure_utc(spark)
    ordinals = tal.roster_ordinals(checked_roster(spark, tables_dir))
    raw = spread_single_split(read_table(spark, tables_dir, VOTE_MESSAGES))
    decoded = dec.decode_votes(raw, ["voted_to"] + [f for f in fields if f != "voted_to"], _KEYS)
    # The lookup is a left join even when only matched votes are wanted: an
    # inner join would let the optimizer push a NOT NULL test on the decoded
    # id into the decoding step, re-running the JSON parse for the test.
    tagged = tal.tag_candidates(decoded, ordinals, "left").select(*_KEYS, tal.ORDINAL, *[f for f in fields if f != "voted_to"])
    records = distinct_records(tagged)
    if how == "inner":
        records = records.where(F.col(tal.ORDINAL).isNotNull())
    return records, ordinals


def votes_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per candidate with roster details; unknown and malformed
    votes pooled in one group whose candidate columns are NULL."""
    records, ordinals = tagged_records(spark, tables_dir, [])
    counts = tal.count_by(records, [tal.ORDINAL])
    return tal.with_roster_columns(counts, ordinals, tal.CANDIDATE_COLUMNS).select(
        *tal.CANDIDATE_COLUMNS, tal.TOTAL)


def votes_per_candidate_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per matched candidate (NULL when unmatched) and gender text."""
    records, ordinals = tagged_records(spark, tables_dir, ["gender"])
    counts = tal.count_by(records, [tal.ORDINAL, "gender"])
    return tal.with_roster_columns(counts, ordinals, ["candidate_id"]).select("candidate_id", "gender", tal.TOTAL)


def _plain(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    return vote_records(spark, tables_dir, fields, ["log_partition", "log_offset"])


def votes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per gender text over all votes, matched or not."""
    return tal.votes_by_gender(_plain(spark, tables_dir, ["gender"]))


def votes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per state text as sent in the vote."""
    return tal.votes_by_state(_plain(spark, tables_dir, ["state"]))


def votes_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (state, city), since city names repeat across states."""
    return tal.votes_by_city(_plain(spark, tables_dir, ["state", "city"]))


def votes_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (country, state, city)."""
    return tal.votes_by_location(_plain(spark, tables_dir, ["country", "state", "city"]))


def ingest_votes_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records with their problem flag, computed in one batch pass."""
    ensure_utc(spark)
    raw = spread_single_split(read_table(spark, tables_dir, VOTE_MESSAGES))
    return distinct_records(dec.decode_votes_with_problem(raw))


def unmatched_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records matching no roster candidate, as one count."""
    enriched = _enriched(spark, tables_dir, ["voted_to"])
    return enriched.where(F.col("candidate_id").isNull()).agg(F.count(F.lit(1)).alias("unmatched_votes"))


# --- The same results in plain SQL (DuckDB), used to check the plans. ------

_W = "WITH " + DECODED_VOTES_SQL + " "

DECODED_VOTES_SQL_RESULT = _W + (
    "SELECT log_partition, log_offset, msg_timestamp, id, title, firstName, lastName, gender, age, "
    "city, state, country, postal_code, voter_photo_url, voted_to, vote_timestamp FROM votes"
)

ENRICHED_VOTES_SQL = _W + (
    "SELECT v.log_partition, v.log_offset, v.id, v.gender, v.voted_to, v.vote_timestamp, "
    "c.candidate_id, c.candidate_name, c.party, c.photo_url "
    "FROM votes v LEFT JOIN candidate_roster c ON v.voted_to = c.candidate_id"
)

VOTES_PER_CANDIDATE_SQL = _W + (
    "SELECT c.candidate_id, c.candidate_name, c.party, c.photo_url, CAST(count(*) AS BIGINT) AS total_votes "
    "FROM votes v LEFT JOIN candidate_roster c ON v.voted_to = c.candidate_id GROUP BY ALL"
)

VOTES_PER_CANDIDATE_BY_GENDER_SQL = _W + (
    "SELECT c.candidate_id, v.gender, CAST(count(*) AS BIGINT) AS total_votes "
    "FROM votes v LEFT JOIN candidate_roster c ON v.voted_to = c.candidate_id GROUP BY ALL"
)

VOTES_BY_GENDER_SQL = _W + "SELECT gender, CAST(count(*) AS BIGINT) AS total_votes FROM votes GROUP BY ALL"
VOTES_BY_STATE_SQL = _W + "SELECT state, CAST(count(*) AS BIGINT) AS total_votes FROM votes GROUP BY ALL"
VOTES_BY_CITY_SQL = _W + "SELECT state, city, CAST(count(*) AS BIGINT) AS total_votes FROM votes GROUP BY ALL"
VOTES_BY_LOCATION_SQL = _W + (
    "SELECT country, state, city, CAST(count(*) AS BIGINT) AS total_votes FROM votes GROUP BY ALL"
)
