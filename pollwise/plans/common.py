"""Shared inputs of the named jobs: decoded vote records, the roster, the
registry, the decoded changelog, each read from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators.decode import RECORD_COLUMNS, decode_votes
from pollwise.operators.changelog import decode_tally_feed
from pollwise.session import ensure_utc
from pollwise.sources.tables import (
    CANDIDATE_ROSTER,
    PROFILE_PAGES,
    TALLY_FEED,
    VOTE_MESSAGES,
    VOTER_REGISTRY,
    distinct_records,
    read_table,
    spread_single_split,
)


def vote_records(
    spark: SparkSession,
    tables_dir: str,
    fields: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Decoded votes, one row per record (copies of a record collapse).

    Only ``fields`` are decoded, and the deduplicating shuffle moves only the
    decoded columns, never the raw payload.
    """
    ensure_utc(spark)
    keep = list(RECORD_COLUMNS if keep is None else keep)
    for key in ("log_partition", "log_offset"):
        if key not in keep:
            keep.append(key)
    raw = spread_single_split(read_table(spark, tables_dir, VOTE_MESSAGES))
    return distinct_records(decode_votes(raw, fields, keep))


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate roster table."""
    return read_table(spark, tables_dir, CANDIDATE_ROSTER)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The voter registry table, as landed text."""
    return read_table(spark, tables_dir, VOTER_REGISTRY)


def profile_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed profile pages, spread over all cores when the scan is a single split."""
    ensure_utc(spark)
    return spread_single_split(read_table(spark, tables_dir, PROFILE_PAGES))


def changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published tally changelog, decoded, one row per message."""
    ensure_utc(spark)
    return decode_tally_feed(read_table(spark, tables_dir, TALLY_FEED))


# --- Plain SQL statements of what the jobs compute (DuckDB dialect). -------
# They restate each job's result over the landed tables, registered as views
# under their table names, and serve as an independent check of the Spark
# plans in the tests.

_VOTE_TEXT_FIELDS = [
    "id", "title", "firstName", "lastName", "gender", "age", "city", "state",
    "country", "postal_code", "voter_photo_url", "voted_to", "vote_timestamp",
]
_KEPT_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _member(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN {_KEPT_TYPES} "
        f"THEN json_extract_string(j, '$.{name}') END AS \"{name}\""
    )


DECODED_VOTES_SQL = (
    "_rec AS (SELECT log_partition, log_offset, any_value(msg_timestamp) AS msg_timestamp, "
    "any_value(value) AS value FROM vote_messages GROUP BY log_partition, log_offset), "
    "_txt AS (SELECT log_partition, log_offset, msg_timestamp, try(decode(value)) AS t FROM _rec), "
    "_obj AS (SELECT log_partition, log_offset, msg_timestamp, "
    "CASE WHEN try(json_type(t)) = 'OBJECT' THEN t END AS j FROM _txt), "
    "_fld AS (SELECT log_partition, log_offset, msg_timestamp, "
    + ", ".join(_member(n) for n in _VOTE_TEXT_FIELDS)
    + " FROM _obj), "
    "votes AS (SELECT log_partition, log_offset, msg_timestamp, "
    + ", ".join(f'"{n}"' for n in _VOTE_TEXT_FIELDS if n not in ("age", "vote_timestamp", "voted_to"))
    + r""", CASE WHEN regexp_matches(age, '^\s*-?[0-9]+\s*$')
             THEN try_cast(regexp_extract(age, '^\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS age,
       voted_to,
       timezone('UTC', CASE
         WHEN regexp_matches(vote_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN try_strptime(vote_timestamp, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(vote_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
           THEN try_strptime(vote_timestamp, '%Y-%m-%dT%H:%M:%SZ') END) AS vote_timestamp
    FROM _fld)"""
)
"""Common table expressions ending in ``votes``: one decoded row per record."""

TALLY_CHANGELOG_SQL = (
    "changelog AS (SELECT topic, CAST(log_offset AS BIGINT) AS seq, msg_timestamp, "
    "json_extract_string(decode(value), '$.candidate_id') AS candidate_id, "
    "json_extract_string(decode(value), '$.candidate_name') AS candidate_name, "
    "json_extract_string(decode(value), '$.party') AS party, "
    "json_extract_string(decode(value), '$.photo_url') AS photo_url, "
    "json_extract_string(decode(value), '$.gender') AS gender, "
    "CAST(json_extract(decode(value), '$.total_votes') AS BIGINT) AS total_votes "
    "FROM tally_feed)"
)
"""Common table expression ``changelog``: the decoded tally changelog."""
