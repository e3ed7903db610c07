"""Named batch jobs that recount and audit the raw vote topic. Each takes
``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import recount as rc
from pollwise.operators import voters as vt
from pollwise.operators.decode import decode_votes
from pollwise.operators.tallies import ORDINAL
from pollwise.plans.common import DECODED_VOTES_SQL, registry, vote_records
from pollwise.plans.tallies import checked_roster, tagged_records
from pollwise.session import ensure_utc, new_work_dir, written_once
from pollwise.sources.tables import VOTE_MESSAGES, distinct_records, read_table, spread_single_split

_KEYS = ["log_partition", "log_offset"]


def _votes(spark: SparkSession, tables_dir: str, fields: list[str], extra: list[str] | None = None) -> DataFrame:
    return vote_records(spark, tables_dir, fields, _KEYS + list(extra or []))


def _matched(spark: SparkSession, tables_dir: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records naming a roster candidate, tagged with its ordinal; other
    records are dropped before the deduplicating shuffle."""
    records, ordinals = tagged_records(spark, tables_dir, fields, how="inner")
    return ordinals, records


def recount_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official recount: every roster candidate's total and the winner, as written to the result table."""
    work = new_work_dir(spark, "recount")
    write_recount(spark, tables_dir, work)
    return spark.read.parquet(f"{work}/result")


def write_recount(spark: SparkSession, tables_dir: str, result_dir: str) -> None:
    """Write the recount as the official result table, and the number of
    records that matched no roster candidate as a side output. Both come from
    one pass over the votes."""
    records, ordinals = tagged_records(spark, tables_dir, ["vote_timestamp"])
    choices = written_once(rc.per_choice(records, latest_vote=F.max("vote_timestamp")), "choices")
    rc.recount(ordinals, choices).write.parquet(f"{result_dir}/result")
    unmatched = choices.where(F.col(ORDINAL).isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched_votes"))
    unmatched.write.parquet(f"{result_dir}/unmatched")


def vote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster candidate's records and its percentage of all votes for roster candidates (NULL when none)."""
    return rc.vote_share(*_matched(spark, tables_dir, ["vote_timestamp"]))


def leader_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner and runner-up of a recount from the raw votes, with the margin; no row when nothing matched the roster."""
    return rc.leader_margin(*_matched(spark, tables_dir, ["vote_timestamp"]))


def gender_split_recount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female record counts per roster candidate, from the raw votes (exact gender text)."""
    return rc.gender_split_recount(*_matched(spark, tables_dir, ["gender"]))


def unmatched_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate id text that matches no roster id (NULL one group): how many records named it."""
    return rc.unmatched_votes(checked_roster(spark, tables_dir), _votes(spark, tables_dir, ["voted_to"]))


def votes_by_candidate_age_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per roster candidate and the voter's age band as sent in the vote."""
    return rc.votes_by_candidate_age_bucket(checked_roster(spark, tables_dir), _votes(spark, tables_dir, ["age", "voted_to"]))


def votes_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per UTC minute of casting time, late votes in the minute they were cast: the turnout curve."""
    return rc.votes_per_minute(_votes(spark, tables_dir, ["vote_timestamp"]))


def cumulative_votes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running record count per roster candidate at the end of every hour from the first to the last counted hour: the race chart."""
    return rc.cumulative_votes_by_hour(checked_roster(spark, tables_dir), _votes(spark, tables_dir, ["voted_to", "vote_timestamp"]))


def candidate_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster candidate and hour: its records and its share of that hour's matched records."""
    return rc.candidate_momentum(checked_roster(spark, tables_dir), _votes(spark, tables_dir, ["voted_to", "vote_timestamp"]))


def votes_from_unregistered_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter ids that vote without a registry line, with their records and first arrival."""
    return vt.unregistered_votes(_votes(spark, tables_dir, ["id"], ["msg_timestamp"]), registry(spark, tables_dir))


def repeat_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter ids with two or more records, with distinct candidates named and first and last arrival."""
    return vt.repeat_voters(_votes(spark, tables_dir, ["id", "voted_to"], ["msg_timestamp"]))


def duplicate_vote_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical payloads carried by several records (producer retries), with the first record carrying each."""
    raw = read_table(spark, tables_dir, VOTE_MESSAGES).select(*_KEYS, "value")
    return vt.duplicate_messages(distinct_records(raw))


def late_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records cast more than the one-minute event-time delay before they arrived, with the lag in whole seconds."""
    # Copies collapse before the lateness test: a test on decoded fields
    # placed right after decoding would be pushed into the decoding step and
    # re-run the JSON parse.
    return vt.late_votes(_votes(spark, tables_dir, ["id", "vote_timestamp"], ["msg_timestamp"]))


def top_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten voter ids with the most records (ties by id), to expose flooding senders."""
    return vt.top_voters(_votes(spark, tables_dir, ["id"]))


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-in-a-hundred sample of records for manual audit, keyed on the record id so it never depends on partitioning."""
    ensure_utc(spark)
    raw = read_table(spark, tables_dir, VOTE_MESSAGES)
    # Sampling keys on the record id only, so it runs before decoding and
    # before the deduplicating shuffle.
    sampled = vt.audit_sample(raw.select(*_KEYS, "value"))
    decoded = decode_votes(sampled, ["id", "voted_to", "vote_timestamp"], _KEYS)
    return distinct_records(decoded)


def votes_per_candidate_one_per_voter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-person-one-vote recount: each voter id's first record only, counted per roster candidate."""
    first = vt.first_vote_per_voter(_votes(spark, tables_dir, ["id", "voted_to", "vote_timestamp"], ["msg_timestamp"]))
    return vt.one_vote_per_voter(checked_roster(spark, tables_dir), first)


def first_vote_per_voter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each voter id's first record by arrival time, partition and offset (NULL and empty ids dropped)."""
    return vt.first_vote_per_voter(_votes(spark, tables_dir, ["id", "voted_to", "vote_timestamp"], ["msg_timestamp"]))


def approx_distinct_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct voter ids behind each roster candidate's records (well within 5%)."""
    return vt.approx_distinct_voters(checked_roster(spark, tables_dir), _votes(spark, tables_dir, ["id", "voted_to"]))


def approx_vote_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9% quantiles of arrival minus casting time, to size the event-time delay."""
    return vt.approx_lag_quantiles(_votes(spark, tables_dir, ["vote_timestamp"], ["msg_timestamp"]))


# --- The same results in plain SQL (DuckDB), used to check the plans. ------

_W = "WITH " + DECODED_VOTES_SQL + ", "
_ROSTER_TOTALS = (
    "per AS (SELECT voted_to, count(*) AS n, max(vote_timestamp) AS latest FROM votes GROUP BY voted_to), "
    "t AS (SELECT c.*, CAST(coalesce(p.n, 0) AS BIGINT) AS total_votes, p.latest "
    "FROM candidate_roster c LEFT JOIN per p ON p.voted_to = c.candidate_id), "
    "r AS (SELECT *, row_number() OVER (ORDER BY total_votes DESC, latest ASC NULLS LAST, candidate_id) AS rk FROM t) "
)

RECOUNT_SQL = _W + _ROSTER_TOTALS + (
    "SELECT candidate_id, candidate_name, party, roster_pos, total_votes, "
    "(rk = 1 AND total_votes > 0) AS is_leader FROM r"
)

VOTE_SHARE_SQL = _W + _ROSTER_TOTALS + (
    "SELECT candidate_id, total_votes, "
    "100.0 * total_votes / nullif(sum(total_votes) OVER (), 0) AS percent FROM r"
)

LEADER_MARGIN_SQL = _W + _ROSTER_TOTALS + (
    "SELECT a.candidate_id AS leader_id, a.total_votes AS leader_votes, b.candidate_id AS runner_up_id, "
    "b.total_votes AS runner_up_votes, a.total_votes - b.total_votes AS margin_votes "
    "FROM (SELECT * FROM r WHERE rk = 1 AND total_votes > 0) a LEFT JOIN (SELECT * FROM r WHERE rk = 2) b ON true"
)

GENDER_SPLIT_RECOUNT_SQL = _W + (
    "per AS (SELECT voted_to, count(*) FILTER (WHERE gender = 'male') AS m, "
    "count(*) FILTER (WHERE gender = 'female') AS f FROM votes GROUP BY voted_to) "
    "SELECT c.candidate_id, c.candidate_name, CAST(coalesce(m, 0) AS BIGINT) AS male_votes, "
    "CAST(coalesce(f, 0) AS BIGINT) AS female_votes FROM candidate_roster c LEFT JOIN per ON voted_to = c.candidate_id"
)

UNMATCHED_VOTES_SQL = _W + (
    "u AS (SELECT * FROM votes v WHERE NOT EXISTS "
    "(SELECT 1 FROM candidate_roster c WHERE c.candidate_id = v.voted_to)) "
    "SELECT voted_to, CAST(count(*) AS BIGINT) AS total_votes FROM u GROUP BY voted_to"
)

_BAND = (
    "CASE WHEN {a} IS NULL OR {a} < 18 THEN 'unknown' WHEN {a} <= 24 THEN '18-24' WHEN {a} <= 34 THEN '25-34' "
    "WHEN {a} <= 44 THEN '35-44' WHEN {a} <= 54 THEN '45-54' WHEN {a} <= 64 THEN '55-64' ELSE '65+' END"
)

VOTES_BY_CANDIDATE_AGE_BUCKET_SQL = _W + (
    "m AS (SELECT c.candidate_id, " + _BAND.format(a="v.age") + " AS age_bucket FROM votes v "
    "JOIN candidate_roster c ON v.voted_to = c.candidate_id) "
    "SELECT candidate_id, age_bucket, CAST(count(*) AS BIGINT) AS total_votes FROM m GROUP BY ALL"
)

VOTES_PER_MINUTE_SQL = _W + (
    "m AS (SELECT to_timestamp(60 * floor(epoch(vote_timestamp) / 60)) AS minute FROM votes "
    "WHERE vote_timestamp IS NOT NULL) "
    "SELECT minute, CAST(count(*) AS BIGINT) AS total_votes FROM m GROUP BY minute"
)

CUMULATIVE_VOTES_BY_HOUR_SQL = _W + (
    "m AS (SELECT c.candidate_id, to_timestamp(3600 * floor(epoch(v.vote_timestamp) / 3600)) AS hour "
    "FROM votes v JOIN candidate_roster c ON v.voted_to = c.candidate_id WHERE v.vote_timestamp IS NOT NULL), "
    "h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM m HAVING count(*) > 0), "
    "n AS (SELECT candidate_id, hour, count(*) AS n FROM m GROUP BY ALL) "
    "SELECT c.candidate_id, h.hour, CAST(sum(coalesce(n.n, 0)) OVER (PARTITION BY c.candidate_id ORDER BY h.hour) "
    "AS BIGINT) AS cumulative_votes FROM candidate_roster c CROSS JOIN h "
    "LEFT JOIN n ON n.candidate_id = c.candidate_id AND n.hour = h.hour"
)

VOTES_FROM_UNREGISTERED_VOTERS_SQL = _W + (
    "u AS (SELECT * FROM votes v WHERE v.id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM voter_registry r WHERE r.id = v.id)) "
    "SELECT id, CAST(count(*) AS BIGINT) AS total_votes, min(msg_timestamp) AS first_msg_at FROM u GROUP BY id"
)

REPEAT_VOTERS_SQL = _W + (
    "k AS (SELECT * FROM votes WHERE id IS NOT NULL AND id <> '') "
    "SELECT id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT voted_to) AS BIGINT) AS distinct_candidates, "
    "min(msg_timestamp) AS first_msg_at, max(msg_timestamp) AS last_msg_at FROM k GROUP BY id HAVING count(*) >= 2"
)

DUPLICATE_VOTE_MESSAGES_SQL = (
    "WITH rec AS (SELECT log_partition, log_offset, any_value(value) AS value FROM vote_messages "
    "GROUP BY log_partition, log_offset), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY log_partition, log_offset) AS rn, "
    "count(*) OVER (PARTITION BY value) AS copies FROM rec WHERE value IS NOT NULL) "
    "SELECT log_partition AS first_partition, log_offset AS first_offset, CAST(copies AS BIGINT) AS copies "
    "FROM r WHERE rn = 1 AND copies >= 2"
)

LATE_VOTES_SQL = _W + (
    "SELECT log_partition, log_offset, id, vote_timestamp, msg_timestamp, "
    "CAST(floor((epoch_us(msg_timestamp) - epoch_us(vote_timestamp)) / 1000000) AS BIGINT) AS lag_seconds "
    "FROM votes WHERE vote_timestamp IS NOT NULL AND epoch_us(msg_timestamp) - epoch_us(vote_timestamp) > 60000000"
)

TOP_VOTERS_SQL = _W + (
    "c AS (SELECT id, count(*) AS records FROM votes WHERE id IS NOT NULL AND id <> '' GROUP BY id), "
    "r AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, id) AS INTEGER) AS rank, id, "
    "CAST(records AS BIGINT) AS records FROM c) SELECT * FROM r WHERE rank <= 10"
)

AUDIT_SAMPLE_SQL = _W + (
    "SELECT log_partition, log_offset, id, voted_to, vote_timestamp FROM votes "
    "WHERE CAST('0x' || substr(md5('22:' || CAST(log_partition AS VARCHAR) || ':' || CAST(log_offset AS VARCHAR)), 1, 15) "
    "AS BIGINT) % 100 = 0"
)

ONE_VOTE_PER_VOTER_SQL = _W + (
    "f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_timestamp, log_partition, "
    "log_offset) AS rn FROM votes WHERE id IS NOT NULL AND id <> '') WHERE rn = 1), "
    "per AS (SELECT voted_to, count(*) AS n FROM f GROUP BY voted_to) "
    "SELECT c.candidate_id, CAST(coalesce(n, 0) AS BIGINT) AS total_votes FROM candidate_roster c "
    "LEFT JOIN per ON voted_to = c.candidate_id"
)

CANDIDATE_MOMENTUM_SQL = _W + (
    "m AS (SELECT c.candidate_id, to_timestamp(3600 * floor(epoch(v.vote_timestamp) / 3600)) AS hour "
    "FROM votes v JOIN candidate_roster c ON v.voted_to = c.candidate_id WHERE v.vote_timestamp IS NOT NULL), "
    "h AS (SELECT candidate_id, hour, count(*) AS votes FROM m GROUP BY ALL) "
    "SELECT candidate_id, hour, CAST(votes AS BIGINT) AS votes, CAST(sum(votes) OVER (PARTITION BY hour) AS BIGINT) "
    "AS hour_votes, votes / sum(votes) OVER (PARTITION BY hour) AS share FROM h"
)
