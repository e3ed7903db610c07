"""Named batch jobs over the published tally changelog. Each takes
``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import results as res
from pollwise.plans.common import DECODED_VOTES_SQL, TALLY_CHANGELOG_SQL, changelog, roster
from pollwise.plans.tallies import votes_per_candidate as recount_per_candidate
from pollwise.session import ensure_utc
from pollwise.sources.tables import TIMED_TALLY_FEED, read_table


def decode_tally_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published tally changelogs decoded into typed columns, ordered by ``seq`` within each topic."""
    return changelog(spark, tables_dir)


def latest_candidate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published total of each candidate (the unmatched group included)."""
    return res.latest_candidate_totals(changelog(spark, tables_dir))


def latest_candidate_gender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published total of each (candidate, gender) pair."""
    return res.latest_candidate_gender_totals(changelog(spark, tables_dir))


def latest_gender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published total of each gender text."""
    return res.latest_gender_totals(changelog(spark, tables_dir))


def scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster candidate with its latest published total (0 when none), in candidates-file order."""
    return res.scoreboard(roster(spark, tables_dir), res.latest_candidate_totals(changelog(spark, tables_dir)))


def current_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first candidate to reach the highest published total, with name, party and photo."""
    return res.current_leader(changelog(spark, tables_dir), roster(spark, tables_dir))


def running_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leader after each published per-candidate total, in changelog order."""
    return res.leader_by_record(changelog(spark, tables_dir)).select(
        "seq", "candidate_id", "total_votes", "leader_id", "leader_votes"
    )


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of leader in the changelog, with the previous leader."""
    return res.lead_changes(changelog(spark, tables_dir))


def gender_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest male and female totals per roster candidate, zero-filled, with the position by name descending."""
    return res.gender_pivot(roster(spark, tables_dir), res.latest_candidate_gender_totals(changelog(spark, tables_dir)))


def gender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-slice gender view: latest male and female totals, 0 when absent."""
    return res.gender_totals(res.latest_gender_totals(changelog(spark, tables_dir))).select("label", "total_votes")


def gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the two genders' share of the male-plus-female total, as a percentage."""
    return res.gender_totals(res.latest_gender_totals(changelog(spark, tables_dir)))


def changelog_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog records repeating the previous total of their key: at-least-once replays."""
    return res.changelog_replays(changelog(spark, tables_dir))


def regressing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog records whose total fell below the previous total of their key."""
    return res.regressing_totals(changelog(spark, tables_dir))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published per-candidate totals against a recount from the raw votes, id by id."""
    return res.reconcile_totals(
        roster(spark, tables_dir),
        res.latest_candidate_totals(changelog(spark, tables_dir)),
        recount_per_candidate(spark, tables_dir),
    )


def live_results_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live result table computed in one batch pass over the changelog."""
    return res.live_results(roster(spark, tables_dir), changelog(spark, tables_dir))


def merged_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest total of every key of all three changelog topics, in one table."""
    return res.merged_latest_totals(changelog(spark, tables_dir)).select(
        "topic", "candidate_id", "gender", "total_votes", "seq"
    )


def tally_lag_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between the latest vote each published micro-batch counted and its publication: the end-to-end latency."""
    ensure_utc(spark)
    return res.tally_lag_by_batch(read_table(spark, tables_dir, TIMED_TALLY_FEED))



# --- The same results in plain SQL (DuckDB), used to check the plans. ------

_W = "WITH " + TALLY_CHANGELOG_SQL + ", "
_LATEST_CANDIDATE = (
    "lc AS (SELECT candidate_id, arg_max(candidate_name, seq) AS candidate_name, arg_max(party, seq) AS party, "
    "arg_max(photo_url, seq) AS photo_url, arg_max(total_votes, seq) AS total_votes, max(seq) AS seq "
    "FROM changelog WHERE topic = 'votes_per_candidate' GROUP BY candidate_id) "
)
_LATEST_PAIR = (
    "lp AS (SELECT candidate_id, gender, arg_max(total_votes, seq) AS total_votes, max(seq) AS seq "
    "FROM changelog WHERE topic = 'votes_per_candidates_by_gender' GROUP BY candidate_id, gender) "
)
_LATEST_GENDER = (
    "lg AS (SELECT gender, arg_max(total_votes, seq) AS total_votes, max(seq) AS seq "
    "FROM changelog WHERE topic = 'votes_by_gender' GROUP BY gender) "
)

TALLY_FEED_DECODED_SQL = "WITH " + TALLY_CHANGELOG_SQL + " SELECT * FROM changelog"
LATEST_CANDIDATE_TOTALS_SQL = _W + _LATEST_CANDIDATE + "SELECT * FROM lc"
LATEST_CANDIDATE_GENDER_TOTALS_SQL = _W + _LATEST_PAIR + "SELECT * FROM lp"
LATEST_GENDER_TOTALS_SQL = _W + _LATEST_GENDER + "SELECT * FROM lg"

MERGED_LATEST_TOTALS_SQL = _W + (
    "m AS (SELECT topic, candidate_id, gender, arg_max(total_votes, seq) AS total_votes, max(seq) AS seq "
    "FROM changelog GROUP BY topic, candidate_id, gender) SELECT * FROM m"
)

SCOREBOARD_SQL = _W + _LATEST_CANDIDATE + (
    "SELECT r.candidate_id, r.candidate_name, r.party, r.roster_pos, "
    "CAST(coalesce(lc.total_votes, 0) AS BIGINT) AS total_votes "
    "FROM candidate_roster r LEFT JOIN lc ON lc.candidate_id = r.candidate_id"
)

CURRENT_LEADER_SQL = _W + (
    "top AS (SELECT candidate_id, total_votes FROM changelog WHERE topic = 'votes_per_candidate' "
    "AND candidate_id IS NOT NULL ORDER BY total_votes DESC, seq LIMIT 1) "
    "SELECT t.candidate_id, r.candidate_name, r.party, r.photo_url, t.total_votes "
    "FROM top t LEFT JOIN candidate_roster r ON r.candidate_id = t.candidate_id"
)

_RUNNING = (
    "pc AS (SELECT seq, msg_timestamp, candidate_id, total_votes FROM changelog "
    "WHERE topic = 'votes_per_candidate' AND candidate_id IS NOT NULL), "
    "rm AS (SELECT *, max(total_votes) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS leader_votes FROM pc), "
    "rl AS (SELECT rm.*, (SELECT p.candidate_id FROM pc p WHERE p.seq <= rm.seq AND p.total_votes = rm.leader_votes "
    "ORDER BY p.seq LIMIT 1) AS leader_id FROM rm) "
)

RUNNING_LEADER_SQL = _W + _RUNNING + "SELECT seq, candidate_id, total_votes, leader_id, leader_votes FROM rl"

LEAD_CHANGES_SQL = _W + _RUNNING + (
    ", ch AS (SELECT *, lag(leader_id) OVER (ORDER BY seq) AS previous_leader_id FROM rl) "
    "SELECT seq, msg_timestamp, leader_id, previous_leader_id, leader_votes FROM ch "
    "WHERE previous_leader_id IS NULL OR previous_leader_id <> leader_id"
)

GENDER_PIVOT_SQL = _W + _LATEST_PAIR + (
    "SELECT r.candidate_id, r.candidate_name, "
    "CAST(coalesce((SELECT total_votes FROM lp WHERE lp.candidate_id = r.candidate_id AND lp.gender = 'male'), 0) AS BIGINT) AS male_votes, "
    "CAST(coalesce((SELECT total_votes FROM lp WHERE lp.candidate_id = r.candidate_id AND lp.gender = 'female'), 0) AS BIGINT) AS female_votes, "
    "CAST(row_number() OVER (ORDER BY r.candidate_name DESC, r.candidate_id) AS INTEGER) AS name_pos "
    "FROM candidate_roster r"
)

_TWO = (
    ", two AS (SELECT 'male_votes' AS label, CAST(coalesce((SELECT total_votes FROM lg WHERE gender = 'male'), 0) AS BIGINT) AS total_votes "
    "UNION ALL SELECT 'female_votes', CAST(coalesce((SELECT total_votes FROM lg WHERE gender = 'female'), 0) AS BIGINT)) "
)
GENDER_TOTALS_SQL = _W + _LATEST_GENDER + _TWO + "SELECT * FROM two"
GENDER_SHARE_SQL = _W + _LATEST_GENDER + _TWO + (
    "SELECT label, total_votes, 100.0 * total_votes / nullif(sum(total_votes) OVER (), 0) AS percent FROM two"
)

_PREVIOUS = (
    "pv AS (SELECT *, lag(seq) OVER k AS previous_seq, lag(total_votes) OVER k AS previous_total FROM changelog "
    "WINDOW k AS (PARTITION BY topic, candidate_id, gender ORDER BY seq)) "
)
CHANGELOG_REPLAYS_SQL = _W + _PREVIOUS + (
    "SELECT topic, seq, previous_seq, candidate_id, gender, total_votes FROM pv "
    "WHERE previous_seq IS NOT NULL AND total_votes = previous_total"
)
REGRESSING_TOTALS_SQL = _W + _PREVIOUS + (
    "SELECT topic, seq, candidate_id, gender, total_votes, previous_total FROM pv WHERE total_votes < previous_total"
)

RECONCILE_TOTALS_SQL = (
    "WITH " + TALLY_CHANGELOG_SQL + ", " + DECODED_VOTES_SQL + ", " + _LATEST_CANDIDATE + ", "
    "rc AS (SELECT c.candidate_id, count(*) AS n FROM votes v LEFT JOIN candidate_roster c "
    "ON v.voted_to = c.candidate_id GROUP BY c.candidate_id), "
    "ids AS (SELECT candidate_id FROM lc UNION SELECT candidate_id FROM rc UNION SELECT candidate_id FROM candidate_roster) "
    "SELECT i.candidate_id, CAST(coalesce(lc.total_votes, 0) AS BIGINT) AS feed_total, "
    "CAST(coalesce(rc.n, 0) AS BIGINT) AS recount_total, "
    "CAST(coalesce(rc.n, 0) - coalesce(lc.total_votes, 0) AS BIGINT) AS difference, "
    "EXISTS (SELECT 1 FROM candidate_roster r WHERE r.candidate_id = i.candidate_id) AS on_roster "
    "FROM ids i LEFT JOIN lc ON lc.candidate_id IS NOT DISTINCT FROM i.candidate_id "
    "LEFT JOIN rc ON rc.candidate_id IS NOT DISTINCT FROM i.candidate_id"
)

LIVE_RESULTS_SQL = _W + _LATEST_CANDIDATE + ", " + _LATEST_PAIR + (
    ", top AS (SELECT candidate_id FROM changelog WHERE topic = 'votes_per_candidate' "
    "AND candidate_id IS NOT NULL ORDER BY total_votes DESC, seq LIMIT 1) "
    "SELECT r.candidate_id, r.candidate_name, r.party, CAST(coalesce(lc.total_votes, 0) AS BIGINT) AS total_votes, "
    "CAST(coalesce((SELECT total_votes FROM lp WHERE lp.candidate_id = r.candidate_id AND lp.gender = 'male'), 0) AS BIGINT) AS male_votes, "
    "CAST(coalesce((SELECT total_votes FROM lp WHERE lp.candidate_id = r.candidate_id AND lp.gender = 'female'), 0) AS BIGINT) AS female_votes, "
    "EXISTS (SELECT 1 FROM top WHERE top.candidate_id = r.candidate_id) AS is_leader "
    "FROM candidate_roster r LEFT JOIN lc ON lc.candidate_id = r.candidate_id"
)

TALLY_LAG_BY_BATCH_SQL = (
    "WITH m AS (SELECT topic, batch_id, msg_timestamp, CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' "
    "THEN json_extract_string(decode(value), '$.last_vote_timestamp') END AS t FROM timed_tally_feed), "
    "b AS (SELECT topic, batch_id, min(msg_timestamp) AS published_at, "
    "max(timezone('UTC', CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END)) AS latest_vote_time FROM m GROUP BY ALL) "
    "SELECT *, (epoch_us(published_at) - epoch_us(latest_vote_time)) / 1e6 AS lag_seconds FROM b"
)
