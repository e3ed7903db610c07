"""Every batch job against the same result stated in plain SQL (DuckDB),
over the smallest landed tables and over the deliberately dirty copy."""

import pytest

from oracle import differences, duckdb_over
from pollwise.plans import recounts, registration, results, streams, tallies

CASES = {
    "decode_votes": (tallies.decode_votes, tallies.DECODED_VOTES_SQL_RESULT),
    "enrich_votes": (tallies.enrich_votes, tallies.ENRICHED_VOTES_SQL),
    "votes_per_candidate": (tallies.votes_per_candidate, tallies.VOTES_PER_CANDIDATE_SQL),
    "votes_per_candidate_by_gender": (tallies.votes_per_candidate_by_gender, tallies.VOTES_PER_CANDIDATE_BY_GENDER_SQL),
    "votes_by_gender": (tallies.votes_by_gender, tallies.VOTES_BY_GENDER_SQL),
    "votes_by_state": (tallies.votes_by_state, tallies.VOTES_BY_STATE_SQL),
    "votes_by_city": (tallies.votes_by_city, tallies.VOTES_BY_CITY_SQL),
    "votes_by_location": (tallies.votes_by_location, tallies.VOTES_BY_LOCATION_SQL),
    "ingest_votes_batch": (tallies.ingest_votes_batch, streams.INGESTED_VOTES_SQL),
    "decode_tally_feed": (results.decode_tally_feed, results.TALLY_FEED_DECODED_SQL),
    "latest_candidate_totals": (results.latest_candidate_totals, results.LATEST_CANDIDATE_TOTALS_SQL),
    "latest_candidate_gender_totals": (results.latest_candidate_gender_totals, results.LATEST_CANDIDATE_GENDER_TOTALS_SQL),
    "latest_gender_totals": (results.latest_gender_totals, results.LATEST_GENDER_TOTALS_SQL),
    "merged_latest_totals": (results.merged_latest_totals, results.MERGED_LATEST_TOTALS_SQL),
    "scoreboard": (results.scoreboard, results.SCOREBOARD_SQL),
    "current_leader": (results.current_leader, results.CURRENT_LEADER_SQL),
    "running_leader": (results.running_leader, results.RUNNING_LEADER_SQL),
    "lead_changes": (results.lead_changes, results.LEAD_CHANGES_SQL),
    "gender_pivot": (results.gender_pivot, results.GENDER_PIVOT_SQL),
    "gender_totals": (results.gender_totals, results.GENDER_TOTALS_SQL),
    "gender_share": (results.gender_share, results.GENDER_SHARE_SQL),
    "changelog_replays": (results.changelog_replays, results.CHANGELOG_REPLAYS_SQL),
    "regressing_totals": (results.regressing_totals, results.REGRESSING_TOTALS_SQL),
    "reconcile_totals": (results.reconcile_totals, results.RECONCILE_TOTALS_SQL),
    "tally_lag_by_batch": (results.tally_lag_by_batch, results.TALLY_LAG_BY_BATCH_SQL),
    "live_results_snapshot": (results.live_results_snapshot, results.LIVE_RESULTS_SQL),
    "recount_votes": (recounts.recount_votes, recounts.RECOUNT_SQL),
    "vote_share": (recounts.vote_share, recounts.VOTE_SHARE_SQL),
    "leader_margin": (recounts.leader_margin, recounts.LEADER_MARGIN_SQL),
    "gender_split_recount": (recounts.gender_split_recount, recounts.GENDER_SPLIT_RECOUNT_SQL),
    "unmatched_votes": (recounts.unmatched_votes, recounts.UNMATCHED_VOTES_SQL),
    "votes_by_candidate_age_bucket": (recounts.votes_by_candidate_age_bucket, recounts.VOTES_BY_CANDIDATE_AGE_BUCKET_SQL),
    "votes_per_minute": (recounts.votes_per_minute, recounts.VOTES_PER_MINUTE_SQL),
    "cumulative_votes_by_hour": (recounts.cumulative_votes_by_hour, recounts.CUMULATIVE_VOTES_BY_HOUR_SQL),
    "votes_from_unregistered_voters": (recounts.votes_from_unregistered_voters, recounts.VOTES_FROM_UNREGISTERED_VOTERS_SQL),
    "repeat_voters": (recounts.repeat_voters, recounts.REPEAT_VOTERS_SQL),
    "duplicate_vote_messages": (recounts.duplicate_vote_messages, recounts.DUPLICATE_VOTE_MESSAGES_SQL),
    "late_votes": (recounts.late_votes, recounts.LATE_VOTES_SQL),
    "top_voters": (recounts.top_voters, recounts.TOP_VOTERS_SQL),
    "audit_sample": (recounts.audit_sample, recounts.AUDIT_SAMPLE_SQL),
    "votes_per_candidate_one_per_voter": (recounts.votes_per_candidate_one_per_voter, recounts.ONE_VOTE_PER_VOTER_SQL),
    "first_vote_per_voter": (recounts.first_vote_per_voter, streams.FIRST_VOTE_PER_VOTER_SQL),
    "flatten_profiles": (registration.flatten_profiles, registration.FLATTENED_PROFILES_SQL),
    "register_candidates": (registration.register_candidates, registration.CANDIDATE_ROSTER_SQL),
    "new_registrations": (registration.new_registrations, registration.NEW_REGISTRATIONS_SQL),
    "moved_voters": (registration.moved_voters, registration.MOVED_VOTERS_SQL),
    "voter_address_history": (streams.voter_address_history, registration.VOTER_ADDRESS_HISTORY_SQL),
    "registry_quality_report": (registration.registry_quality_report, registration.REGISTRY_QUALITY_REPORT_SQL),
    "duplicate_registrations": (registration.duplicate_registrations, registration.DUPLICATE_REGISTRATIONS_SQL),
    "registry_by_state_gender": (registration.registry_by_state_gender, registration.REGISTRY_BY_STATE_GENDER_SQL),
    "turnout_by_age_bucket": (registration.turnout_by_age_bucket, registration.TURNOUT_BY_AGE_BUCKET_SQL),
    "turnout_by_gender": (registration.turnout_by_gender, registration.TURNOUT_BY_GENDER_SQL),
    "turnout_by_state": (registration.turnout_by_state, registration.TURNOUT_BY_STATE_SQL),
    "assign_vote_choices": (registration.assign_vote_choices, registration.ASSIGNED_VOTE_CHOICES_SQL),
    "registration_summary": (registration.registration_summary, registration.REGISTRATION_SUMMARY_SQL),
    "candidate_momentum": (recounts.candidate_momentum, recounts.CANDIDATE_MOMENTUM_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert differences(job(spark, folder), con, sql) == []
