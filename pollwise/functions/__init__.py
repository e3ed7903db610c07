"""Column expressions used across the jobs. All are built-in Spark
expressions, so they stay inside the JVM and whole-stage code generation."""

from pollwise.functions.hashing import seeded_hash
from pollwise.functions.text import age_band, full_name, lenient_int, json_member_text
from pollwise.functions.times import format_vote_time, parse_vote_time, utc_floor

__all__ = [
    "seeded_hash",
    "age_band",
    "full_name",
    "lenient_int",
    "json_member_text",
    "format_vote_time",
    "parse_vote_time",
    "utc_floor",
]
