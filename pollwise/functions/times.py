"""Vote time parsing and rendering.

Producers write vote times as zone-less UTC text, ``yyyy-MM-dd HH:mm:ss``;
some write ISO form ``yyyy-MM-ddTHH:mm:ssZ``. Both are parsed to an absolute
instant regardless of the session time zone, by reading the text as UTC.
Anything else, including out-of-range calendar values, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOTE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_PLAIN_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def parse_vote_time(text: Column) -> Column:
    """TIMESTAMP instant of a vote time text, or NULL."""
    plain = F.call_function(
        "try_to_timestamp", F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
    )
    iso = F.call_function("try_to_timestamp", text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return (
        F.when(text.rlike(_PLAIN_SHAPE), plain)
        .when(text.rlike(_ISO_SHAPE), iso)
        .otherwise(F.lit(None).cast("timestamp"))
    )


def format_vote_time(ts: Column | None = None) -> Column:
    """Render an instant as the producer's zone-less text (session zone is UTC)."""
    return F.date_format(ts if ts is not None else F.current_timestamp(), VOTE_TIME_FORMAT)


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` length holding ``ts``.

    Computed on epoch seconds, so the bucket does not depend on the session
    time zone.
    """
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))
