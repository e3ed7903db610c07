"""Vote message decoding and encoding.

A vote record carries UTF-8 JSON with the voter's 11 registry fields, the
chosen candidate (``voted_to``) and the vote time. Decoding is lenient:

* a NULL value, bytes that are not UTF-8, text that is not one standard JSON
  value, or JSON that is not an object give a row whose 13 fields are all NULL
  (it still counts); of a repeated member the last one holds;
* a member is kept as text when it is a JSON string (exactly as written) or a
  number (its decimal text); a missing member, JSON null, object, array or
  boolean gives NULL;
* ``age`` becomes INT when its text is an optional minus and digits;
* ``vote_timestamp`` is read as UTC from either accepted time form.

Decoding can be limited to the fields a job reads; the JSON reader then skips
the rest of each message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pollwise.functions.text import STRICT_JSON, in_array, is_braced, json_member_text, lenient_int
from pollwise.functions.times import format_vote_time, parse_vote_time

VOTER_FIELDS = [
    "id", "title", "firstName", "lastName", "gender", "age", "city", "state",
    "country", "postal_code", "voter_photo_url",
]
VOTE_FIELDS = VOTER_FIELDS + ["voted_to", "vote_timestamp"]
RECORD_COLUMNS = ["log_partition", "log_offset", "msg_timestamp"]

_PARSED = "_vote"
_TEXT = "_text"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    return F.call_function("try_validate_utf8", value.cast("string"))


def _text_schema(fields: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])


def _typed_field(name: str) -> Column:
    raw = json_member_text(F.col(f"{_PARSED}.{name}"), in_array(F.col(_TEXT)), name)
    if name == "age":
        return lenient_int(raw).alias(name)
    if name == "vote_timestamp":
        return parse_vote_time(raw).alias(name)
    return raw.alias(name)


def with_vote_text(
    df: DataFrame, value_col: str = "value", fields: list[str] | None = None
) -> DataFrame:
    """Add the payload text and the parsed message struct, holding ``fields``
    as text (NULL unless the payload is a JSON object)."""
    text = F.col(_TEXT)
    parsed = F.from_json(in_array(text), ArrayType(_text_schema(list(fields or VOTE_FIELDS))), STRICT_JSON)
    return (
        df.withColumn(_TEXT, payload_text(F.col(value_col)))
        .withColumn(_PARSED, F.when(is_braced(text), parsed))
        .withColumn(_PARSED, F.when(F.size(_PARSED) == 1, F.col(_PARSED)[0]))
    )


def decode_votes(
    raw: DataFrame,
    fields: list[str] | None = None,
    keep: list[str] | None = None,
    value_col: str = "value",
) -> DataFrame:
    """Decode raw records into ``keep`` columns plus the vote ``fields``.

    ``keep`` defaults to the record columns (partition, offset, broker time);
    ``fields`` defaults to all 13 vote fields, in schema order.
    """
    fields = list(fields or VOTE_FIELDS)
    keep = list(RECORD_COLUMNS if keep is None else keep)
    # The parsed struct holds only the requested fields, so the JSON reader
    # skips everything else.
    parsed = raw.select(*keep, F.col(value_col)).transform(
        lambda d: with_vote_text(d, value_col, fields)
    )
    return parsed.select(*keep, *[_typed_field(name) for name in fields])


def problem_flag(value_col: str = "value") -> Column:
    """Why a decoded record is unusable, or NULL. Needs the columns added by
    :func:`with_vote_text` and the decoded ``voted_to``/``vote_timestamp``."""
    return (
        F.when(F.col(value_col).isNull(), F.lit("no_value"))
        .when(F.col(_TEXT).isNull(), F.lit("bad_bytes"))
        .when(F.col(_PARSED).isNull(), F.lit("not_object"))
        .when(F.col("voted_to").isNull(), F.lit("no_candidate"))
        .when(F.col("vote_timestamp").isNull(), F.lit("bad_time"))
    )


def decode_votes_with_problem(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """All 13 fields plus ``problem``, the first reason a record is unusable."""
    parsed = raw.select(*RECORD_COLUMNS, F.col(value_col)).transform(
        lambda d: with_vote_text(d, value_col)
    )
    decoded = parsed.select(
        *RECORD_COLUMNS, F.col(value_col), F.col(_TEXT), F.col(_PARSED),
        *[_typed_field(name) for name in VOTE_FIELDS],
    )
    return decoded.select(*RECORD_COLUMNS, *VOTE_FIELDS, problem_flag(value_col).alias("problem"))


def encode_vote_messages(votes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One compact JSON object per decoded vote, fields in schema order.

    ``age`` is a JSON number and the time is rendered as zone-less UTC text;
    NULL fields are left out, so an all-NULL row encodes as ``{}``.
    """
    keep = list(["log_partition", "log_offset"] if keep is None else keep)
    members = [
        format_vote_time(F.col(name)).alias(name) if name == "vote_timestamp" else F.col(name)
        for name in VOTE_FIELDS
    ]
    return votes.select(*keep, F.to_json(F.struct(*members)).alias("value"))


def producer_messages(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The producer's message for each vote event: every member a JSON string,
    ``age`` included, NULL fields written as ``""``."""
    keep = list(keep or [])
    members = []
    for name in VOTE_FIELDS:
        column = F.col(name)
        if name == "vote_timestamp":
            column = format_vote_time(column)
        members.append(F.coalesce(column.cast("string"), F.lit("")).alias(name))
    return events.select(*keep, F.to_json(F.struct(*members)).alias("value"))
