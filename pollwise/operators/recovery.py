"""Votes that no candidate got, but whose choice can still be read.

Some messages name a candidate in other letter case or with white space around,
some arrived wrapped in an array, some were cut off on the way. What is left of
them is read as the decoder reads a whole message.
"""

from __future__ import annotations

import json
import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pollwise.operators.decode import VOTE_FIELDS, decode_votes, encode_vote_messages
from pollwise.operators.joins import bounded_broadcast
from pollwise.sources.tables import RECORD_KEYS, distinct_records

JSON_SPACE = " \t\r\n"


def whole_object(text: str) -> str:
    """The JSON object that ``text`` holds as the only element of an array, or the
    complete string members of one that breaks off; any other text unchanged."""
    bare = text.strip(JSON_SPACE)
    if bare.startswith("["):
        try:
            found = json.loads(bare)
        except ValueError:
            return text
        return bare[1:-1] if len(found) == 1 and isinstance(found[0], dict) else text
    if not bare.startswith("{"):
        return text
    read, members, at = json.JSONDecoder().raw_decode, {}, 1
    skip = lambda at: len(bare) - len(bare[at:].lstrip(JSON_SPACE))
    while True:
        try:
            name, at = read(bare, skip(at))
            at = skip(at)
            if not isinstance(name, str) or bare[at : at + 1] not in (":", ""):
                return text
            value, at = read(bare, skip(at + 1))
        except (ValueError, RecursionError):
            break  # here it breaks off
        members[name] = value
        at = skip(at)
        if bare[at : at + 1] != ",":
            if at < len(bare):
                return text  # it ends, or isn't JSON
            break
        at += 1
    return json.dumps({name: value for name, value in members.items() if isinstance(value, str)})


@F.pandas_udf(StringType())
def _whole_objects(texts: pd.Series) -> pd.Series:
    return texts.map(whole_object, na_action="ignore")


def _folded(text: Column) -> Column:
    return F.translate(F.btrim(text, F.lit(JSON_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def recover_votes(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per record of ``raw`` that names no roster candidate exactly.

    Returns log_partition, log_offset, the vote fields as far as they can be read,
    and candidate_id: the one roster id that voted_to equals but for the case of ASCII
    letters and white space around it; NULL if there is none or several.
    """
    ids = bounded_broadcast(roster.select("candidate_id"))
    choices = decode_votes(raw, ["voted_to"], [*RECORD_KEYS, "value"])
    rejected = distinct_records(choices.join(ids, choices["voted_to"] == ids["candidate_id"], "left_anti").drop("voted_to"))
    text = F.call_function("try_validate_utf8", F.col("value").cast("string"))
    read = decode_votes(rejected.withColumn("value", _whole_objects(text)), VOTE_FIELDS, RECORD_KEYS)
    folded = roster.groupBy(_folded(F.col("candidate_id")).alias("_folded")).agg(
        F.min("candidate_id").alias("candidate_id"), F.count_distinct("candidate_id").alias("_n")).where("_n = 1").drop("_n")
    return read.join(bounded_broadcast(folded), _folded(F.col("voted_to")) == F.col("_folded"), "left").drop("_folded")


def recovered_messages(recovered: DataFrame) -> DataFrame:
    """The restored votes as vote messages that name the roster's candidate, with the place of the record they restore."""
    found = recovered.where("candidate_id is not null").withColumn("voted_to", F.col("candidate_id"))
    return encode_vote_messages(found, RECORD_KEYS)
