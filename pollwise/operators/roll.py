"""The electoral roll, and votes checked against the registry it comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.functions.text import lenient_int
from pollwise.operators.decode import VOTER_FIELDS
from pollwise.operators.joins import join_spread
from pollwise.session import written_once

#: What a vote message copies from its voter's registry line.
DETAILS = [name for name in VOTER_FIELDS if name != "id"]


def clean_lines(registry: DataFrame) -> DataFrame:
    """Registry lines without white space around their text, with empty text as NULL,
    gender in lower case, and only ages that are digits within INT range (still text)."""
    bare = {name: F.nullif(F.btrim(name, F.lit(" \t\r\n")), F.lit("")) for name in DETAILS}
    bare["gender"] = F.lower(bare["gender"])
    bare["age"] = F.when(bare["age"].rlike(r"\A[0-9]+\z") & bare["age"].try_cast("int").isNotNull(), bare["age"])
    return registry.select("id", *[column.alias(name) for name, column in bare.items()])


def persons(registry: DataFrame, clusters: DataFrame) -> DataFrame:
    """The person behind every registry id: id; person, the smallest id of its cluster, else the id itself;
    and merged_ids, how many ids the person has."""
    ids = registry.select("id").where("id is not null").distinct()
    return ids.join(clusters, "id", "left").select(
        "id", F.coalesce("cluster_id", "id").alias("person"), F.coalesce("cluster_size", F.lit(1).cast("bigint")).alias("merged_ids"))


def electoral_roll(registry: DataFrame, people: DataFrame) -> DataFrame:
    """One line per person of ``people`` (see :func:`persons`), with all details from one registry line.

    That is the cleaned line with the fewest gaps; in a tie the first by its columns,
    NULL before text.
    """
    gaps = sum(F.col(name).isNull().cast("int") for name in DETAILS)
    lines = clean_lines(registry).join(people, "id")
    best = lines.groupBy("person", "merged_ids").agg(F.min(F.struct(gaps.alias("gaps"), "id", *DETAILS)).alias("line"))
    return best.select(
        F.col("person").alias("id"), "merged_ids",
        *[F.col(f"line.{name}").cast("int" if name == "age" else "string").alias(name) for name in DETAILS])


def _comparable(name: str) -> Column:
    """A detail as texts are compared: NULL as empty, an age as the number it is read as."""
    text = lenient_int(F.col(name).cast("string")).cast("string") if name == "age" else F.col(name)
    return F.coalesce(text, F.lit("")).alias(name)


def altered_votes(votes: DataFrame, registry: DataFrame) -> DataFrame:
    """Votes of registered ids whose details are those of no line of the id.

    ``votes`` has one decoded row per record. Returns log_partition, log_offset, id,
    differences (details that are not those of the closest line) and unknown_details
    (names of those that no line has, comma-joined).
    """
    lines = registry.where("id is not null").select("id", F.struct(*[_comparable(name) for name in DETAILS]).alias("line"))
    lines = lines.groupBy("id").agg(F.collect_set("line").alias("lines"))
    voters = written_once(votes.groupBy("id").agg(F.count(F.lit(1)).alias("records")).join(lines, "id"), "voters")
    own = votes.select("log_partition", "log_offset", "id", F.struct(*[_comparable(name) for name in DETAILS]).alias("own"))
    joined = join_spread(own, voters, "id", "records").where("lines is not null")
    differences = F.array_min(F.transform("lines", lambda line: sum((line[name] != F.col("own")[name]).cast("int") for name in DETAILS)))
    known = {name: F.transform("lines", lambda line: line[name]) for name in DETAILS}
    unknown = [F.when(~F.array_contains(known[name], F.col("own")[name]), F.lit(name)) for name in DETAILS]
    return joined.select("log_partition", "log_offset", "id", differences.alias("differences"),
                         F.concat_ws(",", *unknown).alias("unknown_details")).where("differences > 0")
