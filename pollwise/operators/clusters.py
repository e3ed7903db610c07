"""Registration clusters: voter ids that are probably one person.

Two ids are linked when lines of both share first name, last name and postal
code, or first name, last name and photo. Clusters are the connected
components of these links.

Links are never enumerated as all pairs of a group: each group links every
member to the group's first line (a star), which preserves connectivity
with one edge per member. Lines stand for their ids as numbers, and digests for
the texts that link them, which take a fraction of the room. The stars of the photos, by far the most where a photo
serves many people, are shrunk to their first lines at once; components of the
rest come from repeated star contraction. Each round's edges are written to the shared
checkpoint folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.session import written_once

NAME_AND_PHOTO = ["firstName", "lastName", "voter_photo_url"]
NAME_AND_PLACE = ["firstName", "lastName", "postal_code"]


def text_digest(names: list[str]) -> Column:
    """128 bits of the SHA-256 of several texts, each behind its length, so that no two lists of texts run together alike."""
    parts = [part for name in names for part in (F.length(name).cast("string"), F.lit(":"), F.col(name))]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def star_edges(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Edges (line, anchor) from each member of a key group to the group's
    first line. Groups with a NULL key part link nothing."""
    members = lines.dropna(subset=keys).select("line", text_digest(keys).alias("key"))
    anchors = members.groupBy("key").agg(F.min("line").alias("anchor"), F.max("line").alias("last"))
    return members.join(anchors.where("anchor < last").drop("last"), "key").where("line != anchor").select("line", "anchor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``id``, ``anchor``) with the
    smallest id of its component.

    Alternates two star operations: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Both keep the
    components, and after a logarithmic number of rounds each component is one
    star around its smallest id; the rounds end when the edges stay the same.
    """
    pair = [F.greatest("id", "anchor").alias("id"), F.least("id", "anchor").alias("anchor")]
    edges = written_once(edges.where("id != anchor").select(*pair).distinct(), "components")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("anchor").alias("id"), F.col("id").alias("anchor")))
        lowest = both.groupBy("id").agg(F.least("id", F.min("anchor")).alias("low"))
        larger = written_once(
            both.where("anchor > id").join(lowest, "id")
            .select(F.col("anchor").alias("id"), F.col("low").alias("anchor")).distinct(), "components")
        lowest = larger.groupBy("id").agg(F.min("anchor").alias("low"))
        edges = written_once(
            larger.join(lowest, "id").where("anchor != low").select(F.col("anchor").alias("id"), F.col("low").alias("anchor"))
            .unionByName(lowest.withColumnRenamed("low", "anchor")).distinct(), "components")
        before, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "anchor"))).first()
        if mark == before:
            break
    roots = edges.select(F.col("anchor").alias("id"), F.col("anchor").alias("label")).distinct()
    return edges.withColumnRenamed("anchor", "label").unionByName(roots)


def linked_lines(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """line and label of every line that is linked with another; those linked with each other have one label.

    ``repeated`` has the edges between lines of one id, which belong together."""
    stars = written_once(star_edges(lines, NAME_AND_PHOTO), "clusters")
    edges = repeated.union(star_edges(lines, NAME_AND_PLACE))
    for end in ("line", "anchor"):
        centres = stars.select(F.col("line").alias(end), F.col("anchor").alias("centre"))
        edges = edges.join(centres, end, "left").withColumn(end, F.coalesce("centre", end)).drop("centre")
    joined = written_once(connected_components(edges.withColumnRenamed("line", "id")).withColumnRenamed("id", "anchor"), "clusters")
    members = stars.join(joined, "anchor", "left").select("line", F.coalesce("label", "anchor").alias("label"))
    # The centres of stars stand for themselves, as do lines outside all stars.
    centres = stars.select("anchor").distinct().join(joined, "anchor", "full")
    return members.union(centres.select("anchor", F.coalesce("label", "anchor")))


def registration_clusters(lines: DataFrame) -> DataFrame:
    """Per id in a cluster of two or more ids: the cluster (its smallest id)
    and the cluster size."""
    columns = dict.fromkeys(["id", *NAME_AND_PLACE, *NAME_AND_PHOTO])
    lines = written_once(lines.where("id is not null").select(*columns, F.monotonically_increasing_id().alias("line")), "clusters")
    repeated = written_once(star_edges(lines, ["id"]), "clusters")
    # Of the lines of an id only the first goes on, so no id has to be told from its copies.
    linked = linked_lines(lines, repeated).join(repeated, "line", "left_anti")
    members = written_once(linked.join(lines.select("line", "id"), "line").select("id", "label"), "clusters")
    clusters = members.groupBy("label").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters.where("cluster_size > 1"), "label").select("id", "cluster_id", "cluster_size")
