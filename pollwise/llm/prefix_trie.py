"""The trie of conversations that begin alike, with totals over every subtree.

A node is the sequence of first turns that some conversations share. Totals come
from tree contraction: each round rakes all leaves into their parents, then splices
half of every unary chain out, so a tree of any shape is gone after a number of
rounds that grows with the logarithm of its size. The spliced nodes are then put
back in reverse order, each with the total of the one node below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pollwise.llm.common import sum_before, word_count
from pollwise.session import written_once

#: Turns of one conversation, and ids that end at one node, that are ordered within one task.
PART_TURNS = 100_000
PART_IDS = 10_000


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered from 1: conv_id, depth, role, text.

    They are ordered by ``turn``, null first, then role, then text. A null role or
    text is empty; rows without conv_id belong to no conversation and go.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")], F.lit(1).alias("one"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(2 ** 62))).alias("part"))
    placed = sum_before(rows, "conv_id", "part", ["turn", "role", "text"], "one", "before")
    return placed.select("conv_id", (F.col("before") + 1).alias("depth"), "role", "text")


def turn_number() -> Column:
    """A number of 92 bits for a turn at its depth, from its digest.

    The sum over a sequence of turns stands for the sequence: other turns, or the same
    in another order, have another sum, but for a chance of 1 in 2^92.
    """
    digest = F.md5(F.concat_ws(" ", "depth", F.length("role"), F.concat("role", "text")))
    high, low = (F.conv(F.substring(digest, at, size), 16, 10).cast("decimal(15,0)") for at, size in ((1, 12), (13, 11)))
    return (high * F.lit(2 ** 44).cast("decimal(14,0)") + low).cast("decimal(28,0)")


def with_nodes(turns: DataFrame) -> DataFrame:
    """Per turn its node and that node's parent: conv_id, depth, node, parent, words."""
    numbered = in_order(turns).select(
        "conv_id", "depth", turn_number().alias("number"), word_count("text").alias("words"), F.floor(F.col("depth") / PART_TURNS).alias("part"))
    return sum_before(numbered, "conv_id", "part", ["depth"], "number", "before").select(
        "conv_id", "depth", (F.col("before") + F.col("number")).cast("decimal(38,0)").alias("node"),
        F.col("before").cast("decimal(38,0)").alias("parent"), "words")


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """The sums of ``values`` over the subtree of every node: node and the sums.

    ``nodes`` has node, parent (null at the top), depth, n_children and the values.
    Which nodes of a chain are spliced out depends on one bit of their depth, another
    one each round: it differs between a node and its parent, so no two neighbours go.
    """
    def bit(column: str, nth: int) -> Column:
        return F.shiftright(F.col(column), nth).bitwiseAND(F.lit(1))

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    alive = nodes.select("node", "parent", "depth", (F.col("depth") - 1).alias("above"), F.col("n_children").alias("children"), *values)
    done, spliced, step = [], [], 0
    while True:
        done.append(alive.where("children = 0").select("node", *values))
        inner = F.col("children") > 0
        below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.when(inner, 1)).alias("left"), F.max(F.when(inner, F.col("node"))).alias("child"),
            *[F.coalesce(F.sum(F.when(~inner, F.col(value))), F.lit(0)).alias(f"raked_{value}") for value in values])
        raked = written_once(alive.where(inner).join(below, "node").select(
            "node", "parent", "depth", "above", F.col("left").alias("children"), "child",
            *[(F.col(value) + F.col(f"raked_{value}")).alias(value) for value in values]), "trie")
        if raked.isEmpty():
            break
        nth = step % max(1, deepest.bit_length())
        goes = F.coalesce((F.col("children") == 1) & (bit("depth", nth) == 1) & (bit("above", nth) == 0), F.lit(False))
        gone = raked.where(goes)
        spliced.append(gone)
        # The child gets a new parent, the parent the values.
        to_child = gone.select(F.col("child").alias("node"), F.col("parent").alias("new_parent"), F.col("above").alias("new_above"),
                               *[F.lit(0).cast("long").alias(f"new_{value}") for value in values])
        to_parent = gone.select(F.col("parent").alias("node"), F.lit(None).alias("new_parent"), F.lit(None).alias("new_above"),
                                *[F.col(value).alias(f"new_{value}") for value in values])
        news = to_child.unionByName(to_parent).groupBy("node").agg(
            F.max("new_parent").alias("new_parent"), F.max("new_above").alias("new_above"), *[F.sum(f"new_{value}").alias(f"new_{value}") for value in values])
        alive = written_once(raked.where(~goes).join(news, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", F.coalesce("new_above", "above").alias("above"), "children",
            *[(F.col(value) + F.coalesce(f"new_{value}", F.lit(0))).alias(value) for value in values]), "trie")
        step += 1
    for gone in reversed(spliced):
        if not gone.isEmpty():
            below = reduce(DataFrame.unionByName, done).select(F.col("node").alias("child"), *[F.col(value).alias(f"below_{value}") for value in values])
            done.append(written_once(gone.join(below, "child").select(
                "node", *[(F.col(value) + F.col(f"below_{value}")).alias(value) for value in values]), "trie"))
    return reduce(DataFrame.unionByName, done)


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and comma-joined: node, ends_sha256.

    Ids are joined in ranges of their own. A digest is sequential, so the ranges of a
    node then pass one after the other through one task, which holds one at a time.
    """
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / PART_IDS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == last:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        found.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256(ids.encode())
            yield rows(found)
        if state:
            yield rows([(last, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        nodes, digests = zip(*found, strict=True) if found else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.decimal128(38, 0)), pa.array(digests, pa.string())], names=["node", "ends_sha256"])

    schema = StructType([ends.schema["node"], StructField("ends_sha256", StringType())])
    return ranges.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(digest, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text), the root without turns included.

    Returns conv_id, the smallest of the conversations that begin with the node's turns,
    which names the node together with depth, its number of turns; parent_conv_id (null at
    the root); n_convs, the number of these conversations; n_children; n_leaves, the nodes
    without children in its subtree; saved_tokens, the words that need no second
    reading if each node of the subtree is read once; and ends_sha256, a digest of the
    ids of the conversations that have no further turn.

    ``conversations`` may name more ids (conv_id), whose conversations have no turns.
    :func:`in_order` says how turns are ordered and what nulls mean; equal rows are
    turns of their own. Without conversations there is no node.
    """
    placed = written_once(with_nodes(turns), "turns")
    root = F.lit(0).cast("decimal(38,0)")
    ends = placed.select("conv_id", "depth", "node")
    if conversations is not None:
        ends = ends.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node")))
    ends = written_once(ends.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")), "turns")

    first = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    nodes = placed.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("words").alias("words"), *first)
    top = ends.agg(*first).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("decimal(38,0)").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = nodes.unionByName(top)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written_once(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                         .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                         .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "trie")
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens").join(parents, "parent", "left").join(sums, "node").join(id_digests(ends), "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
