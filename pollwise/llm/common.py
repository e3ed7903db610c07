"""Steps that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.session import written_once

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, written once, with ``_row``: a key of each row's own, never null.

    Keys are in order of doc_id, null first. Rows that share a doc_id follow by a hash
    of their text (``same``), and only rows equal in both by their place (``nth``).
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("same"), F.monotonically_increasing_id().alias("nth"))
    return written_once(docs.withColumn("_row", key), "documents")


def sum_before(rows: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of a row's group.

    Rows are ordered by ``part``, then ``order``. Only rows of one (group, part)
    meet in a task: the sums of whole earlier parts come from a small table, so a
    group of any size spreads over the cluster. ``group`` and ``part`` hold no nulls.
    """
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy(group, part).agg(F.sum(value).alias("_part_sum"))
        .withColumn("_parts_before", F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0)))
        .drop("_part_sum")
    )
    return (
        rows.join(parts, [group, part])
        .withColumn(name, F.col("_parts_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_parts_before")
    )


#: Rows of a few numbers each that are sent to every machine rather than shuffled to meet, at most: under 100 MB.
MOST_SENT = 1_000_000


def few(rows: DataFrame) -> bool:
    """Whether ``rows``, narrow and already written, can be sent to every machine."""
    return rows.limit(MOST_SENT + 1).count() <= MOST_SENT


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, narrow and already written, marked to be sent to every machine if they are few; else joins shuffle them."""
    return F.broadcast(rows) if few(rows) else rows


def key_filter(keys: DataFrame, key: str, places: int = MOST_SENT) -> DataFrame:
    """``keys``, of which ``key`` is a 64-bit hash, as a table of bits: at most ``places`` rows, however many keys there are."""
    place, bit = F.pmod(key, F.lit(places)), F.shiftrightunsigned(key, 58).cast("int")
    return keys.select(place.alias("_place"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy("_place").agg(
        F.bit_or("_bit").alias("_bits"))


def with_filter(rows: DataFrame, bits: DataFrame, key: str | Column, name: str, places: int = MOST_SENT) -> DataFrame:
    """Add ``name``: false where ``key`` is surely not among the keys of ``bits`` (see :func:`key_filter`).

    It is true for all of them, and for about one other in 64 when there are as many keys as ``places``.
    """
    found = rows.withColumn("_key", F.col(key) if isinstance(key, str) else key).withColumn("_place", F.pmod("_key", F.lit(places)))
    found = found.join(F.broadcast(bits), "_place", "left")
    is_set = F.getbit("_bits", F.shiftrightunsigned("_key", 58).cast("int")) == 1
    return found.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(name))


def join_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Inner join of many ``rows`` with ``listed``, narrow and already written, on the hash ``key``.

    If the list is too long to be sent to every machine, a filter of its keys is, so that
    hardly any but the matching rows are shuffled.
    """
    if few(listed):
        return rows.join(F.broadcast(listed), key)
    return with_filter(rows, key_filter(listed, key), key, "_listed").where("_listed").drop("_listed").join(listed, key)
