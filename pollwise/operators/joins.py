"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest roster (rows) that is shipped to every task. A roster is one row
# per candidate on a ballot; beyond this bound the join shuffles instead.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` when it holds at most ``max_rows`` rows.

    The bound is proven by counting at most ``max_rows + 1`` rows, so the
    check costs little even when the table is large; a larger table is left
    to a shuffled join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``key`` repeats: a repeated dimension key would multiply the
    fact rows that join to it."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what}: {key} {repeated[0][key]!r} appears more than once")


# A key with more than one in so many of all rows is heavy; there can't be more heavy keys than this.
MOST_HEAVY = 10_000


def join_spread(rows: DataFrame, side: DataFrame, key: str, count: str) -> DataFrame:
    """Left join of ``rows`` to ``side``, which has each value of ``key`` once, however often one occurs.

    ``side``, which is read three times, also has ``count``, the number of rows with the key. The few heavy keys
    are joined by broadcast; their rows then take no part in the shuffled join, where
    they have keys of their own and spread evenly.
    """
    total = side.agg(F.sum(count)).first()[0] or 0
    columns = [name for name in side.columns if name not in (key, count)]
    found = F.struct(*columns)
    is_heavy = F.col(count) * MOST_HEAVY > total
    heavy = F.broadcast(side.where(is_heavy).select(key, found.alias("_heavy")))
    light = side.where(~is_heavy).select(key, found.alias("_light"), F.lit(0).cast("bigint").alias("_own"))
    spread = F.when(F.col("_heavy").isNotNull() | F.col(key).isNull(), F.monotonically_increasing_id() + 1).otherwise(0)
    joined = rows.join(heavy, key, "left").withColumn("_own", spread).join(light, [key, "_own"], "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_heavy.{name}", f"_light.{name}").alias(name) for name in columns])
