"""Removing copies of records from a stream, with a state of offset ranges.

A replayed topic can hold a record twice, even days apart, so a stream has to know
every position it has seen. Positions of a topic partition follow each other nearly
without gaps, so they are kept as ranges: a block of consecutive offsets that has
arrived whole is one pair of numbers in the state, not one row per record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from pollwise.sources.tables import RECORD_KEYS

#: Offsets whose ranges are kept together; also the most different records that one call sees.
BLOCK_OFFSETS = 100_000
_BLOCK = "_block"


def is_covered(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the ranges (ascending, ends included)."""
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets <= np.append(ends, -1)[at])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest ranges that cover the same offsets, ascending."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > reach[:-1] + 1)[: len(starts)]
    return starts[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(starts) - 1)] if len(starts) else reach


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for frame in frames:
        frame = frame.drop_duplicates("log_offset")
        offsets = frame["log_offset"].to_numpy(np.int64)
        fresh = ~is_covered(starts, ends, offsets)
        starts, ends = merge_ranges(np.append(starts, offsets[fresh]), np.append(ends, offsets[fresh]))
        yield frame[fresh].drop(columns=_BLOCK)
    state.update((starts.tolist(), ends.tolist()))


def without_copies(records: DataFrame) -> DataFrame:
    """A stream's records, each (log_partition, log_offset) once however often and late its copies arrive.

    A micro-batch brings the records of one block of offsets together, never a
    whole topic partition.
    """
    # Times travel as numbers: the frames' own time type spans fewer years.
    times = [field.name for field in records.schema if isinstance(field.dataType, TimestampType)]
    plain = records.withColumns({name: F.unix_micros(name) for name in times}) if times else records
    blocks = plain.withColumn(_BLOCK, F.floor(F.col("log_offset") / BLOCK_OFFSETS))
    state = StructType.fromDDL("starts array<long>, ends array<long>")
    schema = StructType([StructField(field.name, LongType()) if field.name in times else field for field in records.schema])
    unseen = blocks.groupBy(RECORD_KEYS[0], _BLOCK).applyInPandasWithState(_unseen, schema, state, "append", GroupStateTimeout.NoTimeout)
    return unseen.withColumns({name: F.timestamp_micros(name) for name in times}) if times else unseen
