"""A small hand-made election: four candidates (one gets no vote) and seven
vote records in four deliveries, covering a numeric age, a repeat voter, a
tie, a late vote, an unknown candidate and a malformed record. All names,
ids and messages are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

ROSTER = [
    ("c3", "Ms Cleo Park", "female", 47, "party2", "https://example.org/c3.jpg", 1),
    ("c1", "Mr Abe Stone", "male", 61, "party4", "https://example.org/c1.jpg", 2),
    ("c2", "Mrs Bea Lund", "female", 55, "party1", "https://example.org/c2.jpg", 3),
    ("c4", "Mr Dov Reyes", "male", 39, "party3", "https://example.org/c4.jpg", 4),
]
ROSTER_SCHEMA = pa.schema([
    ("candidate_id", pa.string()), ("candidate_name", pa.string()), ("candidate_gender", pa.string()),
    ("candidate_age", pa.int32()), ("party", pa.string()), ("photo_url", pa.string()), ("roster_pos", pa.int32()),
])

# (delivery, payload); the last payload is deliberately malformed.
MESSAGES = [
    (1, '{"id":"v1","gender":"male","age":"34","voted_to":"c1","vote_timestamp":"2024-01-01 10:00:00"}'),
    (1, '{"id":"v2","gender":"female","age":"51","voted_to":"c2","vote_timestamp":"2024-01-01 10:00:02"}'),
    (2, '{"id":"v3","gender":"female","age":29,"voted_to":"c2","vote_timestamp":"2024-01-01 10:00:04"}'),
    (3, '{"id":"v1","gender":"male","age":"34","voted_to":"c1","vote_timestamp":"2024-01-01 10:10:00"}'),
    (4, '{"id":"v4","gender":"other","age":"22","voted_to":"c3","vote_timestamp":"2024-01-01 09:00:00"}'),
    (4, '{"id":"v5","gender":"female","age":"67","voted_to":"c9","vote_timestamp":"2024-01-01 10:10:02"}'),
    (4, '{not json'),
]
MESSAGE_SCHEMA = pa.schema([
    ("log_offset", pa.int64()), ("log_partition", pa.int32()), ("msg_timestamp", pa.timestamp("us", tz="UTC")),
    ("msg_key", pa.binary()), ("value", pa.binary()),
])
_START = datetime(2024, 1, 1, 10, 0, 1, tzinfo=timezone.utc)


def message_rows(deliveries: set[int] | None = None) -> list[dict]:
    rows = []
    for offset, (delivery, payload) in enumerate(MESSAGES):
        if deliveries is None or delivery in deliveries:
            rows.append({
                "log_offset": offset, "log_partition": 0,
                "msg_timestamp": _START + timedelta(minutes=5 * offset), "msg_key": None,
                "value": payload.encode("utf-8"),
            })
    return rows


def write_tables(folder: str) -> str:
    """Write the roster and all messages as landed tables into ``folder``."""
    pq.write_table(pa.Table.from_pylist([dict(zip(ROSTER_SCHEMA.names, r)) for r in ROSTER], ROSTER_SCHEMA),
                   f"{folder}/candidate_roster.parquet")
    pq.write_table(pa.Table.from_pylist(message_rows(), MESSAGE_SCHEMA), f"{folder}/vote_messages.parquet")
    return folder


def write_delivery(topic_dir: str, delivery: int) -> None:
    """Land one delivery as its own file of a topic folder."""
    rows = message_rows({delivery})
    pq.write_table(pa.Table.from_pylist(rows, MESSAGE_SCHEMA), f"{topic_dir}/delivery-{delivery}.parquet")
