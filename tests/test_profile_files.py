"""Intake of response files in several deliveries."""

import json

from pollwise.streaming.profiles import profile_file_stream, read_file_account, read_persons, start_profile_files

# Made-up responses: two persons, one, none, a cut-off file, bytes that are no text, and another kind of JSON.
TWO = json.dumps({"results": [{"login": {"uuid": "a"}}, {"login": {"uuid": "b"}, "name": {"first": "Zoë"}}]}).encode()
ONE = json.dumps({"results": [{"login": {"uuid": "a"}, "gender": None}]}).encode()
FILES = {1: TWO, 2: ONE, 3: TWO, 4: b'{"results": []}', 5: TWO[:40], 6: b"\xff\xfe", 7: b"[1]", 8: b" ", 9: TWO, 10: TWO[:40]}


def test_each_file_is_read_once_and_accounted_for(spark, tmp_path):
    stores = {}
    for deliveries in (1, 3):
        landing, store = tmp_path / f"landing{deliveries}", f"{tmp_path}/store{deliveries}"
        landing.mkdir()
        size = -(-len(FILES) // deliveries)
        for nth in range(deliveries + 1):  # the last run finds no new file
            for page_id in list(FILES)[nth * size : (nth + 1) * size]:
                (landing / f"{page_id}.json").write_bytes(FILES[page_id])
            start_profile_files(profile_file_stream(spark, str(landing)), store, f"{tmp_path}/checkpoint{deliveries}", {"availableNow": True}).awaitTermination()
        assert sorted(map(tuple, read_file_account(spark, store).collect())) == [
            (1, 2, None, None), (2, 1, None, None), (3, 2, None, 1), (4, 0, None, None), (5, 0, "unreadable", None),
            (6, 0, "unreadable", None), (7, 0, "unreadable", None), (8, 0, "unreadable", None), (9, 2, None, 1), (10, 0, "unreadable", 5)]
        stores[deliveries] = sorted((row.page_id, row.pos, row.id, row.firstName or "") for row in read_persons(spark, store).collect())
        assert spark.read.parquet(f"{store}/unreadable/batch_id=*").count() == 5
    assert stores[1] == stores[3] == [(1, 1, "a", ""), (1, 2, "b", "Zoë"), (2, 1, "a", "")]
