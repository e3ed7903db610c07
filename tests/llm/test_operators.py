"""Small tables with null, empty, blank, very long, equal and tied rows and clashing column names."""

import collections
import random

import numpy as np
import pytest

from pollwise.llm import common, language_model
from pollwise.llm import lines as lines_module
from pollwise.llm.binary_codes import close_codes, near_vectors
from pollwise.llm.fingerprints import near_duplicates, one_of_each, simhash
from pollwise.llm.language_model import score_texts
from pollwise.llm.lines import repeated_lines, without_repeated_lines
from pollwise.llm.mixing import mix_sources, mixed_documents, words_taken
from pollwise.llm.neighbour_graph import nearest_vectors
from pollwise.llm.packing import best_two_fit, pack
from pollwise.llm.quality import site_quality
from pollwise.llm.repeats import without_repeats
from pollwise.llm.suffixes import repeated_starts, suffix_array
from pollwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity, toxic_segments, without_toxic
from pollwise.session import written_once

# Made-up rows; the extra columns are named like the operators' own.
DOCS = "doc_id long, text string, lang string, source string, n_chars int, line int, key long, fingerprint long"
LINE = "this line is long enough to be compared with the others, number "
ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, LINE + "one\nshort"), (5, LINE + "one\nshort"), (6, LINE + "two"),
    (7, "word " * 60_000), (8, "word " * 60_000), (9, "ünï çødé \U0001f600 text"), (9, "ünï çødé \U0001f600 text"),
]


@pytest.fixture(params=[True, False], ids=["rows", "empty"])
def docs(spark, request):
    rows = [(i, text, None, "a" if i % 3 else None, 0, 1, 2, 3) for i, text in ROWS] if request.param else []
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None if i == 4 else i % 2) for i in range(1, 9)], "doc_id long, quality int, toxic int")


def test_odd_rows_keep_their_columns_and_count(docs, labels, spark):
    n = docs.count()
    model = fit_toxicity(docs, labels)
    assert score_toxicity(docs, model).count() == n
    assert near_duplicates(docs).count() == n
    assert without_repeats(docs).count() == n
    assert score_texts(docs, docs["doc_id"] != 4).where("score <= 0 and base_score <= 0").count() == n
    sites = docs.select("doc_id", "text", docs["source"].alias("host"), docs["lang"].alias("path"))
    assert site_quality(sites, labels).where("score between 0 and 1").count() == n
    assert words_taken(mix_sources(docs, block_words=100)).where("taken <= 2 * size").count() == len({r for r in ROWS}) + 1 if n else True
    for kept in (without_toxic(docs, model), without_repeated_lines(docs), one_of_each(docs), mixed_documents(docs)):
        assert kept.columns == docs.columns
        assert kept.count() <= 2 * n


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 50), "abc"[i % 3] if i % 7 else None) for i in range(900)]
    taken = words_taken(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=64))
    by_source = taken.groupBy("source").agg({"taken": "sum", "target": "max", "size": "sum", "source_size": "max"}).collect()
    assert all(abs(row["sum(taken)"] - row["max(target)"]) <= 1 and row["sum(size)"] == row["max(source_size)"] for row in by_source)
    total = sum(row["sum(size)"] for row in by_source)
    assert abs(sum(row["max(target)"] for row in by_source) - 1.5 * total) < 1


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("crowd, common", [(400, 0), (2, 0), (2, 15)], ids=["few meet", "many meet", "one template"])
def test_repeated_lines_equal_all_comparisons(spark, monkeypatch, crowd, common):
    monkeypatch.setattr(lines_module, "CROWD", crowd)
    rng = random.Random(3)
    base, lines = ["a template, its"[:common] + "".join(rng.choice("abcdé ") for _ in range(rng.randint(40, 47) - common)) for _ in range(12)], []
    for _ in range(160):
        line = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
        lines.append("".join(line))
    docs = spark.createDataFrame([(i, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(40)], "doc_id long, text string")
    alike = lambda a, b: a == b or min(len(a), len(b)) >= 40 and edits(a, b) <= 2
    expected = {(at // 4, at % 4) for at, line in enumerate(lines) if any(alike(line, other) for other in lines[:at])}
    assert {(row.doc_id, row.line) for row in repeated_lines(docs).collect()} == expected


def test_short_lines_repeat_only_exactly(spark):
    texts = [(1, "All rights reserved.\n\n}\nitem 1"), (2, "item 2\n \n}\n\nAll rights reserved."), (3, "}\nAll rights reserved")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {tuple(row) for row in repeated_lines(docs).collect()} == {(2, 2, False), (2, 4, False), (3, 0, False)}
    assert {tuple(row) for row in without_repeated_lines(docs).collect()} == {texts[0], (2, "item 2\n \n"), (3, "All rights reserved")}


def test_near_duplicates_equal_all_comparisons(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghij") * 3 for _ in range(300)] for _ in range(5)]
    texts = {i: " ".join("zz" if rng.random() < 0.003 else word for word in base[i % 5]) for i in range(60)}
    prints, group = {i: simhash(text.encode()) for i, text in texts.items()}, {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == group


def test_suffixes_and_repeats_equal_sorting_and_counting():
    rng = random.Random(1)
    for _ in range(100):
        text = [rng.randint(1, rng.choice([2, 3, 9])) for _ in range(rng.randint(0, 60))] + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda at: text[at:])
        pieces, width = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(4)], rng.randint(1, 8)
        seen = collections.Counter(p[at : at + width] for p in pieces for at in range(len(p) - width + 1))
        assert [x.tolist() for x in repeated_starts(pieces, width)] == [[seen[p[at : at + width]] > 1 for at in range(len(p) - width + 1)] for p in pieces]


def test_every_training_round_reads_all_training_texts(spark, monkeypatch):
    read, improved = [], language_model.improved
    monkeypatch.setattr(language_model, "improved", lambda texts, *rest: read.append(texts.count()) or improved(texts, *rest))
    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(12)], "doc_id long, text string")
    assert score_texts(docs, docs["doc_id"] < 10).count() == 12
    assert len(read) > 1 and set(read) == {10}


def test_passages_of_documents_without_id_repeat(spark):
    rng, width = random.Random(4), 200
    make = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = make(600)
    texts = [make(50) + passage[:400] + make(50), make(30) + passage[100:] + make(70), make(90) + passage[150:450], make(500)]
    seen = collections.Counter(text[at : at + width] for text in texts for at in range(len(text) - width + 1))
    removed = [len({at + i for at in range(len(text) - width + 1) if seen[text[at : at + width]] > 1 for i in range(width)}) for text in texts]
    docs = spark.createDataFrame(list(zip([None, 1, 2, None], texts, strict=True)), "doc_id long, text string")
    found = without_repeats(docs, width).collect()
    assert sorted((row.n_bytes, row.n_removed) for row in found) == sorted(zip(map(len, texts), removed, strict=True))


def test_documents_without_own_id_stay_apart(spark):
    rng = random.Random(6)
    texts = [" ".join(str(rng.random()) for _ in range(30)) for _ in range(5)]
    rows = list(zip([None, None, 7, 7, 8], texts, "aaaaa", strict=True))
    docs = spark.createDataFrame([*rows, (None, texts[0], "a"), (9, texts[2], "a")], "doc_id long, text string, source string")
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(one_of_each(docs).collect()) == order(rows)
    mixed = mixed_documents(spark.createDataFrame(rows, docs.schema), share=2.0, block_words=10).collect()
    assert order(mixed) == order(2 * rows)
    shared = "a line that stands in two documents which have one id"
    pair = spark.createDataFrame([(7, f"first\n{shared}"), (7, f"{shared}\nsecond"), (None, f"third\n{shared}")], "doc_id long, text string")
    left = [line for row in without_repeated_lines(pair).collect() for line in row.text.split("\n") if line]
    assert sorted(left) == sorted(["first", "second", "third", shared])


def test_packing_places_every_piece_without_gaps(spark):
    assert best_two_fit({6: 1, 3: 1, 4: 1, 7: 1}, 10) == [(1, [7, 3]), (1, [6, 4])]
    rng = random.Random(2)
    rows = [(i, 0, rng.randint(1, 100)) for i in range(500)] * 2
    places = collections.defaultdict(list)
    for row in pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 100).collect():
        places[row.sequence_id].append((row.offset, row.length))
    assert sum(map(len, places.values())) == 1000
    for pieces in places.values():
        pieces.sort()
        assert [at for at, _ in pieces] == np.cumsum([0, *(length for _, length in pieces[:-1])]).tolist() and sum(pieces[-1]) <= 100


def test_segments_join_only_when_that_scores_higher():
    model = ToxicityModel({b"bad ": 2.0}, -0.5, openings=frozenset([b"bad"]))
    assert toxic_segments(b"ok bad ok bad ok ok ok ok ok ok bad".split(), model) == [(1, 4, 3.5), (10, 11, 2.0)]


def test_vectors_without_direction_take_no_part(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (61, [x * 1.001 for x in rows[0][1]]), (62, None), (63, [0.0] * 16), (64, [float("nan")] * 16), (65, [None] * 16), (66, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {row.vec_id: row for row in near_vectors(table).collect()}
    assert len(found) == len(rows) and found[0].n_links == found[60].n_links == 2 and found[61].component_id == 0
    assert all(found[i].n_links == 0 and found[i].kept for i in range(62, 67))
    near = nearest_vectors(table, table["vec_id"] % 20 == 0, 5).orderBy("query_id", "rank").collect()
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows[:62]}
    for query in (0, 20, 40, 60):
        best = sorted((-float(v @ usable[query]), i) for i, v in usable.items() if i != query)[:5]
        assert [row.vec_id for row in near if row.query_id == query] == [i for _, i in best]
    assert near_vectors(table.limit(0)).count() == nearest_vectors(table.limit(0), table["vec_id"] == 0).count() == 0


def test_repeated_lines_of_long_lists_are_the_same(spark, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(30)]
    lines = [" ".join(rng.choice(words) for _ in range(8)) for _ in range(30)]
    lines += [rng.choice(lines) + rng.choice(["", "", "x"]) for _ in range(60)] + ["}", "}", ""]
    docs = spark.createDataFrame([(i, "\n".join(lines[i::20])) for i in range(20)], "doc_id long, text string")
    want = sorted(map(tuple, repeated_lines(docs).collect()))
    monkeypatch.setattr(common, "MOST_SENT", 3)
    with_text = []
    monkeypatch.setattr(lines_module, "join_listed", lambda rows, listed, key: with_text.append(common.join_listed(rows, listed, key)) or with_text[-1])
    assert want and sorted(map(tuple, repeated_lines(docs).collect())) == want
    # Of either list only its filter is sent, before the texts are shuffled.
    plan = with_text[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "_bits" in plan and plan.count("strategy=broadcast") == 2


def test_codes_meet_without_a_broadcast(spark):
    codes = written_once(spark.range(300).selectExpr("id", "id * id * 7919 as code"), "codes")
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        pairs = close_codes(codes)
        assert pairs.count() > 0 and "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)
