"""Operators against plain versions of them that take no short cut."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pollwise.llm import neighbour_graph
from pollwise.llm.mixing import mix_sources, words_taken
from pollwise.llm.neighbour_graph import nearest_vectors
from pollwise.llm.packing import tokenised_pieces


def test_graphs_of_several_layers_find_nearly_all_neighbours(spark, monkeypatch):
    # Shards of this size have layers that are walked, not only scanned.
    monkeypatch.setattr(neighbour_graph, "SHARD_ROWS", 1_000)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 3_000)] + 0.6 * rng.normal(size=(3_000, 24))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for row in nearest_vectors(table, table["vec_id"] % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    products, hits = vectors[::20].astype(float) @ vectors.astype(float).T, 0
    assert sorted(found) == list(range(0, 3_000, 20))
    for query, near in found.items():
        scores = products[query // 20].copy()
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3_000), -scores))[:10]
        assert len(near) == 10 and all(abs(scores[i] - score) < 1e-9 for i, score in near)
        assert [score for _, score in near] == sorted((score for _, score in near), reverse=True)
        hits += len(set(best.tolist()) & {i for i, _ in near})
    assert hits >= 0.9 * 10 * len(found)


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    # Made-up texts of words, signs and contractions.
    parts = ["Hello", "world,", "don't", "(é)", "12.5", "\n", "ÜBER", "a|b", "...", "😀", "x" * 50]
    texts = [None, "", *[" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(60)]]
    want = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 32)):
            part = np.array(ids[at : at + 32], "<u4")
            want.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, tokenised_pieces(docs, path, 32).collect())) == want


def test_targets_follow_the_weights_up_to_the_limit(spark):
    rng = random.Random(8)
    for _ in range(4):
        words = {source: rng.choice([0, 3, 40, 500, 4_000]) for source in ["é", "a", "B", "b", "z z", None]}
        rows = [(i, "w " * size, source) for i, (source, size) in enumerate(words.items())]
        order = sorted(words, key=lambda source: (source is None, source or ""))
        weight = {source: (3, 1, 2)[nth % 3] for nth, source in enumerate(order)}
        target, left = {}, 1.5 * sum(words.values())
        while True:
            rest = [source for source in order if source not in target]
            level = left / sum(weight[source] for source in rest) if rest else 0
            full = [source for source in rest if level * weight[source] > 2 * words[source]]
            if not full:
                break
            for source in full:
                target[source] = 2 * words[source]
                left -= target[source]
        target |= {source: level * weight[source] for source in rest}
        found = words_taken(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=64)).collect()
        assert {row.source for row in found} == set(words)
        assert all(abs(row.target - target[row.source]) < 1e-6 * max(1, row.target) and row.taken <= 2 * row.size for row in found)
