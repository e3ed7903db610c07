"""Phrase scores against plain counting of all phrases."""

import collections
import random
import re

import pytest

from pollwise.llm import phrases
from pollwise.llm.phrases import collocations


def counted(rows, most, longest, least):
    """The same result from a table of all phrases."""
    times, sizes, found = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            times.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    frequent = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, part) for (lang, words), a in frequent.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
               if len(part := words[i:j]) < len(words) and 100 * a >= 80 * times[lang, part]}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(times[lang, words[:k]], times[lang, words[k:]]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda cut: 2_000_000 * a // sum(cut))
            found[lang].append((-(2_000_000 * a // (left + right)), -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, text.decode(), -a, left, right, sizes[lang], -score)
                  for lang, scored in found.items() for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:most], 1))


@pytest.mark.parametrize("most_sent", [phrases.MOST_SENT, 3], ids=["short lists", "long lists"])
def test_phrases_equal_plain_counting(spark, monkeypatch, most_sent):
    monkeypatch.setattr(phrases, "MOST_SENT", most_sent)
    rng = random.Random(7)
    words = ["New", "york", "city", "ÉTÉ", "été", "of", "the", "und", "a|b", " x"]
    rows = [(None, "en"), ("", None), (" .,\t!\n", "en"), ("new york city " * 3_000, "xx")]
    rows += [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(60)), rng.choice(["en", "en", None, "und"])) for _ in range(80)]
    rows += rows[5:9]
    docs = spark.createDataFrame([(text, lang, "clash", 1) for text, lang in rows], "text string, lang string, phrase string, a int")
    for most, longest, least in ((2000, 4, 5), (7, 3, 12), (5, 2, 1)):
        found = sorted(map(tuple, collocations(docs, most, longest, least).collect()))
        assert found == counted(rows, most, longest, least)
    assert collocations(docs.limit(0)).count() == 0
