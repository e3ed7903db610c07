"""Prefix counts against the tokenizer itself, which encodes every prefix anew."""

import os
import random

import pytest
import regex
from tokenizers import Tokenizer

from pollwise.llm.token_counts import WordSteps, bytes_within, token_counts, tokens_before

# Made-up parts of texts: contractions, special tokens, combining marks, joined emoji, odd capitals.
PARTS = ["'", "'s", "'ll", "l", "don't", "<|", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "é", "İ", "ΑΣ", "한", "한",
         "👨‍👩‍👧", "🇺🇸", "12", "aaaa", "ABab", " ", "\n", " ", "́", "!?", "...", "中文", "thing", "\x1f", "ﬁ", "ß"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_prefix_has_the_count_of_its_own_encoding(tokenizer_file):
    tokenizer, rng = Tokenizer.from_file(tokenizer_file), random.Random(1)
    with open(tokenizer_file, encoding="utf-8") as file:
        known = WordSteps(file.read())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for _ in range(600):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 7)))
        steps, cuts, best = next(known.of_texts([text.encode()])), [""], 0
        for word in regex.split(r"([ \t\n\r\x0b\x0c])", text):
            for sign in regex.findall(r"\X", word):
                cuts.append(cuts[-1] + sign)
        for cut in cuts:
            assert tokens_before(steps, len(cut.encode())) == count(cut), (text, cut)
            best = len(cut.encode()) if count(cut) <= 3 else best
        assert bytes_within(steps, 3) == best


def test_documents_of_any_kind_are_counted(spark, tokenizer_file):
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, "word " * 5_000, 0), (4, "word " * 5_000, 0), (None, "x" * 100_000, 0), (5, "<|endoftext|>", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [(i, len(text or ""), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for i, text, _ in rows]
    found = token_counts(docs, tokenizer_file, 100, with_steps=True).collect()
    assert [tuple(row)[:3] for row in found] == expected
    assert [row.n_fitting for row in found][:5] == [0, 0, 3, 500, 500]
    assert all(bytes_within(row.steps, 100) == row.n_fitting for row in found)
    assert token_counts(docs.limit(0), tokenizer_file, 100).count() == 0
