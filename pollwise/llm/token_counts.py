"""Exact token counts of every prefix of every text.

Byte pair encoding has a property that makes prefixes cheap: tokens encode a
string if and only if each two neighbours encode their own part of it. So the
encoding of a prefix is that of a shorter prefix and one more token, and a table
filled from left to right gives the number of tokens of all prefixes in one pass.
Questions about cuts and budgets then read the table; nothing is encoded again.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from operator import sub
from os.path import commonprefix
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Words whose prefixes a worker remembers; beyond that it forgets those it hasn't met for as long.
KNOWN_WORDS = 800_000
#: Pairs of tokens of which a worker remembers whether they can be neighbours.
KNOWN_PAIRS = 2_000_000
#: ASCII white space as blanks; the tokenizers meant here drop it and never join what it divides.
BLANKS = bytes.maketrans(b"\t\n\r\x0b\x0c", b"     ")
#: How the tokenizer parts words of printable ASCII in lower case: contractions, letters, single digits, other signs.
PIECES = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")
PLAIN = re.compile(rb"[!-@\[-~]+")
#: What a reader takes for one character: a letter with its marks, joined emoji.
SIGN = regex.compile(r"\X")
#: Signs that close a word without changing how its letters are read.
END_SIGNS = b".,;:!?)"
#: The places of a token: inside a word, at its end.
INSIDE, CLOSING = 1, 2
STEP = np.dtype("<i2")


class Encoding:
    """Which strings are tokens, and which tokens can follow each other.

    A token is open inside a word; one that ends a word is another token,
    written with the tokenizer's mark for the end of a word.
    """

    def __init__(self, model: dict):
        from tokenizers.models import BPE

        vocabulary, self.mark = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(pair) for pair in model["merges"]]
        self.inner = BPE(vocab=vocabulary, merges=merges)
        self.closing = BPE(vocab=vocabulary, merges=merges, end_of_word_suffix=self.mark)
        #: Every ending of a token, with INSIDE if it is itself a token inside a word and CLOSING if it is one at the end.
        endings = {bare[start:] for bare in (token.removesuffix(self.mark) for token in vocabulary) for start in range(len(bare))}
        self.endings = {ending: INSIDE * (ending in vocabulary) + CLOSING * (ending + self.mark in vocabulary) for ending in endings}
        #: Where a token can stand after another ("": at the start of a word): INSIDE, CLOSING, both or neither.
        self.pairs: dict[tuple[str, str], int] = {}
        # The table of the last piece: of each prefix its last token and number of tokens inside a word, and as a word.
        self.piece, self.last, self.inside, self.whole = "", [""], [0], [0]

    def places(self, pair: tuple[str, str], kinds: int) -> int:
        """Of ``kinds`` those in which the tokenizer parts the strings of ``pair``, written together, into just these tokens."""
        found = 0
        for kind, model, mark in ((INSIDE, self.inner, ""), (CLOSING, self.closing, self.mark)):
            if kinds & kind and [part.value for part in model.tokenize("".join(pair))] == [*filter(None, pair[:1]), pair[1] + mark]:
                found |= kind
        if len(self.pairs) >= KNOWN_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = found
        return found

    def prefix_counts(self, piece: str) -> list[int]:
        """Number of tokens of each prefix of ``piece``, the empty one first, each as a word of its own.

        What ``piece`` shares with the one before it is not computed again.
        """
        last, inside, whole, endings, pairs = self.last, self.inside, self.whole, self.endings, self.pairs
        shared = len(commonprefix((piece, self.piece)))
        del last[shared + 1 :], inside[shared + 1 :], whole[shared + 1 :]
        for end in range(shared + 1, len(piece) + 1):
            wanted = INSIDE | CLOSING
            for start in range(end - 1, -1, -1):
                token = piece[start:end]
                kinds = endings.get(token)
                if kinds is None:
                    break
                if not kinds & wanted:
                    continue
                pair = (last[start], token)
                found = pairs.get(pair)
                if found is None:
                    found = self.places(pair, kinds)
                if found & wanted & INSIDE:
                    last.append(token)
                    inside.append(inside[start] + 1)
                if found & wanted & CLOSING:
                    whole.append(inside[start] + 1)
                wanted &= ~found
                if not wanted:
                    break
            # Of a vocabulary in which some prefix has no such last token, that prefix is encoded.
            if wanted & INSIDE:
                parts = self.inner.tokenize(piece[:end])
                last.append(parts[-1].value)
                inside.append(len(parts))
            if wanted & CLOSING:
                whole.append(len(self.closing.tokenize(piece[:end])))
        self.piece = piece
        return whole.copy()


class WordSteps(dict):
    """For each word, by how much each of its bytes changes the number of tokens of the prefix up to it.

    A change stands at the first byte of a character; marks and joined signs
    belong to the character before them, so no cut parts what is read as one.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.normalize = self.tokenizer.normalizer.normalize_str
        parts = json.loads(definition)
        self.encoding = Encoding(parts["model"])
        self.special = regex.compile("|".join(regex.escape(token["content"]) for token in parts["added_tokens"]) or r"(?!)")
        self.earlier: dict[bytes, bytes] = {b"": b""}

    def __missing__(self, word: bytes) -> bytes:
        found = self.earlier.get(word)
        if found is None:
            found = self.computed(word)
        if len(self) >= KNOWN_WORDS // 2:
            self.earlier = dict(self)
            self.clear()
        self[word] = found
        return found

    def computed(self, word: bytes) -> bytes:
        pieces = PIECES.findall(word) if PLAIN.fullmatch(word) and b"<|" not in word else []
        if len(pieces) > 1:
            return b"".join(map(self.__getitem__, pieces))
        if pieces and (len(word) == 1 or word[:1] != b"'"):
            counts = self.encoding.prefix_counts(word.decode())
            return struct.pack(f"<{len(word)}h", *map(sub, counts[1:], counts))
        if (stem := word.rstrip(END_SIGNS)) != word and self.normalize(stem.decode("utf-8", "replace")[-1:])[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        return self.steps(word)

    def steps(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        counts = self.counts(text)
        if len(text.encode()) != len(word):
            # Bytes that aren't text are read as other signs, so the word has one step in all.
            return struct.pack("<h", counts[-1]).ljust(2 * len(word), b"\0")
        steps, chars, before = [], 0, 0
        for sign in text if text.isalpha() else SIGN.findall(text):
            chars += len(sign)
            steps += [counts[chars] - before, *[0] * (len(sign.encode()) - 1)]
            before = counts[chars]
        return struct.pack(f"<{len(steps)}h", *steps)

    def counts(self, text: str) -> list[int]:
        """Number of tokens of ``text`` up to each of its characters; right wherever a character as read ends."""
        special = self.special.search(text)
        if special is None:
            return self.plain_counts(text)
        start, end = special.span()
        before = self.plain_counts(text[: end - 1])
        return before + [before[start] + 1 + count for count in self.counts(text[end:])]

    def plain_counts(self, text: str) -> list[int]:
        """:meth:`counts` of a text without special tokens."""
        normal, ends = self.normalize(text), range(len(text) + 1)
        if not (text.isascii() or text.isalpha() and is_normalized("NFC", text) and len(normal) == len(text)):
            normal, ends = "", [0]
            for sign in SIGN.findall(text):
                normal += self.normalize(sign)
                ends += [len(normal)] * len(sign)
        counts, total, done = [0] * (len(normal) + 1), 0, 0
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            counts[done : start + 1] = [total] * (start + 1 - done)
            inside, at = self.encoding.prefix_counts(piece), 0
            for place in range(start, end):
                at += len(normal[place].encode())
                counts[place + 1] = total + inside[at]
            if normal[start] == "'" and end - start > 1 and normal[start + 1].isalpha():
                # Part of a contraction isn't one, so its letters are a word of their own.
                for place in range(start + 2, end):
                    counts[place] = total + inside[1] + self.encoding.prefix_counts(normal[start + 1 : place])[-1]
            total, done = total + inside[-1], end
        counts[done:] = [total] * (len(normal) + 1 - done)
        return [counts[end] for end in ends]

    def of_texts(self, texts: list[bytes]) -> Iterator[bytes]:
        """For each text the steps of all its bytes, two bytes each."""
        plain = [text.translate(BLANKS) for text in texts]
        words = [(text if b"<|" in text else text.lower()).split(b" ") for text in plain]
        for word in sorted(set().union(*words) - self.keys()):
            self[word]
        return (b"\0\0".join(map(self.__getitem__, parts)) for parts in words)


@lru_cache(maxsize=1)
def word_steps(definition: str) -> WordSteps:
    return WordSteps(definition)


def bytes_within(steps: bytes, budget: int) -> int:
    """Length in bytes of the longest prefix of at most ``budget`` tokens, by the steps of its text."""
    fitting = np.flatnonzero(np.cumsum(np.frombuffer(steps, STEP), dtype=np.int64) <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def tokens_before(steps: bytes, length: int) -> int:
    """Number of tokens of the first ``length`` bytes of a text, by its steps."""
    return int(np.frombuffer(steps, STEP)[:length].sum(dtype=np.int64))


def token_counts(docs: DataFrame, tokenizer_file: str, budget: int, with_steps: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and n_fitting.

    ``n_fitting`` is the length in bytes of the longest prefix that has at most
    ``budget`` tokens. ``with_steps`` adds ``steps``, from which :func:`bytes_within`
    and :func:`tokens_before` answer the same for other budgets and cuts.

    ``tokenizer_file`` defines a byte pair encoding that drops white space and marks
    the ends of words. Special tokens written in a text count as such. A null text
    is empty: no bytes, no tokens. Repeated rows stay; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_steps(definition.value)
        for batch in batches:
            sizes, kept = [], []
            texts = [value or b"" for value in batch.column(1).to_pylist()]
            for text, steps in zip(texts, known.of_texts(texts), strict=True):
                total = tokens_before(steps, len(text))
                sizes.append((len(text), total, len(text) if total <= budget else bytes_within(steps, budget)))
                if with_steps:
                    kept.append(steps)
            columns = np.array(sizes, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), *([pa.array(kept, pa.binary())] if with_steps else [])],
                names=schema.names)

    schema = StructType([
        docs.schema["doc_id"], *(StructField(name, LongType()) for name in ("n_bytes", "n_tokens", "n_fitting")),
        *([StructField("steps", BinaryType())] if with_steps else [])])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, schema)
