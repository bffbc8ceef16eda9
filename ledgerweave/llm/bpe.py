"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that never stand side by side inside any vocabulary token can not end
up in one token, so every word may be cut between them. The fragments are encoded on their own
and their ids concatenated, which gives exactly the ids of the whole word at a fraction of the
merge work on long ones.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from ledgerweave.llm.frames import map_batches, texts

# Control characters that Python counts as white space and Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"[^\S\x1c-\x1f]+")
LONG = 60  # letters from which a heap finds the next merge faster than a search
NONE = (1 << 60, 0)
CACHED_WORDS = 400_000  # entries kept per Python worker; more are computed anew


def byte_letters() -> list[str]:
    """The printable stand-in of each byte, as byte-level vocabularies spell them."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    letter = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letter[b] for b in range(256)]


class WordCoder:
    """Encodes white-space-delimited chunks with a vocabulary whose tokens mark word ends.

    ``definition`` is the JSON of a lower-casing, byte-level BPE with an end-of-word suffix.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # Of two neighbouring token ids: the rank of their merge and the id they become.
        self.joins = {self.vocab[a] << 20 | self.vocab[b]: (i, self.vocab[a + b]) for i, (a, b) in enumerate(pairs)}
        self.letters = byte_letters()
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.joined = {token[i:i + 2] for token in self.vocab
                       for token in [token.removesuffix(self.end)] for i in range(len(token) - 1)}
        self.token = {i: t for t, i in (self.vocab | self.special).items()}
        self.known: dict[str, tuple[str, str]] = {}
        self.known_words: dict[str, list[int]] = {}

    def fragments(self, word: str) -> list[str]:
        """The word cut wherever no token can join the letters on both sides."""
        joined, start, parts = self.joined, 0, []
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in joined:
                parts.append(word[start:i])
                start = i
        return [*parts, word[start:]]

    def encode_fragment(self, fragment: str, last: bool) -> list[int]:
        """Joins the pair of lowest rank, leftmost first, until none is left."""
        vocab = self.vocab
        ids = [vocab[c] for c in fragment]
        if last:
            ids[-1] = vocab[fragment[-1] + self.end]
        if len(ids) > LONG:
            return self.encode_long(ids)
        get = self.joins.get
        found = [get(a << 20 | b, NONE) for a, b in zip(ids, ids[1:])]
        while found and (best := min(found)) is not NONE:
            i = found.index(best)
            ids[i:i + 2] = best[1:]
            del found[i]
            if i:
                found[i - 1] = get(ids[i - 1] << 20 | ids[i], NONE)
            if i < len(found):
                found[i] = get(ids[i] << 20 | ids[i + 1], NONE)
        return ids

    def encode_long(self, ids: list[int]) -> list[int]:
        """The same merges by a heap, for fragments whose length would make searching slow."""
        get, n = self.joins.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*join, i, ids[i], ids[i + 1]) for i in range(n - 1) if (join := get(ids[i] << 20 | ids[i + 1]))]
        heapq.heapify(heap)
        while heap:
            _, made, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < n and (join := get(ids[x] << 20 | ids[y])):
                    heapq.heappush(heap, (*join, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a text without white space."""
        ids = []
        for piece in self.special_split.split(chunk) if self.special_split else [chunk]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            # Lower case without the context rule for a final sigma.
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            piece = piece.lower()
            for word in self.words.findall(piece):
                ids += self.known_words.get(word) or self.encode_word(word)
        return ids

    def encode_word(self, word: str) -> list[int]:
        spelt = word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode()))
        *first, last = self.fragments(spelt)
        ids = [i for part in first for i in self.encode_fragment(part, False)] + self.encode_fragment(last, True)
        if len(word) <= 100:
            self.known_words[word] = ids
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, special ones included, joined by single spaces."""
        return " ".join(map(self.token.__getitem__, ids))

    def __call__(self, text: str) -> tuple[str, str]:
        """Decimal ids of a whole text joined by spaces, and the text decoded from them."""
        chunks = SPACE.split(text) if SEPARATORS.search(text) else text.split()
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        if len(self.known_words) > CACHED_WORDS:
            self.known_words.clear()
        found = []
        for chunk in chunks:
            pair = known.get(chunk)
            if pair is None and chunk:
                ids = self.encode_chunk(chunk)
                pair = " ".join(map(str, ids)), self.decode(ids)
                if len(chunk) <= 100:
                    known[chunk] = pair
            if pair:
                found.append(pair)
        return " ".join([p[0] for p in found]), " ".join([p[1] for p in found])


@lru_cache(maxsize=2)
def coder(definition: str) -> WordCoder:
    """One coder per Python worker and definition, shared by its tasks."""
    return WordCoder(definition)


def encode_texts(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens, ids (decimal, joined by a space) and decoded text.

    A null or empty text has no tokens and decodes to an empty text. Repeated rows give
    repeated results. Extra columns are ignored. The definition of the tokenizer, a file of
    fixed size, is read once and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())

    def encode(cols):
        pairs = list(map(coder(definition.value), cols["text"]))
        return {"doc_id": cols["doc_id"], "n_tokens": [p[0].count(" ") + 1 if p[0] else 0 for p in pairs],
                "ids": [p[0] for p in pairs], "decoded": [p[1] for p in pairs]}

    return map_batches(texts(df, id_col, text_col), encode,
                       {"doc_id": "bigint", "n_tokens": "bigint", "ids": "string", "decoded": "string"}, rows=200)
