"""Counts the tokens of texts under a unigram vocabulary, sharing work between words.

Words are put in a trie. The unigram forward pass (best score of any segmentation up to a
letter) depends on the letters before it alone, so it runs once per trie node, however many
words share the prefix; the node where a word ends holds the word's token count.
"""

from __future__ import annotations

import math
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame

from ledgerweave.llm.frames import map_batches, texts

SPACE = "▁"  # how the vocabulary spells the blank before a word
MAX_NODES = 1_500_000  # of a trie before it starts anew; bounds a worker's memory
MAX_WORDS = 400_000  # whose counts are kept at hand


class CountingTrie:
    """``pieces``: vocabulary pieces by falling frequency.

    The file of the vocabulary has ranks but no frequencies, so a piece's log-probability
    follows Zipf's law: minus the logarithm of its rank. A letter outside the vocabulary
    stands for one token per byte, each less likely than any piece.
    """

    def __init__(self, pieces: tuple[str, ...]):
        total = math.log(sum(1 / r for r in range(2, len(pieces) + 2)))
        self.score = {p: -math.log(r) - total for r, p in enumerate(pieces, 2)}
        self.unknown = -math.log(len(pieces) + 2) - total - 10
        # The longest piece that ends in a pair of letters bounds the search at a node.
        self.longest: dict[str, int] = {}
        for p in pieces:
            self.longest[p[-2:]] = max(self.longest.get(p[-2:], 0), len(p))
        self.known: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.child: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """Tokens of the best segmentation of one word; of equal ones, that with the longest last piece."""
        if len(self.best) > MAX_NODES:
            self.clear()
        child, best, tokens, score = self.child, self.best, self.tokens, self.score
        kept = len(word) <= 200  # longer ones share no prefix worth its memory
        if not kept:
            child, best, tokens = {}, [0.0], [0]
        node, path = 0, [0]
        for end, letter in enumerate(word, 1):
            following = child.get((node, letter))
            if following is None:
                width = len(letter.encode("utf-8", "replace"))
                top, n = best[node] + width * self.unknown, tokens[node] + width
                for start in range(max(0, end - self.longest.get(word[max(0, end - 2):end], 1)), end):
                    value = score.get(word[start:end])
                    if value is not None and value + best[path[start]] > top:
                        top, n = value + best[path[start]], tokens[path[start]] + 1
                following = child[node, letter] = len(best)
                best.append(top)
                tokens.append(n)
            node = following
            path.append(node)
        return tokens[node]

    def __call__(self, text: str) -> tuple[int, int]:
        """Words and tokens of a whole text."""
        known, total = self.known, 0
        if len(known) > MAX_WORDS:
            known.clear()
        words = text.split()
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.count(SPACE + word)
                if len(word) <= 200:
                    known[word] = n
            total += n
        return len(words), total


@lru_cache(maxsize=2)
def trie(pieces: tuple[str, ...]) -> CountingTrie:
    """One trie per Python worker and vocabulary, shared by its tasks."""
    return CountingTrie(pieces)


def vocabulary(model_file: str) -> tuple[str, ...]:
    """The pieces of a sentencepiece model in their order, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


def count_tokens(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words and n_tokens of the whole text.

    A null or empty text has none of either. Repeated rows give repeated results; extra
    columns are ignored. The vocabulary, of fixed size, is broadcast.
    """
    pieces = df.sparkSession.sparkContext.broadcast(vocabulary(model_file))

    def count(cols):
        found = list(map(trie(pieces.value), cols["text"]))
        return {"doc_id": cols["doc_id"], "n_words": [f[0] for f in found], "n_tokens": [f[1] for f in found]}

    return map_batches(texts(df, id_col, text_col), count,
                       {"doc_id": "bigint", "n_words": "bigint", "n_tokens": "bigint"})
