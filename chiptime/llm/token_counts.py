"""Token counts under a unigram model, computed along a trie of words.

A word's best split into pieces follows from the best splits of its prefixes. Words are
put in a trie, each node of which stores the best score and token count of the prefix
that ends there, so a prefix many words share is scored once. A word's own node then
holds its count.

The pieces come from a sentencepiece file. Their probabilities follow Zipf's law over
their rank in the file, as the file lists them by frequency of use.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# Nodes a worker keeps; beyond them it starts a new trie.
MAX_NODES = 1_500_000
_WORDS = re.compile(r"[^ \t-\r]+")
_STEP_CHARS = 1 << 20
# Longer words hardly share a prefix with others; they are scored without the trie.
MAX_SHARED = 100


def piece_scores(path: str) -> dict[str, float]:
    """Log probability of every ordinary piece of a sentencepiece file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(rank) - total for rank, p in enumerate(pieces, 1)}


class WordTrie:
    """Words with the token count of their best split.

    A character no piece covers counts as its UTF-8 bytes, each less likely than any piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0.0) - 1.0
        self.counts: dict[str, int] = {}
        self._clear()

    def _clear(self) -> None:
        self.counts.clear()
        self.children: dict[tuple[int, str], int] = {}
        self.score, self.tokens = [0.0], [0]

    def add(self, word: str) -> int:
        """Tokens of ``word``, which begins with the space mark as in the pieces."""
        node, path = 0, [0]
        for end, char in enumerate(word, 1):
            following = self.children.get((node, char))
            if following is None:
                following = self.children[node, char] = len(self.score)
                n_bytes = len(char.encode())
                best, tokens = self.score[node] + n_bytes * self.byte, self.tokens[node] + n_bytes
                for begin in range(max(0, end - self.longest), end):
                    piece = self.scores.get(word[begin:end])
                    if piece is not None:
                        score = self.score[path[begin - end]] + piece
                        if score > best:
                            best, tokens = score, self.tokens[path[begin - end]] + 1
                self.score.append(best)
                self.tokens.append(tokens)
            node = following
            path.append(node)
            if len(path) > 2 * self.longest:
                del path[: -self.longest]
        return self.tokens[node]

    def alone(self, word: str) -> int:
        """Tokens of a word of any length, remembering no more than the longest piece reaches back."""
        score, tokens = [0.0], [0]
        for end, char in enumerate(word, 1):
            n_bytes = len(char.encode())
            best, count = score[-1] + n_bytes * self.byte, tokens[-1] + n_bytes
            for begin in range(max(0, end - self.longest), end):
                piece = self.scores.get(word[begin:end])
                if piece is not None and score[begin - end] + piece > best:
                    best, count = score[begin - end] + piece, tokens[begin - end] + 1
            score.append(best)
            tokens.append(count)
            if len(score) > 2 * self.longest:
                del score[: -self.longest], tokens[: -self.longest]
        return tokens[-1]

    def count(self, words: list[list[str]]) -> list[int]:
        """Tokens of each list of words."""
        if len(self.score) > MAX_NODES:
            self._clear()
        for word in set().union(*words).difference(self.counts):
            self.counts[word] = self.add(SPACE + word) if len(word) <= MAX_SHARED else self.alone(SPACE + word)
        return [sum(map(self.counts.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _trie(path: str) -> WordTrie:
    return WordTrie(piece_scores(path))


def count_tokens(docs: DataFrame, pieces: str) -> DataFrame:
    """Words and tokens of every document under the pieces in the file ``pieces``.

    Columns: doc_id, n_words (runs without white space), n_tokens. Null and empty texts
    have none. Rows stay where they are: a worker's trie serves all texts it reads.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(pieces)
        for batch in batches:
            sizes: list[int] = []
            tokens: list[int] = []
            held, chars = [], 0
            for text in batch.column(1).to_pylist():
                held.append(_WORDS.findall(text or ""))
                sizes.append(len(held[-1]))
                chars += len(text or "")
                if chars > _STEP_CHARS:
                    tokens += trie.count(held)
                    held, chars = [], 0
            tokens += trie.count(held)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
