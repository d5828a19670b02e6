"""How many tokens a unigram model makes of each document.

A unigram model cuts a word into the pieces whose scores add up to the most. The best score
of a word's first n letters does not depend on what follows, so all words share one trie: each
node keeps the best score and the number of pieces up to it, a new word only adds the nodes
that no earlier word had, and a word met again is a single look-up. The pieces that can end at a
letter are read off a second trie, which holds the vocabulary backwards.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import text_or_empty
from rollcall.llm.tokens import pieces, vocabulary

#: Nodes (about 200 bytes each) that a worker keeps; beyond that it starts a new trie.
MOST_NODES = 1_200_000
_LONGEST_STORED = 48


def zipf_scores(path: str) -> dict[str, float]:
    """Log-probabilities by Zipf's law for a vocabulary whose longer pieces are ordered by
    frequency. Single bytes, which it lists first, are the last resort and count as rarest.
    Pieces are written with one character for each byte."""
    ranked = {p: r if len(p) > 1 else 0 for p, r in vocabulary(path).items()}
    rarest = max(ranked.values()) + 1
    ranks = {piece.decode("latin-1"): rank or rarest for piece, rank in ranked.items()}
    total = math.log(sum(1 / rank for rank in ranks.values()))
    return {piece: -math.log(rank) - total for piece, rank in ranks.items()}


#: Best score, number of pieces, and the following nodes by letter (None until there are any).
Node = list


def backward_trie(scores: Mapping[str, float]) -> dict:
    """The pieces letter by letter from their ends; a piece's score is filed under ``""``."""
    root: dict = {}
    for piece, score in scores.items():
        node = root
        for letter in reversed(piece):
            node = node.setdefault(letter, {})
        node[""] = score
    return root


class WordTrie(dict):
    """Maps a word to its number of tokens. The scores must cover every single byte."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__()
        self._endings = backward_trie(scores)
        self._longest = max(map(len, scores))
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._root: Node = [0.0, 0, None]
        self._nodes = 0

    def _extend(self, letters: str, path: list[Node]) -> Node:
        """The node for ``letters``, given those of all its shorter beginnings."""
        best, count, ending = -math.inf, 0, self._endings
        for start in range(len(letters) - 1, -1, -1):
            ending = ending.get(letters[start])
            if ending is None:
                break
            score = ending.get("")
            # The longest of equally good pieces counts.
            if score is not None and path[start][0] + score >= best:
                best, count = path[start][0] + score, path[start][1] + 1
        return [best, count, None]

    def __missing__(self, word: str) -> int:
        letters = word.encode("utf-8", "replace").decode("latin-1")
        node, path, stored = self._root, [self._root], len(letters) <= _LONGEST_STORED
        for end, letter in enumerate(letters, 1):
            following = node[2].get(letter) if node[2] else None
            if following is None:
                first = max(0, end - self._longest)
                following = self._extend(letters[first:end], path[first:] if first else path)
                if stored:
                    if node[2] is None:
                        node[2] = {}
                    node[2][letter] = following
                    self._nodes += 1
            node = following
            path.append(node)
        if stored:
            self[word] = node[1]
        return node[1]

    def count(self, words: list[str]) -> int:
        if self._nodes > MOST_NODES or len(self) > MOST_NODES:
            self._reset()
        return sum(map(self.__getitem__, words))


@functools.cache
def word_trie(path: str) -> WordTrie:
    """One trie for each vocabulary and worker process."""
    return WordTrie(zipf_scores(path))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level vocabulary (``tokenizers`` JSON) that all workers
    can read; its order gives the scores. Words are cut at white space, which belongs to the
    word after it. A null or empty text has none. Other columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = word_trie(tokenizer)
        for batch in batches:
            sizes = []
            for text in batch["text"]:
                words = pieces(text)
                sizes.append((len(words), trie.count(words)))
            numbers = pd.DataFrame(sizes, columns=["n_words", "n_tokens"], dtype="int64")
            yield numbers.assign(doc_id=batch["doc_id"].astype("Int64"))[["doc_id", "n_words", "n_tokens"]]

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInPandas(count, "doc_id bigint, n_words bigint, n_tokens bigint")
