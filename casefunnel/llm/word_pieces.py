"""Token counts by longest-match word pieces, in one pass over each word.

A trie of the vocabulary gets failure links: where no piece goes on with the next
byte, the link leads to the node of what remains after taking off the pieces that
longest match would have chosen.  How many those are is stored with the node, so a
word is counted without building any piece and without going back.

The end of a word is a symbol of its own, so pieces that may only end a word are found
nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from casefunnel.llm.vocabularies import WORD_END, Remembered, read_file, vocabulary_path, vocabulary_pieces
from casefunnel.sources.tables import read_table

WORDS = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
#: The count of a word that no sequence of pieces spells; it takes one unknown token.
UNKNOWN = 0


class PieceCounter:
    """``pieces`` are sequences of bytes, closed by WORD_END where they may only end a word."""

    def __init__(self, pieces: Iterable[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        #: Tokens by node of a whole piece.  An end left over after other pieces takes none.
        whole = {}
        for tokens, piece in [(0, (WORD_END,)), *((1, piece) for piece in pieces)]:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            whole[node] = tokens
        self.link = [-1] * len(self.next)
        self.taken = [0] * len(self.next)
        level = [0]
        while level:
            for parent in level:
                for byte, node in self.next[parent].items():
                    if node in whole:
                        self.link[node], self.taken[node] = 0, whole[node]
                        continue
                    at, taken = self.link[parent], self.taken[parent]
                    while at >= 0 and byte not in self.next[at]:
                        taken += self.taken[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.taken[node] = self.next[at][byte], taken
            level = [node for parent in level for node in self.next[parent].values()]

    def count(self, word: bytes) -> int:
        """The number of pieces of a word, or UNKNOWN."""
        following, link, taken = self.next, self.link, self.taken
        node = total = 0
        for byte in (*word, WORD_END):
            while byte not in following[node]:
                total += taken[node]
                node = link[node]
                if node < 0:
                    return UNKNOWN
            node = following[node][byte]
        while node:
            total += taken[node]
            node = link[node]
            if node < 0:
                return UNKNOWN
        return total


@lru_cache(maxsize=2)
def _counts(content: bytes) -> Remembered:
    counter = PieceCounter(vocabulary_pieces(content))
    return Remembered(lambda word: counter.count(word.encode()))


def _count_texts(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _counts(vocabulary.value)
        for batch in batches:
            totals = np.zeros((3, batch.num_rows), dtype=np.int64)
            for i, text in enumerate(batch.column(0)):
                counts = list(map(known.__getitem__, WORDS.findall((text.as_py() or "").lower())))
                unknown = counts.count(UNKNOWN)
                totals[:, i] = len(counts), sum(counts) + unknown, unknown
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *map(pa.array, totals)], [*batch.schema.names[1:], "n_words", "n_tokens", "n_unknown"]
            )

    return count


def count_tokens(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and word-piece tokens of every whole text, lower-cased.

    Returns one row per document: the id, ``n_words``, ``n_tokens`` and
    ``n_unknown`` (words that the vocabulary can't spell, one token each).  Null and
    empty texts have none.  ``vocabulary`` is the content of a byte-level
    vocabulary file.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(text_col, id_col).mapInArrow(
        _count_texts(shared), f"`{id_col}` {id_type}, n_words long, n_tokens long, n_unknown long"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word-piece token counts of the documents."""
    vocabulary = read_file(vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
