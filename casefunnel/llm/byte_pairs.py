"""Byte-level BPE as a tree reduction.

The encoding of a word follows from the encodings of its halves: only tokens near
the seam can change.  A window over the seam is encoded anew and grows until its
edges are stable.  A sequence of tokens is the encoding of its bytes exactly if
every two neighbours are the encoding of theirs, so two checks at the edges prove
the whole result.  Decoding joins bytes, in any grouping.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.llm.vocabularies import Remembered, read_file, token_ranks, vocabulary_path
from casefunnel.sources.tables import read_table

#: How texts are split into words before encoding, as the vocabulary defines it.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 16


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(pattern)
        self.remembered = Remembered(lambda word: np.array(self.encode_word(word.encode()), dtype="<i4").tobytes())
        self.settled = Remembered(lambda pair: self.merge(self.tokens[pair[0]] + self.tokens[pair[1]]) == list(pair))

    def merge(self, data: bytes) -> list[int]:
        """Join the two neighbours of lowest rank, the leftmost first, until none is a token."""
        ranks, n = self.ranks, len(data)
        parts = [data[i : i + 1] for i in range(n)]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(ranks[data[i : i + 2]], i) for i in range(n - 1) if data[i : i + 2] in ranks]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            if j == n or not parts[i] or ranks.get(parts[i] + parts[j]) != rank:
                continue  # one of the two has changed meanwhile
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (joined := parts[i] + parts[k]) in ranks:
                    heappush(waiting, (ranks[joined], i))
            if (h := before[i]) >= 0 and (joined := parts[h] + parts[i]) in ranks:
                heappush(waiting, (ranks[joined], h))
        return [ranks[part] for part in parts if part]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring stretches of a word from their encodings."""
        before, after = min(1, len(left)), min(1, len(right))
        while True:
            window = left[len(left) - before :] + right[:after]
            middle = self.merge(b"".join(map(self.tokens.__getitem__, window)))
            more_left = before < len(left) and not self.settled[left[len(left) - before - 1], middle[0]]
            more_right = after < len(right) and not self.settled[middle[-1], right[after]]
            if not (more_left or more_right):
                return left[: len(left) - before] + middle + right[after:]
            before = min(len(left), before * 2) if more_left else before
            after = min(len(right), after * 2) if more_right else after

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one match of the word pattern."""
        return [self.ranks[word]] if word in self.ranks else self._encode_half(word)

    def _encode_half(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        middle = 1 << (len(data) - 1).bit_length() - 1  # repeated bytes then pair up alike on both sides
        return self.join(self._encode_half(data[:middle]), self._encode_half(data[middle:]))

    def encode(self, text: str) -> np.ndarray:
        words = self.words.findall(text)
        return np.frombuffer(b"".join(map(self.remembered.__getitem__, words)), dtype="<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> BytePairEncoder:
    return BytePairEncoder(token_ranks(content))


def _encode(vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(0)]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([np.empty(0, "<i4"), *ids]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.ListArray.from_arrays(offsets, values)], [*batch.schema.names[1:], "ids"]
            )

    return encode


def _decode(vocabulary):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            texts = [encoder.decode(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return decode


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id and ``ids``, empty for a null or empty text.

    ``vocabulary`` is the content of a rank file.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(text_col, id_col).mapInArrow(_encode(shared), f"`{id_col}` {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids decode to nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(shared), f"{columns}, decoded binary")


def document_byte_pairs(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of the encoded and decoded documents."""
    vocabulary = read_file(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
