"""Languages of mixed texts: byte-trigram scores per word and Viterbi over the words.

Training counts trigrams per language over all labelled documents, one small
table per task, and adds the tables up.  A word is scored for the languages that
use its script; changing the language between two words costs a penalty, so
single odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.llm.shingles import LOWER, text_blocks, word_starts
from casefunnel.sources.tables import read_table

UNKNOWN = "und"
TRIGRAMS = 1 << 16
SWITCH_PENALTY = 30.0

NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False

#: First code point of ranges by script; what lies between named ranges counts as Latin.
SCRIPTS = {
    "latin": [(0x0000, 0x036F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x077F)],
    "indic": [(0x0900, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
}
_RANGES = sorted((first, last, k) for k, ranges in enumerate(SCRIPTS.values()) for first, last in ranges)
_FIRST, _LAST, _SCRIPT = (np.array(x) for x in zip(*_RANGES))


def _scripts(data: np.ndarray) -> np.ndarray:
    """The script number at the first byte of each character, zero elsewhere."""
    script = np.zeros(len(data), dtype=np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        after = [data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 63 for k in (1, 2)]
        first = data[lead].astype(np.int64)
        point = np.where(first < 0xE0, (first & 31) << 6 | after[0], (first & 15) << 12 | after[0] << 6 | after[1])
        place = np.searchsorted(_FIRST, point, side="right") - 1
        script[lead] = np.where((point <= _LAST[place]) & (first < 0xF0), _SCRIPT[place], 0)
    return script


@dataclass
class Words:
    """The words of a block of texts."""

    trigrams: np.ndarray  # bucket at each byte, TRIGRAMS between words
    starts: np.ndarray
    before: np.ndarray  # words before each text
    scripts: np.ndarray


def read_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    starts, before = word_starts(data, bounds, NOT_LETTER)
    gap = NOT_LETTER[data]
    values = np.zeros(len(data) + 2, dtype=np.uint32)
    values[1:-1] = np.where(gap, 0, LOWER[data])
    code = (values[:-2] << np.uint32(16)) + (values[1:-1] << np.uint32(8)) + values[2:]
    buckets = ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    buckets[gap] = TRIGRAMS
    scripts = np.maximum.reduceat(_scripts(data), starts) if len(starts) else starts
    return Words(buckets, starts, before, scripts)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (language, bucket or minus one less the script, count), once per task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(1)
        for label in labels.unique().to_pylist():
            total = counts.setdefault(label, np.zeros(TRIGRAMS + 1 + len(SCRIPTS), dtype=np.int64))
            for _, data, bounds in text_blocks(batch.column(0).filter(pc.equal(labels, label))):
                words = read_words(data, bounds)
                total[: TRIGRAMS + 1] += np.bincount(words.trigrams, minlength=TRIGRAMS + 1)
                total[TRIGRAMS + 1 :] += np.bincount(words.scripts, minlength=len(SCRIPTS))
    for label, total in counts.items():
        total[TRIGRAMS] = 0
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(some), pa.string()), pa.array(some), pa.array(total[some])],
            ["language", "bucket", "n"],
        )


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-probability by trigram and language
    allowed: np.ndarray  # by script and language


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Trigram statistics of every labelled text; texts without a label are left out.

    What reaches the driver has a fixed size per language.
    """
    counts = (
        docs.where(F.col(lang_col).isNotNull())
        .select(text_col, lang_col)
        .mapInArrow(_count_trigrams, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["language"].unique())
    table = np.zeros((TRIGRAMS + 1 + len(SCRIPTS), len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["language"])] = counts["n"]
    seen, scripts = table[:TRIGRAMS] + 0.5, table[TRIGRAMS + 1 :]
    scores = np.vstack([np.log(seen / seen.sum(axis=0)), np.zeros(len(languages))])
    allowed = scripts > 0.01 * scripts.sum(axis=0)
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(languages, scores.astype(np.float32), allowed)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The column for each row with the highest sum, less ``penalty`` for every change."""
    best = int(scores.sum(axis=0).argmax())
    gain = np.concatenate(([0.0], np.cumsum(scores.max(axis=1) - scores[:, best])))
    if (gain - np.minimum.accumulate(gain)).max() <= penalty:
        return np.full(len(scores), best)  # no stretch is worth even one change
    value, origins = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(value)
        switched, source = top - penalty, value.index(top)
        origins.append([k if v >= switched else source for k, v in enumerate(value)])
        value = [max(v, switched) + s for v, s in zip(value, row)]
    path = [value.index(max(value))]
    for origin in reversed(origins):
        path.append(origin[path[-1]])
    return np.array(path[::-1])


def _label(model):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, allowed = model.value.languages, model.value.scores, model.value.allowed
        for batch in batches:
            texts = batch.column(0)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            found = []
            for first, data, bounds in text_blocks(texts):
                words = read_words(data, bounds)
                scores = np.empty((len(words.starts), len(languages)))
                for k in range(len(languages)) if len(words.starts) else ():
                    scores[:, k] = np.add.reduceat(table[:, k][words.trigrams], words.starts)
                scores[~allowed[words.scripts]] -= 1e3
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                for i, (a, b) in enumerate(zip(words.before[:-1].tolist(), words.before[1:].tolist())):
                    if not letters[first + i] or not languages:
                        found.append((UNKNOWN, 0.0, []))
                        continue
                    path = best_path(scores[a:b])
                    share = np.bincount(path) / len(path)
                    change = np.flatnonzero(np.diff(path)) + 1
                    edges = points[[bounds[i], *words.starts[a + change], bounds[i + 1]]] - points[bounds[i]]
                    names = [languages[k] for k in path[[0, *change]]]
                    spans = [{"start": s, "end": e, "lang": x} for s, e, x in zip(edges.tolist(), edges[1:].tolist(), names)]
                    found.append((languages[share.argmax()], float(share.max()), spans))
            columns = zip(*found) if found else ([], [], [])
            types = [pa.string(), pa.float64(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(list(c), t) for c, t in zip(columns, types))],
                [*batch.schema.names[1:], "lang_pred", "score", "spans"],
            )

    return label


def label_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The main language of every text and its spans by language.

    Returns one row per document: the id, ``lang_pred`` (the language of most
    words), ``score`` (their share) and ``spans`` (start, end and language, in code
    points, covering the text).  A text that is null or has no letter is ``und``
    with score 0, and so is every text if the model knows no language.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(text_col, id_col).mapInArrow(
        _label(docs.sparkSession.sparkContext.broadcast(model)),
        f"`{id_col}` {id_type}, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>",
    )


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language per document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
