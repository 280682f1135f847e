"""Personal data in texts: patterns, and a skip-chain random field over the rest.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  They miss
what is written apart from its usual surroundings, such as a card number directly
followed by another.  So every word with a digit or an @ is also a node of a
conditional random field.  Neighbouring words share a potential.  All occurrences
of a word in a document are tied to one further node, so they influence each other
equally however many lie between them; loopy message passing then labels them alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
WORD = re.compile(r"[A-Za-z0-9._%+@()-]+")

SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

#: Log-potentials for equal labels of neighbours and of repeated words.
NEIGHBOUR, REPEATED = 0.5, 2.0
#: Log-potential between an occurrence and its word's node: two such steps, summed over the
#: labels in the middle, favour equal labels just as one step of REPEATED does.
_ODDS, _OTHERS = np.exp(REPEATED), len(KINDS)
TIED = float(np.log(_ODDS + np.sqrt(_ODDS**2 + (_OTHERS - 1) * _ODDS - _OTHERS)))
ROUNDS = 10
FEATURES = 9


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all patterns, ordered."""
    found = [(0, *span) for span in _emails(text)]
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        if 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def _words(text: str) -> list[tuple[int, int, str]]:
    """Words with a digit or an @, without closing dots."""
    words = ((m.start(), m[0].rstrip(".-")) for m in WORD.finditer(text))
    return [(start, start + len(word), word) for start, word in words if MARKED.search(word)]


def _features(word: str) -> int:
    """What a word looks like, one bit each."""
    digits = _digits(word)
    looks = (
        "@" in word and "." in word.rpartition("@")[2],
        re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", word) is not None,
        16 <= len(digits) <= 19 and luhn(digits),
        word[0] == "+",
        re.fullmatch(r"\([0-9]+\)", word) is not None,
        re.fullmatch(r"[0-9]+(-[0-9]+)+", word) is not None,
        len(digits) >= 8,
        re.search("[A-Za-z]", word) is not None,
        word.isdigit(),
    )
    return sum(look << k for k, look in enumerate(looks))


def _overlapping(words: list[tuple], spans: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """For each word (start, end, ...), in order, the spans (kind, start, end) that overlap it, by kind and start."""
    coming, near = sorted(spans, key=lambda span: span[1], reverse=True), []
    for start, end, *_ in words:
        while coming and coming[-1][1] < end:
            near.append(coming.pop())
        near = [span for span in near if start < span[2]]
        yield sorted(near)


def _teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (features, label, count), once per task; a word's label is what a pattern
    finds in it alone, or else around it."""
    counts = np.zeros((1 << FEATURES, len(KINDS) + 1), dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            text = text.as_py() or ""
            if not MARKED.search(text):
                continue
            words = _words(text)
            for (_, _, word), near in zip(words, _overlapping(words, pattern_spans(text))):
                around = pattern_spans(word) or near
                counts[_features(word), around[0][0] + 1 if around else 0] += 1
    looks, labels = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(looks), pa.array(labels), pa.array(counts[looks, labels])], ["looks", "label", "n"]
    )


def _bits(looks: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(looks)), looks[:, None] >> np.arange(FEATURES) & 1])


def learn_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of the word features per label, from counts over all texts.

    The counts have at most a row per combination of features and label.
    """
    rows = docs.select(text_col).mapInArrow(_teach, "looks long, label long, n long")
    rows = np.array(rows.groupBy("looks", "label").agg(F.sum("n")).collect(), dtype=np.int64).reshape(-1, 3)
    inputs, wanted = _bits(rows[:, 0]), np.eye(len(KINDS) + 1)[rows[:, 1]]
    weight = np.sqrt(rows[:, 2:])
    weights = np.zeros((FEATURES + 1, len(KINDS) + 1))
    weights[0, 0] = 1.0
    for _ in range(2000 if len(rows) else 0):
        odds = np.exp(inputs @ weights)
        slope = inputs.T @ (weight * (wanted - odds / odds.sum(axis=1, keepdims=True)))
        weights += slope / weight.sum() - 1e-4 * weights
    return 4 * weights if len(rows) else weights


def label_nodes(unary: np.ndarray, edges: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Marginal label probabilities by loopy message passing.

    ``edges`` are node pairs; equal labels at both ends add ``strength``.
    """
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    back = np.roll(np.arange(len(source)), len(edges))
    bonus = np.expm1(np.concatenate([strength, strength]))[:, None]
    messages = np.zeros((len(source), unary.shape[1]))

    def beliefs() -> np.ndarray:
        total = unary.copy()
        np.add.at(total, target, messages)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)

    for _ in range(ROUNDS if len(edges) else 0):
        sent = beliefs()[source] / np.exp(messages[back])
        sent /= sent.sum(axis=1, keepdims=True)
        messages = np.log1p(bonus * sent)
        messages -= messages.mean(axis=1, keepdims=True)
    return beliefs()


def added_spans(text: str, known: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of words that the field labels and no pattern covers."""
    words = _words(text)
    if not words:
        return []
    edges, strength, places = [], [], {}
    for i, (start, _, word) in enumerate(words):
        if i and start - words[i - 1][1] <= 1:
            edges.append((i - 1, i))
            strength.append(NEIGHBOUR)
        same = _digits(word) if "@" not in word else word.lower()
        places.setdefault(same, []).append(i)
    repeated = [own for own in places.values() if len(own) > 1]
    for node, own in enumerate(repeated, len(words)):
        edges += [(i, node) for i in own]
        strength += [TIED] * len(own)
    unary = _bits(np.array([_features(word) for _, _, word in words])) @ weights
    unary = np.vstack([unary, np.zeros((len(repeated), unary.shape[1]))])
    covering = list(_overlapping(words, known))
    for i, spans in enumerate(covering):
        for kind, _, _ in spans:
            unary[i, kind + 1] += 4  # a pattern is strong evidence, also for repetitions
    found = label_nodes(unary, np.array(edges, dtype=np.int64).reshape(-1, 2), np.array(strength))
    return [
        (int(label) - 1, start, end)
        for (start, end, _), spans, label, sure in zip(words, covering, found.argmax(axis=1), found.max(axis=1))
        if label and sure > 0.8 and not spans
    ]


def personal_spans(text: str | None, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """(kind number, start, end, found by a pattern), ordered; a null text has none."""
    if not text or not MARKED.search(text):
        return []
    known = pattern_spans(text)
    added = added_spans(text, known, weights)
    return sorted([(*span, True) for span in known] + [(*span, False) for span in added])


def _find(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [
                    {"kind": KINDS[kind], "start": start, "end": end, "by_pattern": sure}
                    for kind, start, end, sure in personal_spans(text.as_py(), shared.value)
                ]
                for text in batch.column(0)
            ]
            kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_pattern": pa.bool_()})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(spans, pa.list_(kind))], [*batch.schema.names[1:], "spans"]
            )

    return find


def find_personal_data(
    docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Personal data in every whole text: the id and ``spans``, by kind and start.

    A span has its kind, start and end in code points, and whether a pattern found
    it or the random field.  Null and empty texts have none.  Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(text_col, id_col).mapInArrow(_find(shared), f"`{id_col}` {id_type}, spans {SPANS}")


def mask(text: str | None, weights: np.ndarray) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind."""
    parts, done = [], 0
    spans = sorted((start, end, kind) for kind, start, end, _ in personal_spans(text, weights))
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def mask_personal_data(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text column."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([mask(text.as_py(), shared.value) for text in batch.column(place)], pa.string())
            columns = [*batch.columns[:place], texts, *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents: counts by kind, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn_weights(docs))
    base = F.filter("spans", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *(_count(base, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
