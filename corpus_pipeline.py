"""Prepares a document table for training: five stages, each written before the next reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.llm.exact_duplicates import exact_duplicates
from casefunnel.llm.language_spans import UNKNOWN, label_languages, learn_languages
from casefunnel.llm.near_duplicates import near_duplicates
from casefunnel.llm.packing import pack_texts
from casefunnel.llm.personal_data import learn_weights, mask_personal_data
from casefunnel.llm.vocabularies import read_file, vocabulary_path
from casefunnel.session import checkpoint_dir
from casefunnel.sources.tables import read_table


def _row_ids(docs: DataFrame) -> Column:
    """An id of each row, in the order of ``doc_id``, for rows of different texts.

    That is ``doc_id`` itself, unless it repeats or is missing somewhere; then the text's
    hash is added, and rows without an id come last.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return F.col("doc_id")
    ordered = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(ordered, F.lit("none")), F.lit("-"), F.sha2("text", 256))


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language.

    A text with letters stays also where no label tells its language.  Whole rows pass
    through the labelling, so each is judged by its own text.
    """
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = label_languages(rows, learn_languages(docs), id_col="row")
    return found.where((F.col("lang_pred") != UNKNOWN) | F.col("row.text").rlike(r"\p{L}")).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text, with the smallest id that any of them has."""
    rejected = exact_duplicates(docs).where("not kept").select("doc_id", "text_sha256")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("hash"))
    same_row = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_sha256"))
    return rows.join(rejected, same_row, "left_anti").dropDuplicates(["hash"]).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group sharing 80 % of their five-word shingles."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), _row_ids(docs).alias("row_id"))
    texts = rows.select("row_id", "row.text")
    rejected = near_duplicates(texts, id_col="row_id").where("not kept")
    return rows.join(rejected, "row_id", "left_anti").select("row.*")


def mask_private_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows where there is one."""
    masked = mask_personal_data(docs, learn_weights(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_texts(docs, read_file(vocabulary_path("word_bpe_49k.json")))


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("personal data", mask_private_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
