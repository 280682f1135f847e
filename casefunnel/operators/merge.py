"""Keyed merges that produce the next snapshot of a table.

A snapshot is immutable.  A merge joins the stored snapshot with a batch
and yields the next one, which the caller writes to a new folder.  Presence
markers, not ``coalesce``, decide which side a column comes from, so a NULL
in the batch overwrites a stored value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IN_TARGET = "_in_target"
IN_SOURCE = "_in_source"


def _marked(df: DataFrame, marker: str, prefix: str, key: Sequence[str]) -> DataFrame:
    return df.select(
        *[F.col(k) for k in key],
        *[F.col(c).alias(prefix + c) for c in df.columns if c not in key],
        F.lit(True).alias(marker),
    )


def _full_join(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    t = _marked(target, IN_TARGET, "t__", key)
    s = _marked(source, IN_SOURCE, "s__", key)
    return t.join(s, list(key), "full_outer")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    frozen: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and overwrite existing ones with the batch.

    Every batch column overwrites the stored value, NULLs included, except
    ``frozen`` columns, which keep the value of the first insert.  Columns
    the batch lacks keep their stored values; nothing is deleted.  The batch
    must hold one row per key.
    """
    key = list(key)
    joined = _full_join(target, source, key)
    in_t = F.coalesce(F.col(IN_TARGET), F.lit(False))
    in_s = F.coalesce(F.col(IN_SOURCE), F.lit(False))
    out: list[Column] = [F.col(k) for k in key]
    for field in target.schema.fields:
        c = field.name
        if c in key:
            continue
        if c not in source.columns:
            out.append(F.col("t__" + c).alias(c))
        elif c in frozen:
            out.append(F.when(in_t, F.col("t__" + c)).otherwise(F.col("s__" + c)).alias(c))
        else:
            out.append(
                F.when(in_s, F.col("s__" + c).cast(field.dataType))
                .otherwise(F.col("t__" + c))
                .alias(c)
            )
    return joined.select(*out)


def patch_columns(
    target: DataFrame,
    patch: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite a few columns on the rows the patch names.

    Rows and columns outside the patch are unchanged; the patch's keys are
    expected to exist in the target.
    """
    key = list(key)
    p = patch.select(
        *key, *[F.col(c).alias("p__" + c) for c in columns], F.lit(True).alias(IN_SOURCE)
    )
    joined = target.join(p, key, "left")
    hit = F.coalesce(F.col(IN_SOURCE), F.lit(False))
    out = []
    for field in target.schema.fields:
        c = field.name
        if c in columns:
            out.append(
                F.when(hit, F.col("p__" + c).cast(field.dataType)).otherwise(F.col(c)).alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejected) by the first failing rule.

    ``rules`` are ``(reason, condition that marks a bad row)``; a NULL
    condition does not reject.  The rejected frame gains ``reject_reason``.
    """
    reason = None
    for name, bad in rules:
        reason = (F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) if reason is None
                  else reason.when(F.coalesce(bad, F.lit(False)), F.lit(name)))
    if reason is None:
        return df, df.limit(0).withColumn("reject_reason", F.lit(None).cast("string"))
    tagged = df.withColumn("reject_reason", reason)
    good = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = tagged.where(F.col("reject_reason").isNotNull())
    return good, bad
