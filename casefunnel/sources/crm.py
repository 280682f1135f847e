"""Typed landing of CRM exports.

An export lands as text times, JSON-number money and nullable parent
structs, one row per record per extract, sometimes landed twice.  Typing
turns text into dates, naive UTC timestamps and ``decimal(18,2)`` money
(unreadable text becomes NULL).  Landing also keeps one row per
``(id, extracted_at)`` and sets aside rows whose times cannot be read, with
their id and a reason.  An export read from JSON lines also sets aside lines that are broken,
with their text, and keeps fields that the schema doesn't know.  Sync jobs read the typed records; the landing
quarantine is where unreadable records are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefunnel.functions.columns import parse_date, parse_instant, to_money
from casefunnel.operators.merge import quarantine
from casefunnel.sources.tables import OTHER_FIELDS, UNREADABLE_LINE

KEY = ["id", "extracted_at"]


def _unreadable(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def dedupe(df: DataFrame) -> DataFrame:
    """One row per ``(id, extracted_at)``; equal keys are landed copies."""
    return df.dropDuplicates(KEY)


def _land(raw: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(readable records, rejected ones with id, extract time, reason and, from JSON, their line)."""
    text = [c for c in raw.columns if c == UNREADABLE_LINE]
    good, bad = quarantine(raw, [("unreadable line", F.col(c).isNotNull()) for c in text] + rules)
    rejects = bad.select(*KEY, F.col("reject_reason").alias("reason"), *[F.col(c).alias("line") for c in text])
    return dedupe(good.drop(*text)), rejects.dropDuplicates([*KEY, *["line" for _ in text]])


# ---------------------------------------------------------------- payments


def type_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "matter_id",
        to_money("amount").alias("amount"),
        parse_date("payment_date").alias("payment_date"),
        "status",
        "invoice_type",
        "extracted_at",
        *[c for c in raw.columns if c == OTHER_FIELDS],
    )


def payment_rules() -> list[tuple[str, Column]]:
    return [("unreadable payment_date", _unreadable(F.col("payment_date"), parse_date("payment_date")))]


def land_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed payments, quarantine of unreadable payment dates)."""
    good, rejects = _land(raw, payment_rules())
    return type_payments(good), rejects


# ---------------------------------------------------------------- intakes

INTAKE_TIMES = ("created_date", "scheduled_date", "modified_date", "signed_date", "converted_date")


def type_intakes(raw: DataFrame) -> DataFrame:
    cols = []
    for c in raw.columns:
        if c in INTAKE_TIMES:
            cols.append(parse_instant(c).alias(c))
        elif c in ("down_payment_total", "down_payment_paid"):
            cols.append(to_money(c).alias(c))
        elif c == "matter":
            cols.append(
                F.when(
                    F.col("matter").isNotNull(),
                    F.struct(to_money("matter.contract_total").alias("contract_total")),
                ).alias("matter")
            )
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def intake_rules() -> list[tuple[str, Column]]:
    rules = [("missing created_date", F.col("created_date").isNull())]
    rules += [(f"unreadable {c}", _unreadable(F.col(c), parse_instant(c))) for c in INTAKE_TIMES]
    return rules


def land_intakes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed intakes, quarantine of missing or unreadable times)."""
    good, rejects = _land(raw, intake_rules())
    return type_intakes(good), rejects


# ---------------------------------------------------------------- matters

MATTER_MONEY = ("contract_total", "fee_paid", "filing_fee_total", "filing_fee_paid")
CLIENT_FIELDS = ("legacy_id", "client_number", "dob", "phone", "email", "address",
                 "birth_country", "country")


def type_matters(raw: DataFrame) -> DataFrame:
    intake = F.when(
        F.col("intake").isNotNull(),
        F.struct(
            F.col("intake.name").alias("name"),
            parse_instant("intake.signed_date").alias("signed_date"),
            to_money("intake.down_payment_total").alias("down_payment_total"),
            to_money("intake.down_payment_paid").alias("down_payment_paid"),
            F.col("intake.strategist_id").alias("strategist_id"),
            F.col("intake.coordinator_id").alias("coordinator_id"),
            parse_instant("intake.scheduled_date").alias("scheduled_date"),
            F.col("intake.source").alias("source"),
        ),
    )
    client = F.when(
        F.col("client").isNotNull(),
        F.struct(
            *[(parse_date("client.dob") if f == "dob" else F.col(f"client.{f}")).alias(f)
              for f in CLIENT_FIELDS]
        ),
    )
    cols = []
    for c in raw.columns:
        if c == "intake":
            cols.append(intake.alias(c))
        elif c == "client":
            cols.append(client.alias(c))
        elif c == "open_date":
            cols.append(parse_date(c).alias(c))
        elif c == "created_date":
            cols.append(parse_instant(c).alias(c))
        elif c in MATTER_MONEY:
            cols.append(to_money(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def matter_rules() -> list[tuple[str, Column]]:
    checks = [
        ("open_date", F.col("open_date"), parse_date("open_date")),
        ("client.dob", F.col("client.dob"), parse_date("client.dob")),
        ("intake.signed_date", F.col("intake.signed_date"), parse_instant("intake.signed_date")),
        ("intake.scheduled_date", F.col("intake.scheduled_date"),
         parse_instant("intake.scheduled_date")),
        ("created_date", F.col("created_date"), parse_instant("created_date")),
    ]
    return [(f"unreadable {n}", _unreadable(t, p)) for n, t, p in checks]


def land_matters(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed matters, quarantine of unreadable dates and times)."""
    good, rejects = _land(raw, matter_rules())
    return type_matters(good), rejects


# ---------------------------------------------------------------- qualifications


def type_qualifications(raw: DataFrame) -> DataFrame:
    """Qualifications with their creation time typed (ids are unique)."""
    return raw.withColumn("created_date", parse_instant("created_date"))
