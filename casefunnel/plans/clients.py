"""Clients over all records that belong to them: money, contacts and the source that brought them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.functions.columns import MONEY_TYPE, full_name
from casefunnel.functions.contacts import normalize_email, normalized_phone
from casefunnel.operators.layout import conform
from casefunnel.plans import loaders
from casefunnel.plans.identity import client_identity_resolution
from casefunnel.plans.legacy import case_clients, completed_totals, first_forms
from casefunnel.plans.matters import matter_outstanding_balance, synced_matters
from casefunnel.plans.receipts import money_sum
from casefunnel.plans.sync import sync_intakes

FACTS = [
    ("record_type", "string"), ("record_id", "string"), ("first_contact", "timestamp_ntz"),
    ("contract_value", MONEY_TYPE), ("crm_received", MONEY_TYPE), ("legacy_received", MONEY_TYPE),
]


def _facts(df: DataFrame, kind: str, record_id: str, **values: str) -> DataFrame:
    """One row per record of a kind with what it says about its client; the rest is NULL."""
    known = {"record_id": F.col(record_id), "record_type": F.lit(kind)} | {c: F.col(v) for c, v in values.items()}
    return df.select(*[known.get(c, F.lit(None)).cast(t).alias(c) for c, t in FACTS])


def client_lifetime_value(
    submissions: DataFrame, intakes: DataFrame, matters: DataFrame, payments: DataFrame,
    cases: DataFrame, billing: DataFrame, clusters: DataFrame | None = None,
) -> DataFrame:
    """One row per client: records, first contact, contract value and all money received.

    Clients are the clusters of :func:`client_identity_resolution`.  Legacy billing is
    summed per legacy client and put on that client's first form, so each case counts for
    one client only; cases of clients who never filed a form count nowhere.  ``clusters``
    passes clients that are already resolved.
    """
    people = clusters if clusters is not None else client_identity_resolution(submissions, intakes, matters)
    bills = case_clients(cases).join(completed_totals(billing), "case_id").groupBy("client_id").agg(
        F.sum("paid").alias("billed"))
    forms = submissions.join(
        first_forms(submissions).join(bills, "client_id").select(F.col("first_id").alias("id"), "billed"), "id", "left")
    owed = matter_outstanding_balance(matters, payments)
    facts = reduce(DataFrame.unionByName, [
        _facts(forms, "form", "id", first_contact="form_filled_date", legacy_received="billed"),
        _facts(intakes, "intake", "id", first_contact="created_date"),
        _facts(owed, "matter", "matter_id", contract_value="contract_total", crm_received="paid"),
    ])
    kinds = {"forms": "form", "intakes": "intake", "matters": "matter"}
    return people.join(facts, ["record_type", "record_id"]).groupBy("cluster_id").agg(
        *[F.count_if(F.col("record_type") == kind).alias(column) for column, kind in kinds.items()],
        F.min("first_contact").alias("first_contact"),
        *[money_sum(c).alias(c) for c in ("contract_value", "crm_received", "legacy_received")],
    )


def client_lifetime_value_from(spark: SparkSession, d: str) -> DataFrame:
    return client_lifetime_value(
        loaders.table(spark, d, "submissions"), sync_intakes(loaders.intakes(spark, d)),
        synced_matters(spark, d), loaders.payments(spark, d),
        loaders.table(spark, d, "cases"), loaders.table(spark, d, "billing"))


# ---------------------------------------------------------------- contacts


CONTACTS = [
    ("record_type", "string"), ("record_id", "string"), ("trust", "int"), ("at", "timestamp_ntz"), ("number", "bigint"),
    ("full_name", "string"), ("email", "string"), ("phone", "string"), ("zip_code", "string"),
]


def _contacts(df: DataFrame, kind: str, record_id: str, trust: int, **values: str | Column) -> DataFrame:
    """One row per record of a kind with the contacts it names, cleaned; the most trusted kind has the highest number."""
    clean = {"full_name": F.trim, "email": normalize_email, "phone": normalized_phone, "zip_code": F.trim}
    known = {name: clean[name](value) if name in clean else F.col(value) for name, value in values.items()}
    return conform(df, {"record_type": F.lit(kind), "record_id": F.col(record_id), "trust": F.lit(trust)} | known, CONTACTS)


def client_directory(submissions: DataFrame, intakes: DataFrame, matters: DataFrame, people: DataFrame) -> DataFrame:
    """The best known name, email, phone and zip code of each client.

    Each is chosen on its own among the usable values: matters before leads, legacy client
    records and web forms, then the newest record, then the greatest id.  A legacy client
    record speaks for every client with a form that names it.
    """
    named = people.join(
        submissions.select(F.col("id").alias("form_id"), F.col("legacy_id_int").alias("id")), "id")
    contacts = reduce(DataFrame.unionByName, [
        _contacts(matters, "matter", "id", 4, at="open_date", full_name="client_full_name", email="client_email",
                  phone="client_phone_number"),
        _contacts(intakes, "intake", "id", 3, at="created_date", full_name="client_name", email="client_email",
                  phone="client_phone", zip_code="client_billing_postal_code"),
        _contacts(named, "form", "form_id", 2, number="id", full_name="full_name", email="email_or_alt_email",
                  phone="phone", zip_code="zip_mailing"),
        _contacts(submissions, "form", "id", 1, at="form_filled_date", number="id",
                  full_name=full_name("first_name", "last_name"), email="email", phone="phone_number", zip_code="zip_code"),
    ])

    def best(column: str) -> Column:
        ranked = F.struct("trust", "at", "number", "record_id", column)
        return F.max(F.when(F.col(column) != "", ranked))[column].alias(column)

    clusters = client_identity_resolution(submissions, intakes, matters)
    return clusters.join(contacts, ["record_type", "record_id"]).groupBy("cluster_id").agg(
        *[best(column) for column in ("full_name", "email", "phone", "zip_code")])


def client_directory_from(spark: SparkSession, d: str) -> DataFrame:
    return client_directory(
        loaders.table(spark, d, "submissions"), sync_intakes(loaders.intakes(spark, d)),
        synced_matters(spark, d), loaders.table(spark, d, "people"))


# ---------------------------------------------------------------- marketing sources


def first_sources(
    clusters: DataFrame, submissions: DataFrame, intakes: DataFrame, matters: DataFrame
) -> DataFrame:
    """(cluster_id, marketing_source) of each client's earliest record that names a source.

    Records without a time come last; of records at one time, forms go before leads and
    leads before matters, then the smallest id counts.
    """
    def naming(df: DataFrame, kind: str, order: int, at: str, number: Column) -> DataFrame:
        time = F.col(at).cast("timestamp_ntz")
        return df.where(F.col("marketing_source").isNotNull()).select(
            F.lit(kind).alias("record_type"), F.col("id").cast("string").alias("record_id"),
            F.struct(time.isNull().alias("undated"), time.alias("at"), F.lit(order).alias("order"),
                     number.cast("bigint").alias("number"), F.col("id").cast("string").alias("id"),
                     "marketing_source").alias("named"))

    records = reduce(DataFrame.unionByName, [
        naming(submissions, "form", 1, "form_filled_date", F.col("id")),
        naming(intakes, "intake", 2, "created_date", F.lit(None)),
        naming(matters, "matter", 3, "open_date", F.lit(None)),
    ])
    return clusters.join(records, ["record_type", "record_id"]).groupBy("cluster_id").agg(
        F.min("named")["marketing_source"].alias("marketing_source"))


def marketing_source_revenue(
    submissions: DataFrame, intakes: DataFrame, matters: DataFrame, payments: DataFrame,
    cases: DataFrame, billing: DataFrame,
) -> DataFrame:
    """Clients, contract value and money received per marketing source.

    A client counts for the source that first brought them, with everything they signed and
    paid since, so the totals over all sources are those of :func:`client_lifetime_value`.
    """
    clusters = client_identity_resolution(submissions, intakes, matters)
    values = client_lifetime_value(submissions, intakes, matters, payments, cases, billing, clusters)
    return values.join(first_sources(clusters, submissions, intakes, matters), "cluster_id", "left").groupBy(
        "marketing_source"
    ).agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("contract_value").cast(MONEY_TYPE).alias("contract_value"),
        F.sum(F.col("crm_received") + F.col("legacy_received")).cast(MONEY_TYPE).alias("received"),
    )


def marketing_source_revenue_from(spark: SparkSession, d: str) -> DataFrame:
    return marketing_source_revenue(
        loaders.table(spark, d, "submissions"), sync_intakes(loaders.intakes(spark, d)),
        synced_matters(spark, d), loaders.payments(spark, d),
        loaders.table(spark, d, "cases"), loaders.table(spark, d, "billing"))
