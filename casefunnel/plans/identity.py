"""Client identity resolution across web forms, CRM intakes and matters.

Records are linked by a shared normalized email, a shared usable phone
number, a form's stored CRM intake id (long or short form) and a matter's
intake id.  Contacts become nodes of their own, so a contact shared by
many records adds one edge per record instead of one per pair; clusters are
the connected components of that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.functions.columns import id15
from casefunnel.functions.contacts import normalize_email, normalized_phone
from casefunnel.operators.graph import connected_components
from casefunnel.plans import loaders
from casefunnel.plans.sync import sync_intakes, sync_matters
from casefunnel.session import materialize

# Contact nodes sort before record labels and never name a cluster.
CONTACT_PREFIX = "\u0001"


def _records(df: DataFrame, kind: str, id_col: str, email: str, phone: str,
             link: str | None = None) -> DataFrame:
    """One row per record: its label, normalized contacts and the intake id
    it points at (a form's stored CRM id or a matter's intake id)."""
    return df.select(
        F.lit(kind).alias("record_type"),
        F.col(id_col).cast("string").alias("record_id"),
        F.concat(F.lit(kind + ":"), F.col(id_col).cast("string")).alias("label"),
        normalize_email(email).alias("email"),
        normalized_phone(phone).alias("phone"),
        (F.col(link) if link else F.lit(None)).cast("string").alias("link"),
    )


def client_identity_resolution(
    submissions: DataFrame, intakes: DataFrame, matters: DataFrame
) -> DataFrame:
    """(record_type, record_id, cluster_id) for every form, intake and matter.

    The narrow record table is materialized once; edges and the final
    labels both read it, so each source (and each sync behind it) runs once.
    """
    recs = materialize(
        _records(submissions, "form", "id", "email", "phone_number", "crm_intake_id")
        .unionByName(_records(intakes, "intake", "id", "client_email", "client_phone"))
        .unionByName(_records(matters, "matter", "id", "client_email", "client_phone_number",
                              "intake_id"))
    )
    contact_edges = recs.where(F.col("email").isNotNull()).select(
        F.col("label").alias("a"), F.concat(F.lit(CONTACT_PREFIX + "e:"), "email").alias("b")
    ).unionByName(
        recs.where(F.col("phone").isNotNull()).select(
            F.col("label").alias("a"), F.concat(F.lit(CONTACT_PREFIX + "p:"), "phone").alias("b")
        )
    )
    ids = recs.where(F.col("record_type") == "intake").select(F.col("record_id").alias("intake_id"))
    forms = recs.where((F.col("record_type") == "form") & F.col("link").isNotNull())
    by_long = forms.join(ids, forms["link"] == ids["intake_id"])
    by_short = forms.join(ids, forms["link"] == id15(ids["intake_id"]))
    matter_links = recs.where((F.col("record_type") == "matter") & F.col("link").isNotNull()).join(
        ids, F.col("link") == F.col("intake_id"))
    id_edges = by_long.unionByName(by_short).unionByName(matter_links).select(
        F.col("label").alias("a"), F.concat(F.lit("intake:"), F.col("intake_id")).alias("b"))
    comp = connected_components(contact_edges.unionByName(id_edges))
    labelled = recs.select("record_type", "record_id", "label").join(
        comp.withColumnRenamed("node", "label"), "label", "left"
    ).withColumn("component", F.coalesce("component", "label"))
    names = labelled.groupBy("component").agg(F.min("label").alias("cluster_id"))
    return labelled.join(names, "component").select("record_type", "record_id", "cluster_id")


def client_identity_resolution_from(spark: SparkSession, d: str) -> DataFrame:
    return client_identity_resolution(
        loaders.table(spark, d, "submissions"),
        sync_intakes(loaders.intakes(spark, d)),
        sync_matters(loaders.matters(spark, d)),
    )
