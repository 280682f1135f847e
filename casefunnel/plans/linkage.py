"""Finding a CRM lead's record in the legacy system, where no id links them.

Probabilistic record linkage after Fellegi and Sunter.  Leads and people that share an
email, a phone or a name with a zip code are compared field by field.  How telling an
agreement is follows from the data: how often it happens by chance comes from the value
frequencies of both tables, how often it holds for the same person from expectation
maximisation over the counts of agreement patterns.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.functions.contacts import normalize_email, normalized_phone, valid_email
from casefunnel.operators.dedup import first_per_key, latest_extract
from casefunnel.plans import loaders
from casefunnel.session import materialize

FIELDS = ["email", "phone", "name", "zip"]
#: What two records must share to be compared at all.
BLOCKS = [["email"], ["phone"], ["name", "zip"]]
#: A value that more people than this share tells nobody apart, such as a made-up email address.
MOST_SHARING = 20
ROUNDS = 100


def _identity(email: str, phone: str, name: str, zip_code: str) -> list[Column]:
    email, words = normalize_email(email), F.lower(F.regexp_replace(F.trim(name), r"\s+", " "))
    return [
        F.when(valid_email(email), email).alias("email"),
        normalized_phone(phone).alias("phone"),
        F.when(words != "", words).alias("name"),
        F.regexp_extract(F.trim(zip_code), "^[0-9]{5}", 0).alias("zip"),
    ]


def lead_identities(intakes: DataFrame) -> DataFrame:
    """(id, email, phone, name, zip) of each lead in its latest extract."""
    return latest_extract(intakes).select("id", *_identity("client.email", "phone", "client_name", "client.postal_code"))


def person_identities(people: DataFrame) -> DataFrame:
    return people.select("id", *_identity("email_or_alt_email", "phone", "full_name", "zip_mailing"))


def candidate_pairs(leads: DataFrame, people: DataFrame, most_sharing: int = MOST_SHARING) -> DataFrame:
    """(lead, person) structs that share a block; blocks of too many people are no evidence."""
    found = []
    for block in BLOCKS:
        telling = people.groupBy(*block).count().where(F.col("count") <= most_sharing)
        own = people.join(telling, block, "left_semi").select(*block, F.struct("id", *FIELDS).alias("person"))
        found.append(leads.select(*block, F.struct("id", *FIELDS).alias("lead")).join(own, block).select("lead", "person"))
    return reduce(DataFrame.unionByName, found).dropDuplicates()


def chance_agreement(leads: DataFrame, people: DataFrame) -> list[float]:
    """For each field, how often a lead and a person taken at random agree in it."""
    found = []
    for field in FIELDS:
        counts = [df.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias(n))
                  for df, n in ((leads, "a"), (people, "b"))]
        both = counts[0].join(counts[1], field, "full_outer").agg(
            F.sum(F.col("a").cast("double") * F.col("b")), F.sum("a"), F.sum("b")).first()
        found.append((both[0] or 0.0) / max((both[1] or 0) * (both[2] or 0), 1))
    return found


def learn_agreement(patterns: np.ndarray, times: np.ndarray, chance: np.ndarray, pairs: float) -> tuple[np.ndarray, float]:
    """(how often each field agrees for the same person, share of such pairs) by expectation maximisation.

    ``patterns`` has 1 for agreement, 0 for disagreement and -1 where a side has no value;
    ``pairs`` counts all pairs of a lead and a person, compared or not.
    """
    same, share = np.full(len(chance), 0.9), times.sum() / pairs / 2
    for _ in range(ROUNDS):
        sure = times * match_probability(patterns, same, chance, share)
        share = sure.sum() / pairs
        known = [(sure * (patterns[:, k] >= 0)).sum() for k in range(len(chance))]
        agreed = [(sure * (patterns[:, k] == 1)).sum() for k in range(len(chance))]
        same = np.clip((np.array(agreed) + 1) / (np.array(known) + 2), 1e-3, 1 - 1e-3)
    return same, share


def match_probability(patterns: np.ndarray, same: np.ndarray, chance: np.ndarray, share: float) -> np.ndarray:
    agree, differ = np.log(same / chance), np.log((1 - same) / (1 - chance))
    weight = np.where(patterns == 1, agree, np.where(patterns == 0, differ, 0)).sum(axis=1)
    return 1 / (1 + np.exp(-weight) * (1 - share) / share)


def match_legacy_clients(intakes: DataFrame, people: DataFrame) -> DataFrame:
    """(intake_id, person_id, probability): the person each lead most probably is.

    A lead without anybody more likely than not has NULLs.  Of equally likely people
    the one with the smallest id is taken; several leads may share a person.
    """
    spark = intakes.sparkSession
    leads, people = materialize(lead_identities(intakes)), materialize(person_identities(people))
    agreement = [
        F.when(F.col(f"lead.{field}") == F.col(f"person.{field}"), 1).when(
            F.col(f"lead.{field}").isNull() | F.col(f"person.{field}").isNull(), -1).otherwise(0).alias(field)
        for field in FIELDS
    ]
    pairs = materialize(candidate_pairs(leads, people).select(
        F.col("lead.id").alias("intake_id"), F.col("person.id").alias("person_id"), *agreement))
    counts = pairs.groupBy(*FIELDS).count().collect()  # three values per field, so 81 rows at most
    likely = pairs.select("intake_id", "person_id", F.lit(0.0).alias("probability")).limit(0)
    if counts:
        table = np.array(counts, dtype=np.float64)
        chance = np.clip(chance_agreement(leads, people), 1e-12, 1 - 1e-6)
        same, share = learn_agreement(table[:, :-1], table[:, -1], chance, float(leads.count()) * people.count())
        sure = match_probability(table[:, :-1], same, chance, share)
        known = spark.createDataFrame(
            [(*map(int, row[:-1]), float(p)) for row, p in zip(counts, sure)], ", ".join(f"{f} int" for f in FIELDS) + ", probability double")
        likely = pairs.join(F.broadcast(known), FIELDS).where("probability > 0.5")
    best = first_per_key(likely, ["intake_id"], [F.col("probability").desc(), F.col("person_id").asc()])
    return leads.select(F.col("id").alias("intake_id")).join(
        best.select("intake_id", "person_id", "probability"), "intake_id", "left")


def linkage_quality(matches: DataFrame, matters: DataFrame) -> dict[str, float | int]:
    """How matches compare with leads whose person is known from the matter they became.

    ``precision`` is the share of their matches that name the true person, ``recall`` the
    share of those with a true person that are matched to it.
    """
    known = latest_extract(matters).where(F.col("client").isNotNull() & F.col("intake_id").isNotNull()).select(
        "intake_id", F.col("client.legacy_id").try_cast("bigint").alias("true_id")).dropDuplicates(["intake_id"])
    right = F.col("person_id") == F.col("true_id")
    row = matches.join(known, "intake_id").agg(
        F.count(F.lit(1)).alias("known"), F.count("true_id").alias("people"), F.count("person_id").alias("matched"),
        F.count_if(right).alias("right")).first()
    return {"known": row["known"], "precision": row["right"] / max(row["matched"], 1), "recall": row["right"] / max(row["people"], 1)}


def match_legacy_clients_from(spark: SparkSession, d: str) -> DataFrame:
    return match_legacy_clients(loaders.intakes(spark, d), loaders.table(spark, d, "people"))
