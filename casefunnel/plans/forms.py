"""Web intake forms: names, contacts, offices, checks and reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel import params
from casefunnel.functions.columns import full_name, ntz_lit
from casefunnel.functions.contacts import normalize_email, valid_email, valid_phone, valid_zip
from casefunnel.operators.dedup import first_per_key
from casefunnel.plans import loaders


def _t(spark, d, name):
    return loaders.table(spark, d, name)


def full_name_strict(submissions: DataFrame) -> DataFrame:
    """First name, a space, last name, exactly as stored; NULL if a part is."""
    return submissions.select(
        F.col("id").alias("submission_id"), full_name("first_name", "last_name").alias("full_name")
    )


def full_name_strict_from(spark: SparkSession, d: str) -> DataFrame:
    return full_name_strict(_t(spark, d, "submissions"))


def earliest_submission_per_crm_id(submissions: DataFrame) -> DataFrame:
    """One form per stored CRM intake id: earliest filled, then lowest id."""
    return first_per_key(
        submissions.where(F.col("crm_intake_id").isNotNull()),
        ["crm_intake_id"],
        [F.col("form_filled_date").asc_nulls_last(), F.col("id").asc()],
    ).select("crm_intake_id", F.col("id").alias("submission_id"), "form_filled_date",
             "marketing_source")


def earliest_submission_per_crm_id_from(spark: SparkSession, d: str) -> DataFrame:
    return earliest_submission_per_crm_id(_t(spark, d, "submissions"))


def office_rule(code, when, openings=params.OFFICE_OPENINGS):
    """The office if it was open at ``when``, else the virtual office."""
    rule = None
    for office, opened in openings.items():
        cond = code == office
        if opened is not None:
            cond = cond & (when >= ntz_lit(opened))
        rule = F.when(cond, F.lit(office)) if rule is None else rule.when(cond, F.lit(office))
    return F.coalesce(rule.otherwise(F.lit(params.VIRTUAL_OFFICE)), F.lit(params.VIRTUAL_OFFICE))


def zip_offices(forms: DataFrame, office_zips: DataFrame, zip_col: str = "zip_code") -> DataFrame:
    """Forms with ``offices``, the office codes of all office-zip rows matching the
    stored zip or its first five characters; empty where none matches.

    The condition ``zip = a OR zip = b`` is rewritten as two equi-joins that read the
    forms once: office zips are grouped into one list of offices per zip (a table the size
    of the office-zip list), and the forms look up their full zip and, where it differs,
    their five-character zip.
    """
    code_type = office_zips.schema["office_code"].dataType.simpleString()
    offices = office_zips.groupBy("zip_code").agg(F.collect_list("office_code").alias("codes"))
    full = offices.select(F.col("zip_code").alias("_full_zip"), F.col("codes").alias("_full"))
    short = offices.select(F.col("zip_code").alias("_five_zip"), F.col("codes").alias("_five"))
    z = F.col(zip_col)
    five = F.substring(z, 1, 5)
    j = forms.join(full, z == F.col("_full_zip"), "left").join(
        short, F.when(five != z, five) == F.col("_five_zip"), "left")
    none = F.array().cast(f"array<{code_type}>")
    codes = F.concat(F.coalesce(F.col("_full"), none), F.coalesce(F.col("_five"), none))
    return j.withColumn("offices", codes).drop("_full_zip", "_full", "_five_zip", "_five")


def with_zip_offices(forms: DataFrame, office_zips: DataFrame, zip_col: str = "zip_code") -> DataFrame:
    """Forms with one row per matching office-zip row and its ``office_code``, and one row
    with a NULL ``office_code`` for a form that matches none."""
    return zip_offices(forms, office_zips, zip_col).withColumn(
        "office_code", F.explode_outer("offices")).drop("offices")


def assign_office(submissions: DataFrame, office_zips: DataFrame) -> DataFrame:
    """Office per form and matching office-zip row; no match gives VIRTUAL."""
    forms = submissions.select("id", "zip_code", "form_filled_date")
    return with_zip_offices(forms, office_zips).select(
        F.col("id").alias("submission_id"),
        office_rule(F.col("office_code"), F.col("form_filled_date")).alias("office_code"),
    )


def assign_office_from(spark: SparkSession, d: str) -> DataFrame:
    return assign_office(_t(spark, d, "submissions"), _t(spark, d, "office_zips"))


def duplicate_submissions_by_contact(submissions: DataFrame) -> DataFrame:
    """Normalized emails held by two or more forms, with the id range."""
    return (
        submissions.where(F.col("email").isNotNull())
        .groupBy(normalize_email("email").alias("email"))
        .agg(F.count(F.lit(1)).alias("forms"), F.min("id").alias("first_submission_id"),
             F.max("id").alias("last_submission_id"))
        .where(F.col("forms") >= 2)
    )


def duplicate_submissions_by_contact_from(spark: SparkSession, d: str) -> DataFrame:
    return duplicate_submissions_by_contact(_t(spark, d, "submissions"))


def submission_failures(submissions: DataFrame) -> DataFrame:
    """Every form with ``failures``: the names of its failed checks, sorted."""
    checks = [
        ("email", F.col("email").isNotNull() & ~valid_email("email")),
        ("phone", F.col("phone_number").isNotNull() & ~valid_phone("phone_number")),
        ("street_is_city", F.col("street_address").isNotNull()
         & F.coalesce(F.col("street_address") == F.col("city"), F.lit(False))),
        ("zip", F.col("zip_code").isNotNull() & ~valid_zip("zip_code")),
    ]
    failures = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(checks)]))
    return submissions.withColumn("failures", failures)


def validate_submissions(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(failed forms with their check names, passing forms unchanged)."""
    tagged = submission_failures(submissions)
    failed = tagged.where(F.size("failures") > 0).select(
        F.col("id").alias("submission_id"), "failures"
    )
    passing = tagged.where(F.size("failures") == 0).drop("failures")
    return failed, passing


def validate_submissions_from(spark: SparkSession, d: str) -> DataFrame:
    return validate_submissions(_t(spark, d, "submissions"))[0]


def approx_distinct_clients_per_source(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized emails per marketing source.

    HyperLogLog++ sketches merge map-side, so a source holding most forms
    costs one small sketch per task; ``rsd`` 0.01 keeps estimates well
    within 5% of the exact count.
    """
    return (
        submissions.where(F.col("email").isNotNull())
        .groupBy("marketing_source")
        .agg(F.approx_count_distinct(normalize_email("email"), rsd).cast("double").alias("clients"))
    )


def approx_distinct_clients_per_source_from(spark: SparkSession, d: str) -> DataFrame:
    return approx_distinct_clients_per_source(_t(spark, d, "submissions"))


# ---------------------------------------------------------------- reference SQL

FULL_NAME_STRICT_SQL = """
SELECT id AS submission_id, first_name || ' ' || last_name AS full_name FROM submissions
"""

EARLIEST_SUBMISSION_PER_CRM_ID_SQL = """
SELECT crm_intake_id, id AS submission_id, form_filled_date, marketing_source
FROM submissions WHERE crm_intake_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crm_intake_id
                           ORDER BY form_filled_date ASC NULLS LAST, id) = 1
"""

ASSIGN_OFFICE_SQL = """
WITH m AS (
  SELECT s.id AS submission_id, s.form_filled_date AS t, o.office_code
  FROM submissions s
  JOIN office_zips o ON o.zip_code = s.zip_code
       OR (o.zip_code = left(s.zip_code, 5) AND left(s.zip_code, 5) <> s.zip_code)
)
SELECT submission_id,
  CASE WHEN office_code = 'SAT' THEN 'SAT'
       WHEN office_code = 'HOU' AND t >= TIMESTAMP '2023-06-03' THEN 'HOU'
       WHEN office_code = 'DAL' AND t >= TIMESTAMP '2023-07-08' THEN 'DAL'
       WHEN office_code = 'ATX' AND t >= TIMESTAMP '2023-08-05' THEN 'ATX'
       WHEN office_code = 'MCTX' AND t >= TIMESTAMP '2023-11-10' THEN 'MCTX'
       WHEN office_code = 'PHX' AND t >= TIMESTAMP '2024-04-27' THEN 'PHX'
       ELSE 'VIRTUAL' END AS office_code
FROM m
UNION ALL
SELECT id, 'VIRTUAL' FROM submissions s
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.submission_id = s.id)
"""

DUPLICATE_SUBMISSIONS_BY_CONTACT_SQL = """
SELECT lower(trim(email)) AS email, count(*)::BIGINT AS forms,
       min(id) AS first_submission_id, max(id) AS last_submission_id
FROM submissions WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

VALIDATE_SUBMISSIONS_SQL = """
WITH c AS (
  SELECT id,
    regexp_replace(phone_number, '[^0-9]', '', 'g') AS d, email, phone_number, zip_code,
    street_address, city
  FROM submissions
),
n AS (
  SELECT *, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS p FROM c
),
f AS (
  SELECT id, list_filter([
    CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+') THEN 'email' END,
    CASE WHEN phone_number IS NOT NULL
          AND (length(p) <> 10 OR regexp_full_match(p, '0+')) THEN 'phone' END,
    CASE WHEN street_address IS NOT NULL AND street_address = city THEN 'street_is_city' END,
    CASE WHEN zip_code IS NOT NULL
          AND NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') THEN 'zip' END
  ], lambda x: x IS NOT NULL) AS failures
  FROM n
)
SELECT id AS submission_id, failures FROM f WHERE len(failures) > 0
"""
