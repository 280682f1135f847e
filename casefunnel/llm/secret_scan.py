"""Secrets in documents, separated into widely copied examples and live-looking credentials.

Everything runs as DataFrame expressions.  Spark returns the matches of a
pattern but not their places, so places are counted from the texts between the
matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefunnel.session import materialize
from casefunnel.sources.tables import read_table

#: Kind: (pattern, group that holds the secret, its least length), in order of precedence.
KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MATCHES = (
    "array<struct<kind:string,rank:int,number:int,gap:int,length:int,secret_length:int,secret:binary>>"
)
#: A word of 20 or more letters and digits with no keyword beside it.
BARE = "bare"
LEAST_BARE = 20
BARE_PATTERN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}"

def find_matches(text: Column, kind: str, pattern: str, group: int, rank: int) -> Column:
    """Non-overlapping matches from the left, in order: what lies before each, its length and its secret."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"),
    )
    matches = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part, number: F.struct(
            F.lit(kind).alias("kind"),
            F.lit(rank).alias("rank"),
            number.alias("number"),
            F.char_length(part["gap"]).alias("gap"),
            F.char_length(part["found"]).alias("length"),
            F.char_length(part["secret"]).alias("secret_length"),
            F.unhex(F.md5(part["secret"])).alias("secret"),
        ),
    )
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast(MATCHES))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def place_spans(matches: DataFrame) -> DataFrame:
    """Give the matches of each row their ``start`` and ``end``; drop short secrets, and bare words beside others.

    Places are running sums, so a text with very many matches costs no more for each of them.
    """
    in_text = Window.partitionBy("row", "rank").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(in_text).cast("int")
    least = F.lit(LEAST_BARE)
    for kind, (_, _, length) in KINDS.items():
        least = F.when(F.col("kind") == kind, length).otherwise(least)
    placed = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    placed = placed.where(F.col("secret_length") >= least)
    other, row = F.col("kind") != BARE, Window.partitionBy("row")
    before = F.max(F.when(other, F.col("end"))).over(row.orderBy("start"))
    after = F.min(F.when(other, F.col("start"))).over(row.orderBy(F.desc("start")))
    beside = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    return placed.withColumn("beside", beside).where(other | ~F.col("beside"))


def scan_secrets(
    docs: DataFrame,
    example_owners: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
) -> DataFrame:
    """Find secrets in every text and tell published examples from live credentials.

    Each secret is counted over the whole corpus: in how many distinct
    repositories it stands and how many distinct owners have it.  With
    ``example_owners`` or more it is an example, else it looks live.  Long words of
    letters and digits without any keyword are secrets only if one owner alone
    has them.

    Returns one row per document: the id, a count per kind, ``base`` and ``spans``
    (``kind:start:end`` in code points, without and with bare words), ``n_live``,
    ``n_example`` and ``n_repositories`` (the most that share one of its secrets).
    Null and empty texts hold nothing; a null owner or repository doesn't count;
    repeated rows are reported each.  Other columns are ignored.
    """
    text = F.col("text")
    docs = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
    )
    kinds = [(kind, pattern, group) for kind, (pattern, group, _) in KINDS.items()] + [(BARE, BARE_PATTERN, 0)]
    matches = [find_matches(text, *kind, rank) for rank, kind in enumerate(kinds)]
    found = materialize(
        docs.select("id", "repository", "owner", F.concat(*matches).alias("matches")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    each = materialize(
        place_spans(found.select("row", "repository", "owner", F.inline("matches"))).select(
            "row", "repository", "owner", "kind", "secret", F.struct("start", "rank", "end", "kind").alias("span")
        )
    )
    spread = each.groupBy("secret").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )
    example, base = F.col("owners") >= example_owners, F.col("kind") != BARE
    judged = (
        each.join(spread, "secret")
        .where(base | (F.col("owners") <= 1))
        .groupBy("row")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS),
            describe(F.array_sort(F.collect_list(F.when(base, F.col("span"))))).alias("base"),
            describe(F.array_sort(F.collect_list("span"))).alias("spans"),
            F.count_if(~example).alias("n_live"),
            F.count_if(example).alias("n_example"),
            F.max("repositories").alias("n_repositories"),
        )
    )
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("row", "id").join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base", "spans")),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example", "n_repositories")),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents, judged by how many sources share them."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).drop("base")
