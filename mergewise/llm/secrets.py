"""Find secrets in every historical version of a file, scanning each text once.

Contents are addressed by their SHA-256. The ledger is a table of scanned
(blob, rules version) pairs with their findings; only pairs that it lacks are
scanned, and findings are joined back to every path that holds the blob. A new
rules version makes all blobs unseen again.

Everything is DataFrame work. Positions come from the lengths of the gaps
between matches, so Spark's own regular expressions suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergewise.sources.storage import exists

RULES_VERSION = "3"
#: Kind, pattern, the group that holds the secret, its least length. Findings are ordered by this list.
RULES = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?s:.*?)(?:-----END [A-Z ]*PRIVATE KEY-----|\z)", 0, 1),
    ("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    ("chat", r"xox[abeoprs]-[A-Za-z0-9-]+", 0, 15),
)
KINDS = tuple(rule[0] for rule in RULES)
MASK = "[secret]"


def blob_id(text: str = "text") -> Column:
    """The address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _quick(pattern: str, least: int) -> str:
    """A pattern that occurs wherever ``pattern`` has a match of ``least`` characters, to pass over most texts."""
    return pattern[:-1] + f"{{{least},}}" if pattern.startswith("[") else pattern


def _matches(number: int, text: str) -> Column:
    """Array of one rule's matches in order: characters and bytes of the gap before each and of the match."""
    _, pattern, group, least = RULES[number]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    found = F.transform(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), secrets.alias("secret")),
        lambda m: F.struct(
            F.lit(number).alias("rule"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["hit"]).alias("chars"),
            F.octet_length(m["gap"]).alias("gap_bytes"),
            F.octet_length(m["hit"]).alias("bytes"),
            (F.length(m["secret"]) >= least).alias("counts"),
        ),
    )
    return F.when(F.col(text).rlike(_quick(pattern, least)), found)


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Findings of each (``blob``, ``text``), at least one row per blob: ``kind`` is null if it has none.

    ``start`` and ``end`` count code points, ``first`` and ``last`` UTF-8
    bytes, ends exclusive. ``covered`` is the end in bytes of what earlier
    findings of the blob cover.
    """
    none = F.array().cast("array<struct<rule:int,gap:int,chars:int,gap_bytes:int,bytes:int,counts:boolean>>")
    every = F.concat(*[F.coalesce(_matches(k, "text"), none) for k in range(len(RULES))])
    rows = blobs.select("blob", F.posexplode_outer(every).alias("nth", "m")).select("blob", "nth", "m.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumns(
        {"end": F.sum(F.col("gap") + F.col("chars")).over(so_far), "last": F.sum(F.col("gap_bytes") + F.col("bytes")).over(so_far)}
    )
    # A blob all of whose matches are too short keeps one row, too.
    own = Window.partitionBy("blob").orderBy(F.desc_nulls_last("counts"), F.col("end") - F.col("chars"), "rule")
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return (
        placed.withColumn("order", F.row_number().over(own))
        .withColumn("covered", F.coalesce(F.max("last").over(earlier), F.lit(0)))
        .where("counts or order = 1")
        .select(
            "blob",
            F.when(F.col("counts"), F.get(kinds, "rule")).alias("kind"),
            (F.col("end") - F.col("chars")).alias("start"),
            "end",
            (F.col("last") - F.col("bytes")).alias("first"),
            "last",
            "covered",
            "order",
            F.lit(RULES_VERSION).alias("rules"),
        )
    )


def update_ledger(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan the contents (``text``) that the ledger at path ``ledger`` lacks, then return it.

    New findings are added in one write, so a run that breaks off leaves the
    ledger as it was. Give one run at a time to a ledger.
    """
    spark = versions.sparkSession
    contents = versions.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if exists(spark, ledger):
        known = spark.read.parquet(ledger)
        contents = contents.join(known.where(F.col("rules") == RULES_VERSION).select("blob").distinct(), "blob", "left_anti")
    unseen = contents.groupBy("blob").agg(F.first("text").alias("text"))
    scan_blobs(unseen).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def findings(ledger: DataFrame) -> DataFrame:
    """(``blob``, ``spans``) of the blobs with findings under the current rules, by start and then kind."""
    span = F.struct("order", "kind", "start", "end", "first", "last", "covered")
    current = ledger.where((F.col("rules") == RULES_VERSION) & F.col("kind").isNotNull())
    return current.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """(``doc_id``, ``spans``) for every row of ``versions``, after bringing the ledger up to date.

    ``spans`` is empty where nothing was found. Rows with equal texts share one
    scan; repeated rows are repeated in the result.
    """
    found = findings(update_ledger(versions, ledger))
    paths = versions.select("doc_id", blob_id().alias("blob"))
    return paths.join(found, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")
    )


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``MASK``; other columns and rows stay.

    A private key is masked to its end line, or to the end of the text if that is missing.
    """
    found = findings(update_ledger(docs, ledger)).select("blob", "spans")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), blob_id().alias("blob"), F.encode("text", "UTF-8").alias("bytes"))
    masked = F.expr(
        f"""concat(
          array_join(transform(spans, s -> if(s.first >= s.covered,
            concat(decode(substring(bytes, int(s.covered) + 1, int(s.first - s.covered)), 'UTF-8'), '{MASK}'), '')), ''),
          decode(substring(bytes, int(array_max(spans.last)) + 1), 'UTF-8'))"""
    )
    text = F.when(F.col("spans").isNotNull(), masked).otherwise(F.col("doc.text"))
    joined = whole.join(found, "blob", "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
