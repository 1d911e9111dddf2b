"""Token counts by source, language and tokenizer version, kept up to date by batches of changes.

A batch inserts, revises or deletes documents. It is stored as signed rows: a
revised document first takes back what it counted for, then counts anew. The
totals are sums of each batch's signed totals, so no earlier text is read
again. A batch counts once its totals are complete; giving a committed batch
again changes nothing, and one that broke off is done over.

Signed rows are stored in buckets by document id, and a batch reads only the
buckets of its own ids. A tokenizer's version is a digest of its definition:
counts of different versions stand side by side and never mix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewise.llm.arrow import map_batches, texts
from mergewise.llm.tokens import encoder_of
from mergewise.sources.storage import exists, list_names

GROUP = ["source", "lang", "tokenizer", "version"]
TOTALS = "source string, lang string, tokenizer string, version string, documents long, tokens long"
ROWS = f"doc_id long, {TOTALS}, bucket int"
BUCKETS = 64


def _count(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(definition.value)
    for batch in batches:
        tokens = pa.array([len(encoder.encode(t)) // 4 for t in texts(batch["text"])], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "source", "lang")), tokens], ["doc_id", "source", "lang", "tokens"])


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """(``doc_id``, ``source``, ``lang``, ``tokens``) of each document; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return map_batches(
        docs.select("doc_id", "source", "lang", "text"), partial(_count, definition=shared),
        "doc_id long, source string, lang string, tokens long",
    )


def tokenizer_version(definition: str) -> str:
    """Short digest that tells versions of a tokenizer's definition apart."""
    return hashlib.sha256(definition.encode()).hexdigest()[:12]


def _committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """Rows of ``table`` of all batches whose totals are complete."""
    names = [n for n in list_names(spark, f"{store}/totals") if exists(spark, f"{store}/totals/{n}/_SUCCESS")]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/{table}").parquet(*[f"{store}/{table}/{n}" for n in names])


def stored_rows(spark: SparkSession, store: str, ids: DataFrame) -> DataFrame:
    """Signed rows of the documents in ``ids`` (distinct ``doc_id``), read from their buckets alone."""
    rows = _committed(spark, store, "rows", ROWS)
    buckets = [r[0] for r in ids.select(_bucket()).distinct().collect()]
    same = rows["doc_id"].eqNullSafe(ids["doc_id"])
    return rows.where(F.col("bucket").isin(buckets)).join(ids, same, "left_semi")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def apply_batch(changes: DataFrame, store: str, batch: str, definition: str, tokenizer: str) -> None:
    """Commit ``changes`` to the store at path ``store`` under the name ``batch``.

    ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and, if any
    document is to be deleted, a boolean ``deleted``. A document that the store
    knows is revised, another is inserted; deleting an unknown one does
    nothing. Rows that repeat a ``doc_id`` within a batch all count. All rows
    without an id are one document: a later batch with such a row replaces or
    deletes them together. Give one batch at a time to a store; a batch's name
    becomes part of a folder's name.
    """
    spark = changes.sparkSession
    folder = f"batch={batch}"
    if exists(spark, f"{store}/totals/{folder}/_SUCCESS"):
        return
    version = tokenizer_version(definition)
    kept = changes.where(~F.coalesce("deleted", F.lit(False))) if "deleted" in changes.columns else changes
    signed = count_tokens(kept, definition).withColumns(
        {"tokenizer": F.lit(tokenizer), "version": F.lit(version), "documents": F.lit(1).cast("long")}
    )
    if list_names(spark, f"{store}/totals"):
        known = stored_rows(spark, store, changes.select("doc_id").distinct())
        current = (
            known.where((F.col("tokenizer") == tokenizer) & (F.col("version") == version))
            .groupBy("doc_id", *GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0")
        )
        signed = signed.unionByName(current.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")}))
    # Rebalancing gathers each bucket in few files and splits one that a single id fills.
    signed.withColumn("bucket", _bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{store}/rows/{folder}"
    )
    rows = spark.read.schema(ROWS).parquet(f"{store}/rows/{folder}")
    sums = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{store}/totals/{folder}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` by source, language and tokenizer version; null groups are kept as null."""
    sums = _committed(spark, store, "totals", TOTALS).groupBy(*GROUP)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
