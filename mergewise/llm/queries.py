"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewise.llm import language, licenses, packing, pieces, pivots, quality, secrets, simhash, tiling, token_rollups, token_store
from mergewise.llm.tokens import tokenizer_file
from mergewise.session import run_folder
from mergewise.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document; one fold of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = quality.score_quality(docs, labels.where(_fold(5) != 0))
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    pieces = packing.cut_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and positions by kind."""
    found = secrets.scan_versions(read_table(spark, root, "documents"), run_folder(spark, "secret-ledger"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    general = secrets.KINDS[:3]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in general]
    return found.select("doc_id", *counts, F.sha2(listed(of(*general)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, whole or reordered."""
    return tiling.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = language.fit(docs.where(_fold(4) != 2))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source and language after loading the documents into a new store."""
    store = run_folder(spark, "token-totals")
    definition = tokenizer_file("byte_bpe_50k.json")
    token_rollups.apply_batch(read_table(spark, root, "documents"), store, "load", definition, "byte_bpe_50k")
    return token_rollups.totals(spark, store)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document's ids as read back from a compressed token store."""
    path = run_folder(spark, "token-store")
    token_store.write_store(read_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_store.read_store(spark, path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and wordings in every document."""
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    places = F.coalesce("places", F.array().cast(found.schema["places"].dataType))
    general = F.filter(places, lambda p: p["general"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")

    starts = F.transform(general, lambda p: p["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(general).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(general).alias("base_labels"),
        labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those of its label."""
    found = pivots.near_duplicate_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they give back."""
    model = pieces.model_file("piece_bpe_32k.model")
    found = pieces.encode_texts(read_table(spark, root, "documents"), model, decode=True)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
