"""Near duplicates by SimHash fingerprints.

A text's words are cut at ASCII white space after A-Z are lower-cased; every
run of ``shingle`` words is hashed with XXH64, and a fingerprint bit is set if
it is set in over half of the hashes. Fingerprints link when at most
``distance`` bits differ.

Fingerprints are cut into the fewest segments such that one of them differs by
at most one bit (two segments for three bits). Each segment is indexed under
all variants with one bit blanked out, so segments one bit apart share a
variant; equal variants are brought together and every pair is verified on all
64 bits. Equal fingerprints are reduced to one before the index is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.llm.arrow import map_batches, texts, whole_runs
from mergewise.llm.blocks import meet_in_blocks
from mergewise.llm.components import connected_components, stars
from mergewise.session import materialize, run_folder

SHINGLE = 3
DISTANCE = 3
_CHUNK = 100_000


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = [b" ".join(words)] if len(words) <= shingle else None
    count = 1 if joined else len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        part = joined or [b" ".join(w) for w in zip(*(words[at + k : min(at + _CHUNK, count) + k] for k in range(shingle)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t, shingle) for t in texts(batch["text"])], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(``doc_id``, ``bits``): each document's fingerprint as a signed long; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), partial(_fingerprints, shingle=shingle), f"doc_id {kind}, bits long")


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments one of which has at most one differing bit."""
    count = distance // 2 + 1
    edges = [64 * k // count for k in range(count + 1)]
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def variants(bits: str, distance: int):
    """Array of index keys of a fingerprint: for each segment, its value with each of its bits blanked out."""
    keys = []
    for first, width in segments(distance):
        segment = F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        for bit in range(width):
            blank = segment.bitwiseAND(F.lit(~(1 << bit) if bit < 63 else (1 << 63) - 1))
            keys.append(F.xxhash64(F.lit(first + bit), blank))
    return F.array(*keys)


def _close_pairs(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for table in whole_runs(batches, ["key", "lo", "hi"]):
        key, lo, hi, mine = (table[c].to_numpy() for c in ("key", "lo", "hi", "mine"))
        bits = table["bits"].to_numpy().view(np.uint64)
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])
        run = np.cumsum(new)
        at, step, found = np.arange(len(key)), 1, []
        while True:
            at = at[: np.searchsorted(at, len(key) - step)]
            at = at[run[at] == run[at + step]]
            if not len(at):
                break
            wanted = at[(lo[at] == hi[at]) | (mine[at] != mine[at + step])]
            near = wanted[np.bitwise_count(bits[wanted] ^ bits[wanted + step]) <= distance]
            if len(near):
                found.append(np.stack([bits[near], bits[near + step]]))
            step += 1
        if found:
            a, b = stars(*np.concatenate(found, axis=1).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(``doc_id``, ``bits``, ``component_id``) for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words have fingerprint 0 and link like any other. Repeated
    ``doc_id`` values keep their rows; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    members = distinct.select("bits", F.explode(variants("bits", distance)).alias("key"))
    links = map_batches(meet_in_blocks(members, "key", "bits"), partial(_close_pairs, distance=distance), "a long, b long")
    groups = connected_components(links, "a", "b")
    grouped = distinct.join(groups, distinct["bits"] == groups["id"], "left").select(
        "bits", "first_id", F.coalesce("component_id", "bits").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.select("bits", "root").join(smallest, "root").select("bits", "component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def _told_apart(docs: DataFrame) -> DataFrame:
    """(``row``, ``doc``): each row of ``docs`` with a value of its own, the same in every later scan.

    Rows read from Parquet files have their file and place in it. Others are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select(F.struct(place["file_path"], place["row_index"]).alias("row"), F.struct(*docs.columns).alias("doc"))
    except AnalysisException:
        path = run_folder(docs.sparkSession, "near-duplicates")
        docs.write.parquet(path)
        return _told_apart(docs.sparkSession.read.parquet(path))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest ``doc_id``, nulls last.

    Rows with the same ``doc_id``, or without one, are told apart by their place in their files.
    """
    rows = _told_apart(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(place.alias("doc_id"), F.col("doc.text").alias("text")), shingle, distance)
    dropped = found.where("doc_id.row != component_id.row").select("doc_id.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
