"""Token files: ids of all documents in document order, entropy-coded in blocks.

Ids are coded by a range asymmetric numeral system with one static frequency
table for the whole corpus. A block codes its ids in interleaved lanes: step t
handles ids t * lanes to (t + 1) * lanes at once, each lane with a 64-bit state
that takes in or gives out 32-bit words. Blocks don't depend on each other. Inside
a block, the states are kept at regular steps (checkpoints), from where decoding
can start as well, and a CRC-32 guards the words.

A store is a folder with two Parquet tables, so any Spark file system can hold
it: ``frequencies`` and ``blocks``, whose rows are the coded blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergewise.llm.arrow import map_batches
from mergewise.llm.tokens import END_ID, encoded
from mergewise.session import run_folder

BITS = 20
LANES = 4096
BLOCK_IDS = 1 << 20
CHECKPOINT_STEPS = 64
_PLAIN = "part int, before long, doc_ids array<long>, lengths array<long>, ids binary"
_CODED = (
    "part int, before long, doc_ids array<long>, lengths array<long>, n_ids long, lanes int, "
    "states binary, places array<long>, words binary, checksum long"
)
_WORD = np.uint64(32)


class Frequencies:
    """A static frequency table scaled to 2 ** ``BITS``; every id that occurs keeps a share."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        ids, counts = ids[order], counts[order].astype(np.float64)
        total = (1 << BITS) - 1
        if len(ids) > total:
            raise ValueError(f"more than {total} different ids")
        share = np.maximum(1, np.floor(counts / counts.sum() * (total - len(ids)))).astype(np.int64)
        if len(ids):
            share[np.argmax(share)] += total - share.sum()
        self.ids = ids
        self.share = share.astype(np.uint64)
        self.start = np.r_[0, np.cumsum(share)[:-1]].astype(np.uint64)
        # The narrowest types keep both look-up tables in the processor's cache.
        kind = np.uint16 if len(ids) <= 1 << 16 else np.uint32
        self.slot = np.repeat(np.arange(len(ids), dtype=kind), share)
        self.symbol = np.zeros(ids[-1] + 1 if len(ids) else 0, kind)
        self.symbol[ids] = np.arange(len(ids))

    @staticmethod
    @lru_cache(maxsize=1)
    def load(table: bytes) -> Frequencies:
        """From pairs of id and count as little-endian longs."""
        ids, counts = np.frombuffer(table, "<i8").reshape(-1, 2).T
        return Frequencies(ids, counts)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[int, bytes, list[int], bytes]:
    """(lanes, states at the checkpoints, place of each in the words, words)."""
    symbols = table.symbol[ids]
    lanes = min(LANES, max(1, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, 1 << 32, np.uint64)
    share, start = table.share[symbols], table.start[symbols]
    limit = share << np.uint64(64 - BITS)
    bits, low = np.uint64(BITS), np.uint64(0xFFFFFFFF)
    words, states, sizes = [], [], []
    for step in range(steps - 1, -1, -1):
        at = slice(step * lanes, (step + 1) * lanes)
        f = share[at]
        x = state[: len(f)]
        full = x >= limit[at]
        words.append((x[full] & low).astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        state[: len(f)] = (whole << bits) + (x - whole * f) + start[at]
        sizes.append(len(words[-1]))
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.astype("<u8").tobytes())
    before = np.r_[0, np.cumsum(sizes[::-1])]
    return lanes, b"".join(states[::-1]), before[:-1:CHECKPOINT_STEPS].tolist(), b"".join(w.tobytes() for w in words[::-1])


def decode_block(
    n_ids: int, lanes: int, states: bytes, places: list[int], words: bytes, table: Frequencies, first: int = 0, last: int | None = None
) -> np.ndarray:
    """The ids of a block from checkpoint ``first`` up to checkpoint ``last``."""
    steps = -(-n_ids // lanes)
    begin, end = first * CHECKPOINT_STEPS, steps if last is None else min(steps, last * CHECKPOINT_STEPS)
    if begin >= end:
        return table.ids[:0]
    state = np.frombuffer(states, "<u8", lanes, first * lanes * 8).copy()
    stream, at = np.frombuffer(words, "<u4").astype(np.uint64), places[first]
    out = np.empty(min(n_ids, end * lanes) - begin * lanes, table.slot.dtype)
    bits, mask, least = np.uint64(BITS), np.uint64((1 << BITS) - 1), np.uint64(1 << 32)
    for step in range(begin, end):
        place = (step - begin) * lanes
        x = state[: min(lanes, n_ids - step * lanes)]
        rest = x & mask
        symbol = table.slot[rest]
        out[place : place + len(x)] = symbol
        x = table.share[symbol] * (x >> bits) + rest - table.start[symbol]
        low = np.flatnonzero(x < least)
        x[low] = (x[low] << _WORD) | stream[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
    return table.ids[out]


def _tokenize(batches: Iterator[pa.RecordBatch], definition, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of consecutive documents, put together to blocks; a document is never cut."""
    part, before = TaskContext.get().partitionId(), 0
    docs, parts, size = [], [], 0

    def block() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        narrow = ids.astype("<u2") if ids.max() < 1 << 16 else ids
        columns = [[part], [before], [docs], [[len(p) // 4 for p in parts]], [bytes([narrow.itemsize]) + narrow.tobytes()]]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _PLAIN.split(", ")])

    for doc, ids in encoded(batches, definition.value, end_id):
        docs.append(doc)
        parts.append(ids)
        size += len(ids) // 4
        if size >= BLOCK_IDS:
            yield block()
            docs, parts, size, before = [], [], 0, before + size
    if docs:
        yield block()


def _plain_ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for stored in batch["ids"].to_pylist():
            own = np.bincount(_plain_ids(stored), minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])


def _encode(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    frequencies = Frequencies.load(table.value)
    for batch in batches:
        for row in range(batch.num_rows):
            ids = _plain_ids(batch["ids"][row].as_py())
            lanes, states, places, words = encode_block(ids, frequencies)
            kept = [batch[c].slice(row, 1) for c in ("part", "before", "doc_ids", "lengths")]
            new = [
                pa.array([len(ids)], pa.int64()), pa.array([lanes], pa.int32()), pa.array([states], pa.binary()),
                pa.array([places], pa.list_(pa.int64())), pa.array([words], pa.binary()), pa.array([zlib.crc32(words)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays([*kept, *new], [c.split()[0] for c in _CODED.split(", ")])


def _decode(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    frequencies = Frequencies.load(table.value)
    for batch in batches:
        for row in batch.to_pylist():
            if zlib.crc32(row["words"]) != row["checksum"]:
                raise ValueError(f"damaged block: part {row['part']}, ids from {row['before']}")
            ids = decode_block(row["n_ids"], row["lanes"], row["states"], row["places"], row["words"], frequencies).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = np.r_[0, ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(starts + row["before"]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                ["doc_id", "part", "at", "ids"],
            )


def _table_bytes(frequencies: DataFrame) -> bytes:
    """The frequency table, one row per id of the tokenizer at most."""
    return np.array([[r["id"], r["n"]] for r in frequencies.collect()], "<i8").tobytes()


def write_store(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` in ascending ``doc_id`` order as a token store at ``path``.

    Each text (null: empty) is followed by ``end_id``. Texts are tokenized
    once; their ids wait in a table of their own until the frequencies of the
    whole corpus are known.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    plain = run_folder(spark, "token-ids")
    map_batches(ordered, partial(_tokenize, definition=shared, end_id=end_id), _PLAIN).write.parquet(plain)
    blocks = spark.read.schema(_PLAIN).parquet(plain)
    counts = map_batches(blocks.select("ids"), _count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_table_bytes(spark.read.parquet(f"{path}/frequencies")))
    map_batches(blocks, partial(_encode, table=table), _CODED).write.option("compression", "none").parquet(f"{path}/blocks")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``ids``) of every document in the store.

    ``start`` is the number of ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit. A damaged block raises an error.
    """
    blocks = spark.read.schema(_CODED).parquet(f"{path}/blocks")
    table = spark.sparkContext.broadcast(_table_bytes(spark.read.parquet(f"{path}/frequencies")))
    docs = map_batches(blocks, partial(_decode, table=table), "doc_id long, part int, at long, ids binary")
    # One row for each task that wrote the store.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return docs.join(F.broadcast(offsets), "part").select("doc_id", (F.col("earlier") + F.col("at")).alias("start"), "ids")
