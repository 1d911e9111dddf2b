"""Pack tokenized documents into sequences of a fixed length.

Shortest-pack-first over the length histogram: documents are cut into full
sequences and a rest; the rests' lengths are placed from the longest to the
shortest, each into the pack that is shortest so far. Only counts of equal
packing patterns are kept, so the plan depends on the number of distinct
lengths, not on the number of documents. Pieces then find their place in the
patterns by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergewise.llm.arrow import map_batches
from mergewise.llm.tokens import END_ID, encoded
from mergewise.session import run_folder

SEQUENCE = 2048
BATCH_IDS = 1_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, nth long"
SLOTS = "length long, first_rank long, end_rank long, first_sequence long, offset long"


def pack_histogram(counts: Mapping[int, int], room: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, number of sequences) from the number of pieces of each length."""
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], number: int, left: int) -> None:
        if number:
            if not open_packs[left]:
                heapq.heappush(rooms, -left)
            open_packs[left].append((pattern, number))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            while rooms and not open_packs[-rooms[0]]:
                heapq.heappop(rooms)
            if rooms and -rooms[0] >= length:
                left = -rooms[0]
                pattern, number = open_packs[left].pop()
                each = min(left // length, max(1, n // number))
                used = min(number, n // each)
                put(pattern, number - used, left)
                put(pattern + (length,) * each, used, left - each * length)
                n -= used * each
            else:
                each = min(room // length, n)
                put((length,) * each, n // each, room - each * length)
                n %= each
    return [pack for packs in open_packs.values() for pack in packs]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows of ``SLOTS``: which ranks of a length go to which sequences, and where in them."""
    rows, ranks, sequence = [], Counter(), 0
    for pattern, number in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], ranks[length] + number, sequence, offset))
            ranks[length] += number
            offset += length
        sequence += number
    return rows


def _as_bytes(ids: bytes, width: int) -> bytes:
    """Ids of four bytes each as ids of ``width`` bytes."""
    if width == 4:
        return ids
    values = np.frombuffer(ids, "<u4")
    if values.max(initial=0) >= 1 << 8 * width:
        raise ValueError(f"the tokenizer has ids that don't fit {width} bytes")
    return values.astype(f"<u{width}").tobytes()


def _cut(batches: Iterator[pa.RecordBatch], definition, end_id: int, size: int, width: int) -> Iterator[pa.RecordBatch]:
    task, seen, rows, held = TaskContext.get().partitionId(), Counter(), [], 0
    names, types = [x.split()[0] for x in PIECES.split(", ")], [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int64()]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for doc, ids in encoded(batches, definition.value, end_id):
        total = len(ids) // 4
        for start in range(0, total, size):
            part = ids[4 * start : 4 * (start + size)]
            length = len(part) // 4
            rows.append((doc, start, length, total, _as_bytes(part, width), task, seen[length]))
            seen[length] += 1
            held += length
        if held > BATCH_IDS:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def cut_documents(
    docs: DataFrame, definition: str, size: int = SEQUENCE, end_id: int = END_ID, width: int = 4
) -> DataFrame:
    """Tokenize ``docs`` and store them as pieces of at most ``size`` ids.

    ``ids`` are little-endian unsigned integers of ``width`` bytes; 2 are enough
    for vocabularies of up to 65,536 ids and halve what is stored and moved.

    ``task`` and ``nth`` say which piece of its length a row is within the task
    that wrote it; they are stored, so a lost executor can't change them. A
    null text counts as empty and is left with its end id.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "pieces")
    cut = partial(_cut, definition=spark.sparkContext.broadcast(definition), end_id=end_id, size=size, width=width)
    map_batches(docs.select("doc_id", "text"), cut, PIECES).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(PIECES).parquet(path)


def place(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces made by ``cut_documents``.

    Other columns are carried along, so leave out ``ids`` where they aren't
    needed. The lengths of a sequence's pieces add up to ``size`` at most.
    """
    spark = pieces.sparkSession
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(slots(pack_histogram(counts, size)), SLOTS)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("before"))
    # The plan has a few rows for each distinct length, whatever the number of pieces.
    at = F.broadcast(plan.withColumnRenamed("length", "slot_length"))
    found = (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    return (
        ranked.join(at, found)
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .drop("slot_length", "first_rank", "end_rank", "first_sequence", "before", "rank", "task", "nth")
    )


def sequences(placed: DataFrame) -> DataFrame:
    """(``sequence_id``, ``n_tokens``, ``doc_ids``, ``starts``, ``ids``): whole sequences from placed pieces with their ids, as wide as in the pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.start").alias("starts"),
        F.aggregate("parts.ids", F.lit(b""), lambda done, part: F.concat(done, part)).alias("ids"),
    )
