"""Mine hard negatives by branch and bound over vertically stored vectors.

For an anchor, its positives are the nearest rows of its own label; a hard
negative is a row of another label that scores almost as high as a positive.
Scores are inner products of vectors rounded to whole steps, so they are exact.

A block of rows is held dimension by dimension. Each anchor reads the
dimensions in the order of its own largest components. After every few of them
the least and most that the remaining ones can still add, known from each
dimension's extremes, bound every row's score; rows that can't reach the
wanted places any more leave the candidate set, and the few that stay get their
exact scores.

Anchors are a stated set of queries. They and the rows are dealt into blocks of
bounded size, and each pair of an anchor block and a row block is one unit of
work that returns only a few candidates for each anchor.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergewise.llm.arrow import matrix
from mergewise.session import materialize, ship_package

STEPS = 256
#: Numbers in a block of rows, and in a block of anchors.
BLOCK_NUMBERS = 4_000_000
#: Dimensions read between two looks at the bounds.
STRIDE = 8
FOUND = "anchor long, place int, vec_id long, score long"


class Columns:
    """A block of vectors held by dimension, with each dimension's extremes."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        # Sums below 2^53 are exact as floating-point numbers, which are faster.
        largest = float(np.abs(vectors).max(initial=0)) ** 2 * max(len(self.values), 1)
        self.kind = np.float64 if largest < 2**52 else np.int64
        self.values = self.values.astype(self.kind, copy=False)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]], wanted: int):
        """(row, score) of all rows that can be among the best ``wanted`` of a window.

        A window is the least and the most score that count. Rows are taken
        from the candidates ``rows``; some that are returned may miss.
        """
        anchor = anchor.astype(self.kind)
        order = np.argsort(-np.abs(anchor), kind="stable")
        low, high = anchor * self.least, anchor * self.most
        rest = [np.append(np.cumsum(f(low, high)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum)]
        score = np.zeros(len(rows), self.kind)
        for at in range(0, len(order), STRIDE):
            now = order[at : at + STRIDE]
            score = score + anchor[now] @ self.values[now[:, None], rows]
            least, most = (score + part[min(at + STRIDE, len(order))] for part in rest)
            stay = np.zeros(len(rows), bool)
            for floor, ceiling in windows:
                possible = (most >= floor) & (least <= ceiling)
                sure = least[(least >= floor) & (most <= ceiling)]
                if len(sure) >= wanted:
                    possible &= most >= np.partition(sure, -wanted)[-wanted]
                stay |= possible
            rows, score = rows[stay], score[stay]
            if not len(rows):
                break
        return rows, score.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:wanted]


def _search(anchors: pa.Table, rows: pa.Table, width: int, wanted: int, percent: int | None) -> pa.Table:
    found = []
    if anchors.num_rows and rows.num_rows:
        block = Columns(matrix(rows["vector"].combine_chunks(), width, "int64"))
        number, ids, labels = (rows[c].to_numpy() for c in ("row", "vec_id", "label"))
        every = np.arange(len(ids))
        vectors = matrix(anchors["vector"].combine_chunks(), width, "int64")
        goals = anchors["goals"].to_pylist()
        for vector, own, label, goal in zip(vectors, anchors["row"].to_numpy(), anchors["label"].to_numpy(), goals):
            if percent is None:
                windows, rivals = [(-(2**62), 2**62)], every[(labels == label) & (number != own)]
            else:
                windows, rivals = [(-(-percent * g // 100), g) for g in goal], every[labels != label]
            near, score = block.scan(vector, rivals, windows, wanted)
            for place, (floor, ceiling) in enumerate(windows):
                inside = np.flatnonzero((score >= floor) & (score <= ceiling))
                best = inside[_best(ids[near[inside]], score[inside], wanted)]
                found.append((np.full(len(best), own), np.full(len(best), place, np.int32), ids[near[best]], score[best]))
    columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, t) for t in ("int64", "int32", "int64", "int64"))
    return pa.Table.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in FOUND.split(", ")])


def _against_all(anchors: DataFrame, rows: DataFrame, deal: tuple[int, int], **how) -> DataFrame:
    """The best rows for each anchor and place, from the best of every block."""
    groups, blocks = deal

    def spread(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # Both sides come from one table, so their columns get an identity of their own.
        dealt = df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("group", "block")

    ship_package(rows.sparkSession)
    pairs = spread(anchors, "group", groups, "block", blocks).cogroup(spread(rows, "block", blocks, "group", groups))
    found = pairs.applyInArrow(partial(_search, **how), FOUND)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= how["wanted"])


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, steps: int = STEPS
) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` tells
    which of its rows are anchors. Components are rounded down to multiples of
    1/``steps``. An anchor's positives are its best ``positives`` other rows of
    the same label. For each, the best ``negatives`` rows of other labels are
    returned whose score is at most the positive's and at least ``percent`` per
    cent of it; there are none below a negative score. Equal scores go by the
    smaller ``vec_id``.

    Rows with a null label, a null vector or a null or non-finite component
    take no part. Missing components of shorter vectors count as 0. A repeated
    row is another row, as a positive, a negative and an anchor. Scores must
    fit 64 bits.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = materialize(
        vectors.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            F.transform(x, lambda v: F.floor(v * steps)).alias("vector"),
            F.coalesce(anchor, F.lit(False)).alias("anchor"),
        )
    )
    width, count, queries = rows.agg(F.max(F.size("vector")), F.count(F.lit(1)), F.count_if("anchor")).first()
    width = max(width or 0, 1)
    padded = rows.withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    )
    # Results don't depend on the blocks. Small tables get smaller ones, for every core to have work.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    deal = -(-queries * width // BLOCK_NUMBERS) or 1, max(-(-count * width // BLOCK_NUMBERS), min(2 * cores, -(-count // 1000)), 1)
    others, anchors = padded.drop("anchor"), padded.where("anchor").drop("anchor")
    none = F.array().cast("array<long>")
    near = materialize(
        _against_all(anchors.withColumn("goals", none), others, deal, width=width, wanted=positives, percent=None)
    )
    goals = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    aimed = anchors.join(goals.select(F.col("anchor").alias("row"), F.col("near.score").alias("goals")), "row")
    found = _against_all(aimed, others, deal, width=width, wanted=negatives, percent=percent)
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    aims = near.select(
        "anchor", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .join(aims, ["anchor", "place"])
        .join(named, "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
