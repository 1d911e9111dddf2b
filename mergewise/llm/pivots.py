"""Near duplicates among embeddings by a pivot-permutation index.

Reference vectors (pivots) are a bounded sample. Each vector is described by
its nearest pivots in order, and listed under every pair of them; vectors that
share such a list share at least two near pivots and are compared exactly.
A pair found under several lists counts only under the first one it shares.

The number of pivots is the square root of the number of distinct vectors, so
lists stay short as the table grows. Equal vectors are reduced to one, with
their number, before they are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.llm.arrow import lists, map_batches, matrix, whole_runs
from mergewise.llm.blocks import meet_in_blocks
from mergewise.llm.components import connected_components, stars
from mergewise.session import materialize

SIMILARITY = 0.93
NEAREST = 8
LEAST_PIVOTS = 32


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of each unit vector's nearest pivots, nearest first; ties by number."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


def _index(batches: Iterator[pa.RecordBatch], pivots, nearest: int) -> Iterator[pa.RecordBatch]:
    points = pivots.value
    first, second = np.triu_indices(min(nearest, len(points)), 1)
    for batch in batches:
        vectors = matrix(batch["vector"], points.shape[1])
        near = np.sort(nearest_pivots(vectors, points, nearest), axis=1)
        under = near[:, first] * len(points) + near[:, second]
        row = np.repeat(np.arange(len(vectors)), under.shape[1])
        columns = [batch[c].take(pa.array(row)) for c in ("part", "id", "copies", "vector")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(under.ravel()), lists(near[row].astype(np.int32))],
            ["part", "id", "copies", "vector", "under", "near"],
        )


def _compare(batches: Iterator[pa.RecordBatch], width: int, nearest: int, pivots: int, least: float) -> Iterator[pa.RecordBatch]:
    for table in whole_runs(batches, ["key", "lo", "hi"], rows=20_000):
        keys = [table[c].to_numpy() for c in ("key", "lo", "hi")]
        ids, copies, part, under, mine = (table[c].to_numpy() for c in ("id", "copies", "part", "under", "mine"))
        vectors = matrix(table["vector"].combine_chunks(), width)
        near = matrix(table["near"].combine_chunks(), nearest, "int32")
        new = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
        found = []
        for start, end in zip(np.r_[0, new], np.r_[new, len(ids)]):
            if end - start < 2:
                continue
            a, b = np.nonzero(np.triu(vectors[start:end] @ vectors[start:end].T >= least, 1))
            if len(a):
                found.append(np.stack([a, b]) + start)
        if not found:
            continue
        a, b = np.concatenate(found, axis=1)
        wanted = (part[a] == part[b]) & (under[a] == under[b]) & ((keys[1][a] == keys[2][a]) | (mine[a] != mine[b]))
        a, b = a[wanted], b[wanted]
        shared = np.sort(np.where((near[a][:, :, None] == near[b][:, None, :]).any(axis=2), near[a], pivots), axis=1)
        first = shared[:, 0].astype(np.int64) * pivots + shared[:, 1] == under[a]
        a, b = a[first], b[first]
        if not len(a):
            continue
        nodes, at = np.unique(np.r_[ids[a], ids[b]], return_inverse=True)
        links = np.bincount(at, weights=np.r_[copies[b], copies[a]]).astype(np.int64)
        root = nodes.copy()
        node, centre = stars(ids[a], ids[b])
        root[np.searchsorted(nodes, node)] = centre
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(root)], ["id", "links", "root"])


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, nearest: int = NEAREST
) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``) for every row of ``vec_id``, ``embedding``, ``label``.

    Vectors of equal labels link when their cosine is ``similarity`` or more.
    Null labels, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing, as do vectors of different
    lengths. Rows that repeat a ``vec_id`` count as further vectors.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    distinct = materialize(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    count, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not count:
        return alone
    unit = distinct.withColumn("norm", length).select(
        "id",
        "copies",
        F.xxhash64("label", F.size("embedding")).alias("part"),
        F.concat(
            F.transform("embedding", lambda x: x / F.col("norm")), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
        ).alias("vector"),
    )
    wanted = max(LEAST_PIVOTS, int(np.ceil(np.sqrt(count))))
    sample = np.array([r["vector"] for r in unit.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()])
    near = min(nearest, len(sample))
    if near < 2:
        sample, near = np.concatenate([sample, np.zeros((2 - near, width))]), 2
    index = partial(_index, pivots=vectors.sparkSession.sparkContext.broadcast(sample), nearest=near)
    listed = map_batches(unit, index, "part long, id long, copies long, vector array<double>, under long, near array<int>")
    met = meet_in_blocks(listed.withColumn("key", F.xxhash64("part", "under")), "key", "id")
    compare = partial(_compare, width=width, nearest=near, pivots=len(sample), least=similarity)
    found = materialize(map_batches(met, compare, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root")
    classes = materialize(
        distinct.join(links, "id", "left").join(groups, "id", "left").select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    linked = rows.where(usable).join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone)
