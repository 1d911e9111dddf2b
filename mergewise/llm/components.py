"""Connected components of a link table, computed by joins.

Links stay distributed: every round replaces each node's links by links to its
smallest neighbour (first the larger neighbours, then the smaller ones), which
ends in one star per component around its smallest id. The number of links
never grows, and a round is two aggregates and two joins. A component may hold
a third of all nodes, so the joins on its centre are salted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.session import materialize

SALTS = 8


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links held in one task to (node, smallest node linked to it)."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(jump := new[new], new):
            new = jump
        new = new[label]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of ``u`` and all its ``v``, to each link."""
    lows = links.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    lows = lows.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = links.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
    return salted.join(lows, ["u", "salt"]).drop("salt")


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``id``, ``component_id``) for every node that can reach a smaller one.

    ``component_id`` is the smallest id reachable. Any other node is the
    smallest of its component and has no row. Links with a null end are left out.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = materialize(links.distinct())
    before = _mark(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = materialize(large.distinct())
        toward = _toward_smallest(large)
        small = toward.select("u", F.col("low").alias("v")).unionByName(
            toward.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        )
        links = materialize(small.distinct())
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
