"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergewise.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row string, anchor string"


def plain(rows: list[tuple], width: int) -> list[tuple]:
    sound = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (width - len(v)), label)
        for i, v, label, *_ in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for k, (anchor, q, label) in enumerate(sound):
        if anchor is None or anchor % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(q, v)), i, own) for n, (i, v, own) in enumerate(sound) if n != k]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            close = sorted(s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p)[:5]
            out += [(anchor, positive, at, n[1], -p, -n[0]) for at, n in enumerate(close, 1)]
    return sorted(out)


def vectors(seed: int, n: int, width: int) -> list[tuple]:
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(k, [c + r.gauss(0, 0.6) for c in r.choice(centres)], r.randrange(5)) for k in range(n)]
    rows += [rows[0], rows[10], rows[10], (10, rows[3][1], 1)]  # repeated rows and ids
    rows += [(n + k, rows[10][1], k % 3) for k in range(40)]  # equal vectors
    rows += [(9000, None, 1), (9010, rows[1][1], None), (9020, [1.0, None] * (width // 2), 1), (9030, [math.inf] * width, 1)]
    rows += [(9040, [math.nan] * width, 2), (9050, [], 2), (9060, [0.0] * width, 3), (9070, [2.0] * (width // 2), 3)]
    return [(*row, "x", "y", "z") for row in rows]


@pytest.mark.parametrize("numbers", [4_000_000, 900])
def test_equals_a_plain_search(spark, monkeypatch, numbers):
    monkeypatch.setattr(negatives, "BLOCK_NUMBERS", numbers)
    rows = vectors(3, 250, 12)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 12)


def test_large_components_stay_exact():
    r = np.random.default_rng(1)
    block = r.integers(-(2**29), 2**29, (300, 8))
    rows, scores = negatives.Columns(block).scan(block[0], np.arange(300), [(-(2**62), 2**62)], 7)
    exact = block @ block[0]
    assert set(np.argsort(-exact)[:7]) <= set(rows)
    assert (exact[rows] == scores).all()


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame(vectors(4, 20, 4), SCHEMA)
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") >= 0).count() == 0
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
