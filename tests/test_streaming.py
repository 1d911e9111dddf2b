"""Streaming jobs: input arriving in several out-of-order files, with a
restart between arrivals, ends equal to the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from mergewise.plans import crawl
from mergewise.sources.tables import Tables
from mergewise.streaming import ingest as streams
from tests.conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land_in_slices(df, folder, slices, order_col):
    """Write ``df`` as separate files, later slices first for half of them."""
    tagged = df.withColumn("__slice", F.pmod(F.xxhash64(order_col), F.lit(slices)) + 1)
    order = list(range(1, slices + 1))
    order = order[1::2] + order[0::2]
    for i, s in enumerate(order):
        tagged.filter(F.col("__slice") == s).drop("__slice").coalesce(1).write.parquet(f"{folder}/part_{i}")
        yield i


def test_review_latency_survives_restarts_and_disorder(spark):
    root = sf_dir("odd")
    t = Tables(spark, root)
    want = _rows(crawl.last_review_hours(t.pr_list, t.pr_reviews))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    reviews = t.pr_reviews.unionByName(t.pr_reviews.limit(20))  # repeated rows must not count twice
    for _ in _land_in_slices(reviews, landing, 3, "id"):
        streams.run_to_end(streams.start_review_latency(spark, landing + "/part_*", out, ck))
    assert _rows(streams.streamed_latency(spark, out, t.pr_list)) == want
