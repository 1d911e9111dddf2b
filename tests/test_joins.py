"""Joins with one very frequent key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mergewise.operators import joins
from mergewise.plans import crawl
from mergewise.sources.tables import Tables
from tests.conftest import sf_dir


@pytest.fixture
def plain_shuffles(spark):
    """Every join by a shuffle, with as many partitions as asked for."""
    names = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_hot_author_is_dealt_over_many_tasks(spark, monkeypatch, plain_shuffles):
    monkeypatch.setattr(joins, "ROWS", 100)
    authors = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 101 != 0, F.concat(F.lit("a"), F.col("id") % 900))
    prs = spark.range(8000).select(F.lit("r").alias("repo"), F.col("id").alias("number"), authors.alias("user_login"))
    known = prs.groupBy("repo", "user_login").agg(F.count(F.lit(1)).alias("prs")).where("user_login is not null and user_login != 'a7'")
    for how in ("left", "inner"):
        found = joins.look_up(prs, known, ["repo", "user_login"], ["number"], how)
        want = prs.join(known, ["repo", "user_login"], how)
        assert found.columns == want.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
        shares = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert max(shares) < 0.2 * sum(shares)


def test_features_do_not_depend_on_the_split(spark, monkeypatch):
    t = Tables(spark, sf_dir("odd"))
    tables = (t.pr_list, t.pr_details, t.pr_reviews, t.contributors)
    want = sorted(map(str, crawl.crawled_features(*tables).collect()))
    listed = sorted(map(str, crawl.contributions_lookup(t.pr_list, t.contributors).collect()))
    monkeypatch.setattr(joins, "ROWS", 3)
    assert sorted(map(str, crawl.crawled_features(*tables).collect())) == want
    assert sorted(map(str, crawl.contributions_lookup(t.pr_list, t.contributors).collect())) == listed
