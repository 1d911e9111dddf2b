"""Tables stored by project, and the training set of one project."""

from __future__ import annotations

import math
import re
import tempfile

import numpy as np
from pyspark.sql import functions as F

from mergewise.plans import datasets, jobs
from mergewise.sources.tables import PROJECT_PARTS, read_project, write_by_project
from tests.conftest import sf_dir


def test_one_project_reads_only_its_folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(3000).select(F.concat(F.lit("o/r"), F.col("id") % 700).alias("repo"), "id")
    write_by_project(rows.unionByName(spark.createDataFrame([(None, 1)], "repo string, id long")), root, "prs", "repo")
    found = read_project(spark, root, "prs", "repo", "o/r5")
    assert found.columns == ["repo", "id"]
    assert sorted(r["id"] for r in found.collect()) == [5, 705, 1405, 2105, 2805]
    scan = found._jdf.queryExecution().executedPlan().toString()
    part = spark.range(1).select(F.pmod(F.xxhash64(F.lit("o/r5")), F.lit(PROJECT_PARTS))).first()[0]
    assert re.search(rf"PartitionFilters: \[.*\(project_part#\d+ = {part}\)\]", scan)
    assert read_project(spark, root, "prs", "repo", "none/such").count() == 0


def test_project_dataset_equals_a_plain_computation(spark):
    root = sf_dir("sf0.01")
    curated = [r.asDict() for r in jobs.curated_features_frame(spark, root).where("project_id = 7000001").collect()]
    for r in curated:
        r["hours"] = (r["closed_at"] - r["created_at"]).total_seconds() / 3600
    rows = sorted((r for r in curated if 0 <= r["hours"] <= 1000), key=lambda r: (r["created_at"], r["number"]))
    values = np.array([[math.nan if r[c] is None else float(r[c]) for c in datasets.PROJECT_FEATURES] for r in rows])
    values = np.where(np.isfinite(values), values, np.nanmedian(np.where(np.isfinite(values), values, np.nan), axis=0))
    train = int(0.8 * len(rows))
    spread = values[:train].std(axis=0)
    values = (values - values[:train].mean(axis=0)) / np.where(spread == 0, 1, spread)

    got = {r["number"]: r for r in jobs.project_multitask_dataset(spark, root).collect()}
    assert set(got) == {r["number"] for r in rows} and len(rows) > 10
    for k, r in enumerate(rows):
        found = got[r["number"]]
        assert (found["project_id"], found["split"], found["label_merged"]) == (7000001, "train" if k < train else "test", int(r["merged"]))
        assert math.isclose(found["log_ttc_hours"], math.log1p(r["hours"]), rel_tol=1e-9, abs_tol=1e-12)
        assert np.allclose([found[c] for c in datasets.PROJECT_FEATURES], values[k], atol=1e-9)


def test_projects_without_rows_or_values(spark):
    empty = jobs.curated_features_frame(spark, sf_dir("sf0.001")).limit(1)
    one = empty.withColumns({"created_at": F.lit("2024-01-01").cast("timestamp_ntz"), "closed_at": F.lit("2024-01-02").cast("timestamp_ntz")})
    one = one.withColumn("body_length", F.lit(None).cast("long"))
    row = datasets.project_dataset(one).first()
    assert row["split"] == "test" and row["body_length"] == 0.0
    assert datasets.project_dataset(one.where("false")).count() == 0
