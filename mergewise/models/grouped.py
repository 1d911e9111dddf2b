"""Ridge regression for many groups of rows at once.

Each group (a repository, or a cross-validation fold) gets its own medians,
scaling and weights. Statistics are partial aggregates, and tasks send one small
matrix of sums per batch and group, so a group may hold most rows. Models stay in a
table, one row per group and penalty, and are joined to the rows they score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.functions import finite_or_null
from mergewise.models.linear import partial_sums, ridge_weights
from mergewise.operators.quantiles import exact_quantiles
from mergewise.session import materialize, ship_package


def _prepared(rows: DataFrame, group: str, features: Sequence[str], medians_on: str) -> DataFrame:
    """``rows`` with their filled and scaled features as the array ``x``."""
    rows = rows.withColumns({c: finite_or_null(c) for c in features})
    known = rows if medians_on == "all" else rows.filter(F.col("split") == "train")
    long = known.select(group, *features).unpivot([group], list(features), "feature", "value")
    medians = exact_quantiles(long, "value", [0.5], [group, "feature"]).groupBy(group).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("medians")
    )
    filled = rows.join(medians, group, "left").withColumns(
        {c: F.coalesce(F.col(c), F.col("medians")[c], F.lit(0.0)) for c in features}
    )
    filled = materialize(filled.drop("medians"))
    moments = filled.filter(F.col("split") == "train").groupBy(group).agg(
        F.array(*[F.avg(c) for c in features]).alias("means"), F.array(*[F.stddev_pop(c) for c in features]).alias("spreads")
    )
    scaled = [
        (F.col(c) - F.col("means")[i]) / F.when(F.col("spreads")[i] == 0, 1.0).otherwise(F.col("spreads")[i])
        for i, c in enumerate(features)
    ]
    return filled.join(moments, group).withColumn("x", F.array(*scaled)).drop("means", "spreads", *features)


def predict_by_group(
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    target: str,
    alphas: Sequence[float] = (1.0,),
    medians_on: str = "all",
) -> DataFrame:
    """The ``test`` rows of each group, once per penalty, with ``alpha`` and ``prediction``.

    ``rows`` has ``split`` (train or test) beside ``group``. A feature's gaps take the
    group's median over ``medians_on`` rows ('all' or 'train'), or 0 without
    any value; a group without train rows gives nothing.
    """
    data = materialize(_prepared(rows, group, features, medians_on))
    key, d, penalties = data.select(group).schema[0].dataType.simpleString(), len(features), [float(a) for a in alphas]

    def add_up(batches):
        for pdf in batches:
            for name, own in pdf.groupby(group):
                sums = partial_sums(np.stack(own["x"].to_list()), own[target].to_numpy(dtype=float))
                yield pd.DataFrame({group: [name], "sums": [sums.tolist()]})

    def solve(batches):
        for pdf in batches:
            models = [
                (name, a, *ridge_weights(np.asarray(sums), d, a)) for name, sums in zip(pdf[group], pdf["sums"]) for a in penalties
            ]
            yield pd.DataFrame(models, columns=[group, "alpha", "weights", "intercept"])

    ship_package(rows.sparkSession)
    train = data.filter(F.col("split") == "train").select(group, "x", target)
    cells = train.mapInPandas(add_up, f"{group} {key}, sums array<double>").select(group, F.posexplode("sums").alias("at", "v"))
    cells = cells.groupBy(group, "at").agg(F.sum("v").alias("v"))
    sums = cells.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("at", "v"))).alias("cells")).select(
        group, F.col("cells.v").alias("sums")
    )
    models = sums.mapInPandas(solve, f"{group} {key}, alpha double, weights array<double>, intercept double")
    products = F.zip_with("x", "weights", lambda x, w: x * w)
    return (
        data.filter(F.col("split") == "test")
        .join(models, group)
        .withColumn("prediction", F.aggregate(products, F.col("intercept"), lambda s, v: s + v))
        .drop("x", "weights", "intercept")
    )
