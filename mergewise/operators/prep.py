"""Feature preparation: feature lists, median imputation, z-score scaling,
degree-2 terms and balanced class weights.

Fitted statistics (one number per feature) are computed with distributed
aggregates and are the only values brought to the driver; they are applied
back as literal expressions, so transforming stays a narrow projection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from mergewise.functions import finite_or_null
from mergewise.operators.quantiles import exact_medians


def numeric_features(schema: StructType, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns of ``schema`` in column order, minus ``exclude``.

    Booleans are not numeric here; cast them first (see :func:`bools_to_int`).
    """
    skip = set(exclude)
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def bools_to_int(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast boolean columns (all, or the listed ones) to 0/1 integers."""
    names = cols if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, BooleanType)]
    return df.withColumns({c: F.col(c).cast("int") for c in names})


def polynomial_terms(cols: Sequence[str]) -> list[tuple[str, Column]]:
    """Degree-2 terms without a bias: the originals, then for i <= j the
    product of features i and j, named ``a^2`` (i = j) or ``a b``."""
    terms = [(c, F.col(c).cast("double")) for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"{a}^2" if a == b else f"{a} {b}"
            terms.append((name, F.col(a).cast("double") * F.col(b).cast("double")))
    return terms


def balanced_weights(df: DataFrame, label: str, weight_as: str = "weight") -> DataFrame:
    """Row weight ``n / (k * count of the row's label)`` so classes weigh equally.

    The class counts are a grouped aggregate with one row per class, so the
    join back is a broadcast of at most a handful of rows.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__class_n"))
    every = Window.partitionBy()
    w = counts.select(
        label,
        (F.sum("__class_n").over(every) / (F.count(F.lit(1)).over(every) * F.col("__class_n"))).alias(weight_as),
    )
    return df.join(F.broadcast(w), label, "left")


@dataclass
class Preprocessor:
    """Fitted medians and scaler for an ordered feature list.

    ``scale`` may be False (imputation only). ``std`` uses the population
    deviation over the fit rows; a zero deviation is replaced by 1.
    """

    features: list[str]
    medians: dict[str, float | None]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    scale: bool = True
    extra: dict = field(default_factory=dict)

    # fitting ---------------------------------------------------------
    @staticmethod
    def fit_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
        rows = exact_medians(df, list(features)).collect()
        return {r["feature"]: r["median"] for r in rows}

    @classmethod
    def fit(
        cls,
        impute_rows: DataFrame,
        scale_rows: DataFrame | None,
        features: Sequence[str],
        scale: bool = True,
        impute: bool = True,
    ) -> "Preprocessor":
        """Medians from ``impute_rows``; mean and deviation of the imputed
        values over ``scale_rows`` (typically the train split).
        ``impute=False`` skips the medians for inputs that have no gaps."""
        features = list(features)
        medians = cls.fit_medians(impute_rows, features) if impute else {}
        missing = [f for f, m in medians.items() if m is None]
        if missing:
            raise ValueError(f"features without any finite value cannot be imputed: {missing}")
        prep = cls(features, medians, scale=scale)
        if scale and scale_rows is not None:
            filled = prep.impute(scale_rows)
            aggs = []
            for c in features:
                aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
            stats = filled.agg(*aggs).first()
            # Without rows to fit on, values stay as they are.
            prep.means = {c: float(stats[f"m_{c}"] or 0.0) for c in features}
            prep.stds = {c: (float(stats[f"s_{c}"] or 0.0) or 1.0) for c in features}
        return prep

    # applying --------------------------------------------------------
    def imputed_columns(self) -> dict[str, Column]:
        return {
            c: F.coalesce(finite_or_null(c), F.lit(float(self.medians[c])).cast("double"))
            if self.medians.get(c) is not None
            else finite_or_null(c)
            for c in self.features
        }

    def impute(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.imputed_columns())

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.impute(df)
        if self.scale and self.means:
            out = out.withColumns(
                {c: (F.col(c) - F.lit(self.means[c])) / F.lit(self.stds[c]) for c in self.features}
            )
        return out

    # storage ---------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(
            {
                "features": self.features,
                "medians": self.medians,
                "means": self.means,
                "stds": self.stds,
                "scale": self.scale,
                "extra": self.extra,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        d = json.loads(text)
        return cls(d["features"], d["medians"], d["means"], d["stds"], d["scale"], d.get("extra", {}))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store as a one-row JSON table under ``path`` (overwriting)."""
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        rows = spark.read.schema("spec string").json(path).collect()
        if not rows:
            raise FileNotFoundError(f"no preprocessing stored at {path}")
        return cls.from_json(rows[0]["spec"])
