"""Feature crossing (the cross part of a deep-and-cross network) as a column.

One layer maps ``x`` to ``x0 * (x . w) + b + x`` where ``x0`` is the input
vector, ``w`` and ``b`` are vectors of the input's length and ``x . w`` is a
dot product. With fixed weights this is a pure column expression built from
Spark's higher-order array functions, so it runs inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def cross_layer_column(x0: Column, x: Column, w: Sequence[float], b: Sequence[float]) -> Column:
    dot = F.aggregate(F.zip_with(x, _lit_array(w), lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v)
    scaled = F.transform(x0, lambda v: v * dot)
    with_bias = F.zip_with(scaled, _lit_array(b), lambda a, c: a + c)
    return F.zip_with(with_bias, x, lambda a, c: a + c)


def cross_layers_column(x0: Column, weights: Sequence[tuple[Sequence[float], Sequence[float]]]) -> Column:
    """Apply the layers ``[(w_1, b_1), (w_2, b_2), ...]`` in order."""
    x = x0
    for w, b in weights:
        x = cross_layer_column(x0, x, w, b)
    return x
