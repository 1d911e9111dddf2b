"""Column-level helpers shared by every job.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that already ends in a zone: Z or an offset such as +08:00 / -0500.
HAS_ZONE = r"(?i)(z|[+-]\d{2}:?\d{2})\s*$"

MICROS_PER_HOUR = 3.6e9
# The Unix epoch as zone-less text; cast to timestamp_ntz it is the same
# value in every session time zone.
_EPOCH = "1970-01-01 00:00:00"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_utc(col) -> Column:
    """Parse ISO-8601 text into a ``timestamp_ntz`` holding UTC wall time.

    The offset is honoured (``...+08:00`` is eight hours ahead of UTC); ``Z``
    and text without a zone mean UTC. The text is parsed to an instant, and
    the instant's microseconds since the epoch are laid on a zone-less epoch,
    so the result does not depend on the session time zone. Text that is not
    a timestamp gives null.
    """
    c = _c(col)
    zoned = F.when(c.rlike(HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    micros = F.unix_micros(zoned.try_cast("timestamp"))
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def hours_between(start, end) -> Column:
    """Signed fractional hours from ``start`` to ``end`` (null if either is null)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(MICROS_PER_HOUR)


def finite_or_null(col) -> Column:
    """NaN and +/-infinity become null; other values pass through as double."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_log1p(col) -> Column:
    """ln(1 + x); null when x is null, not finite or <= -1."""
    c = finite_or_null(col)
    return F.when(c > -1.0, F.log1p(c))


def text_length(col, null_as_zero: bool = False) -> Column:
    """Length in Unicode code points; blanks, CR and LF each count one."""
    n = F.char_length(_c(col)).cast("bigint")
    return F.coalesce(n, F.lit(0).cast("bigint")) if null_as_zero else n


def to_label(prob, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return F.when(_c(prob) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def clamp(col, lo: float | None = None, hi: float | None = None) -> Column:
    c = _c(col).cast("double")
    if lo is not None:
        c = F.greatest(c, F.lit(float(lo)))
    if hi is not None:
        c = F.least(c, F.lit(float(hi)))
    return c
