"""UTF-8 CSV with a header, written and read back without changing any text.

Fields are quoted when they need it (separators, quotes, CR, LF) with quotes
doubled inside; leading and trailing blanks are kept. An empty string is
written as a quoted empty field and a null as an unquoted empty field, and
the reader keeps the two apart. Multi-line records are read with
``multiLine``, which keeps CR and LF inside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marks the unquoted empty field on read; it never occurs as text in a field
# because it is the NUL character.
_NULL_MARK = "\u0000"


def write_csv(df: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with header CSV; write nothing for empty input.

    Returns whether files were written. The emptiness check reads at most
    one row.
    """
    if df.isEmpty():
        return False
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read header CSV written by :func:`write_csv` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


# The text values pandas reads as missing by default (its documented
# ``na_values`` list), used when reading CSV files written by other tools.
PANDAS_NA_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def detect_line_separator(spark: SparkSession, path: str) -> str:
    """'\\r\\n' when the header line ends in CR LF, else '\\n'.

    Spark's multi-line reader turns a CR LF inside a quoted field into LF
    unless told the file's separator, and finds no rows at all when told
    CR LF on an LF file, so the separator is read from the file itself.
    """
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    return "\r\n" if first and first[0][0].endswith("\r") else "\n"


def read_crawl_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    na_values: tuple[str, ...] | None = PANDAS_NA_VALUES,
) -> DataFrame:
    """Read header CSV written by another tool (such as a crawler).

    Text is read as written (CR LF inside quoted fields kept), values listed
    in ``na_values`` become null, and columns are cast to ``schema`` by name
    when one is given (extra file columns are kept as text).
    """
    from pyspark.sql import functions as F

    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("lineSep", detect_line_separator(spark, path))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if na_values:
        raw = raw.select(
            *[F.when(F.col(f"`{c}`").isin(*na_values), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
        )
    if schema is None:
        return raw
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    typed = {f.name: f.dataType for f in schema.fields}
    return raw.select(*[F.col(f"`{c}`").cast(typed[c]).alias(c) if c in typed else F.col(f"`{c}`") for c in raw.columns])
