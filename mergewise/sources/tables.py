"""Loading and storing named tables under a root folder.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files). Known tables are read with their declared schema; others fall
back to the schema stored in Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewise.sources import schemas

#: Folders of a table that is stored by project.
PROJECT_PARTS = 256


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (Parquet)."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Store a table without an index, overwriting earlier output."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def _project_part(project: Column) -> Column:
    return F.pmod(F.xxhash64(project), F.lit(PROJECT_PARTS)).cast("int")


def write_by_project(df: DataFrame, root: str, name: str, project: str) -> str:
    """Store a new table in folders by a hash of its column ``project``.

    The number of folders is fixed, however many projects there are. A project
    with many rows is written by several tasks.
    """
    path = table_path(root, name)
    df.withColumn("project_part", _project_part(F.col(project))).write.partitionBy("project_part").parquet(path)
    return path


def read_project(spark: SparkSession, root: str, name: str, project: str, value: int | str) -> DataFrame:
    """One project's rows of a table stored by ``write_by_project``; no other folder is read."""
    rows = spark.read.parquet(table_path(root, name))
    wanted = F.lit(value).cast(rows.schema[project].dataType)
    return rows.filter((F.col("project_part") == _project_part(wanted)) & (F.col(project) == wanted)).drop("project_part")


class Tables:
    """Lazy accessor: ``Tables(spark, root).pr_list`` reads ``pr_list``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
