"""Reading and writing the stored tables.

Tables live as Parquet under one folder, ``<root>/<name>.parquet``. Reads
select the declared columns with their declared types, so Catalyst prunes the
scan to what a job uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parcelspark.sources import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that its declared schema requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, ddl: str, table: str = "table") -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Raises MissingColumnsError naming every required column that is absent.
    """
    schema = schemas.struct(ddl)
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schemas.TABLES[name], name)


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a feed table; a table that is not there acts as an empty one with its schema."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schemas.schema_of(name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet, replacing what an earlier run stored at the same path.

    A partitioned table is first rebalanced on its partition columns; adaptive
    execution splits a large partition value over several tasks and merges
    small ones, so each folder gets a few well-sized files.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, in any store that Spark reaches."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming a stored table.

    A table stored as a folder of part files streams from that folder; a table
    stored as one file streams from its parent folder, filtered to that file name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table_path(root, name), None
    return root, f"{name}.parquet"
