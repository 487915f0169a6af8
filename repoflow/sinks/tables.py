"""Writing tables so that readers never see a half-written result.

A table written by these helpers is a folder of versions, ``<root>/version=<n>``.  A version is
complete once Spark's committer has written its ``_SUCCESS`` marker; readers take the largest
complete version.  Writing a version again (a retried batch) overwrites it with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_version(df: DataFrame, root: str, version: int,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of the table at ``root`` (overwriting a retry)."""
    path = version_path(root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_table_version(df: DataFrame, root: str,
                        partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return it as read back."""
    spark = df.sparkSession
    current = latest_version(spark, root)
    version = 0 if current is None else current + 1
    path = write_version(df, root, version, partition_by)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a plain Parquet table and return it as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
