"""Tables written between the steps of a job, and readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from centsible.session import job_folder


def stage(df: DataFrame, job: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage at a table that survives lost executors, so later
    steps never repeat the work behind it. The folder is never reused; it can
    be removed once the job's result has been written.

    Give ``rows_at_once`` for rows of many megabytes: writer and reader then hold so many
    of them in memory. Otherwise it may be a hundred and more.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    out = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)
    out.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lowest_hashes(rows: DataFrame, key: Column, most: int, total: int) -> DataFrame:
    """Rows with the lowest 64-bit hashes ``key``, about four times ``most`` out of ``total``.

    Put before a sort with a limit, it keeps the rows that meet in one place from
    growing with the table.
    """
    if total <= 4 * most:
        return rows
    return rows.where(key < (4 * most * 2**64) // total - 2**63)
