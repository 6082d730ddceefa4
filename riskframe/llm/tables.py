"""Reading input tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.storage import storage_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared storage folder that no other run uses."""
    return f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that outlive any executor, and several
    passes over the table don't compute it again.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
