"""Where jobs write their result tables, models and stream checkpoints.

Every job that stores a table writes under one *storage root*:

1. the session setting ``spark.riskframe.storage`` when it is set, else
2. the cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the
   folder given to ``SparkContext.setCheckpointDir``).

The root must be a folder every executor can reach (HDFS, S3, a shared
mount).  Tables of different input data sets are kept apart by a tag
derived from the input folder, so two data sets never overwrite each other.
"""

from __future__ import annotations

import hashlib
import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORAGE_CONF = "spark.riskframe.storage"


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder that result tables are written under."""
    root = spark.conf.get(STORAGE_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"No storage folder: set {STORAGE_CONF} or spark.checkpoint.dir "
            "to a folder shared by all executors."
        )
    return root.rstrip("/")


def dataset_tag(source_dir: str) -> str:
    """Short, stable name for an input folder: its base name plus a digest."""
    clean = source_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(clean)) or "data"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of result table ``name`` computed from ``source_dir``."""
    return f"{storage_root(spark)}/riskframe/{dataset_tag(source_dir)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def input_version(table: DataFrame) -> str:
    """A short name for the files that ``table`` reads: another one once any file is added, removed or changed.

    Files are only listed, not read, however many rows they have.
    """
    # Characters that Spark would take for a pattern stand for themselves.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(f)) for f in table.inputFiles()]
    if not paths:
        return f"0-{0:016x}"
    files = table.sparkSession.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    found = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("hash")).first()
    return f"{found['n']}-{found['hash'] & (1 << 64) - 1:016x}"


def write_table(
    df: DataFrame,
    path: str,
    cluster_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    ``cluster_by`` range-partitions the rows on those columns before writing,
    so each file holds a contiguous key range and readers filtering on the
    key skip files and row groups by their min/max statistics.  This keeps
    the number of files proportional to the data size, unlike one folder per
    key value.  Returns a DataFrame that reads the written files back, which
    also cuts the lineage of the plan that produced them.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by)
        out = out.sortWithinPartitions(*(sort_by or cluster_by))
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For inputs that a job reads in several passes (counts, cut points, then
    the main query).  The checkpoint goes to the cluster's checkpoint folder;
    when none is set, a folder under the storage root is used.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{storage_root(df.sparkSession)}/_checkpoints")
    return df.checkpoint(eager=True)
