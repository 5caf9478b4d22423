"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  AQE re-plans joins from measured sizes
# (a small derived dimension becomes a broadcast), coalesces small shuffle
# partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def get_session(master: str | None = None, app_name: str = "jobmart",
                conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in
    ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh temporary folder
    (and the setting, so ``DataFrame.checkpoint`` works too); a cluster
    session without it is an error, since a machine-local folder would not be
    visible to the executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="jobmart-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """A path as Hadoop sees it, and the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder, files = _file_system(spark, path)
    return files.exists(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling run created itself."""
    folder, files = _file_system(spark, path)
    files.delete(folder, True)


def without_estimate(df: DataFrame) -> DataFrame:
    """The same rows, of a size unknown to the optimizer.

    A checkpoint keeps the size estimated for its plan, and a join's estimate is
    the product of both sides'.  Where a loop joins its own results, that number
    grows until it fills the driver's memory.  Joins of rows without an estimate
    are planned from the sizes measured at their shuffles."""
    spark = df.sparkSession
    rows = spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema())
    return DataFrame(rows, spark)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deals rows that each stand for much work, such as a file to read or to
    write, over the tasks of a shuffle by ranges of key.  Spark would judge them
    by their few bytes and merge them into one task."""
    return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def run_together(jobs: list[Callable[[], object]], threads: int = 6) -> None:
    """Runs independent Spark jobs from a few driver threads and waits for
    all of them, re-raising the first failure.  Small jobs overlap their
    fixed costs; the scheduler shares the executors between them."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for f in [pool.submit(j) for j in jobs]:
            f.result()
