"""Where jobs keep intermediate and output data.

Jobs that materialise a zone, cut lineage or keep stream checkpoints need a
folder every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session (tests, a laptop) gets a
folder of its own when the setting is missing.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``materialize`` wrote, by the frame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    which becomes its checkpoint folder.  Any other master must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeetl-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def zone_dir(spark: SparkSession, pipeline: str, source: str) -> str:
    """The stable zone folder of a pipeline fed from ``source``.

    The same source always maps to the same folder, so overwriting writes
    replace the previous run's datasets instead of piling up new ones, also
    across applications: the folder lies directly in the configured one, not
    in the part of it that Spark opens for each application.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{pipeline}-{key}"


def table_path(root: str, table: str) -> str:
    """Path of one stored table below a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{table}.parquet"


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage in a single pass (a reliable ``checkpoint()`` computes
    its input twice), and later readers get columnar, pruned scans.  The
    folder is new for every call, so a retried job never sees a partial one.
    With ``partition_by`` each value of these columns gets its own folder.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[stored] = path
    return stored


def discard(*frames: DataFrame) -> None:
    """Delete the folders that ``materialize`` wrote for ``frames``.

    For use once everything computed from them is stored itself.  Other
    frames are left alone.
    """
    for frame in frames:
        path = _written.pop(frame, None)
        if path is not None:
            spark = frame.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
