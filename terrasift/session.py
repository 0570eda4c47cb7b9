"""Session-level helpers: the shared work folder and materialised intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


class MissingWorkFolder(RuntimeError):
    pass


# One folder per Spark context in local mode when the setting is absent.
_LOCAL_FOLDERS: dict = {}


def work_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their materialised stages, manifests, layers and ledgers below it, so that a
    lost executor never takes the only copy of a stage with it. A session in local mode (one
    machine, every task in one JVM) without the setting gets a folder of its own; on a
    cluster the setting is required.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not folder and spark.sparkContext.master.startswith("local"):
        import tempfile

        key = spark.sparkContext.applicationId
        if key not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[key] = tempfile.mkdtemp(prefix="terrasift-work-")
        folder = _LOCAL_FOLDERS[key]
    if not folder:
        raise MissingWorkFolder(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the shared work folder, unique to this run."""
    return f"{work_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes a stage as Parquet and reads it back.

    This cuts the lineage (a lost executor does not recompute upstream joins), and the file
    sizes give the optimizer a measured size for the broadcast decision of the next join.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def input_signature(*dfs: DataFrame) -> str:
    """A digest of the files behind the given scans: names, sizes and modification times.

    Two runs over unchanged input files get the same signature, so a stage derived only from
    them can be written once and read by later jobs.
    """
    import hashlib

    spark = dfs[0].sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for df in dfs:
        for f in sorted(df.inputFiles()):
            p = jvm.org.apache.hadoop.fs.Path(f)
            st = p.getFileSystem(conf).getFileStatus(p)
            h.update(f"{f}|{st.getLen()}|{st.getModificationTime()}\n".encode())
    return h.hexdigest()[:20]


def stage_exists(spark: SparkSession, path: str) -> bool:
    """True when a stage written by ``materialize`` committed completely at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stage_bytes(spark: SparkSession, path: str) -> int:
    """Bytes a written stage occupies: its measured size, for a broadcast decision."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength())


def publish(spark: SparkSession, draft: str, path: str) -> str:
    """Gives a finished stage its lasting name; returns where it can be read.

    When another job has published there meanwhile, the draft stays and is read where it is.
    """
    if stage_exists(spark, path):
        return path
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    moved = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target)
    return path if moved and stage_exists(spark, path) else draft
