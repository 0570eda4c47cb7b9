"""Feature layers on shared storage: Parquet with WKB geometry, and a growing layer.

A layer is a Parquet dataset of attributes and a WKB ``geometry`` column, with a sidecar
``<layer>.meta`` dataset naming the layer and its EPSG code.

The growing layer never changes rows in place. Every addition writes its rows under ``data/``, then a list of
which addition holds each source file's rows under ``lists/``, both under names of their own. A one-line file under
``log/``, numbered by version, names the list that counts. It is put there by a rename that fails when the number is
taken, so of two writers at once one finds the other's version and lists its rows anew on top of it. Whatever breaks
off before the rename is never read and blocks nobody. Readers see the layer before or after an addition, never a mix.

Adding a file again replaces its rows. New attributes widen the layer, and older rows have nulls there; a column whose
type differs between additions is read in the type that fits all. For that, additions lie in folders by schema.
"""

from __future__ import annotations

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.operators.widening import widened_union


def write_layer(df: DataFrame, folder: str, layer: str, srid: int) -> DataFrame:
    """Writes a named layer and its EPSG label; returns the layer as written."""
    path = f"{folder.rstrip('/')}/{layer}"
    df.write.mode("overwrite").parquet(path)
    write_label(df.sparkSession, path, layer, srid)
    return df.sparkSession.read.parquet(path)


def write_label(spark: SparkSession, path: str, layer: str, srid: int) -> None:
    """Writes the name and EPSG code of the layer at ``path`` beside it."""
    spark.createDataFrame([(layer, srid)], "layer string, srid int").coalesce(1).write.mode("overwrite").json(f"{path}.meta")


def layer_srid(spark, folder: str, layer: str) -> int:
    """The EPSG label a layer was written with."""
    return spark.read.json(f"{folder.rstrip('/')}/{layer}.meta").first()["srid"]


def latest_version(spark: SparkSession, path: str) -> tuple[int, str]:
    """The number of the growing layer's last version and the name of its list; 0 before the first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/log/*.version")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    last = max((f.getPath().getName() for f in found or []), default="")
    return (int(last.split(".")[0]), spark.read.text(f"{path}/log/{last}").first()["value"]) if last else (0, "")


def publish_version(spark: SparkSession, path: str, version: int, listed: str) -> bool:
    """Makes a list the given version of the layer, unless another writer has taken the number."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    draft, target = hadoop.Path(f"{path}/lists/{listed}.version"), hadoop.Path(f"{path}/log/{version:012d}.version")
    files = draft.getFileSystem(conf)
    files.mkdirs(target.getParent())
    out = files.create(draft, True)
    out.write(listed.encode())
    out.close()
    no_overwriting = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(draft, target, no_overwriting)
    except Py4JJavaError as e:
        if "FileAlreadyExists" in e.java_exception.getClass().getName():
            return False
        raise
    return True


def append_layer(df: DataFrame, path: str, key: str = "source_tile", replaced: DataFrame | None = None) -> DataFrame:
    """Adds ``df`` to the growing layer, in place of all earlier rows with its ``key`` values; returns the rows as written.

    ``replaced`` names further key values whose earlier rows go, though ``df`` may have none for them.
    """
    spark = df.sparkSession
    addition, shape = f"a{uuid.uuid4().hex}", hashlib.sha256(df.schema.json().encode()).hexdigest()[:16]
    data = f"{path}/data/{shape}/addition={addition}"
    # Rebalancing keeps a source file's rows together, and splits those of a hot one over tasks.
    df.hint("rebalance", key).write.parquet(data)
    keys = spark.read.parquet(data).select(key)
    if replaced is not None:
        keys = keys.union(replaced.select(key))
    own = keys.distinct().select(key, F.lit(addition).alias("addition"), F.lit(shape).alias("shape"))
    while True:
        version, before = latest_version(spark, path)
        files = spark.read.parquet(f"{path}/lists/{before}").join(own, key, "left_anti").unionByName(own) if version else own
        listed = uuid.uuid4().hex
        files.write.parquet(f"{path}/lists/{listed}")
        if publish_version(spark, path, version + 1, listed):
            return spark.read.parquet(data)


def read_growing_layer(spark: SparkSession, path: str, key: str = "source_tile") -> DataFrame:
    """The growing layer's latest version, with every column any addition has."""
    files = spark.read.parquet(f"{path}/lists/{latest_version(spark, path)[1]}")
    shapes = sorted(r["shape"] for r in files.select("shape").distinct().collect())  # one for each schema
    rows = [spark.read.parquet(f"{path}/data/{s}").join(files.where(F.col("shape") == s), ["addition", key], "left_semi").drop("addition") for s in shapes]
    return widened_union(rows)
