"""Spark session settings shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on.

    On a cluster `master` stays None so spark-submit decides; tests pass local[*].
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    # Case mapping of text must not depend on the machine's locale.
    for side in ("driver", "executor"):
        conf[f"spark.{side}.extraJavaOptions"] = "-Duser.language=en -Duser.country=US"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: spark.checkpoint.dir when the cluster names one.

    Only when it is unset (local runs, tests) a fresh folder is taken and recorded.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    path = tempfile.mkdtemp(prefix="eventide-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the checkpoint folder so DataFrame.checkpoint() can cut lineage."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def release(spark: SparkSession) -> None:
    """Lets Spark delete shuffle files that no plan needs any more.

    It does so when the driver's JVM collects garbage, which a large heap rarely does by itself.
    """
    spark._jvm.System.gc()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make `eventide` code available to the Python workers (pandas functions and data
    sources): its functions and classes are pickled by value, and the package is also
    zipped once per application and added with addPyFile for worker-side imports."""
    import zipfile

    from pyspark import cloudpickle

    import eventide
    cloudpickle.register_pickle_by_value(eventide)

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="eventide-code-"), "eventide.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)
