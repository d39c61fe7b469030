"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, rows sent to Python in batches of some megabytes (long texts
# would fill its memory otherwise), and stream state kept in RocksDB (off the
# executor heap, so state with billions of keys does not exhaust memory;
# applies to new stream checkpoints).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs are written against."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables, stream checkpoints and staged outputs
    there, never in a machine-local temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/lakeloader/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier for views, tables and namespaces."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(root, name))


_SHIPPED: set[tuple[str, str]] = set()


def ship_code(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable on every executor (like
    ``--py-files``): zip it once per application into the shared folder
    and add it to the context.

    Needed only when the package is not installed on the cluster's Python;
    jobs with Python steps (URL fetching, row writers) run code from it.
    """
    import io
    import os
    import zipfile

    package_dir = os.path.abspath(package_dir)
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir.rstrip("/"))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    folder = work_dir(spark, "pyfiles")
    fs, base = arrow_filesystem(folder)
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(f"{base}/{name}.zip") as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}.zip")
    _SHIPPED.add(key)


def ship_this_package(spark: SparkSession) -> None:
    """Ship ``lakeloader`` itself to the executors, once per application,
    before a job runs Python code of it there."""
    import os
    ship_code(spark, os.path.dirname(os.path.abspath(__file__)))


def arrow_filesystem(uri: str):
    """(pyarrow filesystem, path) for a folder given as a plain path, a
    Hadoop-style ``file:/...`` URI, or any URI pyarrow understands."""
    import pyarrow.fs as pafs
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri

