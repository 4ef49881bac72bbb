"""Spark session helpers and the shared output location."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: naive wall-clock timestamps are interpreted in
# UTC, AQE re-plans joins and partition counts at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "strideline.output.dir"


def build_session(app_name: str = "strideline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder that receives marts, snapshots, quarantine and CSV results.

    Taken from ``strideline.output.dir`` when set, else a ``strideline``
    folder under ``spark.checkpoint.dir``, else in local mode, or if somebody set
    it, the SQL warehouse folder.  On a cluster all three must be shared, so
    without any of them there is no place to write to.
    """
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    conf = spark.sparkContext.getConf()
    cp = conf.get("spark.checkpoint.dir", None)
    if cp:
        return cp.rstrip("/") + "/strideline"
    if not conf.get("spark.master", "local").startswith("local") and not conf.contains("spark.sql.warehouse.dir"):
        raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strideline"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root`."""
    return "/".join([output_root(spark), *parts])



_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Operators that run Python on executors (grouped Arrow UDFs) reference
    functions of this package; the package is zipped on the driver and
    distributed with ``addPyFile``, as ``--py-files`` would on submit."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="strideline-pyfiles-"), "strideline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(key)
