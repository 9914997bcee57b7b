"""Session settings and the shared working folder.

Jobs never pick a machine-local folder: anything they write that is not a
caller-named table goes under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; callers building their own session should
# apply the same ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Page bodies reach the HTML parser in Arrow batches; a few hundred pages (a few MB)
    # per batch keeps Python worker memory flat whatever the page count.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str | None = None, app_name: str = "pricelens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def pin_utc(spark: SparkSession) -> None:
    """All tables hold UTC times and days start at UTC midnight; the readers pin the session
    time zone so that dates, hours and day bounds never follow a machine's local zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state: the one ``spark.checkpoint.dir`` names.

    Where a session names none, it is a folder in the warehouse, which Spark's driver and
    executors share too.  A machine-local temporary folder is never used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_runs"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/pricelens/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its code.

    Only the HTML extraction runs Python on executors.  When the package is not
    installed on the cluster, a zip of it is handed to ``addPyFile``, which
    distributes it with the job; this is done once per Spark application.  The
    zip is written under the shared folder when that folder is a mounted path,
    else next to the driver process, from where Spark copies it to executors.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    try:
        shared = shared_dir(spark)
    except RuntimeError:
        shared = ""
    local_shared = shared.removeprefix("file:") if shared.startswith(("file:", "/")) else ""
    if local_shared:
        folder = f"{local_shared}/pricelens/package-{uuid.uuid4().hex[:12]}"
        os.makedirs(folder, exist_ok=True)
    else:
        folder = tempfile.mkdtemp(prefix="pricelens-pkg-")
    archive = os.path.join(folder, "pricelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
