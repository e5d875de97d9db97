"""Session-level settings shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a plain SQL identifier, else raise ``ValueError``.

    Table names end up in paths and JDBC statements, so anything beyond
    letters, digits and underscores is refused instead of being quoted.
    """
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"not a valid table identifier: {name!r}")
    return name


def target_table_name(name: str, suffix: str = "") -> str:
    """``name_suffix`` when a suffix is given, else ``name``."""
    full = f"{name}_{suffix}" if suffix else name
    return validate_identifier(full)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep durable state (checkpoints, stream progress, staged tables)
    under it.  When the setting is absent on a local session a fresh folder
    is created and registered; on a cluster an absent setting is an error,
    since a machine-local folder would not survive executor loss.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="usagelens-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df, purpose: str):
    """``df`` as a Parquet table under the shared folder.

    Spark then knows its size in bytes, and so whether a join may broadcast it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path with its scheme and root spelled out."""
    # By its full name a class is found in one call instead of one for each package.
    p = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def checkpointed(df):
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
