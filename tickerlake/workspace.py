"""Where jobs keep what they write: tables, exported files and stream checkpoints.

Everything goes under one shared folder. It is read from the session's ``spark.checkpoint.dir``
(the folder a cluster names for lineage cuts). Only when that is unset, as in a local session, a
folder under the SQL warehouse directory is chosen and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_KEY = "spark.tickerlake.workspace"
_SESSION_KEY = "spark.tickerlake.session"


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints."""
    root = spark.conf.get(_LOCAL_KEY, None)
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tickerlake"
        try:
            spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
        except Exception:  # sessions without a local SparkContext keep the folder for writes only
            pass
    root = root.rstrip("/")
    spark.conf.set(_LOCAL_KEY, root)
    return root


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext
        return None


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace_root(spark), *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing in it is shared with other runs."""
    return workspace_path(spark, "runs", job, uuid.uuid4().hex[:12])


def session_token(spark: SparkSession) -> str:
    """A token fixed for the life of the session, naming its own folders under the workspace."""
    token = spark.conf.get(_SESSION_KEY, None)
    if not token:
        token = uuid.uuid4().hex[:12]
        spark.conf.set(_SESSION_KEY, token)
    return token


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create a database stored under the workspace if it does not exist yet.

    Each session's databases live in a folder of their own, so tables managed by an earlier
    session in the same shared workspace never collide with this session's tables.
    """
    location = workspace_path(spark, "databases", session_token(spark), f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
