"""Where jobs keep state and scratch output, and sessions with options of their own.

Streaming checkpoints, quarantine tables and staged outputs go under the
shared folder the cluster names in ``spark.checkpoint.dir``; it is read from
the session and never replaced. Each call gets a fresh sub-folder, so runs never
overwrite one another.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``); a local-mode
    session without one, where every task shares this machine's disk, gets a
    fresh temporary folder set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/basketflow/{name}-{uuid.uuid4().hex}"


def own_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A new session with the options and current database of ``spark``, and ``settings`` that ``spark`` does not get."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            with suppress(AnalysisException):  # an option of the whole application, which no session can set
                session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session
