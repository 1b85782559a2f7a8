"""Where jobs keep their outputs, checkpoints and models.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it and a restarted job
finds its checkpoints again.  Each job and input gets its own folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

from airspace import __version__


def workspace_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A cluster must name a shared folder.  A local session (``local[...]``
    master, one machine) that names none gets a scratch folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airspace-local-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source`` (outputs, checkpoints, models)."""
    tag = hashlib.sha1(f"{__version__}|{source}".encode()).hexdigest()[:12]
    return f"{workspace_root(spark)}/airspace/{job}/{tag}"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of ``job``, so a run never overwrites an earlier one."""
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return f"{job_dir(spark, job, source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"
