"""Where jobs keep what they write: models, converted text, tables, stream state.

Every job takes explicit output paths. The helpers here only derive default
locations from the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster names shared storage. A session without one gets a fresh
local folder only when Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib
import tempfile
import threading
import time
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs: the session's checkpoint directory.

    The checkpoint directory is also registered with the SparkContext so that
    iterative learners can cut lineage there.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a shared folder; jobs write models and state there"
            )
        root = tempfile.mkdtemp(prefix="tablefit-")
        spark.conf.set(_CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Digest of this package's source, so artefacts of different code versions do not mix."""
    digest = hashlib.sha1()
    root = pathlib.Path(__file__).parent
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode("utf-8"))
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def data_tag(source: str) -> str:
    """Short stable tag for an input location and the code version, so outputs of
    different inputs or code versions do not mix."""
    return hashlib.sha1(f"{source}|{code_fingerprint()}".encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """Stable output path for a job's artefact derived from its input location."""
    return f"{work_root(spark)}/{kind}/{name}-{data_tag(source)}"


def run_path(spark: SparkSession, kind: str, name: str) -> str:
    """Fresh output path for one run of a job."""
    return f"{work_root(spark)}/{kind}/{name}-{uuid.uuid4().hex[:12]}"


def new_run(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """Fresh output path below the job's stable one, later in name order than those of earlier runs.

    Results of earlier runs stay readable, and two applications never write to one folder.
    """
    return f"{job_path(spark, kind, name, source)}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_run(spark: SparkSession, path: str, marker: str) -> str | None:
    """The latest run below ``path`` that was written to its end, when it got its ``marker`` file."""
    for name in reversed(list_dirs(spark, path)):
        if name.startswith("run-") and path_exists(spark, f"{path}/{name}/{marker}"):
            return f"{path}/{name}"
    return None


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system it names."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``."""
    fs, jpath = _hadoop_path(spark, path)
    fs.create(jpath, True).close()


def input_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at ``path``, as a digest that changes with the data."""
    fs, jpath = _hadoop_path(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


_PATH_LOCKS: dict[str, threading.Lock] = {}
_PATH_LOCKS_GUARD = threading.Lock()


def path_lock(path: str) -> threading.Lock:
    """A lock per output path, so concurrent jobs in one driver do not build the
    same artefact twice or read it while it is being written."""
    with _PATH_LOCKS_GUARD:
        return _PATH_LOCKS.setdefault(path, threading.Lock())
