"""Filesystem helpers for any Hadoop-compatible path, and scratch directories shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str):
    """Create a file at `path` and return an output stream with `write` and `close`. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.create(hadoop_path, False)


def claim_folder(spark: SparkSession, folder: str, owner: str, note: str = "") -> bool:
    """Return whether `owner` owns `folder`. If unclaimed, claim it by writing `note` to a marker file named `owner`."""
    owners = list_names(spark, folder)
    if not owners:
        with closing(create_file(spark, f"{folder}/{owner}")) as stream:
            stream.write(note.encode())
    return not owners or owner in owners


class TempFolderManager:
    """Creates uniquely named folders and tracks them, so that it only ever deletes its own."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Create a folder at `prefix` plus a random suffix and return its path."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
        fs.mkdirs(hadoop_path)
        self._made.add(folder)
        return folder

    def discard(self, folders: Iterable[str]) -> None:
        """Delete `folders`, skipping any that this manager did not create."""
        for folder in self._made.intersection(folders):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder under the shared root. It is deleted when the application exits."""
    folder = f"{get_shared_root(spark)}/shoptrail-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
