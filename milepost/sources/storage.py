"""Manage paths on the cluster's shared storage and persist intermediate results there to survive executor loss."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def child_path(folder: str, name: str) -> str:
    """Return the path of `name` directly inside `folder`, rejecting names that would resolve anywhere else."""
    if name.strip() in ("", ".", "..") or "/" in name or "\\" in name:
        raise ValueError(f"{name!r} is not a plain file or folder name")
    return posixpath.join(folder, name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark would use for it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside a folder, or return an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file. Raise `FileNotFoundError` if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def walk_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and size of each file in a folder, or the name and size of a single file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    pending_folders = [("", hadoop_path)]
    while pending_folders:
        prefix, folder = pending_folders.pop()
        for status in filesystem.listStatus(folder):
            entry_path = status.getPath()
            size = status.getLen()
            if status.isDirectory():
                pending_folders.append((f"{prefix}{entry_path.getName()}/", entry_path))
            else:
                yield prefix + entry_path.getName(), size


def glob_literal(path: str) -> str:
    """Escape glob metacharacters in a path, for readers that treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, across file systems if necessary."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        hadoop_conf,
    )


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a newly written file or folder to its final path, failing if that path already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def create_marker(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_path = f"{path}.draft"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path, True)) as file:
        file.write(content.encode())
    publish(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the content of a small text file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="milepost-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = child_path(get_shared_folder(spark), f"milepost-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def stage(rows: DataFrame) -> DataFrame:
    """Materialise rows as a scratch table, giving later steps column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = child_path(create_scratch_folder(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute rows and truncate their lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint rows and collect aggregate metrics over them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
