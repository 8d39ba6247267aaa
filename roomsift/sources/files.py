"""File system operations missing from the DataFrame API, for any storage that Spark can read."""

import uuid
from collections.abc import Callable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Like ``_get_fs_and_path``, but bypass local checksum files, which would make renames non-atomic."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def listing(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map entry names to sizes in bytes, skipping those Spark treats as hidden. Empty if the folder is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    by_name = {entry.getPath().getName(): entry for entry in entries}
    return {
        name: by_name[name].getLen() for name in sorted(by_name) if name[0] not in "._"
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_raw_fs_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file."""
    copy_args = (
        *_get_raw_fs_and_path(spark, source),
        *_get_raw_fs_and_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file. On a mounted file system or HDFS, an existing target is overwritten atomically."""
    (file_system, source_path), (_, target_path) = _get_raw_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not file_system.exists(target_path.getParent()):
        file_system.mkdirs(target_path.getParent())
    if file_system.getUri().getScheme() == "file" or not file_system.exists(
        target_path
    ):
        if not file_system.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")
    else:
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source_path, target_path, options)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing, and return its fully qualified URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_new_folder(
    spark: SparkSession, path: str, temporary: bool = False
) -> Callable[[], None]:
    """Create a folder and return a function that removes it. Temporary folders are deleted on application exit."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    if temporary:
        file_system.deleteOnExit(hadoop_path)

    def remove() -> None:
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)

    return remove
