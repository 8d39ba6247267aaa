"""Filesystem listing of image folders: one folder per campaign, with one subfolder per room."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ENTRY_SCHEMA = (
    "campaign_id bigint, folder string, path string, is_dir boolean, size_bytes bigint"
)


def list_image_folders(folders_df: DataFrame) -> DataFrame:
    """List the contents of each (campaign_id, folder) as rows like those of ``media_files``.

    A folder is an absolute path or a URI. Executors list the campaign folders and then, after a
    shuffle, the room subfolders. Spark's ``binaryFile`` source is not used because it skips empty
    room folders, empty files and names that start with an underscore.
    """
    top_level_df = _list_children(
        folders_df.selectExpr("campaign_id", "folder", "'' AS prefix")
    )
    rooms_df = top_level_df.where("is_dir").selectExpr(
        "campaign_id", "folder", "concat(path, '/') AS prefix"
    )
    return top_level_df.unionByName(_list_children(rooms_df)).drop("folder")


def _list_children(parents_df: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_entries(campaign_id: int, folder: str, prefix: str) -> Iterator[dict]:
        is_uri = "://" in folder
        filesystem, root = (
            fs.FileSystem.from_uri(folder) if is_uri else (fs.LocalFileSystem(), folder)
        )
        selector = fs.FileSelector(f"{root.rstrip('/')}/{prefix}", allow_not_found=True)
        for child in filesystem.get_file_info(selector):
            yield {
                "campaign_id": campaign_id,
                "folder": folder,
                "path": prefix + child.base_name,
                "is_dir": child.type == fs.FileType.Directory,
                "size_bytes": child.size,
            }

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parent in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(list_entries(**parent)), schema)

    num_partitions = parents_df.sparkSession.sparkContext.defaultParallelism
    return parents_df.repartition(num_partitions, "campaign_id", "prefix").mapInArrow(
        list_partition, _ENTRY_SCHEMA
    )
