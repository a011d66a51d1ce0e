"""Transfer raw files between an inbox table and a folder shared by all executors."""

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    length,
    lit,
    regexp_extract,
    substring_index,
    unix_seconds,
)

from hearthline.filesystem import make_directory, qualify_uri
from hearthline.functions.filenames import extension, is_excel_name
from hearthline.runtime import materialize

_LANDED_FILE_PATTERN = r"site(-?\d+)_upload(-?\d+)\.\w+\z"


def read_workbook_folder(
    spark: SparkSession, folder: str, empty_files: bool = True
) -> DataFrame:
    """Read workbooks recursively as ``file_path``, ``file_name``, ``mtime``, ``size_bytes`` and ``file_bytes``.

    Lock files and other file types are excluded. Content is read only if ``file_bytes`` is used. Spark returns no row
    for an empty file, so unless ``empty_files`` is false, they are added from the file listing with a null ``mtime``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[xX][lL][sS]*"
    )
    files = reader.load(folder)
    if empty_files:
        paths = pa.array(
            [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()],
            pa.string(),
        )
        empty_paths = spark.createDataFrame(pa.table({"path": paths})).join(
            files, "path", "left_anti"
        )
        files = files.unionByName(
            empty_paths.selectExpr("path", "0L AS length", "X'' AS content"),
            allowMissingColumns=True,
        )
    file_name = substring_index("path", "/", -1)
    return files.where(is_excel_name(file_name)).select(
        col("path").alias("file_path"),
        file_name.alias("file_name"),
        unix_seconds("modificationTime").alias("mtime"),
        col("length").alias("size_bytes"),
        col("content").alias("file_bytes"),
    )


def land_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write each uploaded workbook to a new landing folder and read the files back.

    The result has ``site_id``, ``upload_id`` and ``file_bytes``. Files are named by these ids because
    sender-supplied names are neither unique nor safe to use as paths.
    """
    spark = uploads.sparkSession
    make_directory(spark, folder)
    uri = qualify_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use one subfolder per task to keep directory listings manageable.
        fs, task_dir = FileSystem.from_uri(
            f"{uri}/part-{TaskContext.get().partitionId():05d}"
        )
        fs.create_dir(task_dir)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["file_bytes"]):
                # Write then rename, so a failed or duplicate task never leaves a partial file at the final path.
                temp_path = f"{task_dir}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{task_dir}/{name}")
            yield batch.select(["site_id", "upload_id", "is_empty"])

    named_df = uploads.withColumns(
        {
            "name": format_string(
                "site%d_upload%d.%s", "site_id", "upload_id", extension("file_name")
            ),
            "is_empty": length("file_bytes") == 0,
        }
    )
    landed_df = materialize(
        named_df.mapInArrow(
            write_files, "site_id bigint, upload_id bigint, is_empty boolean"
        )
    )

    files = read_workbook_folder(spark, folder, empty_files=False).select(
        regexp_extract("file_name", _LANDED_FILE_PATTERN, 1)
        .cast("bigint")
        .alias("site_id"),
        regexp_extract("file_name", _LANDED_FILE_PATTERN, 2)
        .cast("bigint")
        .alias("upload_id"),
        "file_bytes",
    )
    return files.unionByName(
        landed_df.where("is_empty").select(
            "site_id", "upload_id", lit(b"").alias("file_bytes")
        )
    )
