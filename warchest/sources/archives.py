"""Read the publisher's ZIP archives from a table or a folder and extract their lines."""

from __future__ import annotations

import posixpath
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from warchest.datasets import DATASETS
from warchest.functions.literals import label_or_null
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate
from warchest.sources import unzip
from warchest.sources.files import Folder, ScratchFolder
from warchest.sources.inputs import TableFolder

_DATASET_BY_CODE = {dataset.file_code: name for name, dataset in DATASETS.items()}
# <volume>/<cycle>/<file code><last two digits of the cycle>.zip
_DATASET_PATH = (
    rf"\A[^/]+/([0-9]{{2}}([0-9]{{2}}))/({'|'.join(_DATASET_BY_CODE)})\2\.zip\z"
)

# Small row groups let many tasks read the blocks of one large member in parallel.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary#block": False,
}


def open_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ``bulk_archives`` table in ``source_dir``, falling back to a recursive listing of its ZIP files.

    ``dataset`` and ``cycle_year`` are parsed from the path and are null if it matches no dataset. Files are only
    listed here; tasks open them by ``uri`` later, so there is no limit on file size.
    """
    tables = TableFolder(spark, source_dir)
    return _with_dataset(
        tables.archives()
        if tables.location("bulk_archives").exists()
        else _list_zip_files(tables.folder)
    )


class ExtractedArchives:
    """Decompresses ``archives`` once into shared scratch storage for reuse by downstream steps.

    Writing the blocks also truncates the lineage, so a later executor loss never decompresses a large member again.
    The blocks are deleted when the context manager exits.
    """

    def __init__(self, archives: DataFrame) -> None:
        spark = archives.sparkSession
        input_df = archives.drop("fetched_at", "dataset", "cycle_year")
        if "uri" in archives.columns:
            # Spread members across tasks. Set the partition count explicitly, since these rows look tiny to Spark.
            members_df = input_df.mapInArrow(
                unzip.list_members, from_arrow_schema(unzip.MEMBER_SCHEMA)
            )
            input_df = members_df.repartition(
                int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
        extracted_df = _with_dataset(
            input_df.mapInArrow(unzip.inflate, from_arrow_schema(unzip.BLOCK_SCHEMA))
        )
        self._folder = ScratchFolder(spark, "unzipped")
        writer = (
            extracted_df.selectExpr("*", "error IS NULL AS is_block")
            .write.mode("append")
            .options(**_BLOCK_WRITE_OPTIONS)
        )
        writer.partitionBy("is_block", "dataset").parquet(self._folder.path)
        blocks_df, self._errors = (
            spark.read.schema(extracted_df.schema).parquet(
                (self._folder / f"is_block={value}").make().path
            )
            for value in ("true", "false")
        )
        self._blocks = balanced_join(
            blocks_df, self._errors.select("archive_id"), ["archive_id"], "left_anti"
        )

    def __enter__(self) -> ExtractedArchives:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.discard()

    def lines(self) -> DataFrame:
        """Return the lines of readable archives, with original bytes in ``raw_line`` and line numbers in ``line_id``."""
        # Latin-1 maps bytes to characters one to one, so splitting as text keeps even invalid UTF-8 intact.
        explode_lines_expr = (
            r"posexplode(split(decode(block, 'ISO-8859-1'), '\n')) AS (offset, text)"
        )
        return self._blocks.selectExpr("*", explode_lines_expr).selectExpr(
            "dataset",
            "cycle_year",
            "archive_id",
            "member",
            "first_line + offset AS line_id",
            "encode(text, 'ISO-8859-1') AS raw_line",
        )

    def unreadable(self) -> DataFrame:
        """Return one row per archive that could not be read in full, with its error message."""
        return aggregate(
            self._errors,
            ["archive_id", "archive_path", "dataset", "cycle_year"],
            error="min(error)",
        )


def _list_zip_files(folder: Folder) -> DataFrame:
    """Recursively list the non-hidden ZIP files in ``folder``. Spark's own listing would skip empty files."""
    root_uri = folder.uri().rstrip("/")
    file_system, root = unzip.resolve_uri(root_uri)
    rows = []
    for file_info in file_system.get_file_info(FileSelector(root, recursive=True)):
        relative_path = posixpath.relpath(file_info.path, root)
        if (
            file_info.is_file
            and file_info.extension == "zip"
            and not any(name[0] in "._" for name in relative_path.split("/"))
        ):
            rows.append(
                {
                    "path": file_info.path,
                    "modified": file_info.mtime,
                    "uri": f"{root_uri}/{quote(relative_path)}",
                }
            )
    schema = pa.schema(
        {"path": pa.string(), "modified": pa.timestamp("us"), "uri": pa.string()}
    )
    files_df = folder.spark.createDataFrame(
        pa.Table.from_pylist(rows, schema),
        "path STRING, modified TIMESTAMP_NTZ, uri STRING",
    )
    return files_df.selectExpr(
        "xxhash64(uri) AS archive_id",
        "substring_index(path, '/', -3) AS archive_path",
        "modified AS fetched_at",
        "uri",
    )


def _with_dataset(df: DataFrame) -> DataFrame:
    code_expr, cycle_expr = (
        f"regexp_extract(archive_path, r'{_DATASET_PATH}', {group})" for group in (3, 1)
    )
    return df.selectExpr(
        "*",
        f"{label_or_null(code_expr, _DATASET_BY_CODE)} AS dataset",
        f"try_cast({cycle_expr} AS INT) AS cycle_year",
    )
