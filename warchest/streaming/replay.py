"""Start streaming queries and replay stored tables through them.

Every stream in this package writes to an idempotent sink: a function that stores a micro-batch by its batch ID, so a
retry overwrites its own rows. Sinks work with any source. The ``stream_*`` jobs use ``replay`` to consume a table.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from warchest.sources.files import Folder
from warchest.sources.warehouse import Warehouse

Sink = Callable[[DataFrame, int], None]

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 20_000

# A manifest lists the files of one batch, which reads the rows whose index modulo ``parts`` equals ``part``.
_FILE_KEY_COLUMNS = ["path", "length", "modificationTime"]
_MANIFEST_SCHEMA = (
    "path STRING, length BIGINT, modificationTime TIMESTAMP, part INT, parts INT"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Recursively read the Parquet files that arrive under ``path`` as a stream, regardless of file age."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": batch_files,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start(
    stream_df: DataFrame, sink: Sink, warehouse: Warehouse, name: str, **trigger: object
) -> StreamingQuery:
    """Start the query ``name`` that writes ``stream_df`` to ``sink``, or resume it from its warehouse checkpoint."""
    writer = (
        stream_df.writeStream.trigger(**trigger) if trigger else stream_df.writeStream
    )
    return writer.foreachBatch(sink).start(
        checkpointLocation=(warehouse.root / f"streams/{name}/checkpoint").path
    )


def replay(
    source: Folder,
    schema: StructType | str,
    sink: Sink,
    warehouse: Warehouse,
    name: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream the unprocessed rows of the Parquet table ``source`` to ``sink`` in about ``num_batches`` batches.

    The table is read in place, however many files it has. New files are assigned to manifests without copying data.
    Manifests move to ``streams/<name>/deliveries/inbox`` one at a time; the query stops after each and resumes from
    its checkpoint for the next. A later call completes an interrupted run and picks up newly added files.

    The table must be append-only. If a file already listed in a manifest has been modified or deleted, a
    ``ValueError`` is raised and no further rows are processed.
    """
    spark = warehouse.spark
    manifest_folder = warehouse.root / f"streams/{name}/deliveries"
    pending_folder = (manifest_folder / "waiting").make()
    inbox_folder = (manifest_folder / "inbox").make()
    _write_manifests_for_new_files(source, manifest_folder, num_batches)
    read_options = {} if source.is_file() else {"basePath": source.path}

    def process_manifest(manifest_df: DataFrame, batch_id: int) -> None:
        files = manifest_df.collect()
        escaped_paths = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", file.path) for file in files
        ]
        source_df = (
            spark.read.schema(schema).options(**read_options).parquet(*escaped_paths)
        )
        sink(
            source_df.filter(
                f"_metadata.row_index % {files[0].parts} = {files[0].part}"
            ),
            batch_id,
        )

    manifest_stream_df = read_parquet_stream(
        spark, inbox_folder.path, _MANIFEST_SCHEMA, batch_files=1
    )
    pending_manifests = [
        (run_id, entry)
        for run_id in pending_folder.names()
        for entry in (pending_folder / run_id).names()
        if "=" in entry
    ]
    for manifest in pending_manifests or [None]:
        if manifest:
            manifest_folder.move(
                f"waiting/{'/'.join(manifest)}", f"inbox/{'-'.join(manifest)}"
            )
        start(
            manifest_stream_df, process_manifest, warehouse, name, availableNow=True
        ).awaitTermination()


def _write_manifests_for_new_files(
    source: Folder, manifest_folder: Folder, num_batches: int
) -> None:
    """Write manifests for the untracked files in ``source`` and commit them with a single rename."""
    spark = source.spark
    current_files_df = spark.read.load(
        source.path, "binaryFile", recursiveFileLookup=True
    ).selectExpr(*_FILE_KEY_COLUMNS, "true AS present")
    tracked_files_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(manifest_folder.path, recursiveFileLookup=True)
        .filter("part = 0")
    )
    changes_df = current_files_df.join(
        tracked_files_df, _FILE_KEY_COLUMNS, "full"
    ).filter("present IS NULL OR part IS NULL")
    num_new_files, stale_path = changes_df.selectExpr(
        "count(present)", "min(if(present, NULL, path))"
    ).first()
    if stale_path:
        raise ValueError(
            f"{stale_path} was changed or removed after it was streamed; replay the table into a new output"
        )
    if num_new_files:
        # With fewer files than batches, split each file's rows across several batches.
        num_parts = math.ceil(num_batches / num_new_files)
        target_batches = max(
            num_batches, math.ceil(num_new_files / MAX_FILES_PER_BATCH)
        )
        manifests_df = changes_df.repartition(
            max(1, target_batches // num_parts)
        ).selectExpr(*_FILE_KEY_COLUMNS, "spark_partition_id() AS share")
        manifests_df = manifests_df.selectExpr(
            "*",
            f"explode(sequence(0, {num_parts - 1})) AS part",
            f"{num_parts} AS parts",
        )
        run_id = uuid.uuid4().hex
        manifests_df = manifests_df.selectExpr(
            *_FILE_KEY_COLUMNS, "part", "parts", "share * parts + part AS delivery"
        )
        manifests_df.write.partitionBy("delivery").parquet(
            (manifest_folder / f"_{run_id}").path
        )
        manifest_folder.move(f"_{run_id}", f"waiting/{run_id}")
