"""Read and write delimited files with a header, optional double quoting and embedded quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from warchest.functions.literals import null_if_in

# Strings treated as null in comma-delimited files. NA is excluded because it is a valid party code.
NULL_TOKENS = ("", "NULL", "null")

# Quoted values may contain newlines, so files are not splittable. Capping rows per file keeps reads parallel.
ROWS_PER_FILE = 500_000


def _csv_options(delimiter: str) -> dict[str, object]:
    if delimiter not in (",", "|"):
        raise ValueError(f"The delimiter must be a comma or a pipe, not {delimiter!r}")
    return {
        "sep": delimiter,
        "header": True,
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def write_delimited(
    df: DataFrame,
    path: str,
    delimiter: str = ",",
    *,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as delimited UTF-8 files, preserving every value exactly."""
    writer = df.write.options(
        **_csv_options(delimiter), maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.save(path, "csv", mode, list(partition_by) or None)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    delimiter: str = ",",
    *,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read delimited files, mapping columns to ``schema`` by position. Strings in ``null_tokens`` become null."""
    df = (
        spark.read.options(**_csv_options(delimiter), multiLine=True)
        .schema(schema)
        .csv(path)
    )
    return df.selectExpr(
        *(
            (
                f"{null_if_in(name, null_tokens)} AS {name}"
                if data_type == "string"
                else name
            )
            for name, data_type in df.dtypes
        )
    )
