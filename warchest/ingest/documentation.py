"""Extract and load the publisher's codebooks and data dictionaries from saved web pages and delimited files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import CODEBOOKS
from warchest.datasets import PARSE_RULES, Dataset, Field
from warchest.functions.literals import is_in
from warchest.operators.documents import parse_delimited_records, parse_html_table_rows
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, with_columns
from warchest.runs import run_concurrently
from warchest.sources.delimited import NULL_TOKENS, write_delimited
from warchest.sources.files import materialize
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

# Fallback for fields whose type is blank on the documentation page.
DEFAULT_FIELD_TYPE = "VARCHAR(420)"
MAX_LAYOUT_FIELDS = 1000

_PARSE_CASES = " ".join(
    f"WHEN contains(upper(data_type), '{keyword}') THEN '{kind}'"
    for keyword, kind in PARSE_RULES
)
PARSE_AS = f"CASE {_PARSE_CASES} ELSE 'text' END AS parse_as"


def codebook_page_extract(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract codes and descriptions from saved codebook pages and write them as pipe-delimited files."""
    pages_df = TableFolder(spark, data_dir).documentation("codebook_page")
    codes_df = parse_html_table_rows(pages_df, {"code": 0, "description": 1})
    return _export(
        Warehouse(spark, output), "codebooks", codes_df, ["code", "description"], "|"
    )


def dictionary_page_extract(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract fields from saved file description pages, normalize their types and write data dictionaries."""
    pages_df = TableFolder(spark, data_dir).documentation("dictionary_page")
    fields_df = repair_type_names(
        parse_html_table_rows(pages_df, {"attribute": 0, "data_type": 4})
    )
    return _export(
        Warehouse(spark, output),
        "dictionaries",
        fields_df,
        ["attribute", "data_type"],
        ",",
    )


def codebook_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Read all versions of the codebook files and publish the latest of each to ``<output>/lookups/<codebook>``.

    A failed fetch has no records, so it never becomes the current version. Lookups are deduplicated by code, keeping
    the first entry, because duplicate join keys would inflate amounts in downstream models.
    """
    warehouse = Warehouse(spark, output)
    entries_df = flag_current_version(
        materialize(read_codebook_records(TableFolder(spark, data_dir)), "codebooks")
    )
    current_df = entries_df.filter("is_current AND code IS NOT NULL")
    lookups_df = materialize(
        aggregate(
            current_df, ["subject", "code"], description="min_by(description, pos)"
        ),
        "lookups",
    )

    def publish_lookup(codebook: str) -> None:
        lookup_df = (
            lookups_df.filter(f"subject = '{codebook}'")
            .drop("subject")
            .toDF(*CODEBOOKS[codebook])
        )
        if not lookup_df.isEmpty():
            warehouse.publish(lookup_df, f"lookups/{codebook}")

    run_concurrently(spark, publish_lookup, CODEBOOKS)
    return entries_df.select("file_id", "subject", "code", "description", "is_current")


def dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the data dictionaries and derive each field's ``parse_as`` from its declared type."""
    fields_df = parse_dictionary_records(
        TableFolder(spark, data_dir).documentation("dictionary_csv")
    )
    return fields_df.selectExpr(
        "file_id", "subject", "pos", "attribute", "data_type", PARSE_AS
    )


def build_datasets_from_dictionaries(
    records_df: DataFrame, datasets: Sequence[Dataset]
) -> list[Dataset]:
    """Return the ``datasets`` that have a dictionary in ``records_df``, each with the schema of its latest version.

    Attribute names are lowercased and deduplicated, keeping the first occurrence; null attributes are dropped. The
    results can be passed to any ingest job.
    """
    records_df = records_df.filter(
        is_in("subject", [dataset.name for dataset in datasets])
    )
    current_df = flag_current_version(records_df).filter(
        "is_current AND attribute IS NOT NULL"
    )
    rows = current_df.orderBy("pos").take(MAX_LAYOUT_FIELDS * len(datasets) + 1)
    if len(rows) > MAX_LAYOUT_FIELDS * len(datasets):
        raise ValueError(
            f"The data dictionary of {rows[-1].subject} has more than {MAX_LAYOUT_FIELDS} fields"
        )
    schemas: dict[str, dict[str, Field]] = {}
    for row in rows:
        field = Field.declared(row.attribute, row.data_type)
        schemas.setdefault(row.subject, {}).setdefault(field.name, field)
    return [
        replace(item, fields=tuple(schemas[item.name].values()))
        for item in datasets
        if item.name in schemas
    ]


def read_codebook_records(tables: TableFolder) -> DataFrame:
    """Read the entries of all codebook files. Only empty fields are null, because NA and NULL are valid codes."""
    return parse_delimited_records(
        tables.documentation("codebook_csv"),
        "|",
        ["code", "description"],
        null_tokens=[""],
    )


def parse_dictionary_records(files_df: DataFrame) -> DataFrame:
    """Parse data dictionary fields from the ``body`` column of ``files_df``."""
    return parse_delimited_records(
        files_df, ",", ["attribute", "data_type"], NULL_TOKENS
    )


def repair_type_names(fields_df: DataFrame) -> DataFrame:
    """Normalize ``data_type``, handling spaces, date formats, unclosed parentheses, alternative types and blanks.

    Alternatives are compared lexicographically, so ``VARCHAR2(9)`` is chosen over ``VARCHAR2(18)``. Existing
    dictionaries depend on this behaviour.
    """
    for repair_expr in (
        "replace(data_type, ' ', '')",
        "if(contains(data_type, 'DATE'), 'DATE', data_type)",
        "if(contains(data_type, '(') AND NOT contains(data_type, ')'), concat(data_type, ')'), data_type)",
        "array_max(split(data_type, 'or'))",
        f"if(data_type = '', '{DEFAULT_FIELD_TYPE}', data_type)",
    ):
        fields_df = with_columns(fields_df, data_type=repair_expr)
    return fields_df


def flag_current_version(records_df: DataFrame) -> DataFrame:
    """Add ``is_current``, true for records from each subject's most recently fetched non-empty file."""
    latest_files_df = aggregate(
        records_df, ["subject"], current_file="max(struct(fetched_at, file_id)).file_id"
    )
    joined_df = balanced_join(
        records_df, latest_files_df, ["subject"], nulls_match=True
    )
    return joined_df.selectExpr(
        *records_df.columns, "file_id = current_file AS is_current"
    )


def _export(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    columns: Sequence[str],
    delimiter: str,
) -> DataFrame:
    """Write each subject's current version, version history and skipped rows under ``documentation/<name>``."""
    df = materialize(df, name)
    entries_df = df.filter("pos IS NOT NULL")
    skipped_df = df.filter("pos IS NULL").select(
        "file_id", "subject", "row_no", "cell_count"
    )
    base_dir = f"documentation/{name}"

    def write_entries(export_df: DataFrame, subdir: str, *extra_columns: str) -> None:
        sorted_df = export_df.sortWithinPartitions("subject", "file_id", "pos").select(
            "subject", *columns, *extra_columns
        )
        path = (warehouse.root / f"{base_dir}/{subdir}").path
        write_delimited(
            sorted_df, path, delimiter, partition_by=["subject"], mode="overwrite"
        )

    steps = [
        lambda: write_entries(
            flag_current_version(entries_df)
            .filter("is_current")
            .repartition("file_id"),
            "current",
        ),
        lambda: write_entries(entries_df, "editions", "file_id", "pos"),
        lambda: warehouse.publish(skipped_df, f"{base_dir}/skipped_rows"),
    ]
    run_concurrently(warehouse.spark, lambda step: step(), steps)
    return entries_df.select("file_id", "subject", "pos", *columns)
