"""Import and export typed warehouse data: Parquet loads matched by column name, and delimited files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import DATASETS, Dataset
from warchest.ingest.loading import IS_LOADED
from warchest.operators.rows import union_all
from warchest.sources.delimited import read_delimited, write_delimited
from warchest.sources.inputs import open_tables
from warchest.sources.warehouse import LOADED, REJECTED, Warehouse

_DISBURSEMENT_DATASETS = (
    "committee_contributions",
    "committee_transactions",
    "operating_expenditures",
)


def load_by_name(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Iterable[str] = _DISBURSEMENT_DATASETS,
    output: str | None = None,
) -> DataFrame:
    """Load tables of differing layouts into one that is declared like ``committee_contributions``."""
    tables = open_tables(spark, data_dir)
    source_dfs = {name: tables.dataset(name) for name in datasets}
    return load_matching_columns(
        Warehouse(spark, output), DATASETS["committee_contributions"], source_dfs
    )


def load_matching_columns(
    warehouse: Warehouse, target: Dataset, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Load ``source_dfs`` into ``combined/<target>``, overwriting each source's partitions, and return the table.

    Columns are matched by name, regardless of case or position; missing columns are null and extra ones are ignored.
    Stored field names are uppercase, as in the data dictionaries. Rows with text that exceeds the column width, or a
    value that cannot be cast to the column type, go to ``outcome=rejected`` with the ``original`` row as JSON.
    """
    target_schema = f"{target.compact_schema.upper()}, cycle_year INT"
    schema = f"{target_schema}, original STRING, outcome STRING, source_table STRING"
    table = warehouse.table(
        f"combined/{target.name}", schema, "outcome", "source_table"
    )
    conformed_dfs = (
        _conform_to_schema(df, target).selectExpr("*", f"'{name}' AS source_table")
        for name, df in source_dfs.items()
    )
    table.replace(
        union_all(conformed_dfs),
        [(outcome, name) for outcome in (LOADED, REJECTED) for name in source_dfs],
    )
    columns = ["source_table", *target.columns, "cycle_year"]
    return (
        table.read()
        .filter(IS_LOADED)
        .selectExpr(*(f"{column} AS {column}" for column in columns))
    )


def csv_export_import(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "operating_expenditures",
    delimiter: str = ",",
    output: str | None = None,
) -> DataFrame:
    """Export a dataset to ``<output>/exports`` as delimited files and read it back.

    The round trip is lossless, except that empty strings and the strings ``NULL`` and ``null`` become nulls.
    """
    df = open_tables(spark, data_dir).dataset(dataset)
    path = (Warehouse(spark, output).root / f"exports/{dataset}").path
    write_delimited(df, path, delimiter, mode="overwrite")
    return read_delimited(spark, path, df.schema, delimiter)


def _conform_to_schema(df: DataFrame, target: Dataset) -> DataFrame:
    """Select the columns ``df`` shares with ``target``, cast them to the target types and add the row ``outcome``."""
    source_columns = set(map(str.lower, df.columns))
    target_types = {field.name: field.compact_type for field in target.fields} | {
        "cycle_year": "INT"
    }
    cast_exprs = {
        name: f"try_cast({name} AS {dtype})"
        for name, dtype in target_types.items()
        if name in source_columns
    }
    cast_failures = [
        f"{name} IS NOT NULL AND {expr} IS NULL"
        for name, expr in cast_exprs.items()
        if target_types[name] != "STRING"
    ]
    varchar_fields = (
        field
        for field in target.fields
        if field.parse_as == "text" and field.size and field.name in source_columns
    )
    is_invalid = (
        " OR ".join(
            [
                *cast_failures,
                *(f"length({field.name}) > {field.size}" for field in varchar_fields),
            ]
        )
        or "false"
    )
    conformed_df = df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"if({is_invalid}, to_json(struct(*)), NULL) AS original",
    )
    return conformed_df.selectExpr(
        "*", f"if(original IS NULL, '{LOADED}', '{REJECTED}') AS outcome"
    )
