"""Detect drift between the publisher's documentation and the schemas and codebooks in use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import DATASETS
from warchest.ingest.documentation import (
    PARSE_AS,
    read_codebook_records,
    parse_dictionary_records,
    flag_current_version,
)
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, create_literal_df, union_all
from warchest.sources.files import materialize
from warchest.sources.inputs import TableFolder


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields added, removed, moved or retyped in each dataset's latest data dictionary.

    Source files have no header, so a moved field would silently load into the wrong column.
    """
    declared = create_literal_df(
        spark,
        [
            (name, field.name, pos, field.parse_as, field.size, field.scale)
            for name, dataset in DATASETS.items()
            for pos, field in enumerate(dataset.fields, 1)
        ],
        "subject STRING, field_name STRING, pos INT, parse_as STRING, size INT, scale INT",
    )
    extract_type_param = r"try_cast(regexp_extract(data_type, r'\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)', {}) AS INT)".format
    published = _current(
        parse_dictionary_records(
            TableFolder(spark, data_dir).documentation("dictionary_csv")
        )
    ).selectExpr(
        "subject",
        "lower(attribute) AS field_name",
        "pos",
        PARSE_AS,
        f"{extract_type_param(1)} AS size",
        f"{extract_type_param(2)} AS scale",
    )
    size_expr = "concat('(', concat_ws(',', size, nullif(scale, 0)), ')')"
    type_expr = f"if(parse_as IN ('text', 'number') AND size IS NOT NULL, concat(parse_as, {size_expr}), parse_as)"
    value_expr = f"struct(pos, {type_expr} AS type) AS value"
    change_expr = """CASE WHEN in_use IS NULL THEN 'added' WHEN published IS NULL THEN 'removed'
                     WHEN in_use.type != published.type THEN 'retyped' ELSE 'moved' END AS change"""
    diff_df = _diff_against_published(
        declared.selectExpr("*", value_expr),
        published.selectExpr("*", value_expr),
        ["subject", "field_name"],
    )
    return diff_df.selectExpr(
        "subject AS dataset",
        "field_name",
        change_expr,
        *(
            f"{side}.{attribute} AS {attribute}_{side}"
            for attribute in ("pos", "type")
            for side in ("in_use", "published")
        ),
    )


def codebook_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes added, removed or relabelled in each codebook's latest file.

    The models drop rows with unknown codes, so amounts under a new code are excluded until the codebook is updated.
    """
    tables = TableFolder(spark, data_dir)
    in_use = tables.codebook_entries().selectExpr(
        "codebook AS subject", "code", "struct(description) AS value"
    )
    published = _current(read_codebook_records(tables)).selectExpr(
        "*", "struct(description) AS value"
    )
    return _diff_against_published(in_use, published, ["subject", "code"]).selectExpr(
        "subject AS codebook",
        "code",
        "CASE WHEN in_use IS NULL THEN 'added' WHEN published IS NULL THEN 'removed' ELSE 'relabelled' END AS change",
        "in_use.description AS label_in_use",
        "published.description AS label_published",
    )


def _current(records: DataFrame) -> DataFrame:
    return flag_current_version(materialize(records, "documentation")).filter(
        "is_current"
    )


def _diff_against_published(
    in_use: DataFrame, published: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``value`` differs, using each key's first published entry. Skip unpublished subjects."""
    documented = balanced_join(
        in_use, published.select("subject").distinct(), ["subject"], "left_semi"
    )
    combined = union_all(
        [
            documented.selectExpr(*keys, "value AS in_use"),
            published.selectExpr(*keys, "pos", "value AS published"),
        ]
    )
    paired = aggregate(
        combined.dropna(subset=list(keys)),
        keys,
        in_use="max(in_use)",
        published="min_by(published, pos)",
    )
    return paired.filter("in_use IS DISTINCT FROM published")
