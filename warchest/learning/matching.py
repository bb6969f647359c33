"""Unsupervised entity resolution for donor records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from warchest.analytics.donors import null_if_placeholder_employer
from warchest.functions.fingerprints import fingerprint, stable_id
from warchest.functions.money import total
from warchest.functions.names import (
    extract_generational_suffix,
    normalize_name,
    parse_name_parts,
)
from warchest.operators.joins import balanced_join
from warchest.operators.linkage import LinkageResult, link_records
from warchest.operators.rows import aggregate, with_columns
from warchest.sources.files import materialize
from warchest.sources.inputs import open_tables
from warchest.sources.warehouse import Warehouse

RECORD_COLUMNS = ["name", "city", "state", "zip_code", "employer", "occupation"]
COMPARISONS = [["home_zip", "home_town"], ["workplace"], ["job"]]


def donor_fuzzy_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.9,
    output: str | None = None,
) -> DataFrame:
    """Assign each distinct donor record a ``donor_id`` and its best match probability (null if unmatched).

    Names are compared without titles, middle names, accents or punctuation, and an initial is expanded when exactly
    one given name matches it. Within each name block, a learned model scores location, employer and occupation, so a
    donor who moves or changes jobs can still be linked on the remaining fields. Entities with conflicting middle
    initials or generational suffixes are then split. The learned probabilities are written to
    ``<output>/models/donor_matching``.
    """
    contributions = (
        open_tables(spark, data_dir)
        .dataset("individual_contributions")
        .filter("name IS NOT NULL")
    )
    records = aggregate(
        contributions, RECORD_COLUMNS, gifts="count(*)", total=total("transaction_amt")
    )
    linkage = link_records(
        _with_blocking_keys(
            materialize(_with_comparison_fields(records), "donor-records")
        ),
        COMPARISONS,
        threshold,
    )
    (Warehouse(spark, output).root / "models/donor_matching").write_text(
        "probabilities.json", _linkage_to_json(linkage)
    )
    return _with_donor_ids(linkage.records).select(
        *RECORD_COLUMNS, "gifts", "total", "donor_id", "match_probability"
    )


def _with_comparison_fields(records: DataFrame) -> DataFrame:
    """Add the parsed name parts and normalized comparison fields. Missing or unusable values become null."""
    normalized = records.selectExpr("*", f"{normalize_name('name')} AS words")
    return normalized.selectExpr(
        "*", f"{parse_name_parts('words')} AS parts"
    ).selectExpr(
        *records.columns,
        "nullif(get(parts, 0), '') AS surname",
        "get(parts, 1) AS given",
        "left(get(parts, 2), 1) AS middle",
        f"{extract_generational_suffix('words')} AS generation",
        r"nullif(regexp_extract(zip_code, r'\A(?!00000)([0-9]{5})'), '') AS home_zip",
        f"concat({normalize_name('city')}, ',', upper(trim(state))) AS home_town",
        f"replace({normalize_name(null_if_placeholder_employer('employer'))}, ',', '') AS workplace",
        f"{normalize_name('occupation')} AS job",
    )


def _with_blocking_keys(records: DataFrame) -> DataFrame:
    """Add the blocking key ``block`` (surname and given name), expanding initials by shared ZIP code or employer."""
    records = records.selectExpr("*", "left(given, 1) AS initial")
    full_names = records.filter("given IS NULL OR given != initial")
    initials = records.filter("given = initial")
    for match_column in ("home_zip", "workplace"):
        join_keys = ["surname", "initial", match_column]
        name_lookup = aggregate(
            full_names,
            join_keys,
            **{
                f"given_by_{match_column}": "if(min(given) = max(given), min(given), NULL)"
            },
        )
        initials = balanced_join(initials, name_lookup, join_keys, "left")
    expanded = with_columns(
        initials, given="coalesce(given_by_home_zip, given_by_workplace, given)"
    )
    combined = full_names.unionByName(expanded.select(*records.columns))
    return combined.selectExpr(
        "*", "concat(surname, ',', coalesce(given, '')) AS block"
    )


def _with_donor_ids(linked: DataFrame) -> DataFrame:
    """Add a ``donor_id`` per entity, splitting entities with conflicting middle initials or generational suffixes."""
    linked = materialize(linked, "linked-records")
    conflict_flags = aggregate(
        linked,
        ["entity"],
        middles="min(middle) != max(middle)",
        generations="min(generation) != max(generation)",
    )
    conflicts = materialize(conflict_flags.filter("middles OR generations"), "clashes")
    donor_key = [
        f"coalesce(entity, {fingerprint(RECORD_COLUMNS)})",
        "if(middles, middle, NULL)",
        "if(generations, generation, NULL)",
    ]
    return balanced_join(linked, conflicts, ["entity"], "left").selectExpr(
        "*", f"{stable_id(donor_key)} AS donor_id"
    )


def _linkage_to_json(linkage: LinkageResult) -> str:
    entries = [
        {
            "records_of_name_up_to": 4**band,
            "agree_on": [
                field for bit, field in enumerate(linkage.fields) if pattern >> bit & 1
            ],
            "probability": probability,
        }
        for band, probabilities in linkage.probabilities.items()
        for pattern, probability in enumerate(probabilities.tolist())
    ]
    return json.dumps(entries, indent=1)
