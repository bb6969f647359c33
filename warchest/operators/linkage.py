"""Probabilistic record linkage (Fellegi and Sunter, 1969), trained and applied without enumerating record pairs.

The model depends only on each pair's agreement pattern. Grouping by a set of fields counts all pairs that agree on
those fields, and linking each record to the first record in its group connects all of those pairs. The cost is
linear in the number of records, even when a third of them fall into one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from warchest.functions.fingerprints import fingerprint
from warchest.operators.graphs import connected_components
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, union_all
from warchest.sources.files import materialize

_GLOBAL_BAND = -1
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LinkageResult:
    """Linked records and the fitted match probabilities for pairs within a block, as ``probabilities[band][pattern]``.

    Bit ``i`` of ``pattern`` is set if the pair agrees on ``fields[i]``, and ``band`` is the size class of its block.
    """

    fields: Sequence[str]
    probabilities: dict[int, np.ndarray]
    records: DataFrame


def link_records(
    records: DataFrame, comparisons: Sequence[Sequence[str]], threshold: float
) -> LinkageResult:
    """Match ``records`` within each ``block`` using an unsupervised model and cluster the matches transitively.

    Each item in ``comparisons`` lists correlated fields, such as city and ZIP code. Nulls never count as agreement.
    Adds ``entity`` and the ``match_probability`` of each record's best match, both null if no pair reaches
    ``threshold``. Large blocks indicate common names, so a separate prior is fitted for each block size class.
    """
    fields = [field for comparison in comparisons for field in comparison]
    records = records.selectExpr("*", f"{fingerprint(['block', *fields])} AS profile")
    profiles = aggregate(records, ["profile", "block", *fields], copies="count(*)")
    blocks = aggregate(profiles, ["block"], band="int(ceil(log(4, sum(copies))))")
    profiles = materialize(balanced_join(profiles, blocks, ["block"]), "profiles")

    probabilities = _fit_match_probabilities(
        _count_agreeing_pairs(profiles, fields, comparisons), comparisons
    )
    matches = materialize(
        _find_matches(profiles, fields, probabilities, threshold), "matches"
    )
    components = connected_components(
        matches.selectExpr("profile AS src", "anchor AS dst")
    )
    entities = aggregate(
        union_all([matches, components.withColumnRenamed("node", "profile")]),
        ["profile"],
        entity="coalesce(max(component), profile)",
        match_probability="max(probability)",
    )
    return LinkageResult(
        fields,
        probabilities,
        balanced_join(records, entities, ["profile"], "left").drop("profile"),
    )


def _explode_by_pattern(
    profiles: DataFrame, fields: Sequence[str], patterns_expr: str
) -> DataFrame:
    """Return one row per profile and pattern whose fields are all non-null, with their values in ``compared``."""
    non_null_mask = " + ".join(
        f"if({field} IS NULL, 0, {1 << bit})" for bit, field in enumerate(fields)
    )
    compared = ", ".join(
        f"if(getbit(pattern, {bit}) = 1, {field}, '')"
        for bit, field in enumerate(fields)
    )
    exploded = profiles.selectExpr("*", f"explode({patterns_expr}) AS pattern").filter(
        f"pattern & ({non_null_mask}) = pattern"
    )
    return exploded.selectExpr(
        "profile",
        "block",
        "band",
        "copies",
        "pattern",
        f"array({compared}) AS compared",
    )


def _patterns_per_comparison(comparisons: Sequence[Sequence[str]]) -> list[np.ndarray]:
    """Return, for each comparison, the patterns that involve only its fields, in ascending order."""
    offsets = np.cumsum([0, *map(len, comparisons)])
    return [
        np.arange(1 << len(comparison)) << offset
        for comparison, offset in zip(comparisons, offsets)
    ]


def _count_agreeing_pairs(
    profiles: DataFrame, fields: Sequence[str], comparisons: Sequence[Sequence[str]]
) -> dict[int, np.ndarray]:
    """Count the pairs that agree on at least each pattern's fields, both within blocks (per band) and globally."""
    num_patterns = 1 << len(fields)
    marginal_patterns = ", ".join(
        map(str, np.unique(np.concatenate(_patterns_per_comparison(comparisons))))
    )
    within_block_df = _explode_by_pattern(
        profiles.filter("band > 0"), fields, f"sequence(0, {num_patterns - 1})"
    )
    global_df = _explode_by_pattern(profiles, fields, f"array({marginal_patterns})")
    hashed = union_all(
        [
            within_block_df.selectExpr(
                "band", "pattern", "xxhash64(block, compared) AS group", "copies"
            ),
            global_df.selectExpr(
                f"{_GLOBAL_BAND} AS band",
                "pattern",
                "xxhash64(compared) AS group",
                "copies",
            ),
        ]
    )
    groups = aggregate(hashed, ["band", "pattern", "group"], size="double(sum(copies))")
    counts = {_GLOBAL_BAND: np.zeros(num_patterns)}
    for band, pattern, num_pairs in aggregate(
        groups, ["band", "pattern"], pairs="sum(size * (size - 1) / 2)"
    ).collect():
        counts.setdefault(band, np.zeros(num_patterns))[pattern] = num_pairs
    return counts


def _exact_pattern_counts(cumulative_counts: np.ndarray) -> np.ndarray:
    """Count the pairs that agree on exactly each pattern's fields, using inclusion-exclusion over superset patterns."""
    exact_counts = cumulative_counts.copy()
    patterns = np.arange(len(cumulative_counts))
    for bit in 1 << np.arange(len(cumulative_counts).bit_length() - 1):
        without_bit = patterns[patterns & bit == 0]
        exact_counts[without_bit] -= exact_counts[without_bit | bit]
    return exact_counts.clip(0)


def _fit_match_probabilities(
    cumulative_counts: dict[int, np.ndarray], comparisons: Sequence[Sequence[str]]
) -> dict[int, np.ndarray]:
    """Fit match probabilities per band by expectation-maximisation (EM) on the pair counts.

    Cross-block pairs are known non-matches and fix the u-probabilities (agreement rates among non-matches). EM
    estimates the m-probabilities (agreement rates among matches) and the proportion of matches in each band.
    """
    bands = sorted(cumulative_counts.keys() - {_GLOBAL_BAND})
    if not bands:
        return {}
    pair_counts = np.array(
        [_exact_pattern_counts(cumulative_counts[band]) for band in bands]
    )
    non_match_counts = cumulative_counts[_GLOBAL_BAND] - sum(
        cumulative_counts[band] for band in bands
    )
    comparison_patterns = _patterns_per_comparison(comparisons)
    outcomes = [
        np.searchsorted(patterns, np.arange(pair_counts.shape[1]) & patterns[-1])
        for patterns in comparison_patterns
    ]

    def compute_likelihood(counts_by_comparison: list[np.ndarray]) -> np.ndarray:
        smoothed = [
            (counts + 0.5) / (counts + 0.5).sum() for counts in counts_by_comparison
        ]
        return np.prod(
            [probs[outcome] for probs, outcome in zip(smoothed, outcomes)], axis=0
        )

    u_probs = compute_likelihood(
        [
            _exact_pattern_counts(non_match_counts[patterns])
            for patterns in comparison_patterns
        ]
    )
    m_probs = compute_likelihood(
        [np.zeros(len(patterns)) for patterns in comparison_patterns]
    )
    prior = 0.5
    for _ in range(_EM_ITERATIONS):
        posterior = prior * m_probs / (prior * m_probs + (1 - prior) * u_probs)
        expected_matches = pair_counts * posterior
        prior = (expected_matches.sum(axis=1, keepdims=True) + 0.5) / (
            pair_counts.sum(axis=1, keepdims=True) + 1
        )
        m_probs = compute_likelihood(
            [np.bincount(outcome, expected_matches.sum(axis=0)) for outcome in outcomes]
        )
    return dict(zip(bands, posterior))


def _find_matches(
    profiles: DataFrame,
    fields: Sequence[str],
    probabilities: dict[int, np.ndarray],
    threshold: float,
) -> DataFrame:
    """Link each profile to the ``anchor`` of every group where it has a match. Sharing only a block is not a match."""
    when_clauses = [
        f"WHEN {band} THEN map({', '.join(entries)})"
        for band, band_probs in probabilities.items()
        if (
            entries := [
                f"{pattern}, {p}D"
                for pattern, p in enumerate(band_probs)
                if pattern and p >= threshold
            ]
        )
    ]
    prob_map_expr = (
        f"CASE band {' '.join(when_clauses)} END"
        if when_clauses
        else "CAST(NULL AS MAP<INT, DOUBLE>)"
    )
    members = _explode_by_pattern(profiles, fields, f"map_keys({prob_map_expr})")
    group_cols = ["block", "pattern", "compared"]
    anchors = aggregate(
        members, group_cols, anchor="min(profile)", size="sum(copies)"
    ).filter("size > 1")
    return aggregate(
        balanced_join(members, anchors, group_cols),
        ["profile", "anchor"],
        probability=f"max(element_at({prob_map_expr}, pattern))",
    )
