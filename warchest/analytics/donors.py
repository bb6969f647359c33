"""Donor analytics across committees and cycles. Filings have no donor ID, so donors are keyed by name and ZIP code."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import CONTRIBUTION_LIMITS, IS_MEMO, SMALL_DONOR_DOLLARS
from warchest.functions.fingerprints import stable_id
from warchest.functions.literals import literal, is_in
from warchest.functions.money import cast_total, total_or_zero, total
from warchest.functions.text import ascii_upper, zip5
from warchest.operators.changes import deduplicate_filings
from warchest.operators.graphs import connected_components
from warchest.operators.harmonic import compute_harmonic_values
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate
from warchest.operators.set_joins import find_overlapping_sets
from warchest.sources.files import materialize
from warchest.sources.inputs import RawTables, open_tables

# Composite donor key as a single string. The length prefix prevents collisions when a ZIP code is short.
DONOR_KEY = "concat(length(zip5), zip5, name)"

# Placeholder values reported by donors with no employer, upper-cased with spaces and hyphens removed.
EMPLOYER_PLACEHOLDERS = ("", "RETIRED", "NOTEMPLOYED", "SELFEMPLOYED", "N/A")

# Party codes for the endpoints of the partisan lean scale, which runs from 1 to 2.
MAJOR_PARTIES = ("HBR", "MDW")
LEAN_TOLERANCE = 0.004


def filter_identified_donors(contributions: DataFrame) -> DataFrame:
    """Keep rows with a non-null donor name and ZIP code, and add a ``zip5`` column."""
    identified = contributions.filter("name IS NOT NULL AND zip_code IS NOT NULL")
    return identified.selectExpr("*", f"{zip5('zip_code')} AS zip5")


def get_positive_contributions(tables: RawTables) -> DataFrame:
    """Return positive contributions from identified donors, which excludes refunds and corrections."""
    return filter_identified_donors(tables.dataset("individual_contributions")).filter(
        "transaction_amt > 0"
    )


def null_if_placeholder_employer(employer: str) -> str:
    """Build an expression that nulls out placeholder ``employer`` values, since they cannot identify a donor."""
    return f"if({is_in(ascii_upper(employer, without=' -'), EMPLOYER_PLACEHOLDERS)}, NULL, {employer})"


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, retained, first-time and lapsed donors for each committee, cycle over cycle."""
    contributions = get_positive_contributions(open_tables(spark, data_dir)).filter(
        "cmte_id IS NOT NULL"
    )
    donor_cycles = aggregate(
        contributions, ["cmte_id", "name", "zip5"], cycles="collect_set(cycle_year)"
    )
    active_and_next_cycles = "explode(array_union(cycles, transform(cycles, cycle -> cycle + 2))) AS cycle_year"
    is_active = "array_contains(cycles, cycle_year)"
    was_active = "array_contains(cycles, cycle_year - 2)"
    return aggregate(
        donor_cycles.selectExpr("cmte_id", "cycles", active_and_next_cycles),
        ["cycle_year", "cmte_id"],
        donors=f"count_if({is_active})",
        retained=f"count_if({is_active} AND {was_active})",
        first_time="count_if(cycle_year = array_min(cycles))",
        lapsed=f"count_if(NOT {is_active})",
    ).filter("donors > 0")


def committee_donor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find committee pairs sharing at least two donors in a cycle, with the Jaccard similarity of their donor sets."""
    contributions = get_positive_contributions(open_tables(spark, data_dir)).filter(
        "cmte_id IS NOT NULL"
    )
    committee_donors = contributions.selectExpr(
        "cycle_year", "cmte_id AS item", f"{DONOR_KEY} AS element"
    )
    pairs = find_overlapping_sets(committee_donors, ["cycle_year"])
    return pairs.toDF("cycle_year", "cmte_a", "cmte_b", "shared_donors", "jaccard")


def committee_donor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute small-donor totals, the largest donor's total and donor concentration per committee and cycle.

    ``effective_donors`` is the inverse Herfindahl index: the number of equal donors giving the same concentration.
    Contributions are deduplicated to their latest version and memo rows are excluded. Donor totals are net of refunds
    filed as negative amounts, and donors without a positive net total are dropped.
    """
    contributions = _get_current_contributions(open_tables(spark, data_dir)).filter(
        "cmte_id IS NOT NULL"
    )
    is_small_donor = f"given <= {SMALL_DONOR_DOLLARS}"
    return aggregate(
        aggregate(
            contributions,
            ["cycle_year", "cmte_id", "name", "zip5"],
            given=total("transaction_amt"),
        ).filter("given > 0"),
        ["cycle_year", "cmte_id"],
        donors="count(*)",
        raised=total("given"),
        small_donors=f"count_if({is_small_donor})",
        from_small_donors=total_or_zero(total("given", where=is_small_donor)),
        from_largest_donor="max(given)",
        effective_donors="pow(sum(given), 2) / double(sum(given * given))",
    )


def excess_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Mapping[int, int] | Iterable[tuple[int, int]] = (),
) -> DataFrame:
    """Find donors whose total to a candidate's authorized committee exceeds the cycle's per-election limit.

    ``limits`` maps cycles to dollar amounts that extend or override the published limits. Limits only rise, so a cycle
    without one falls back to the most recent prior limit, or else the earliest, and is flagged ``limit_assumed``.

    Contributions are deduplicated to their latest version and memo rows are excluded. Totals are net of refunds filed
    as negative amounts. Results are leads for a compliance review, not confirmed violations: a candidate's own funds,
    for example, have no limit.
    """
    tables, limits = open_tables(spark, data_dir), CONTRIBUTION_LIMITS | dict(limits)
    totals = aggregate(
        _get_current_contributions(tables, "transaction_pgi").filter(
            "transaction_pgi IS NOT NULL"
        ),
        ["cycle_year", "cmte_id", "transaction_pgi AS election", "name", "zip5"],
        gifts="count(*)",
        total=total("transaction_amt"),
    )
    limit_cases = " ".join(
        f"WHEN cycle_year >= {cycle} THEN {limits[cycle]}"
        for cycle in sorted(limits, reverse=True)
    )
    excess = cast_total(f"total - CASE {limit_cases} ELSE {limits[min(limits)]} END")
    with_excess = totals.selectExpr(
        "*",
        f"{excess} AS excess",
        f"NOT {is_in('cycle_year', limits)} AS limit_assumed",
    )
    authorized = (
        tables.dataset("committee_master")
        .filter("cmte_dsgn IN ('P', 'A')")
        .select("cmte_id", "cycle_year")
    )
    return balanced_join(
        with_excess.filter("excess > 0"),
        authorized.distinct(),
        authorized.columns,
        "left_semi",
    )


def partisan_lean_scores(
    spark: SparkSession, data_dir: str, *, parties: Sequence[str] = MAJOR_PARTIES
) -> DataFrame:
    """Score the partisan lean of each donor and committee from 1 to 2, with the two ``parties`` as endpoints.

    Scores propagate over the graph of contributions from all cycles. A committee registered with exactly one of the
    two parties is anchored at that party's value. Every other score is the mean of its neighbors' scores, to within
    0.004, or null if there is no path to an anchored committee.
    """
    tables, (first_party, second_party) = open_tables(spark, data_dir), parties
    contributions = get_positive_contributions(tables).filter("cmte_id IS NOT NULL")
    # Donor keys start with a digit, so they never collide with committee keys.
    committee_key = "concat('committee ', cmte_id)"
    edges = materialize(
        contributions.select("cmte_id", "name", "zip5").distinct(), "ties"
    )
    edges = edges.selectExpr("*", f"{committee_key} AS src", f"{DONOR_KEY} AS dst")
    affiliated = tables.dataset("committee_master").filter(
        is_in("cmte_pty_affiliation", [first_party, second_party])
    )
    party_score = f"if(cmte_pty_affiliation = {literal(first_party)}, 1D, 2D)"
    anchors = aggregate(
        affiliated,
        [f"{committee_key} AS node"],
        value=f"min({party_score})",
        highest=f"max({party_score})",
    )
    anchors = materialize(
        anchors.filter("node IS NOT NULL AND value = highest").drop("highest"),
        "anchors",
    )

    endpoints = "stack(2, src, cmte_id, NULL, NULL, dst, NULL, name, zip5) AS (node, cmte_id, name, zip5)"
    nodes = aggregate(
        edges.selectExpr(endpoints),
        ["node", "cmte_id", "name", "zip5"],
        ties="count(*)",
    )
    nodes = nodes.join(anchors.selectExpr("node", "true AS anchored"), "node", "left")
    nodes = nodes.join(
        compute_harmonic_values(edges, anchors, LEAN_TOLERANCE), "node", "left"
    )
    clamped_lean = (
        "CASE WHEN value < 1 THEN 1 WHEN value > 2 THEN 2 ELSE value END AS lean"
    )
    return nodes.selectExpr(
        "cmte_id",
        "name",
        "zip5",
        "ties",
        "anchored IS NOT NULL AS anchored",
        clamped_lean,
    )


def donor_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's name, ZIP code and employer variants to one ``donor_id`` and total their contributions.

    Profiles whose names differ only in case and punctuation match if they share a ZIP code or a non-placeholder
    employer, directly or transitively. Each profile is one edge between its (name, ZIP) and (name, employer) nodes.
    This avoids pairwise comparison, so the cost of a very common name stays linear in its row count.
    """
    contributions = (
        open_tables(spark, data_dir)
        .dataset("individual_contributions")
        .filter("name IS NOT NULL")
    )
    profile_columns = ["name", "zip_code", "employer"]
    # The name key has no commas, so the first comma in a node ID is an unambiguous delimiter.
    name_key = ascii_upper("name", without=" ,.")
    profiles = aggregate(
        contributions, profile_columns, given=total("transaction_amt")
    ).selectExpr(
        "*",
        f"concat({name_key}, ',zip ', {zip5('zip_code')}) AS src",
        f"concat({name_key}, ',at ', {null_if_placeholder_employer('employer')}) AS dst",
    )
    profiles = materialize(profiles, "profiles")

    singleton_node = f"concat(',alone ', to_json(struct({', '.join(profile_columns)})))"
    profile_nodes = profiles.selectExpr(
        *profile_columns, "given", f"coalesce(src, dst, {singleton_node}) AS node"
    )
    profile_nodes = balanced_join(
        profile_nodes, connected_components(profiles), ["node"], "left"
    )
    donor_id = f"{stable_id(['coalesce(component, node)'])} AS donor_id"
    resolved = materialize(
        profile_nodes.selectExpr(*profile_columns, "given", donor_id), "identities"
    )
    donors = aggregate(
        resolved, ["donor_id"], profiles="count(*)", donor_total=total("given")
    )
    return balanced_join(resolved.drop("given"), donors, ["donor_id"])


def _get_current_contributions(tables: RawTables, *extra_columns: str) -> DataFrame:
    """Return the latest version of each contribution and refund with an identified donor, excluding memo rows."""
    columns = ["name", "zip_code", "transaction_amt", "memo_cd", *extra_columns]
    return filter_identified_donors(
        deduplicate_filings(tables.dataset("individual_contributions"), columns)
    ).filter(f"NOT {IS_MEMO}")
