from __future__ import annotations

import bisect
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.brute_force import (
    exact_harmonic_values,
    exact_page_rank,
    find_connected_components,
    table_rows,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    final_plan,
    collect_multiset,
    write_tables,
)
from warchest.analytics import (
    candidates,
    candidates_sql,
    contributions,
    contributions_sql,
    donors,
    donors_sql,
    spending,
    spending_sql,
    transfers,
    transfers_sql,
)
from warchest.operators import set_joins

JOB_SQL = {
    candidates.candidate_finance_overview: candidates_sql.CANDIDATE_FINANCES,
    candidates.top_contributors_per_candidate: candidates_sql.TOP_CONTRIBUTORS_PER_CANDIDATE,
    candidates.quarterly_committee_money: candidates_sql.COMMITTEE_CONTRIBUTIONS_BY_QUARTER,
    candidates.race_standings: candidates_sql.RACE_STANDINGS,
    contributions.contribution_rollup: contributions_sql.CONTRIBUTION_CUBE,
    contributions.cumulative_fundraising: contributions_sql.RUNNING_RECEIPTS,
    donors.donor_retention: donors_sql.RETAINED_DONORS,
    donors.committee_donor_overlap: donors_sql.SHARED_DONORS,
    donors.committee_donor_mix: donors_sql.DONOR_MIX,
    donors.excess_contributions: donors_sql.OVER_LIMIT_CONTRIBUTIONS,
    transfers.transfer_reconciliation: transfers_sql.MATCHED_PAYMENTS,
    transfers.committee_networks: transfers_sql.COMMITTEE_NETWORKS,
    transfers.money_trail_hops: transfers_sql.CORPORATE_TRANSFER_PATHS,
    spending.similar_payee_names: spending_sql.SIMILAR_PAYEES,
    spending.committee_burn_rate: spending_sql.MONTHLY_BURN,
}


@pytest.mark.parametrize("job", JOB_SQL)
def test_analysis_matches_reference_sql(job, result, rough_tables):
    assert_matches_sql(result, JOB_SQL[job], rough_tables)


def test_receipts_match_within_thirty_days_across_period_boundaries(spark, tmp_path):
    def build_transfer_rows(amount, *lags):
        payment_date = date(1969, 12, 1) + timedelta(amount)
        receipt = {
            "cmte_id": "C2",
            "other_id": "C1",
            "transaction_tp": "18B",
            "transaction_amt": amount,
        }
        payment = {"transaction_amt": amount, "transaction_dt": payment_date}
        return [
            payment,
            *(
                receipt | {"transaction_dt": payment_date + timedelta(lag)}
                for lag in lags
            ),
            receipt,
        ]

    rows = [
        row
        for amount in range(70)
        for row in build_transfer_rows(amount, -31, -30, 30, 30, 31)
    ]
    tables = write_tables(
        tmp_path,
        committee_transactions=[
            *rows,
            *build_transfer_rows(99, 31),
            {"transaction_amt": 1},
        ],
    )
    result_df = transfers.transfer_reconciliation(spark, tables)
    assert collect_multiset(result_df, "receipts", "lag_days") == {
        (3, -30): 70,
        (0, None): 2,
    }


def test_excess_contributions_are_net_of_amendments_and_refunds(spark, tmp_path):
    def gave(name, *amounts, **overrides):
        base_row = {"name": name, "transaction_pgi": "P2024", **overrides}
        return [
            base_row | {"transaction_amt": amount, "file_num": file_num}
            for file_num, amount in enumerate(amounts)
        ]

    rows = (
        gave("OVER", 3000, 301) + gave("AT LIMIT", 3300) + gave("REFUNDED", 4000, -700)
    )
    rows += gave("AMENDED", 5000, 500, tran_id="T1") + gave("MEMO", 5000, memo_cd="X")
    rows += gave("TO A PAC", 5000, cmte_id="C2")
    rows += gave("TWO ELECTIONS", 3300) + gave(
        "TWO ELECTIONS", 3300, transaction_pgi="G2024"
    )
    committees = [
        {"cmte_dsgn": "P"},
        {"cmte_dsgn": "P"},
        {"cmte_id": "C2", "cmte_dsgn": "U"},
    ]
    result_df = donors.excess_contributions(
        spark,
        write_tables(
            tmp_path, individual_contributions=rows, committee_master=committees
        ),
    )
    assert collect_multiset(result_df) == to_multiset(
        [2024, "C1", "P2024", "OVER", "90001", 2, 3301, 1, False]
    )


def test_influence_scores_are_within_one_percent_of_exact_page_rank(
    spark, rough_tables
):
    payments = [
        (row["cmte_id"], row["other_id"], float(row["transaction_amt"]))
        for row in table_rows(rough_tables, "committee_transactions")
        if [
            (row[column] or "")[:1]
            for column in ("transaction_tp", "cmte_id", "other_id")
        ]
        == ["2", "C", "C"]
        and row["cmte_id"] != row["other_id"]
        and (row["transaction_amt"] or 0) > 0
    ]
    scores = dict(transfers.committee_influence_rank(spark, rough_tables).collect())
    assert scores == pytest.approx(exact_page_rank(payments), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_lean_scores_are_within_half_a_percent_of_exact_solution(spark, rough_tables):
    edges = {
        ((row["cmte_id"], None, None), (None, row["name"], row["zip_code"][:5]))
        for row in table_rows(rough_tables, "individual_contributions")
        if None not in (row["cmte_id"], row["name"], row["zip_code"])
        and (row["transaction_amt"] or 0) > 0
    }
    parties = defaultdict(set)
    for row in table_rows(rough_tables, "committee_master"):
        parties[row["cmte_id"], None, None] |= {row["cmte_pty_affiliation"]} & {
            "HBR",
            "MDW",
        }
    seed_labels = {
        committee: 1 if codes == {"HBR"} else 2
        for committee, codes in parties.items()
        if len(codes) == 1
    }
    result_rows = donors.partisan_lean_scores(spark, rough_tables).collect()
    degrees = Counter(node for edge in edges for node in edge)
    assert to_multiset(*(row[:5] for row in result_rows)) == to_multiset(
        *((*node, degree, node in seed_labels) for node, degree in degrees.items())
    )
    scores = {row[:3]: row.lean for row in result_rows if row.lean is not None}
    assert scores == pytest.approx(
        exact_harmonic_values(edges, seed_labels), rel=0.005
    ) and len(scores) < len(result_rows)


def test_identity_resolution_matches_brute_force_pairwise_linkage(
    spark, rough_tables, tmp_path
):
    # Synthetic donors: one with a chain of ZIP code and employer changes, others with the same name, and blank fields.
    chained_profiles = [
        {
            "name": "Poe,  Al.",
            "zip_code": f"{n // 2:05}9",
            "employer": f"FIRM {(n + 1) // 2}",
        }
        for n in range(40)
    ]
    edge_cases = [
        ("POE AL", "77777", "Self-employed"),
        ("POE, AL", "88888", "Self-employed"),
        ("POÉ, AL", "00001", None),
    ]
    edge_cases += [
        ("POE, AL", None, None),
        ("POE AL", None, None),
        ("", "", " "),
        (".", "", None),
    ]
    rows = table_rows(rough_tables, "individual_contributions") + chained_profiles
    rows += [
        dict(zip(["name", "zip_code", "employer"], values)) for values in edge_cases
    ]
    tables = write_tables(tmp_path, individual_contributions=rows)

    def normalize_field(text, strip_pattern):
        return re.sub(strip_pattern, "", text).encode().upper()

    def profiles_match(a, b):
        has_employer = (
            a[2] is not None
            and normalize_field(a[2], "[ -]").decode()
            not in donors.EMPLOYER_PLACEHOLDERS
        )
        return (None not in (a[1], b[1]) and a[1][:5] == b[1][:5]) or (
            has_employer and a[2] == b[2]
        )

    amounts = defaultdict(list)
    profiles_by_name = defaultdict(set)
    for row in table_rows(tables, "individual_contributions"):
        if row["name"] is not None:
            profile = row["name"], row["zip_code"], row["employer"]
            amounts[profile] += [row["transaction_amt"]] * (
                row["transaction_amt"] is not None
            )
            profiles_by_name[normalize_field(row["name"], "[ ,.]")].add(profile)
    expected_clusters = find_connected_components(
        (a, b)
        for group in profiles_by_name.values()
        for a in group
        for b in group
        if a == b or profiles_match(a, b)
    )

    actual_clusters = defaultdict(set)
    for row in donors.donor_identity_resolution(spark, tables).collect():
        actual_clusters[row[3:]].add(row[:3])
    assert set(map(frozenset, actual_clusters.values())) == expected_clusters
    assert len({donor_id for donor_id, *_ in actual_clusters}) == len(expected_clusters)
    for (_, profile_count, donor_total), cluster in actual_clusters.items():
        donor_amounts = [amount for profile in cluster for amount in amounts[profile]]
        assert (profile_count, donor_total) == (
            len(cluster),
            sum(donor_amounts) if donor_amounts else None,
        )


@pytest.fixture(scope="module")
def many_gifts(rough_tables, tmp_path_factory):
    """Contributions from ``rough_tables``, plus a committee whose donors, amounts and employers fill every sketch."""
    rng = random.Random(3)
    synthetic_rows = [
        {
            "cycle_year": rng.choice([2022, 2024]),
            "name": f"DONOR {rng.randrange(60_000)}",
            "employer": f"FIRM {int(rng.paretovariate(0.05))}",
            "transaction_amt": f"{rng.lognormvariate(4, 2):.2f}",
        }
        for _ in range(80_000)
    ]
    rows = table_rows(rough_tables, "individual_contributions") + synthetic_rows
    tables = write_tables(
        tmp_path_factory.mktemp("gifts"), individual_contributions=rows
    )
    return tables, table_rows(tables, "individual_contributions")


def test_distinct_donor_estimates_stay_within_five_percent(spark, many_gifts):
    tables, rows = many_gifts
    donors_by_group = defaultdict(list)
    for row in rows:
        if None not in (row["name"], row["zip_code"], row["cmte_id"]):
            for cycle in (row["cycle_year"], None):
                donors_by_group[row["cmte_id"], cycle].append(
                    (row["name"], row["zip_code"][:5])
                )
    result_rows = contributions.approx_distinct_donors(spark, tables).collect()
    assert to_multiset(*(row[:3] for row in result_rows)) == to_multiset(
        *((*key, len(donor_keys)) for key, donor_keys in donors_by_group.items())
    )
    for row in result_rows:
        assert row.donors == pytest.approx(
            len(set(donors_by_group[row[:2]])), rel=0.05, abs=1
        )


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(
    spark, many_gifts
):
    tables, rows = many_gifts
    amounts_by_group = defaultdict(list)
    for row in rows:
        if None not in (row["cmte_id"], row["transaction_amt"]):
            amounts_by_group[row["cycle_year"], row["cmte_id"]].append(
                row["transaction_amt"]
            )
    result_rows = contributions.approx_gift_quantiles(spark, tables).collect()
    assert to_multiset(*(row[:3] for row in result_rows)) == to_multiset(
        *((*key, len(amounts)) for key, amounts in amounts_by_group.items())
    )
    for row in result_rows:
        amounts = sorted(amounts_by_group[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in amounts
            assert bisect.bisect_left(amounts, estimate) <= (quantile + 0.01) * len(
                amounts
            )
            assert bisect.bisect_right(amounts, estimate) >= (quantile - 0.01) * len(
                amounts
            )


def test_finds_all_frequent_employers_with_bounded_count_error(spark, many_gifts):
    tables, rows = many_gifts
    counts = Counter(
        (row["cycle_year"], row["employer"])
        for row in rows
        if row["employer"] is not None
    )
    rows_per_cycle = Counter(cycle for cycle, _ in counts.elements())
    assert len(counts) > 4 * contributions.MAX_TRACKED_EMPLOYERS
    results_by_key = {
        row[:2]: row
        for row in contributions.approx_frequent_employers(spark, tables).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.002 * rows_per_cycle[key[0]]
    } <= results_by_key.keys()
    for key, row in results_by_key.items():
        assert row.cycle_rows == rows_per_cycle[row.cycle_year]
        assert counts[key] >= 0.001 * row.cycle_rows >= abs(row.gifts - counts[key])


def test_payee_names_and_their_trigrams_are_never_broadcast(
    spark, tmp_path, monkeypatch
):
    original_materialize = set_joins.materialize
    plans = []

    def materialize_spy(df, purpose):
        plans.append(final_plan(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(set_joins, "materialize", materialize_spy)
    # Name variants of a fictional vendor.
    names = ["QUILLON PRES", "QUILLON PRESS", "Quillon Press"]
    tables = write_tables(
        tmp_path,
        operating_expenditures=[{"state": "CA", "name": name} for name in names],
    )
    result_df = spending.similar_payee_names(spark, tables)
    assert collect_multiset(result_df) == to_multiset(
        ["CA", *names[:2], 10 / 11],
        ["CA", *names[::2], 10 / 11],
        ["CA", *names[1:], 1.0],
    )
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, final_plan(result_df)]
    )
