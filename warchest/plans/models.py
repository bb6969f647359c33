"""Registry of the twelve models and their dependencies."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import DEFAULT_CYCLES
from warchest.functions.literals import is_in
from warchest.operators.lookups import Codebooks
from warchest.plans import marts, staging
from warchest.sources.inputs import RawTables, open_tables

Cycles = Sequence[int] | None
VIEW, TABLE = "view", "table"


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` takes the datasets and models in ``reads``, plus the codebooks for a view.

    For a model that only aggregates a row-level mart, ``grain`` lists the grouping columns it needs.
    """

    materialized: str
    build: Callable[..., DataFrame]
    reads: Sequence[str]
    amount: str | None = "transaction_amt"
    grain: Sequence[str] = ()


# Listed in dependency order: each model comes after its upstream models.
MODELS = {
    "stg_candidates": Model(VIEW, staging.candidates, ["candidate_master"], None),
    "stg_committees": Model(VIEW, staging.committees, ["committee_master"], None),
    "stg_individual_contributions": Model(
        VIEW, staging.individual_contributions, ["individual_contributions"]
    ),
    "stg_committee_contributions": Model(
        VIEW, staging.committee_contributions, ["committee_contributions"]
    ),
    "stg_committee_transactions": Model(
        VIEW, staging.committee_transactions, ["committee_transactions"]
    ),
    "stg_operating_expenditures": Model(
        VIEW, staging.operating_expenditures, ["operating_expenditures"]
    ),
    "agg_indiv_contr_by_cand": Model(
        TABLE,
        marts.candidate_totals,
        ["stg_individual_contributions", "cand_comm_linkage", "stg_candidates"],
        "total_contributions",
    ),
    "agg_indiv_contr_by_state": Model(
        TABLE, marts.state_totals, ["stg_individual_contributions"], "sum_indiv_contr"
    ),
    "agg_oper_exp_by_comm": Model(
        TABLE,
        marts.committee_spending,
        ["stg_operating_expenditures", "stg_committees"],
    ),
    "agg_oper_exp_by_cand": Model(
        TABLE,
        marts.candidate_spending,
        ["stg_operating_expenditures", "stg_committees", "stg_candidates"],
    ),
    "agg_oper_exp_categories": Model(
        TABLE, marts.category_totals, ["agg_oper_exp_by_comm"], grain=["category_desc"]
    ),
    "fct_committee_contributions": Model(
        TABLE,
        marts.committee_money,
        ["stg_committee_contributions", "stg_candidates", "stg_committees"],
    ),
}


def edition_name(cycles: Cycles) -> str:
    """Return the storage name for outputs built from ``cycles``, such as ``cycles-2022-2024``."""
    return "cycles-" + (
        "all" if cycles is None else "-".join(map(str, sorted(set(cycles))))
    )


class ModelCatalog:
    """Lazily built query plans for the datasets and models of the given ``cycles``; ``None`` means all cycles.

    Multiple cycles are pooled by default, so a contribution is counted once for every cycle's linkage and candidate
    row. ``per_cycle`` keeps ``cycle_year`` on every model instead, and joins rows only within a cycle.
    """

    def __init__(
        self,
        tables: RawTables,
        cycles: Cycles = DEFAULT_CYCLES,
        *,
        per_cycle: bool = False,
        codebook_entries: DataFrame | None = None,
    ) -> None:
        self.tables = tables
        self.cycles = None if cycles is None else sorted(set(cycles))
        self._per_cycle = per_cycle
        self._codebook_entries = codebook_entries
        self._plans: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        cycles: Cycles,
        *,
        per_cycle: bool = False,
    ) -> ModelCatalog:
        """Create a catalog over the table directory or warehouse at ``data_dir``."""
        return cls(open_tables(spark, data_dir), cycles, per_cycle=per_cycle)

    @cached_property
    def codebooks(self) -> Codebooks:
        entries = self._codebook_entries
        return Codebooks(self.tables.codebook_entries() if entries is None else entries)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = (
                self._model(name)
                if name in MODELS
                else self.in_cycles(self.tables.dataset(name))
            )
        return self._plans[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Register ``df``, typically a stored table, as ``name`` for models planned after this call."""
        self._plans[name] = df

    def reading(self, dataset: str, df: DataFrame) -> ModelCatalog:
        """Return a copy that replans all models with ``df`` in place of ``dataset``. This catalog is unchanged."""
        catalog = copy.copy(self)
        catalog._plans = {dataset: df}
        return catalog

    def at_grain(self, name: str, grain: Sequence[str]) -> DataFrame:
        """Return the cheapest form of a row-level mart for a caller that only sums its amount by ``grain``.

        Reuse the mart if it is already in the catalog; otherwise pre-aggregate without building the row-level mart.
        """
        return (
            self._model(name, by=grain)
            if grain and name not in self._plans
            else self[name]
        )

    def in_cycles(self, df: DataFrame) -> DataFrame:
        """Filter raw batch or streaming rows to the catalog's cycles, dropping ``cycle_year`` unless ``per_cycle``."""
        if self.cycles is not None:
            df = df.filter(is_in("cycle_year", self.cycles))
        return df if self._per_cycle else df.drop("cycle_year")

    def _model(self, name: str, **options: object) -> DataFrame:
        model = MODELS[name]
        if model.materialized == VIEW:
            options["codebooks"] = self.codebooks
        return model.build(
            *(self.at_grain(source, model.grain) for source in model.reads), **options
        )
