"""Jobs that publish one model: a staging model as a temp view, a mart as the table ``<output>/marts/<name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import DEFAULT_CYCLES
from warchest.datasets import DATASETS
from warchest.plans.models import MODELS, Cycles, ModelCatalog, edition_name
from warchest.sources.warehouse import Warehouse


def publish_view(models: ModelCatalog, name: str) -> DataFrame:
    """Register the model ``name`` as a temp view of the same name, and return the view."""
    models[name].createOrReplaceTempView(name)
    return models[name].sparkSession.table(name)


def write_mart(models: ModelCatalog, name: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the mart ``name`` for the catalog's cycles only. Models planned afterwards read the stored table."""
    models[name] = warehouse.publish(
        models[name], f"marts/{name}", edition_name(models.cycles)
    )
    return models[name]


def publish_mart(models: ModelCatalog, name: str, warehouse: Warehouse) -> DataFrame:
    """Write the mart ``name`` and register it as a temp view."""
    stored_df = write_mart(models, name, warehouse)
    stored_df.createOrReplaceTempView(name)
    return stored_df


def read_mart(warehouse: Warehouse, name: str, cycles: Cycles) -> DataFrame | None:
    """Read the latest build of the mart ``name`` for exactly these ``cycles``, or return None if it does not exist."""
    mart_key = f"marts/{name}", edition_name(cycles)
    return warehouse.read(*mart_key) if warehouse.has(*mart_key) else None


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    cycles: Cycles = DEFAULT_CYCLES,
) -> DataFrame:
    """Run a Spark SQL ``statement`` that may reference any dataset or model.

    A mart that the warehouse in ``data_dir`` has stored for these ``cycles`` is read; everything else is computed.
    """
    models = ModelCatalog.open(spark, data_dir, cycles)
    warehouse = Warehouse(spark, data_dir)
    for name in [*DATASETS, *MODELS]:
        if name in statement.lower():
            if (stored_df := read_mart(warehouse, name, cycles)) is not None:
                models[name] = stored_df
            publish_view(models, name)
    return spark.sql(statement)


def stg_candidates(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Publish the view of candidates with party, district and incumbency decoded."""
    return publish_view(ModelCatalog.open(spark, data_dir, cycles), "stg_candidates")


def stg_committees(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Publish the view of committees with type, party, designation and sponsor type decoded."""
    return publish_view(ModelCatalog.open(spark, data_dir, cycles), "stg_committees")


def stg_individual_contributions(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Publish the decoded view of individual contributions, with five-character ZIP codes."""
    return publish_view(
        ModelCatalog.open(spark, data_dir, cycles), "stg_individual_contributions"
    )


def stg_committee_contributions(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Publish the decoded view of committee contributions and spending for or against candidates."""
    return publish_view(
        ModelCatalog.open(spark, data_dir, cycles), "stg_committee_contributions"
    )


def stg_committee_transactions(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Publish the decoded view of transactions between committees."""
    return publish_view(
        ModelCatalog.open(spark, data_dir, cycles), "stg_committee_transactions"
    )


def stg_operating_expenditures(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Publish the decoded view of committee operating expenditures."""
    return publish_view(
        ModelCatalog.open(spark, data_dir, cycles), "stg_operating_expenditures"
    )


def agg_indiv_contr_by_cand(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the mart of individual contribution totals by candidate."""
    return publish_mart(
        ModelCatalog.open(spark, data_dir, cycles),
        "agg_indiv_contr_by_cand",
        Warehouse(spark, output),
    )


def agg_indiv_contr_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the mart of individual contribution totals by donor state."""
    return publish_mart(
        ModelCatalog.open(spark, data_dir, cycles),
        "agg_indiv_contr_by_state",
        Warehouse(spark, output),
    )


def agg_oper_exp_by_comm(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the mart of domestic expenditures, each with its committee's name."""
    return publish_mart(
        ModelCatalog.open(spark, data_dir, cycles),
        "agg_oper_exp_by_comm",
        Warehouse(spark, output),
    )


def agg_oper_exp_by_cand(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the mart of domestic expenditures made by candidates' own committees."""
    return publish_mart(
        ModelCatalog.open(spark, data_dir, cycles),
        "agg_oper_exp_by_cand",
        Warehouse(spark, output),
    )


def agg_oper_exp_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the mart of committee spending by category."""
    return publish_mart(
        ModelCatalog.open(spark, data_dir, cycles),
        "agg_oper_exp_categories",
        Warehouse(spark, output),
    )


def fct_committee_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = DEFAULT_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the fact table of committee contributions and spending for or against candidates."""
    return publish_mart(
        ModelCatalog.open(spark, data_dir, cycles),
        "fct_committee_contributions",
        Warehouse(spark, output),
    )


def agg_indiv_contr_by_cand_all_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate mart with all cycles pooled.

    A contribution is counted once per matching linkage and candidate row from any cycle.
    """
    return ModelCatalog.open(spark, data_dir, None)["agg_indiv_contr_by_cand"]


def agg_indiv_contr_by_cand_per_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    cycles: Cycles = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the candidate mart per cycle in one pass, so contributions are not double-counted across cycles.

    If ``cycles`` is given, only those partitions are overwritten.
    """
    models = ModelCatalog.open(spark, data_dir, cycles, per_cycle=True)
    totals = models["agg_indiv_contr_by_cand"]
    schema = f"{totals.drop('cycle_year').schema.toDDL()}, cycle_year INT"
    table = Warehouse(spark, output).table(
        "marts/agg_indiv_contr_by_cand_per_cycle", schema, "cycle_year"
    )
    cycles_to_overwrite = (
        table.partition_values() if models.cycles is None else models.cycles
    )
    table.replace(totals, [[cycle] for cycle in cycles_to_overwrite])
    return table.read().select(*totals.columns)
