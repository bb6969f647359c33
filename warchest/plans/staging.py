"""The six staging models: raw rows with their codes decoded.

Rows are dropped only if a required code is null or missing from its codebook. Duplicates, null IDs, memo rows
and amendments are all kept. Every model preserves ``cycle_year`` if its input has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from warchest.codes import AMENDMENT_STATUS, DESIGNATIONS, INCUMBENCY, SPONSOR_KINDS
from warchest.functions.literals import label_or_code, label_or_null
from warchest.functions.text import zip5
from warchest.operators.lookups import Codebooks

_AMENDMENT_STATUS = f"{label_or_code('amndt_ind', AMENDMENT_STATUS)} AS amndt_ind"


def cycle_columns(df: DataFrame) -> list[str]:
    """Return ``["cycle_year"]`` if ``df`` has that column, otherwise an empty list."""
    return ["cycle_year"] if "cycle_year" in df.columns else []


def candidates(master: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Stage candidates with a known party code, building a district label such as ``CA12`` and decoding incumbency."""
    return codebooks.decode(master, "cand_pty_affiliation").selectExpr(
        *cycle_columns(master),
        *"cand_id cand_name party cand_election_yr cand_office_st cand_office cand_city cand_st".split(),
        "concat(cand_office_st, cand_office_district) AS cand_office_district",
        f"{label_or_null('cand_ici', INCUMBENCY)} AS cand_ici",
        "cand_status",
    )


def committees(master: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Stage committees with a known type code. Most have no party, so an unmatched party only yields a null label."""
    decoded_df = codebooks.decode(master, "cmte_tp")
    return codebooks.decode(
        decoded_df, "cmte_pty_affiliation", keep_unlisted=True
    ).selectExpr(
        *cycle_columns(master),
        *"cmte_id cmte_nm cmte_city cmte_zip connected_org_nm cand_id committee_type party".split(),
        f"{label_or_code('cmte_dsgn', DESIGNATIONS)} AS cmte_dsgn",
        f"{label_or_code('org_tp', SPONSOR_KINDS)} AS org_tp",
    )


def individual_contributions(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Stage individual contributions.

    Only this model truncates ZIP codes to five characters and maps unknown amendment codes to null.
    """
    return codebooks.decode(raw, "rpt_tp", "transaction_tp").selectExpr(
        *cycle_columns(raw),
        *"sub_id cmte_id report_type transaction_pgi transaction_type entity_tp name city state".split(),
        f"{zip5('zip_code')} AS zip_code",
        *"employer occupation transaction_dt transaction_amt".split(),
        f"{label_or_null('amndt_ind', AMENDMENT_STATUS)} AS amndt_ind",
    )


def committee_contributions(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Stage committee contributions, keeping the raw transaction type to distinguish support from opposition."""
    return codebooks.decode(raw, "rpt_tp", "transaction_tp").selectExpr(
        *cycle_columns(raw),
        *"sub_id cmte_id transaction_pgi entity_tp cand_id name city state zip_code employer occupation".split(),
        *"report_type transaction_tp transaction_type transaction_dt transaction_amt other_id".split(),
        _AMENDMENT_STATUS,
    )


def committee_transactions(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Stage transactions between committees."""
    return codebooks.decode(raw, "rpt_tp", "transaction_tp").selectExpr(
        *cycle_columns(raw),
        *"sub_id report_type transaction_type cmte_id transaction_pgi entity_tp name city state zip_code".split(),
        *"employer occupation transaction_dt transaction_amt other_id memo_text".split(),
        _AMENDMENT_STATUS,
    )


def operating_expenditures(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Stage operating expenditures: committee payments to vendors and staff."""
    return codebooks.decode(raw, "rpt_tp").selectExpr(
        *cycle_columns(raw),
        *"sub_id cmte_id rpt_yr report_type name city state zip_code transaction_amt transaction_dt".split(),
        *"category_desc purpose memo_text".split(),
        _AMENDMENT_STATUS,
    )
