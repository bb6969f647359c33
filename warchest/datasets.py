"""File codes, keys and schemas for the publisher's ten bulk datasets."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

# (keyword, parse type) rules. The first keyword found in the upper-cased declared type applies; the default is text.
PARSE_RULES = (
    ("DATE", "date"),
    ("VARCHAR", "text"),
    ("STRING", "text"),
    ("NUMBER", "number"),
    ("NUMERIC", "number"),
    ("INT", "integer"),
    ("FLOAT", "number"),
    ("DECIMAL", "number"),
    ("BOOLEAN", "boolean"),
    ("TIMESTAMP", "timestamp"),
    ("TIME", "time"),
)

_SPARK_TYPES = {
    "text": "STRING",
    "number": "DOUBLE",
    "integer": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP_NTZ",
    "time": "STRING",
}


@dataclass(frozen=True)
class Field:
    """A schema field. ``size`` is the maximum length in code points for text, or the precision for numbers."""

    name: str
    parse_as: str
    size: int | None = None
    scale: int = 0

    @classmethod
    def declared(cls, name: str, data_type: str | None) -> Field:
        """The field a data dictionary describes as, say, ``("TRANSACTION_AMT", "NUMBER(14,2)")``."""
        data_type = (data_type or "").upper()
        parse_as = next(
            (parse_type for keyword, parse_type in PARSE_RULES if keyword in data_type),
            "text",
        )
        size_match = re.search(r"\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", data_type)
        if size_match is None or parse_as not in ("text", "number"):
            return cls(name.lower(), parse_as)
        return cls(name.lower(), parse_as, int(size_match[1]), int(size_match[2] or 0))

    @property
    def column(self) -> str:
        """The name as a quoted SQL identifier, since data dictionary names may contain any character."""
        return f"`{self.name.replace('`', '``')}`"

    @property
    def exact_type(self) -> str:
        """The Spark type that covers the full declared range; 19-digit IDs require a decimal."""
        if self.parse_as == "number" and self.size:
            return f"DECIMAL({self.size},{self.scale})"
        return _SPARK_TYPES[self.parse_as]

    @property
    def compact_type(self) -> str:
        """The Spark type used in table directories, which store whole numbers as INT or BIGINT."""
        if self.parse_as == "number" and self.size and not self.scale:
            return "INT" if self.size <= 4 else "BIGINT"
        return self.exact_type


@dataclass(frozen=True)
class Dataset:
    """A flat-file dataset published once per two-year cycle."""

    name: str
    file_code: str
    key: str
    fields: tuple[Field, ...]
    amount: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def exact_schema(self) -> str:
        """The DDL schema with the exact types written by ingest."""
        return ", ".join(f"{field.column} {field.exact_type}" for field in self.fields)

    @property
    def compact_schema(self) -> str:
        """The DDL schema with the compact types used in table directories."""
        return ", ".join(f"{field.name} {field.compact_type}" for field in self.fields)


def parse_layout(ddl: str) -> tuple[Field, ...]:
    """Fields from text such as ``"cand_id VARCHAR(9), ttl_receipts NUMBER(14,2)"``."""
    return tuple(
        Field.declared(*entry.split()) for entry in re.split(r",\s+", ddl.strip())
    )


# The publisher's record layouts, in file order. Misspelled column names match the source.
_TRANSACTION_LAYOUT = parse_layout("""
    cmte_id VARCHAR(9), amndt_ind VARCHAR(1), rpt_tp VARCHAR(3), transaction_pgi VARCHAR(5), image_num VARCHAR(18),
    transaction_tp VARCHAR(3), entity_tp VARCHAR(3), name VARCHAR(200), city VARCHAR(30), state VARCHAR(2),
    zip_code VARCHAR(9), employer VARCHAR(38), occupation VARCHAR(38), transaction_dt DATE,
    transaction_amt NUMBER(14,2), other_id VARCHAR(9), tran_id VARCHAR(32), file_num NUMBER(22), memo_cd VARCHAR(1),
    memo_text VARCHAR(100), sub_id NUMBER(19)
""")
_CANDIDATE_TRANSACTION_LAYOUT = parse_layout("""
    cmte_id VARCHAR(9), amndt_ind VARCHAR(1), rpt_tp VARCHAR(3), transaction_pgi VARCHAR(5), image_num VARCHAR(18),
    transaction_tp VARCHAR(3), entity_tp VARCHAR(3), name VARCHAR(200), city VARCHAR(30), state VARCHAR(2),
    zip_code VARCHAR(9), employer VARCHAR(38), occupation VARCHAR(38), transaction_dt DATE,
    transaction_amt NUMBER(14,2), other_id VARCHAR(9), cand_id VARCHAR(9), tran_id VARCHAR(32), file_num NUMBER(22),
    memo_cd VARCHAR(1), memo_text VARCHAR(100), sub_id NUMBER(19)
""")
_EXPENDITURE_LAYOUT = parse_layout("""
    cmte_id VARCHAR(9), amndt_ind VARCHAR(1), rpt_yr NUMBER(4), rpt_tp VARCHAR(3), image_num VARCHAR(18),
    line_num VARCHAR(420), form_tp_cd VARCHAR(8), sched_tp_cd VARCHAR(8), name VARCHAR(200), city VARCHAR(30),
    state VARCHAR(2), zip_code VARCHAR(9), transaction_dt DATE, transaction_amt NUMBER(14,2),
    transaction_pgi VARCHAR(5), purpose VARCHAR(100), category VARCHAR(3), category_desc VARCHAR(40),
    memo_cd VARCHAR(1), memo_text VARCHAR(100), entity_tp VARCHAR(3), sub_id NUMBER(19), file_num NUMBER(7),
    tran_id VARCHAR(32), back_ref_tran_id VARCHAR(32)
""")
_CANDIDATE_LAYOUT = parse_layout("""
    cand_id VARCHAR(9), cand_name VARCHAR(200), cand_pty_affiliation VARCHAR(3), cand_election_yr NUMBER(4),
    cand_office_st VARCHAR(2), cand_office VARCHAR(1), cand_office_district VARCHAR(2), cand_ici VARCHAR(1),
    cand_status VARCHAR(1), cand_pcc VARCHAR(9), cand_st1 VARCHAR(34), cand_st2 VARCHAR(34), cand_city VARCHAR(30),
    cand_st VARCHAR(2), cand_zip VARCHAR(9)
""")
_COMMITTEE_LAYOUT = parse_layout("""
    cmte_id VARCHAR(9), cmte_nm VARCHAR(200), tres_nm VARCHAR(90), cmte_st1 VARCHAR(34), cmte_st2 VARCHAR(34),
    cmte_city VARCHAR(30), cmte_st VARCHAR(2), cmte_zip VARCHAR(9), cmte_dsgn VARCHAR(1), cmte_tp VARCHAR(1),
    cmte_pty_affiliation VARCHAR(3), cmte_filing_freq VARCHAR(1), org_tp VARCHAR(1), connected_org_nm VARCHAR(200),
    cand_id VARCHAR(9)
""")
_LINKAGE_LAYOUT = parse_layout("""
    cand_id VARCHAR(9), cand_election_yr NUMBER(4), fec_election_yr NUMBER(4), cmte_id VARCHAR(9),
    cmte_tp VARCHAR(1), cmte_dsgn VARCHAR(1), linkage_id NUMBER(12)
""")
_CANDIDATE_SUMMARY_LAYOUT = parse_layout("""
    cand_id VARCHAR(9), cand_name VARCHAR(200), cand_ici VARCHAR(1), pty_cd VARCHAR(1),
    cand_pty_affiliation VARCHAR(3), ttl_receipts NUMBER(14,2), trans_from_auth NUMBER(14,2), ttl_disb NUMBER(14,2),
    trans_to_auth NUMBER(14,2), coh_bop NUMBER(14,2), coh_cop NUMBER(14,2), cand_contrib NUMBER(14,2),
    cand_loans NUMBER(14,2), other_loans NUMBER(14,2), cand_loan_repay NUMBER(14,2), other_loan_repay NUMBER(14,2),
    debts_owed_by NUMBER(14,2), ttl_indiv_contrib NUMBER(14,2), cand_office_st VARCHAR(2),
    cand_office_district VARCHAR(2), spec_election VARCHAR(1), prim_election VARCHAR(1), run_election VARCHAR(1),
    gen_election VARCHAR(1), gen_election_precent NUMBER(7,4), other_pol_cmte_contrib NUMBER(14,2),
    pol_pty_contrib NUMBER(14,2), cvg_end_dt DATE, indiv_refunds NUMBER(14,2), cmte_refunds NUMBER(14,2)
""")
_COMMITTEE_SUMMARY_LAYOUT = parse_layout("""
    cmte_id VARCHAR(9), cmte_nm VARCHAR(200), cmte_tp VARCHAR(1), cmte_dsgn VARCHAR(1), cmte_filing_freq VARCHAR(1),
    ttl_receipts NUMBER(14,2), trans_from_aff NUMBER(14,2), indv_contrib NUMBER(14,2),
    other_pol_cmte_contrib NUMBER(14,2), cand_contrib NUMBER(14,2), cand_loans NUMBER(14,2),
    ttl_loans_received NUMBER(14,2), ttl_disb NUMBER(14,2), tranf_to_aff NUMBER(14,2), indv_refunds NUMBER(14,2),
    other_pol_cmte_refunds NUMBER(14,2), cand_loan_repay NUMBER(14,2), loan_repay NUMBER(14,2), coh_bop NUMBER(14,2),
    coh_cop NUMBER(14,2), debts_owed_by NUMBER(14,2), nonfed_trans_received NUMBER(14,2),
    contrib_to_other_cmte NUMBER(14,2), ind_exp NUMBER(14,2), pty_coord_exp NUMBER(14,2),
    nonfed_share_exp NUMBER(14,2), cvg_end_dt DATE
""")

DATASETS = {
    dataset.name: dataset
    for dataset in (
        Dataset(
            "individual_contributions",
            "indiv",
            "sub_id",
            _TRANSACTION_LAYOUT,
            "transaction_amt",
        ),
        Dataset(
            "committee_contributions",
            "pas2",
            "sub_id",
            _CANDIDATE_TRANSACTION_LAYOUT,
            "transaction_amt",
        ),
        Dataset(
            "committee_transactions",
            "oth",
            "sub_id",
            _TRANSACTION_LAYOUT,
            "transaction_amt",
        ),
        Dataset(
            "operating_expenditures",
            "oppexp",
            "sub_id",
            _EXPENDITURE_LAYOUT,
            "transaction_amt",
        ),
        Dataset("candidate_master", "cn", "cand_id", _CANDIDATE_LAYOUT),
        Dataset("committee_master", "cm", "cmte_id", _COMMITTEE_LAYOUT),
        Dataset("cand_comm_linkage", "ccl", "linkage_id", _LINKAGE_LAYOUT),
        Dataset(
            "candidate_summary",
            "weball",
            "cand_id",
            _CANDIDATE_SUMMARY_LAYOUT,
            "ttl_receipts",
        ),
        Dataset(
            "congressional_campaigns",
            "webl",
            "cand_id",
            _CANDIDATE_SUMMARY_LAYOUT,
            "ttl_receipts",
        ),
        Dataset(
            "pac_summary", "webk", "cmte_id", _COMMITTEE_SUMMARY_LAYOUT, "ttl_receipts"
        ),
    )
}

TRANSACTION_DATASETS = tuple(
    name for name, dataset in DATASETS.items() if dataset.amount == "transaction_amt"
)
SUMMARY_DATASETS = tuple(
    name for name, dataset in DATASETS.items() if dataset.amount == "ttl_receipts"
)


def select_datasets(requested: Iterable[str | Dataset] | None = None) -> list[Dataset]:
    """Look up datasets by name, defaulting to all. ``Dataset`` instances pass through to allow custom layouts."""
    requested = list(DATASETS if requested is None else dict.fromkeys(requested))
    unknown = [
        name for name in requested if isinstance(name, str) and name not in DATASETS
    ]
    if unknown:
        raise ValueError(f"Unknown datasets {unknown}; choose from {list(DATASETS)}")
    return [DATASETS[item] if isinstance(item, str) else item for item in requested]
