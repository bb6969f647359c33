"""The publisher's static code lists and the display labels used in the models."""

DEFAULT_CYCLES = (2024,)

# Postal codes of the 50 states and the District of Columbia. Territories are excluded from the models.
STATES = tuple("""
    AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY
    """.split())
# US denotes a nationwide race, such as a presidential election.
DOMESTIC_STATE_CODES = (*STATES, "US")

# One-letter codes and their labels. Saved dashboard filters match the labels, so "Fundrasier" stays misspelled.
AMENDMENT_STATUS = {"N": "New", "A": "Amendment", "T": "Termination"}
INCUMBENCY = {"I": "Incumbent", "C": "Challenger", "O": "Open"}
OFFICES = {"H": "House", "S": "Senate", "P": "President"}
DESIGNATIONS = {
    "A": "Authorized by Candidate",
    "B": "Lobbyist/Registrant PAC",
    "D": "Leadership PAC",
    "J": "Joint Fundrasier",
    "P": "Principal Campaign Committee of Candidate",
    "U": "Unauthorized",
}
SPONSOR_KINDS = {
    "C": "Corporation",
    "L": "Membership Organization",
    "T": "Trade Association",
    "V": "Cooperative",
    "W": "Corporation Without Capital Stock",
}

# Transaction types of independent expenditures (24E, 24A) and communication costs (24F, 24N).
SUPPORT_TRANSACTION_TYPES = ("24E", "24F")
OPPOSE_TRANSACTION_TYPES = ("24A", "24N")
INDEPENDENT_EXPENDITURES = ("24A", "24E")

# Memo rows itemize amounts already reported in another row.
IS_MEMO = "memo_cd <=> 'X'"

# Per-election limit on an individual's contributions to a candidate's committee, in dollars by cycle.
CONTRIBUTION_LIMITS = {
    **dict.fromkeys(range(1976, 2004, 2), 1000),
    **{2004: 2000, 2006: 2100, 2008: 2300, 2010: 2400, 2012: 2500, 2014: 2600},
    **{2016: 2700, 2018: 2700, 2020: 2800, 2022: 2900, 2024: 3300, 2026: 3500},
}
# Small-donor threshold (inclusive), applied to a donor's total per committee and cycle.
SMALL_DONOR_DOLLARS = 200

# Maps each codebook to the (code, label) column names of its lookup table.
CODEBOOKS = {
    "parties": ("party_code", "party"),
    "committee_types": ("cmte_tp_code", "committee_type"),
    "report_types": ("rpt_tp_code", "report_type"),
    "transaction_types": ("tran_tp_code", "transaction_type"),
}
# Maps each coded field to its codebook. Applies to every dataset that declares the field.
CODED_FIELDS = {
    "cand_pty_affiliation": "parties",
    "cmte_pty_affiliation": "parties",
    "cmte_tp": "committee_types",
    "rpt_tp": "report_types",
    "transaction_tp": "transaction_types",
}
