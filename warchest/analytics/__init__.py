"""Candidate, committee, donor and payee analytics not covered by the dashboards."""
