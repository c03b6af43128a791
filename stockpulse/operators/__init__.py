"""DataFrame-to-DataFrame operators: loads, calendar, stock ledger, reports, audits."""
