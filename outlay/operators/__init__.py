"""DataFrame-to-DataFrame operators of the spend, experiment and ledger jobs."""
