"""kontor: an account-ledger warehouse on Spark.

Raw balance-event exports go in; a typed ledger, a star schema with
deterministic surrogate keys, integrity reports, KPI tables and gap-filled
daily balances come out.  Every step is a DataFrame -> DataFrame function
built from Spark's own operators, so Catalyst plans it and the work spreads
over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session", "schemas"]
