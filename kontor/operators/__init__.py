"""DataFrame operators of the ledger warehouse.

clean      typing the raw ledger, finding values that do not type
keys       surrogate keys by first appearance or by sort order
ordering   exact global numbering and ranking at any scale
star       dimensions and the fact table
timeseries gaps, day spines and gap-filled balances
kpis       account KPIs
quality    key, link, length and reconciliation checks
profile    shape, column and value profiles of any table
"""
