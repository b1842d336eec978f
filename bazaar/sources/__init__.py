"""Reading and writing tables: raw scans, landing-file loads, ledger, exports."""
