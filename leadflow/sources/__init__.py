"""Reading the lead tables, validating uploads, snapshots and CSV export."""
