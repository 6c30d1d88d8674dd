"""Jobs: loads, backfills, incremental merges, audits and reports."""
