"""Data quality reports for the feeds: duplicates, unparseable dates, gaps, revisions and mismatches."""
