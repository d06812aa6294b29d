"""Data quality audits for missing values, entry errors and duplicates in venue uploads."""
