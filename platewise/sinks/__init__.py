"""Writers for tables, spreadsheets and PDF reports. Previous output is never deleted."""
