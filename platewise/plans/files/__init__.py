"""Spreadsheet ingestion and export of spreadsheets and PDF reports."""
