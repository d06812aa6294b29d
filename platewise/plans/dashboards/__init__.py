"""Dashboard metrics, charts and reports for each menu."""
