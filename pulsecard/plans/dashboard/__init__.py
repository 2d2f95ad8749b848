"""Dashboard reports: the detail feed, summary metrics and cell drill-downs."""
