"""Jobs over the hiring tables: import, reports, history and quality checks."""
