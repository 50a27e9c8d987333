"""Data quality checks and failure diagnostics for landed files, staged rows and the warehouse."""
