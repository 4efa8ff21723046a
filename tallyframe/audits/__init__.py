"""Data quality checks for incoming files, rows, bulletins and candidate names."""
