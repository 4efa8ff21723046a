"""Writers for Parquet tables, plain files and console previews."""
