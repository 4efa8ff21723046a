"""Readers for the input tables, folders of files, delimited bulletins and ZIP archives."""
