"""Helpers for comparing actual and expected results and inspecting query plans."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.specifications import build_specification_sql
from tests.support.builders import SCHEMAS, make_arrow_table


def run_sql(sql, data_dir, **table_overrides):
    """Run SQL in DuckDB over a data directory, optionally overriding tables with the given rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if name in table_overrides:
                conn.register(name, make_arrow_table(name, table_overrides[name]))
            else:
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def get_expected_rows(name, data_dir, **table_overrides):
    return run_sql(
        build_specification_sql(name), data_dir, **table_overrides
    ).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect rows as tuples sorted by repr, which orders nulls after strings."""
    return sorted((tuple(row.values()) for row in collect_rows(df)), key=repr)


def _sort_key(row):
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(df, expected):
    """Assert that the DataFrame matches the expected dicts in any order, with a float tolerance."""

    def normalize_and_sort(rows):
        normalized = [
            {
                k: round(v.timestamp() * 1e6) if hasattr(v, "tzinfo") else v
                for k, v in row.items()
            }
            for row in rows
        ]
        return sorted(normalized, key=_sort_key)

    actual = normalize_and_sort(collect_rows(df))
    expected = normalize_and_sort(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[name], float):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same schema and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(df, expected.to_pylist())


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df):
    """Execute the query and return the total row count across its shuffle stages."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)", get_physical_plan(df)
    )
    assert counts, "the plan has no shuffle"
    return sum(map(float, counts))


def count_scanned_files(df):
    """Count the Parquet files the plan scans after pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = [leaves.apply(n) for n in range(leaves.size())]
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def snapshot_files(directory):
    """Map each file under a directory to its (mtime, content), for change detection."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        str(f.relative_to(directory)): (f.stat().st_mtime_ns, f.read_bytes())
        for f in files
    }
