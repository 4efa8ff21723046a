"""Tests that the corpus queries match their reference SQL."""

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm import queries, specifications
from tests.support.checks import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        "boilerplate_lines",
        "benchmark_overlap",
        "near_duplicate_groups",
        "similar_embedding_groups",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(
            getattr(specifications, f"{query.upper()}_SQL")
        ).to_arrow_table()
    result_df = getattr(queries, query)(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected.to_pylist())
