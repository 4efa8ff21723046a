"""Tests for running a corpus query from the command line."""

from tallyframe.llm.__main__ import main
from tests.llm.corpus import documents


def test_runs_query_and_writes_output(spark, tmp_path):
    documents(spark, ["one two", "three"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["packed_sequences", str(tmp_path), f"{tmp_path}/packed"])
    segments = spark.read.parquet(f"{tmp_path}/packed").collect()
    assert sorted(segment.length for segment in segments) == [2, 3]
