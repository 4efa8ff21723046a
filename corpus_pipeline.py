"""Convert raw documents into packed training sequences in five stages.

Each stage takes a session, the previous stage's output and the data folder. Its result is written
to shared storage as Parquet and read back, so losing an executor recomputes at most one stage.
All stages but the last preserve their input columns, regardless of name. In every stage, texts
are processed without truncation, rows with null or duplicate ids are treated as ordinary
documents, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.boilerplate import remove_boilerplate
from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.near_duplicates import drop_near_duplicates
from tallyframe.llm.queries import (
    TOXIC_FROM,
    pack_documents,
    toxicity_model,
    use_small_batches,
)
from tallyframe.llm.tables import read_corpus_table
from tallyframe.llm.toxicity import score_toxicity
from tallyframe.paths import join_path
from tallyframe.session import build_session
from tallyframe.workspace import new_scratch_path


def _nest_original_columns(docs: DataFrame) -> DataFrame:
    """Nest all input columns in an `original` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model for `sf_dir`, treating null text as empty."""
    scored_df = score_toxicity(
        _nest_original_columns(docs), toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("toxicity") < TOXIC_FROM).select("original.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only boilerplate.

    `n_chars` is recomputed when the text changes. Null and blank texts pass through unchanged.
    """
    cleaned_df = remove_boilerplate(
        _nest_original_columns(docs), site="original.source"
    )
    is_changed = F.col("n_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("original.n_chars"))
    updated_doc = (
        F.col("original").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    # Filter with explode: a where clause would make Spark rebuild each text twice.
    retained_docs = F.filter(
        F.array(updated_doc), lambda doc: ~is_changed | doc["text"].rlike(r"\S")
    )
    return cleaned_df.select(F.explode(retained_docs).alias("doc")).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate cluster, plus all texts with no words."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item; null texts never match."""
    flagged_df = find_contamination(
        _nest_original_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("original.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences; null text yields only the end token."""
    use_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Each stage writes to its own subfolder of `output_dir`, by default a new shared scratch folder.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(join_path(output_dir, name))
        docs = spark.read.schema(result_df.schema).parquet(join_path(output_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("target", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data, arguments.target)
