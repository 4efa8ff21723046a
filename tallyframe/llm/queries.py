"""Queries that run each corpus operator on a full table in `data_dir` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.boilerplate import remove_boilerplate
from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.embeddings import group_similar_vectors
from tallyframe.llm.identifiers import IDENTIFIER_KINDS
from tallyframe.llm.lattice import Vocabulary
from tallyframe.llm.likelihood import fit_language_model, score_likelihood
from tallyframe.llm.near_duplicates import group_near_duplicates
from tallyframe.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    conversation_examples,
    document_examples,
    pack_examples,
)
from tallyframe.llm.quality import fit_quality, score_quality
from tallyframe.llm.repeats import remove_repeats
from tallyframe.llm.sanitisation import find_revealing_terms, sanitise
from tallyframe.llm.tables import (
    is_held_out,
    read_corpus_table,
    tokenizer_file,
    training_labels,
)
from tallyframe.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

LABEL_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
TOXIC_FROM = 0.3
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)
# Split a document whenever a sequence would otherwise have more than this many unused tokens.
MAX_GAP = 16
# Cap loss tokens below the token limit so sequences have similar weight in a training step.
CONVERSATION_LIMITS = SequenceLimits(tokens=4096, segments=32, loss_tokens=3072)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each batch is copied several times in transfer to Python, so 64 MB is too much for small
    executors.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_corpus_table(spark, data_dir, "documents")


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = training_labels(spark, data_dir, "toxic", LABEL_FOLDS)
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning pieces with token `ids` and a checksum."""
    tokenizer = tokenizer_file(TOKENIZER)
    pieces = pack_examples(
        document_examples(docs), tokenizer, END_ID, SEQUENCE_LIMITS, MAX_GAP
    )
    return pieces.selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(
        _read_documents(spark, data_dir), "source", min_sites=10
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect identifiers and revealing terms in each document and redact them from its text."""
    docs = _read_documents(spark, data_dir)
    return sanitise(docs, find_revealing_terms(docs)).select(
        "doc_id",
        *(
            F.size(_filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(_format_spans(_filter_spans(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams that also occur in benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(_read_documents(spark, data_dir)).drop("ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations into padded sequences, with loss computed on assistant turns only.

    A conversation is split only if it exceeds the limits on its own.
    """
    use_small_batches(spark)
    examples = conversation_examples(
        read_corpus_table(spark, data_dir, "conversations")
    )
    pieces = pack_examples(
        examples, tokenizer_file(TOKENIZER), END_ID, CONVERSATION_LIMITS
    )
    return assemble_sequences(pieces, CONVERSATION_LIMITS.tokens, pad_id=END_ID)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the similarity of their two-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by 400-byte substrings repeated in the corpus.

    Also counts passages of over 50 words shared with another document, regardless of byte length.
    """
    return remove_repeats(
        _read_documents(spark, data_dir), min_bytes=400, report_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "bigint(size(shared_passages)) AS n_shared_passages",
        "aggregate(shared_passages, 0L, (sum, run) -> sum + run.end - run.start) AS n_shared_bytes",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(docs, training_labels(spark, data_dir, "quality", LABEL_FOLDS))
    return score_quality(docs, model, host="source", path="lang").select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).alias("kept"),
        "evidence",
        "host_prior",
        "path_prior",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant passages."""
    return score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a subword model fit on the training split."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    vocabulary = Vocabulary.from_file(tokenizer_file("piece_bpe_32k.model"))
    model = fit_language_model(docs.filter(~held_out), vocabulary)
    return score_likelihood(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity of at least 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return group_similar_vectors(vectors, scope="label", min_cosine=0.98)
