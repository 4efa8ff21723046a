"""Redact personal identifiers (PII) and the terms that could re-identify them.

Masking an address is not enough if a rare word, such as a surname, identifies the same person.
Such terms are found from corpus statistics. An entity in a fraction `p` of the documents has
information content `-log p`, and a term discloses its pointwise mutual information (PMI) with the
entity. A term that discloses nearly all of some entity's information is masked everywhere, even
where that entity is absent. It is generalised to a prefix if that discloses little, and otherwise
removed.

All counts are at document level. A term-entity pair is pruned only if the term is so common that it
would stay below the disclosure threshold even if it occurred in every document with the entity.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.llm.arrays import iter_chunks, distinct, coalesce_batches
from tallyframe.llm.identifiers import (
    IDENTIFIER_KINDS,
    normalize_mention,
    find_mentions,
)
from tallyframe.llm.key_filter import BloomFilter, apply_bloom_filter
from tallyframe.llm.rows import join_lookup, row_key, text_bytes, with_struct_fields
from tallyframe.llm.words import (
    Words,
    hash_words,
    tokenize_alphanumeric,
    lowercase_vocabulary,
)
from tallyframe.operators.skew import broadcast_if_small, broadcast_or_salted_join
from tallyframe.workspace import materialize

TERM = "term"
_GENERALISATION_PREFIX_LENGTH = 2
_COUNT_BUFFER_SIZE = 1_000_000
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SANITISED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each vocabulary entry and its generalised prefix, such as `ma*`."""
    vocabulary = lowercase_vocabulary(words)
    prefixes = pc.utf8_slice_codeunits(
        pa.array(vocabulary, pa.string()), 0, _GENERALISATION_PREFIX_LENGTH
    )
    encoded = prefixes.dictionary_encode()
    prefix_hashes = hash_words(
        [f"{prefix}*".encode() for prefix in encoded.dictionary.to_pylist()]
    )
    return hash_words(vocabulary), prefix_hashes[encoded.indices.to_numpy()]


def _extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row for each distinct entity mentioned in each text."""
    for chunk in iter_chunks(batches):
        entity_sets = [
            {normalize_mention(text, m) for m in find_mentions(text)}
            for text in chunk["text"].to_pylist()
        ]
        text_hashes = np.repeat(
            chunk["text_hash"].to_numpy(), [len(entities) for entities in entity_sets]
        )
        entity_hashes = hash_words(
            [entity for entities in entity_sets for entity in entities]
        )
        yield pa.record_batch({"text_hash": text_hashes, "entity": entity_hashes})


def _find_frequent_entities(texts: DataFrame, min_support: int) -> DataFrame:
    """Return each `text_hash` with its frequent entities and their document counts (`mentioning`).

    Entities that occur in exactly the same texts have the same counts, so only one is kept.
    """
    extracted = texts.mapInArrow(_extract_entities, "text_hash BIGINT, entity BIGINT")
    mentions = materialize(extracted.groupBy("text_hash", "entity").count())
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("count").alias("mentioning"),
            F.count("*").alias("support"),
            F.bit_xor("text_hash").alias("texts"),
        )
        .where(F.col("support") >= min_support)
        .groupBy("texts", "mentioning")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return broadcast_or_salted_join(
        mentions.drop("count"), entities, ["entity"], unit=["text_hash"]
    )


def _chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = tokenize_alphanumeric(chunk["text"])
        for hashes in _hash_terms(words):
            terms, _, term_indices = words.presences(hashes)
            counts = {
                "term": terms,
                "documents": np.bincount(term_indices, minlength=len(terms)),
            }
            yield pa.record_batch(counts)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each term's document frequency within a partition."""
    for counts in coalesce_batches(_chunk_counts(batches), _COUNT_BUFFER_SIZE):
        sums = counts.group_by("term", use_threads=False).aggregate(
            [("documents", "sum")]
        )
        yield from sums.rename_columns({"documents_sum": "documents"}).to_batches()


def _document_frequency_lower_bounds(
    terms: np.ndarray, magnitudes: BloomFilter
) -> np.ndarray:
    """Return a lower bound on each term's document frequency, or infinity if not in the filter.

    The Bloom filter stores each term XOR `floor(log2(count))`. A false positive can only lower
    the bound.
    """
    lower_bounds = np.full(len(terms), np.inf)
    unresolved = np.arange(len(terms))
    for magnitude in range(64):
        matched = magnitudes.may_hold(terms[unresolved] ^ magnitude)
        lower_bounds[unresolved[matched]] = 2.0**magnitude
        unresolved = unresolved[~matched]
    return lower_bounds


def _non_identifier_words(words: Words, text_index: int, text: bytes) -> np.ndarray:
    """Return the distinct codes of a text's words, excluding those that overlap an identifier."""
    word_slice = slice(*words.bounds[text_index : text_index + 2])
    text_offset = words.text_bounds[text_index]
    codes = words.codes[word_slice].copy()
    for mention in find_mentions(text):
        first_word = np.searchsorted(
            words.ends[word_slice], text_offset + mention.start, "right"
        )
        codes[
            first_word : np.searchsorted(
                words.starts[word_slice], text_offset + mention.end
            )
        ] = -1
    return distinct(codes[codes >= 0])


def _extract_context_terms(
    batches: Iterator[pa.RecordBatch], magnitudes: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each text's terms and prefixes whose document frequency may be at most `ceiling`."""
    hash_list_type = pa.list_(pa.int64())
    for chunk in iter_chunks(batches):
        words = tokenize_alphanumeric(chunk["text"])
        term_hashes, prefix_hashes = _hash_terms(words)
        unique_hashes, first_indices, inverse = np.unique(
            [term_hashes, prefix_hashes], return_index=True, return_inverse=True
        )
        inverse, prefix_hashes = (
            inverse.reshape(2, len(term_hashes)),
            np.tile(prefix_hashes, 2)[first_indices],
        )
        lower_bounds, rare_indices = (
            _document_frequency_lower_bounds(unique_hashes, magnitudes.value),
            [],
        )
        for text_index, row in enumerate(chunk.to_pylist()):
            indices = distinct(
                inverse[
                    :, _non_identifier_words(words, text_index, row["text"])
                ].ravel()
            )
            rare_indices.append(indices[lower_bounds[indices] <= row["ceiling"]])
        yield pa.record_batch(
            {
                "text_hash": chunk["text_hash"],
                "term": pa.array(
                    [unique_hashes[indices] for indices in rare_indices], hash_list_type
                ),
                "general": pa.array(
                    [prefix_hashes[indices] for indices in rare_indices], hash_list_type
                ),
            }
        )


def _count_co_occurrences(
    texts: DataFrame,
    frequent_entities: DataFrame,
    doc_frequencies: DataFrame,
    min_support: int,
) -> DataFrame:
    """Count co-occurrences (`together`) of each entity with terms that may be within `ceiling`."""
    magnitudes = BloomFilter.broadcast(
        doc_frequencies.selectExpr("term ^ (length(bin(documents)) - 1)")
    )
    max_frequencies = frequent_entities.groupBy("text_hash").agg(
        F.max("ceiling").alias("ceiling")
    )
    context_schema = "text_hash BIGINT, term ARRAY<BIGINT>, general ARRAY<BIGINT>"
    contexts = materialize(
        apply_bloom_filter(texts, "text_hash", frequent_entities.select("text_hash"))
        .join(broadcast_if_small(max_frequencies), "text_hash")
        .mapInArrow(
            partial(_extract_context_terms, magnitudes=magnitudes), context_schema
        )
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    return (
        broadcast_or_salted_join(
            contexts, frequent_entities.drop("ceiling"), ["text_hash"], unit=["row_no"]
        )
        .selectExpr(
            "entity", "mentioning", "text_hash", "inline(arrays_zip(term, general))"
        )
        .groupBy("entity", "mentioning", "term", "general")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("text_hash").alias("support"),
        )
        .where(F.col("support") >= min_support)
    )


def find_revealing_terms(
    docs: DataFrame, max_disclosure: float = 0.95, min_support: int = 3
) -> DataFrame:
    """Find terms that disclose more than the fraction `max_disclosure` of an entity's information.

    Entities are the identifiers in the corpus. A term co-occurs with an entity if it appears
    anywhere in the same document. It must do so in at least `min_support` distinct texts, so that
    neither a chance co-occurrence nor duplicates of it get a term flagged. Returns the hash of each
    `term`, its maximum `disclosure` and whether it is `generalisable`, but no personal data.
    """
    texts = docs.select(text_bytes().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    doc_frequencies = materialize(
        texts.mapInArrow(_count_documents, "term BIGINT, documents BIGINT")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_support)
    )
    information_content = F.log(F.lit(docs.count()) / F.col("mentioning"))
    # A more frequent term stays below the threshold even if it is in every document with the entity.
    max_frequency = F.ceil(
        F.col("mentioning") * F.exp((1 - max_disclosure) * information_content)
    )
    frequent_entities = materialize(
        _find_frequent_entities(texts, min_support).withColumn("ceiling", max_frequency)
    )
    co_occurrences = materialize(
        _count_co_occurrences(texts, frequent_entities, doc_frequencies, min_support)
    )
    pmi = information_content + F.log(F.expr("together / documents"))
    revealing_terms = materialize(
        broadcast_or_salted_join(
            co_occurrences, doc_frequencies, ["term"], unit=["entity"]
        )
        .groupBy("term", "general")
        .agg(F.max(F.try_divide(pmi, information_content)).alias("disclosure"))
        .where(F.col("disclosure") > max_disclosure)
    )
    unsafe_prefixes = revealing_terms.where("term = general").selectExpr(
        "general", "true AS unsafe"
    )
    return materialize(
        revealing_terms.where("term != general")
        .join(broadcast_if_small(unsafe_prefixes), "general", "left")
        .selectExpr("term", "disclosure", "unsafe IS NULL AS generalisable")
    )


def _term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the byte `spans` of revealing terms for each document that contains any."""
    term_filter = BloomFilter.broadcast(terms.select("term"))

    def find_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = tokenize_alphanumeric(chunk["text"])
            term_hashes = hash_words(lowercase_vocabulary(words))
            matches = np.flatnonzero(
                term_filter.value.may_hold(term_hashes)[words.codes]
            )
            text_indices = np.searchsorted(words.bounds, matches, "right") - 1
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(text_indices),
                    "term": term_hashes[words.codes[matches]],
                    "start": words.starts[matches] - words.text_bounds[text_indices],
                    "end": words.ends[matches] - words.text_bounds[text_indices],
                }
            )

    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    return (
        texts.mapInArrow(
            find_candidate_spans,
            f"key {key_type}, term BIGINT, start BIGINT, end BIGINT",
        )
        .join(broadcast_if_small(terms), "term")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end", "generalisable")).alias("spans"))
    )


def _mask_word(word: bytes, generalisable: bool) -> str:
    decoded = word.decode(errors="replace")
    can_keep_prefix = generalisable and len(decoded) > 2 * _GENERALISATION_PREFIX_LENGTH
    return (
        f"{decoded[:_GENERALISATION_PREFIX_LENGTH]}*"
        if can_keep_prefix
        else "[REMOVED]"
    )


def _sanitise_text(
    text: bytes, term_spans: list[dict] | None
) -> tuple[str, list[tuple]]:
    """Return the redacted text and the redacted spans as code point offsets into the input."""
    spans = [(*mention, f"[{mention.kind.upper()}]") for mention in find_mentions(text)]
    for start, end, generalisable in map(dict.values, term_spans or ()):
        spans.append((start, end, TERM, _mask_word(text[start:end], generalisable)))
    spans.sort(key=lambda span: (span[0], (*IDENTIFIER_KINDS, TERM).index(span[2])))

    byte_offsets = sorted({0, *(offset for span in spans for offset in span[:2])})
    char_offsets = Counter()
    for start, end in zip(byte_offsets, byte_offsets[1:]):
        char_offsets[end] = char_offsets[start] + len(
            text[start:end].decode(errors="replace")
        )

    parts, reported_spans, cursor = [], [], 0
    for start, end, kind, replacement in spans:
        if end > cursor or kind != TERM:
            reported_spans.append((kind, char_offsets[start], char_offsets[end]))
        if start >= cursor:
            parts += [text[cursor:start].decode(errors="replace"), replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:].decode(errors="replace")]), reported_spans


def _sanitise_batch(texts: pa.Array, term_spans: pa.Array) -> pa.Array:
    rows = (
        _sanitise_text(text.as_py(), spans.as_py()) if text.is_valid else (None, [])
        for text, spans in zip(texts, term_spans)
    )
    return pa.array(rows, _SANITISED_TYPE)


def sanitise(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace identifiers in `text` with their kind and mask `terms` from `find_revealing_terms`.

    Adds `spans`: the `kind`, `start` and `end` of each match, in code points of the input, sorted
    by start and then kind. Identifiers of different kinds may overlap; each is listed, but they
    share one replacement. A term inside an identifier is not listed. Null text stays null and has
    no spans, and duplicate rows get the same result.
    """
    docs_with_spans = join_lookup(
        docs, row_key(), broadcast_if_small(_term_spans(docs, terms))
    )
    sanitise_udf = F.arrow_udf(
        _sanitise_batch, from_arrow_type(_SANITISED_TYPE)
    ).asNondeterministic()
    return with_struct_fields(
        docs_with_spans, sanitise_udf(F.col("text").cast("binary"), "spans")
    )
