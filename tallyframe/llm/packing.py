"""Sequence packing for training examples under multiple capacity constraints.

Each example consumes capacity in three dimensions: tokens, segments (one each) and loss tokens.
Sequences are filled one at a time using the dot-product heuristic for vector bin packing: among
the examples that fit, pick the one whose demand best aligns with the remaining capacity. Each task
tokenizes and packs its own partition from a bounded pool, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm.arrays import sizes_to_offsets, slice_by_size
from tallyframe.llm.sharing import share
from tallyframe.llm.tokenization import Encoder

_PIECE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("sequence_id", "offset", "example_id", "example_tokens")
        ),
        *((name, pa.int64()) for name in ("start", "length", "loss_tokens")),
        ("ids", pa.binary()),
        ("loss_mask", pa.binary()),
    ]
)
_PIECES_PER_BATCH = 500
_MIN_EXAMPLES_PER_TASK = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)

    def cut_to(self, capacity: np.ndarray) -> tuple["_Piece", "_Piece"]:
        """Split into the longest prefix that fits `capacity` and the remainder."""
        tokens, _, loss_tokens = capacity
        size = int(
            np.searchsorted(np.cumsum(self.bears_loss[:tokens]), loss_tokens, "right")
        )
        head = self._replace(ids=self.ids[:size], bears_loss=self.bears_loss[:size])
        tail = self._replace(ids=self.ids[size:], bears_loss=self.bears_loss[size:])
        return head, tail._replace(start=self.start + size)


class _PiecePool:
    """Buffer of pieces waiting to be packed, with their demand vectors."""

    def __init__(self, capacity: np.ndarray, size: int, max_gap: int | None):
        self._capacity, self._max_gap = capacity, max_gap
        self._needs = np.zeros((len(capacity), size))
        self.pieces: list[_Piece] = []

    def add(self, piece: _Piece) -> None:
        self._needs[:, len(self.pieces)] = piece.needs()
        # Copy the array views so a long-buffered piece does not keep its whole chunk in memory.
        self.pieces.append(
            piece._replace(ids=piece.ids.copy(), bears_loss=piece.bears_loss.copy())
        )

    def _take(self, index: int) -> _Piece:
        self._needs[:, index] = self._needs[:, len(self.pieces) - 1]
        self.pieces[index], self.pieces[-1] = self.pieces[-1], self.pieces[index]
        return self.pieces.pop()

    def fill_sequence(self) -> list[_Piece]:
        remaining, selected = self._capacity, []
        while self.pieces:
            demands = self._needs[:, : len(self.pieces)]
            alignment = (remaining / self._capacity**2) @ demands
            fits = (demands <= remaining[:, None]).all(axis=0)
            if fits.any():
                piece = self._take((alignment * fits).argmax())
            elif (
                self._max_gap is not None
                and remaining[0] > self._max_gap
                and remaining.all()
            ):
                piece, remainder = self._take(alignment.argmin()).cut_to(remaining)
                self.add(remainder)
            else:
                break
            selected.append(piece)
            remaining = remaining - piece.needs()
        return selected


def _tokenize_examples(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> Iterator[_Piece]:
    """Tokenize each example into a single piece, appending `end_id` after every part."""
    parts = batch["parts"].flatten()
    part_offsets = sizes_to_offsets(pc.list_value_length(batch["parts"]).to_numpy())
    byte_offsets = sizes_to_offsets(pc.binary_length(parts.field("text")).to_numpy())[
        part_offsets
    ]
    for rows in slice_by_size(np.diff(byte_offsets)):
        chunk_offsets = part_offsets[rows.start : rows.stop + 1]
        chunk_parts = parts[chunk_offsets[0] : chunk_offsets[-1]]
        ids, id_offsets = encoder.encode(chunk_parts.field("text"))
        sizes = np.diff(id_offsets) + 1
        ids = np.insert(ids, id_offsets[1:], end_id)
        loss_mask = np.repeat(np.asarray(chunk_parts.field("bears_loss")), sizes)
        offsets = sizes_to_offsets(sizes)[chunk_offsets - chunk_offsets[0]].tolist()
        for example_id, start, end in zip(
            batch["example_id"][rows].tolist(), offsets, offsets[1:]
        ):
            yield _Piece(
                example_id, end - start, 0, ids[start:end], loss_mask[start:end]
            )


def _pack_sequences(
    examples: Iterable[_Piece],
    capacity: np.ndarray,
    pool_size: int,
    max_gap: int | None,
) -> Iterator[list[_Piece]]:
    pool = _PiecePool(capacity, pool_size, max_gap)
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut_to(capacity)
            pool.add(piece)
            if len(pool.pieces) == pool_size:
                # Carry the last few pieces over to the next pool to avoid underfilled sequences.
                while len(pool.pieces) > min(capacity[1], pool_size // 2):
                    yield pool.fill_sequence()
    while pool.pieces:
        yield pool.fill_sequence()


def _iter_placements(
    sequences: Iterable[list[_Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            length, _, loss_tokens = piece.needs()
            placement = (
                sequence_id,
                offset,
                piece.example_id,
                piece.example_tokens,
                piece.start,
            )
            yield *placement, length, loss_tokens, piece.ids.tobytes(), piece.bears_loss.tobytes()
            offset += length


def document_examples(docs: DataFrame) -> DataFrame:
    """Convert each document to a training example with loss computed on every token."""
    return docs.selectExpr(
        "doc_id AS example_id", "array(struct(text, true AS bears_loss)) parts"
    )


def conversation_examples(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), max_turns: int = 256
) -> DataFrame:
    """Group `conv_id`, `turn`, `role` and `text` rows into examples, with loss on `loss_roles`.

    Each conversation yields one example per bucket of `max_turns` turn numbers. Rows are
    deduplicated, and ties on turn number are broken by role and text. A row with a null id or turn
    number becomes its own example.
    """
    has_loss = F.coalesce(F.col("role").isin(list(loss_roles)), F.lit(False))
    ordered = F.sort_array(
        F.collect_set(F.struct("turn", "role", "text", has_loss.alias("loss")))
    )
    bucket_expr = f"""if(conv_id IS NULL OR turn IS NULL,
                     xxhash64(turn, role, text), floor(turn / {max_turns}))"""
    return (
        turns.groupBy(F.col("conv_id").alias("example_id"), F.expr(bucket_expr))
        .agg(ordered.alias("turns"))
        .selectExpr(
            "example_id",
            "transform(turns, t -> struct(t.text, t.loss bears_loss)) parts",
        )
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: int | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per packed piece.

    Each example has an `example_id` and `parts`, an array of `text` and `bears_loss` structs.
    `end_id` is appended to each part, so a null or empty text yields only that token; an example
    without parts yields no tokens. Null and duplicate ids are packed normally, and other columns
    are ignored.

    An example is split if it exceeds the limits on its own. If `max_gap` is set, examples are also
    split to fill sequences that would otherwise have more than `max_gap` unused tokens.
    Tie-breaking is deterministic across task retries. Packing happens within each partition, so
    shuffle first to mix sources.

    Each piece is located at `offset` in sequence `sequence_id`. It covers `length` of its example's
    `example_tokens` tokens, beginning at `start`, of which `loss_tokens` contribute to the loss.
    `ids` stores the tokens as little-endian 32-bit integers, and `loss_mask` has one byte per token.
    """
    encoder = share(examples.sparkSession, Encoder(tokenizer_file))
    capacity = np.array(astuple(limits))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            piece
            for batch in batches
            for piece in _tokenize_examples(batch, encoder.value, end_id)
        )
        sequences = _pack_sequences(tokenized, capacity, pool_size, max_gap)
        placements = _iter_placements(sequences, TaskContext.get().partitionId() << 32)
        while rows := list(islice(placements, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
            )

    parts_expr = """transform(parts, p -> struct(binary(coalesce(p.text, '')) AS text,
                                            coalesce(p.bears_loss, false) AS bears_loss))"""
    # Coalesce small partitions because each task ends with one underfilled sequence. Sorting keeps
    # packing deterministic across task retries, even if rows arrive in a different order.
    return (
        examples.where("size(parts) > 0")
        .selectExpr("bigint(example_id) AS example_id", f"{parts_expr} AS parts")
        .coalesce(max(examples.count() // _MIN_EXAMPLES_PER_TASK, 1))
        .sortWithinPartitions(F.xxhash64("example_id"), "parts")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame, tokens: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces from `pack_examples` into one training row per sequence.

    Returns `sequence_id`, `ids` and `loss_mask` (encoded as in the pieces), plus `example_ids` and
    `segment_lengths` for masking attention across pieces. Sequences shorter than `tokens` are
    padded with `pad_id`, which is masked out of the loss. Longer sequences are not truncated.
    """
    piece = F.struct("offset", "example_id", "length", "ids", "loss_mask")

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        joined = F.aggregate(
            f"pieces.{field}", F.lit(b""), lambda acc, part: F.concat(acc, part)
        )
        return F.rpad(joined, F.col("size") * len(pad_bytes), F.lit(pad_bytes)).alias(
            field
        )

    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.greatest(F.sum("length"), F.lit(tokens)).cast("int").alias("size"),
        )
        .select(
            "sequence_id",
            concat_and_pad("ids", pad_id.to_bytes(4, "little")),
            concat_and_pad("loss_mask", b"\0"),
            F.col("pieces.example_id").alias("example_ids"),
            F.col("pieces.length").alias("segment_lengths"),
        )
    )
