"""Hierarchical multi-length packing of documents into training sequences.

Attention cost is quadratic in sequence length, so short documents are cheaper to train on in short windows.
Each document is assigned to the smallest context size (tier) that fits it. Tiers are packed from longest to
shortest, and unused space in long windows is filled from the shorter tiers. Finally, sequences of the same
tier and similar cost are grouped into training steps to avoid stragglers among data-parallel ranks.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brimwatch.llm.arrays import sizes_to_offsets, split_batches
from brimwatch.llm.corpus import (
    add_document_keys,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from brimwatch.llm.sharding import assign_random_buckets
from brimwatch.llm.tokenization import TOKEN_ID_DTYPE, Encoder, SharedEncoder
from brimwatch.operators.running import with_row_number

TIERS = (512, 1024, 2048)

# Where possible, avoid leaving gaps or splitting off pieces shorter than this.
_MIN_PIECE_TOKENS = 32

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("tier", pa.int32()),
        ("attention_cost", pa.int64()),
        ("pieces", pa.list_(_PIECE_TYPE)),
        ("token_ids", pa.binary()),
    ]
)


class Piece(NamedTuple):
    """A span of `length` tokens beginning at index `start` of a document. Pieces sort by length."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    size: int
    pieces: list[Piece]

    @property
    def gap(self) -> int:
        return self.size - sum(piece.length for piece in self.pieces)


def _add_whole_pieces(window: Window, pool: list[Piece]) -> None:
    """Move pieces from the sorted `pool` into `window`, preferring an exact fit, then the longest that fits."""
    gap = window.gap
    while gap:
        index = bisect_left(pool, (gap + 1,)) - 1
        if index < 0 or pool[index].length != gap:
            index = bisect_left(pool, (gap - _MIN_PIECE_TOKENS + 1,)) - 1
        if index < 0:
            return
        window.pieces.append(pool.pop(index))
        gap -= window.pieces[-1].length


def _pack_tier(pool: list[Piece], size: int) -> list[Window]:
    """Pack `pool` into windows of `size` tokens using first-fit decreasing."""
    windows = []
    while pool:
        windows.append(Window(size, [pool.pop()]))
        _add_whole_pieces(windows[-1], pool)
    return windows


def _fill_gap(window: Window, pool: list[Piece]) -> None:
    """Fill `window` until it is full or `pool` is empty, adding whole pieces first and then splitting one to fit."""
    _add_whole_pieces(window, pool)
    while pool and (gap := window.gap):
        piece = pool.pop(
            min(bisect_left(pool, (gap + _MIN_PIECE_TOKENS,)), len(pool) - 1)
        )
        window.pieces.append(piece._replace(length=min(piece.length, gap)))
        if piece.length > gap:
            insort(pool, Piece(piece.length - gap, piece.document, piece.start + gap))


def _fill_gaps(windows: list[Window], shorter_pieces: list[Piece]) -> list[Window]:
    """Fill a tier's windows from the shorter tiers. If those run out, redistribute the emptiest window's pieces."""
    pending = sorted(windows, key=lambda window: -window.gap)
    filled = []
    while pending:
        filled.append(pending.pop())
        _fill_gap(filled[-1], shorter_pieces)
        while filled[-1].gap and pending:
            shorter_pieces.extend(sorted(pending.pop(0).pieces))
            _fill_gap(filled[-1], shorter_pieces)
    return filled


def plan_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Pack documents of the given lengths into windows, all full except the last. `tiers` must be ascending."""
    max_size = tiers[-1]
    pool = sorted(
        Piece(min(max_size, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_size)
    )
    windows = []
    while pool:
        tier_index = bisect_left(tiers, pool[-1].length)
        split_index = (
            bisect_left(pool, (tiers[tier_index - 1] + 1,)) if tier_index else 0
        )
        tier_pieces = pool[split_index:]
        pool = pool[:split_index]
        windows += _fill_gaps(_pack_tier(tier_pieces, tiers[tier_index]), pool)
    return windows


def _pack_bucket(
    encoder: Encoder, eos_id: int, tiers: Sequence[int], docs: pa.Table
) -> pa.Table:
    docs = docs.sort_by([("draw", "ascending"), ("text", "ascending")])
    doc_ids = docs["doc_id"].to_pylist()
    bucket = docs["bucket"][0].as_py()
    text_batches = (
        batch["text"].to_pylist() for batch in split_batches(docs.to_batches())
    )
    tokens = [ids for texts in text_batches for ids in encoder.encode(texts, eos_id)]

    def build_sequence(index: int, window: Window) -> dict:
        offsets = sizes_to_offsets([piece.length for piece in window.pieces])
        return {
            "sequence_id": (bucket << 32) + index,
            "tier": window.size,
            "attention_cost": sum(piece.length**2 for piece in window.pieces),
            "pieces": [
                (doc_ids[doc_index], start, length, len(tokens[doc_index]), offset)
                for (length, doc_index, start), offset in zip(window.pieces, offsets)
            ],
            "token_ids": b"".join(
                tokens[doc_index][start:][:length]
                for length, doc_index, start in window.pieces
            ),
        }

    windows = plan_windows(list(map(len, tokens)), tiers)
    return pa.Table.from_pylist(
        [build_sequence(index, window) for index, window in enumerate(windows)],
        _SEQUENCE_SCHEMA,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize `docs`, append `eos_id` to each, and pack them so every token is in exactly one sequence.

    Returns one row per sequence: `sequence_id`, `tier` (context size), `token_ids` (unpadded little-endian
    uint32), `attention_cost` (sum of squared piece lengths) and `pieces`. Each piece covers `length` tokens from
    index `start` of document `doc_id`, which has `doc_tokens` tokens in total, and begins at `offset` in the sequence.

    Documents are randomly assigned to buckets of about `bucket_bytes`, which are packed independently. At most
    one sequence per bucket is partially filled. The output is deterministic for the same rows and seed.

    A null or empty text produces only the EOS token. Texts longer than the longest tier are split. Duplicate rows
    and rows with null ids are packed normally. Extra columns are ignored. Empty input returns no rows.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be one or more positive sizes")
    spark = docs.sparkSession
    shared_encoder = SharedEncoder(spark, tokenizer_path)

    def pack(bucket: pa.Table) -> pa.Table:
        return _pack_bucket(shared_encoder.get(), eos_id, sorted(set(tiers)), bucket)

    bucketed = assign_random_buckets(
        add_document_keys(docs).select("doc_id", to_utf8_bytes()), seed, bucket_bytes
    )
    # Partition by bucket id to avoid skew: hash partitioning would give some tasks several buckets and others none.
    partitioned = bucketed.selectExpr(
        "int(bucket)", "draw", "record.*"
    ).repartitionById(get_shuffle_partitions(spark), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        pack, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def balance_steps(
    sequences: DataFrame, ranks: int = 8, tokens_per_rank: int = 8192, seed: int = 0
) -> DataFrame:
    """Group stored sequences into training steps, returning `sequence_id`, `tier`, `step`, `rank` and `step_order`.

    Each step gives every rank about `tokens_per_rank` tokens from a single tier. Steps are numbered from 0
    within each tier. Sequences of similar attention cost are assigned to the `ranks` ranks in snake order to
    balance the load. Only the last step of a tier can be incomplete. Train in ascending `step_order`, which
    shuffles the steps across tiers and costs.
    """
    costs = sequences.select("sequence_id", "tier", "attention_cost")
    ranked = with_row_number(
        costs,
        "place",
        [F.desc("attention_cost"), F.xxhash64("sequence_id")],
        keys=["tier"],
    )
    step = F.expr(
        f"(place - 1) div ({ranks} * greatest(1, {tokens_per_rank} div tier))"
    )
    cycle_position = (F.col("place") - 1) % (2 * ranks)
    return ranked.select(
        "sequence_id",
        "tier",
        step.alias("step"),
        F.least(cycle_position, 2 * ranks - 1 - cycle_position)
        .cast("int")
        .alias("rank"),
        F.xxhash64(F.lit(seed), "tier", step).alias("step_order"),
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of the sequence's `token_ids`."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    piece_token_ids = F.expr(
        f"substring(token_ids, int(offset) * {token_bytes} + 1, int(length) * {token_bytes})"
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).withColumn(
        "token_ids", piece_token_ids
    )
