"""Detect and collapse periodic runs: consecutive repeats of a word sequence, as produced by looping text generators.

A run with period q and length at least 2q contains q consecutive words that each equal the word q positions later.
It is therefore enough to check every q-th word for each q, a harmonic grid of n log n candidates. Two longest common
extension queries, forward and backward, expand a candidate to the full run. These queries are cheap regardless of
match length (see `difference_cover`), so one word repeated a million times costs no more than any other text.

Documents are processed independently, without a shuffle. Each task handles batches of about 1 MB, concatenated into
one sequence with a unique separator symbol between documents.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brimwatch.llm.arrays import sizes_to_offsets, span_mask, split_batches
from brimwatch.llm.corpus import add_document_keys
from brimwatch.llm.difference_cover import ExtensionIndex

MIN_WORDS = 12

_CANDIDATES_PER_BATCH = 1 << 17
_IS_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_RUN_ANALYSIS_TYPE = """struct<n_words: bigint, n_dropped: bigint,
    runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: binary>"""


def _segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, for consecutive segments of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def _generate_candidates(
    doc_starts: np.ndarray, doc_lengths: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of candidate positions and periods for documents with the given word counts."""
    periods = _segment_positions(doc_lengths // 2) + 1
    doc_starts, doc_lengths = np.repeat(doc_starts, doc_lengths // 2), np.repeat(
        doc_lengths, doc_lengths // 2
    )
    strides = np.maximum(periods, min_words - periods)
    candidate_counts = (doc_lengths - periods) // strides
    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _CANDIDATES_PER_BATCH))
        + 1
    )
    for start, stop in pairwise([0, *batch_bounds, len(candidate_counts)]):
        counts = candidate_counts[start:stop]
        doc_start, stride, period = (
            np.repeat(values[start:stop], counts)
            for values in (doc_starts, strides, periods)
        )
        yield doc_start + (_segment_positions(counts) + 1) * stride - 1, period


def find_runs(
    word_ids: np.ndarray, doc_lengths: np.ndarray, min_words: int = MIN_WORDS
) -> np.ndarray:
    """Return the start, length and period of every run, sorted by start and then period.

    `word_ids` holds the non-negative word ids of concatenated documents with lengths `doc_lengths`. Each start is an
    index into `word_ids`.
    """
    bounds = sizes_to_offsets(doc_lengths)
    symbols = np.insert(word_ids.astype(np.int32), bounds, -1 - np.arange(len(bounds)))
    doc_starts = bounds[:-1] + np.arange(1, len(bounds))
    last_position = len(symbols) - 1
    forward_index = ExtensionIndex(symbols)
    backward_index = ExtensionIndex(symbols[::-1])

    span_batches = []
    for positions, periods in _generate_candidates(doc_starts, doc_lengths, min_words):
        is_match = symbols[positions] == symbols[positions + periods]
        positions = positions[is_match]
        periods = periods[is_match]
        forward_lengths = forward_index.extensions(positions, positions + periods)
        backward_lengths = (
            backward_index.extensions(
                last_position - positions, last_position - positions - periods
            )
            - 1
        )
        # A long run covers several candidates. Emit it only for the first to avoid duplicates.
        min_match_lengths = np.maximum(periods, min_words - periods)
        spans = np.column_stack(
            [
                positions - backward_lengths,
                backward_lengths + forward_lengths + periods,
                periods,
            ]
        )
        span_batches.append(
            spans[
                (backward_lengths + forward_lengths >= min_match_lengths)
                & (backward_lengths < min_match_lengths)
            ]
        )

    # The same span is also detected at multiples of its period, so keep only the smallest period.
    spans = np.unique(np.concatenate(span_batches), axis=0)
    runs = spans[np.diff(spans[:, :2], axis=0, prepend=-1).any(axis=1)]
    runs[:, 0] -= doc_starts.searchsorted(runs[:, 0], "right")
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _analyze_texts(texts: list[bytes], min_words: int) -> pa.StructArray:
    """Find and collapse the runs in `texts`, processed as one buffer with a space before and after each text."""
    content = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    text_bounds = sizes_to_offsets([len(text) + 1 for text in texts])
    word_edges = np.flatnonzero(np.diff(_IS_WHITE_SPACE[content])) + 1
    word_stops = word_edges[1::2]
    word_bounds = word_edges[::2].searchsorted(text_bounds)
    buffers = [None, pa.py_buffer(np.append(0, word_edges)), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_edges), buffers).take(
        np.arange(1, len(word_edges), 2)
    )

    word_ids = words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = find_runs(word_ids, np.diff(word_bounds), min_words).T
    run_bounds = starts.searchsorted(word_bounds)
    dropped_indices = np.flatnonzero(
        span_mask(starts + periods, starts + lengths, len(words))
    )
    # Remove each dropped word together with its leading whitespace.
    keep_mask = ~span_mask(
        word_stops[dropped_indices - 1], word_stops[dropped_indices], len(content)
    )
    collapsed_texts = [
        (
            content[start + 1 : stop][keep_mask[start + 1 : stop]].tobytes()
            if has_runs
            else None
        )
        for (start, stop), has_runs in zip(
            pairwise(text_bounds.tolist()), np.diff(run_bounds).tolist()
        )
    ]

    relative_starts = starts - np.repeat(word_bounds[:-1], np.diff(run_bounds))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    columns = {
        "n_words": np.diff(word_bounds),
        "n_dropped": np.diff(dropped_indices.searchsorted(word_bounds)),
        "runs": pa.ListArray.from_arrays(run_bounds, runs),
        "text": pa.array(collapsed_texts, pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()


def _collapse_texts(nested: bool, texts: list[bytes], min_words: int) -> pa.Array:
    """Return the collapsed texts, with null for those without runs. With `nested`, only changed texts are rescanned."""
    collapsed_texts, pending = {}, dict(enumerate(texts))
    while pending:
        results = (
            _analyze_texts(list(pending.values()), min_words).field("text").to_pylist()
        )
        changed = {
            index: collapsed
            for index, collapsed in zip(pending, results)
            if collapsed is not None
        }
        collapsed_texts |= changed
        pending = changed if nested else {}
    return pa.array(
        [collapsed_texts.get(index) for index in range(len(texts))], pa.binary()
    )


def _apply_text_udf(
    batch_fn: Callable[[list[bytes], int], pa.Array], return_type: str, min_words: int
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to the `text` column of rows from `add_document_keys`."""
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    @F.arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [batch_fn(batch["text"].to_pylist(), min_words) for batch in batches]
        )

    return process_texts(F.col("text").cast("binary"))


def _coalesce_original_text(collapsed_text: Column) -> Column:
    return F.coalesce(collapsed_text.cast("string"), "record.text")


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_dropped`, `runs` and the collapsed `text` for each input row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run's `period` is the smallest q for
    which words q positions apart are equal. Its `length` is at least 2q and at least `min_words`, and it cannot be
    extended in either direction. Runs may overlap or nest, and are sorted by `start`, then period.

    A word is dropped, along with its leading whitespace, if it falls within any run after that run's first q words.
    The collapsed text is not rescanned.

    Null, empty and blank texts have no words and are returned unchanged. Texts are never truncated. Duplicate rows
    and rows with null ids are processed normally. Extra columns are ignored. Empty input returns no rows.
    """
    analyzed = add_document_keys(docs).select(
        "doc_id",
        "record",
        _apply_text_udf(_analyze_texts, _RUN_ANALYSIS_TYPE, min_words).alias("found"),
    )
    text = _coalesce_original_text(F.col("found.text")).alias("text")
    return analyzed.select(
        "doc_id", "found.n_words", "found.n_dropped", "found.runs", text
    )


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, nested: bool = False
) -> DataFrame:
    """Collapse the runs in `text` as `find_periodic_runs` does, preserving all rows and columns.

    If each repetition of a phrase has its own inner repeats at different positions, the outer run only appears once
    those are removed. With `nested`, the text is collapsed repeatedly, within the same task, until no runs remain.
    """
    collapsed_text = _apply_text_udf(
        partial(_collapse_texts, nested), "binary", min_words
    )
    return (
        add_document_keys(docs)
        .select(
            F.col("record")
            .withField("text", _coalesce_original_text(collapsed_text))
            .alias("row")
        )
        .select("row.*")
    )
