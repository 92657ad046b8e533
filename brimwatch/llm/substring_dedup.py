"""Substring deduplication: remove long passages that also occur in an earlier document, using content-defined chunking.

1. Split each text into chunks (see `chunking`) and match the chunks by digest. Most occur in only one document.
2. If an earlier document has the same chunk in the same run of chunks, the chunk is a duplicate and its span is
   removed. This fully resolves exact copies and the interior of every long passage.
3. A chunk that occurs in different runs across documents marks the boundary of a shared passage. Word windows are
   compared only there and in text without chunk boundaries, and only for the first document containing each run.
   This makes the passage boundaries exact.

The texts are shuffled once into a bucketed table, so the results can be joined back without reshuffling them.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from brimwatch.llm.arrays import span_mask, to_list_array, split_batches, hash_windows
from brimwatch.llm.chunking import build_chunk_spans
from brimwatch.llm.corpus import KEY, add_document_keys, merge, stage_bucketed_by_key
from brimwatch.session import materialize, new_staging_path, temporary_stages

MIN_WORDS = 50

# UTF-8 patterns for punctuation and symbols (ASCII, Latin-1, U+2000 to U+2FFF, CJK), then for kana and ideographs.
_PUNCTUATION = rb"[!-/:-@\[-`{-~]|\xc2.|\xe2..|\xe3\x80."
_CJK_CHARACTER = rb"\xe3[\x81-\xbf].|[\xe4-\xe9].."
_LETTER = rb"(?!%b|%b)[^\s\x80-\xbf][\x80-\xbf]*" % (_PUNCTUATION, _CJK_CHARACTER)

# Word patterns match UTF-8 bytes. Each match is a word; if the pattern has a capture group, only the group is compared.
EXACT_WORDS = re.compile(rb"\S+")
# Ignores punctuation, and treats each character as a word in scripts written without spaces.
LOOSE_WORDS = re.compile(
    rb"(?:%b){0,3}(%b|(?:%b)+)(?:%b)*"
    % (_PUNCTUATION, _CJK_CHARACTER, _LETTER, _PUNCTUATION)
)

_CHUNK_SCHEMA = """id_key bigint, text_key bigint, word_count bigint,
    digest array<bigint>, run array<bigint>, start array<int>, stop array<int>"""
_WINDOW_SCHEMA = (
    "id_key bigint, text_key bigint, digest array<bigint>, start array<int>"
)
_EDIT_TYPE = "struct<text: binary, removed_words: bigint, removed_spans: array<struct<start: int, stop: int>>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
# A digest repeated more often than this within one document is treated as shared, so it also gets skew handling.
_HIGH_REPEAT_THRESHOLD = 100


def _hash_matched_words(text: bytes, words: re.Pattern) -> np.ndarray:
    matches = text.split() if words == EXACT_WORDS else words.findall(text)
    return np.fromiter(map(xxh3_64_intdigest, matches), np.uint64, len(matches))


def _span_bounds(spans: pa.ListScalar) -> list[np.ndarray]:
    """Return the start and stop offsets of `spans` as two arrays."""
    return [field.to_numpy() for field in spans.values.flatten()]


def _chunk_batches(
    min_words: int, words: re.Pattern, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        word_hashes = [
            _hash_matched_words(text, words) for text in batch["text"].to_pylist()
        ]
        digests, runs, starts, stops = zip(
            *(build_chunk_spans(hashes, min_words) for hashes in word_hashes)
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY},
                "word_count": list(map(len, word_hashes)),
                "digest": to_list_array(digests, np.int64),
                "run": to_list_array(runs, np.int64),
                "start": to_list_array(starts, np.int32),
                "stop": to_list_array(stops, np.int32),
            }
        )


def _hash_span_windows(
    min_words: int, words: re.Pattern, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and start offset of every `min_words`-word window contained in one of a text's `spans`."""
    for batch in split_batches(batches):
        digests, starts = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
            windows, (span_starts, span_stops) = hash_windows(
                _hash_matched_words(text, words), min_words
            ), _span_bounds(spans)
            starts.append(
                np.flatnonzero(
                    span_mask(span_starts, span_stops - min_words + 1, len(windows))
                )
            )
            digests.append(windows[starts[-1]].view(np.int64))
        window_columns = {
            "digest": to_list_array(digests, np.int64),
            "start": to_list_array(starts, np.int32),
        }
        yield pa.record_batch({**{name: batch[name] for name in KEY}, **window_columns})


def _with_owners(
    pieces: DataFrame, digest: str, how: str = "inner", **facts: Column
) -> DataFrame:
    """Add `owner` (the earliest document) and the `facts` aggregates to `pieces` whose `digest` is shared."""
    aggregates = {
        "owner": F.min("id_key"),
        "last": F.max("id_key"),
        "count": F.count("*"),
        **facts,
    }
    digest_stats = pieces.groupBy(digest).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    shared = materialize(
        digest_stats.filter(f"owner < last OR count > {_HIGH_REPEAT_THRESHOLD}").drop(
            "last"
        )
    )
    return merge(pieces, shared.drop("count"), [digest], how, sizes=shared)


def _stage_partitioned_by(
    rows: DataFrame, flag_col: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize `rows` partitioned by `flag_col` and return the true and false rows. Each scans only its own files."""
    path = new_staging_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=flag_col, compression="zstd")
    staged = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return staged.filter(flag_col).drop(flag_col), staged.filter(
        f"NOT {flag_col}"
    ).drop(flag_col)


def _find_shared_chunks(chunked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans whose whole run occurs in an earlier document, and the other spans whose chunk has multiple runs.

    Equal runs have equal chunks, so a chunk with a single run has the same owner as that run and skips the join on run.
    """
    chunks = chunked.select(
        *KEY, F.inline(F.arrays_zip("digest", "run", "start", "stop"))
    )
    shared = _with_owners(chunks, "digest", is_contested=F.min("run") < F.max("run"))
    candidates = shared.filter("is_contested OR owner < id_key").drop("digest", "owner")
    multi_run, single_run = _stage_partitioned_by(candidates, "is_contested")
    runs = _with_owners(multi_run, "run", "left")
    flagged = runs.selectExpr(
        *KEY, "start", "stop", "(owner < id_key) IS TRUE AS is_duplicate"
    )
    duplicates, unresolved = _stage_partitioned_by(flagged, "is_duplicate")
    return single_run.drop("run").unionByName(duplicates), unresolved


def _repeated_windows(
    texts: DataFrame, stretches: DataFrame, min_words: int, words: re.Pattern
) -> DataFrame:
    """Return the word windows in the `stretches` spans that also occur in one of an earlier document's spans."""
    spans = stretches.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    windowed = materialize(
        texts.join(spans.hint("merge"), KEY).mapInArrow(
            partial(_hash_span_windows, min_words, words), _WINDOW_SCHEMA
        )
    )
    windows = _with_owners(
        windowed.select(*KEY, F.inline(F.arrays_zip("digest", "start"))), "digest"
    )
    return windows.filter("owner < id_key").selectExpr(
        *KEY, "start", f"start + {min_words} AS stop"
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, words: re.Pattern
) -> DataFrame:
    """Return each text's `word_count` and the possibly overlapping word `spans` that occur in earlier documents."""
    output_path = new_staging_path(texts.sparkSession)
    with temporary_stages(texts.sparkSession):
        chunked = materialize(
            texts.mapInArrow(partial(_chunk_batches, min_words, words), _CHUNK_SCHEMA)
        )
        duplicates, unresolved = _find_shared_chunks(chunked)
        spans = duplicates.unionByName(
            _repeated_windows(texts, unresolved, min_words, words)
        )
        spans_and_counts = spans.select(
            *KEY, F.struct("start", "stop").alias("span")
        ).unionByName(chunked.select(*KEY, "word_count"), allowMissingColumns=True)
        per_text = spans_and_counts.groupBy(*KEY).agg(
            F.max("word_count").alias("word_count"),
            F.collect_set("span").alias("spans"),
        )
        return materialize(per_text, output_path)


def _remove_spans(
    text: bytes, spans: pa.ListScalar, words: re.Pattern
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Remove each maximal run of words in `spans`. Return the new text, removed word count and removed byte ranges."""
    matches = list(words.finditer(text))
    is_removed = span_mask(*_span_bounds(spans), len(matches))
    runs = batched(
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist(), 2
    )
    removed_spans = [
        (matches[start].start(), matches[stop - 1].end()) for start, stop in runs
    ]
    bounds = [0, *(offset for span in removed_spans for offset in span), None]
    return (
        b"".join(text[start:stop] for start, stop in batched(bounds, 2)),
        int(is_removed.sum()),
        removed_spans,
    )


def _deduplicate_passages(
    docs: DataFrame, min_words: int, words: re.Pattern
) -> DataFrame:
    """Return each row's `doc_id`, `record`, deduplicated `text`, `word_count`, `removed_words` and `removed_spans`."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rows = stage_bucketed_by_key(add_document_keys(docs).drop("text"))
    text_bytes = F.coalesce(F.col("record.text").cast("string"), F.lit("")).cast(
        "binary"
    )
    duplicates = _find_duplicate_spans(
        rows.select(*KEY, text_bytes.alias("text")), min_words, words
    )

    @F.arrow_udf(_EDIT_TYPE)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        edits = [
            (
                _remove_spans(text.as_py(), spans, words)
                if text.is_valid
                else (None, 0, [])
            )
            for text, spans in zip(texts, span_lists)
        ]
        return pa.array(
            edits,
            pa.struct(
                {
                    "text": pa.binary(),
                    "removed_words": pa.int64(),
                    "removed_spans": _SPANS_TYPE,
                }
            ),
        )

    edited = rows.join(duplicates.hint("merge"), KEY).withColumn(
        "edit", remove_spans_udf(F.when(F.size("spans") > 0, text_bytes), "spans")
    )
    text = F.coalesce(F.col("edit.text").cast("string"), "record.text").alias("text")
    return edited.select(
        "doc_id",
        "record",
        text,
        "word_count",
        "edit.removed_words",
        "edit.removed_spans",
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, words: re.Pattern = EXACT_WORDS
) -> DataFrame:
    """Return one row per input row with `doc_id`, the deduplicated `text`, the original `word_count` and removal details.

    The same rule applies to every text: a word is removed if it is part of `min_words` consecutive words that also occur
    in a document with a lower id. By default, a word is a sequence of any length without ASCII whitespace and is compared
    exactly; the type and amount of whitespace between words are ignored. `LOOSE_WORDS` also handles scripts without spaces.

    Each run of duplicate words is deleted from its first character to its last, preserving the surrounding whitespace.
    `removed_words` and `removed_bytes` give the totals, and `removed_spans` gives each `start` and `stop` as UTF-8 byte
    offsets into the original. The remaining text is not rescanned. Texts are compared by 64-bit digests.

    Null and empty texts are unchanged, and texts are scanned in full regardless of length. Repeats within a document are
    kept. Rows that share an id are not deduplicated against each other, and rows with a null id are treated as a single
    document that sorts last. Other columns are ignored. Empty input returns no rows.
    """
    removed_bytes = "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS removed_bytes"
    edited = _deduplicate_passages(docs.select("doc_id", "text"), min_words, words)
    return edited.selectExpr(
        "doc_id", "text", "word_count", "removed_words", removed_bytes, "removed_spans"
    )


def cut_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, words: re.Pattern = EXACT_WORDS
) -> DataFrame:
    """Remove repeated passages (see `find_repeated_passages`) from each `text`, preserving all columns of `docs`.

    A document is dropped if all of its words are removed.
    """
    # Use a generator instead of a filter, which would make Spark evaluate the UDF twice.
    has_content = F.expr("removed_words = 0 OR removed_words < word_count")
    row = F.explode(
        F.when(has_content, F.array(F.col("record").withField("text", F.col("text"))))
    )
    return (
        _deduplicate_passages(docs, min_words, words)
        .select(row.alias("row"))
        .select("row.*")
    )
