"""Detect and remove benchmark text in training documents using only native Spark expressions.

The 64-bit hashes of the benchmark's word windows (n-grams) are broadcast as a set, and every document window is
checked against it map-side. Only the hits are shuffled, and they are then verified word for word.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. Matching therefore
ignores ASCII case, punctuation and whitespace.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import zero_if_null, prevent_pushdown
from brimwatch.llm.corpus import KEY, join_lookup, add_document_keys, exclude_documents
from brimwatch.operators import skew
from brimwatch.session import checkpoint, materialize, temporary_stages

WINDOW_WORDS = 10

# The first words of windows are hashed into this many buckets to bound the broadcast size.
_WORD_BUCKETS = 1 << 17
_WINDOW_KEYS = ["hash", "window"]

# Java tests the ranges of a character class one by one, so two named classes are several times as fast.
_WORD_CHARACTERS = r"\p{Alnum}\P{ASCII}"
_WORD = f"[{_WORD_CHARACTERS}]+"
_SEPARATORS = f"[^{_WORD_CHARACTERS}]*"


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD),
        0,
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs. An item shorter than `window_words` is a single window."""
    words = prevent_pushdown(_extract_words(F.col("text").cast("string")))
    items = benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("window")
        )
        .distinct()
    )


def _word_bucket(word: Column | str) -> Column:
    return F.pmod(F.hash(word), F.lit(_WORD_BUCKETS)).alias("word_class")


def _scan_windows(
    docs: DataFrame, window_sizes: DataFrame, hashes: DataFrame
) -> DataFrame:
    """Return every window in `docs` whose hash is in `hashes`, which must be small enough to broadcast."""
    window = F.slice("words", F.col("start") + 1, F.col("size"))
    return (
        add_document_keys(docs)
        .select(*KEY, prevent_pushdown(_extract_words("text")).alias("words"))
        .select("*", F.posexplode("words").alias("start", "word"))
        .select("*", _word_bucket("word"))
        .join(F.broadcast(window_sizes), "word_class")
        .withColumn("hash", F.xxhash64(window))
        .join(F.broadcast(hashes), "hash", "left_semi")
        .select(*KEY, "hash", "start", window.alias("window"))
    )


def _find_window_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `KEY`, `start`, `hash` and `window` for every occurrence of the materialized `windows` in `docs`.

    One scan handles a few million windows. Larger hash sets are split by measured size so each part can be broadcast.
    """
    # Looking up window sizes by first word avoids hashing a window at most positions.
    window_sizes = windows.select(
        _word_bucket(F.col("window")[0]), F.size("window").alias("size")
    ).distinct()
    hashes = windows.select("hash").distinct()
    num_parts = max(
        1, math.ceil(skew.broadcast_bytes(hashes) / skew.MAX_BROADCAST_BYTES)
    )
    scans = (
        materialize(
            _scan_windows(
                docs,
                window_sizes,
                hashes.filter(F.pmod("hash", F.lit(num_parts)) == part),
            )
        )
        for part in range(num_parts)
    )
    hits = reduce(DataFrame.unionByName, scans)
    return join_lookup(
        hits,
        _filter_matched_windows(windows.drop("item_id"), hits),
        _WINDOW_KEYS,
        "left_semi",
    )


def _filter_matched_windows(windows: DataFrame, hits: DataFrame) -> DataFrame:
    return materialize(
        windows.join(hits.select("hash").distinct(), "hash", "left_semi").distinct()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    name_items: bool = False,
) -> DataFrame:
    """Return each contaminated document's `KEY` and `hit_words`, the sorted zero-based indices of its matched words.

    With `name_items`, also return `items`, the sorted ids of the matching benchmark items.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    with temporary_stages(docs.sparkSession):
        windows = materialize(
            build_benchmark_windows(benchmark, window_words).withColumn(
                "hash", F.xxhash64("window")
            )
        )
        hits = _find_window_matches(docs, windows)
        spans = F.collect_set(
            F.struct("start", (F.col("start") + F.size("window") - 1).alias("last"))
        )
        hit_indices = F.flatten(
            F.transform(spans, lambda span: F.sequence(span.start, span["last"]))
        )
        contaminated = hits.groupBy(*KEY).agg(
            F.sort_array(F.array_distinct(hit_indices)).alias("hit_words")
        )
        if name_items:
            item_hits = join_lookup(
                hits.select(*KEY, *_WINDOW_KEYS).distinct(),
                _filter_matched_windows(windows, hits),
                _WINDOW_KEYS,
            )
            contaminated = contaminated.join(
                item_hits.groupBy(*KEY).agg(
                    F.sort_array(F.collect_set("item_id")).alias("items")
                ),
                KEY,
            )
        return checkpoint(contaminated)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and `items` for each row of `docs`.

    `benchmark` has `item_id` and `text`. A window is `window_words` consecutive words of an item, or the
    entire item if it is shorter. `n_hit` counts the document's words covered by any matching window, and
    `items` lists the ids of the matching items as sorted strings.

    Null and empty texts have no words in either input. Texts are scanned in full regardless of length. Duplicate
    items count once, and an item with a null id contributes to `n_hit` but not to `items`. Duplicate documents and
    those with a null id are reported as usual. Extra columns are ignored. Empty `docs` produces no rows, and an
    empty `benchmark` produces no hits.
    """
    word_counts = add_document_keys(docs).select(
        *KEY,
        "doc_id",
        F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
    )
    return join_lookup(
        word_counts,
        find_contamination(docs, benchmark, window_words, name_items=True),
        KEY,
        "left",
    ).select(
        "doc_id",
        "n_words",
        zero_if_null(F.array_size("hit_words")).cast("long").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no hits in `contamination_report`, with all columns unchanged."""
    return exclude_documents(docs, find_contamination(docs, benchmark, window_words))


def _remove_contaminated_words(docs: DataFrame, contaminated: DataFrame) -> DataFrame:
    """Return the `contaminated` rows of `docs`, removing matched words and their trailing separators from `text`."""
    # Each segment is a word plus its trailing separators.
    segments = F.regexp_extract_all("text", F.lit(_WORD + _SEPARATORS), 0)
    clean_indices = F.array_except(
        F.sequence(F.lit(0), F.size("pieces") - 1), "hit_words"
    )
    leading_separators = F.regexp_extract("text", f"^{_SEPARATORS}", 0)
    clean_text = F.concat_ws(
        "",
        leading_separators,
        F.transform(clean_indices, lambda index: F.col("pieces")[index]),
    )
    matched_docs = join_lookup(add_document_keys(docs), contaminated, KEY).withColumn(
        "pieces", prevent_pushdown(segments)
    )
    return matched_docs.select(
        F.col("record").withField("text", clean_text).alias("row")
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping all rows and columns.

    Everything else is unchanged, including null texts. Removing a span makes the words on either side adjacent, which
    can create a new match, so modified texts are rescanned until no matches remain.
    """
    clean_parts = []
    while not (
        contaminated := find_contamination(docs, benchmark, window_words)
    ).isEmpty():
        clean_parts.append(exclude_documents(docs, contaminated))
        docs = checkpoint(_remove_contaminated_words(docs, contaminated))
    return reduce(DataFrame.union, clean_parts, docs)
