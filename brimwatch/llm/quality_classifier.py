"""Document quality classifier using multiple-instance learning with gated attention.

Labels are only available per document, but low quality is often caused by just part of the text. Each document
is therefore modelled as a bag of passages, and gated attention learns the passage weights from the labels.
Scores depend only on the text.
"""

import math
import string
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.llm.arrays import to_list_array, split_batches, hash_windows, hash_words
from brimwatch.llm.attention import GatedAttention, fit_gated_attention
from brimwatch.llm.corpus import add_document_keys, spread, to_utf8_bytes
from brimwatch.session import checkpoint

PASSAGE_BYTES = 512

# Byte classes, numbered from 1. Unlisted bytes fall into class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".?",
    b",;:'\"()-",
    b"!",
    b"#*$%&|<>",
    bytes(range(0x80, 0x100)),
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class)
        for byte in range(256)
    ],
    np.uint8,
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_WORD_BUCKETS = 64
_REPEAT_WIDTHS = (1, 4)

N_FEATURES = _N_BYTE_CLASSES**2 + _WORD_BUCKETS + 2 * len(_REPEAT_WIDTHS) + 1


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), np.int64)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = 0
    return is_duplicate


def encode_passages(text: bytes) -> np.ndarray:
    """Split `text` into equal passages of up to `PASSAGE_BYTES` and return one feature vector per passage.

    Features are the square roots of these ratios: the relative frequencies of byte class bigrams, word hash
    buckets, and new versus repeated words and word 4-grams, plus the passage length relative to `PASSAGE_BYTES`.
    An empty text has one passage.
    """
    n_passages = max(1, math.ceil(len(text) / PASSAGE_BYTES))
    data = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    bigram_passage_ids = np.repeat(
        np.arange(n_passages),
        np.diff(np.arange(n_passages + 1) * (len(data) - 1) // n_passages),
    )

    def compute_frequencies(
        passage_ids: np.ndarray, categories: np.ndarray, n_categories: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids[: len(categories)] * n_categories + categories,
            minlength=n_passages * n_categories,
        )
        counts = counts.reshape(n_passages, n_categories)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    byte_classes = _BYTE_TO_CLASS.take(data)
    is_space = _IS_SPACE.take(data)
    word_hashes = hash_words(text)
    word_passage_ids = bigram_passage_ids.compress(is_space[:-1] & ~is_space[1:])
    features = [
        compute_frequencies(
            bigram_passage_ids,
            byte_classes[:-1] * _N_BYTE_CLASSES + byte_classes[1:],
            _N_BYTE_CLASSES**2,
        ),
        compute_frequencies(
            word_passage_ids,
            word_hashes.view(np.int64) & _WORD_BUCKETS - 1,
            _WORD_BUCKETS,
        ),
        *(
            compute_frequencies(
                word_passage_ids, _duplicate_mask(hash_windows(word_hashes, width)), 2
            )
            for width in _REPEAT_WIDTHS
        ),
        np.full((n_passages, 1), len(text) / n_passages / PASSAGE_BYTES),
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32))


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = [encode_passages(text).tobytes() for text in batch["text"].to_pylist()]
        yield batch.select(["doc_id", "label"]).append_column(
            "bag", pa.array(bags, pa.binary())
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> GatedAttention:
    """Train the classifier on `labels`, which has the columns `doc_id` and `quality` (0 or 1).

    Training uses a random sample of whole documents, limited to `max_documents` labelled ids and then to
    `max_bytes` of text. Texts larger than a tenth of `max_bytes` are skipped.

    Null labels and labels with a null id or no matching document are ignored. Conflicting labels for an id are
    averaged, and if an id has several texts, the lexicographically greatest is used. With no labels, all scores are 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = checkpoint(
        mean_labels.orderBy(sample_key, "doc_id").limit(max_documents)
    )

    texts = (
        add_document_keys(docs)
        .select("doc_id", to_utf8_bytes())
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sampled_docs = checkpoint(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    eligible_docs = sampled_docs.filter(F.length("text") <= max_bytes // 10)
    sizes = sorted(eligible_docs.select(sample_key, F.length("text")).collect())
    keys_within_budget = [
        row[0]
        for row, total in zip(sizes, accumulate(size for _, size in sizes))
        if total <= max_bytes
    ]

    training_docs = spread(
        eligible_docs.filter(
            sample_key <= F.lit(max(keys_within_budget, default=None))
        ),
        "doc_id",
    )
    encoded = (
        training_docs.mapInArrow(
            _encode_batches, "doc_id bigint, label double, bag binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    bags = [
        np.frombuffer(bag.as_buffer(), np.float32).reshape(-1, N_FEATURES)
        for bag in encoded["bag"]
    ]
    return fit_gated_attention(bags, encoded["label"].to_numpy(), N_FEATURES, seed=seed)


def _score_batches(
    model: GatedAttention, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        # Floating-point error in matrix products varies by batch. Round so identical texts get identical scores.
        scores, attention = model.predict(
            [encode_passages(text).astype(float) for text in batch["text"].to_pylist()]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores.round(8),
                "attention": to_list_array(attention, np.float32),
            }
        )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return `doc_id`, `score` and `attention` for each input row, without a shuffle.

    `score` is the probability of label 1. `attention` holds the weight of each passage, in text order.

    A null or empty text is scored as one empty passage. Texts are never truncated. Duplicate rows and rows
    with null ids are scored normally. Extra columns are ignored. Empty input returns no rows.
    """
    texts = add_document_keys(docs).select("doc_id", to_utf8_bytes())
    return texts.mapInArrow(
        partial(_score_batches, model),
        "doc_id bigint, score double, attention array<float>",
    )
