"""Test the attention network's gradients and the classifier's accuracy on held-out documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from brimwatch.llm import jobs, quality_classifier
from brimwatch.llm.attention import GatedAttention, fit_gated_attention
from brimwatch.llm.quality_classifier import (
    PASSAGE_BYTES,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_tuples,
)
from tests.support import collect_by_key, make_df, collect_records

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_forward(model, passages):
    """Compute one document's score and attention weights with an unvectorized forward pass."""
    weights = {name: values.tolist() for name, values in model.weights.items()}

    def matmul(vector, name):
        return [math.sumprod(vector, column) for column in zip(*weights[name])]

    def sigmoid(value):
        return 1 / (1 + math.exp(-value))

    embeddings, exp_energies = [], []
    for features in ((passages.astype(float) - model.centre) / model.scale).tolist():
        embedding = [
            math.tanh(value + bias)
            for value, bias in zip(
                matmul(features, "embedding"), weights["embedding_bias"]
            )
        ]
        gated = [
            math.tanh(content) * sigmoid(gate)
            for content, gate in zip(
                matmul(embedding, "content"), matmul(embedding, "gate")
            )
        ]
        embeddings.append(embedding)
        exp_energies.append(math.exp(math.sumprod(gated, weights["energy"])))
    attention = [value / sum(exp_energies) for value in exp_energies]
    pooled = [math.sumprod(attention, column) for column in zip(*embeddings)]
    return (
        sigmoid(
            math.sumprod(pooled, weights["classifier"]) + weights["classifier_bias"][0]
        ),
        attention,
    )


def test_scores_and_attention_match_reference_forward_pass(spark):
    texts = [
        "",
        *(
            prose(seed, 10 * seed).replace(" ", "## " if seed % 2 else " ", 40)
            for seed in range(1, 30)
        ),
    ]
    bags = [quality_classifier.encode_passages(text.encode()) for text in texts]
    model = fit_gated_attention(
        bags, np.arange(30) % 2, quality_classifier.N_FEATURES, steps=60
    )
    actual = collect_by_key(
        score_quality(documents(spark, list(enumerate(texts))), model), "doc_id"
    )
    assert np.ptp([row.score for row in actual.values()]) > 0.2
    for doc_id, bag in enumerate(bags):
        score, attention = reference_forward(model, bag)
        assert [actual[doc_id].score, *actual[doc_id].attention] == pytest.approx(
            [score, *attention], abs=1e-6
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in fit_gated_attention(
            [], np.zeros(0), 3, 4, 2
        ).weights.items()
    }
    model = GatedAttention(
        np.zeros(3),
        np.ones(3),
        {name: rng.normal(size=shape) for name, shape in shapes.items()},
    )
    bags = [rng.normal(size=(size, 3)) for size in (1, 4, 2)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        scores, _ = model.predict(bags)
        weights[index] -= delta
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        for index in np.ndindex(shapes[name]):
            loss_plus, loss_minus = (
                compute_perturbed_loss(model.weights[name], index, delta)
                for delta in (1e-6, -1e-6)
            )
            numerical_gradient = (loss_plus - loss_minus) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet")
    predictions = collect_by_key(jobs.quality_scores(spark, corpus_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
        for key, row in predictions.items()
    )
    assert len(predictions) == 1000 and all(
        row.predicted == (row.score >= 0.3) for row in predictions.values()
    )
    held_out = [
        row for row in labels.to_pylist() if predictions[row["doc_id"]].held_out
    ]
    confusion = Counter(
        (row["quality"], predictions[row["doc_id"]].predicted) for row in held_out
    )
    assert (
        confusion[1, 0] <= 0.02 * confusion[1, 1]
        and confusion[0, 1] <= 0.1 * confusion[0, 0]
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ predictions[row["doc_id"]].held_out}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        labels.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert (
        collect_by_key(jobs.quality_scores(spark, str(tmp_path)), "doc_id")
        == predictions
    )


def test_attention_locates_spam_passage_in_long_document(spark):
    # Inject synthetic spam at a random position in every document with an odd ID.
    rng = random.Random(2)
    rows = []
    spam_positions = {}
    for doc_id in range(300):
        head = prose((doc_id, "head"), rng.randrange(900))
        tail = prose((doc_id, "tail"), rng.randrange(900))
        spam = prose(doc_id, 50).replace(" ", " $$$ ") if doc_id % 2 else ""
        rows.append((doc_id, f"{head} {spam} {tail}"))
        spam_positions[doc_id] = (len(head) + len(spam) / 2) / len(rows[-1][1])
    docs = documents(spark, rows)
    model = train_quality_model(
        docs,
        make_df(
            spark, LABELS_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
        ),
    )
    for row in collect_records(score_quality(docs.filter("doc_id >= 200"), model)):
        assert (row.score < 0.5) == row.doc_id % 2 and sum(
            row.attention
        ) == pytest.approx(1, abs=1e-4)
        if row.doc_id % 2:
            assert (
                abs(
                    np.argmax(row.attention)
                    + 0.5
                    - spam_positions[row.doc_id] * len(row.attention)
                )
                < 1.2
            )


@pytest.mark.parametrize(
    ("bound", "count"), [({"max_documents": 7}, 7), ({"max_bytes": 1_250}, 12)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, count):
    monkeypatch.setattr(
        quality_classifier, "fit_gated_attention", lambda bags, *_, **__: len(bags)
    )
    docs = documents(spark, [(doc_id, "x" * 100) for doc_id in range(50)])
    assert (
        train_quality_model(
            docs,
            make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(50)]),
            **bound,
        )
        == count
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [
            (1, 0),
            (2, 0),
            (3, None),
            (None, 1),
            (5, 1),
            (5, 1),
            (6, 1),
            (6, 0),
            (404, 1),
        ],
    )
    actual = collect_tuples(score_quality(docs, train_quality_model(docs, labels_df)))
    assert Counter(doc_id for doc_id, _, _ in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= score <= 1 for _, score, _ in actual)
    by_id = {doc_id: (score, len(attention)) for doc_id, score, attention in actual}
    assert by_id[1] == pytest.approx(by_id[2]) and by_id[1][0] < 0.5 < by_id[5][0]
    assert by_id[4][1] == -(-len(LONG_TEXT.encode()) // PASSAGE_BYTES)


def test_handles_empty_input(spark):
    untrained_model = train_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert score_quality(documents(spark, []), untrained_model).isEmpty()
    assert collect_tuples(
        score_quality(documents(spark, [(1, prose(1))]), untrained_model), "score"
    ) == [(0.5,)]
