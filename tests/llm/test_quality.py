import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_sample_rows, table
from tests.support.compare import collect_rows
from tonearm.llm import quality
from tonearm.llm.quality import Ftrl, QualityModel, QualitySettings, hash_ngrams
from tonearm.llm.queries import document_quality

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def generate_quality_text(seed: int, num_words: int = 60) -> str:
    """Generate clean text for an even seed and deliberately corrupted text for an odd seed."""
    text = generate_text(Random(seed), num_words)
    return text.upper().replace(" ", "!! ") if seed % 2 else text


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    predictions = collect_rows(document_quality(spark, sample_dir))
    assert len(predictions) == len(read_sample_rows(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.7)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in predictions
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            >= 0.9
        )


def test_ftrl_weights_minimise_regularised_objective():
    settings = QualitySettings(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    feature_indices = np.array([0])
    learner = Ftrl(1, settings)
    grid = np.linspace(-2, 2, 40_001)
    objective = (
        settings.l1 * np.abs(grid)
        + (settings.l2 + settings.beta / settings.alpha) * grid**2 / 2
    )
    grad_sq_sum = 0.0
    for value, label in [(0.1, 1), (1.0, 1), (2.0, 1), (0.5, 0), (3.0, 0)]:
        [weight] = learner.weights()
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        sigma = (
            math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(grad_sq_sum)
        ) / settings.alpha
        objective = objective + gradient * grid + sigma * (grid - weight) ** 2 / 2
        grad_sq_sum = grad_sq_sum + gradient**2
        learner.update(feature_indices, np.array([value]), label)
        assert learner.weights()[0] == pytest.approx(grid[objective.argmin()], abs=1e-4)


@pytest.mark.parametrize("piece_bytes", [1, 9, 1 << 20])
def test_features_have_unit_norm_and_are_independent_of_batching_and_chunking(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(quality, "_RUN_BYTES", piece_bytes)
    repetitive_text = generate_text(Random(0), 200, ["a", "B"])
    texts = [*EDGE_CASE_TEXTS, "a b", "b b a", "a", repetitive_text]
    settings = QualitySettings(longest_ngram=3)
    rows, columns, values = hash_ngrams(pa.array(texts), settings)
    for row, text in enumerate(texts):
        unbatched = hash_ngrams(pa.array([text], pa.string()), settings)
        assert np.array_equal(
            unbatched.columns, columns[rows == row]
        ) and np.array_equal(unbatched.values, values[rows == row])
        assert np.linalg.norm(unbatched.values) == pytest.approx(
            float(bool((text or "").strip()))
        )


def test_edge_case_rows(spark):
    examples = [(doc_id, generate_quality_text(doc_id)) for doc_id in range(120)]
    docs = table(
        spark,
        [*examples, *examples[:5], *enumerate(EDGE_CASE_TEXTS, 200), (None, "no id")],
        DOCS,
    )
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(100)]
    labels = table(
        spark,
        [
            *label_rows,
            *label_rows[:5],
            (200, 0),
            (201, None),
            (202, 7),
            (None, 1),
            (999, 0),
        ],
        LABELS,
    )
    settings = QualitySettings(max_examples=90, shard_examples=40)
    model = QualityModel.fit(docs, labels, settings)
    assert np.array_equal(
        model.weights, QualityModel.fit(docs.repartition(3), labels, settings).weights
    )
    assert all(
        0 <= score <= 1 for [score] in collect_rows(docs.select(model.score("text")))
    )

    text_with_corrupt_suffix = generate_quality_text(0, 2000) + generate_quality_text(
        1, 200_000
    )
    held_out_docs = table(
        spark, [*examples[100:], (500, text_with_corrupt_suffix)], DOCS
    )
    filtered = model.keep_good(held_out_docs)
    assert filtered.columns == held_out_docs.columns and sorted(
        row[0] for row in collect_rows(filtered)
    ) == list(range(100, 120, 2))


def test_empty_input(spark):
    docs = table(spark, [(1, "word"), (2, None)], DOCS)
    model = QualityModel.fit(table(spark, [], DOCS), table(spark, [], LABELS))
    assert collect_rows(docs.select(model.score("text"))) == [(0.5,), (0.5,)]
    assert model.keep_good(docs).count() == 2
