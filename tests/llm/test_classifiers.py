"""Tests for the quality and toxicity classifiers: held-out accuracy and edge-case rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerwind.llm import batches, queries, words
from ledgerwind.llm.corpus import get_valid_labels
from ledgerwind.llm.frames import materialize_table
from ledgerwind.llm.quality import (
    fit_quality_model,
    score_quality,
    score_examples,
    build_training_examples,
)
from ledgerwind.llm.text_cnn import TextCnn, hash_word_views
from ledgerwind.llm.text_statistics import compute_text_statistics
from ledgerwind.llm.toxicity import (
    ToxicitySettings,
    tune_language_thresholds,
    score_toxicity,
)
from ledgerwind.sources.datasets import read_dataset
from tests.llm.samples import (
    awkward_rows,
    make_documents_df,
    random_text,
    filter_rows_with_ids,
)
from tests.support import to_multiset, frame

# Made-up words used as placeholders for insults in these tests.
TOXIC_WORDS = ["grobnik", "snarfle", "plonkwit"]


def make_benign_text(seed, length=120):
    return " ".join(random.Random(seed).choices(random_text(0, 400).split(), k=length))


@pytest.mark.parametrize(
    "query, column, min_accuracy, min_recall",
    [
        (queries.quality_classification, "quality", 0.95, 0.9),
        (queries.toxicity_classification, "toxic", 0.93, 0.6),
    ],
)
def test_held_out_accuracy(
    spark, medium_dir, side_by_side, query, column, min_accuracy, min_recall
):
    def run_case(query, column, min_accuracy, min_recall):
        predictions_df = (
            query(spark, medium_dir).filter("held_out").select("doc_id", "predicted")
        )
        confusion = to_multiset(
            predictions_df.join(
                read_dataset(spark, medium_dir, "labels"), "doc_id"
            ).select(column, "predicted")
        )
        assert confusion[0, 0] + confusion[1, 1] >= min_accuracy * confusion.total()
        assert all(
            confusion[label, label]
            >= min_recall * (confusion[label, 0] + confusion[label, 1])
            for label in (0, 1)
        )

    side_by_side(run_case)


def test_valid_labels_exclude_nulls_and_conflicts(spark):
    labels = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, None), (None, 1)]
    assert to_multiset(
        get_valid_labels(frame(spark, "doc_id long, toxic int", labels), "toxic")
    ) == {(1, True): 1, (2, False): 1}


@pytest.mark.parametrize("good", [300, 540, 600])
def test_quality_model_detects_junk_and_estimates_prior_from_positive_labels_only(
    spark, side_by_side, good
):
    def run_case(good):
        # Generate low-quality text by uppercasing, repeating a prefix or inserting symbols.
        corruptions = [
            str.upper,
            lambda text: text[:12] * 60,
            lambda text: text.replace(" ", " $$$ "),
        ]
        rows = [
            (
                n,
                (
                    random_text(n, 100)
                    if n < good
                    else corruptions[n % 3](random_text(n, 100))
                ),
            )
            for n in range(600)
        ]
        positives_df = frame(
            spark, "doc_id long", [(n,) for n in range(0, good, 3)] + [(None,), (0,)]
        )
        examples_df = materialize_table(
            build_training_examples(make_documents_df(spark, rows), positives_df),
            "examples",
        )
        model = fit_quality_model(examples_df)
        assert model.prior == pytest.approx(good / 600, abs=0.05)
        assert (
            sum(
                (row.score >= 0.7) != (row.doc_id < good)
                for row in score_examples(examples_df, model).collect()
            )
            <= 12
        )
        unseen_rows = awkward_rows() + [
            (-1, random_text(1, 90_000)),
            (-2, "SPAM $$$ " * 90_000),
        ]
        scores = score_examples(
            compute_text_statistics(make_documents_df(spark, unseen_rows)), model
        ).collect()
        assert sorted(row.doc_id for row in scores) == sorted(
            doc_id for doc_id, _ in filter_rows_with_ids(unseen_rows)
        )
        assert all(0 <= row.score <= 1 for row in scores)

    side_by_side(run_case)


def test_empty_labels_reject_no_documents(spark, no_documents):
    documents_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    labels_df = frame(spark, "doc_id long, label boolean", [])
    assert to_multiset(score_quality(documents_df, labels_df)) == {
        (1, 1.0): 1,
        (2, 1.0): 1,
    }
    assert to_multiset(score_toxicity(documents_df, labels_df)) == {
        (1, 0.0, 0.7, False): 1,
        (2, 0.0, 0.7, False): 1,
    }
    assert score_quality(no_documents, labels_df).isEmpty()
    assert score_toxicity(no_documents, labels_df).isEmpty()


def test_detects_toxic_words_regardless_of_position_and_text_length(spark):
    rows = [
        (
            n,
            f"{make_benign_text(n)} {TOXIC_WORDS[n % 3] * (n % 4 == 0)} {make_benign_text(n + 500)}",
        )
        for n in range(400)
    ]
    labels_df = frame(
        spark, "doc_id long, label boolean", [(n, n % 4 == 0) for n in range(300)]
    )
    long_text = make_benign_text(1, 120_000)
    rows += [
        *awkward_rows(),
        (-1, long_text),
        (-4, f"{long_text} “{TOXIC_WORDS[0].upper()}”!"),
    ]
    scores = score_toxicity(
        make_documents_df(spark, rows),
        labels_df,
        settings=ToxicitySettings(max_examples=150),
    ).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in filter_rows_with_ids(rows)
    )
    assert {row.doc_id for row in scores if row.toxic} == set(range(-4, 400, 4))
    assert {row.score for row in scores if row.doc_id in (10_000, 10_001)} == {0}
    assert all(0 <= row.score <= 1 for row in scores)


def make_examples(texts):
    return [
        hash_word_views(*batches.flatten_bytes(pa.array([text])), words.SpanHasher())[0]
        for text in texts
    ]


def test_wide_filters_learn_word_order():
    phrases = ["grapes sour", "sour grapes"]
    texts = [
        f"{make_benign_text(n, 3)} {phrases[n % 2]} {make_benign_text(-n, 3)}"
        for n in range(300)
    ]
    examples = make_examples(texts)
    labels = np.arange(300) % 2 == 1
    model = TextCnn(examples[:200], labels[:200], seed=0)
    model.train(examples[:200], labels[:200], steps=600)
    logits = model.logits(model.peaks(np.hstack(examples[200:]), np.full(100, 8)))
    assert np.mean((logits > 0) == labels[200:]) >= 0.95


def test_gradients_match_finite_differences():
    examples = make_examples(
        f"{make_benign_text(n, 30)} {TOXIC_WORDS[0] * (n % 2)}" for n in range(20)
    )
    labels = np.arange(20) % 2 == 1
    model = TextCnn(examples, labels, seed=1)
    model.train(examples, labels, steps=5)
    model.weights = {
        name: value.astype(np.float64) for name, value in model.weights.items()
    }
    loss, gradients, *_ = model.gradients(examples, labels)
    for name, gradient in gradients.items():
        model.weights[name] += 1e-6 * gradient
        assert (model.gradients(examples, labels)[0] - loss) / 1e-6 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )
        model.weights[name] -= 1e-6 * gradient


def test_thresholds_are_tuned_only_for_languages_with_enough_labels(spark):
    rows = [
        ("en", 0.95, True),
        ("en", 0.05, False),
        ("de", 0.455, True),
        ("de", 0.1, False),
    ] * 20
    rows += [(None, 0.805, False), (None, 1.0, True)] * 20 + [("fr", 0.2, True)]
    thresholds_df = tune_language_thresholds(
        frame(spark, "lang string, score double, label boolean", rows)
    )
    assert dict(thresholds_df.collect()) == {
        "en": 0.7,
        "de": 0.45,
        None: 0.81,
        "fr": 0.7,
    }
