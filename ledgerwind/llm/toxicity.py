"""Toxicity scoring with a convolutional network and per-language decision thresholds.

The network is trained on a bounded sample of the labelled documents, then scores the full text of every document on
the executors without a shuffle. Scores depend only on the text. Language is used only afterwards, through
thresholds tuned in Spark on the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerwind.frames import union_batches
from ledgerwind.llm import words
from ledgerwind.llm.corpus import drop_null_doc_ids, select_clean_text
from ledgerwind.llm.frames import TempTables, salted_join, materialize_table
from ledgerwind.llm.text_cnn import Examples, TextCnn, hash_word_views

# Very long texts are split into blocks that overlap by this many bytes, so convolution filters span the boundaries.
_OVERLAP_BYTES = 4096
_THRESHOLD_STEPS = 100
_SKETCH_SIZE = 8


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the network.

    The training sample is limited to ``max_examples`` texts and ``max_bytes`` per class. Texts larger than an eighth
    of ``max_bytes`` are scored but excluded from training.
    """

    max_examples: int = 4000
    max_bytes: int = 8 << 20
    steps: int = 400
    seed: int = 0


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.7,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, the ``threshold`` for its ``lang``, and the resulting ``toxic`` flag.

    ``labels`` has one boolean ``label`` per ``doc_id``, as returned by ``get_valid_labels``. A language uses the given
    ``threshold`` unless its labels support a different one; a null ``lang`` is treated as its own language.

    Every row with a ``doc_id`` is scored, including duplicates. Null or empty texts score 0, and all texts score 0
    if either class has no training examples.
    """
    scores = materialize_table(
        score_texts(documents, fit_toxicity_model(documents, labels, settings)),
        "toxicity-scores",
    )
    thresholds = materialize_table(
        tune_language_thresholds(scores.join(labels, "doc_id"), threshold),
        "toxicity-thresholds",
    )
    join_inputs = (df.withColumn("lang", struct("lang")) for df in (scores, thresholds))
    joined = salted_join(*join_inputs, ["lang"], "doc_id", "left").fillna(
        {"threshold": threshold}
    )
    return joined.select(
        "doc_id",
        "score",
        "threshold",
        (col("score") >= col("threshold")).alias("toxic"),
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> TextCnn | None:
    """Train the network on a bounded sample of the labelled documents. Return None if either class is missing."""
    sample = _sample_labelled_documents(documents, labels, settings)
    lowercase_texts = [
        pc.utf8_lower(text).as_buffer().to_pybytes() for text in sample["text"]
    ]
    train_texts = []
    train_labels = []
    seen_hashes = {False: set(), True: set()}
    for text, views, label in zip(
        lowercase_texts, Examples(lowercase_texts), sample["label"].to_pylist()
    ):
        # Skip near-duplicates, otherwise every rare word in a heavily duplicated text would look predictive.
        sketch = set(np.sort(words.hash_ngrams(views[0], 5))[:_SKETCH_SIZE].tolist())
        if len(sketch & seen_hashes[label]) <= _SKETCH_SIZE // 2:
            seen_hashes[label] |= sketch
            train_texts.append(text)
            train_labels.append(label)
    if len(set(train_labels)) < 2:
        return None
    model = TextCnn(Examples(train_texts), np.array(train_labels), settings.seed)
    model.train(Examples(train_texts), np.array(train_labels), settings.steps)
    return model


def score_texts(documents: DataFrame, model: TextCnn | None) -> DataFrame:
    """Return ``doc_id``, ``lang`` (null if the column is missing) and the ``score`` of each document's full text."""
    lang = col("lang") if "lang" in documents.columns else lit(None)
    texts = select_clean_text(documents, lang.cast("string").alias("lang"))
    if model is None:
        return texts.select("doc_id", "lang", lit(0.0).alias("score"))

    def score_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = words.SpanHasher()
        for batch in record_batches:
            max_activations = np.full(
                (batch.num_rows, len(model.weights["biases"])), -np.inf
            )
            for row_slice, data, offsets in words.blocks(
                pc.utf8_lower(batch["text"]), _OVERLAP_BYTES
            ):
                block_activations = model.peaks(*hash_word_views(data, offsets, hasher))
                max_activations[row_slice] = np.maximum(
                    max_activations[row_slice], block_activations
                )
            scores = np.exp(-np.logaddexp(0, -model.logits(max_activations))) * (
                pc.binary_length(batch["text"]).to_numpy() > 0
            )
            yield batch.select(["doc_id", "lang"]).append_column(
                "score", pa.array(scores)
            )

    return texts.mapInArrow(score_batches, "doc_id long, lang string, score double")


def tune_language_thresholds(
    labelled_scores: DataFrame, default: float = 0.7
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes classification errors, given ``score`` and ``label``.

    Each 0.1 of distance from ``default`` is penalized as one extra error, so a few labels cannot move a threshold far.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    is_toxic = col("label")
    histogram = labelled_scores.groupBy("lang", "label", score_bin).count()
    candidates = histogram.withColumn(
        "candidate", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    errors = F.sum(
        when((col("step") >= col("candidate")) != is_toxic, col("count")).otherwise(0)
    )
    by_threshold = candidates.groupBy(
        "lang", (col("candidate") / _THRESHOLD_STEPS).alias("threshold")
    )
    cost = struct(col("errors") + 10 * F.abs(col("threshold") - default), "threshold")
    return (
        by_threshold.agg(errors.alias("errors"))
        .groupBy("lang")
        .agg(min_by("threshold", cost).alias("threshold"))
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Return ``text`` and ``label`` for a deterministic sample: the first documents of each class by id hash."""
    doc_ids = drop_null_doc_ids(documents).select(col("doc_id").cast("long"))
    hashed_labels = labels.join(doc_ids.distinct(), "doc_id").withColumn(
        "draw", xxhash64("doc_id", lit(settings.seed))
    )
    class_dfs = (hashed_labels.filter(col("label") == label) for label in (False, True))
    class_samples = (
        class_df.orderBy("draw").limit(settings.max_examples) for class_df in class_dfs
    )
    with TempTables() as temp_tables:
        candidates = select_clean_text(documents).join(
            broadcast(temp_tables.store(union_batches(class_samples))), "doc_id"
        )
        candidates = candidates.filter(
            octet_length("text").between(1, settings.max_bytes // 8)
        )
        candidates = temp_tables.store(
            candidates.groupBy("draw", "label").agg(F.min("text").alias("text"))
        )
        cumulative_bytes = F.sum(octet_length("text")).over(
            Window.partitionBy("label").orderBy("draw")
        )
        within_budget = candidates.select(
            "draw", cumulative_bytes.alias("bytes")
        ).filter(col("bytes") <= settings.max_bytes)
        return (
            candidates.join(broadcast(within_budget), "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )
