"""A small NumPy text CNN (Kim, 2014) for detecting a few discriminative words in a long text.

Each word has several *views*: the full word and its byte prefixes, which let inflected forms share parameters.
Each view is hashed to a slot in an embedding table. A slot stores the full hash assigned to it and only matches
that hash, because under max pooling a single collision with a discriminative word would misclassify a whole text.

In addition to its learned embedding, each view has a fixed evidence channel: a score, derived from document
frequencies, of its association with the positive class. This steers max pooling to the relevant words from the
first step. Training uses leave-one-out scores that exclude the text's own count, so the network learns how
reliable the evidence is on unseen texts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from ledgerwind.llm import batches, words

FILTER_WIDTHS = (1, 2, 3)
# Maximum prefix length, in bytes, of each view of a word.
VIEW_BYTES = (1 << 31, 6, 4)
_FILTERS_PER_WIDTH = 6
_EMBEDDING_SIZE = 5
_NUM_CHANNELS = len(VIEW_BYTES) + _EMBEDDING_SIZE
_SLOT_BITS = 18
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_IS_WORD_BYTE = words.byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
# Unicode punctuation in UTF-8, as (lead byte, minimum second byte, maximum second byte, length).
_MULTIBYTE_PUNCTUATION = [
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
]
_TEXTS_PER_BATCH = 16


def hash_word_views(
    data: np.ndarray, offsets: np.ndarray, hasher: words.SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each view of each word, and the word count per text, for concatenated valid UTF-8 texts."""
    is_word_byte = _IS_WORD_BYTE.take(data)
    for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        is_word_byte[
            positions[
                (data[positions + 1] >= low) & (data[positions + 1] <= high), None
            ]
            + np.arange(length)
        ] = False
    starts, ends = words.find_word_spans(is_word_byte, offsets)
    hasher.load(data)
    views = np.array(
        [
            hasher(starts, np.minimum(ends, starts + prefix_len))
            * np.uint64(2 * prefix_len + 1)
            for prefix_len in VIEW_BYTES
        ]
    )
    return views, np.diff(np.searchsorted(starts, offsets))


class Examples(Sequence):
    """Per-text view hashes from ``hash_word_views``, computed lazily because they are four times the size of the texts."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._texts = texts
        self._hasher = words.SpanHasher()

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, index: int) -> np.ndarray:
        data = np.frombuffer(self._texts[index], np.uint8)
        return hash_word_views(data, np.array([0, len(data)]), self._hasher)[0]


class TextCnn:
    """Binary text classifier with hashed embeddings, filters of several widths, max pooling and a logistic output."""

    def __init__(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, seed: int
    ) -> None:
        """Initialize an untrained network from the ``hash_word_views`` hashes of texts from both classes."""
        self._random = np.random.default_rng(seed)
        self._owners, self._evidence = _assign_slots(examples, labels)
        widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        # All filters are stored at the maximum width; taps beyond a filter's own width are masked to zero.
        self._taps = np.repeat(
            np.arange(_MAX_FILTER_WIDTH) < widths[:, None], _NUM_CHANNELS, axis=1
        )
        filters = self._random.normal(
            0, 0.1, (len(widths), _MAX_FILTER_WIDTH, _NUM_CHANNELS)
        )
        filters[:, :, : len(VIEW_BYTES)] += self._random.random(
            (len(widths), _MAX_FILTER_WIDTH, len(VIEW_BYTES))
        )
        self._embeddings = np.zeros((len(self._owners), _EMBEDDING_SIZE), np.float32)
        self.weights = {
            "filters": np.float32(
                filters.reshape(len(widths), -1) * self._taps / widths[:, None]
            ),
            "biases": np.float32(-self._random.random(len(widths)) / 4),
            "output": np.full(len(widths), 0.1, np.float32),
            "intercept": np.full(1, -1, np.float32),
        }

    def logits(self, max_responses: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each text from its max-pooled filter responses."""
        return (
            np.maximum(max_responses + self.weights["biases"], 0)
            @ self.weights["output"]
            + self.weights["intercept"]
        )

    def peaks(self, views: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the max-pooled response of each filter for each text."""
        slots, offsets = self._padded_slots(views, word_counts)
        responses = self.weights["filters"] @ self._windows(
            slots, self._evidence[2].take(slots)
        )
        return np.maximum.reduceat(responses, offsets[:-1], axis=1).T

    def train(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Minimize the logistic loss on class-balanced batches, using Adam for the weights and SGD for the embeddings."""
        indices_by_class = [np.flatnonzero(labels == label) for label in (False, True)]
        moments = {
            name: np.zeros((2, *value.shape), np.float32)
            for name, value in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch_indices = np.concatenate(
                [
                    self._random.choice(indices, _TEXTS_PER_BATCH // 2)
                    for indices in indices_by_class
                ]
            )
            gradients, slots, grad_slots = self.gradients(
                [examples[i] for i in batch_indices], labels[batch_indices]
            )[1:]
            step_size = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
            np.subtract.at(self._embeddings, slots, np.float32(step_size) * grad_slots)
            self._embeddings[-1] = 0
            for name, gradient in gradients.items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                self.weights[name] -= (
                    step_size
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
                )

    def gradients(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> tuple:
        """Return the mean loss on training texts, the weight gradients, the active embedding slots and their gradients."""
        slots, offsets = self._padded_slots(
            np.hstack(examples), np.array([views.shape[1] for views in examples])
        )
        windows = self._windows(
            slots,
            self._evidence[np.repeat(labels.astype(np.intp), np.diff(offsets)), slots],
        )
        responses = self.weights["filters"] @ windows
        max_indices = np.array(
            [
                start + responses[:, start:stop].argmax(axis=1)
                for start, stop in zip(offsets, offsets[1:])
            ]
        )
        max_responses = responses[np.arange(len(responses)), max_indices]
        activations = np.maximum(max_responses + self.weights["biases"], 0)
        logits = self.logits(max_responses)
        grad_logits = (np.exp(-np.logaddexp(0, -logits)) - labels) / np.float32(
            len(labels)
        )
        grad_responses = np.outer(grad_logits, self.weights["output"]) * (
            activations > 0
        )
        gradients = {
            "filters": np.einsum("tf,ctf->fc", grad_responses, windows[:, max_indices])
            * self._taps,
            "biases": grad_responses.sum(axis=0),
            "output": grad_logits @ activations,
            "intercept": grad_logits.sum(keepdims=True),
        }
        grad_inputs = (grad_responses[:, :, None] * self.weights["filters"]).reshape(
            *max_indices.shape, _MAX_FILTER_WIDTH, _NUM_CHANNELS
        )
        active_slots = slots[:, max_indices[:, :, None] - np.arange(_MAX_FILTER_WIDTH)]
        grad_slots = np.broadcast_to(
            grad_inputs[..., len(VIEW_BYTES) :], (*active_slots.shape, _EMBEDDING_SIZE)
        )
        return (
            np.mean(np.logaddexp(0, logits) - labels * logits),
            gradients,
            active_slots,
            grad_slots,
        )

    def _padded_slots(
        self, views: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's slots, padding after each text so that no filter spans two texts."""
        padding_slot = len(self._owners) - 1
        offsets = batches.lengths_to_offsets(word_counts + _MAX_FILTER_WIDTH)
        hashed_slots = _hash_to_slot(views)
        slots = np.full((len(VIEW_BYTES), offsets[-1]), padding_slot)
        slots[:, batches.concat_ranges(offsets[:-1], word_counts)] = np.where(
            self._owners.take(hashed_slots) == views, hashed_slots, padding_slot
        )
        return slots, offsets

    def _windows(self, slots: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Build one column per word, stacking its channels with those of the preceding words in the receptive field."""
        channels = np.vstack(
            [
                evidence,
                sum(
                    self._embeddings.take(view_slots, axis=0) for view_slots in slots
                ).T,
            ]
        )
        return np.vstack(
            [np.roll(channels, lag, axis=1) for lag in range(_MAX_FILTER_WIDTH)]
        )


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _distinct_hashes_per_text(
    examples: Sequence[np.ndarray], mask: np.ndarray
) -> np.ndarray:
    """Deduplicate the hashes within each text selected by ``mask`` and return them all as one sorted array."""
    per_text = (np.sort(examples[i], axis=None) for i in np.flatnonzero(mask))
    hashes = np.concatenate(
        [text_hashes[batches.group_start_mask(text_hashes)] for text_hashes in per_text]
    )
    hashes.sort()
    return hashes


def _assign_slots(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's hash and evidence scores: leaving out one negative text, one positive text, and none.

    Hashes that occur in only one text get no slot, and collisions are resolved in favor of the strongest
    evidence. The last slot is reserved for padding.
    """
    hashes_by_class = [
        _distinct_hashes_per_text(examples, mask) for mask in (labels, ~labels)
    ]
    hashes = np.sort(
        np.concatenate(
            [
                class_hashes[batches.group_start_mask(class_hashes)]
                for class_hashes in hashes_by_class
            ]
        )
    )
    hashes = hashes[batches.group_start_mask(hashes)]
    pos_counts, neg_counts = (
        class_hashes.searchsorted(hashes, "right") - class_hashes.searchsorted(hashes)
        for class_hashes in hashes_by_class
    )
    total_counts, pos_prior = pos_counts + neg_counts, (len(hashes_by_class[0]) + 1) / (
        sum(map(len, hashes_by_class)) + 2
    )
    hashes, pos_counts, total_counts = (
        column[total_counts > 1] for column in (hashes, pos_counts, total_counts)
    )
    # Log-likelihood ratio (LLR) of "texts with this hash are negative at 1/50 of the base rate" versus "at the base rate".
    neg_llr = np.log(1 / 50)
    pos_llr = np.log((1 - (1 - pos_prior) / 50) / pos_prior)
    hash_llrs = pos_counts * pos_llr + (total_counts - pos_counts) * neg_llr
    order = np.lexsort((total_counts, np.maximum(hash_llrs, 0)))[::-1]
    slots, best_indices = np.unique(_hash_to_slot(hashes[order]), return_index=True)
    slot_hashes = np.zeros((1 << _SLOT_BITS) + 1, np.uint64)
    slot_llrs = np.full((1 << _SLOT_BITS) + 1, -np.inf)
    slot_hashes[slots], slot_llrs[slots] = (
        hashes[order[best_indices]],
        hash_llrs[order[best_indices]],
    )
    return slot_hashes, np.tanh(
        np.maximum([slot_llrs - neg_llr, slot_llrs - pos_llr, slot_llrs], 0) / 16,
        dtype=np.float32,
    )
