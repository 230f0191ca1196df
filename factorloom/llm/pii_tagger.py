"""A conditional random field (CRF) that labels words by their own and their neighbours' shapes.

Each word is reduced to its *form*: its shape, its length bucket and, for cue words, the cue class.
A batch of text has few distinct forms, so features are computed once per form and then gathered.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import differs_from_previous, run_indices
from factorloom.llm.chain_crf import decode_labels, fit_crf
from factorloom.llm.words import Words, extend_hashes, dictionary_encode_hashes

# Label for words that are not PII.
OUTSIDE = "O"
# Words that often appear in or next to PII, grouped by class.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear hello hi regards sincerely thanks",
    "naming": "name named author contact patient customer signed attn",
    "given": (
        "alice anna barbara carlos charles claire daniel david elena emily emma hans james "
        "jane jean jennifer john jose juan julia laura linda maria marie mary michael olivia paul "
        "peter pierre richard robert sarah sofia susan thomas william"
    ),
    "calling": "call cell fax mobile phone tel telephone telefon téléphone teléfono",
    "identity": "ssn passport id licence insurance taxpayer",
    "banking": "iban account acct konto",
    "secret": "token key apikey api secret password passwd pwd bearer auth access",
    "birth": "born dob birth birthday birthdate",
    "street": "street st avenue ave road rd lane ln drive boulevard blvd way court square",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "at": "at",
    "dot": "dot",
    "is": "is",
    "on": "on",
}
# Number of context words on each side of the word being labelled.
_CONTEXT_RADIUS = 2
# Lower bounds of the word length buckets, in bytes.
_LENGTH_CLASSES = np.array([3, 8, 16, 24, 32])
# Maximum number of forms whose scores a worker caches.
_FORM_CACHE_SIZE = 2**16
# Shapes are truncated to this length, since the remainder carries no useful signal.
_MAX_SHAPE_LENGTH = 48
_EDGE_PUNCTUATION = "\"'([{<>}]).,;:!?"
_DECORATION = "#*$%&|"
_CUE_NAMES = ["", *CUES]
_CUE_WORDS = Words.of(pa.array(list(CUES.values())))
_CUE_HASHES = pa.array(_CUE_WORDS.hashes())
_CUE_CLASSES = run_indices(_CUE_WORDS.counts) + 1


class _WordForm(NamedTuple):
    shape: str
    length: int
    cue: str

    def features(self) -> list[str]:
        if not self.shape:
            return ["beyond the line"]
        core = self.shape.strip(_EDGE_PUNCTUATION)
        short_shape = re.sub("9+", "9", core)
        char_classes = "".join(sorted(set(core) & set("Aa9")))
        return [
            "word",
            f"shape={self.shape[:_MAX_SHAPE_LENGTH]}",
            f"core={core[:_MAX_SHAPE_LENGTH]}",
            f"outline={short_shape[:_MAX_SHAPE_LENGTH]}",
            f"first={self.shape[0]}",
            f"last={self.shape[-1]}",
            f"digits={min(core.count('9'), 20)}",
            f"classes={char_classes} length={self.length}",
            f"classes={char_classes} changes={min(len(short_shape) // 4, 3)}",
            f"cue={self.cue}",
            f"cue={self.cue} from {self.shape[0]} to {self.shape[-1]}",
            *(f"holds={char}" for char in sorted(set(core) - set("Aa9"))),
        ]


class _Sequences:
    """A batch of texts with each line encoded as a sequence of indices into ``forms``.

    ``neighbours[k]`` is the form at offset ``k - _CONTEXT_RADIUS`` from each word; 0 is padding.
    """

    def __init__(self, texts: pa.StringArray):
        self.words = words = Words.of(texts)
        shapes = words.shapes()
        cues = _classify_cues(words)
        length_buckets = np.searchsorted(
            _LENGTH_CLASSES, words.ends - words.starts, "right"
        )
        cue_length_keys = (cues * (len(_LENGTH_CLASSES) + 1) + length_buckets).view(
            np.uint64
        )
        unique_hashes, form_ids = dictionary_encode_hashes(
            extend_hashes(cue_length_keys, shapes.hashes())
        )
        example_indices = np.empty(len(unique_hashes), np.intp)
        example_indices[form_ids] = np.arange(len(words))
        self.forms = [_WordForm("", 0, "")] + [
            _WordForm(shapes.word(i), int(length_buckets[i]), _CUE_NAMES[cues[i]])
            for i in example_indices.tolist()
        ]

        is_line_start = np.zeros(len(words) + 1, bool)
        is_line_start[0] = True
        is_line_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        self.is_first = is_line_start[:-1]
        positions = np.arange(len(words)) + _CONTEXT_RADIUS * np.cumsum(self.is_first)
        padded = np.zeros(positions.max(initial=0) + _CONTEXT_RADIUS + 1, np.intp)
        padded[positions] = form_ids + 1
        self.neighbours = [
            padded[positions + offset]
            for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
        ]

    def emissions(self, form_scores: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and label from a (neighbour, form, label) array."""
        return sum(
            table.take(ids, axis=0) for table, ids in zip(form_scores, self.neighbours)
        )


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger. ``weights`` has axes (neighbour, feature, label); label 0 is ``OUTSIDE``."""

    labels: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    _remembered: dict[_WordForm, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    def spans(self, texts: pa.StringArray) -> list[tuple[int, str, int, int]]:
        """Return ``(text_index, label, start, end)`` for each run of words with the same PII label.

        Offsets are in characters and exclude surrounding quotes, brackets and punctuation.
        """
        sequences = _Sequences(texts)
        words = sequences.words
        is_first = sequences.is_first
        form_scores = np.stack([self._scores(form) for form in sequences.forms], axis=1)
        labels = decode_labels(
            sequences.emissions(form_scores), self.transitions, is_first
        )
        bounds = np.append(
            np.flatnonzero(differs_from_previous(labels) | is_first), len(labels)
        )
        pii_runs = np.flatnonzero(labels[bounds[:-1]])
        first_words = bounds[pii_runs]
        last_words = bounds[pii_runs + 1] - 1
        starts = words.starts[first_words]
        ends = words.ends[last_words]
        for i, (start, end) in enumerate(zip(starts, ends)):
            left_trim, right_trim = _get_trim_offsets(words.data[start:end].tobytes())
            starts[i], ends[i] = start + left_trim, end - right_trim
        text_idx = np.searchsorted(words.bounds, first_words, "right") - 1
        label_names = [self.labels[label] for label in labels[first_words]]
        char_offsets = (
            words.code_points(text_idx, offsets).tolist() for offsets in (starts, ends)
        )
        return list(zip(text_idx.tolist(), label_names, *char_offsets))

    def _scores(self, form: _WordForm) -> np.ndarray:
        if form not in self._remembered:
            if len(self._remembered) >= _FORM_CACHE_SIZE:
                self._remembered.clear()
            feature_ids = [
                self.features[name] for name in form.features() if name in self.features
            ]
            self._remembered[form] = self.weights[:, feature_ids].sum(axis=1)
        return self._remembered[form]


def fit_tagger(
    sentences: Sequence[Sequence[str]], labels: Sequence[Sequence[str]]
) -> Tagger:
    """Train on sentences of blank-free words with one label per word."""
    if any(
        len(words) != len(tags) for words, tags in zip(sentences, labels, strict=True)
    ):
        raise ValueError("every example needs exactly one label per word")
    label_names = (
        OUTSIDE,
        *sorted({label for tags in labels for label in tags} - {OUTSIDE}),
    )
    targets = np.array(
        [label_names.index(label) for tags in labels for label in tags], np.intp
    )
    if not len(targets):
        return Tagger(
            label_names,
            {},
            np.zeros((2 * _CONTEXT_RADIUS + 1, 0, 1), np.float32),
            np.zeros((1, 1)),
        )
    sequences = _Sequences(pa.array([" ".join(words) for words in sentences]))
    if sequences.words.counts.tolist() != [len(words) for words in sentences]:
        raise ValueError("the words of an example must not be empty or hold blanks")

    form_features = [form.features() for form in sequences.forms]
    counts = Counter(
        name
        for form_id in sequences.neighbours[_CONTEXT_RADIUS]
        for name in form_features[form_id]
    )
    vocabulary = sorted(
        {name for name, count in counts.items() if count > 1}.union(form_features[0])
    )
    features = {name: i for i, name in enumerate(vocabulary)}
    incidence = np.zeros((len(form_features), len(features)))
    for row, feature_names in zip(incidence, form_features):
        row[[features[name] for name in feature_names if name in features]] = 1

    def compute_emissions(weights: np.ndarray) -> np.ndarray:
        return sequences.emissions(
            np.tensordot(incidence, weights, (1, 1)).swapaxes(0, 1)
        )

    def backpropagate(word_grads: np.ndarray) -> np.ndarray:
        label_grads = word_grads.T.copy()
        form_grads = [
            [np.bincount(form_ids, grads, len(incidence)) for grads in label_grads]
            for form_ids in sequences.neighbours
        ]
        return np.tensordot(form_grads, incidence, 1).swapaxes(1, 2)

    weights, transitions = fit_crf(
        compute_emissions,
        backpropagate,
        (2 * _CONTEXT_RADIUS + 1, len(features), len(label_names)),
        targets,
        np.diff(np.flatnonzero(sequences.is_first), append=len(targets)),
    )
    return Tagger(label_names, features, weights.astype(np.float32), transitions)


def _classify_cues(words: Words) -> np.ndarray:
    """Return the cue class of each word's first run of letters, ignoring case; 0 if no match."""
    is_ascii_letter = (words.data | 0x20) - ord("a") < 26
    lowercased = words.data | is_ascii_letter.view(np.uint8) << 5
    runs = Words.from_mask(
        lowercased, words.text_bounds, is_ascii_letter | (lowercased >= 0x80)
    )
    cue_idx = pc.index_in(runs.hashes(), value_set=_CUE_HASHES).fill_null(-1).to_numpy()
    matched_runs = np.flatnonzero(cue_idx >= 0)
    word_idx = np.searchsorted(words.starts, runs.starts[matched_runs], "right") - 1
    is_first_run = np.searchsorted(runs.starts, words.starts[word_idx]) == matched_runs
    classes = np.zeros(len(words), np.int64)
    classes[word_idx[is_first_run]] = _CUE_CLASSES[cue_idx[matched_runs[is_first_run]]]
    return classes


def _get_trim_offsets(span: bytes) -> tuple[int, int]:
    """Return how many bytes to trim from each end, keeping a ``(`` that closes within the span."""
    trim_chars = (_EDGE_PUNCTUATION + _DECORATION).encode()
    body = span.rstrip(trim_chars) or span
    left_trim_chars = trim_chars.replace(b"(", b"") if b")" in body else trim_chars
    return len(body) - len(body.lstrip(left_trim_chars) or body), len(span) - len(body)
