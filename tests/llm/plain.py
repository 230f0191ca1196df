"""Naive reference implementations of the corpus operators that process one text at a time."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from factorloom.llm.tokenization import resolve_tokenizer_path

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").encode().lower().decode())


def ngrams(sequence, width):
    return list(zip(*(sequence[shift:] for shift in range(width))))


def statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(doc_words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        len("".join(doc_words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def tokens(text):
    return [*lower_words(text), None]


class WittenBell:
    """Witten-Bell n-gram model built from exact counts, optionally quantized by ``quantize``."""

    def __init__(self, texts, order, quantize=float):
        self.order, self.rounded = order, cache(quantize)
        self.counts = Counter((token,) for text in texts for token in tokens(text))
        self.total = self.counts.total()
        self.scale = self.total + 0.5 * (len(self.counts) + 1)
        for width in range(2, order + 1):
            self.counts.update(
                g for text in texts for g in ngrams([None, *tokens(text)], width)
            )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)

    def base(self, text):
        """Return the token count, in-vocabulary count and log10 score from exact unigram counts."""
        counts = [self.counts[(token,)] for token in tokens(text)]
        score = sum(math.log10((count + 0.5) / self.scale) for count in counts)
        return len(counts), sum(count > 0 for count in counts), score

    def score(self, text):
        sequence, score = [None, *tokens(text)], 0.0
        for stop in range(2, len(sequence) + 1):
            probability = (
                self.rounded(self.counts[(sequence[stop - 1],)]) + 0.5
            ) / self.scale
            for width in range(2, min(self.order, stop) + 1):
                ngram = tuple(sequence[stop - width : stop])
                weight = max(1, self.rounded(self.successors[ngram[:-1]]))
                count, context_count = (
                    self.rounded(self.counts[key]) for key in (ngram, ngram[:-1])
                )
                probability = (count + weight * probability) / (context_count + weight)
            score += math.log10(probability)
        return score


def pattern_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        return {
            "email": lambda: True,
            "ip": lambda: all(float(octet) <= 255 for octet in value.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": lambda: 8 <= len(digits) <= 15,
        }[kind]()

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(texts, name, eos_id):
    """Return each text's token ids, plus ``eos_id``, as little-endian uint32 bytes."""
    texts = [text or "" for text in texts]
    encodings = _tokenizer(name).encode_batch(texts, add_special_tokens=False)
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


def shingles(text, width):
    doc_words = lower_words(text)
    return frozenset(ngrams(doc_words, min(width, len(doc_words))))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def duplicate_groups(texts, width, threshold_pct=80):
    """Map each id to its near-duplicate group, by Jaccard similarity of texts sharing a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), count))
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return components(shingle_sets, edges)


def alignment_score(query, target, match, mismatch, gap):
    prev_row, best = [0] * (len(target) + 1), 0
    for query_word in query:
        row = [0]
        for j, target_word in enumerate(target):
            diagonal = prev_row[j] + (match if query_word == target_word else -mismatch)
            row.append(max(0, diagonal, prev_row[j + 1] - gap, row[-1] - gap))
        prev_row, best = row, max(best, *row)
    return best
