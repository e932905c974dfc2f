"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def components(ids, edges) -> dict:
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def duplicate_groups(rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = words(text)
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    return sorted(
        (i, len(shingles[i]), root, i == root)
        for i, root in components(shingles, edges).items()
    )


def cosine_groups(rows, threshold: float) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (ids[a], ids[b])
        for a, b in zip(*np.nonzero(unit_vectors @ unit_vectors.T >= threshold))
        if a != b
    ]
    degrees = Counter(a for a, _ in edges)
    return sorted(
        (i, degrees[i], root, i == root) for i, root in components(ids, edges).items()
    )


def top_scores(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                -sum(
                    math.floor(256 * x) * math.floor(256 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def core_spans(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(extract_digits(match)))
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(float, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


class InterpolatedModel:
    """In-memory n-gram model with deleted interpolation, fitted by expectation-maximisation on all training tokens."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.counts = sum(map(self._own_counts, texts), Counter())
        self.tokens = self.counts["context", ()]
        self.vocabulary = sum(
            kind == "event" and len(ngram) == 1 for kind, ngram in self.counts
        )
        estimates_by_bucket = {}
        for text in texts:
            for bucket, estimates in self._estimates(
                text, without=self._own_counts(text)
            ):
                estimates_by_bucket.setdefault(bucket, []).append(estimates)
        self.weights = {
            bucket: self._fit(np.array(estimates))
            for bucket, estimates in estimates_by_bucket.items()
        }

    def score(self, text) -> float:
        return sum(
            math.log10(np.average(estimates, weights=self.weights.get(bucket)))
            for bucket, estimates in self._estimates(text, without=Counter())
        )

    def token_counts(self, text) -> list[int]:
        return [self.counts["event", (token,)] for token in [*words(text), None]]

    def _grams(self, text):
        padded = [0] * (self.order - 1) + words(text) + [None]
        for stop in range(self.order, len(padded) + 1):
            yield [tuple(padded[stop - n : stop]) for n in range(1, self.order + 1)]

    def _own_counts(self, text) -> Counter:
        ngrams = [ngram for token_ngrams in self._grams(text) for ngram in token_ngrams]
        return Counter(
            [("event", ngram) for ngram in ngrams]
            + [("context", ngram[:-1]) for ngram in ngrams]
        )

    def _estimates(self, text, without: Counter):
        for token_ngrams in self._grams(text):
            bucket = None
            estimates = [1 / (self.vocabulary + 1)]
            for ngram in token_ngrams:
                event_count, context_count = (
                    self.counts[key] - without[key]
                    for key in [("event", ngram), ("context", ngram[:-1])]
                )
                if context_count:
                    bucket = (
                        len(ngram),
                        context_count.bit_length() if len(ngram) > 1 else 0,
                    )
                    estimates.append(event_count / context_count)
            yield bucket, estimates

    @staticmethod
    def _fit(estimates: np.ndarray) -> np.ndarray:
        weights = np.ones(estimates.shape[1])
        for _ in range(200):
            weighted_estimates = estimates * weights
            weights = (
                weighted_estimates / weighted_estimates.sum(axis=1, keepdims=True)
            ).sum(axis=0) + 1
        return weights
