"""Unoptimized pure-Python reference implementations of the operators."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np

from tests.llm.support import Document


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def flags_to_spans(flags: list[bool]) -> list[dict]:
    groups = (
        list(group)
        for flag, group in groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [{"start": group[0], "end": group[-1] + 1} for group in groups]


def find_near_duplicates(
    rows: list[Document], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    result = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = (
            i for (i, _), other in zip(rows, labels) if other == label and i is not None
        )
        min_id = min(ids, default=None)
        result.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return result


def without_repeated_passages(rows: list[Document], window_size: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)

    result = []
    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = [False] * len(words)
        for start, ngram in enumerate(get_ngrams(text)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removal_mask[start : start + window_size] = [True] * window_size
        deduped = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                deduped,
                len(words),
                sum(removal_mask),
                flags_to_spans(removal_mask),
            )
        )
    return result


def without_repeated_strings(rows: list[Document], length: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    result = []
    for (doc_id, _), content in zip(rows, contents):
        removal_mask = [False] * len(content)
        for start in range(len(content) - length + 1):
            if counts[content[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        deduped = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                deduped,
                len(content),
                sum(removal_mask),
                flags_to_spans(removal_mask),
            )
        )
    return result


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        reversed_digits = extract_digits(match)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            14 <= len(reversed_digits) <= 19
            and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_forward(
    word: str, piece_scores: dict[str, float], byte_score: float
) -> tuple:
    """Return the best segmentation's token count and score, and the log-sum-exp of all scores."""
    dp = [(0, 0.0, 0.0)]
    for end in range(1, len(word) + 1):
        best_count = 0
        best_score = -math.inf
        log_sum = -math.inf
        for start in range(end - 1, max(end - 20, -1), -1):
            piece = word[start:end]
            if piece in piece_scores or len(piece) == 1:
                n_tokens = 1 if piece in piece_scores else len(piece.encode())
                score = piece_scores.get(piece, n_tokens * byte_score)
                if dp[start][1] + score > best_score:
                    best_count = dp[start][0] + n_tokens
                    best_score = dp[start][1] + score
                log_sum = np.logaddexp(log_sum, dp[start][2] + score)
        dp.append((best_count, best_score, log_sum))
    return dp[-1]


def maximal_segments(
    scores: list[float], offset: int = 0
) -> list[tuple[int, int, float]]:
    """Find the highest-scoring segment, then recurse on both sides. Scores must not tie."""
    spans = combinations(range(len(scores) + 1), 2)
    score, start, end = max(
        ((sum(scores[a:b]), a, b) for a, b in spans), default=(0, 0, 0)
    )
    if score <= 0:
        return []
    return [
        *maximal_segments(scores[:start], offset),
        (offset + start, offset + end - 1, score),
        *maximal_segments(scores[end:], offset + end),
    ]
