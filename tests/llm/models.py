"""Reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import re
import string
from collections import Counter
from itertools import combinations

from tests.llm.corpus import split_words

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in candidate if char.isdigit()][::-1]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def shingles(text: str | None) -> set[str]:
    words = split_words((text or "").translate(TO_LOWER))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_connected_components(
    count: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of the ``count`` nodes."""
    components = [{node} for node in range(count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def near_duplicates(rows: list[dict]) -> Counter:
    """Compare all pairs and count the resulting ``(doc_id, n_shingles, component_id, kept)`` rows."""
    shingle_sets = [shingles(row["text"]) for row in rows]
    edges = [
        (src, dst)
        for (src, left), (dst, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
    ]
    result = Counter()
    for row, shingle_set, members in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        component_id = min(
            {rows[member]["doc_id"] for member in members} - {None}, default=None
        )
        result[
            row["doc_id"], len(shingle_set), component_id, row["doc_id"] == component_id
        ] += 1
    return result


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def reshared_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Allocate 150% of the total size by weight, redistributing any excess over 2x a source's size."""
    capped: set[int] = set()
    while True:
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(weights) - sum(weights[i] for i in capped)
        targets = [
            2 * n if i in capped else remaining * weights[i] / uncapped_weight
            for i, n in enumerate(sizes)
        ]
        over_cap = {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        if not over_cap:
            return targets
        capped |= over_cap
