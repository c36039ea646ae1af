"""Vectorized enumeration of candidate entity segments and their hashed features.

A token is an alphanumeric run or any other single non-space character. A segment lies within one
line and spans at most ``MAX_TOKENS`` tokens, ``MAX_CHARACTERS`` characters and ``MAX_GAPS``
whitespace gaps. It starts with an alphanumeric run, ``+`` or ``(``, and ends with an alphanumeric
run.

Segment-level features are differences of prefix sums, so each takes constant time regardless of
segment length. They cover the exact token shape sequence (with and without lengths), the symbols,
the digit and character counts, and checksum validity (Luhn or IBAN).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chunkwell.llm.texts import lengths_to_offsets, ranges, splitmix64

MAX_TOKENS = 20
MAX_GAPS = 7
MAX_CHARACTERS = 2048
CONTEXT_WINDOW = 4
MAX_LENGTH_FEATURE = 48
NUM_SEGMENT_TEMPLATES = 5
TEMPLATE_BITS = np.uint64(31)

# Character class bit flags. Spaces have no flags set.
DIGIT = 1
UPPER = 2
LOWER = 4
NOT_HEX = 8
SYMBOL = 16
ALPHANUMERIC = DIGIT | UPPER | LOWER
OPENING_SYMBOLS = list(b"+(")
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MULTIPLIERS = splitmix64(np.arange(64)) | np.uint64(1)
TEMPLATE_MULTIPLIERS = HASH_MULTIPLIERS * (TEMPLATE_BITS + 1)
DOUBLED_DIGIT_SUMS = np.array([sum(divmod(2 * digit, 10)) for digit in range(10)])


class Features(NamedTuple):
    """Feature hashes or weight row indices, by template, for start, end and all tokens."""

    opening: np.ndarray
    closing: np.ndarray
    inside: np.ndarray


class Tokens:
    """A tokenized text, with code point offsets in ``starts`` and ``ends`` (exclusive).

    Newlines count as tokens, and the text is padded with ``CONTEXT_WINDOW`` newlines on each side.
    """

    def __init__(self, text: str):
        self.text, padding = text, "\n" * CONTEXT_WINDOW
        code_points = np.frombuffer(
            (padding + text + padding).encode("utf-32-le"), np.uint32
        )
        classes, lowercase = _classify_code_points(code_points)
        is_alnum = classes & ALPHANUMERIC > 0
        continues_run = is_alnum[1:] & is_alnum[:-1]
        starts = np.flatnonzero((classes > 0) & ~np.append(False, continues_run))
        ends = np.flatnonzero((classes > 0) & ~np.append(continues_run, False)) + 1
        self.starts = starts - CONTEXT_WINDOW
        self.ends = ends - CONTEXT_WINDOW
        lengths = ends - starts

        prefix = [code_points.take(starts + offset, mode="clip") for offset in range(3)]
        flags = np.bitwise_or.reduceat(classes, starts)
        self.is_run = is_alnum[starts]
        self.is_break = prefix[0] == ord("\n")
        self.can_open = self.is_run | np.isin(prefix[0], OPENING_SYMBOLS)
        self.lines = lengths_to_offsets(self.is_break)[1:]
        self.gaps = (starts > np.append(0, ends[:-1])).astype(np.uint64)
        self.gaps_so_far = self.gaps.cumsum()

        token_starts = np.repeat(
            starts.astype(np.uint8), np.diff(starts, append=len(code_points))
        )
        positions = (np.arange(len(code_points), dtype=np.uint8) - token_starts) & len(
            HASH_MULTIPLIERS
        ) - 1
        self.words = splitmix64(
            np.add.reduceat(lowercase * HASH_MULTIPLIERS.take(positions), starts)
        )
        # An alphanumeric token's shape encodes its character classes and whether it is title case.
        is_title = (classes[starts] & UPPER > 0) & (
            flags & ALPHANUMERIC == UPPER | LOWER
        )
        shapes = np.where(
            self.is_run, (flags & ALPHANUMERIC) + 8 * is_title, 16 + prefix[0]
        )
        length_bits = np.minimum(lengths, MAX_LENGTH_FEATURE) << 24
        self.shapes = splitmix64(shapes)
        is_octet = (flags == DIGIT) & (lengths == 3)
        is_octet &= prefix[0] << 16 | prefix[1] << 8 | prefix[2] <= int.from_bytes(
            b"255", "big"
        )
        self.details = splitmix64(
            length_bits + (shapes << 2 | (flags & NOT_HEX) >> 2 | is_octet)
        )

        patterns = splitmix64(shapes + length_bits * (flags & DIGIT))
        self._sequences = [
            _RollingHash(codes, self.gaps) for codes in (self.shapes, patterns)
        ]
        self._symbols = lengths_to_offsets(
            (self.shapes * ~self.is_run).view(np.int64)
        ).view(np.uint64)
        self._worded = lengths_to_offsets(flags & (UPPER | LOWER) > 0)
        digits = code_points - ord("0")
        self._digits = lengths_to_offsets(digits < 10)[
            np.append(starts, len(code_points))
        ]
        # Luhn prefix sums with the even or odd digits doubled. A card number's sum fits in uint8.
        terms = np.tile(np.append(0, digits[digits < 10]).astype(np.uint8), (2, 1))
        for parity, row in enumerate(terms):
            row[1 + parity :: 2] = DOUBLED_DIGIT_SUMS.take(row[1 + parity :: 2])
        self._luhn = terms.cumsum(axis=1, dtype=np.uint8)
        self._opens_account = lengths >= 4
        for offset, expected_class in enumerate((UPPER, UPPER, DIGIT, DIGIT)):
            self._opens_account &= (
                classes.take(starts + offset, mode="clip") & expected_class > 0
            )

    def __len__(self) -> int:
        return len(self.starts)

    def opening_features(self, indices: np.ndarray) -> list[np.ndarray]:
        context = self._near(indices, range(-CONTEXT_WINDOW, 3))
        words = {offset: self.words[positions] for offset, positions in context.items()}
        shapes = {offset: self.shapes[context[offset]] for offset in (-2, -1, 0)}
        return [
            _hash_feature(1, np.ones(len(indices), np.uint64)),
            *(_hash_feature(2, words[offset]) for offset in range(-CONTEXT_WINDOW, -1)),
            *(_hash_feature(4 + offset, words[offset]) for offset in range(-1, 3)),
            _hash_feature(7, words[-2], shapes[-1]),
            _hash_feature(8, shapes[-2], shapes[-1], self.gaps[indices]),
            _hash_feature(9, shapes[-1], self.gaps[indices], shapes[0]),
        ]

    def closing_features(self, indices: np.ndarray) -> list[np.ndarray]:
        context = self._near(indices, range(-2, 3))
        shapes = [self.shapes[context[offset]] for offset in range(3)]
        gaps = [self.gaps[context[offset]] for offset in (1, 2)]
        return [
            *(
                _hash_feature(12 + offset, self.words[context[offset]])
                for offset in range(-2, 2)
            ),
            _hash_feature(14, shapes[0], gaps[0], shapes[1]),
            _hash_feature(15, *gaps, *shapes[1:]),
        ]

    def inside_features(self, indices: np.ndarray) -> list[np.ndarray]:
        return [
            _hash_feature(16, self.words[indices]),
            _hash_feature(17, self.details[indices]),
            _hash_feature(
                18, self.shapes[indices - 1], self.gaps[indices], self.shapes[indices]
            ),
        ]

    def whole_features(
        self, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> list[np.ndarray]:
        end_idx = last_idx + 1
        num_digits = self._digits[end_idx] - self._digits[first_idx]
        has_letters = self._worded[end_idx] > self._worded[first_idx]
        num_gaps = self.gaps_so_far[last_idx] - self.gaps_so_far[first_idx]
        length = self.ends[last_idx] - self.starts[first_idx]

        checksum_valid = np.zeros(len(first_idx), bool)
        card_idx = np.flatnonzero(
            (num_digits >= 14) & (num_digits <= 19) & ~has_letters
        )
        low = self._digits[first_idx[card_idx]]
        high = self._digits[end_idx[card_idx]]
        checksum_valid[card_idx] = (
            self._luhn[high % 2, high] - self._luhn[high % 2, low]
        ) % 10 == 0
        iban_idx = np.flatnonzero(
            self._opens_account[first_idx] & (length <= MAX_LENGTH_FEATURE)
        )
        spans = zip(
            self.starts[first_idx[iban_idx]].tolist(),
            self.ends[last_idx[iban_idx]].tolist(),
        )
        checksum_valid[iban_idx] = [
            is_iban(self.text[start:end]) for start, end in spans
        ]

        flags = 2 * checksum_valid + has_letters
        length_bucket = np.minimum(length, 2 * MAX_LENGTH_FEATURE) >> 2
        shapes, patterns = (
            sequence.hashes(first_idx, end_idx) for sequence in self._sequences
        )
        return [
            _hash_feature(19, shapes),
            _hash_feature(20, patterns),
            _hash_feature(
                21, self._symbols[end_idx] - self._symbols[first_idx] + num_gaps + 1
            ),
            _hash_feature(22, (num_digits << 2 | flags).view(np.uint64)),
            _hash_feature(23, (length_bucket << 2 | flags).view(np.uint64) + 1),
        ]

    def _near(self, indices: np.ndarray, offsets: range) -> dict[int, np.ndarray]:
        """Return the token indices at each offset. Positions outside the line map to a newline."""
        lines = self.lines[indices]
        return {
            offset: (indices + offset) * (self.lines[indices + offset] == lines)
            for offset in offsets
        }


class SegmentLattice:
    """Candidate segments whose first token is in ``[start, stop)``, ordered by start position.

    Segment ``s`` spans tokens ``firsts[s]`` through ``lasts[s]``, inclusive.
    """

    def __init__(self, tokens: Tokens, start: int, stop: int):
        self.tokens, self._low = tokens, start
        self._covered = token_idx = np.arange(
            start, min(stop + MAX_TOKENS, len(tokens))
        )
        self._openers = np.flatnonzero(tokens.can_open[start:stop])
        self._closers = np.flatnonzero(tokens.is_run[token_idx])
        max_end_offsets = tokens.starts[start + self._openers] + MAX_CHARACTERS
        limits = tokens.ends[token_idx].searchsorted(max_end_offsets, "right")
        limits = np.minimum(limits, self._openers + MAX_TOKENS)
        for prefix_counts, max_increase in (
            (tokens.lines, 0),
            (tokens.gaps_so_far, MAX_GAPS),
        ):
            max_counts = prefix_counts[start + self._openers] + max_increase
            limits = np.minimum(
                limits, prefix_counts[token_idx].searchsorted(max_counts, "right")
            )
        end_token_offsets = lengths_to_offsets(tokens.is_run[token_idx])
        segment_counts = end_token_offsets[limits] - end_token_offsets[self._openers]
        self._opener_of = np.repeat(np.arange(len(segment_counts)), segment_counts)
        self._closer_of = ranges(end_token_offsets[self._openers], segment_counts)
        self.firsts = (start + self._openers)[self._opener_of]
        self.lasts = (start + self._closers)[self._closer_of]

    def features(self) -> Features:
        return Features(
            np.array(self.tokens.opening_features(self._low + self._openers)),
            np.array(self.tokens.closing_features(self._low + self._closers)),
            np.array(self.tokens.inside_features(self._covered)),
        )

    def whole_features(self, segments: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.array(
            self.tokens.whole_features(self.firsts[segments], self.lasts[segments])
        )

    def scores(self, rows: Features, weights: np.ndarray) -> np.ndarray:
        """Sum the start, end and per-token feature ``weights`` for each segment and type."""
        start_scores, end_scores, token_scores = (
            sum_feature_weights(weights, group) for group in rows
        )
        prefix_sums = token_scores.cumsum(axis=0, dtype=weights.dtype)
        start_scores -= (prefix_sums - token_scores).take(self._openers, axis=0)
        end_scores += prefix_sums.take(self._closers, axis=0)
        return start_scores.take(self._opener_of, axis=0) + end_scores.take(
            self._closer_of, axis=0
        )

    def shares(self, d_scores: np.ndarray) -> list[np.ndarray]:
        """Backpropagate segment gradients through ``scores`` to start, end and all tokens."""
        d_start = added_at(self._opener_of, d_scores, len(self._openers))
        d_end = added_at(self._closer_of, d_scores, len(self._closers))
        deltas = np.zeros((len(self._covered) + 1, d_scores.shape[1]))
        deltas[self._openers] += d_start
        deltas[self._closers + 1] -= d_end
        return [d_start, d_end, deltas[:-1].cumsum(axis=0)]


def sum_feature_weights(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Look up ``rows`` in ``weights`` and sum across feature templates."""
    total = weights.take(rows[0], axis=0)
    for template_rows in rows[1:]:
        total += weights.take(template_rows, axis=0)
    return total


def added_at(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add the rows of ``values`` at ``indices`` into a new array with ``size`` rows."""
    return np.column_stack([np.bincount(indices, column, size) for column in values.T])


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_iban(span: str) -> bool:
    iban = span.replace(" ", "")
    return (
        iban.isascii()
        and iban.isalnum()
        and 15 <= len(iban) <= 34
        and iban_remainder(iban) == 1
    )


class _RollingHash:
    """A polynomial hash over any range of token codes, including the gaps between them."""

    def __init__(self, codes: np.ndarray, gaps: np.ndarray):
        powers = np.full(len(codes), HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            len(codes), pow(HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = lengths_to_offsets(((codes + gaps) * powers).view(np.int64)).view(
            np.uint64
        )
        self._heads = codes - self._sums[1:] * self._inverses

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._sums[ends] * self._inverses[starts] + self._heads[starts]


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class flags and lowercase form of each code point. Both are 0 for spaces."""
    counts = np.bincount(code_points)
    classes = np.zeros(len(counts), np.uint8)
    lowercase = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts).tolist():
        if (char := chr(code_point)).isalpha():
            is_hex = char in "abcdefABCDEF"
            classes[code_point] = (UPPER if char.isupper() else LOWER) | (
                0 if is_hex else NOT_HEX
            )
        elif char == "\n" or not char.isspace():
            classes[code_point] = DIGIT if char.isalnum() else SYMBOL
        lowercase[code_point] = ord(char.lower()[0]) if classes[code_point] else 0
    return classes.take(code_points), lowercase.take(code_points)


def _hash_feature(template_id: int, *parts: np.ndarray) -> np.ndarray:
    """Combine ``parts`` into one feature hash, with ``template_id`` in the low bits."""
    hashes = parts[0]
    for part in parts[1:]:
        hashes = hashes * np.uint64(HASH_BASE) + part
    hashes = hashes * TEMPLATE_MULTIPLIERS[template_id]
    hashes += np.uint64(template_id)
    return hashes
