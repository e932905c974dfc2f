"""Match many glob patterns at once with a bit-parallel Shift-And automaton (Navarro and Raffinot, 2002).

A pattern must match the whole string. ``?`` matches one character other than ``/``, ``*`` matches zero or more such
characters, and ``**`` matches any sequence of characters. A backslash escapes the next character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from tallystar.llm.arrays import slice_by_cost, lengths_to_offsets

_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*+|.", re.DOTALL)
_MAX_BATCH_CELLS = 2**21
_STEPS_BETWEEN_CHECKS = 32


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only `literal`."""
    return re.sub(r"[\\*?]", r"\\\g<0>", literal)


class GlobAutomaton:
    """A multi-pattern glob matcher whose states are packed into a bit vector of 64-bit words.

    Each pattern has a start bit plus one bit per character it consumes. Each input character shifts the active bits
    by one and keeps those that accept it. A star needs no bit: it adds a self-loop to the preceding state.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        tokenized = [_GLOB_TOKEN_PATTERN.findall(pattern) for pattern in patterns]
        alphabet = sorted(
            {"/"} | {token[-1] for tokens in tokenized for token in tokens}
        )
        # The last mask row is the fallback for characters that appear in no pattern.
        self._alphabet = np.array([*map(ord, alphabet), 2**32 - 1], np.uint32)
        char_to_row = {character: row for row, character in enumerate(alphabet)}
        not_slash = self._alphabet != ord("/")

        num_words = sum(len(tokens) + 1 for tokens in tokenized) // 64 + 1
        self._enters, self._stays = np.zeros(
            (2, len(self._alphabet), num_words), np.uint64
        )
        self._starts, self._ends = np.zeros((2, num_words), np.uint64)
        end_bits, bit = [], -1
        for tokens in tokenized:
            bit += 1
            self._starts[bit // 64] |= _bit_mask(bit)
            for token in tokens:
                if token[0] == "*":
                    self._stays[
                        not_slash if token == "*" else slice(None), bit // 64
                    ] |= _bit_mask(bit)
                else:
                    bit += 1
                    self._enters[
                        not_slash if token == "?" else char_to_row[token[-1]], bit // 64
                    ] |= _bit_mask(bit)
            self._ends[bit // 64] |= _bit_mask(bit)
            end_bits.append(bit)
        self._end_bits = np.array(end_bits, np.int64)
        self._undecided = ~(self._ends & self._stays[char_to_row["/"]])

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none matches."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        matches = np.empty(len(strings), np.int64)
        for batch_slice in slice_by_cost(lengths + len(self._starts), _MAX_BATCH_CELLS):
            accepted = (
                self._final_states(strings[batch_slice], lengths[batch_slice])
                & self._ends
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_index)), word_index]
            lowest_set_bit = word_index * 64 + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            matches[batch_slice] = np.where(
                bits != 0, np.searchsorted(self._end_bits, lowest_set_bit), -1
            )
        return matches

    def _final_states(self, strings: Sequence[str], lengths: np.ndarray) -> np.ndarray:
        """Scan all strings in lockstep, stopping each at its end or once its matches can no longer change."""
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        mask_rows = np.searchsorted(self._alphabet, code_points)
        mask_rows[self._alphabet[mask_rows] != code_points] = len(self._alphabet) - 1

        states = np.tile(self._starts, (len(strings), 1))
        offsets = lengths_to_offsets(lengths)
        active, step = np.flatnonzero(lengths), 0
        while len(active):
            state = states[active]
            current_rows = mask_rows[offsets[active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[active] = state = (
                shifted & self._enters[current_rows] | state & self._stays[current_rows]
            )
            step += 1
            if step % _STEPS_BETWEEN_CHECKS == 0:
                active = active[(state & self._undecided).any(axis=1)]
            active = active[lengths[active] > step]
        return states


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)
