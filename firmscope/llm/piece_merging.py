"""Byte-pair encoding (BPE) merges that turn characters into vocabulary pieces.

A word's merge candidates are its adjacent symbol pairs that concatenate to a piece. The pair whose
piece has the highest score is merged first, the leftmost on a tie, and the two new adjacent pairs
become candidates. Short words are merged in a vectorized batch, with one matrix row per word. Long
words are merged one at a time using a heap.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

MAX_MATRIX_WORD_LENGTH = 32
GAP = -1

# A merge entry packs the piece's score rank into the upper 32 bits and its ID into the lower 32.
NO_MERGE = np.iinfo(np.int64).max
ID_MASK = (1 << 32) - 1


class MergeTable:
    """Lookup table from a symbol pair to its merged piece and merge rank.

    A symbol is a piece ID or, for an out-of-vocabulary character, ``size`` plus its code point.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.size = len(scores)
        symbols = {
            char: self.size + ord(char) for piece in ids for char in piece
        } | dict(ids)
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        self.entries = {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: ranks[piece_id] << 32
            | piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(self.entries))
        self._entries = np.array([*self.entries.values(), NO_MERGE])
        self._characters = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        char_pieces = [piece for piece in ids if len(piece) == 1]
        self._characters[list(map(ord, char_pieces))] = [
            ids[piece] for piece in char_pieces
        ]

    def merge(self, characters: str, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated words, returning one symbol or ``GAP`` per character."""
        symbols = self._characters[
            np.frombuffer(characters.encode("utf-32-le"), np.uint32)
        ]
        starts = np.cumsum(lengths) - lengths
        merged = self._merge_in_matrix(symbols, starts, lengths)
        for word_idx in np.flatnonzero(lengths > MAX_MATRIX_WORD_LENGTH):
            span = slice(starts[word_idx], starts[word_idx] + lengths[word_idx])
            merged[span] = self._merge_with_heap(symbols[span].tolist())
        return merged

    def _merge_with_heap(self, word: list[int]) -> list[int]:
        symbols, heap = [GAP, *word, GAP], []
        prev_idx = list(range(-1, len(word) + 1))
        next_idx = list(range(1, len(word) + 3))

        def get_merge_entry(left: int) -> int | None:
            return self.entries.get(symbols[left] << 32 | symbols[next_idx[left]])

        def push_candidate(left: int) -> None:
            if (entry := get_merge_entry(left)) is not None:
                heapq.heappush(heap, (entry >> 32, left, entry))

        for left in range(1, len(word)):
            push_candidate(left)
        while heap:
            _, left, entry = heapq.heappop(heap)
            if get_merge_entry(left) == entry:
                right = next_idx[left]
                symbols[left], symbols[right] = entry & ID_MASK, GAP
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[1:-1]

    def _merge_in_matrix(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge one pair per row per step, adding words once the width shrinks to their length."""
        merged = np.full(len(symbols), GAP, np.int32)
        offsets = np.empty(0, np.int64)
        matrix = np.empty((0, MAX_MATRIX_WORD_LENGTH + 2), np.int32)
        candidates = np.empty((0, MAX_MATRIX_WORD_LENGTH + 1), np.int64)
        for width in range(MAX_MATRIX_WORD_LENGTH, 0, -1):
            new_offsets = starts[lengths == width]
            new_words = np.full((len(new_offsets), width + 2), GAP, np.int32)
            new_words[:, 1:-1] = symbols[new_offsets[:, None] + np.arange(width)]
            offsets = np.append(offsets, new_offsets)
            matrix = np.vstack([matrix, new_words])
            candidates = np.vstack(
                [candidates, self._look_up(new_words[:, :-1], new_words[:, 1:])]
            )

            left = (candidates >> 32).argmin(axis=1)
            done = left == 0
            merged[offsets[done, None] + np.arange(width)] = matrix[done, 1:-1]
            active, left = np.flatnonzero(~done), left[~done]
            matrix[active, left] = piece_ids = candidates[active, left] & ID_MASK
            candidates[active, left - 1] = self._look_up(
                matrix[active, left - 1], piece_ids
            )
            candidates[active, left] = self._look_up(
                piece_ids, matrix[active, left + 2]
            )

            keep_mask = np.repeat(~done[:, None], width + 2, axis=1)
            keep_mask[active, left + 1] = False
            offsets = offsets[active]
            matrix = matrix[keep_mask].reshape(-1, width + 1)
            candidates = candidates[keep_mask[:, :-1]].reshape(-1, width)
        return merged

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._entries[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
