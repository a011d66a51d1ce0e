"""Load tokenizer definitions in the ``tokenizers`` JSON format and apply their BPE merges in vectorized batches."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hearthline.llm.words import text_bytes

# Byte-level vocabularies encode printable bytes as themselves and all other bytes as code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CODE_POINT = [
    byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte)
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
}

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Vectorized merging is quadratic in a pre-token's length, so longer pre-tokens are merged one at a time.
_MAX_ROW_WIDTH = 64


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer definition has a step that cannot be applied in batches."""


def read_tokenizer_definition(file_name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need access to it."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default to leave cores for other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary string to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class MergeTable:
    """The merge rules of a byte-level BPE model, stored as compact lookup arrays."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise UnsupportedTokenizerError(
                "only plain byte-level BPE models can be merged in batches"
            )
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs = sorted(ranks)

        self._definition = definition
        self._edge = max(vocab.values()) + 1
        self._no_merge = len(merges)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(ranks.get, pairs), self._no_merge], np.int32)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._inner_bytes, self._final_bytes = (
            np.array(
                [
                    vocab.get(chr(code_point) + suffix, -1)
                    for code_point in _BYTE_TO_CODE_POINT
                ],
                np.int32,
            )
            for suffix in ("", word_suffix)
        )

    def apply(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token. Pre-tokens must be non-empty."""
        data, offsets = text_bytes(pre_tokens)
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        counts = np.diff(offsets)
        symbols = self._inner_bytes[data]
        symbols[last_indices] = self._final_bytes[data[last_indices]]
        widths = np.where(
            (counts <= _MAX_ROW_WIDTH) & (np.minimum.reduceat(symbols, starts) >= 0),
            counts,
            0,
        )

        # The buffer has one slot per byte; each pre-token's ids are written at the start of its byte range.
        ids = np.full(len(data), -1, np.int32)
        for rows, merged in self._merge_side_by_side(symbols, starts, widths):
            counts[rows] = merged.shape[1]
            ids[starts[rows, None] + np.arange(merged.shape[1])] = merged
        for row in np.flatnonzero(widths == 0):
            encoded = (
                data[offsets[row] : offsets[row + 1]]
                .tobytes()
                .decode("latin-1")
                .translate(_BYTE_TO_CODE_POINT)
            )
            tokens = self._library_model.tokenize(encoded)
            counts[row] = len(tokens)
            ids[starts[row] : starts[row] + len(tokens)] = [
                token.id for token in tokens
            ]
        return pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(counts)), ids[ids >= 0]
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges, yielding the pre-token indices and their token id matrix for each final length.

        Each iteration merges the lowest-ranked pair in every row, which shrinks the matrix by one column. Pre-tokens
        are added when the matrix reaches their width and removed when they have no mergeable pair left.
        """
        max_width = widths.max(initial=0)
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(widths == width)
            new_tokens = np.full((len(new_rows), width + 2), self._edge, np.int32)
            new_tokens[:, 1:-1] = symbols[starts[new_rows, None] + np.arange(width)]
            rows = np.append(rows, new_rows)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_pos]
            can_merge = best_ranks != self._no_merge
            yield rows[~can_merge], tokens[~can_merge, 1:-1]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 2) != merge_pos[:, None]
            )
            tokens = tokens[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = self._merged[best_ranks[can_merge]]
            row_indices = np.arange(len(rows))
            tokens[row_indices, merge_pos] = merged
            ranks[row_indices, merge_pos - 1] = self._rank(
                tokens[row_indices, merge_pos - 1], merged
            )
            ranks[row_indices, merge_pos] = self._rank(
                merged, tokens[row_indices, merge_pos + 1]
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_merge
        )

    @cached_property
    def _library_model(self):
        return load_tokenizer(self._definition).model

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_library_model"
        }
