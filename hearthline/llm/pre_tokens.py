"""Vectorized pre-tokenization: split batches of texts into the pre-tokens that byte-level BPE encodes independently.

Two tokenizer families are supported: the standard one, which preserves whitespace and case, and the lowercasing
one, which also drops whitespace.
"""

import json
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from hearthline.llm.vocabulary import UnsupportedTokenizerError
from hearthline.llm.words import (
    Words,
    all_characters,
    classify_bytes,
    boundary_mask,
    pieces,
    text_bytes,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Outside these ranges, NFC and lowercasing depend on the Unicode version, so fall back to the tokenizers library.
_NON_LATIN_PATTERN = r"[^\x00-\x{12F}\x{2010}-\x{2027}]"

_STANDARD_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text ``i`` consists of ``codes[bounds[i]:bounds[i + 1]]``. Codes index the special tokens followed by ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def sum_by_text(self, values_by_code: np.ndarray) -> np.ndarray:
        """Look up each pre-token's value by its code and return the sum per text."""
        return np.diff(np.append(0, np.cumsum(values_by_code[self.codes]))[self.bounds])


class PreTokenizer:
    """Applies a tokenizer's normalization and pre-tokenization steps, which precede the BPE merges.

    ``specials`` maps special tokens to their ids, longest token first.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        stages = filter(None, (config["normalizer"], config["pre_tokenizer"]))
        steps = [
            step
            for stage in stages
            for step in stage.get("normalizers", stage.get("pretokenizers", [stage]))
        ]

        def matches_steps(expected: list[dict]) -> bool:
            return len(steps) == len(expected) and all(
                spec.items() <= step.items() for spec, step in zip(expected, steps)
            )

        self.lowers_case = matches_steps(_LOWER_CASE_STEPS)
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        unsupported_options = [
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * self.lowers_case,
        ]
        all_literal = not any(
            token[option] for token in added_tokens for option in unsupported_options
        )
        if not (all_literal and (self.lowers_case or matches_steps(_STANDARD_STEPS))):
            raise UnsupportedTokenizerError(
                "only the standard and the lower-casing byte-level split work on batches"
            )
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        self._classes = _build_char_class_table()

    def split(self, texts: pa.Array) -> PreTokens:
        segments, segment_offsets, special_codes = self._cut_out_specials(texts)
        if self.lowers_case:
            words = _split_dropping_space(
                _normalize_and_lowercase(segments), self._classes
            )
        else:
            words = _split_keeping_space(segments, self._classes)
        distinct, codes = words.distinct()
        special_positions = np.delete(words.bounds, segment_offsets)
        return PreTokens(
            distinct,
            np.insert(codes + len(self.specials), special_positions, special_codes),
            words.bounds[segment_offsets]
            + segment_offsets
            - np.arange(len(segment_offsets)),
        )

    def _cut_out_specials(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, list[int]]:
        """Split on special tokens. Return the segments, each text's offset into them, and the special token codes."""
        if not (self.specials and len(texts)):
            return texts, np.arange(len(texts) + 1), []
        pattern = "|".join(map(re.escape, self.specials))
        segments = pc.split_pattern_regex(texts, pattern)
        segment_offsets = segments.offsets.to_numpy()
        code_by_token = {special: code for code, special in enumerate(self.specials)}
        texts_with_specials = texts.filter(np.diff(segment_offsets) > 1).to_pylist()
        codes = [
            code_by_token[special]
            for text in texts_with_specials
            for special in re.findall(pattern, text)
        ]
        return segments.flatten(), segment_offsets, codes


def _normalize_and_lowercase(texts: pa.Array) -> pa.Array:
    """Apply NFC normalization and lowercasing. Whitespace is not collapsed, since the split drops it anyway."""
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    needs_fallback = pc.match_substring_regex(texts, _NON_LATIN_PATTERN)
    normalized = pa.array(
        map(normalizer.normalize_str, texts.filter(needs_fallback).to_pylist()),
        texts.type,
    )
    return pc.replace_with_mask(pc.utf8_lower(texts), needs_fallback, normalized)


def _split_keeping_space(texts: pa.Array, class_table: np.ndarray) -> Words:
    r"""Split texts into matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``."""
    data, offsets = text_bytes(texts)
    byte_classes = classify_bytes(data, class_table)
    is_boundary = boundary_mask(byte_classes, offsets)

    # The last character of a whitespace run is its own pre-token, unless it is a space, which prefixes the next one.
    is_whitespace_end = is_boundary & np.append(False, byte_classes == _SPACE)
    is_whitespace_end[offsets] = False
    last_char_pos = np.flatnonzero(is_whitespace_end) - 1
    is_boundary[last_char_pos + 1] = data[last_char_pos] != ord(" ")
    for _ in range(2):
        last_char_pos -= data[last_char_pos] & 0xC0 == 0x80
    is_boundary[last_char_pos] = True
    return pieces(
        data, offsets, _adjust_splits_for_contractions(data, offsets, is_boundary)
    )


def _split_dropping_space(texts: pa.Array, class_table: np.ndarray) -> Words:
    r"""Split texts into matches of ``'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+``."""
    data, offsets = text_bytes(texts)
    byte_classes = classify_bytes(data, class_table)
    is_boundary = boundary_mask(byte_classes, offsets)
    is_boundary[:-1] |= (byte_classes == _NUMBER) & (data & 0xC0 != 0x80)
    boundaries = _adjust_splits_for_contractions(data, offsets, is_boundary)
    return pieces(
        data, offsets, boundaries, keep=byte_classes[boundaries[:-1]] != _SPACE
    )


def _adjust_splits_for_contractions(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return the split positions after joining each pre-token-initial apostrophe with its contraction suffix."""
    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        starts = apostrophes[remaining_bytes >= len(contraction)]
        starts = starts[
            (
                data[starts[:, None] + np.arange(len(contraction))] == list(contraction)
            ).all(axis=1)
        ]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return np.flatnonzero(is_boundary)


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point with the tokenizer's own regex engine, so the Unicode versions match."""
    characters = all_characters()
    table = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for plane in range(0, len(characters), 0x10000):
            for _, (start, end) in matcher.pre_tokenize_str(
                characters[plane : plane + 0x10000]
            ):
                table[plane + start : plane + end] = char_class
    return table
