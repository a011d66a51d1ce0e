"""Vectorized tokenization of text batches on their UTF-8 buffers, without creating a Python object per word."""

import sys
from functools import cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh64_intdigest

# Character classes are bit flags, so the classes within a word can be combined with bitwise OR.
SPACE, SMALL, CAPITAL, MARK, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(8))
LETTER = SMALL | CAPITAL
_CLASS_PATTERNS = {
    SPACE: r"\s+",
    SMALL: r"[\p{Ll}\p{Lm}\p{Lo}]+",
    CAPITAL: r"[\p{Lu}\p{Lt}]+",
    MARK: r"\p{M}+",
    DIGIT: r"\p{N}+",
    PAUSE: r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]+",
    STOP: r"\p{Sentence_Terminal}+",
}
_SEARCH_WORD_BYTES = bytes(code > 0x7F or chr(code).isalnum() for code in range(256))
_SPARK_HASH_SEED = 42


class Words(NamedTuple):
    """The flattened words of a batch, in order. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text. Texts with no words sum to zero."""
        totals = np.zeros(len(self.counts))
        has_words = self.counts > 0
        totals[has_words] = np.add.reduceat(
            word_values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return totals

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_search_words(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return _runs(
        data, offsets, np.frombuffer(data.tobytes().translate(_SEARCH_WORD_BYTES), bool)
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, without normalizing the words."""
    data, offsets = text_bytes(texts)
    return _runs(data, offsets, ~is_byte_in(data, b" \t\n\v\f\r"))


def split_letter_words(texts: pa.Array) -> Words:
    """Tokenize into runs of Unicode letters, including their combining marks."""
    data, offsets = text_bytes(texts)
    classes = classify_bytes(data, character_classes())
    is_word_byte = classes & (LETTER | MARK) > 0
    boundaries = np.flatnonzero(boundary_mask(is_word_byte, offsets))
    return pieces(
        data,
        offsets,
        boundaries,
        keep=np.bitwise_or.reduceat(classes, boundaries[:-1]) & LETTER > 0,
    )


def _runs(data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray) -> Words:
    boundaries = np.flatnonzero(boundary_mask(is_word_byte, offsets))
    return pieces(data, offsets, boundaries, keep=is_word_byte[boundaries[:-1]])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_byte_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in characters for code in range(256))), bool
    )


def boundary_mask(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where a text starts or ends or the byte class changes."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    return is_boundary


def pieces(
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
    keep: np.ndarray | None = None,
) -> Words:
    """Split ``data`` at ``boundaries``, which must include all ``offsets``, and filter by the optional ``keep`` mask."""
    values = strings_from_offsets(data, boundaries)
    starts = boundaries[:-1]
    if keep is not None:
        values, starts = values.filter(keep), starts[keep]
    return Words(values, np.searchsorted(starts, offsets))


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the ``class_table`` entry for the code point it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    is_multibyte = data > 0x7F
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[is_multibyte] = np.repeat(
        class_table[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return classes


@cache
def character_classes() -> np.ndarray:
    """Build the lookup table from code point to character class."""
    characters = all_characters()
    class_table = np.full(len(characters), SYMBOL, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            class_table[match.start() : match.end()] = char_class
    return class_table


def all_characters() -> str:
    """Return every code point in order, with surrogates replaced by U+FFFD."""
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def number_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign zero-based IDs to distinct pairs of non-negative 32-bit integers, in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def first_occurrence_indices(pair_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each ID produced by :func:`number_pairs`."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(pair_ids), prepend=-1))


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each string to the same value as Spark's ``xxhash64``."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(_SPARK_HASH_SEED)),
        np.uint64,
        len(words),
    ).view(np.int64)


def join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join the words between each pair of consecutive ``bounds`` into a space-separated string."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(bounds, words), pa.scalar(" ", words.type)
    )
