"""Pack many texts into one array of code points for vectorized word and n-gram extraction."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

SEGMENT_CHARS = 1 << 18

_WHITE_SPACE = re.compile("[ \t-\r]")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]")
# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def split_segments(text: str) -> Iterator[str]:
    """Split text losslessly at whitespace into segments of about :data:`SEGMENT_CHARS`. Always yield at least one."""
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _bounded_segments(text: str) -> Iterator[str]:
    """Cap :func:`split_segments` output at twice the target length, even without whitespace (e.g. minified code).

    Oversized segments are split before a non-word character. A word is split only if it is longer than a segment.
    """
    for segment in split_segments(text):
        start = 0
        while (max_end := start + 2 * SEGMENT_CHARS) < len(segment):
            delimiters = _NOT_ALPHANUMERIC.finditer(
                segment, start + SEGMENT_CHARS, max_end
            )
            end = next(
                (
                    match.start()
                    for match in delimiters
                    if unicodedata.category(match[0])[0] not in "LMN"
                ),
                max_end,
            )
            yield segment[start:end]
            start = end
        yield segment[start:]


class TextBlock(NamedTuple):
    """Concatenated segments, with a newline before each one and after the last."""

    points: np.ndarray
    # Per segment: the offset of its leading newline, and the index of its source text.
    starts: np.ndarray
    rows: np.ndarray

    def translate(
        self, encode_char: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map each character through ``encode_char``, which is called once per distinct character."""
        counts = np.bincount(self.points)
        distinct_points = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_points] = [
            encode_char(chr(code_point)) for code_point in distinct_points
        ]
        return lookup_table.take(self.points)

    def segment_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the segment index for each position. ``positions`` must be in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.starts), append=len(positions))
        return np.repeat(np.arange(len(self.starts)), counts)


def _build_block(segments: list[str], row_indices: list[int]) -> TextBlock:
    code_points = np.frombuffer(
        "\n".join(["", *segments, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    sizes = np.array([len(segment) + 1 for segment in segments])
    return TextBlock(code_points, np.cumsum(sizes) - sizes, np.array(row_indices))


def iter_blocks(texts: Sequence[str]) -> Iterator[TextBlock]:
    """Yield all texts, in full and in order, as blocks whose size is bounded regardless of text length."""
    segments, row_indices, block_size = [], [], 0
    for row_index, text in enumerate(texts):
        for segment in _bounded_segments(text):
            if segments and block_size + len(segment) > 2 * SEGMENT_CHARS:
                yield _build_block(segments, row_indices)
                segments, row_indices, block_size = [], [], 0
            segments.append(segment)
            row_indices.append(row_index)
            block_size += len(segment) + 1
    if segments:
        yield _build_block(segments, row_indices)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The start offset, end offset and 64-bit hash of each word in a block."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def find_words(symbols: np.ndarray) -> Words:
    """Find and hash the words (runs of non-zero values) in a translated block. Newlines must map to zero."""
    is_word_char = symbols != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    before_starts = boundaries[::2]
    last_positions = boundaries[1::2]
    powers = np.cumprod(np.full(len(symbols), _BASE, np.uint64))
    prefix_sums = np.cumsum(symbols * powers)
    # Rescale each word's polynomial hash so that it is independent of the word's position.
    scale = powers[len(symbols) - 1 - before_starts] * pow(
        _BASE, -len(symbols), 1 << 64
    )
    return Words(
        before_starts + 1,
        last_positions + 1,
        mix_hashes((prefix_sums[last_positions] - prefix_sums[before_starts]) * scale),
    )


def shingle_hashes(
    word_hashes: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and group ID of each ``width``-word shingle. A group with fewer words produces one shingle."""
    hashes = word_hashes.copy()
    is_complete = np.ones(len(word_hashes), bool)
    for offset in range(1, width):
        hashes *= _BASE
        is_complete[-offset:] = False
        is_complete[:-offset] = group_ids[:-offset] == group_ids[offset:]
        hashes[:-offset] += word_hashes[offset:] * is_complete[:-offset]
    keep_mask = is_complete | (np.diff(group_ids, prepend=-1) != 0)
    return mix_hashes(hashes[keep_mask]), group_ids[keep_mask]
