"""Language-agnostic features for distinguishing prose from low-quality text."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from pricetrail.llm.characters import TextBlock, iter_blocks, find_words, shingle_hashes

_CHARACTER_CLASSES = (
    "space",
    "line_break",
    "lower",
    "upper",
    "digit",
    "stop",
    "exclamation",
    "comma",
    "mark",
    "symbol",
)
(
    _SPACE,
    _LINE_BREAK,
    _LOWER,
    _UPPER,
    _DIGIT,
    _STOP,
    _EXCLAMATION,
    _COMMA,
    _MARK,
    _SYMBOL,
) = range(len(_CHARACTER_CLASSES))
_PUNCTUATION = {
    "\n": _LINE_BREAK,
    ".?。？": _STOP,
    "!！": _EXCLAMATION,
    ",;:、，": _COMMA,
    "#%&*@_/\\": _SYMBOL,
}
_SHORT_WORD, _LONG_WORD = 3, 20

# Each feature is a ratio of two counts: (numerator, denominator).
FEATURES = {
    "words": ("words", "texts"),
    "word_length": ("word_characters", "words"),
    "line_length": ("words", "lines"),
    **{f"{name}_share": (name, "characters") for name in _CHARACTER_CLASSES[_LOWER:]},
    "short_words": ("short_words", "words"),
    "long_words": ("long_words", "words"),
    "letterless_words": ("letterless_words", "words"),
    "words_ending_in_letter": ("words_ending_in_letter", "words"),
    "doubled_words": ("doubled_words", "words"),
    "repeated_words": ("repeated_1", "words"),
    "repeated_word_pairs": ("repeated_2", "words"),
    "repeated_phrases": ("repeated_5", "words"),
    "repeated_lines": ("repeated_lines", "lines"),
    "finished_lines": ("finished_lines", "lines"),
}


def _classify_character(character: str) -> int:
    for characters, char_class in _PUNCTUATION.items():
        if character in characters:
            return char_class
    if character.isspace():
        return _SPACE
    letter_class = _UPPER if character.isupper() else _LOWER
    return {"L": letter_class, "M": letter_class, "N": _DIGIT, "P": _MARK}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _find_duplicate_hash_segments(
    hashes: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Return the segment index of each hash that duplicates an earlier one in the same segment."""
    keys = np.sort(segments << 40 | (hashes >> 24).view(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40


def _count_segment_features(block: TextBlock) -> Iterator[tuple[str, np.ndarray]]:
    """Yield (name, counts) pairs with one count per segment of the block."""
    num_segments = len(block.starts)
    classes = block.translate(_classify_character, np.uint8)
    lengths = np.diff(block.starts, append=len(classes) - 1)
    yield "characters", lengths - 1
    bins = (
        np.repeat(np.arange(num_segments) * len(_CHARACTER_CLASSES), lengths)
        + classes[:-1]
    )
    yield from zip(
        _CHARACTER_CLASSES,
        np.bincount(bins, minlength=num_segments * len(_CHARACTER_CLASSES))
        .reshape(num_segments, -1)
        .T,
        strict=True,
    )

    code_points = block.points.view(np.uint64)
    words = find_words(code_points * (classes > _LINE_BREAK))
    lines = find_words(code_points * (classes != _LINE_BREAK))
    word_segments = block.segment_of(words.starts)
    line_segments = block.segment_of(lines.starts)
    is_letter = (classes == _LOWER) | (classes == _UPPER)
    word_lengths = words.ends - words.starts
    cumulative_letters = np.cumsum(is_letter, dtype=np.int32)
    yield "word_characters", np.bincount(word_segments, word_lengths, num_segments)
    occurrences = {
        "words": word_segments,
        "short_words": word_segments[word_lengths <= _SHORT_WORD],
        "long_words": word_segments[word_lengths >= _LONG_WORD],
        "letterless_words": word_segments[
            cumulative_letters[words.ends] == cumulative_letters[words.starts - 1]
        ],
        "words_ending_in_letter": word_segments[is_letter[words.ends - 1]],
        "doubled_words": word_segments[1:][
            (np.diff(words.hashes) == 0) & (np.diff(word_segments) == 0)
        ],
        **{
            f"repeated_{width}": _find_duplicate_hash_segments(
                *shingle_hashes(words.hashes, word_segments, width)
            )
            for width in (1, 2, 5)
        },
        "lines": line_segments,
        "repeated_lines": _find_duplicate_hash_segments(lines.hashes, line_segments),
        "finished_lines": line_segments[classes[lines.ends - 1] == _STOP],
    }
    yield from (
        (name, np.bincount(segments, minlength=num_segments))
        for name, segments in occurrences.items()
    )


def text_features(texts: list[str]) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text. Ratios with a zero denominator are 0.

    Texts are not truncated. For texts that span multiple segments, repetition is detected within each segment only.
    """
    totals = defaultdict(lambda: np.zeros(len(texts)), texts=np.ones(len(texts)))
    for block in iter_blocks(texts):
        for name, counts in _count_segment_features(block):
            totals[name] += np.bincount(block.rows, counts, len(texts))
    return np.column_stack(
        [
            totals[numerator] / np.maximum(totals[denominator], 1)
            for numerator, denominator in FEATURES.values()
        ]
    )
