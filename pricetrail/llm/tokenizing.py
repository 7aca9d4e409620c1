"""Encode texts as token ids using a ``tokenizers`` vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Size limit of each encoder's word cache. There is no eviction, as frequent words tend to be seen first.
REMEMBERED_BYTES = 48 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 1000
_MARKER = "\x01"
_PROBE_TEXT = " The cat's  2nd toy,\nwasn't\tit? (Ça va.) \r\n\nYes "


class TextEncoder:
    """Encodes texts without adding special tokens, caching token ids per word where possible.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. In that case, each distinct
    word is encoded once and texts are reassembled with Arrow, which is several times faster and gives the same ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = (
            self._whole([_PROBE_TEXT]).flatten()
            == self._whole(_PROBE_TEXT.split()).flatten()
        )
        self._marker_ids = self._whole([_MARKER]).flatten().to_pylist()
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _TOKEN_IDS_TYPE)

    def _whole(self, texts: list[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            _TOKEN_IDS_TYPE,
        )

    def _separately(self, words: list[str]) -> pa.Array:
        """Return token ids per word. Words are encoded as one marker-delimited text to reduce per-call overhead."""
        ids = self._whole([f" {_MARKER} ".join([*words, ""])]).flatten().to_numpy()
        is_marker = np.isin(ids, self._marker_ids)
        if len(self._marker_ids) != 1 or is_marker.sum() != len(words):
            return self._whole(words)
        end_offsets = np.flatnonzero(is_marker) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids[~is_marker]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for the distinct words. Cache misses are encoded, and cached until the cache is full."""
        # Build the hash table from the small input and probe it with the larger cache to keep the table small.
        indices = pc.index_in(self._words, words)
        hit_indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        misses = words.filter(is_miss)
        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            self._separately(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids = pa.chunked_array(
            [*self._ids.filter(indices.is_valid()).chunks, *encoded], _TOKEN_IDS_TYPE
        )
        if encoded and self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, misses])
            self._ids = pa.chunked_array([*self._ids.chunks, pa.concat_arrays(encoded)])
        return ids.combine_chunks().take(
            np.argsort(np.append(hit_indices, np.flatnonzero(is_miss)))
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Return a list of uint32 token ids for each text."""
        if not self._by_word:
            return self._whole(texts)
        split_texts = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split_texts.flatten().dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(split_texts.offsets), ids_per_word.values
        )
