"""A caching wrapper around `tokenizers` that encodes each distinct word once per task, not once per occurrence."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonearm.llm.arrays import Ragged, sizes_to_offsets, batch_texts

# Texts are encoded in batches of this many bytes.
BATCH_BYTES = 6 << 20
MAX_CACHED_WORDS = 1 << 20
# Longer words, such as whole sentences in scripts without spaces, rarely repeat and are not worth caching.
MAX_CACHED_WORD_BYTES = 24

# `tokenizers` uses on the order of a hundred bytes of memory per input byte.
_ENCODE_BATCH_BYTES = 1 << 14
_PROBE_TEXT = " It's  3.14,\tA.b; x \n y\xa0 z\r\n\r\n  é \N{COMBINING ACUTE ACCENT} ΟΔΟΣ 'll of a  日 語!? a-b 1 23  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for a tokenizer: null becomes an empty string and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


class WordEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    In most tokenizers no token spans the start of a word or of its trailing punctuation, so texts can be split
    there. This is verified on a probe text of edge cases; if the check fails, texts are encoded whole. The tokenizer
    is loaded on construction and serialized to tasks with the encoder. A smaller `cache_size` trades speed for memory.
    """

    def __init__(self, path: str, cache_size: int = MAX_CACHED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._words = self._ids = pa.array([], pa.large_binary())
        self._capacity = cache_size

        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            [
                ord(char)
                for char in set(string.punctuation)
                - set("'".join(["'", *added_tokens]))
            ]
        ] = True
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        self._cuts_words = True
        split_ids = self.encode(Ragged.of_texts(pa.array([probe]))).values.tolist()
        self._cuts_words = (
            split_ids == self.tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def borders(self, texts: Ragged) -> np.ndarray:
        """Return the offsets in `texts.values`, including both ends, where splitting does not change the tokens."""
        data = texts.values
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._cuts_words:
            # The last of consecutive spaces belongs to the next word, so only split at spaces next to a visible character.
            is_visible = (data > ord(" ")) & (data <= ord("~"))
            next_to_visible = is_visible[:-1].copy()
            next_to_visible[:-1] |= is_visible[2:] & ~is_boundary[2:-1]
            after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] |= (next_to_visible & (data[1:] == ord(" "))) | (
                after_letter & self._ends_word[data[1:]]
            )
        return np.flatnonzero(is_boundary)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids for each of the UTF-8 `texts`."""
        boundaries = self.borders(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, Ragged(texts.values, boundaries).to_binary()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_words = self._words[n_cached:]
        word_batches = (
            new_words[chunk] for chunk in batch_texts(new_words, _ENCODE_BATCH_BYTES)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, word_batches)]
        )
        packed = Ragged.of_texts(self._ids.take(dict_encoded.indices[n_cached:]))
        offsets = (
            packed.offsets[np.searchsorted(boundaries, texts.offsets)]
            // self.id_type.itemsize
        )
        self._forget_rare_words()
        return Ragged(packed.values.view(self.id_type), offsets)

    def _forget_rare_words(self) -> None:
        keep_indices = np.flatnonzero(
            pc.binary_length(self._words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        keep_indices = (
            keep_indices[: 3 * self._capacity // 4]
            if len(keep_indices) > self._capacity
            else keep_indices
        )
        if len(keep_indices) < len(self._words):
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return Ragged(
            np.array(encoding.ids, self.id_type), sizes_to_offsets(token_counts)
        ).to_binary()
