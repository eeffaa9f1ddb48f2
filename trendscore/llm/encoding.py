"""Encode texts to token ids with a ``tokenizers`` file, caching the encoding of each distinct word."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trendscore.llm.ragged import (
    as_binary,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

# Token ids are serialized to Spark binary columns with this dtype.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 20 << 20
_WORDS_PER_CALL = 512
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Covers every kind of word boundary that _pretokenize splits on.
_PROBE_TEXT = "It's  one,two... x.\n\nY, \tz\r\n 12 3.5 é. (a)\n- b,'s 語 \u00a0c \n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes documents and appends ``end_id`` to each. The tokenizer is loaded on the driver and broadcast.

    Special token strings in a text are encoded as special tokens, or as plain text if ``special_as_text`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        self._special_as_text = special_as_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text is treated as empty: only ``end_id``."""
        ids, offsets = _get_word_encoder(
            self._definition.value, self._special_as_text
        ).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordEncoder:
    """Caching word-level encoder. Falls back to whole texts if the pre-tokenizer uses incompatible boundaries."""

    def __init__(self, tokenizer_json: str, special_as_text: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._by_word = self._splits_like_words()
        self._words = pa.array([], pa.string())
        self._uses = np.empty(0, np.int64)
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget_rarer_half()
        words, word_offsets = _pretokenize(texts, self._by_word)
        # Put cached words first so that their dictionary indices stay stable.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()[len(self._words) :]
        self._learn(dict_encoded.dictionary)
        self._uses += np.bincount(word_indices, minlength=len(self._words))
        ids, offsets = self._recall(word_indices)
        return ids, offsets[word_offsets]

    def _recall(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._offsets[word_indices]
        lengths = self._offsets[word_indices + 1] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for start in range(len(self._words), len(words), _WORDS_PER_CALL):
            new_words = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                word.ids
                for word in self._tokenizer.encode_batch_fast(
                    new_words, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        self._words, self._uses = words, np.pad(
            self._uses, (0, len(words) - len(self._uses))
        )
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _forget_rarer_half(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._uses = self._words.take(most_used), self._uses[most_used]
        self._ids, self._offsets = self._recall(most_used)

    def _splits_like_words(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def get_pre_tokens(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        def split_words(text: str) -> list[str]:
            return _pretokenize(pa.array([text]), True)[0].to_pylist()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not pre_tokenizer or any(
            token.lstrip or token.rstrip or len(split_words(token.content)) > 1
            for token in added_tokens
        ):
            return False
        return get_pre_tokens(_PROBE_TEXT) == [
            part for word in split_words(_PROBE_TEXT) for part in get_pre_tokens(word)
        ]


# Spark reuses Python workers, so the word cache carries over between tasks.
_get_word_encoder = lru_cache(maxsize=1)(_WordEncoder)


def _pretokenize(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split before a word's leading space, whitespace that follows ASCII, and a period or comma after a-z."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
        before = data[candidates - 1]
        current = data[candidates]
        after = data[candidates + 1]
        is_boundary[candidates] = (
            (current == ord(" "))
            & (after > ord(" "))
            & ~np.isin(after, _UNICODE_SPACE_LEAD_BYTES, kind="sort")
            | ((current == ord(" ")) | (current == ord("\n")))
            & (before > ord(" "))
            & (before <= ord("~"))
            | ((current == ord(".")) | (current == ord(",")))
            & (before >= ord("a"))
            & (before <= ord("z"))
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
