"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fieldlake.llm.batches import (
    bytes_and_offsets,
    split_and_dictionary_encode,
    lengths_to_offsets,
)

CACHED_WORDS = 1 << 19
_WORDS_PER_CALL = 128


def _respects_word_boundaries(config: dict) -> bool:
    """Check that tokens reproduce the input bytes and never cross a ``_word_starts`` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the spaces that follow a visible ASCII character."""
    mask = data == ord(" ")
    mask[1:] &= (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    return mask


class TextEncoder:
    """A batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words in a corpus are repeats. When the tokenizer allows it, texts are split into words,
    each new word is encoded once, and the results are cached for about ``cached_words`` words.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _respects_word_boundaries(json.loads(tokenizer_json))

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

        self._cached_words = cached_words
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def _ids_of_text(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _ids_of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = bytes_and_offsets(words)
        is_chunk_start = ~_word_starts(data)[offsets[:-1]]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = np.split(data, offsets[:-1][is_chunk_start])
        ids = np.concatenate([self._ids_of_text(chunk.tobytes()) for chunk in chunks])
        id_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The cache evicts words seen in the fewest batches."""
        if len(self._words) > self._cached_words:
            retained_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: self._cached_words * 3 // 4]
            )
            self._words, self._word_ids = self._words.take(
                retained_indices
            ), self._word_ids.take(retained_indices)
            self._uses = self._uses[retained_indices]
        batch_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        cache_indices = cache_indices[:-1]
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._words, self._word_ids, self._uses = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._word_ids, self._ids_of_new_words(new_words)]),
            np.pad(self._uses, (0, len(cache_misses))),
        )
        self._uses[cache_indices] += 1
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of valid UTF-8 texts, and each text's offset into them."""
        if not self._by_words:
            ids_per_text = [self._ids_of_text(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data, offsets = bytes_and_offsets(texts)
        words, word_indices, word_offsets = split_and_dictionary_encode(
            data, offsets, _word_starts(data)
        )
        ids = self._ids_of_words(words).take(word_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )
