"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once per batch."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")

# Words that the byte-level pre-tokenizer never splits, and the highest code point they can contain.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_LAST_LATIN = ord("ɏ")

# Byte classes as 0/1 lookup tables. A _NON_WHITESPACE byte never starts a whitespace character.
_LETTER = bytes(code < 128 and chr(code).isalpha() for code in range(256))
_OTHER_ASCII = bytes(code < 128 and not chr(code).isalpha() for code in range(256))
_WHITESPACE = bytes(code in b" \t\n\r" for code in range(256))
_CONTROL_WHITESPACE = bytes(code in b"\t\n\r" for code in range(256))
_NON_WHITESPACE = bytes(
    32 < code < 127 or 0xC2 < code < 0xE1 or code > 0xE3 for code in range(256)
)

_TEXT_BATCH_SIZE = 64


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield token ids for each UTF-8 text, matching ``encode(text, add_special_tokens=False)``."""
    batch_starts = range(0, len(texts), _TEXT_BATCH_SIZE)
    batches = [
        _split_into_chunks(tokenizer, texts[start : start + _TEXT_BATCH_SIZE])
        for start in batch_starts
    ]
    # Append an empty chunk so that a dictionary exists even if the texts have no chunks.
    chunks = pa.chunked_array(
        [*(batch.values for batch in batches), [""]], pa.large_string()
    )
    dictionary_array = chunks.dictionary_encode().combine_chunks()
    ids_by_chunk = _encode_distinct(tokenizer, dictionary_array.dictionary)

    offset = 0
    for batch in batches:
        encoded = ids_by_chunk.take(
            dictionary_array.indices.slice(offset, len(batch.values))
        )
        ids = encoded.values.to_numpy()
        offset = offset + len(encoded)
        for start, end in pairwise(encoded.offsets.take(batch.offsets).to_pylist()):
            yield ids[start:end]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.strip().isalpha() for token in _added_tokens(tokenizer))
    )


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _split_into_chunks(
    tokenizer: Tokenizer, texts: Sequence[bytes]
) -> pa.LargeListArray:
    """Split each text into chunks at boundaries that no token or tokenizer lookahead crosses."""
    text_bounds = np.cumsum([0, *map(len, texts)])
    data = b"".join(texts)

    def byte_mask(byte_class: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(byte_class), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    if _is_plain_byte_level(tokenizer):
        # Split before the last whitespace character preceding a word, after that character unless
        # it is a space, and after a run of letters.
        next_is_non_whitespace = byte_mask(_NON_WHITESPACE)[1:]
        is_boundary[:-2] = byte_mask(_WHITESPACE)[:-1] & next_is_non_whitespace
        is_boundary[1:-1] |= (
            byte_mask(_CONTROL_WHITESPACE)[:-1] & next_is_non_whitespace
        )
        is_boundary[1:-1] |= byte_mask(_LETTER)[:-1] & byte_mask(_OTHER_ASCII)[1:]
        is_boundary[text_bounds - 1] = False
        for token in map(str.encode, _added_tokens(tokenizer)):
            for start, end in pairwise(text_bounds) if token in data else ():
                is_boundary[start:end] &= data.find(token, start, end) < 0
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(offsets.searchsorted(text_bounds), chunks)


def _encode_distinct(tokenizer: Tokenizer, chunks: pa.Array) -> pa.Array:
    """Return token ids per chunk. Plain words bypass the pre-tokenizer, which dominates runtime."""
    is_word, byte_level_words = np.zeros(len(chunks), bool), []
    if _is_plain_byte_level(tokenizer):
        is_word = pc.match_substring_regex(chunks, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        char_map = [pre_tokenize(chr(code))[0][0] for code in range(_LAST_LATIN + 1)]
        char_map[ord("\n")] = "\n"
        byte_level_words = (
            "\n".join(chunks.filter(is_word).to_numpy(False))
            .translate(char_map)
            .splitlines()
        )

    tokenize = tokenizer.model.tokenize
    word_encodings = (
        [token.id for token in tokenize(word)] for word in byte_level_words
    )
    fallback_encodings = (
        tokenizer.encode(chunk, add_special_tokens=False).ids
        for chunk in chunks.filter(~is_word).to_pylist()
    )
    ids, offsets = array("I"), array("q", [0])
    for token_ids in chain(word_encodings, fallback_encodings):
        ids.fromlist(token_ids)
        offsets.append(len(ids))
    encoded = pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
    return encoded.take(np.argsort(np.argsort(~is_word, kind="stable")))
