"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded only once.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each independently. Some split
points can be detected from the two adjacent characters, so the text can be pre-split there without
changing any token id. The resulting pieces repeat so often that a cache lookup is over ten times
faster than encoding whole texts. All other tokenizer types receive the texts unsplit.
"""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A pre-token always ends before a character in SPACES that follows non-whitespace, and before
# a character in MARKS that follows a letter.
SPACES = " \n"
MARKS = ".,;:!?#$%&*"

# Letters below this code point (Latin, Greek, Cyrillic) are stable across recent Unicode versions.
_STABLE_LETTER_LIMIT = chr(0x500)

_TEXT_BYTES_AT_ONCE = 4 * 2**20
_MAX_REMEMBERED = 2**20


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _byte_set(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


def _byte_alphabet() -> dict[int, int]:
    """Map unprintable bytes to the code points that represent them in a byte-level vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {byte: 256 + i for i, byte in enumerate(unprintable)}


_IS_SPACE = _byte_set(SPACES)
_IS_MARK = _byte_set(MARKS)
_IS_LETTER = _byte_set(filter(str.isalpha, map(chr, range(128))))
_ALPHABET = _byte_alphabet()


def _supports_splitting(definition: dict) -> bool:
    """Return whether texts can be safely pre-split for this tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            or set(token["content"]) & set(SPACES + MARKS)
            for token in definition["added_tokens"]
        )
    )


def _safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that are guaranteed to start a pre-token."""
    offsets = np.flatnonzero((_IS_SPACE | _IS_MARK)[data[3:]]) + 3
    prev1 = data[offsets - 1]
    prev2 = data[offsets - 2]
    prev3 = data[offsets - 3]
    # All non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    maybe_whitespace = (prev1 <= 32) | (prev2 == 0xC2)
    maybe_whitespace |= (prev3 >= 0xE1) & (prev3 <= 0xE3)
    return offsets[
        np.where(_IS_SPACE[data[offsets]], ~maybe_whitespace, _IS_LETTER[prev1])
    ]


class Encoder:
    """An executor-side tokenizer with a bounded cache of encoded pieces."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], pa.list_(pa.int32()))
        self.may_cut = _supports_splitting(json.loads(definition))
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's token ids in order, a few megabytes per batch. Nulls count as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        batch_idx = pc.binary_length(texts).to_numpy().cumsum() // _TEXT_BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(batch_idx, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            if self.may_cut:
                yield self._encode_by_pieces(texts[start:end])
            else:
                ids = map(self.encode_one, texts[start:end].to_pylist())
                yield pa.array(ids, self._piece_ids.type)

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = [np.diff(ids.offsets.to_numpy()) for ids in self.encode(texts)]
        return np.concatenate([np.zeros(0, np.int64), *counts])

    def _encode_by_pieces(self, texts: pa.LargeStringArray) -> pa.ListArray:
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = is_split[_safe_split_offsets(data)] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        ids = self._look_up(pieces)
        return pa.ListArray.from_arrays(
            ids.offsets.take(splits.searchsorted(bounds)), ids.values
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        # Dictionary encoding preserves first-seen order, so cached pieces keep their indices.
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        new_ids = map(self._encode_piece, dict_array.dictionary[n_cached:].to_pylist())
        piece_ids = pa.concat_arrays(
            [self._piece_ids, pa.array(new_ids, self._piece_ids.type)]
        )
        # Evict the newest entries on overflow, since frequent pieces tend to be seen first.
        cache_size = (
            len(piece_ids)
            if len(piece_ids) <= _MAX_REMEMBERED
            else _MAX_REMEMBERED * 3 // 4
        )
        self._pieces, self._piece_ids = (
            dict_array.dictionary[:cache_size],
            piece_ids[:cache_size],
        )
        return piece_ids.take(dict_array.indices[n_cached:])

    def _encode_piece(self, piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha() and (
            piece.isascii() or max(piece) < _STABLE_LETTER_LIMIT
        ):
            pre_token = piece.encode().decode("latin-1").translate(_ALPHABET)
            return [token.id for token in self._model.tokenize(pre_token)]
        return self.encode_one(piece)


class SharedEncoder:
    """Broadcasts a tokenizer definition so that each Python worker builds a single `Encoder`."""

    def __init__(self, spark: SparkSession, tokenizer: str | None = None):
        definition = Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8")
        self._slot = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
        state = self._slot.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def token_count(
    spark: SparkSession, text: str | Column, tokenizer: str | None = None
) -> Column:
    """Count the tokens in a text without adding special tokens. Returns 0 for null."""
    shared_encoder = SharedEncoder(spark, tokenizer)

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared_encoder.get().count(texts))

    return count_tokens(text)
