"""Pretrained tokenizers for encoding text batches in Spark tasks."""

from __future__ import annotations

import functools
import hashlib
import importlib.metadata
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from geoloom.llm.texts import TextBatch, bounds_of, concat_ranges
from geoloom.runtime import storage
from geoloom.runtime.settings import BROADCAST_BYTES

# DataFrames store each token id sequence as a binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Target number of text bytes per encode call.
ENCODE_CHUNK_BYTES = 2 << 20

# The library that reads each vocabulary file format.
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

# Normalizer and pre-tokenizer configs, in tokenizer JSON format, that never look behind across a space.
_CACHEABLE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CACHEABLE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# A worker clears its word cache once it exceeds this size.
_WORD_CACHE_BYTES = 96 << 20

# Maps texts to `(ids, offsets)`. The token ids of text i are `ids[offsets[i]:offsets[i + 1]]`.
Encoder = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file that is serialised with each task. `version` hashes the file and its library version."""

    library: str
    version: str
    definition: bytes = field(repr=False, compare=False)

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Tokenizer:
        """Load a `.json` or `.model` file from `folder`, a local path or URI that defaults to `$TOKENIZER_DIR`."""
        path = f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
        if Path(name).suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{name} is not a tokenizer file: expected one of {', '.join(_LIBRARY_BY_EXTENSION)}"
            )
        definition = (
            storage.read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()
        )
        if len(definition) > BROADCAST_BYTES.default:
            raise ValueError(f"{path} is too large to send to every executor")
        library = _LIBRARY_BY_EXTENSION[Path(name).suffix]
        library_version = f"{library} {importlib.metadata.version(library)}".encode()
        return cls(
            library,
            hashlib.sha256(library_version + definition).hexdigest(),
            definition,
        )

    def encode(
        self, texts: TextBatch, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without truncation, padding or special tokens other than `end_id`."""
        ids, offsets = _get_encoder(self)(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@functools.lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build the encoder once per Python worker and reuse it across tasks."""
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.definition
        )
        encode = functools.partial(processor.encode, num_threads=1)
        use_word_cache = False
    else:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(tokenizer.definition)
        model.no_truncation()
        model.no_padding()
        use_word_cache = _supports_word_cache(json.loads(tokenizer.definition))

        def encode(strings: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in model.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]

    def encode_ranges(
        texts: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, TOKEN_ID_DTYPE)], []
        for batch in batched(texts.slices(starts, ends), 512):
            encoded = encode([text.decode(errors="replace") for text in batch])
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), bounds_of(np.array(lengths, np.int64))

    if use_word_cache:
        return _CachedWordEncoder(encode_ranges).encode
    return lambda texts: encode_ranges(texts, texts.bounds[:-1], texts.bounds[1:])


def _supports_word_cache(definition: dict) -> bool:
    """Return whether splitting text between a visible character and a following space is known to preserve its ids."""
    normalizers, pre_tokenizers = (
        step.get(sequence_key, [step]) if (step := definition.get(section)) else []
        for section, sequence_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
    )
    return (
        all(normalizer in _CACHEABLE_NORMALIZERS for normalizer in normalizers)
        and any(
            cacheable.items() <= first.items()
            for first in pre_tokenizers[:1]
            for cacheable in _CACHEABLE_PRE_TOKENIZERS
        )
        and all(
            pre_tokenizer["type"] == "ByteLevel" for pre_tokenizer in pre_tokenizers[1:]
        )
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


class _CachedWordEncoder:
    """Encodes each distinct word once and caches its token ids by fingerprint."""

    def __init__(
        self,
        encode_ranges: Callable[
            [TextBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
        ],
    ):
        self._encode_ranges = encode_ranges
        self._forget()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._keys.nbytes + self._places.nbytes + self._ids.nbytes
            > _WORD_CACHE_BYTES
        ):
            self._forget()
        boundaries = _find_word_boundaries(texts)
        key_idx, keys = pd.factorize(
            texts.fingerprints(boundaries[:-1], boundaries[1:]), sort=True
        )
        word_idx = np.empty(len(keys), np.int64)
        word_idx[key_idx] = np.arange(len(key_idx))

        slots = np.searchsorted(self._keys, keys)
        is_miss = np.searchsorted(self._keys, keys, "right") == slots
        ids, offsets = self._encode_ranges(
            texts, boundaries[word_idx[is_miss]], boundaries[word_idx[is_miss] + 1]
        )
        packed_spans = np.empty(len(keys), np.int64)
        packed_spans[~is_miss] = self._places[slots[~is_miss]]
        packed_spans[is_miss] = (offsets[:-1] + len(self._ids)) << 32 | np.diff(offsets)
        self._keys = np.insert(self._keys, slots[is_miss], keys[is_miss])
        self._places = np.insert(self._places, slots[is_miss], packed_spans[is_miss])
        self._ids = np.concatenate([self._ids, ids])

        lengths = (packed_spans & 0xFFFFFFFF)[key_idx]
        return (
            self._ids[concat_ranges((packed_spans >> 32)[key_idx], lengths)],
            bounds_of(lengths)[np.searchsorted(boundaries, texts.bounds)],
        )

    def _forget(self) -> None:
        # Reset the cache: sorted fingerprints, their spans in `_ids` packed as `offset << 32 | length`, and token ids.
        self._keys, self._places, self._ids = (
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
            np.empty(0, TOKEN_ID_DTYPE),
        )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces after visible ASCII or U+00C0 to U+07FF (never whitespace)."""
    data = texts.data
    is_boundary = np.zeros(len(data), bool)
    is_boundary[2:] = (data[2:] == ord(" ")) & (
        (data[1:-1] - np.uint8(0x21) < 0x5E) | (data[:-2] - np.uint8(0xC3) < 0x1D)
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
