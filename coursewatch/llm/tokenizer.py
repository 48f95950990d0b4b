"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded once.

A BPE tokenizer never merges across the boundaries produced by its pre-tokenizer. A text can
therefore be split at those boundaries up front, and each fragment's token ids reused wherever it
recurs. The output is identical to encoding whole texts, at a fraction of the cost.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coursewatch.llm.text import pack_binary, to_utf8_buffer

CACHE_BYTES = 32 << 20
ENCODING_CHUNK_BYTES = 4 << 20
_FRAGMENTS_PER_CALL = 2_000

# The normalisers and pre-tokenizers for which _mark_fragment_starts is known to be safe.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SAFE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPLIT_KEEPING_SPACES = [_BYTE_LEVEL | {"use_regex": True}]
_SPLIT_DROPPING_SPACES = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes texts as token ids on executors. ``end_id`` is the only special token added."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int
    ) -> "DocumentEncoder":
        """Read and broadcast the tokenizer definition, so executors need no copy of the file."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (16-bit if the vocabulary fits) and text offsets."""
        tokenizer = _load_tokenizer(self.definition.value)
        ids, offsets = tokenizer.encode(texts)
        # Arrow would otherwise retain the memory of old cache copies for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(self.end_id)), copy=False
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class CachingTokenizer:
    """Caches the token ids of text fragments, evicting entries once ``cache_bytes`` is exceeded.

    If the tokenizer's splitting rules are not recognised, each whole text is one fragment.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._can_cut = _supports_fragment_splitting(json.loads(definition))
        self._cache_bytes = cache_bytes
        id_type = (
            pa.uint16() if self._tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        )
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(id_type))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffer(texts)
        is_start = (
            _mark_fragment_starts(data)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        fragments = pack_binary(data, starts).view(pa.string()).dictionary_encode()
        ids = self._look_up(fragments.dictionary).take(fragments.indices)
        offsets = ids.offsets.to_numpy()[starts.searchsorted(text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > self._cache_bytes:
            # Frequent fragments tend to be cached early, so evict the newer half.
            half = len(self._fragments) // 2
            self._fragments, self._ids = self._fragments[:half], self._ids[:half]
        query_indices = pc.index_in(self._fragments, distinct_fragments)
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[query_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            query_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))

        uncached = distinct_fragments.take(misses)
        ids = [self._ids]
        for start in range(0, len(uncached), _FRAGMENTS_PER_CALL):
            batch = uncached[start : start + _FRAGMENTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._fragments, self._ids = pa.concat_arrays(
            [self._fragments, uncached]
        ), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> CachingTokenizer:
    """Load one single-threaded tokenizer per Python worker, reusing its cache across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def _mark_fragment_starts(data: np.ndarray) -> np.ndarray:
    """Mark the byte positions where both supported pre-tokenizers are guaranteed to split."""
    is_start = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    starts_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_visible_ascii = data - np.uint8(0x21) < 0x5E
    is_start[:-2] = (data[:-1] == ord(" ")) & starts_non_space[1:]
    is_start[1:-1] |= is_letter[:-1] & (data[1:] < ord("0"))
    is_start[2:-1] |= (
        is_visible_ascii[:-2] & (data[1:-1] == ord("\n")) & starts_non_space[2:]
    )
    return is_start


def _supports_fragment_splitting(definition: dict) -> bool:
    def get_steps(component_key: str, steps_key: str) -> list[dict]:
        step = definition.get(component_key)
        return step.get(steps_key, [step]) if step else []

    def is_never_split(token: dict) -> bool:
        is_plain = not any(token[flag] for flag in ("single_word", "lstrip", "rstrip"))
        content = np.frombuffer(token["content"].encode(), np.uint8)
        return (
            is_plain
            and content.min() > 0x20
            and not _mark_fragment_starts(content).any()
        )

    normalisers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if pre_tokenizers == _SPLIT_DROPPING_SPACES:
        is_supported = all(step in _SAFE_NORMALISERS for step in normalisers)
    else:
        is_supported = pre_tokenizers == _SPLIT_KEEPING_SPACES and not normalisers
    return is_supported and all(map(is_never_split, definition.get("added_tokens", [])))
