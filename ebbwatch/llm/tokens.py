"""Encode texts as token ids using a byte-level BPE tokenizer file, caching the encoding of each distinct word."""

import gc
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ebbwatch.llm.batches import to_list_array, lengths_to_offsets

IDS = pa.list_(pa.int32())
REMEMBERED_CHUNKS = 600_000
REMEMBERED_IDS = 8_000_000
CHUNKS_AT_ONCE = 30_000

# Byte-level vocabularies map printable bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + offset)
    for offset, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
_SMALL_LETTERS = "".join(
    map(chr, [*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100)])
)
_CAPITALS = "".join(
    map(chr, [*range(0x41, 0x5B), *range(0xC0, 0xD7), *range(0xD8, 0xDF)])
)


def _byte_table(byte_values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


_IS_SPACE = _byte_table(b" \t\n\v\f\r")
_IS_MARK = _byte_table(b"!\"#$%&'()*+,-.")
_IS_LETTER = _byte_table(string.ascii_letters.encode())
# UTF-8 continuation bytes of the non-ASCII Latin-1 letters, whose lead byte is 0xC3.
_ENDS_LATIN_LETTER = _byte_table(
    bytes(char.encode()[1] for char in _SMALL_LETTERS + _CAPITALS if not char.isascii())
)
# In UTF-8, all non-ASCII whitespace starts with one of these lead bytes.
_OPENS_TWO_BYTE_SPACE = _byte_table(b"\xc2")
_OPENS_THREE_BYTE_SPACE = _byte_table(b"\xe1\xe2\xe3")


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Validate and broadcast a tokenizer JSON file from the driver. Bare filenames resolve in ``$TOKENIZER_DIR``."""
    directory = "" if os.path.dirname(file) else os.environ.get("TOKENIZER_DIR", "")
    content = Path(directory, file).read_text(encoding="utf-8")
    require_chunkable(json.loads(content))
    return spark.sparkContext.broadcast(content)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks. Return the chunks and each text's offset into them, ending with the total count.

    Texts are split before a run of whitespace, between a letter and a punctuation mark, and between a single newline
    and a letter. Byte-level BPE pre-tokenizer patterns never match or look across these boundaries.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = pa.concat_arrays([texts]).buffers()[2]
    data = np.frombuffer(buffer, np.uint8, offsets[-1])
    positions = np.flatnonzero(data <= ord("."))
    current, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    after_space = (
        _IS_SPACE[prev1] | _OPENS_TWO_BYTE_SPACE[prev2] | _OPENS_THREE_BYTE_SPACE[prev3]
    )
    after_letter = _IS_LETTER[prev1] | _ENDS_LATIN_LETTER[prev1] & (prev2 == 0xC3)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions] = (
        _IS_SPACE[current] & ~after_space | _IS_MARK[current] & after_letter
    )
    line_starts = positions[(current == ord("\n")) & ~after_space] + 1
    is_split[line_starts] |= _IS_LETTER[data.take(line_starts, mode="clip")]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), buffer
    ), np.searchsorted(splits, offsets)


def require_chunkable(spec: dict) -> None:
    """Raise ``ValueError`` if encoding chunk by chunk could differ from encoding whole texts with this tokenizer."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def splits_words(step: dict) -> bool:
        by_pattern = (
            step["type"] == "Split" and step["invert"] and step["behavior"] == "Removed"
        )
        return by_pattern or step["type"] == "ByteLevel" and step["use_regex"]

    def is_context_independent(token: dict) -> bool:
        one_chunk = (
            len(split_chunks(pa.array([token["content"]]))[0]) == 1
            and not token["content"].strip().isalpha()
        )
        normalised = token["normalized"] and spec["normalizer"]
        return one_chunk and not (
            normalised or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    pre_tokenizers = get_steps(spec["pre_tokenizer"], "pretokenizers")
    checks = {
        "its normaliser looks beyond words": any(
            step["type"] not in ("NFC", "NFD", "Lowercase")
            and step.get("pattern") != {"Regex": r"\s+"}
            for step in get_steps(spec["normalizer"], "normalizers")
        ),
        "it doesn't split words by a pattern": not any(
            map(splits_words, pre_tokenizers)
        ),
        "it adds a leading space": any(
            step.get("add_prefix_space") for step in pre_tokenizers
        ),
        "an added token depends on its surroundings": not all(
            map(is_context_independent, spec["added_tokens"])
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"Unsupported tokenizer: {'; '.join(errors)}")


def build_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str | int]]:
    """Return a function that normalises a chunk and splits it into words, replacing added tokens with their ids."""
    normalise = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    added_ids = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    added_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_ids, key=len, reverse=True))) or '(?!)'})"
    )

    def pre_tokenize(chunk: str) -> list[str | int]:
        parts: list[str | int] = []
        for piece in added_pattern.split(chunk):
            parts += (
                [added_ids[piece]]
                if piece in added_ids
                else [word for word, _ in split(normalise(piece))]
            )
        return parts

    return pre_tokenize


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause cyclic GC. Encoding allocates many small containers but no cycles, and GC adds a third to its runtime."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


class TextEncoder:
    """Encodes texts using ``tokenizer`` for pre-tokenization. ``encode_words`` is only called for uncached chunks."""

    def __init__(
        self, tokenizer: Tokenizer, encode_words: Callable[[list[str]], list[list[int]]]
    ) -> None:
        self._cut = build_pre_tokenizer(tokenizer)
        self._encode_words = encode_words
        self._spelling = BYTE_CHARACTERS | {
            ord(" "): "".join(self._cut(" ")),
            ord("\n"): "\n",
        }
        # Fast path: most chunks are a single Latin word, and can skip the pre-tokenizer if it only remaps characters.
        self._plain, self._fold = "^$", (
            str.lower if self._cut("A") == self._cut("a") else str
        )
        letters = _SMALL_LETTERS + _CAPITALS
        if all(
            self._cut(probe) == self._respell([probe])
            for probe in (letters, f" {letters}")
        ):
            self._plain = f"^ ?[{letters}]+$"
        self._numbers: dict[str, int] = {}
        self._ids = pa.array([], IDS)

    def _respell(self, words: list[str]) -> list[str]:
        return (
            self._fold("\n".join(words))
            .encode()
            .decode("latin-1")
            .translate(self._spelling)
            .splitlines()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(chunks, self._plain).to_numpy(
            zero_copy_only=False
        )
        strings = chunks.to_numpy(zero_copy_only=False)
        with _gc_disabled():
            words = self._respell(strings[is_plain].tolist())
            pre_tokenized = list(map(self._cut, strings[~is_plain]))
            ids = self._encode_words(
                words
                + [
                    part
                    for parts in pre_tokenized
                    for part in parts
                    if isinstance(part, str)
                ]
            )
            remaining_ids = iter(ids[len(words) :])
            ids[len(words) :] = (
                [
                    token
                    for part in parts
                    for token in (
                        next(remaining_ids) if isinstance(part, str) else [part]
                    )
                ]
                for parts in pre_tokenized
            )
            return pa.array(ids, IDS).take(
                np.argsort(np.argsort(~is_plain, kind="stable"))
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if (
            len(self._numbers) > REMEMBERED_CHUNKS
            or len(self._ids.values) > REMEMBERED_IDS
        ):
            self._numbers, self._ids = {}, pa.array([], IDS)
        chunks, text_offsets = split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache = self._numbers
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.array(
            [cache.setdefault(chunk, len(cache)) for chunk in unique_chunks], np.int32
        )
        misses = dict_encoded.dictionary.filter(cache_indices >= len(self._ids))
        new_ids = (
            self._encode_chunks(misses.slice(i, CHUNKS_AT_ONCE))
            for i in range(0, len(misses), CHUNKS_AT_ONCE)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return to_list_array(ids.offsets.to_numpy()[text_offsets], ids.values)
