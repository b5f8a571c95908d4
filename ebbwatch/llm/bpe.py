"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words, and the matching decoder.

Dropping the last token of a BPE encoding leaves the encoding of the shorter text, so each prefix needs only one
state: its last token. That state is derived from the states along the path to the prefix, and is computed once
per trie node, regardless of how many words share the node.
"""

import json
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct
from tokenizers import Tokenizer

from ebbwatch.llm.batches import to_list_array, map_slices, lengths_to_offsets
from ebbwatch.llm.columns import text_or_empty, with_struct_fields
from ebbwatch.llm.tokens import BYTE_CHARACTERS, IDS, TextEncoder, broadcast_tokenizer
from ebbwatch.operators.columns import quoted

PAIR_CACHE_SIZE = 1 << 17
# A word's suffix stays in one leaf until another word shares its next symbol. Leaves never split beyond this depth.
MAX_TRIE_DEPTH = 64
_NO_MERGE_RANK = float("inf")
# A trie node maps each symbol to a child node or leaf. This key holds the leaves that terminate at the node.
_TERMINAL_KEY = -1


class MergeTable:
    """A BPE model's merge rules, indexed for incremental encoding one symbol at a time."""

    def __init__(self, model: dict) -> None:
        options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(option) for option in options):
            raise ValueError(
                f"Unsupported tokenizer: it must be plain BPE, without {', '.join(options)}"
            )
        self._vocabulary = vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._width = [1] * (max(vocabulary.values()) + 1)
        merges, made_by, seen = {}, {}, set()
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[first]
            right = vocabulary[second]
            token = vocabulary[first + second]
            if token in seen:
                raise ValueError(
                    f"Unsupported tokenizer: {first + second!r} is made twice, or after its first use"
                )
            seen.update((left, right, token))
            merges[left, right] = rank, token
            made_by[token] = rank, right
            self._width[token] = self._width[left] + self._width[right]
        self._grown = lru_cache(PAIR_CACHE_SIZE)(partial(_grown, merges, made_by))

    def symbols(self, word: str) -> list[int]:
        """Return a word's character ids, with the end-of-word suffix on the last. Unknown characters are skipped."""
        ids = [
            *map(self._vocabulary.get, word[:-1]),
            self._vocabulary.get(word[-1] + self._word_end),
        ]
        return [symbol for symbol in ids if symbol is not None] if None in ids else ids

    def next_state(self, states: list[int], token: int) -> int:
        """Return the last token after appending the symbol ``token``. ``states`` holds each prefix's last token."""
        while (prev_index := len(states) - self._width[token]) >= 0:
            if (merged := self._grown(states[prev_index], token)) is None:
                break
            token = merged
        return token

    def read_back(self, states: list[int]) -> list[int]:
        """Reconstruct a text's encoding by backtracking through the last tokens of its prefixes."""
        ids, end = [], len(states)
        while end:
            ids.append(token := states[end - 1])
            end -= self._width[token]
        return ids[::-1]


def _grown(merges: dict, made_by: dict, neighbour: int, token: int) -> int | None:
    """Return the token that ``token`` merges into when preceded by the token ``neighbour``, or None.

    ``neighbour`` was built by merges that successively extended its suffix. ``token`` merges with the shortest of
    those suffixes for which the merge ranks before the one that would otherwise consume the suffix.
    """
    suffix = neighbour
    next_merge_rank = _NO_MERGE_RANK
    result = None
    while suffix is not None:
        rank, merged = merges.get((suffix, token), (_NO_MERGE_RANK, None))
        if rank < next_merge_rank:
            result = merged
        next_merge_rank, suffix = made_by.get(suffix, (None, None))
    return result


def _trie_insert(node: dict, leaf: tuple[str, list[int]], depth: int = 0) -> None:
    """Insert a (word, symbols) leaf under ``node``, pushing any colliding leaf down a level."""
    for symbol in leaf[1][depth:MAX_TRIE_DEPTH]:
        depth = depth + 1
        child = node.setdefault(symbol, leaf)
        if child is leaf:
            return
        if type(child) is tuple:
            node[symbol] = {}
            _trie_insert(node[symbol], child, depth)
        node = node[symbol]
    node.setdefault(_TERMINAL_KEY, []).append(leaf)


def _encode_subtree(
    table: MergeTable, node: dict, states: list[int], encodings: dict[str, list[int]]
) -> None:
    """Encode every word under ``node`` into ``encodings``, given the ``states`` on the path from the root."""
    depth = len(states)
    leaves = node.pop(_TERMINAL_KEY, [])
    for symbol, child in node.items():
        if type(child) is tuple:
            leaves.append(child)
        else:
            states.append(table.next_state(states, symbol))
            _encode_subtree(table, child, states, encodings)
            states.pop()
    for word, symbols in leaves:
        for symbol in symbols[depth:]:
            states.append(table.next_state(states, symbol))
        encodings[word] = table.read_back(states)
        del states[depth:]


def encode_words(table: MergeTable, words: Sequence[str]) -> list[list[int]]:
    """Return the token ids for each word, with no limit on word length."""
    trie, encodings = {}, {}
    for word in sorted(set(words)):
        _trie_insert(trie, (word, table.symbols(word)))
    _encode_subtree(table, trie, [], encodings)
    return [encodings[word] for word in words]


def build_trie_encoder(tokenizer_json: str) -> TextEncoder:
    """Build an encoder that normalises and pre-tokenizes with the tokenizer, then merges with ``encode_words``."""
    spec = json.loads(tokenizer_json)
    pre_tokenizer = Tokenizer.from_str(
        json.dumps(spec | {"model": spec["model"] | {"merges": []}})
    )
    return TextEncoder(pre_tokenizer, partial(encode_words, MergeTable(spec["model"])))


def decoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes id lists to text. If the tokenizer has no decoder, tokens are space-joined."""
    spec = json.loads(tokenizer_json)
    decoder_type = spec["decoder"] and spec["decoder"]["type"]
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"Unsupported tokenizer: its decoder is {decoder_type}")
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    char_to_byte = {char: byte for byte, char in BYTE_CHARACTERS.items()}

    def to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if decoder_type and char_to_byte.keys() >= set(token)
            else token.encode()
        )

    vocab_ids = pa.array(list(id_to_token), pa.int32())
    vocab_bytes = pa.array(map(to_bytes, id_to_token.values()), pa.binary())

    def decode_lists(ids: pa.Array) -> pa.Array:
        indices = pc.index_in(ids.flatten(), vocab_ids)
        valid_offsets = lengths_to_offsets(
            indices.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(offsets, vocab_bytes.take(indices.drop_null())),
            b"" if decoder_type else b" ",
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    return decode_lists


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column of token ids, without inserting special tokens, truncating or padding.

    Added tokens that occur in the text are recognised. Null or empty text gives an empty list. Rows are encoded
    independently, with no length limit, deduplication or shuffle. An existing ``ids`` column is replaced; other
    columns are preserved. Tokenizers whose output can't be reproduced exactly are rejected.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    ids = map_slices(
        text_or_empty(text_col), lambda: build_trie_encoder(tokenizer_bc.value), IDS
    )
    return with_struct_fields(docs, struct(ids.alias("ids")))


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace a ``decoded`` column with the text of each id list, including added tokens.

    Null or unknown ids are skipped, a null list gives an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    ids = coalesce(
        col(quoted(ids_col)).try_cast("array<int>"), array().cast("array<int>")
    )
    return with_struct_fields(
        df,
        struct(
            map_slices(ids, lambda: decoder(tokenizer_bc.value), pa.string()).alias(
                "decoded"
            )
        ),
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode each text in one Python worker, to show the text as a model will see it."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    result_type = pa.struct({"ids": IDS, "decoded": pa.string()})

    def init_task() -> Callable[[pa.Array], pa.Array]:
        to_ids = build_trie_encoder(tokenizer_bc.value)
        to_text = decoder(tokenizer_bc.value)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = to_ids(texts)
            return pa.StructArray.from_arrays([ids, to_text(ids)], type=result_type)

        return encode_and_decode

    return with_struct_fields(
        docs, map_slices(text_or_empty(text_col), init_task, result_type)
    )
