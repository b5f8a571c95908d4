"""Tests for the BPE trie encoder and the decoder, using the tokenizers library as the reference."""

import hashlib
import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import bpe, tokens
from ebbwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_reference_tokenizer, prose
from tests.support import index_by_key, to_records

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'!aAséÉ×1\xa0 ́\x1f",
    "  ",
    "the",
    "aa",
    "'ll",
    "<|endoftext|>",
]
FRAGMENT_STRATEGY = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)


@cache
def _load_tokenizers(file):
    reference = load_reference_tokenizer(file)
    return (
        reference,
        bpe.build_trie_encoder(reference.to_str()),
        bpe.decoder(reference.to_str()),
    )


def _assert_matches_reference(file, texts):
    reference, encoder, decoder = _load_tokenizers(file)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = encoder(pa.array(["skipped", *texts], pa.string())[1:])
    assert ids.to_pylist() == expected
    assert decoder(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), min_size=1, max_size=4
    )
)
def test_encoding_matches_reference_for_arbitrary_text(file, texts):
    _assert_matches_reference(file, texts)


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_handles_repeated_chars_long_words_and_small_cache(file, monkeypatch):
    rng = random.Random(1)
    _assert_matches_reference(
        file, [char * length for char in "a!= é" for length in range(70)]
    )
    _assert_matches_reference(
        file, ["".join(rng.choices("etaoinshr", k=50_000)), "ab" * 20_000]
    )
    monkeypatch.setattr(tokens, "REMEMBERED_CHUNKS", 100)
    monkeypatch.setattr(tokens, "CHUNKS_AT_ONCE", 7)
    for _ in range(5):
        _assert_matches_reference(file, [prose(rng, 80)])


def test_shared_prefix_is_encoded_once(monkeypatch):
    table = bpe.MergeTable(
        json.loads(load_reference_tokenizer(BYTE_TOKENIZER).to_str())["model"]
    )
    calls = []
    original = table.next_state
    monkeypatch.setattr(
        table, "next_state", lambda *state: calls.append(1) or original(*state)
    )
    words = ["inter", "internal", "internally", "internet", "interval"]
    assert bpe.encode_words(table, words) == [
        load_reference_tokenizer(BYTE_TOKENIZER).encode(word).ids for word in words
    ]
    assert len(calls) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_rejects_unsupported_tokenizer():
    spec = json.loads(load_reference_tokenizer(BYTE_TOKENIZER).to_str())
    with pytest.raises(ValueError, match="leading space"):
        tokens.require_chunkable(
            spec | {"pre_tokenizer": spec["pre_tokenizer"] | {"add_prefix_space": True}}
        )
    with pytest.raises(ValueError, match="after its first use"):
        bpe.MergeTable(spec["model"] | {"merges": spec["model"]["merges"][::-1]})


def test_byte_level_encoding_round_trips(spark):
    encoded_df = bpe.encode(
        documents(spark, [*EDGE_CASE_TEXTS, prose(random.Random(2), 100_000)]).coalesce(
            1
        ),
        BYTE_TOKENIZER,
    )
    assert all(
        row["decoded"] == (row["text"] or "")
        for row in to_records(bpe.decode(encoded_df, BYTE_TOKENIZER))
    )
    edge_case_df = spark.sql(
        "select explode(array(null, array(), array(64, null, -1, 99999, 65), array(127))) as ids"
    )
    assert [
        row["decoded"] for row in to_records(bpe.decode(edge_case_df, BYTE_TOKENIZER))
    ] == ["", "", "ab", "\ufffd"]


def test_token_round_trip_digests_match_reference(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *[prose(random.Random(3), 500)] * 2]
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    documents(spark, texts).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = index_by_key(token_round_trip(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        assert list(rows[doc_id].values()) == [doc_id, len(ids), *digests]
