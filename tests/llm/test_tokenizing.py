import hashlib
import random
import struct

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm import byte_pairs, queries, tokenizing
from cartilha.llm.byte_pairs import Codec, RankQueue, Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns

ALPHABET = "aeht'slS .,!07\n\r\t\x0b\x1c\x00\x85\xa0 　́é²ßж中ا😀"


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def codec(vocabulary) -> Codec:
    return Codec(vocabulary)


def test_rank_queue_yields_lowest_rank_bucket_first():
    queue, drained = RankQueue(50_000), []
    queue.push(np.array([49_999, 256, 50_000, 255, 256]), np.array([0, 9, 1, 4, 2]))
    for rank, positions in queue.drain():
        drained.append((rank, sorted(positions)))
        if drained[-1] == (256, [2, 9]):
            queue.push(np.array([256, 0]), np.array([9, 7]))
    assert drained == [(255, [4]), (256, [2, 9]), (0, [7]), (256, [9]), (49_999, [0])]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text(ALPHABET, max_size=80))
def test_arbitrary_text_encoding_matches_tiktoken(codec, library_encoding, text):
    assert codec.encode(text) == pack_token_ids(library_encoding.encode_ordinary(text))
    assert codec.decode(codec.encode(text)) == text.encode()


@pytest.mark.parametrize("seed", range(8))
def test_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    merged = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(50)})
    rng.shuffle(merged)
    ranks = {
        token: rank
        for rank, token in enumerate([*merged, *map(bytes, zip(range(256)))])
    }
    reference = tiktoken.Encoding(
        "mixed", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    codec = Codec(Vocabulary(ranks, ".+"))
    texts = ["".join(rng.choices("ab", k=size)) for size in range(1, 200)]
    texts += [
        unit * repeats for unit in ("a", "b", "ab", "aab") for repeats in range(40)
    ]
    expected = [pack_token_ids(reference.encode_ordinary(text)) for text in texts]
    assert list(map(codec.encode, texts)) == expected
    assert Codec(Vocabulary(ranks, ".+")).encode_all(texts) == expected


def test_token_ids_are_independent_of_list_and_cache_sizes(
    monkeypatch, vocabulary, library_encoding, prose
):
    monkeypatch.setattr(byte_pairs, "_LIST_BYTES", 200)
    monkeypatch.setattr(byte_pairs, "_MEMO_ENTRIES", 20)
    codec = Codec(vocabulary)
    texts = ["", *(prose.line(size) for size in range(1, 30)), "x" * 500]
    expected = [
        pack_token_ids(library_encoding.encode_ordinary(text)) for text in texts
    ]
    assert codec.encode_all(texts) == codec.encode_all(texts) == expected
    assert codec.encode_all([]) == []


def test_very_long_pre_tokens(codec, library_encoding, prose):
    for text in ("a" * 20_001, " " * 20_000, "".join(prose.words(4_000))):
        assert codec.encode(text) == pack_token_ids(
            library_encoding.encode_ordinary(text)
        )
    text = "".join(prose.words(100_000))
    assert codec.decode(codec.encode(text)) == text.encode()


def test_documents_match_tiktoken(spark, medium_dir, texts, library_encoding):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        return doc_id, len(ids), *digests

    result_df = queries.byte_pair_tokens(spark, medium_dir)
    assert_same_rows(result_df, map(build_expected_row, texts, texts.values()))


def test_edge_case_rows(docs, prose, vocabulary, library_encoding):
    rows = [(1, None), (2, ""), (None, "<|endoftext|>"), (3, "😀"), (3, "😀")]
    rows += [(4, prose.line(30_000))]
    docs_df = with_clashing_columns(docs(rows))
    expected = [
        (doc_id, len(ids), pack_token_ids(ids), (text or "").encode(), "mine")
        for doc_id, text in rows
        for ids in [library_encoding.encode_ordinary(text or "")]
    ]
    decoded_df = tokenizing.decode(tokenizing.encode(docs_df, vocabulary), vocabulary)
    for df in (decoded_df, tokenizing.round_trip(docs_df, vocabulary)):
        assert_same_rows(
            df["doc_id", "n_tokens", "token_ids", "decoded", "_record"], expected
        )


def test_empty_table(docs, vocabulary):
    assert tokenizing.round_trip(docs([]), vocabulary).collect() == []
