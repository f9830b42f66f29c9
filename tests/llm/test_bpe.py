import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm import bpe, queries
from platbook.llm.bpe import (
    count_tokens,
    decode_ids,
    decode_tokens,
    encode_documents,
    encode_texts,
)
from platbook.llm.pretokens import SPLIT_PATTERN, character_classes, split_texts
from platbook.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_supplied_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

CLASSES = character_classes()

edge_case_texts = st.lists(
    st.text("  \n\t''stredvlm1é  \x85\x1c\x00.!😀中٣", max_size=14),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def make_tiktoken_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.spellings.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_pretokenization_matches_split_regex(texts):
    pieces, counts = split_texts([text.encode() for text in texts], CLASSES)
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [piece.decode() for piece in pieces.to_pylist()] == sum(matches, [])
    assert counts.tolist() == [len(text_matches) for text_matches in matches]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=6),
    st.sampled_from([1, 9]),
)
def test_encoding_matches_tiktoken_for_any_merge_order(tokens, texts, repeats):
    token_bytes = [
        *(bytes([byte]) for byte in range(256)),
        *(token.encode() for token in tokens),
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(token_bytes)})
    texts = [text * repeats for text in texts]
    expected = list(map(make_tiktoken_encoder(vocabulary), texts))
    assert encode_texts(pa.array(texts), vocabulary, CLASSES).to_pylist() == expected


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary):
    rows = [
        *make_edge_case_rows(),
        (1, "<|endoftext|> isn't special"),
        (2, "ab" * 4_000 + "a"),
        (3, " " * 1_001 + "x"),
    ]
    encoded = encode_documents(documents(spark, rows), vocabulary)
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(encoded.select("*", decode_tokens("ids", vocabulary))),
        expected,
    )


def test_multi_megabyte_texts_use_consistent_piece_ids(vocabulary):
    texts = [
        None,
        generate_text(1, 2_000) * 100,
        "",
        None,
        generate_text(2, 2_000) * 100,
        generate_text(1, 50),
        "",
    ]
    expected = list(
        map(make_tiktoken_encoder(vocabulary), (text or "" for text in texts))
    )
    assert encode_texts(pa.array(texts), vocabulary, CLASSES).to_pylist() == expected
    assert count_tokens(pa.array(texts), vocabulary, CLASSES).tolist() == list(
        map(len, expected)
    )


def test_splitting_matches_tiktoken_across_unicode_versions(vocabulary):
    # A contraction is a separate piece after a letter or a number, but not after an unassigned code point.
    code_points = [*range(0x80, 0xD800, 7), *range(0xE000, 0x34000, 7)]
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}'t" for code_point in code_points]
    assert encode_texts(pa.array(texts), vocabulary, CLASSES).to_pylist() == [
        *map(make_tiktoken_encoder(vocabulary), texts)
    ]


@pytest.mark.parametrize("unknown", [-1, 60_000, None])
def test_decoding_unknown_id_raises_index_error(vocabulary, unknown):
    with pytest.raises(IndexError):
        decode_ids(pa.array([1, unknown]), vocabulary)


def test_token_round_trip_digests_match_tiktoken(spark, supplied, vocabulary):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(vocabulary)
    encoded = [
        (doc_id, encode(text), text)
        for doc_id, text in load_supplied_rows(spark, supplied)
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(
        collect_sorted_rows(queries.token_round_trip(spark, supplied)), expected
    )


def test_chunk_boundary_in_short_word_is_repaired_in_one_pass(vocabulary, monkeypatch):
    window_sizes = []
    original_merge = vocabulary.merge

    def merge_spy(data, starts, ends):
        window_sizes.append(int((ends - starts).max()))
        return original_merge(data, starts, ends)

    monkeypatch.setattr(vocabulary, "merge", merge_spy)
    words = ["zzthezqx", "qxtionzq", "zqxingqz"]
    expected = list(map(make_tiktoken_encoder(vocabulary), words))
    assert encode_texts(pa.array(words), vocabulary, CLASSES).to_pylist() == expected
    assert window_sizes == [2, 4, 8]


def test_piece_is_encoded_once_across_batches_with_shared_cache(
    vocabulary, monkeypatch
):
    encoded_pieces = []
    original_encode_pieces = bpe.encode_pieces
    cache = bpe.PieceCache()

    def encode_spy(pieces, vocabulary):
        encoded_pieces.extend(pieces.to_pylist())
        return original_encode_pieces(pieces, vocabulary)

    monkeypatch.setattr(bpe, "encode_pieces", encode_spy)
    encode = make_tiktoken_encoder(vocabulary)
    for text in (
        generate_text(1, 500),
        generate_text(2, 500),
        "",
        generate_text(1, 500),
    ):
        assert count_tokens(pa.array([text]), vocabulary, CLASSES, cache).tolist() == [
            len(encode(text))
        ]
    assert len(encoded_pieces) == len(set(encoded_pieces)) > 0


@pytest.mark.parametrize("max_bytes", [0, 2_000])
def test_token_counts_are_correct_when_cache_is_full(vocabulary, max_bytes):
    encode = make_tiktoken_encoder(vocabulary)
    cache = bpe.PieceCache(max_bytes)
    for text in (generate_text(seed % 3, 500) for seed in range(6)):
        assert count_tokens(pa.array([text]), vocabulary, CLASSES, cache).tolist() == [
            len(encode(text))
        ]
