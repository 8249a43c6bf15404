import base64
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm import queries
from rooftree.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_tokens,
    encode_texts,
)
from tests.llm.brute_force import sha256
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_in_order,
    make_edge_case_rows,
    read_document_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　.,!'\"。é日🙂7",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(
    "".join
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def rank_file():
    return queries.vocabulary_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def encode_whole(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def eager_codec(spark, rank_file):
    """Return a codec that splits text into chunks at every safe boundary."""
    return BytePairCodec.from_rank_file(spark, rank_file, chunk_chars=1)


def test_token_round_trip_matches_unchunked_tiktoken(spark, small_dir, encode_whole):
    expected = [
        (len(ids := encode_whole(text)), sha256(" ".join(map(str, ids))), sha256(text))
        for _, text, _ in read_document_rows(small_dir)
    ]
    result = queries.token_round_trip(spark, small_dir)
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trips_edge_case_and_empty_tables(spark, codec, encode_whole, rows):
    result = decode_tokens(encode_texts(documents(spark, rows), codec), codec)
    for row, (_, text) in zip(collect_in_order(result, len(rows)), rows):
        assert (row.token_ids, row.decoded) == (
            encode_whole(text or ""),
            (text or "").encode(),
        )


@settings(deadline=None, max_examples=500)
@given(text=TEXT_STRATEGY)
def test_chunking_at_safe_boundaries_preserves_token_ids(
    eager_codec, encode_whole, text
):
    assert eager_codec.encode(text).tolist() == encode_whole(text)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_many_matches_tokenizers_library(codec, library_ids, texts):
    actual = codec.encode_many([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == list(map(library_ids, texts))


@pytest.mark.parametrize("end", ["", "x", " x", "\nx"])
def test_long_whitespace_run_matches_tiktoken(eager_codec, encode_whole, end):
    text = "a" + "\n" * 5001 + end
    assert eager_codec.encode(text).tolist() == encode_whole(text)


def test_round_trips_whitespace_run_exceeding_tiktoken_limit(codec):
    text = " " * 2_000_000 + "x"
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, codec):
    partial_char_ids = codec.encode("🙂").tolist()[:1]
    id_arrays = [partial_char_ids, [], None, [1, None], [10**6], [-1]]
    df = spark.createDataFrame([(ids,) for ids in id_arrays], "token_ids array<int>")
    first, *others = [row.decoded for row in decode_tokens(df, codec).collect()]
    assert "🙂".encode().startswith(first) and 0 < len(first) < 4
    assert others == [b"", None, None, None, None]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_tokenizer_file(
            spark, queries.vocabulary_path("word_bpe_49k.json")
        )
