"""Tests for token counts against full-text encoding with the tokenizer libraries."""

import json
import random
import sys
from collections import Counter
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from popstrata.llm import pre_tokens, queries
from popstrata.llm.pre_tokens import PreTokenizer, read_tokenizer_definition
from popstrata.llm.token_counts import count_tokens, build_piece_table
from tests.comparison import assert_rows
from tests.llm.corpora import corpus, make_edge_case_documents, read_rows, write_corpus

SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def compute_reference_counts(
    rows: list[tuple], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[tuple]:
    definition = read_tokenizer_definition(tokenizer_file)
    texts = [row[1] or "" for row in rows]
    if tokenizer_file == SENTENCEPIECE_FILE:
        counts = map(len, SentencePieceProcessor(model_proto=definition).encode(texts))
    else:
        tokenizer = Tokenizer.from_str(definition)
        counts = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
    return [
        (row[0], len(text.encode()), count)
        for row, text, count in zip(rows, texts, counts)
    ]


def compute_token_totals(rows: list[tuple], tokenizer_file: str) -> list[int]:
    pre_tokenizer = PreTokenizer.load(read_tokenizer_definition(tokenizer_file))
    totals = [0] * len(rows)
    for vocabulary, text_indices, codes, counts in pre_tokenizer.frequencies(
        text for _, text in rows
    ):
        n_pieces = list(map(pre_tokenizer.n_pieces, vocabulary.to_pylist()))
        for text_index, code, count in zip(text_indices, codes, counts):
            totals[text_index] += n_pieces[code] * count
    return totals


def make_fuzz_documents(n_rows: int) -> list[tuple]:
    rng = random.Random(6)
    parts = [
        "the",
        "Été",
        "e\u0301",
        "'s",
        "'LL",
        "'",
        "12",
        "٣",
        "²",
        "!?",
        "별빛",
        "🌟",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
    ]
    parts += [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u3000",
        "<|endoftext|>",
        "<|endof",
        "\U00010d50",
        "\U000323b0",
    ]
    parts += [
        "'",
        "'",
        "s",
        "t",
        "r",
        "e",
        "v",
        "m",
        "l",
        "d",
        "\u2581",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ]
    return [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(25))))
        for doc_id in range(n_rows)
    ]


@pytest.mark.parametrize(
    "file", [queries.TOKENIZER_FILE, "word_bpe_49k.json", SENTENCEPIECE_FILE]
)
@pytest.mark.parametrize("portion_chars", [3, 10_000])
def test_token_totals_match_reference_regardless_of_chunk_size(
    monkeypatch, file, portion_chars
):
    monkeypatch.setattr(pre_tokens, "_PORTION_CHARS", portion_chars)
    rows = make_fuzz_documents(2000)
    assert compute_token_totals(rows, file) == [
        count for _, _, count in compute_reference_counts(rows, file)
    ]


def test_pre_tokenization_matches_library():
    definition = read_tokenizer_definition(queries.TOKENIZER_FILE)
    codes = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, 0x34000, 13),
        sys.maxunicode,
    ]
    texts = [chr(code).join(["the", "'s 1", "'s!", "'s  ", " a"]) for code in codes]
    texts += [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("l'd \n1!", repeat=length)
    ]
    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
    expected = Counter(
        (index, text[start:end])
        for index, text in enumerate(texts)
        for _, (start, end) in split(text)
    )
    ((vocabulary, text_indices, codes, counts),) = PreTokenizer.load(
        definition
    ).frequencies(texts)
    assert (
        dict(zip(zip(text_indices, vocabulary.take(codes).to_pylist()), counts))
        == expected
    )


@pytest.mark.parametrize("max_common", [0, 40, 100_000])
def test_counts_are_independent_of_join_tier(spark, cluster_like, max_common):
    rows = make_edge_case_documents() + make_fuzz_documents(100)
    counts_df = count_tokens(
        corpus(spark, rows), queries.TOKENIZER_FILE, max_common=max_common
    )
    assert_rows(counts_df.drop("text_hash"), compute_reference_counts(rows))


def test_sentencepiece_counts_match_reference_on_edge_cases(spark):
    rows = make_edge_case_documents() + make_fuzz_documents(100)
    counts_df = count_tokens(corpus(spark, rows), SENTENCEPIECE_FILE, max_common=40)
    assert_rows(
        counts_df.drop("text_hash"), compute_reference_counts(rows, SENTENCEPIECE_FILE)
    )


def test_piece_table_has_one_row_per_distinct_pre_token(spark):
    definition = spark.sparkContext.broadcast(
        read_tokenizer_definition(queries.TOKENIZER_FILE)
    )
    pieces_df = build_piece_table(
        corpus(spark, [(1, "a the the zqxj"), (2, "a the"), (3, "a")]), definition
    )
    assert_rows(
        pieces_df,
        [
            ("a", 3, 1),
            (" the", 2, 1),
            (" zqxj", 1, compute_reference_counts([(0, " zqxj")])[0][2]),
        ],
    )


def test_query_matches_reference_on_sample_data(spark, small_dir):
    expected = [
        (*row, row[2] > 1024)
        for row in compute_reference_counts(read_rows(small_dir, "documents"))
    ]
    assert_rows(queries.tokens_per_document(spark, small_dir), expected)


def test_query_handles_empty_table(spark, tmp_path):
    assert_rows(queries.tokens_per_document(spark, write_corpus(tmp_path)), [])


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="pre-tokenizer"):
        PreTokenizer.load(
            json.dumps(
                json.loads(read_tokenizer_definition(queries.TOKENIZER_FILE))
                | {"pre_tokenizer": None}
            )
        )


def test_rejects_sentencepiece_model_with_multiword_piece():
    def encode_proto_field_1(payload: bytes) -> bytes:
        return bytes([0x0A, len(payload)]) + payload

    multiword_piece = encode_proto_field_1(encode_proto_field_1("of\u2581the".encode()))
    with pytest.raises(ValueError, match="end of a word"):
        PreTokenizer.load(
            read_tokenizer_definition(SENTENCEPIECE_FILE) + multiword_piece
        )
