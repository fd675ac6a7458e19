"""Test that token counting, encoding and decoding match the tokenizers library."""

import json
import random
import string
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seamline.llm import bpe, merging, queries, ragged
from seamline.llm.merging import TOKEN_ID, Merges
from seamline.llm.ragged import Ragged
from seamline.llm.token_counts import count_tokens
from seamline.llm.transducer import Transducer
from seamline.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    count_shuffles,
    read_table_rows,
    make_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows_equal, frame

FRAGMENTS = [*"'stdm \n\t Aa1.é́Σİ", "re", "ll", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)
RUNS = st.builds(
    str.__mul__,
    st.sampled_from([*"aelost-=é中", "ab", "the", "ing", "tion"]),
    st.integers(1, 24),
)
LONG_WORDS = st.lists(RUNS, max_size=12).map("".join)


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_token_ids_match_reference(vocabulary, tokenizer, texts):
    pretokens = vocabulary.pretokenize(
        Ragged.of_bytes([text.encode() for text in texts])
    )
    ids = pretokens.texts.expand(
        vocabulary.with_specials(vocabulary.merged(pretokens.spellings))
    )
    assert [row.tolist() for row in ids] == [
        get_reference_token_ids(tokenizer, text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6))
def test_token_ids_match_reference_for_any_batch(either_vocabulary, texts):
    assert_token_ids_match_reference(*either_vocabulary, texts)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(LONG_WORDS | TEXTS, max_size=4), st.integers(2, 8), st.integers(0, 8))
def test_long_words_match_reference_at_any_split_point(
    either_vocabulary, texts, context_symbols, extra_symbols
):
    with patch.multiple(
        merging,
        CONTEXT_SYMBOLS=context_symbols,
        PART_SYMBOLS=context_symbols + extra_symbols,
    ):
        assert_token_ids_match_reference(*either_vocabulary, texts)


def test_merge_passes_are_bounded_for_text_without_spaces(either_vocabulary):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    with patch.object(
        merging, "_leftmost_first", wraps=merging._leftmost_first
    ) as merge_pass_spy:
        assert_token_ids_match_reference(*either_vocabulary, [letters])
    assert merge_pass_spy.call_count < 300


def test_overlapping_pairs_merge_left_to_right():
    merges = Merges.of([(0, 0, 1), (1, 0, 2)])
    merged = merges.apply(
        Ragged.of_rows([[0] * length for length in range(6)], TOKEN_ID)
    )
    assert [row.tolist() for row in merged] == [[], [0], [1], [2], [1, 1], [1, 2]]


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="ranks before"):
        Merges.of([(1, 0, 2), (0, 0, 1)])
    tokenizer_config = json.loads(
        Path(tokenizer_file(queries.BYTE_VOCABULARY)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Vocabulary.load(str(tmp_path / "other.json"))


def test_chunking_does_not_split_rows(monkeypatch):
    monkeypatch.setattr(ragged, "CHUNK_BYTES", 4)
    rows = [b"", b"abc", b"defghijklmn", b"", b"o", b""]
    chunks = [chunk.to_bytes() for chunk in Ragged.of_bytes(rows).chunks()]
    assert len(chunks) > 1 and sum(chunks, []) == rows


def test_count_tokens_handles_edge_cases_and_duplicate_ids(either_vocabulary):
    vocabulary, tokenizer = either_vocabulary
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one two"), (3, "one")]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_with_ids(rows)), vocabulary, limit=1
    )
    token_counts = [len(get_reference_token_ids(tokenizer, text)) for _, text in rows]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 1)
        for (doc_id, text), n in zip(rows, token_counts)
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert count_shuffles(counts_df) == 0


def test_count_and_round_trip_for_text_exceeding_chunk_size(vocabulary, tokenizer):
    line = f" {make_text(1, 500)}.\n-"
    docs_df = make_documents(["short", line * 1200, "short"])
    assert len(line) * 1200 > ragged.CHUNK_BYTES
    decoded_df = bpe.decode(
        bpe.encode(count_tokens(docs_df, vocabulary), vocabulary), vocabulary
    )
    token_count = 1200 * len(get_reference_token_ids(tokenizer, line))
    expected = [(1, 1, True), (1, 1, True), (token_count, token_count, True)]
    assert_rows_equal(
        decoded_df.selectExpr("n_tokens", "size(ids)", "decoded = text"), expected
    )


def test_transducer_shares_suffixes_and_round_trips_through_file(tmp_path):
    lexicon = {b"walking": [1, 9], b"talking": [2, 9], b"walk": [1], b"talk": [2]}
    transducer = Transducer.compile(lexicon)
    assert transducer.states == len("walking") + 2
    (tmp_path / "lexicon").write_bytes(transducer.to_bytes())
    words = [b"talking", b"walki", b"walk", b"walkings", b"", b"\xff", b"walking"]
    in_lexicon, ids = Transducer.mapped(str(tmp_path / "lexicon")).translate(
        Ragged.of_bytes(words)
    )
    assert in_lexicon.tolist() == [word in lexicon for word in words]
    assert [row.tolist() for row in ids] == [lexicon.get(word, []) for word in words]


def test_lexicon_contains_most_frequent_words(vocabulary):
    docs_df = make_documents(
        [" often" * 9, " sometimes" * 3, " sometimes rarely rarely once"]
    )
    words = Ragged.of_bytes([b" often", b" sometimes", b" rarely", b" once"])
    in_lexicon, _ = (
        bpe.compile_lexicon(docs_df, vocabulary, most_words=2).open().translate(words)
    )
    assert in_lexicon.tolist() == [True, True, False, False]


@pytest.mark.parametrize(
    "compiled_from",
    [EDGE_CASE_TEXTS * 2, []],
    ids=["all words listed", "empty lexicon"],
)
def test_round_trip_handles_edge_cases_and_duplicate_ids(
    vocabulary, tokenizer, compiled_from
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one two"), (3, "one")]
    lexicon = bpe.compile_lexicon(make_documents(compiled_from), vocabulary)
    decoded_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(make_documents_with_ids(rows)), vocabulary, lexicon
        ),
        vocabulary,
    )
    expected = [
        (doc_id, get_reference_token_ids(tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(decoded_df.select("doc_id", "ids", "decoded"), expected)


def test_decode_matches_reference_on_truncated_and_invalid_ids(vocabulary, tokenizer):
    truncated_ids = get_reference_token_ids(tokenizer, "a😀")[:-1]
    ids_df = frame(
        [(0, truncated_ids), (1, None), (2, [None, 64, 999_999, -1, 65])],
        "n int, ids array<int>",
    )
    expected = [
        (0, tokenizer.decode(truncated_ids, skip_special_tokens=False)),
        (1, ""),
        (2, "ab"),
    ]
    assert_rows_equal(bpe.decode(ids_df, vocabulary).drop("ids"), expected)


def test_empty_tables(vocabulary):
    assert count_tokens(make_documents([]), vocabulary).collect() == []
    assert (
        bpe.decode(bpe.encode(make_documents([]), vocabulary), vocabulary).collect()
        == []
    )


def test_token_count_query_on_sample_data(spark, sample_data):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))
    rows_with_counts = [
        (row, len(get_reference_token_ids(tokenizer, row["text"])))
        for row in read_table_rows(sample_data, "documents")
    ]
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), n, n > 2048)
        for row, n in rows_with_counts
    ]
    assert_rows_equal(queries.document_token_counts(spark, sample_data), expected)


def test_round_trip_query_on_sample_data(spark, sample_data, tokenizer):
    expected = []
    for row in read_table_rows(sample_data, "documents"):
        ids = get_reference_token_ids(tokenizer, row["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(np.array(ids, TOKEN_ID)).hexdigest(),
            sha256(decoded).hexdigest(),
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.encoding_round_trip(spark, sample_data), expected)
