"""Tests that BPE encoding and decoding match the `tokenizers` library."""

from __future__ import annotations

import os
import unicodedata
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import bpe, jobs
from millrace.llm.batches import pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns
from tests.support import collect_by_key, collect_rows, session_options

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "a",
    "aa",
    "the",
    "'s",
    "'",
    "é",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join)))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_unicode_pre_tokenization_matches_reference_tokenizer(vocabulary, library):
    # Include unassigned code points, because later Unicode versions assign some of them as letters.
    characters = [
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) != "Cs"
    ]
    for start in range(0, len(characters), 4096):
        text = "".join(f"a{char}1{char}!" for char in characters[start : start + 4096])
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [
            word.span() for word in vocabulary.word_pattern.finditer(text)
        ] == expected


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_edge_case_texts_round_trip(spark, vocabulary, library, large_types):
    with session_options(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_types}
    ):
        encoded = documents(spark, EDGE_CASE_TEXTS).withColumn(
            "ids", bpe.encode("text", vocabulary)
        )
        actual = collect_by_key(
            encoded.withColumn("back", bpe.decode("ids", vocabulary)),
            "doc_id",
            "ids",
            "back",
        )
    assert actual == {
        doc_id: (library.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_decoding_invalid_sequences_matches_reference_tokenizer(
    spark, vocabulary, library
):
    rng = Random(0)
    sequences = [
        [rng.choice([rng.randrange(256), 50_256, 99_999]) for _ in range(20)]
        for _ in range(50)
    ]
    df = table(
        spark,
        list(enumerate([*sequences, None, [None, -5, 64]])),
        "n int, ids array<int>",
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]
    assert collect_by_key(
        df.withColumn("text", bpe.decode("ids", vocabulary)), "n", "text"
    ) == dict(enumerate(expected))


def test_token_digests_match_reference_tokenizer(spark, sample, library):
    expected = {}
    for doc_id, text in collect_by_key(
        jobs.read_corpus_table(spark, sample, "documents"), "doc_id", "text"
    ).items():
        ids = library.encode(text or "").ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        )
        expected[doc_id] = (len(ids), *digests)
    assert (
        collect_by_key(
            jobs.token_digests(spark, sample),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_handles_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    df = add_conflicting_columns(
        documents(spark, ["one two"] * 3, ids=[1, 1, None]), "coded", "ids", "n_tokens"
    )
    df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(
        jobs.token_digests(spark, str(tmp_path)), "doc_id", "n_tokens"
    ) == [(1, 2), (1, 2), (None, 2)]


def test_empty_table(spark, vocabulary):
    assert (
        documents(spark, []).select(bpe.encode_and_decode("text", vocabulary)).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_chunking_respects_max_bytes_and_preserves_values():
    texts = ["a" * 10] * 40 + ["b" * 500] + ["c"] * 9
    chunks = list(pieces(pa.array(texts), max_bytes=100))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)
