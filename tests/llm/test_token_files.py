"""Tests for segmented encoding, bit packing and token file round trips."""

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    random_text,
    make_string_array,
    texts_by_id,
)
from tickwarden.llm import encoding, queries
from tickwarden.llm.bit_packing import TokenReader, TokenWriter, bits_for, pack, unpack
from tickwarden.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from tickwarden.session import setting

EDGE_CASE_FRAGMENTS = [
    *"ab Z1.,!'\n\t\x1c\x85\xa0é語😀\u1680\u2003\u2028\u205f\u3000",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return encoding.Encoder(tokenizer.to_str())


def expected_rows(documents, encode):
    start = 0
    for doc_id, text in texts_by_id(documents).items():
        ids = np.array([*encode(text), 0], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_segmented_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(make_string_array(texts), end_id=7)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]] == [
        [*ids_of(text), 7] for text in texts
    ]


def test_cache_eviction_does_not_affect_encoding(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMO_BYTES", 500)
    for text in (random_text(seed, 200, vocabulary=300) for seed in range(5)):
        assert encoder.encode(make_string_array([text]), end_id=0)[0].tolist() == [
            *ids_of(text),
            0,
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "".join(EDGE_CASE_FRAGMENTS) + " The end. Really?"
    ids, _ = encoding.Encoder(word_bpe_tokenizer.to_str()).encode(
        make_string_array([text]), end_id=0
    )
    assert ids.tolist() == [
        *word_bpe_tokenizer.encode(text, add_special_tokens=False).ids,
        0,
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_all_bit_widths_pack_densely_and_support_random_access(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 202), 2**bits - 1
    ).astype("<u4")
    packed = pack(ids, bits)
    expected_int = sum(int(value) << (bits * i) for i, value in enumerate(ids))
    assert packed == expected_int.to_bytes((len(ids) * bits + 7) // 8, "little")
    assert np.array_equal(unpack(packed, bits, len(ids)), ids)

    writer = TokenWriter(file := io.BytesIO(), bits, block_ids=16)
    writer.add(np.array([3, 5]), ids[:50], np.array([0, 7, 50]))
    writer.add(np.array([8]), ids[50:], np.array([0, 153]))
    writer.finish()
    reader = TokenReader(file)
    assert np.array_equal(reader.document(5), ids[7:50])
    for start, end in [(0, 203), (15, 17), (16, 32), (40, 40), (202, 203)]:
        assert np.array_equal(reader.tokens(start, end), ids[start:end])
    with pytest.raises(KeyError):
        reader.document(4)


def test_uses_minimal_bit_width_and_rejects_invalid_input():
    assert [
        bits_for(max_id) for max_id in (0, 1, 2, 31_999, 50_256, 65_535, 65_536)
    ] == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="doesn't fit"):
        pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenReader(io.BytesIO(bytes(100)))


def test_round_trips_edge_case_documents_and_ignores_orphan_files(
    spark, tmp_path, ids_of
):
    documents = [
        *make_edge_case_documents(),
        *((100 - n, random_text(n, n)) for n in range(60)),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        write_token_files(
            make_df(spark, documents), str(tmp_path), end_id=0, tokens_per_file=300
        )
    # Simulate a partial file left behind by an executor lost mid-write.
    Path(tmp_path, "shards", "lost-attempt.tokens").write_bytes(b"half a file")
    assert read_manifest(spark, str(tmp_path)).count() > 8
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), expected_rows(documents, ids_of)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(make_df(spark, documents[:1]), str(tmp_path), end_id=0)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(make_df(spark, []), str(tmp_path), end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_encoding(spark, data_dir, ids_of):
    documents = collect_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(documents, ids_of)
    ]
    assert_rows_equal(queries.bit_packed_tokens(spark, data_dir), expected)
