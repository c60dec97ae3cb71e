"""Test that token files round-trip exactly, using the tokenizers library as the reference."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import TEXTS_SCHEMA, count_rows, prose, table, get_tokenizer_path
from yearbook.errors import StoreError
from yearbook.llm import queries, stream_vbyte, text_encoder
from yearbook.llm.tables import read_table
from yearbook.llm.text_encoder import TextEncoder
from yearbook.llm.token_files import read_token_files, write_token_files

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x1c\x85'.,-<|1é語😀",
    "  ",
    " ",
    "a",
    "word",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def encode_texts(texts, end_id=0):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_stream_vbyte_matches_documented_byte_layout():
    control, data = stream_vbyte.encode(
        np.array([0xFF, 0x100, 0x10000, 0xFFFFFFFF, 0, 0xFFFF, 1, 2])
    )
    assert control.tolist() == [0b11_10_01_00, 0b00_00_01_00]
    assert data.tobytes().hex(" ") == "ff 00 01 00 00 01 ff ff ff ff 00 ff ff 01 02"


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_stream_vbyte_round_trips_uint32_values(groups):
    values = np.array(groups, np.uint32).ravel()
    assert stream_vbyte.decode(*stream_vbyte.encode(values)).tolist() == values.tolist()


@settings(database=None, deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
def test_piecewise_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, lengths = encoder.encode(pa.array(["before", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_cache_is_bounded_and_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(text_encoder, "_CACHE_BYTES", 1000)
    encoder = TextEncoder(get_tokenizer_path())
    texts = [prose(100, seed) for seed in range(5)]
    assert [
        [*encoder.encode(pa.array([text]))[0], 0] for text in texts
    ] == encode_texts(texts)
    assert len(encoder._cache) <= 101


def test_edge_case_documents_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [
        (None, "no name"),
        (-3, None),
        (1, ""),
        (2, "twice!"),
        (2, "twice!"),
        (3, prose(100_000, "long")),
    ]
    rows += [(doc_id, prose(doc_id, doc_id)) for doc_id in range(4, 60)]
    documents_df = table(
        spark, TEXTS_SCHEMA, rows[::-1], clashing=["version", "shard", "start", "ids"]
    ).repartition(3)
    write_token_files(
        documents_df,
        tmp_path / "tokens",
        get_tokenizer_path(),
        end_id=50256,
        shard_documents=15,
    )

    expected = encode_texts([text for _, text in rows], 50256)
    actual = read_token_files(spark, tmp_path / "tokens").orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    offsets = np.cumsum([0, *map(len, expected)])
    assert [row[:3] for row in actual] == list(
        zip((row[0] for row in rows), offsets, map(len, expected))
    )

    token_counts = Counter(token for ids in expected for token in ids)
    vocabulary = np.fromfile(tmp_path / "tokens" / "vocabulary", "<u4")
    assert vocabulary.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    data_files = list((tmp_path / "tokens").glob("*.data"))
    assert (
        len(data_files) == 5
        and sum(path.stat().st_size for path in data_files) < 1.1 * offsets[-1]
    )
    assert not list((tmp_path / "tokens").glob("drafts*"))


def test_skewed_documents_produce_balanced_shards_independent_of_partitioning(
    spark, tmp_path
):
    rows = [
        (doc_id, prose(5000 if doc_id < 40 else 5, doc_id)) for doc_id in range(400)
    ]
    shard_bytes = sum(len(text.encode()) for _, text in rows) // 8 + 1000

    def write_shards(name, documents_df):
        write_token_files(
            documents_df, tmp_path / name, get_tokenizer_path(), shard_bytes=shard_bytes
        )
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("shard-*")
        }

    shard_files = write_shards("first", table(spark, TEXTS_SCHEMA, rows))
    sizes = [
        len(content) for name, content in shard_files.items() if name.endswith(".data")
    ]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)
    assert (
        write_shards("second", table(spark, TEXTS_SCHEMA, rows[::-1]).repartition(5))
        == shard_files
    )
    actual = read_token_files(spark, tmp_path / "first").orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == encode_texts(
        [text for _, text in rows]
    )


def test_empty_input_writes_no_shards_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    write_token_files(table(spark, TEXTS_SCHEMA), tmp_path, get_tokenizer_path())
    assert read_token_files(spark, tmp_path).isEmpty()
    with pytest.raises(StoreError, match="not empty"):
        write_token_files(table(spark, TEXTS_SCHEMA), tmp_path, get_tokenizer_path())


def test_query_matches_reference_tokenization_for_all_sample_documents(spark, data_dir):
    documents = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    expected, offset = {}, 0
    for row, ids in zip(documents, encode_texts([row.text for row in documents])):
        expected[row.doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))] = 1
        offset += len(ids)
    assert count_rows(queries.token_shards(spark, data_dir)) == expected
