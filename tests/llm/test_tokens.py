"""Tests for tokenization, ORC token files and sequence packing, checked against whole-text encoding."""

import heapq
import json
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from quotemill.llm import packing, token_files
from quotemill.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aB \n\t\r'.1é×ɏ中😀\x1c\x85\xa0 　",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(resolve_tokenizer_path()).read_text("utf-8"), end_id=7)


def split(token_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_piecewise_encoding_matches_whole_text_encoding(encoder, encode, texts):
    actual = split(*encoder.encode(pa.array(texts, pa.string())))
    assert actual == [[*encode(text), 7] for text in texts]


def test_cache_eviction_does_not_change_encoding(encoder, encode, monkeypatch):
    monkeypatch.setattr("quotemill.llm.tokens.MEMORY_BYTES", 2000)
    for text in (generate_text(seed, 100, "es") for seed in range(5)):
        assert split(*encoder.encode(pa.array([text]))) == [[*encode(text), 7]]


def test_other_tokenizer_configs_fall_back_to_whole_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path()).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    text = "One, two.\nThree"
    expected = Tokenizer.from_str(config).encode(text).ids
    assert split(*TextEncoder(config, 0).encode(pa.array([text]))) == [[*expected, 0]]


def test_token_files_round_trip_in_order_and_support_doc_id_lookup(
    spark, encode, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(seed, 60) for seed in range(4000)),
    ]
    rows = [{"doc_id": 3 * index - 9, "text": text} for index, text in enumerate(texts)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows[::-1]))
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(
        docs_df, path, resolve_tokenizer_path(), 0, stripe_bytes=1 << 16
    )

    token_ids = [[*encode(text), 0] for text in texts]
    files = [orc.ORCFile(file) for file in sorted(Path(path).glob("*.orc"))]
    assert [
        doc_tokens for file in files for doc_tokens in file.read()["ids"].to_pylist()
    ] == token_ids
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }

    start_offsets = accumulate(map(len, token_ids), initial=0)
    assert sorted(token_files.build_token_manifest(spark, path).collect()) == [
        (row["doc_id"], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, start, doc_tokens in zip(rows, start_offsets, token_ids)
    ]
    filtered_df = token_files.read_token_files(spark, path, [30, 31])
    assert filtered_df.collect() == [(30, len(token_ids[13]), token_ids[13])]
    assert "In(doc_id, [30,31])" in get_physical_plan(filtered_df)
    assert "BLOOM_FILTER_UTF8\n  column: 1\n" in read_stripe_footer(
        spark, min(Path(path).glob("*.orc"))
    )


def read_stripe_footer(spark, path: Path) -> str:
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    return reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()


@pytest.mark.parametrize("doc_ids", [[], [None, 5, 5]])
def test_token_files_handle_empty_input_and_duplicate_or_null_ids(
    spark, tmp_path, doc_ids
):
    docs_df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": "a"} for doc_id in doc_ids]
    )
    token_files.write_token_files(
        docs_df, f"{tmp_path}/tokens", resolve_tokenizer_path(), 0
    )
    manifest_df = token_files.build_token_manifest(spark, f"{tmp_path}/tokens").orderBy(
        "start"
    )
    assert [row[:2] for row in manifest_df.collect()] == list(zip(doc_ids, (0, 2, 4)))


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_shortest_pack_first_matches_per_chunk_greedy_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 30
        heapq.heappush(pack_sizes, length + (heapq.heappop(pack_sizes) if fits else 0))
    packs = [
        [length for length, repeats in runs for _ in range(repeats)]
        for runs, count in packing.shortest_pack_first(histogram, 30)
        for _ in range(count)
    ]
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert Counter(length for pack in packs for length in pack) == histogram


def test_sequences_contain_every_token_once_with_little_padding(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, n % 70) for n in range(300)),
        *["same"] * 200,
    ]
    rows = [*enumerate(texts), (8, texts[8]), (8, texts[8]), (None, "no id")]
    docs_df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(docs_df), resolve_tokenizer_path(), 1, capacity=100
    )
    packed_df = packing.pack_chunks(with_conflicting_columns(chunks_df), capacity=100)
    sequences = collect_rows(
        packing.assemble_sequences(packed_df, 9, capacity=100).orderBy("sequence_id")
    )

    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert sum(row["n_tokens"] for row in sequences) > 0.995 * 100 * len(sequences)
    sequence_tokens = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    for token_ids, n_tokens in zip(
        sequence_tokens, (row["n_tokens"] for row in sequences)
    ):
        assert token_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (100 - n_tokens)
        )
    actual = Counter(
        (chunk["doc_id"], chunk["start"], chunk["doc_tokens"])
        + tuple(
            sequence_tokens[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        )
        for chunk in collect_rows(packed_df)
    )
    encoded_docs = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(token_ids), *token_ids[start : start + 100])
        for doc_id, token_ids in encoded_docs
        for start in range(0, len(token_ids), 100)
    )


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    empty_df = packing.tokenize_and_chunk(
        create_documents_df(spark, []), resolve_tokenizer_path(), 1
    )
    assert packing.pack_chunks(empty_df).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_chunks(spark.range(1, 10).toDF("length"), capacity=8)
