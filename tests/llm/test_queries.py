"""Tests for each query on the sample corpus, checked against a SQL or Python reference."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.cli import discover_commands, main, build_module_parser
from quotemill.llm import pii, queries, statements
from tests.llm.corpus import words_of
from tests.llm.test_pii import REFERENCE_PATTERNS
from tests.llm.test_repeats import brute_force_repeats, brute_force_passages
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def corpus(sample_dir) -> list[dict]:
    """Return the sample documents with some text, lang and source values set to null."""
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    for row, column in zip(rows[::41], cycle(["text", "lang", "source"])):
        row[column] = None
    return rows


@pytest.fixture(scope="module")
def data_dir(sample_dir, corpus, tmp_path_factory) -> str:
    """Write the corpus and noisy copies of the sample embeddings to a temporary directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(corpus), corpus_dir / "documents.parquet")
    vectors = np.stack(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_numpy()
    )
    noise = np.random.default_rng(0).normal(
        0, 0.23 * vectors.std(), (3, *vectors.shape)
    )
    vectors = list(np.vstack(vectors + noise).astype(np.float32))
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(table, corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Yield a lookup of each query's rows, sorted by ID. Queries run concurrently, as small jobs mostly wait."""

    def run_query(query) -> list[dict]:
        rows = collect_rows(query(spark.newSession(), data_dir))
        return sorted(rows, key=lambda row: next(iter(row.values())))

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            query: pool.submit(run_query, query)
            for query in discover_commands(queries).values()
        }
        yield lambda query: futures[query].result()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["embeddings", "documents"],
)
def test_connected_components_match_reference_sql(result, data_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
        expected = collect_rows(conn.sql(sql).to_arrow_table())
    assert len({row["component_id"] for row in expected}) < 0.95 * len(expected)
    assert_same_rows(result(query), expected)


def test_repeated_passages(result, corpus):
    texts = [row["text"] for row in corpus]
    repeated_word_counts = [
        sum(end - start for start, end in passages)
        for passages in brute_force_passages(texts, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            n_words,
        )
        for (doc_id, size, spans, retained_bytes), n_words in zip(
            brute_force_repeats(texts, 400), repeated_word_counts
        )
    ]
    assert [
        tuple(row.values()) for row in result(queries.repeated_passages)
    ] == expected


def test_passage_over_50_words_is_reported_even_if_too_short_to_remove(spark, tmp_path):
    words_over_limit = [f"a{n}" for n in range(51)]
    text_at_limit = " ".join(f"b{n}" for n in range(50))
    texts = [
        " ".join(["one", *words_over_limit, "two"]),
        "\n".join(words_over_limit),
        f"one {text_at_limit}",
        f"{text_at_limit} two",
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    rows = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in rows] == [0, 0, 0, 0]
    assert [row.n_repeated_words for row in rows] == [51, 51, 0, 0]


def test_personal_data(result, corpus):
    for actual, row in zip(result(queries.personal_data), corpus, strict=True):
        spans = [
            f"{recogniser.kind}:{match.start()}:{match.end()}"
            for recogniser in pii.BASE_RECOGNISERS
            for match in re.finditer(
                REFERENCE_PATTERNS[recogniser.kind], row["text"] or ""
            )
            if recogniser.confirms(match[0])
        ]
        assert (
            actual["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert actual["spans"].startswith(",".join(spans))
        assert sum(actual[f"n_{kind}"] for kind in pii.BASE_KINDS) == len(spans)
        assert actual["spans"].count("secret") == (row["text"] or "").lower().count(
            'token = "'
        )


def test_source_mix(result, corpus):
    mixed_rows = result(queries.source_mix)
    sampled_sizes = Counter()
    assert [row["size"] for row in mixed_rows] == [
        len(words_of(row["text"])) for row in corpus
    ]
    targets = {row["source"]: row["target"] for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in mixed_rows)
    )
    for row in mixed_rows:
        assert (
            row["taken"] <= 3 * row["size"] and row["target"] <= 3 * row["source_size"]
        )
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        max_doc_size = max(row["size"] for row in mixed_rows if row["source"] == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2


def test_language_predictions(result, corpus):
    is_correct = []
    for actual, row in zip(result(queries.language_predictions), corpus, strict=True):
        assert actual["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert (actual["lang_pred"] == "und") == (row["text"] is None)
        if actual["held_out"] and row["text"] and row["lang"]:
            is_correct.append(actual["lang_pred"] == row["lang"])
    assert np.mean(is_correct) > 0.97


def test_packed_pieces(result, corpus, encode):
    token_ids = [[*encode(row["text"]), 1] for row in corpus]
    sequences = defaultdict(list)
    chunks = result(queries.packed_pieces)
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, token_ids))
    for chunk in chunks:
        chunk_tokens = token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(chunk_tokens, "<u4"))
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert (
            list(accumulate(lengths[:-1], initial=0)) == list(offsets)
            and sum(lengths) <= 2048
        )
    assert sum(map(len, token_ids)) > 0.99 * 2048 * len(sequences)


def test_license_labels(result, corpus):
    labels_by_phrase = {
        "MIT License": "mit",
        "Apache License": "apache-2",
        "CC BY-NC": "cc-by-nc",
    }
    labelled_rows = result(queries.license_labels)
    for actual, row in zip(labelled_rows, corpus, strict=True):
        expected_labels = {
            label
            for phrase, label in labels_by_phrase.items()
            if phrase in (row["text"] or "")
        }
        assert actual["base_labels"] == ",".join(sorted(expected_labels))
        assert (actual["first_word"] is None) == (actual["n_base"] == 0)
    assert {"gpl-3", "all-rights-reserved", *labels_by_phrase.values()} <= {
        row["labels"] for row in labelled_rows
    }


def test_token_export(result, corpus, encode):
    token_ids = [[*encode(row["text"]), 0] for row in corpus]
    assert [tuple(row.values()) for row in result(queries.token_export)] == [
        (doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for doc_id, (doc_tokens, start) in enumerate(
            zip(token_ids, accumulate(map(len, token_ids), initial=0))
        )
    ]


def test_training_sequence_lengths_match_packed_pieces(result):
    sequence_lengths = Counter()
    for chunk in result(queries.packed_pieces):
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert {
        row["sequence_id"]: row["n_tokens"]
        for row in result(queries.training_sequences)
    } == sequence_lengths


def test_cli_saves_query_result(spark, data_dir, result, tmp_path):
    argv = ["document_fingerprints", data_dir, "--save", f"{tmp_path}/saved"]
    main(argv, spark, build_module_parser(queries))
    saved_table = pq.read_table(tmp_path / "saved").sort_by("doc_id")
    assert saved_table.to_pylist() == result(queries.document_fingerprints)
