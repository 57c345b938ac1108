"""Encode texts as token ids with the ``tokenizers`` library.

A tokenizer spends most of its time on words it has already seen. A byte-level BPE tokenizer never
merges across certain boundaries, such as the space before a word, so texts are split there and only
distinct, uncached pieces are encoded. The ids are identical to those from encoding the whole text.
Other kinds of tokenizer receive the texts unsplit.
"""

import json
import os
import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh3_64_intdigest

from quotemill.llm.tasks import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    iter_chunk_slices,
    ship_package,
    flatten_texts,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_BYTES = 4 << 20
# A worker clears its cache of encoded pieces once the cache exceeds this size.
MEMORY_BYTES = 48 << 20

_BLANK = 1
_BREAK = 2
_VISIBLE = 4
_LETTER = 8
_MARK = 16
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _build_byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    classes[[*range(0x21, 0x7F), *range(0xC2, 0xF5)]] = _VISIBLE
    classes[list(_UNICODE_SPACE_LEAD_BYTES)] = 0
    classes[list(string.ascii_letters.encode())] |= _LETTER
    classes[list(string.punctuation.encode())] |= _MARK
    classes[ord(" ")], classes[ord("\n")] = _BLANK, _BLANK | _BREAK
    return classes


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself, or the next unused one from U+0100."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (char for char in alphabet if ord(char) > 0xFF)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


_BYTE_CLASSES = _build_byte_classes()
_BYTE_ALPHABET = _build_byte_alphabet()
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def resolve_tokenizer_path(directory: str | None = None) -> str:
    """Return the default tokenizer's path in ``directory``, falling back to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


class TextEncoder:
    """Encodes batches of texts. Special token strings in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, with ``end_id`` after each text."""
        data, offsets = flatten_texts(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[:-1] = _find_pretoken_boundaries(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = flatten_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        offsets = piece_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._pieces = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        # Sorted piece hashes and their cache indices. A max-value sentinel keeps lookups in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces))
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(pieces), np.int32)
        cache_indices[order] = self._places[slots]
        is_miss = pc.not_equal(
            self._pieces.take(cache_indices), unique_pieces
        ).to_numpy(zero_copy_only=False)
        misses = order[is_miss[order]]
        slots = slots[is_miss[order]]
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots, hashes[misses])
        self._places = np.insert(self._places, slots, cache_indices[misses])
        self._pieces = pa.concat_arrays([self._pieces, unique_pieces.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(pieces[misses])])
        return self._ids.take(cache_indices)

    def _encode_each(self, pieces: Iterable[bytes]) -> pa.Array:
        tokenizer = self._tokenizer
        ids = array("i")
        offsets = [0]
        tokenize_word = tokenizer.model.tokenize
        for piece in pieces:
            text = piece.decode()
            if self._may_cut and _SINGLE_WORD_PATTERN.fullmatch(text):
                # A single word needs no pre-tokenization, so apply the BPE merges directly.
                ids.extend(
                    [
                        token.id
                        for token in tokenize_word(
                            charmap_decode(piece, None, _BYTE_ALPHABET)[0]
                        )
                    ]
                )
            else:
                ids.extend(tokenizer.encode(text, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return to_list_array(np.asarray(ids), np.array(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast a :class:`TextEncoder`, so that executors do not need the tokenizer file."""
    ship_package(spark)
    encoder = TextEncoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    return spark.sparkContext.broadcast(encoder)


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` in input order. Null or empty text yields only ``end_id``."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                ids = to_list_array(*encoder.value.encode(batch["text"][chunk_slice]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk_slice], "ids": ids}
                )

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(encode_partition, "doc_id bigint, ids array<int>")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _find_pretoken_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits in any context.

    These are the last space or newline before a visible character, the byte after such a newline,
    and punctuation that follows a letter.
    """
    classes = _BYTE_CLASSES.take(data)
    current_class = classes[:-1]
    next_class = classes[1:]
    is_last_whitespace = (current_class & _BLANK > 0) & (next_class & _VISIBLE > 0)
    # Exclude the last byte of each text, since the next byte belongs to a different text.
    is_last_whitespace[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = is_last_whitespace
    is_boundary[1:] |= is_last_whitespace & (current_class & _BREAK > 0)
    is_boundary[1:] |= (current_class & _LETTER > 0) & (next_class & _MARK > 0)
    return is_boundary
