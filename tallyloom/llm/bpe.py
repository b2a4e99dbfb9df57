"""Byte-level BPE encoding and decoding, applied per row without a shuffle."""

import base64
import os
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.merge_tree import MergeRules, merge_pieces
from tallyloom.llm.ragged import (
    as_bytes,
    to_binary_array,
    iter_bounded_slices,
    flatten_bytes,
    sizes_to_offsets,
    release_memory,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern: tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fast path: most words are a single pre-token, which Arrow can detect without calling Python.
_SINGLE_PRETOKEN_PATTERN = r"^ ?\p{L}+$"

ID_BYTES = 4
BATCH_BYTES = 1 << 20
# Each task caches the token ids of this many short words; others are re-encoded when they recur.
MAX_CACHED_WORDS = 100_000
MAX_CACHED_WORD_BYTES = 32


class Vocabulary:
    """A BPE vocabulary in which a token's rank is its id. Every single byte must have a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_id) + 1
        self.tokens = pa.array(
            map(tokens_by_id.get, range(self.size)), pa.large_binary()
        )
        self.rules = MergeRules(ranks)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a local file of Base64 tokens and ranks, by default from ``$TOKENIZER_DIR``."""
        ranks_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        entries = (
            line.split()
            for line in ranks_file.read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def packed_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's packed ids by vocabulary lookup, falling back to BPE merges."""
        merged_ids = to_binary_array(
            *merge_pieces(self.rules, *flatten_bytes(pretokens))
        )
        vocab_ids = pc.index_in(pretokens, self.tokens)
        packed_vocab_ids = to_binary_array(
            vocab_ids.fill_null(0).to_numpy(), np.arange(len(pretokens) + 1)
        )
        return pc.if_else(vocab_ids.is_valid(), packed_vocab_ids, merged_ids)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Add a column of token ids for each full text. Special tokens are not added or recognised.

    The ids are an ``array<int>``, or a binary of little-endian 32-bit integers if ``packed``.
    Null or empty text produces no ids. Pairs of equal rank merge left to right. All rows and
    columns are preserved, including duplicate rows; an existing ``output_col`` is overwritten.
    """

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for ids, offsets in encoder.encode(texts):
                if packed:
                    yield to_binary_array(ids, offsets).cast(pa.binary())
                else:
                    yield pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    return docs.withColumn(output_col, _apply_once(encode_batches, text_col))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode token ids, in array or packed form, into a binary column.

    Null input decodes to empty bytes. A row containing a null id, an unknown id or a truncated
    packed id decodes to null. All rows and columns are preserved; an existing ``output_col`` is
    overwritten.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, offsets = _flatten_token_ids(batch)
            for row_slice in iter_bounded_slices(offsets, BATCH_BYTES // ID_BYTES):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                yield _decode_token_ids(
                    tokens, ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
            release_memory()

    return docs.withColumn(output_col, _apply_once(decode_batches, ids_col))


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as in :func:`encode`, and ``round_trip_ok``: whether they decode to the text.

    Both steps run in one Python worker to avoid transferring the ids or bytes to the JVM twice.
    """
    fields = ["token_ids", "round_trip_ok"]

    @F.arrow_udf("token_ids array<int>, round_trip_ok boolean")
    def encode_and_verify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for ids, offsets in encoder.encode(texts):
                decoded = _decode_token_ids(vocabulary.tokens, ids, offsets)
                expected = texts[: len(decoded)]
                texts = texts[len(decoded) :]
                id_lists = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
                yield pa.StructArray.from_arrays(
                    [id_lists, pc.equal(decoded, as_bytes(expected))], fields
                )

    verified = docs.withColumn(
        fields[0], _apply_once(encode_and_verify_batches, text_col)
    )
    return verified.withColumns({name: F.col(fields[0])[name] for name in fields})


class Encoder:
    """A per-task BPE encoder that deduplicates and caches words to avoid repeating merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token ids and row offsets for each successive slice of the texts."""
        texts = as_bytes(texts)
        for row_slice in iter_bounded_slices(flatten_bytes(texts)[1], BATCH_BYTES):
            data, offsets = flatten_bytes(texts[row_slice])
            word_offsets = _find_word_boundaries(data, offsets)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            ids, id_offsets = flatten_bytes(
                self._packed_ids(words.dictionary).take(words.indices)
            )
            yield ids.view("<u4"), id_offsets[
                np.searchsorted(word_offsets, offsets)
            ] // ID_BYTES
        release_memory()

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._known_words)
        new_words = words.filter(cache_indices.is_null())
        new_ids = self._merge(new_words)
        packed = pc.replace_with_mask(
            self._known_ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        if len(self._known_words) < MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), MAX_CACHED_WORD_BYTES
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_cacheable)]
            )
        return packed

    def _merge(self, words: pa.Array) -> pa.Array:
        """Split words into pre-tokens and apply BPE merges to each."""
        is_single_pretoken = pc.match_substring_regex(
            words.view(pa.large_string()), _SINGLE_PRETOKEN_PATTERN
        )
        split_indices = np.flatnonzero(
            ~is_single_pretoken.to_numpy(zero_copy_only=False)
        )
        words_to_split = words.take(split_indices).to_numpy(zero_copy_only=False)
        splits = [self._split(word.decode(errors="replace")) for word in words_to_split]
        n_pretokens = np.ones(len(words), np.int64)
        n_pretokens[split_indices] = list(map(len, splits))
        word_indices = np.repeat(np.arange(len(words)), n_pretokens)
        parts = pa.array(chain.from_iterable(splits), pa.large_binary())
        pretokens = pc.replace_with_mask(
            words.take(word_indices),
            pc.invert(is_single_pretoken).take(word_indices),
            parts,
        )
        dict_array = pretokens.dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._vocabulary.packed_ids(dict_array.dictionary).take(dict_array.indices)
        )
        return to_binary_array(ids, id_offsets[sizes_to_offsets(n_pretokens)])


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the split pattern always starts a match, regardless of earlier text.

    These are the start of each text, every space or line feed before a visible character, and
    ASCII symbols or digits that follow an ASCII letter.
    """
    next_bytes = data[1:]
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    is_visible = (
        (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    lowercase = data[:-1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(next_bytes)] = (
        (data[:-1] == 0x20) | (data[:-1] == 0x0A)
    ) & is_visible
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (
        (lowercase >= ord("a")) & (lowercase <= ord("z")) & (next_bytes < ord("A"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten_token_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and row offsets. Null ids and malformed packed rows become -1."""
    if pa.types.is_list(rows.type):
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        return rows.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
    packed = as_bytes(rows)
    has_valid_length = np.diff(flatten_bytes(packed)[1]) % ID_BYTES == 0
    if not has_valid_length.all():
        packed = pc.if_else(has_valid_length, packed, b"\xff" * ID_BYTES)
    data, offsets = flatten_bytes(packed)
    return data.view("<i4"), offsets // ID_BYTES


def _decode_token_ids(
    tokens: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, token_offsets = flatten_bytes(token_bytes)
    texts = to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
    if not token_bytes.null_count:
        return texts
    n_unknown = np.diff(
        sizes_to_offsets(token_bytes.is_null().to_numpy(zero_copy_only=False))[offsets]
    )
    return texts.take(pa.array(np.arange(len(texts)), mask=n_unknown > 0))


def _apply_once(udf, column: str) -> Column:
    """Apply an expensive UDF as nondeterministic so that Spark won't inline it at every use."""
    return udf.asNondeterministic()(column)
