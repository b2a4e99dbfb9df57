"""Byte-exact substring deduplication: remove passages that also occur in an earlier document.

Corpus suffixes are sharded by minimizer, the k-mer with the smallest hash in their first
``min_bytes`` bytes. Suffixes sharing that prefix therefore go to the same shard, and adjacent
suffixes are usually shuffled together as one excerpt. Minimizers are counted first, since a suffix
with a unique minimizer cannot have a match. Each shard then inserts its documents, in batches
ordered by id, into a multi-level suffix array index (:mod:`tallyloom.llm.suffix_levels`).
Hashes are only used to route suffixes; every match is verified by comparing bytes.

:mod:`tallyloom.llm.passage_index` persists such an index across runs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyloom.llm.blocks import (
    Block,
    BlockedCorpus,
    get_count_bit_lengths,
    assign_shards,
)
from tallyloom.llm.minimizers import (
    compute_fingerprints,
    find_minimizer_runs,
    validate_window_length,
)
from tallyloom.llm.ragged import (
    to_binary_array,
    iter_bounded_slices,
    flatten_bytes,
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from tallyloom.llm.suffix_levels import SuffixLevels

BATCH_SUFFIXES = 1 << 16
# To avoid skew, suffixes with a minimizer this frequent are sharded by their full window's hash.
HOT_OCCURRENCES = 1 << 12
EXCERPTS_AT_ONCE = 1 << 17

_MESSAGE_SCHEMA = (
    "block bigint, shard bigint, text binary, n_windows binary, owners binary"
)
RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"""


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs in a document with a smaller id.

    The result has one row per input row: ``doc_id``, the UTF-8 length ``n_bytes``, the maximal
    ``removed`` spans (end-exclusive), and the ``kept`` bytes. A span boundary may split a
    multi-byte character. Other input columns are ignored.

    Matches are computed on the original text and never cross document boundaries. Duplicates
    within one document or between rows with the same id are retained. Null text is treated as
    empty, and null ids sort last. Empty input produces an empty result.
    """
    validate_window_length(min_bytes)
    return remove_corpus_repeats(BlockedCorpus(docs), min_bytes)


def remove_corpus_repeats(
    corpus: BlockedCorpus, min_bytes: int, *index_replies: DataFrame
) -> DataFrame:
    """Remove duplicates within the corpus, plus windows whose starts are in ``index_replies``."""
    build_excerpts = partial(_Excerpts, min_bytes, corpus.n_blocks)
    counts = corpus.count(
        lambda block: find_minimizer_runs(block.data, block.offsets, min_bytes)[2]
    )
    messages = corpus.apply(
        lambda *args: build_excerpts(*args).messages(), _MESSAGE_SCHEMA, counts
    )
    shard_replies = corpus.answer(messages, partial(_scan_shard, min_bytes))

    def deduplicate_block(
        block: Block,
        block_counts: np.ndarray,
        seen: np.ndarray,
        *index_matches: np.ndarray
    ) -> pa.Table:
        window_starts = build_excerpts(block, block_counts).repeated_windows(seen)
        for starts in index_matches:
            window_starts = np.sort(
                np.concatenate([window_starts, starts.view(np.int64)])
            )
        return _remove_windows(block, window_starts, min_bytes)

    return corpus.apply(
        deduplicate_block, RESULT_SCHEMA, counts, shard_replies, *index_replies
    )


class _Excerpts:
    """A block's excerpts with a non-unique minimizer, deduplicated before the shuffle."""

    def __init__(
        self, length: int, n_shards: int, block: Block, block_counts: np.ndarray
    ):
        self._block = block
        self._starts, self._n_windows, shard_keys = _find_candidate_runs(
            block, block_counts, length
        )
        doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self._owners = doc_ids[
            np.searchsorted(block.offsets, self._starts, "right") - 1
        ]
        encoded = dictionary_encode_spans(
            block.data, self._starts, self._n_windows + length - 1
        )
        self._texts = encoded.dictionary
        self._kinds = encoded.indices.to_numpy()
        self._firsts = np.unique(self._kinds, return_index=True)[1]
        self._shards = assign_shards(shard_keys[self._firsts], n_shards)
        self._sent = np.argsort(self._shards, kind="stable")

    def messages(self) -> pa.Table:
        """Build one message per shard with its distinct excerpts and their minimum document ids."""
        shards = self._shards[self._sent]
        first_indices = self._firsts[self._sent]
        shard_offsets = run_offsets(shards)
        text, text_offsets = flatten_bytes(self._texts.take(self._sent))
        return self._block.message(
            shards[shard_offsets[:-1]],
            text=to_binary_array(text, text_offsets[shard_offsets]),
            n_windows=to_binary_array(
                self._n_windows[first_indices].astype(np.int32), shard_offsets
            ),
            owners=to_binary_array(self._owners[first_indices], shard_offsets),
        )

    def repeated_windows(self, seen_before: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that occur in an earlier document in any block."""
        reply_offsets = np.empty(len(self._sent), np.int64)
        reply_offsets[self._sent] = sizes_to_offsets(
            self._n_windows[self._firsts[self._sent]]
        )[:-1]
        seen_in_shard = seen_before.view(bool)[
            concat_ranges(reply_offsets[self._kinds], self._n_windows)
        ]
        seen_in_block = self._owners > self._owners[self._firsts[self._kinds]]
        return concat_ranges(self._starts, self._n_windows)[
            seen_in_shard | np.repeat(seen_in_block, self._n_windows)
        ]


def _find_candidate_runs(
    block: Block, block_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, window counts and shard keys of runs that may contain duplicates."""
    starts, n_windows, shard_keys = find_minimizer_runs(
        block.data, block.offsets, length
    )
    count_bit_lengths = get_count_bit_lengths(shard_keys, block_counts)
    is_hot = count_bit_lengths >= HOT_OCCURRENCES.bit_length()
    n_parts = np.where(is_hot, n_windows, count_bit_lengths > 1)
    starts = concat_ranges(starts, n_parts)
    shard_keys = np.repeat(shard_keys, n_parts)
    is_split = np.repeat(is_hot, n_parts)
    shard_keys[is_split] = compute_fingerprints(
        sliding_uint64_view(block.data), starts[is_split], length
    )
    return starts, np.where(is_split, 1, np.repeat(n_windows, n_parts)), shard_keys


def dictionary_encode_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Encode possibly overlapping byte spans as an Arrow dictionary array."""
    max_size = int(sizes.max(initial=1))
    windows = sliding_window_view(np.pad(data, (0, max_size)), max_size)
    chunks = []
    for batch_start in range(0, max(len(starts), 1), EXCERPTS_AT_ONCE):
        batch = slice(batch_start, batch_start + EXCERPTS_AT_ONCE)
        packed = windows[starts[batch]][np.arange(max_size) < sizes[batch, None]]
        chunks.append(
            to_binary_array(packed, sizes_to_offsets(sizes[batch])).dictionary_encode()
        )
    return pa.chunked_array(chunks).unify_dictionaries().combine_chunks()


def _scan_shard(length: int, received: pa.Table) -> pa.Array:
    """Flag each excerpt window that also occurs in a document with a smaller id."""
    count_buffer, message_offsets = flatten_bytes(received["n_windows"])
    n_windows = count_buffer.view(np.int32)
    doc_ids = flatten_bytes(received["owners"])[0].view(np.int64)
    excerpts = to_binary_array(
        flatten_bytes(received["text"])[0], sizes_to_offsets(n_windows + length - 1)
    )

    doc_order = np.argsort(doc_ids)
    encoded = excerpts.take(doc_order).dictionary_encode()
    codes = np.empty(len(doc_ids), np.int64)
    codes[doc_order] = encoded.indices.to_numpy()
    first_indices = doc_order[np.unique(codes[doc_order], return_index=True)[1]]
    text, text_offsets = flatten_bytes(encoded.dictionary)
    window_offsets = sizes_to_offsets(n_windows[first_indices])

    index = SuffixLevels(text, length)
    min_id_batches = []
    for batch in iter_bounded_slices(window_offsets, BATCH_SUFFIXES):
        counts = n_windows[first_indices[batch]]
        suffixes = concat_ranges(text_offsets[batch], counts)
        min_id_batches.append(
            index.add(suffixes, np.repeat(doc_ids[first_indices[batch]], counts))
        )
    min_doc_ids = np.concatenate(min_id_batches)[
        concat_ranges(window_offsets[codes], n_windows)
    ]
    seen_before = min_doc_ids < np.repeat(doc_ids, n_windows)
    return to_binary_array(
        seen_before, sizes_to_offsets(n_windows)[message_offsets // n_windows.itemsize]
    )


def _remove_windows(block: Block, window_starts: np.ndarray, length: int) -> pa.Table:
    """Remove windows from the block's documents. ``window_starts`` must be in ascending order."""
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = np.diff(window_starts) > length
    is_boundary[np.searchsorted(window_starts, block.offsets)] = True
    starts = window_starts[is_boundary[:-1]]
    ends = window_starts[is_boundary[1:]] + length
    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    kept_bytes = np.delete(block.data, concat_ranges(starts, ends - starts))
    kept_offsets = block.offsets - sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
        }
    )
