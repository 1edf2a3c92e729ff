"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes of
text. This spreads very frequent words across all segments, and neither building nor searching shuffles
any postings. The same index can be reused for any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ordermill.llm.arrays import (
    to_arrow_lists,
    flatten_lists,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    pack_arrays,
    ranges,
    slice_by_weight,
    unpack,
)
from ordermill.llm.documents import select_document_texts
from ordermill.llm.tasks import (
    Columns,
    compute_group_count,
    map_batches,
    map_texts,
    store_bulk,
)
from ordermill.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_arrow_bytes,
    flatten_bytes,
    split_words,
)
from ordermill.sources.storage import Folder, materialize, work_folder

SEGMENT_BYTES = 8 * 2**20
ITEM_BLOCK_BYTES = 16 * 2**20

_CANDIDATES_PER_STEP = 1_000_000
_MATCHES_SCHEMA = "doc_id long, item_id string, start long, end long"


@dataclass(frozen=True)
class PositionalIndex:
    """An index of word positions in a corpus. ``segments`` is the persisted table and can be reloaded later.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        folder: Folder | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Build the index in a new ``folder``, or in temporary storage that lasts until the application ends.

        Null text is treated as empty. Ids and other columns follow the input conventions in :mod:`ordermill.llm`.
        """
        schema = "doc_ids array<long>, word_counts array<long>, postings binary"
        segments_df = map_texts(
            select_document_texts(docs_df), _build_segment, schema, segment_bytes
        )
        return cls(
            store_bulk(
                segments_df,
                folder or work_folder(docs_df.sparkSession, "index") / "segments",
            )
        )

    def search(
        self,
        items_df: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Return the merged word spans ``[start, end)`` in each ``doc_id`` that match windows of each ``item_id``.

        ``items_df`` has the columns ``item_id`` (returned as a string) and ``text``. A window is ``window``
        consecutive words of an item, or the whole item if it is shorter. A match is anchored at the window's first
        word, with every other word within ``slop`` positions of its position in the exact phrase. Items with a null
        id or no words never match, and rows sharing an id are treated as one item.

        Items are sent to the segments in blocks of about ``block_bytes``. Each block requires one index scan.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "The window must be positive and the slop must not be negative"
            )
        valid_df = items_df.select(
            col("item_id").cast("string"), col("text").cast("string").cast("binary")
        ).dropna()
        num_blocks = compute_group_count(
            valid_df.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0],
            block_bytes,
        )
        match_dfs = []
        for block_id in range(num_blocks):
            block = (
                valid_df.filter(pmod(xxhash64("item_id"), lit(num_blocks)) == block_id)
                .distinct()
                .toArrow()
            )
            phrases = _Phrases.of(block, window, slop)
            match_dfs.append(
                materialize(
                    map_batches(
                        self.segments,
                        partial(_search_segments, phrases),
                        _MATCHES_SCHEMA,
                    ),
                    "matches",
                )
            )
        return reduce(DataFrame.unionByName, match_dfs)

    def contamination(
        self, items_df: DataFrame, window: int = 10, slop: int = 0
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match) and sorted ``item_ids`` per document."""
        spans = sort_array(collect_set(struct("start", "end")))
        zero = lit(0).cast("long")
        coverage = aggregate(
            spans,
            struct(zero.alias("words"), zero.alias("end")),
            lambda acc, span: struct(
                (
                    acc.words + greatest(span.end - greatest(span.start, acc.end), zero)
                ).alias("words"),
                greatest(span.end, acc.end).alias("end"),
            ),
        )
        hits_df = (
            self.search(items_df, window, slop)
            .groupBy("doc_id")
            .agg(
                coverage.words.alias("n_hit"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        docs_df = self.segments.select(
            inline(arrays_zip("doc_ids", "word_counts"))
        ).toDF("doc_id", "n_words")
        return docs_df.join(hits_df, "doc_id", "left").withColumns(
            {
                "n_hit": coalesce("n_hit", zero),
                "item_ids": coalesce("item_ids", array()),
            }
        )


@dataclass(frozen=True)
class _Phrases:
    """Phrase queries for a block of items: each window's item index, start offset in ``words``, and length."""

    item_ids: pa.Array
    words: TokenizedTexts
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    slop: int

    @classmethod
    def of(cls, block: pa.Table, window: int, slop: int) -> _Phrases:
        words = split_words(block["text"], NOT_ALPHANUMERIC)
        ids = block["item_id"].combine_chunks().dictionary_encode()
        counts = np.maximum(words.counts - window + 1, words.counts > 0)
        items = np.repeat(ids.indices.to_numpy().astype(np.int64), counts)
        starts = ranges(words.offsets[:-1], counts)
        return cls(
            ids.dictionary,
            words,
            items,
            starts,
            np.repeat(np.minimum(words.counts, window), counts),
            slop,
        )


class _Segment:
    """One decoded row of the index. Positions are word offsets into the segment's concatenated documents."""

    def __init__(self, row: pa.Table):
        term_bytes, lengths, self.frequencies, deltas = unpack(
            row["postings"][0].as_py()
        )
        self.terms = to_arrow_bytes(term_bytes, lengths_to_offsets(lengths))
        self.list_starts = lengths_to_offsets(self.frequencies)
        self.positions = np.cumsum(deltas, dtype=np.int64)
        self.doc_ids = flatten_lists(row["doc_ids"])[0]
        self.doc_starts = lengths_to_offsets(flatten_lists(row["word_counts"])[0])
        # Store the term id in the high bits so that all posting lists form one sorted array.
        self.postings = np.append(
            parent_indices(self.list_starts) << 32 | self.positions,
            np.iinfo(np.int64).max,
        )

    def matches(
        self, phrases: _Phrases
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item index, start and end of each window match, in batches of bounded size."""
        query_codes = (
            pc.index_in(self.terms, phrases.words.vocabulary).fill_null(-1).to_numpy()
        )
        code_to_term = np.full(len(phrases.words.vocabulary), -1)
        code_to_term[query_codes[query_codes >= 0]] = np.flatnonzero(query_codes >= 0)
        terms = code_to_term[phrases.words.codes]
        missing_cumsum = lengths_to_offsets(terms < 0)
        has_all_terms = (
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )
        for length in np.unique(phrases.lengths[has_all_terms]):
            windows = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            window_terms = terms[phrases.starts[windows, None] + np.arange(length)]
            candidate_counts = self.frequencies[window_terms].min(axis=1).astype(
                np.int64
            ) * (2 * phrases.slop + 1)
            for batch in slice_by_weight(candidate_counts, _CANDIDATES_PER_STEP):
                rows, starts, ends = self._intersect(window_terms[batch], phrases.slop)
                yield phrases.items[windows[batch][rows]], starts, ends

    def _intersect(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect the positional posting lists of each row's terms, from rarest to most frequent."""
        by_rarity = np.argsort(self.frequencies[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        rows = np.repeat(np.arange(len(terms)), self.frequencies[rarest])
        rarest_positions = self.positions[
            ranges(self.list_starts[rarest], self.frequencies[rarest])
        ]
        anchors = (
            (rarest_positions - by_rarity[rows, 0])[:, None]
            + np.arange(-slop, slop + 1)
        ).ravel()
        rows, docs = (
            np.repeat(column, 2 * slop + 1)
            for column in (rows, self.document_at(rarest_positions))
        )
        starts = ends = anchors
        for term_offsets in by_rarity.T:
            offset = term_offsets[rows]
            term_base = terms[rows, offset] << 32
            term_slop = np.where(offset == 0, 0, slop)
            min_pos = np.maximum(anchors + offset - term_slop, self.doc_starts[docs])
            max_pos = np.minimum(
                anchors + offset + term_slop, self.doc_starts[docs + 1] - 1
            )
            hit_pos = (
                self.postings[np.searchsorted(self.postings, term_base + min_pos)]
                - term_base
            )
            state = (
                rows,
                docs,
                anchors,
                np.minimum(starts, hit_pos),
                np.maximum(ends, np.minimum(hit_pos, max_pos) + 1),
            )
            rows, docs, anchors, starts, ends = (
                column[hit_pos <= max_pos] for column in state
            )
        return rows, starts, ends

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document that contains each position."""
        return np.searchsorted(self.doc_starts, positions, side="right") - 1


def _build_segment(batch: pa.Table) -> Columns:
    words = split_words(batch["text"], NOT_ALPHANUMERIC)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype(np.int32)
    term_bytes, term_offsets = flatten_bytes(words.vocabulary)
    lengths = np.diff(term_offsets)
    frequencies = np.bincount(words.codes)
    deltas = np.diff(positions, prepend=np.int32(0))
    batch_offsets = np.array([0, len(batch)])
    return {
        "doc_ids": to_arrow_lists(batch["doc_id"].to_numpy(), batch_offsets),
        "word_counts": to_arrow_lists(words.counts, batch_offsets),
        "postings": [
            pack_arrays(
                term_bytes,
                lengths.astype(np.int32),
                frequencies.astype(np.int32),
                deltas,
            )
        ],
    }


def _search_segments(phrases: _Phrases, segments: pa.Table) -> Columns:
    matches = [
        _search_segment(phrases, _Segment(segments.slice(row, 1)))
        for row in range(len(segments))
    ]
    doc_ids, items, starts, ends = map(np.concatenate, zip(*matches, strict=True))
    return {
        "doc_id": doc_ids,
        "item_id": phrases.item_ids.take(items),
        "start": starts,
        "end": ends,
    }


def _search_segment(phrases: _Phrases, segment: _Segment) -> tuple[np.ndarray, ...]:
    """Return the document id, item index, start and end of each merged span of matches."""
    # Offset spans by item and leave a gap after each document, so a single merge never joins spans across either.
    run_starts = run_ends = np.zeros(0, np.int64)
    for items, starts, ends in segment.matches(phrases):
        offset = (items << 32) + segment.document_at(starts)
        run_starts, run_ends = merge_spans(
            np.append(run_starts, starts + offset), np.append(run_ends, ends + offset)
        )
    items = run_starts >> 32
    padded_doc_starts = segment.doc_starts + np.arange(len(segment.doc_starts))
    docs = (
        np.searchsorted(padded_doc_starts, run_starts - (items << 32), side="right") - 1
    )
    offset = (items << 32) + padded_doc_starts[docs]
    return segment.doc_ids[docs], items, run_starts - offset, run_ends - offset
