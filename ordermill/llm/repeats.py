"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A *window* is a substring of the given length. Its *anchor* is its minimizer, the fixed-length substring with
the lowest hash, and consecutive windows that share an anchor form a *segment*. Equal windows have equal
anchors, so the suffixes of the corpus can be partitioned by anchor without separating any duplicates:

- A segment whose anchor occurs only once contains no repeats.
- Identical segments are deduplicated and shuffled once, with their count.
- All segments with the same anchor go to one bucket. Merging the Burrows-Wheeler transforms of its shards gives
  the intervals of suffixes that share a window. Intervals with a total count of two or more are the repeats,
  and are marked in every copy of their segments.
- A skewed anchor, with too many distinct segments for one task, is repartitioned using longer anchors.

Word-level windows are partitioned the same way. Each bucket has few enough of them to count by hash.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from ordermill.llm.arrays import (
    to_arrow_lists,
    flatten_lists,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    ranges,
    slice_by_weight,
)
from ordermill.llm.bwt import (
    MAX_SHARD_SYMBOLS,
    build_shard,
    merge_transforms,
    encode_symbols,
)
from ordermill.llm.documents import deduplicate_documents, select_document_texts
from ordermill.llm.tasks import (
    Columns,
    materialize_and_cleanup,
    compute_group_count,
    map_batches,
    map_groups,
    map_texts,
    materialize_bulk,
    group_runs_by_key,
    text_bytes,
)
from ordermill.llm.words import WHITE_SPACE, flatten_bytes
from ordermill.operators.skew import Lookup
from ordermill.sources.storage import materialize

BUCKET_BYTES = 2**17
SKEWED_ANCHOR_BYTES = 2 * BUCKET_BYTES

# Arrays of about these lengths fit in the CPU cache.
_SHARD_SYMBOLS = 2**15
_WINDOWS_PER_STEP = 2**16

# A piece is a text with an occurrence count, ``copies``. Its composite key is (doc_id, 0) for a document
# or (anchor, digest) for a segment. Offsets are relative to the start of the piece.
_PIECE_KEYS = ["major", "minor"]
_SPANS_SCHEMA = "major long, minor long, start long, end long"


def remove_repeats(
    docs: DataFrame, length: int = 400, crowded_bytes: int = SKEWED_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never
    cross document boundaries. Returns one row per document with ``doc_id``, ``n_bytes``, the ``starts`` and
    ``ends`` of the maximal removed spans, and the ``kept`` bytes.

    Nothing is removed from null texts or texts shorter than ``length``. IDs and other columns follow the input
    rules in :mod:`ordermill.llm`, so a duplicate row does not count as a repeat.
    """
    return _add_cut_column(
        select_document_texts(docs), length, crowded_bytes, whole_characters=False
    ).select("doc_id", "cut.*")


def deduplicate_passages(
    docs: DataFrame, length: int = 400, words: int | None = None
) -> DataFrame:
    """Apply :func:`remove_repeats` with spans expanded to UTF-8 character boundaries, keeping all columns.

    If ``words`` is set, byte-identical repeated passages of that many whole words are also removed, even if they
    are shorter than ``length``. Words are separated by ASCII whitespace.

    Documents whose entire text is removed are dropped. If present, ``n_chars`` is updated for changed texts.
    """
    documents = deduplicate_documents(docs)
    packed_df = documents.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_changed = array_size("cut.starts") > 0
    text = when(is_changed, col("cut.kept").cast("string")).otherwise(col("text"))
    row = col("row").withField("text", text)
    if "n_chars" in documents.columns:
        n_chars = F.length(text).cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    # Use explode because a filter would be pushed below the projection and evaluate the UDF twice.
    retained_row = explode(when(~is_changed | (text != ""), array(row))).alias(
        "cleaned"
    )
    cut_df = _add_cut_column(
        packed_df, length, SKEWED_ANCHOR_BYTES, whole_characters=True, words=words
    )
    return cut_df.select(retained_row).select("cleaned.*")


def find_repeated_passages(
    docs: DataFrame, words: int = 50, crowded_bytes: int = SKEWED_ANCHOR_BYTES
) -> DataFrame:
    """Find every passage of ``words`` whole words that occurs more than once, regardless of its byte length.

    Words are separated by ASCII whitespace, and passages must be byte-identical. Occurrences are counted as in
    :func:`remove_repeats`. Returns one row per document with repeats: ``doc_id`` and the ``starts`` and ``ends``
    of the maximal byte spans they cover.
    """
    if words < 1:
        raise ValueError("The number of words must be positive")
    find_spans = partial(
        _find_repeated_spans,
        _documents_to_pieces(select_document_texts(docs)),
        words,
        -(-words // 3),
        crowded_bytes,
        by_word=True,
    )
    spans_by_doc = _collect_lists(
        materialize_and_cleanup(docs.sparkSession, find_spans, "repeated-passages"),
        ["major"],
        ["start", "end"],
    )
    return map_batches(
        spans_by_doc,
        _merge_document_spans,
        "doc_id long, starts array<long>, ends array<long>",
    )


def _add_cut_column(
    documents: DataFrame,
    length: int,
    crowded_bytes: int,
    whole_characters: bool,
    words: int | None = None,
) -> DataFrame:
    """Add a ``cut`` struct column with the fields described in :func:`remove_repeats`."""
    if not 1 <= length <= MAX_SHARD_SYMBOLS // 4:
        raise ValueError(f"The length must be from 1 to {MAX_SHARD_SYMBOLS // 4}")
    if words is not None and words < 1:
        raise ValueError("The number of words must be positive")
    pieces = _documents_to_pieces(documents)
    find_spans = partial(
        _find_repeated_spans, pieces, length, -(-length // 3), crowded_bytes
    )
    spans = materialize_and_cleanup(
        documents.sparkSession, find_spans, "repeated-spans"
    )
    if words:
        find_spans = partial(_find_repeated_short_passages, pieces, length, words)
        spans = spans.unionByName(
            materialize_and_cleanup(
                documents.sparkSession, find_spans, "repeated-words"
            )
        )
    spans_by_doc = _collect_lists(spans, ["major"], ["start", "end"]).toDF(
        "doc_id", "starts", "ends"
    )

    @arrow_udf("n_bytes long, starts array<long>, ends array<long>, kept binary")
    def cut_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return _cut_spans(texts, starts, ends, whole_characters)

    joined_df = documents.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined_df.withColumn("cut", cut_spans_udf(text_bytes(), "starts", "ends"))


def _documents_to_pieces(documents: DataFrame) -> DataFrame:
    key_cols = col("doc_id").cast("long").alias("major"), lit(0).cast("long").alias(
        "minor"
    )
    return documents.select(*key_cols, lit(1).cast("long").alias("copies"), "text")


def _find_repeated_spans(
    pieces: DataFrame,
    length: int,
    anchor_length: int,
    crowded_bytes: int,
    by_word: bool = False,
) -> DataFrame:
    """Return spans of ``pieces`` that together cover exactly the windows occurring more than once.

    Both lengths are in bytes, or in words if ``by_word`` is set. Spans are always byte offsets.
    """
    schema = "major long, minor long, copies long, start long, size int, anchor long, digest long"
    segment_fn = partial(_find_segments, length, anchor_length, by_word)
    segments = materialize_bulk(map_texts(pieces, segment_fn, schema), "segments")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("count"))
        .filter("count > 1")
        .select("anchor")
    )
    candidates = materialize(
        Lookup(repeated_anchors, ["anchor"]).join(segments, "left_semi"),
        "shared-segments",
    )

    distinct_segments = materialize_bulk(
        _deduplicate_segments(candidates, pieces, crowded_bytes), "segment-texts"
    )
    total_bytes, has_skew = distinct_segments.agg(
        F.sum("size"), bool_or("crowded")
    ).first()
    bucket = pmod("major", lit(compute_group_count(total_bytes, BUCKET_BYTES)))
    bucketed_df = distinct_segments.filter("NOT crowded").withColumn("bucket", bucket)
    segment_spans = map_groups(
        bucketed_df,
        ["bucket"],
        partial(_count_bucket if by_word else _merge_bucket, length),
        _SPANS_SCHEMA,
    )
    if has_skew:
        # The recursion terminates because an anchor as long as the window has only one distinct segment.
        next_anchor_length = length - (length - anchor_length) // 8
        skewed_pieces = distinct_segments.filter("crowded").select(
            *_PIECE_KEYS, "copies", "text"
        )
        segment_spans = segment_spans.unionByName(
            _find_repeated_spans(
                skewed_pieces, length, next_anchor_length, crowded_bytes, by_word
            )
        )

    spans_by_segment = _collect_lists(
        segment_spans, _PIECE_KEYS, ["start", "end"]
    ).toDF("anchor", "digest", "starts", "ends")
    matched_segments = Lookup(spans_by_segment, ["anchor", "digest"]).join(candidates)
    spans = matched_segments.select(
        *_PIECE_KEYS, "start", inline(arrays_zip("starts", "ends"))
    )
    return spans.selectExpr(
        *_PIECE_KEYS, "start + starts AS start", "start + ends AS end"
    )


def _find_repeated_short_passages(
    pieces: DataFrame, length: int, words: int
) -> DataFrame:
    """Return the spans of repeated passages of ``words`` words that are shorter than ``length`` bytes."""
    candidates = map_texts(
        pieces,
        partial(_find_short_passages, length, words),
        f"{_SPANS_SCHEMA}, digest long",
    )
    passages = materialize_bulk(candidates, "short-passages")
    repeated_digests = (
        passages.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return (
        Lookup(repeated_digests, ["digest"]).join(passages, "left_semi").drop("digest")
    )


def _deduplicate_segments(
    segments: DataFrame, pieces: DataFrame, crowded_bytes: int
) -> DataFrame:
    """Return one piece per distinct segment, with its ``size`` and a ``crowded`` flag for skewed anchors."""
    first_occurrence = F.min(struct(*_PIECE_KEYS, "start", "size")).alias("first")
    aggregated_df = segments.groupBy("anchor", "digest").agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    distinct_segments = materialize(
        aggregated_df.select("anchor", "digest", "copies", "first.*"), "variants"
    )
    is_skewed = (count("*") > 1) & (F.sum("size") > crowded_bytes)
    skewed_anchors = Lookup(
        distinct_segments.groupBy("anchor")
        .agg(is_skewed.alias("crowded"))
        .filter("crowded"),
        ["anchor"],
    )
    flagged_df = skewed_anchors.join(distinct_segments, "left").fillna(
        {"crowded": False}
    )
    segments_by_piece = _collect_lists(
        flagged_df,
        _PIECE_KEYS,
        ["start", "size", "anchor", "digest", "copies", "crowded"],
    )
    schema = (
        "major long, minor long, copies long, size int, crowded boolean, text binary"
    )
    return map_texts(
        pieces.drop("copies").join(segments_by_piece.hint("shuffle_hash"), _PIECE_KEYS),
        _copy_segments,
        schema,
    )


def _collect_lists(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Group by ``keys`` and collect each field into a list. All lists in a row share the same order."""
    entries = collect_list(struct(*fields))
    return df.groupBy(*keys).agg(*(entries[field].alias(field) for field in fields))


def _copy_segments(batch: pa.Table) -> Columns:
    (starts, offsets), (sizes, _) = flatten_lists(batch["start"]), flatten_lists(
        batch["size"]
    )
    content, bounds = flatten_bytes(batch["text"])
    positions = starts + np.repeat(bounds[:-1], np.diff(offsets))
    return {
        "major": pc.list_flatten(batch["anchor"]),
        "minor": pc.list_flatten(batch["digest"]),
        **{
            name: pc.list_flatten(batch[name]) for name in ("copies", "size", "crowded")
        },
        "text": [
            content[pos : pos + size].tobytes()
            for pos, size in zip(positions, sizes, strict=True)
        ],
    }


def _find_segments(
    length: int, anchor_length: int, by_word: bool, batch: pa.Table
) -> Columns:
    """Group the windows of each piece into segments."""
    content, bounds = flatten_bytes(batch["text"])
    split_fn = _split_word_segments if by_word else _split_byte_segments
    piece_idx, starts, ends, anchor_starts, anchor_ends = split_fn(
        content, bounds, length, anchor_length
    )
    return {
        **{
            name: batch[name].to_numpy()[piece_idx] for name in (*_PIECE_KEYS, "copies")
        },
        "start": starts - bounds[piece_idx],
        "size": ends - starts,
        "anchor": _hash_spans(content, anchor_starts, anchor_ends),
        "digest": _hash_spans(content, starts, ends),
    }


def _split_byte_segments(
    content: np.ndarray, bounds: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's piece index, its start and end in ``content``, and its anchor's start and end."""
    window_anchors = _window_anchors(content, length, anchor_length)
    is_start = is_run_start(window_anchors)
    is_start[bounds[bounds < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    piece_idx = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(is_start))[1:] + length - 1, bounds[piece_idx + 1]
    )
    has_full_window = ends - starts >= length
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    piece_idx = piece_idx[has_full_window]
    anchor_starts = window_anchors[starts].astype(np.int64)
    return piece_idx, starts, ends, anchor_starts, anchor_starts + anchor_length


def _split_word_segments(
    content: np.ndarray, bounds: np.ndarray, words: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Apply :func:`_split_byte_segments` with windows and anchors measured in whole words."""
    starts, ends = _word_spans(content, bounds)
    # Fingerprint each word by its length and three bytes. These only select anchors, so collisions are harmless.
    fingerprints = (ends - starts).astype(np.uint32)
    for positions in (starts, (starts + ends) // 2, ends - 1):
        fingerprints = fingerprints << 8 | content[positions]
    piece_idx, first_word, stop_word, anchor_first, anchor_stop = _split_byte_segments(
        fingerprints, np.searchsorted(starts, bounds), words, anchor_words
    )
    return (
        piece_idx,
        starts[first_word],
        ends[stop_word - 1],
        starts[anchor_first],
        ends[anchor_stop - 1],
    )


def _word_spans(
    content: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. Words never cross piece boundaries."""
    in_word = np.frombuffer(
        content.tobytes().translate(
            bytes(code not in WHITE_SPACE for code in range(256))
        ),
        bool,
    )
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _find_short_passages(length: int, words: int, batch: pa.Table) -> Columns:
    """Find every passage of ``words`` words within a piece that is shorter than ``length`` bytes."""
    content, bounds = flatten_bytes(batch["text"])
    starts, ends = _word_spans(content, bounds)
    ends = ends[words - 1 :]
    starts = starts[: len(ends)]
    is_short = ends - starts < length
    starts, ends = starts[is_short], ends[is_short]
    piece_idx = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = ends <= bounds[piece_idx + 1]
    starts, ends, piece_idx = starts[in_bounds], ends[in_bounds], piece_idx[in_bounds]
    return {
        **{name: batch[name].to_numpy()[piece_idx] for name in _PIECE_KEYS},
        "start": starts - bounds[piece_idx],
        "end": ends - bounds[piece_idx],
        "digest": _hash_spans(content, starts, ends),
    }


def _window_anchors(content: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Return the start offset of each window's anchor. Hash ties resolve to the leftmost substring."""
    anchors = np.empty(max(len(content) - length + 1, 0), np.uint32)
    for start in range(0, len(anchors), _WINDOWS_PER_STEP):
        chunk = content[start : start + _WINDOWS_PER_STEP + length - 1]
        hashes = _reduce_sliding_windows(
            chunk.astype(np.uint32), anchor_length, _hash_pair
        )
        sort_keys = hashes.astype(np.uint64) << 32 | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        anchors[start : start + _WINDOWS_PER_STEP] = _reduce_sliding_windows(
            sort_keys, length - anchor_length + 1, np.minimum
        )
    return anchors


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two smaller windows that cover it."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The multiplier is the odd number nearest to 2^32 divided by the golden ratio.
    return ((left << 11 | left >> 21) + right) * np.uint32(0x9E3779B9)


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    substrings = map(
        memoryview(content).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _merge_bucket(length: int, bucket: pa.Table) -> Columns:
    """Return the spans of byte windows that occur more than once among a bucket's segments."""
    symbols, bounds = encode_symbols(*flatten_bytes(bucket["text"]))
    shard_ranges = [
        (bounds[rows.start], bounds[rows.stop])
        for rows in slice_by_weight(np.diff(bounds), _SHARD_SYMBOLS)
    ]
    shards = {start: build_shard(symbols[start:end]) for start, end in shard_ranges}
    merged_bwt = merge_transforms(
        [shard.transform for shard in shards.values()], length
    )
    positions = np.concatenate(
        [shard.positions + start for start, shard in shards.items()]
    )
    copies = np.repeat(bucket["copies"].to_numpy(), np.diff(bounds))
    repeat_starts = positions[merged_bwt.repeated_rows(copies[positions])]
    return _segment_spans(bucket, bounds, repeat_starts, repeat_starts + length)


def _count_bucket(words: int, bucket: pa.Table) -> Columns:
    """Return the spans of windows of ``words`` words that occur more than once among a bucket's segments."""
    content, bounds = flatten_bytes(bucket["text"])
    starts, ends = _word_spans(content, bounds)
    offsets = np.searchsorted(starts, bounds)
    window_counts = np.diff(offsets) - words + 1
    first_word = ranges(offsets[:-1], window_counts)
    segment_idx = parent_indices(lengths_to_offsets(window_counts))
    starts = starts[first_word]
    ends = ends[first_word + words - 1]
    _, passage_ids = np.unique(_hash_spans(content, starts, ends), return_inverse=True)
    is_repeated = (
        np.bincount(passage_ids, bucket["copies"].to_numpy()[segment_idx])[passage_ids]
        > 1
    )
    # Leave a one-byte gap after each segment so that spans from adjacent segments are not merged.
    padded_bounds = bounds + np.arange(len(bounds))
    return _segment_spans(
        bucket,
        padded_bounds,
        (starts + segment_idx)[is_repeated],
        (ends + segment_idx)[is_repeated],
    )


def _segment_spans(
    bucket: pa.Table, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    starts, ends = merge_spans(starts, ends)
    segment_idx = np.searchsorted(bounds, starts, side="right") - 1
    key_cols = {name: bucket[name].to_numpy()[segment_idx] for name in _PIECE_KEYS}
    return {
        **key_cols,
        "start": starts - bounds[segment_idx],
        "end": ends - bounds[segment_idx],
    }


def _merge_document_spans(batch: pa.Table) -> Columns:
    (starts, offsets), (ends, _) = flatten_lists(batch["start"]), flatten_lists(
        batch["end"]
    )
    # Texts are shorter than 2^32 bytes, so spans from different rows are never merged.
    row_base = parent_indices(offsets) << 32
    starts, ends = merge_spans(row_base + starts, row_base + ends)
    return group_runs_by_key(
        "doc_id",
        batch["major"].to_numpy()[starts >> 32],
        starts=starts % 2**32,
        ends=ends % 2**32,
    )


def _cut_spans(
    texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array, whole_characters: bool
) -> pa.Array:
    output_texts = texts.to_pylist()
    sizes = [len(text) for text in output_texts]
    span_counts = np.zeros(len(output_texts), np.int64)
    (all_starts, offsets), (all_ends, _) = flatten_lists(span_starts), flatten_lists(
        span_ends
    )
    merged_starts, merged_ends = [], []
    for row in np.flatnonzero(np.diff(offsets)):
        text, row_slice = output_texts[row], slice(offsets[row], offsets[row + 1])
        starts, ends = all_starts[row_slice], all_ends[row_slice]
        if whole_characters:
            char_bounds = np.append(
                np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text)
            )
            char_bounds[0] = 0
            starts, ends = (
                char_bounds[char_bounds.searchsorted(starts, "right") - 1],
                char_bounds[char_bounds.searchsorted(ends)],
            )
        starts, ends = (endpoints.tolist() for endpoints in merge_spans(starts, ends))
        output_texts[row] = b"".join(
            text[start:end]
            for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
        )
        span_counts[row] = len(starts)
        merged_starts += starts
        merged_ends += ends
    starts, ends = (
        to_arrow_lists(np.array(endpoints, np.int64), lengths_to_offsets(span_counts))
        for endpoints in (merged_starts, merged_ends)
    )
    return pa.StructArray.from_arrays(
        [sizes, starts, ends, output_texts], ["n_bytes", "starts", "ends", "kept"]
    )
