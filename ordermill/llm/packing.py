"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence capacity."""

from collections.abc import Iterable
from functools import cached_property, partial
from itertools import chain, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from ordermill.llm.arrays import lengths_to_offsets, parent_indices
from ordermill.llm.bins import best_fit_decreasing, improve_packing
from ordermill.llm.documents import select_document_texts
from ordermill.llm.tasks import (
    Columns,
    compute_group_count,
    map_groups,
    map_texts,
    materialize_bulk,
)
from ordermill.llm.words import to_arrow_bytes, flatten_bytes

ID_BYTES = 4
PIECES_PER_GROUP = 50_000

_ID_DTYPE = f"<u{ID_BYTES}"
_WORDS_PER_CALL = 512
_WORD_CACHE_SIZE = 2_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise the documents and assign each piece to a sequence of at most ``capacity`` tokens.

    Returns the columns of :func:`tokenize_into_pieces` plus those added by :func:`place_pieces`. A null or empty
    text encodes to just ``end_id``. See :mod:`ordermill.llm` for how document ids and other columns are handled.
    """
    pieces = materialize_bulk(
        tokenize_into_pieces(docs, tokenizer_file, capacity, end_id, by_word), "pieces"
    )
    return place_pieces(pieces, capacity)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into ``capacity``-token pieces; the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, and ``ids``
    as little-endian uint32 values. ``by_word`` encodes each distinct word once. This is several times faster,
    but only correct if the tokenizer drops whitespace and never merges tokens across it.
    """
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), by_word)
    split_batch = partial(
        _split_into_pieces, encoder, capacity, end_id.to_bytes(ID_BYTES, "little")
    )
    texts = select_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_texts(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the position in that sequence) to a materialized DataFrame of pieces.

    Pieces are hash-partitioned into groups with similar length distributions, which are packed independently. This
    costs about one partially filled sequence per group. Bin packing uses only lengths and breaks ties by id.
    """
    key_columns = ["doc_id", "piece"]
    group = pmod(
        xxhash64(*key_columns),
        lit(compute_group_count(pieces.count(), pieces_per_group)),
    )
    assignments = map_groups(
        pieces.select(*key_columns, "length", group.alias("group")),
        ["group"],
        partial(_pack_group, capacity),
        "doc_id long, piece int, sequence_id long, offset long",
    )
    return pieces.join(assignments.hint("shuffle_hash"), key_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated ``ids``, and its pieces' start ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


class _Encoder:
    """Encodes texts as packed token ids. Each task builds its own tokenizer and word cache."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, utf8: pa.ChunkedArray) -> Iterable[bytes]:
        """Return the packed token ids of each text."""
        texts = utf8.combine_chunks().cast(pa.string())
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            return (
                np.array(encoding.ids, _ID_DTYPE).tobytes() for encoding in encodings
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids[start:end].tobytes()
            for start, end in pairwise(byte_offsets[word_lists.offsets.to_numpy()])
        )

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.LargeBinaryArray:
        """Return the token ids of each word, reusing results cached by earlier batches in the task."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        word_indices = pc.index_in(self._known, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        encoded = (
            self._encode_words(misses.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Encode the words as one string to avoid per-word tokenizer calls, then split the ids at word boundaries."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_boundaries = np.searchsorted(
            token_starts, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        )
        return to_arrow_bytes(
            np.array(encoding.ids, _ID_DTYPE), word_boundaries * ID_BYTES
        )


def _split_into_pieces(
    encoder: _Encoder, capacity: int, end: bytes, batch: pa.Table
) -> Columns:
    rows = []
    for doc_id, encoded in zip(
        batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
    ):
        token_bytes = encoded + end
        for piece, start in enumerate(range(0, len(token_bytes) // ID_BYTES, capacity)):
            ids = token_bytes[start * ID_BYTES : (start + capacity) * ID_BYTES]
            rows.append((doc_id, piece, start, len(ids) // ID_BYTES, ids))
    return dict(
        zip(
            ("doc_id", "piece", "start", "length", "ids"),
            zip(*rows, strict=True),
            strict=True,
        )
    )


def _pack_group(capacity: int, group: pa.Table) -> Columns:
    pieces = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = pieces["length"].to_pylist()
    bins = improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)
    packed = pieces.take(list(chain.from_iterable(bins)))
    bin_offsets = lengths_to_offsets(np.array([len(items) for items in bins]))
    bin_indices = parent_indices(bin_offsets)
    token_offsets = lengths_to_offsets(packed["length"].to_numpy())
    return {
        "doc_id": packed["doc_id"],
        "piece": packed["piece"],
        "sequence_id": (packed["group"].to_numpy() << 32) + bin_indices,
        "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]],
    }
