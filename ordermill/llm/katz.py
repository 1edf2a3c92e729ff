"""A word n-gram language model with Good-Turing discounts and Katz backoff (Katz 1987).

With ``c`` for training counts, ``d`` for the discount and ``h'`` for the history ``h`` without its first word::

    P(w | h) = d(c(h w)) * c(h w) / (c(h) + 1)    if the model contains the n-gram h w
             = backoff(h) * P(w | h')             otherwise

``backoff(h)`` normalises the probabilities after ``h`` to sum to one. It is computed from all followers of
``h`` (the words observed after it), and its logarithm is stored in single precision. The extra count in the
denominator reserves probability mass for backoff even when no count is low enough to be discounted. The mass
left over by the unigrams is the probability of an unknown word.

N-grams are keyed by 64-bit hashes, and the model's tables are range-partitioned by hash. The corpus is stored
in chunks, and each chunk deduplicates its n-grams before the shuffle. As a result, frequent words and histories
do not create hot keys, and neither the vocabulary nor any table has to fit on one machine.

The tables are larger than the corpus, so intermediate data on disk must stay small. Later steps therefore run as
several jobs, each over one range of partitions (a *band*) or of chunks (a *wave*), and delete the intermediate data
that each job consumed. Most histories have a single follower. Instead of a weight, they store that follower's count
after the shorter history, a small integer from which the same weight is derived at scoring time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnull,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from ordermill.llm.arrays import (
    HASH_BASE,
    assign_buckets,
    distinct_hashes,
    in_buckets,
    list_sums,
    lookup_sorted,
    mix_hashes,
    lengths_to_offsets,
    is_run_start,
    pack_arrays,
    ranges,
    unpack,
)
from ordermill.llm.documents import select_document_texts
from ordermill.llm.exchange import MESSAGE_SCHEMA, MessageBatch, ShuffleRoute, deliver
from ordermill.llm.tasks import (
    StagingTable,
    Columns,
    append_bulk,
    compute_group_count,
    map_batches,
    map_cogroups,
    map_groups,
    map_texts,
    materialize_bulk,
)
from ordermill.llm.words import WHITE_SPACE, split_words
from ordermill.sources.storage import Folder, OwnedFolder, work_folder

CHUNK_BYTES = 8 * 2**20
TOKENS_PER_PARTITION = 1_500_000
# Maximum number of jobs per step. Fewer are used if each job would get only a few partitions or chunks.
BANDS, WAVES = 4, 6
_SMALL_PASS = 4
# A pass does little work per chunk, so each task processes several chunks to amortise its startup cost.
_CHUNKS_PER_TASK = 10
# Arrays of about this length fit in the CPU cache.
_TOKENS_PER_STEP = 2**14
# Higher counts are considered reliable, as Katz recommends.
MAX_DISCOUNTED_COUNT = 5

# Hashes of the begin-of-text and end-of-text tokens. The begin token only ever appears in a history.
_BEGIN, _END = mix_hashes(np.array([1, 2], np.uint64))
_TABLE_SCHEMA = "partition long, packed binary"
_COUNTS_SCHEMA = f"{MESSAGE_SCHEMA}, frequencies array<long>"
_RESPONSES_SCHEMA = "chunk long, packed binary, n int"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Aggregated counts are staged by band. The response messages emitted with them go to this separate part.
_MESSAGES_PART = -1
_MODEL_METADATA_FILE = "_model.json"


def encode(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Tokenise documents once into materialized chunks for fitting or scoring a model.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null text yields
    only the end token. Ids and other columns follow the input conventions of :mod:`ordermill.llm`. Chunks
    encoded from different documents can be unioned.
    """
    chunks = map_texts(
        select_document_texts(docs),
        _encode_chunk,
        "chunk long, tokens long, packed binary",
        chunk_bytes,
    )
    return materialize_bulk(chunks, "chunks")


def good_turing_discounts(frequencies: Sequence[int]) -> np.ndarray:
    """Compute discounts indexed by count, given how many n-grams occur once, twice and so on.

    The last entry applies to all higher counts. A count is not discounted if the data is too sparse to give
    an estimate between 0 and 1.
    """
    freqs = np.array(frequencies, float)
    counts = np.arange(1, len(frequencies))
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = len(freqs) * freqs[-1] / freqs[0]
        discounts = (
            (counts + 1) * freqs[1:] / (counts * freqs[:-1]) - cutoff_ratio
        ) / (1 - cutoff_ratio)
    return np.concatenate(
        [[0], np.where((discounts > 0) & (discounts < 1), discounts, 1), [1]]
    )


class Smoothing(NamedTuple):
    """Smoothing parameters: training token count, unknown-word probability and discounts per n-gram order."""

    tokens: int
    unknown: float
    discounts: dict[int, np.ndarray]

    def probabilities(
        self, n: int, counts: Mapping[int, np.ndarray], positions: np.ndarray
    ) -> np.ndarray:
        """Return discounted probabilities of the n-grams ending at ``positions``, given counts by order and position."""
        return self._discounted(
            n,
            counts[n][positions],
            counts[n - 1][positions - 1] if n > 1 else self.tokens,
        )

    def single_follower_weights(
        self,
        n: int,
        counts: Mapping[int, np.ndarray],
        positions: np.ndarray,
        follower_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the log10 backoff weights of the single-follower histories ending at ``positions``."""
        lower_order_probs = self._discounted(
            n, follower_counts, counts[n - 1][positions] if n > 1 else self.tokens
        )
        history_counts = counts[n][positions]
        return np.log10(
            (1 - self._discounted(n + 1, history_counts, history_counts))
            / (1 - lower_order_probs)
        )

    def log_probabilities(
        self,
        n: int,
        counts: Mapping[int, np.ndarray],
        get_weights: Callable[[int, np.ndarray], np.ndarray],
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the log10 probability of each token at ``positions``, given the preceding ``n - 1`` tokens.

        ``get_weights`` takes a history length and end positions, and returns the log10 backoff weights.
        """
        in_model = counts[n][positions] > 0
        log_probs = np.full(len(positions), np.log10(self.unknown))
        log_probs[in_model] = np.log10(
            self.probabilities(n, counts, positions[in_model])
        )
        if n > 1 and len(unseen := positions[~in_model]):
            log_probs[~in_model] = get_weights(
                n - 1, unseen - 1
            ) + self.log_probabilities(n - 1, counts, get_weights, unseen)
        return log_probs

    def _discounted(
        self, n: int, ngram_counts: np.ndarray | int, history_counts: np.ndarray | int
    ) -> np.ndarray:
        return (
            self.discounts[n].take(ngram_counts, mode="clip")
            * ngram_counts
            / (history_counts + 1.0)
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``tables[n]`` has one row per partition: sorted n-grams, counts and backoff weights."""

    smoothing: Smoothing
    partitions: int
    tables: dict[int, DataFrame]
    vocabulary_size: int

    @classmethod
    def fit(
        cls,
        chunks: DataFrame,
        order: int = 3,
        min_count: int = 1,
        folder: Folder | None = None,
        tokens_per_partition: int = TOKENS_PER_PARTITION,
    ) -> KatzModel:
        """Fit a model on all n-grams of up to ``order`` tokens in the chunks from :func:`encode`.

        By default every n-gram is retained. N-grams of two or more tokens that occur fewer than ``min_count``
        times are pruned: they still count toward the discounts and their history, but all their probability mass
        goes to backoff. With no training text, every token is the unknown word, which then has probability one.

        If given a new ``folder``, the model is saved there for :meth:`load`. Otherwise it is stored until the
        application ends.
        """
        if order < 1:
            raise ValueError("The order must be positive")
        spark = chunks.sparkSession
        orders = range(1, order + 1)
        token_count, chunk_count = chunks.agg(
            zeroifnull(F.sum("tokens")), F.count("*")
        ).first()
        partitions = compute_group_count(token_count, tokens_per_partition)
        bands = _PassPlan.bands(partitions, BANDS)
        waves = _PassPlan.waves(chunks, chunk_count)
        scratch_dir = work_folder(spark, "counts")
        model_dir = folder or work_folder(spark, "ngrams")
        replies = StagingTable(scratch_dir.create("replies"), _RESPONSES_SCHEMA)
        reply_route = ShuffleRoute.to(chunk_count)
        shuffle_counts = partial(
            _shuffle_ngrams, chunks, chunk_count, partitions, with_counts=True
        )

        staged_counts = {}
        frequencies = {}
        min_counts = {n: min_count if n > 1 else 1 for n in orders}
        part = when(isnull("frequencies"), _MESSAGES_PART).otherwise(
            bands._replace(key="address").of_rows()
        )
        for n in reversed(orders):
            aggregate_fn = partial(
                _aggregate_counts, min_counts[n], n < order, reply_route
            )
            staged_counts[n] = StagingTable(
                scratch_dir.create(f"length-{n}"), _COUNTS_SCHEMA
            )
            staged_counts[n].add(
                map_groups(
                    shuffle_counts(n, range(partitions)),
                    ["partition"],
                    aggregate_fn,
                    _COUNTS_SCHEMA,
                ),
                part,
            )
            with staged_counts[n].taken(_MESSAGES_PART) as messages:
                replies.add(
                    deliver(messages, reply_route, "chunk").withColumn("n", lit(n)),
                    waves.of_rows(),
                )
            sums = (
                zeroifnull(F.sum(get("frequencies", count)))
                for count in range(MAX_DISCOUNTED_COUNT + 2)
            )
            frequencies[n] = np.array(staged_counts[n].rows().agg(*sums).first())
        discounts = {n: good_turing_discounts(frequencies[n][:-1]) for n in orders}
        leftover_count = np.dot(
            (1 - discounts[1][1:]) * np.arange(1, len(discounts[1])),
            frequencies[1][:-1],
        )
        smoothing = Smoothing(
            token_count, (leftover_count + 1) / (token_count + 1), discounts
        )

        masses = _compute_follower_masses(
            chunks, replies, smoothing, bands, waves, scratch_dir.create("masses")
        )
        table_dirs = {n: model_dir.create(f"length-{n}") for n in orders}
        for n, band in product(orders[:-1], bands.numbers):
            with staged_counts[n].taken(band) as totals, masses.taken(
                n * len(bands.numbers) + band
            ) as followers:
                table = totals.select(col("address").alias("partition"), "packed")
                append_bulk(
                    map_cogroups(
                        table,
                        followers,
                        ["partition"],
                        _compute_backoff_weights,
                        _TABLE_SCHEMA,
                    ),
                    table_dirs[n],
                )
        # Recompute the largest table so that it is never on disk at the same time as the follower masses.
        final_bands = _PassPlan.bands(partitions, 2)
        for final_band in final_bands.numbers:
            shuffled = shuffle_counts(order, final_bands.partitions(final_band))
            append_bulk(
                map_groups(
                    shuffled,
                    ["partition"],
                    partial(_build_count_table, min_counts[order]),
                    _TABLE_SCHEMA,
                ),
                table_dirs[order],
            )
        scratch_dir.remove()
        metadata = smoothing._asdict() | {
            "discounts": [discounts[n].tolist() for n in orders]
        }
        model_dir.write_note(
            _MODEL_METADATA_FILE,
            metadata | {"partitions": partitions, "words": int(frequencies[1].sum())},
        )
        return cls.load(model_dir)

    @classmethod
    def load(cls, folder: Folder) -> KatzModel:
        """Load a model that :meth:`fit` saved to ``folder``."""
        if (metadata := folder.read_note(_MODEL_METADATA_FILE)) is None:
            raise FileNotFoundError(f"{folder.path} holds no finished model")
        discounts = dict(enumerate(map(np.array, metadata["discounts"]), start=1))
        tables = {
            n: folder.spark.read.schema(_TABLE_SCHEMA).parquet(
                (folder / f"length-{n}").path
            )
            for n in discounts
        }
        return cls(
            Smoothing(metadata["tokens"], metadata["unknown"], discounts),
            metadata["partitions"],
            tables,
            metadata["words"],
        )

    def score(self, chunks: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two scores for each document.

        ``score`` is the model's log10 probability of the text. ``base_score`` is a baseline: the log10 probability
        under a unigram model with add-one smoothing.
        """
        spark = chunks.sparkSession
        waves = _PassPlan.waves(chunks, chunks.count())
        scratch_dir = work_folder(spark, "replies")
        scores_dir = work_folder(spark, "scores")
        replies = StagingTable(scratch_dir, _RESPONSES_SCHEMA)
        reply_route = ShuffleRoute.to(waves.size)
        for n, table in sorted(self.tables.items(), reverse=True):
            # Unigrams need fewer passes: a chunk has far fewer distinct words than higher-order n-grams.
            bands = _PassPlan.bands(self.partitions, BANDS if n > 1 else BANDS // 2)
            for band in bands.numbers:
                requests = _shuffle_ngrams(
                    chunks,
                    waves.size,
                    self.partitions,
                    n,
                    bands.partitions(band),
                    with_counts=False,
                )
                messages = map_cogroups(
                    requests,
                    bands.only(table, band),
                    ["partition"],
                    partial(_lookup_ngrams, reply_route),
                    MESSAGE_SCHEMA,
                )
                replies.add(
                    deliver(messages, reply_route, "chunk").withColumn("n", lit(n)),
                    waves.of_rows(),
                )
        score_fn = partial(_score_chunk, self.smoothing, self.vocabulary_size)
        for wave in waves.numbers:
            with replies.taken(wave) as responses:
                append_bulk(
                    map_cogroups(
                        waves.only(chunks, wave),
                        responses,
                        ["chunk"],
                        score_fn,
                        _SCORES_SCHEMA,
                    ),
                    scores_dir,
                )
        scratch_dir.remove()
        return spark.read.schema(_SCORES_SCHEMA).parquet(scores_dir.path)


class _PassPlan(NamedTuple):
    """A split of the ``size`` values of column ``key`` into one range per job. Each of ``cuts`` starts a new range."""

    key: str
    size: int
    cuts: Sequence[int]

    @classmethod
    def bands(cls, partitions: int, max_passes: int) -> _PassPlan:
        """Split the partitions evenly into at most ``max_passes`` ranges."""
        passes = min(max_passes, compute_group_count(partitions, _SMALL_PASS))
        return cls(
            "partition",
            partitions,
            [partitions * band // passes for band in range(1, passes)],
        )

    @classmethod
    def waves(cls, chunks: DataFrame, chunk_count: int) -> _PassPlan:
        """Split the chunks into ranges of roughly equal size."""
        passes = min(WAVES, compute_group_count(chunk_count, _SMALL_PASS))
        quantiles = [
            (chunk_count * wave // passes + 0.5) / chunk_count
            for wave in range(1, passes)
        ]
        return cls(
            "chunk",
            chunk_count,
            (
                chunks.agg(percentile_approx("chunk", quantiles)).first()[0]
                if quantiles
                else []
            ),
        )

    @property
    def numbers(self) -> range:
        """The zero-based pass indices."""
        return range(len(self.cuts) + 1)

    def partitions(self, band: int) -> range:
        """Return the range of partitions in ``band``."""
        return range(*[0, *self.cuts, self.size][band : band + 2])

    def of_rows(self) -> Column:
        """Return a column with each row's pass index."""
        return sum(
            ((col(self.key) >= boundary).cast("int") for boundary in self.cuts), lit(0)
        )

    def only(self, df: DataFrame, pass_index: int) -> DataFrame:
        """Filter to the rows of one pass, using range predicates that can be pushed down to the scan."""
        key = col(self.key)
        predicates = (
            key >= boundary if i < pass_index else key < boundary
            for i, boundary in enumerate(self.cuts)
        )
        return df.filter(reduce(and_, predicates, lit(True)))


class _Chunk:
    """The concatenated tokens of a batch of texts, with each text wrapped in begin and end tokens."""

    def __init__(self, packed: bytes):
        self.doc_ids, word_counts, self.codes, hashes = unpack(packed)
        self.vocabulary = np.concatenate([[_BEGIN, _END], hashes])
        self.offsets = lengths_to_offsets(word_counts + 2)
        self.codes -= 1
        self.codes[np.flatnonzero(self.codes < 0)] = np.arange(
            2, len(self.vocabulary), dtype=self.codes.dtype
        )

    def reaches(self, n: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram can end without crossing a text boundary."""
        is_valid = np.ones(len(self.codes), bool)
        is_valid[
            ranges(self.offsets[:-1], np.minimum(np.diff(self.offsets), n - 1))
        ] = False
        return is_valid

    def ngrams(
        self, n: int, predicate: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> np.ndarray:
        """Return the hashes of all n-grams in text order, optionally filtered by ``predicate``."""
        is_valid = self.reaches(n)
        batches = [np.empty(0, np.uint64)]
        for start in range(n - 1, len(self.codes), _TOKENS_PER_STEP):
            end = start + _TOKENS_PER_STEP
            hashes = tokens = self.vocabulary.take(self.codes[start - n + 1 : end])
            for length in range(1, n):
                hashes = hashes[:-1] * HASH_BASE + tokens[length:]
            batches.append(
                hashes.compress(is_valid[start:end] & predicate(hashes))
                if predicate
                else hashes[is_valid[start:end]]
            )
        return np.concatenate(batches)

    def places(self, n: int) -> np.ndarray:
        """Map the n-gram ending at each token to its index among the chunk's distinct n-grams, or -1 if there is none."""
        if n == 1:
            return distinct_hashes(self.vocabulary)[1].take(self.codes)
        indices = np.full(len(self.codes), -1)
        indices[self.reaches(n)] = distinct_hashes(self.ngrams(n))[1]
        return indices


def _expand_to_tokens(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Map the values of a chunk's distinct n-grams to its token positions, using zero where no n-gram ends."""
    return np.pad(values, (0, 1))[indices]


def _get_ngram_responses(n: int, replies: pa.Table) -> MessageBatch | None:
    responses = replies.filter(pc.equal(replies["n"], n))
    return MessageBatch.received(responses) if responses else None


def _missing_ngram_defaults(size: int) -> list[np.ndarray]:
    """Return zeroed counts, log10 backoff weights and single-follower counts for n-grams missing from the model."""
    return [np.zeros(size, dtype) for dtype in (np.int64, np.float32, np.int64)]


def _shuffle_ngrams(
    chunks: DataFrame,
    chunk_count: int,
    partitions: int,
    n: int,
    homes: range,
    with_counts: bool,
) -> DataFrame:
    """Shuffle each chunk's distinct n-grams by ``partition``, restricted to the target partitions in ``homes``."""
    task_count = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        compute_group_count(chunk_count, _CHUNKS_PER_TASK),
    )
    route = ShuffleRoute.to(len(homes))
    emit_fn = partial(_emit_ngrams, n, partitions, homes, route, with_counts)
    return deliver(
        map_batches(chunks.coalesce(task_count), emit_fn, MESSAGE_SCHEMA),
        route,
        "partition",
    )


def _compute_follower_masses(
    chunks: DataFrame,
    replies: StagingTable,
    smoothing: Smoothing,
    bands: _PassPlan,
    waves: _PassPlan,
    folder: OwnedFolder,
) -> StagingTable:
    """Stage each chunk's partial follower masses by ``partition``, with one part per history length and band."""
    masses = StagingTable(folder, _TABLE_SCHEMA)
    max_history_length = len(smoothing.discounts) - 1
    if not max_history_length:
        return masses
    route = ShuffleRoute.to(max_history_length * bands.size)
    emit_fn = partial(_emit_masses, bands.size, route, smoothing)
    n = expr(f"receiver DIV {bands.size}")
    partition = col("receiver") % bands.size
    for wave in waves.numbers:
        with replies.taken(wave) as responses:
            messages = map_cogroups(
                waves.only(chunks, wave), responses, ["chunk"], emit_fn, MESSAGE_SCHEMA
            )
            delivered = deliver(messages, route, "receiver").withColumn(
                "partition", partition
            )
            masses.add(delivered, n * len(bands.numbers) + bands.of_rows())
    return masses


def _encode_chunk(batch: pa.Table) -> Columns:
    words = split_words(batch["text"], WHITE_SPACE)
    doc_ids = batch["doc_id"].to_numpy()
    # Word codes are assigned in order of first occurrence, so a first occurrence can be stored as zero.
    seen_before = ~is_run_start(np.maximum.accumulate(words.codes))
    # Codes 1 and 2 are reserved for the begin and end tokens.
    codes = np.insert(
        (words.codes + 3) * seen_before,
        np.repeat(words.offsets, 2)[1:-1],
        np.tile([1, 2], len(batch)),
    )
    packed = pack_arrays(doc_ids, words.counts, codes, words.hashes())
    return {
        "chunk": doc_ids[:1],
        "tokens": [len(words.codes) + len(batch)],
        "packed": [packed],
    }


def _emit_ngrams(
    n: int,
    partitions: int,
    homes: range,
    route: ShuffleRoute,
    with_counts: bool,
    chunks: pa.Table,
) -> Columns:
    def build_messages(chunk_id: pa.Scalar, packed: pa.Scalar) -> MessageBatch:
        occurrences = _Chunk(packed.as_py()).ngrams(
            n, lambda hashes: in_buckets(hashes, homes, partitions)
        )
        ngrams, counts = np.unique(occurrences, return_counts=True)
        columns = (ngrams, counts) if with_counts else (ngrams,)
        return MessageBatch.of(
            chunk_id.as_py(), assign_buckets(ngrams, partitions), *columns
        )

    return route.post(map(build_messages, chunks["chunk"], chunks["packed"]))


def _aggregate_counts(
    min_count: int, are_histories: bool, back: ShuffleRoute, delivered: pa.Table
) -> Columns:
    """Sum a partition's n-gram counts, and emit one table row plus the totals for each chunk in request order.

    Only the table row has ``frequencies``: a histogram of the low counts, with a final bin for all higher counts.
    The table is kept only for histories. Their responses include table indices, which are smaller to send than hashes.
    """
    requests = MessageBatch.received(delivered)
    ngrams, inverse = distinct_hashes(requests.columns[0])
    totals = np.bincount(inverse, requests.columns[1]).astype(np.int64)
    overflow_bin = MAX_DISCOUNTED_COUNT + 2
    frequencies = np.bincount(
        np.minimum(totals[ngrams != _BEGIN], overflow_bin), minlength=overflow_bin + 1
    )[1:]
    in_model = totals >= min_count
    columns = (
        (totals * in_model, lengths_to_offsets(in_model).view(np.uint64))
        if are_histories
        else (totals * in_model,)
    )
    replies = back.post([requests.answered(*(column[inverse] for column in columns))])
    return {
        "address": [requests.receivers[0], *replies["address"]],
        "packed": [
            pack_arrays(ngrams[in_model], totals[in_model]) if are_histories else None,
            *replies["packed"],
        ],
        "frequencies": [frequencies, *(None for _ in replies["address"])],
    }


def _build_count_table(min_count: int, delivered: pa.Table) -> Columns:
    hashes, counts = MessageBatch.received(delivered).columns
    ngrams, inverse = distinct_hashes(hashes)
    totals = np.bincount(inverse, counts).astype(np.int64)
    in_model = totals >= min_count
    return {
        "partition": delivered["partition"][:1],
        "packed": [pack_arrays(ngrams[in_model], totals[in_model])],
    }


def _emit_masses(
    partitions: int,
    route: ShuffleRoute,
    smoothing: Smoothing,
    chunk_row: pa.Table,
    replies: pa.Table,
) -> Columns:
    """Emit the discounted count and lower-order probability mass of each history's unpruned followers.

    Each occurrence of an n-gram contributes an equal fraction, so every n-gram is counted exactly once across chunks.
    For a single follower, only its count is sent. Histories of ``n`` tokens are routed to ``n * partitions + partition``.
    """
    chunk = _Chunk(chunk_row["packed"][0].as_py())
    responses = {
        n: messages
        for n in smoothing.discounts
        if (messages := _get_ngram_responses(n, replies))
    }
    indices = {n: chunk.places(n) for n in responses}
    counts = {
        n: _expand_to_tokens(messages.columns[0], indices[n])
        for n, messages in responses.items()
    }

    def build_messages(n: int) -> MessageBatch:
        table_indices = responses[n].columns[1]
        in_model = counts[n + 1][1:] > 0
        is_single = counts[n][:-1] == counts[n + 1][1:]
        single_positions = np.flatnonzero(in_model & is_single) + 1
        multi_positions = np.flatnonzero(in_model & ~is_single) + 1
        follower_counts = np.zeros(len(table_indices), np.int64)
        follower_counts[indices[n][single_positions - 1]] = counts[n][single_positions]
        totals = counts[n + 1][multi_positions]
        history_indices = indices[n][multi_positions - 1]
        masses = (
            smoothing.discounts[n + 1].take(totals, mode="clip"),
            smoothing.probabilities(n, counts, multi_positions) / totals,
        )
        sums = (
            np.bincount(history_indices, mass, len(table_indices)) for mass in masses
        )
        messages = responses[n].answered(table_indices, *sums, follower_counts)
        return messages._replace(receivers=n * partitions + messages.receivers)

    return route.post(build_messages(n) for n in responses if n + 1 in responses)


def _compute_backoff_weights(table: pa.Table, delivered: pa.Table) -> Columns:
    """Compute each history's backoff weight, which redistributes its leftover probability mass over unseen followers."""
    if not delivered:
        return {"partition": table["partition"], "packed": table["packed"]}
    ngrams, counts = unpack(table["packed"][0].as_py())
    indices, *masses, received_counts = MessageBatch.received(delivered).columns
    # A pruned n-gram contributes only zeros, at the next table index, which may be one past the end.
    discounted_counts, lower_order_mass = (
        np.bincount(indices.view(np.int64), mass, len(ngrams))[: len(ngrams)]
        for mass in masses
    )
    weights = np.log10(
        (1 - discounted_counts / (counts + 1)) / (1 - lower_order_mass)
    ).astype(np.float32)
    follower_counts = np.zeros(len(ngrams), np.int64)
    single_rows = np.flatnonzero(received_counts > 0)
    follower_counts[indices[single_rows]] = received_counts[single_rows]
    return {
        "partition": table["partition"],
        "packed": [pack_arrays(ngrams, counts, weights, follower_counts)],
    }


def _lookup_ngrams(back: ShuffleRoute, delivered: pa.Table, table: pa.Table) -> Columns:
    """Look up the requested n-grams and respond in request order, so the hashes need not be sent back."""
    requests = MessageBatch.received(delivered)
    (hashes,) = requests.columns
    results = _missing_ngram_defaults(len(hashes))
    if table:
        ngrams, *columns = unpack(table["packed"][0].as_py())
        found, indices = lookup_sorted(ngrams, hashes)
        rows = np.flatnonzero(found)
        # A table whose n-grams have no followers stores only counts, so the other columns keep their defaults.
        for result, column in zip(results, columns, strict=False):
            result[rows] = column[indices]
    return back.post([requests.answered(*results)])


def _score_chunk(
    smoothing: Smoothing, vocabulary_size: int, chunk_row: pa.Table, replies: pa.Table
) -> Columns:
    chunk = _Chunk(chunk_row["packed"][0].as_py())
    indices = {}
    columns = {}
    counts = {}
    for n in smoothing.discounts:
        responses, indices[n] = _get_ngram_responses(n, replies), chunk.places(n)
        columns[n] = responses.columns if responses else _missing_ngram_defaults(0)
        counts[n] = _expand_to_tokens(columns[n][0], indices[n])

    def get_weights(n: int, positions: np.ndarray) -> np.ndarray:
        weights, follower_counts = (
            _expand_to_tokens(column, indices[n][positions])
            for column in columns[n][1:]
        )
        single_rows = np.flatnonzero(follower_counts > 0)
        weights[single_rows] = smoothing.single_follower_weights(
            n, counts, positions[single_rows], follower_counts[single_rows]
        )
        return weights

    is_scored = chunk.reaches(2)
    log_probs = np.zeros(len(chunk.codes))
    log_probs[is_scored] = smoothing.log_probabilities(
        len(counts), counts, get_weights, np.flatnonzero(is_scored)
    )
    base_log_probs = np.log10(
        (counts[1] + 1) / (smoothing.tokens + vocabulary_size + 1)
    )
    return {
        "doc_id": chunk.doc_ids,
        "n_tokens": list_sums(is_scored, chunk.offsets),
        "n_known": list_sums(is_scored & (counts[1] > 0), chunk.offsets),
        "base_score": list_sums(base_log_probs * is_scored, chunk.offsets),
        "score": list_sums(log_probs, chunk.offsets),
    }
