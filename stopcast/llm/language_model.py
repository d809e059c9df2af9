"""Scoring documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. The weights depend on how often the token's context was seen. They are learned by
expectation-maximisation on training documents that are *deleted* from the counts for that purpose.

The counts are as large as the corpus, so they are never collected, broadcast or pruned:

1. Documents are tokenised once into *chunks* of bounded size. These are stored in a bucketed table
   and are never shuffled; responses are partitioned to match them instead.
2. Each chunk pre-aggregates its n-grams and hash-partitions them into requests to *shards*. This
   limits skew: even the most frequent word reaches its shard only once per chunk.
3. Each shard sums the counts it receives and returns the totals to every chunk in request order.
4. A chunk and its responses are all that is needed to score its documents.

Steps 2 and 3 run once per order. An n-gram is *shared* if it occurs in training, and in more than
one chunk. For any other, a chunk's local count is the total, and the same goes for every longer
n-gram that contains it. From order 3 on, those longer ones are not requested. For bigrams this
would save little, since nearly all tokens are shared words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from stopcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    factorize,
    mix64,
    get_parent_indices,
    unpack,
)
from stopcast.llm.frames import DOC_ID, TEXT, map_groups, map_slices
from stopcast.llm.words import NON_WHITESPACE, TokenizedTexts
from stopcast.sources.storage import BucketedScratch, Scratch, materialize

_END, _START = np.uint64(1), np.uint64(2)
_NUM_COUNT_BUCKETS = 64
_MIN_SHARDS = 256
_CONVERGENCE_TOLERANCE = 2e-4

_CHUNK_SCHEMA = (
    "deleted boolean, doc_ids array<long>, trains array<boolean>, lengths array<long>, "
    "n_tokens long, train_tokens long, train_documents long, vocabulary binary, tokens binary"
)
_REQUEST_SCHEMA = (
    "shard long, chunk long, deleted boolean, grams array<long>, counts array<int>"
)
_RESPONSE_SCHEMA = (
    "chunk long, shard long, n_seen long, counts array<long>, kept_counts array<long>"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def _tokenise(batch: pa.RecordBatch) -> Iterator[list]:
    """Tokenise a batch into up to two chunks: one for deleted documents and one for the rest."""
    for is_deleted in (False, True):
        subset = batch.filter(pc.equal(batch["deleted"], is_deleted))
        if len(subset):
            words = TokenizedTexts.of(subset[TEXT], NON_WHITESPACE)
            vocabulary, codes = factorize(
                np.insert(words.hashes(), words.bounds[1:], _END)
            )
            lengths, is_train = words.counts() + 1, subset["trains"].to_numpy(
                zero_copy_only=False
            )
            list_columns = (
                to_list_array(values, [0, len(subset)])
                for values in (subset[DOC_ID], is_train, lengths)
            )
            sizes = [len(codes)], [lengths[is_train].sum()], [is_train.sum()]
            # Group bytes by significance (byte stream split) so that the high bytes compress well.
            tokens = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield [
                [is_deleted],
                *list_columns,
                *sizes,
                [vocabulary.tobytes()],
                [tokens],
            ]


class _Chunk:
    """A chunk of tokenised documents, deserialised from one stored row."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, index: int = 0):
        self.number = rows["chunk"][index].as_py()
        self.deleted = rows["deleted"][index].as_py()
        self.doc_ids = rows["doc_ids"][index].values
        self.trains = rows["trains"][index].values.to_numpy(zero_copy_only=False)
        self.lengths = rows["lengths"][index].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        byte_planes = np.frombuffer(
            rows["tokens"][index].as_buffer(), np.uint8
        ).reshape(4, -1)
        codes = np.ascontiguousarray(byte_planes.T).view(np.int32).ravel()
        self.tokens = np.frombuffer(rows["vocabulary"][index].as_py(), np.uint64)[codes]

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self) -> Iterator[np.ndarray]:
        """Yield, for each order from 1 on, the hash of the n-gram that ends at each token."""
        hashes = self.tokens
        while True:
            yield hashes
            hashes = mix64(self.previous(hashes, _START) * GOLDEN_GAMMA + self.tokens)


def _assign_shards(
    grams: np.ndarray, counts: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's shard and the indices that sort the n-grams into request order.

    Within a shard they are sorted by count, as runs of equal counts compress well in the shuffle.
    """
    shards = (grams % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    return shards, np.lexsort(
        (counts.astype(np.min_scalar_type(counts.max(initial=0))), shards)
    )


def _count_ngrams(
    hashes: np.ndarray, trains: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, each token's index into them, and their training counts."""
    ngrams, codes = factorize(hashes)
    return (
        ngrams,
        codes,
        np.bincount(codes[trains], minlength=len(ngrams)).astype(np.int32),
    )


class _NgramLookup:
    """A chunk's count lookup for the n-grams of one order that end at the selected tokens."""

    def __init__(
        self,
        chunk: _Chunk,
        order: int,
        hashes: np.ndarray,
        mask: np.ndarray,
        n_shards: int,
    ):
        self.chunk = chunk
        self.order = order
        self.hashes = hashes
        self.chosen = mask
        self.trains = np.repeat(chunk.trains, chunk.lengths)
        self.grams, self.codes, self.counts = _count_ngrams(
            hashes[mask], self.trains[mask]
        )
        self.shards, self.asked = _assign_shards(self.grams, self.counts, n_shards)

    def questions(self) -> pa.RecordBatch:
        """Build one request row for each shard that has any of the n-grams."""
        shard_starts = np.flatnonzero(is_run_start(self.shards[self.asked]))
        offsets = np.append(shard_starts, len(self.asked))
        return pa.record_batch(
            {
                "shard": self.shards[self.asked[shard_starts]].astype(np.int64),
                "chunk": np.full(len(shard_starts), self.chunk.number),
                "deleted": np.full(len(shard_starts), self.chunk.deleted),
                "grams": to_list_array(self.grams[self.asked].view(np.int64), offsets),
                "counts": to_list_array(self.counts[self.asked], offsets),
            }
        )

    def answered(self, answers: pa.Table, column: str) -> np.ndarray:
        """Return each token's n-gram count from the shard responses, or 0 if it is not shared."""
        responses = answers.filter(pc.equal(answers["order"], self.order)).sort_by(
            "shard"
        )
        totals = np.empty(len(self.grams), np.int64)
        totals[self.asked] = unpack(responses[column])[0].to_numpy()
        token_counts = np.zeros(len(self.hashes), np.int64)
        token_counts[self.chosen] = totals[self.codes]
        return token_counts

    def own_counts(self) -> np.ndarray:
        """Return the chunk-local training count of each token's n-gram, selected or not."""
        _, codes, counts = _count_ngrams(
            self.hashes[~self.chosen], self.trains[~self.chosen]
        )
        token_counts = np.empty(len(self.hashes), np.int32)
        token_counts[self.chosen], token_counts[~self.chosen] = (
            self.counts[self.codes],
            counts[codes],
        )
        return token_counts


def _iter_lookups(
    chunk: _Chunk, first: int, n_shards: int, answers: pa.Table | None = None
) -> Iterator[_NgramLookup]:
    """Yield a chunk's lookups from order ``first`` (1 or 2) on. Orders above 2 need ``answers``."""
    may_be_shared = np.ones(len(chunk.tokens), bool)
    for order, hashes in enumerate(islice(chunk.grams(), first - 1, None), start=first):
        lookup = _NgramLookup(chunk, order, hashes, may_be_shared, n_shards)
        yield lookup
        if order >= 2:
            is_shared = lookup.answered(answers, "counts") > 0
            may_be_shared = is_shared & chunk.previous(is_shared, True)


def _build_requests(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            yield next(_iter_lookups(_Chunk(batch, index), order, n_shards)).questions()


def _build_higher_order_requests(
    order: int, n_shards: int, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    lookup = next(
        islice(_iter_lookups(_Chunk(rows), 2, n_shards, answers), order - 2, None)
    )
    return pa.Table.from_batches([lookup.questions()])


def _aggregate_shard_counts(questions: pa.Table) -> list:
    """Sum a shard's n-gram counts. Deleted chunks also get totals that exclude all deleted chunks.

    The response's ``counts`` value is 0 for an n-gram that is not shared.
    """
    requested_ngrams, offsets = unpack(questions["grams"])
    ngrams, codes = factorize(requested_ngrams.to_numpy())
    counts = unpack(questions["counts"])[0].to_numpy()
    is_deleted = questions["deleted"].to_numpy()
    deleted_indices = np.flatnonzero(np.repeat(is_deleted, np.diff(offsets)))
    totals = np.bincount(codes, counts).astype(np.int64)
    kept_counts = totals - np.bincount(
        codes[deleted_indices], counts[deleted_indices], len(ngrams)
    )
    n_seen = np.zeros(len(questions), np.int64)
    n_seen[0] = np.count_nonzero(totals)
    totals *= np.bincount(codes) > 1
    return [
        questions["chunk"],
        questions["shard"],
        n_seen,
        to_list_array(totals[codes], offsets),
        to_list_array(
            kept_counts[codes[deleted_indices]].astype(np.int64),
            lengths_to_offsets(np.diff(offsets) * is_deleted),
        ),
    ]


@dataclass(frozen=True)
class _CountReader:
    """Reads one count column from the shard responses and holds the matching corpus totals."""

    column: str
    order: int
    n_shards: int
    n_words: int
    n_tokens: int
    n_documents: int

    def at_tokens(self, chunk: _Chunk, answers: pa.Table) -> list[np.ndarray]:
        """Return, for each order, the count of the n-gram that ends at each token."""
        counts_by_order = []
        for lookup in islice(
            _iter_lookups(chunk, 1, self.n_shards, answers), self.order
        ):
            totals = lookup.answered(answers, self.column)
            # No local fallback for kept_counts: it excludes the deleted chunks that read it.
            if self.column == "counts":
                totals = np.where(totals > 0, totals, lookup.own_counts())
            counts_by_order.append(totals)
        return counts_by_order

    def estimates(
        self, chunk: _Chunk, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its probability under the uniform model and every order.

        The bucket encodes the longest observed context and the bit length of its count.
        """
        estimates = np.empty((self.order + 1, len(chunk.tokens)))
        estimates[0] = 1 / (self.n_words + 1)
        buckets = np.zeros(len(chunk.tokens), np.int32)
        context_counts = np.full(len(chunk.tokens), self.n_tokens)
        for order, ngram_counts in enumerate(counts, start=1):
            estimates[order] = ngram_counts / np.maximum(context_counts, 1)
            np.copyto(
                buckets,
                order * _NUM_COUNT_BUCKETS + np.frexp(context_counts)[1],
                where=context_counts > 0,
            )
            context_counts = chunk.previous(ngram_counts, self.n_documents)
        return buckets, estimates

    def evidence(self, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Return the probability estimates for a chunk's tokens, as one matrix per bucket."""
        chunk = _Chunk(rows)
        buckets, estimates = self.estimates(chunk, self.at_tokens(chunk, answers))
        unique_buckets, estimates = np.flatnonzero(
            np.bincount(buckets)
        ), estimates.astype(np.float32)
        matrices = [
            estimates[:, buckets == bucket].tobytes() for bucket in unique_buckets
        ]
        return pa.table(
            {"bucket": unique_buckets, "estimates": pa.array(matrices, pa.binary())}
        )

    def scores(
        self, weights: np.ndarray, rows: pa.Table, answers: pa.Table
    ) -> pa.Table:
        """Score each document in a chunk."""
        chunk = _Chunk(rows)
        counts = self.at_tokens(chunk, answers)
        buckets, estimates = self.estimates(chunk, counts)
        mixture_probs = sum(
            probs * weights[buckets, order] for order, probs in enumerate(estimates)
        )
        add_one_probs = (counts[0] + 1) / (self.n_tokens + self.n_words + 1)
        return pa.table(
            {
                DOC_ID: chunk.doc_ids,
                "held_out": ~chunk.trains,
                "n_tokens": chunk.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, chunk.starts, dtype=np.int64),
                "train_tokens": np.full(len(chunk.lengths), self.n_tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), chunk.starts),
                "score": np.add.reduceat(np.log10(mixture_probs), chunk.starts),
            }
        )


def _compute_expected_counts(weights: np.ndarray, batches: Iterator[pa.RecordBatch]):
    """Run the E-step on one partition, yielding expected token counts per bucket and order."""
    expected_counts = np.zeros_like(weights)
    for batch in batches:
        for bucket, blob in zip(
            batch["bucket"].to_pylist(), batch["estimates"], strict=True
        ):
            estimates = np.frombuffer(blob.as_py(), np.float32).reshape(
                weights.shape[1], -1
            )
            expected_counts[bucket] += weights[bucket] * (
                estimates @ (1 / (weights[bucket] @ estimates))
            )
    cells = np.flatnonzero(expected_counts)
    yield pa.record_batch({"cell": cells, "tokens": expected_counts.ravel()[cells]})


def _learn_weights(estimates_df: DataFrame, order: int, max_steps: int) -> np.ndarray:
    """Fit the weights by EM until a step gains less than ``_CONVERGENCE_TOLERANCE`` nats per token.

    Each order whose context was observed gets a pseudocount of one, so that a bucket without
    data weights those orders uniformly. The other orders get zero weight.
    """
    max_orders = get_parent_indices(np.arange(order + 2) * _NUM_COUNT_BUCKETS)
    prior = (np.arange(order + 1) <= max_orders[:, None]).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(max_steps):
        partial_counts_df = estimates_df.mapInArrow(
            partial(_compute_expected_counts, weights), "cell long, tokens double"
        )
        expected_counts = prior.copy()
        for cell, count in partial_counts_df.groupBy("cell").sum("tokens").collect():
            expected_counts.flat[cell] += count
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        active = prior > 0
        if (
            np.average(
                np.log(weights[active] / prev_weights[active]),
                weights=expected_counts[active],
            )
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights


def _cogroup_with_responses(
    chunks_df: DataFrame, answers: DataFrame, func: Callable, schema: str
):
    cogrouped = chunks_df.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return cogrouped.applyInArrow(lambda rows, responses: func(rows, responses), schema)


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, and the mixture weights indexed by longest order, count bucket and order."""

    scores: DataFrame
    weights: np.ndarray


def score_documents(
    documents_df: DataFrame,
    trains: Column,
    order: int = 3,
    deleted_percent: int = 10,
    max_steps: int = 20,
    chunk_bytes: int = 3 << 20,
    shard_tokens: int = 1 << 20,
) -> ScoredCorpus:
    """Fit the model on the rows where ``trains`` is true, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. All
    out-of-vocabulary words count as one entry in the uniform distribution. The weights are fitted
    on ``deleted_percent`` of the training texts; the scores then use the counts of all of them.

    The scores have one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (the log10 probability under an add-one unigram model) and
    ``score`` (the same under the mixture). Null text is treated as empty and null ``trains`` as
    false. Rows are not deduplicated. Without training rows both scores are 0. N-grams are keyed by
    64-bit hashes. ``chunk_bytes`` and ``shard_tokens`` bound memory and do not change the result.
    """
    trains = coalesce(trains, lit(False))
    deleted_col = trains & (pmod(xxhash64(TEXT), lit(100)) < deleted_percent)
    texts_df = documents_df.select(col(DOC_ID).cast("long"), TEXT, trains, deleted_col)
    texts_df = texts_df.toDF(DOC_ID, TEXT, "trains", "deleted")
    chunks_df = map_slices(
        texts_df, _tokenise, _CHUNK_SCHEMA, max_bytes=chunk_bytes, max_rows=chunk_bytes
    )
    chunks_df = chunks_df.withColumn("chunk", monotonically_increasing_id())

    with BucketedScratch(
        documents_df.sparkSession, "chunk", compression="zstd"
    ) as scratch:
        chunks_df = scratch.append("chunks", chunks_df)
        split_totals = np.zeros((2, 3), np.int64)
        totals_df = chunks_df.groupBy("deleted").sum(
            "n_tokens", "train_tokens", "train_documents"
        )
        for is_deleted, *totals in totals_df.collect():
            split_totals[int(is_deleted)] = totals
        n_tokens, *train_totals = split_totals.sum(axis=0).tolist()
        n_shards = max(_MIN_SHARDS, n_tokens // shard_tokens)

        responses_df = None
        for n in range(1, order + 1):
            if n <= 2:
                requests_df = chunks_df.mapInArrow(
                    partial(_build_requests, n, n_shards), _REQUEST_SCHEMA
                )
            else:
                lower_order_df = responses_df.filter(col("order") >= 2).drop(
                    "n_seen", "kept_counts"
                )
                build_requests = partial(_build_higher_order_requests, n, n_shards)
                requests_df = _cogroup_with_responses(
                    chunks_df, lower_order_df, build_requests, _REQUEST_SCHEMA
                )
            new_responses_df = map_groups(
                requests_df.groupBy("shard"), _aggregate_shard_counts, _RESPONSE_SCHEMA
            )
            new_responses_df = new_responses_df.repartition(scratch.n_buckets, "chunk")
            responses_df = scratch.append(
                "answers", new_responses_df.withColumn("order", lit(n))
            )
        vocab_size = (
            responses_df.filter(col("order") == 1).agg(F.sum("n_seen")).first()[0] or 0
        )
        responses_df = responses_df.drop("n_seen")

        tuning_reader = _CountReader(
            "kept_counts", order, n_shards, vocab_size, *split_totals[0, 1:].tolist()
        )
        estimates_df = _cogroup_with_responses(
            chunks_df.filter("deleted"),
            responses_df.filter(size("kept_counts") > 0),
            tuning_reader.evidence,
            "bucket long, estimates binary",
        )
        with Scratch(documents_df.sparkSession) as tuning_scratch:
            weights = _learn_weights(
                tuning_scratch.keep(estimates_df), order, max_steps
            )

        score_chunk = partial(
            _CountReader("counts", order, n_shards, vocab_size, *train_totals).scores,
            weights,
        )
        scores_df = materialize(
            _cogroup_with_responses(
                chunks_df, responses_df.drop("kept_counts"), score_chunk, _SCORE_SCHEMA
            )
        )
    return ScoredCorpus(
        scores_df, weights.reshape(order + 1, _NUM_COUNT_BUCKETS, order + 1)
    )
