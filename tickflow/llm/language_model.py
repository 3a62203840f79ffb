"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Every context that occurs at least twice is a candidate, and is retained if its next-word distribution diverges from its
parent's. A word is predicted from the longest retained suffix. The tree grows with the corpus and has two parts:

- The *trunk* holds the contexts that are frequent enough to cause task skew. Its nodes are broadcast. Its next-word
  counts and the vocabulary stay distributed, bucketed so that each probability needs data from only one bucket: rare
  words are bucketed by the word alone, and frequent words by the word and its predecessor, which spreads hot keys
  evenly.
- The *branches* hold all other contexts. A context is bucketed by its shortest suffix outside the trunk, which is its
  last word unless that word is a hot key. Branches are larger than their source texts, so the model stores the
  deduplicated training texts as symbols and rebuilds the branches from them at scoring time.

During scoring, each token is shuffled with its history to its branch's bucket, only once even if its text is used for
both training and scoring. The bucket sends deduplicated lookup requests to the trunk, builds its branches and returns
the probabilities. Histories overlap, so they are several times larger than the texts. Buckets are therefore processed
in rounds, and each round's shuffle files are cleaned up before the next round starts.

Counts, lookup requests and responses are shuffled as packed arrays, one per sender and destination bucket. These arrays
get shorter and more numerous as the corpus grows, so tasks always pack and process them in batches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickflow.llm.arrays import Ragged, lengths_to_offsets, run_starts
from tickflow.llm.batches import (
    Batches,
    arrow_schema,
    group_by_budget,
    map_batches,
    split_batches,
)
from tickflow.llm.branches import Branches, NGrams, Histories, TrunkProbabilities
from tickflow.llm.packing import (
    pack,
    pack_sorted,
    pack_split,
    unpack,
    unpack_sorted,
    unpack_split,
)
from tickflow.llm.suffix_tree import (
    ROOT,
    Contexts,
    CountLookup,
    Transitions,
    SuffixTree,
    find_frequent_contexts,
    tokenize,
)
from tickflow.session import materialise_and_clean_shuffles, get_parallelism

_TOKEN_FIELDS = "symbols binary, wide_symbols binary, states binary, wide_states binary"
BLOCKS_SCHEMA = f"n_tokens long, digests array<binary>, lengths binary, copies binary, {_TOKEN_FIELDS}"
NGRAMS_SCHEMA = f"bucket int, block long, learnt boolean, texts binary, counts binary, {_TOKEN_FIELDS}, older binary, wide_older binary"
COUNTS_SCHEMA = "bucket int, symbols binary, states binary, counts binary"
LOOKUP_REQUESTS_SCHEMA = (
    "bucket int, sender int, part int, symbols binary, states binary"
)
LOOKUP_RESPONSES_SCHEMA = "bucket int, sender int, part int, answers binary"
PREDICTIONS_SCHEMA = (
    "block long, texts binary, word_counts binary, logs binary, n_retained long"
)
SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

TRANSITIONS_PER_BATCH = 1 << 18

# Limit on the words that are dictionary-encoded as small integers. The rest are represented by their hashes.
MAX_VOCABULARY_WORDS = 1 << 18

# An n-gram takes about twice the space of a transition.
BRANCH_BUCKETS_PER_BUCKET = 2

ArrowRows = pa.Table | pa.RecordBatch


@dataclass(frozen=True)
class TreeSettings:
    """Pruning, smoothing and partitioning settings for the suffix tree.

    ``min_divergence`` is the minimum Kullback-Leibler divergence, in nats, of a context from its parent. It uses a
    leave-one-out estimate, so a context cannot pass by overfitting its few examples. ``discount`` and ``concentration``
    control smoothing. A task holds ``block_bytes`` of text and the transitions of ``bucket_tokens`` tokens at a time;
    neither setting affects the result. For a very large corpus, raise both as far as memory allows, since fewer, longer
    arrays reduce the shuffle size.

    A context that occurs once has a leave-one-out divergence of 0, so a ``min_context_count`` of 2 is lossless.
    Contexts that precede at least ``broadcast_share`` of all tokens go into the trunk, which then has at most
    ``2 * max_depth / broadcast_share`` nodes. This threshold only affects where a context is stored.
    """

    max_depth: int = 4
    min_context_count: int = 2
    min_divergence: float = 0.02
    discount: float = 0.9
    concentration: float = 50.0
    block_bytes: int = 4 << 20
    bucket_tokens: int = 2_000_000
    broadcast_share: float = 2e-5

    def __post_init__(self):
        if not (
            self.broadcast_share > 0
            and 0 <= self.discount <= 1
            and self.concentration > 0
        ):
            raise ValueError(
                "the share and the concentration must be positive, and the discount in [0, 1]"
            )
        if self.min_context_count < 1:
            raise ValueError("a context must occur at least once")


def _pack_transitions(
    transitions: Transitions, offsets: np.ndarray
) -> Iterator[pa.Array]:
    """Yield the packed ``symbols``, ``states`` and ``counts`` columns, split into rows at ``offsets``."""
    yield pack_sorted(Ragged(transitions.symbols, offsets))
    yield pack(Ragged(transitions.states, offsets))
    yield pack(Ragged(transitions.counts, offsets))


def _unpack_transitions(rows: ArrowRows) -> Transitions:
    states = unpack(rows["states"]).values
    counts = unpack(rows["counts"]).values
    return Transitions(
        unpack_sorted(rows["symbols"]).values,
        states.view(np.int64),
        counts.view(np.int64),
    )


def _unpack_split_column(rows: ArrowRows, col_name: str) -> np.ndarray:
    return unpack_split(rows[col_name], rows[f"wide_{col_name}"]).values


def _unpack_tokens(rows: ArrowRows) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the symbols and states from block rows or n-gram rows."""
    return _unpack_split_column(rows, "symbols"), _unpack_split_column(
        rows, "states"
    ).view(np.int64)


def _unpack_ngrams(rows: ArrowRows, contexts: Contexts, max_depth: int) -> NGrams:
    symbols, states = _unpack_tokens(rows)
    older_symbols = np.zeros((len(states), max_depth), np.uint64)
    older_symbols[_beyond_trunk_mask(contexts, states, max_depth)] = (
        _unpack_split_column(rows, "older")
    )
    return NGrams(
        symbols, states, older_symbols, unpack(rows["counts"]).values.view(np.int64)
    )


def _beyond_trunk_mask(
    contexts: Contexts, states: np.ndarray, max_depth: int
) -> np.ndarray:
    """Select the ``NGrams.older`` entries between each state's depth and ``max_depth``. Only these are shuffled."""
    return (contexts.depths[:, None] + np.arange(max_depth) < max_depth).take(
        states, axis=0
    )


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a sequential id. Groups are few and equal in size, so partition them round-robin rather than by hash."""
    return df.repartitionById(get_parallelism(df.sparkSession), id_col).groupBy(id_col)


def _tokenize_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[pa.Table, Ragged]]:
    for block_batches in group_by_budget(
        split_batches(batches, "text"), lambda batch: batch.nbytes, block_bytes
    ):
        yield pa.Table.from_batches(block_batches), Ragged.concatenate(
            [tokenize(batch["text"]) for batch in block_batches]
        )


def _single_row_batches(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    return documents.groupBy(_text_digest()).agg(
        first("text").alias("text"), count("*").alias("copies")
    )


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_tokens")).first()[0] or 0


def _encode_blocks(
    texts: DataFrame, contexts: Contexts, settings: TreeSettings
) -> DataFrame:
    """Encode distinct texts as symbols and states, one block per row. ``copies`` is each text's training count."""
    contexts_bc = texts.sparkSession.sparkContext.broadcast(contexts)

    def encode(batches: Batches):
        for rows, tokens in _tokenize_blocks(batches, settings.block_bytes):
            text_offsets = lengths_to_offsets([len(rows)])
            token_offsets = lengths_to_offsets([len(tokens.values)])
            yield (
                token_offsets[1:],
                [rows["digest"].to_pylist()],
                pack(Ragged(tokens.lengths, text_offsets)),
                pack(Ragged(rows["copies"].to_numpy(), text_offsets)),
                *pack_split(
                    Ragged(contexts_bc.value.symbols(tokens.values), token_offsets)
                ),
                *pack_split(
                    Ragged(contexts_bc.value.longest_suffixes(tokens), token_offsets)
                ),
            )

    encoded = map_batches(texts, encode, BLOCKS_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = materialise_and_clean_shuffles(encoded)
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    return blocks.coalesce(
        max(math.ceil(_count_tokens(blocks) / settings.bucket_tokens), num_cores)
    )


def _decode_block(block: pa.RecordBatch) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return a block's texts as symbols, the state of each token, and the training count of each text."""
    symbols, states = _unpack_tokens(block)
    lengths, text_counts = (
        unpack(block[name]).values.view(np.int64) for name in ("lengths", "copies")
    )
    return Ragged(symbols, lengths_to_offsets(lengths)), states, text_counts


def _hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each key to a bucket using Fibonacci (golden-ratio multiplicative) hashing."""
    hashes = keys * np.uint64(0x9E3779B97F4A7C15)
    hashes >>= 32
    hashes *= np.uint64(num_buckets)
    hashes >>= 32
    return hashes.astype(np.min_scalar_type(num_buckets))


def _group_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by bucket, the distinct bucket ids, and each bucket's offset in that order."""
    order = bucket_ids.argsort(kind="stable")
    starts = run_starts(bucket_ids[order])
    return order, bucket_ids[order[starts]], np.append(starts, len(order))


class _TransitionRouting(NamedTuple):
    """The ``distinct`` transitions, split into ``buckets`` at ``offsets``. ``places`` maps each token to its transition."""

    distinct: Transitions
    buckets: np.ndarray
    offsets: np.ndarray
    places: np.ndarray


def _route_transitions(
    contexts: Contexts, tokens: Transitions, num_buckets: int
) -> _TransitionRouting:
    """Deduplicate transitions and group them by bucket. Their order does not depend on the order of the tokens."""
    distinct, token_indices = tokens.distinct(contexts)
    salts = contexts.nearest(contexts.depths == 1)[
        distinct.states
    ] * contexts.is_frequent(distinct.symbols)
    order, bucket_ids, offsets = _group_by_bucket(
        _hash_to_buckets(
            distinct.symbols + (salts.astype(np.uint64) << 32), num_buckets
        )
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return _TransitionRouting(
        distinct.where(order), bucket_ids, offsets, inverse_order[token_indices]
    )


def _find_trunk_contexts(
    texts: DataFrame, settings: TreeSettings
) -> tuple[Contexts, int]:
    """Return a superset of the contexts that reach ``broadcast_share``, and the total token count.

    Each block emits the contexts that reach half the threshold locally. A context's omitted occurrences then total less
    than half the global threshold, so any context that reaches the threshold has at least half of it in emitted counts.
    """
    half_share = settings.broadcast_share / 2

    def count_local_contexts(batches: Batches):
        for _, tokens in _tokenize_blocks(batches, settings.block_bytes):
            yield from find_frequent_contexts(tokens, settings.max_depth, half_share)

    local_counts = map_batches(
        texts, count_local_contexts, "key long, parent long, depth long, count long"
    )
    global_counts = materialise_and_clean_shuffles(
        local_counts.groupBy("key", "parent", "depth").agg(
            F.sum("count").alias("count")
        )
    )
    total_tokens = (
        global_counts.where(col("depth") == 0).agg(F.sum("count")).first()[0] or 0
    )
    is_frequent = col("count") >= half_share * total_tokens
    nodes = global_counts.where((col("depth") > 0) & is_frequent)
    words = (
        global_counts.where((col("depth") == 1) & ~is_frequent)
        .orderBy(desc("count"), "key")
        .limit(MAX_VOCABULARY_WORDS)
    )
    return (
        Contexts.of(nodes.toArrow(), words.select("key").toArrow()["key"].to_numpy()),
        total_tokens,
    )


def _count_transitions(
    blocks: DataFrame, contexts: Contexts, num_buckets: int
) -> DataFrame:
    contexts_bc = blocks.sparkSession.sparkContext.broadcast(contexts)
    output_schema = arrow_schema(COUNTS_SCHEMA)

    def count_per_block(batches: Batches):
        for texts, states, text_counts in map(
            _decode_block, _single_row_batches(batches)
        ):
            routing = _route_transitions(
                contexts_bc.value,
                Transitions(texts.values, states, text_counts.repeat(texts.lengths)),
                num_buckets,
            )
            yield routing.buckets, *_pack_transitions(routing.distinct, routing.offsets)

    def merge_counts(key: tuple, rows: pa.Table) -> pa.Table:
        merged = _unpack_transitions(rows).with_suffixes(contexts_bc.value)
        return pa.table(
            [
                [key[0].as_py()],
                *_pack_transitions(merged, lengths_to_offsets([len(merged.counts)])),
            ],
            schema=output_schema,
        )

    partial_counts = _group_round_robin(
        map_batches(blocks, count_per_block, COUNTS_SCHEMA), "bucket"
    )
    return materialise_and_clean_shuffles(
        partial_counts.applyInArrow(merge_counts, COUNTS_SCHEMA)
    )


def _sum_by_node(
    counts: DataFrame, metrics_fn, num_nodes: int, schema: str
) -> list[np.ndarray]:
    """Apply ``metrics_fn`` to each bucket's transitions and sum the resulting per-node arrays."""
    metrics_schema = arrow_schema(schema)

    def compute_partial_sums(batches: Batches):
        for row in _single_row_batches(batches):
            metrics = np.array(metrics_fn(_unpack_transitions(row)))
            nonzero_nodes = np.flatnonzero(metrics.any(axis=0))
            yield nonzero_nodes, *metrics[:, nonzero_nodes]

    sums = (
        map_batches(counts, compute_partial_sums, f"node long, {schema}")
        .groupBy("node")
        .sum(*metrics_schema.names)
        .toArrow()
    )
    arrays = [
        np.zeros(num_nodes, arrow_type.to_pandas_dtype())
        for arrow_type in metrics_schema.types
    ]
    for array, column in zip(arrays, sums.columns[1:]):
        array[sums["node"].to_numpy()] = column.to_numpy()
    return arrays


def _build_smoothed_tree(
    counts: DataFrame, contexts: Contexts, settings: TreeSettings
) -> SuffixTree:
    num_nodes = len(contexts.keys)

    def count_by_node(transitions: Transitions):
        return np.bincount(transitions.states, transitions.counts, num_nodes).astype(
            np.int64
        ), np.bincount(transitions.states, None, num_nodes)

    totals, follower_counts = _sum_by_node(
        counts, count_by_node, num_nodes, "total long, followers long"
    )
    is_frequent_word = contexts.depths == 1
    totals[ROOT] += totals[is_frequent_word].sum()
    follower_counts[ROOT] += is_frequent_word.sum()
    return SuffixTree(
        contexts, totals, follower_counts, settings.discount, settings.concentration
    )


def _compute_divergences(counts: DataFrame, tree: SuffixTree) -> np.ndarray:
    tree_bc = counts.sparkSession.sparkContext.broadcast(tree)

    def compute_gains(transitions: Transitions):
        lookup = CountLookup(transitions)
        starts = range(0, len(transitions.counts) + 1, TRANSITIONS_PER_BATCH)
        return [
            sum(
                tree_bc.value.gains(
                    lookup,
                    transitions.where(slice(start, start + TRANSITIONS_PER_BATCH)),
                )
                for start in starts
            )
        ]

    (gains,) = _sum_by_node(counts, compute_gains, len(tree.totals), "gain double")
    return gains / np.maximum(tree.totals, 1)


def _look_up_trunk_counts(
    requests: DataFrame, counts: DataFrame, tree_bc: Broadcast
) -> DataFrame:
    """Look up each requested transition's counts for all suffixes of its state. ``tree_bc`` is the broadcast trunk."""
    output_schema = arrow_schema(LOOKUP_RESPONSES_SCHEMA)

    def build_responses(bucket_requests: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        lookup = CountLookup(_unpack_transitions(bucket_counts))
        responses = []
        for batch in split_batches(
            bucket_requests.to_batches(), "states", TRANSITIONS_PER_BATCH
        ):
            (symbols, offsets), states = unpack_sorted(batch["symbols"]), unpack(
                batch["states"]
            ).values.view(np.int64)
            packed_counts = pack(
                tree_bc.value.suffix_counts(lookup, symbols, states).merge_rows(offsets)
            )
            responses.append(
                pa.record_batch(
                    [batch["bucket"], batch["sender"], batch["part"], packed_counts],
                    output_schema,
                )
            )
        return pa.Table.from_batches(responses, output_schema)

    return (
        _group_round_robin(requests, "bucket")
        .cogroup(_group_round_robin(counts, "bucket"))
        .applyInArrow(build_responses, LOOKUP_RESPONSES_SCHEMA)
    )


def _plan_shuffle_rounds(blocks: DataFrame, settings: TreeSettings) -> list[range]:
    """Split branch buckets into rounds. A word is in ``max_depth + 1`` n-grams, so a round shuffles it about once."""
    num_buckets = (
        math.ceil(
            BRANCH_BUCKETS_PER_BUCKET * _count_tokens(blocks) / settings.bucket_tokens
        )
        or 1
    )
    num_rounds = min(settings.max_depth + 1, num_buckets)
    buckets_per_round = max(
        math.ceil(num_buckets / num_rounds),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    return [
        range(i * buckets_per_round, (i + 1) * buckets_per_round)
        for i in range(num_rounds)
    ]


def _emit_ngrams(
    blocks: DataFrame,
    tree_bc: Broadcast,
    bucket_range: range,
    num_buckets: int,
    max_depth: int,
) -> DataFrame:
    """Emit one round's n-grams, each with its text's index within the block. ``tree_bc`` is the broadcast trunk."""

    def extract_ngrams(batches: Batches):
        contexts = tree_bc.value.contexts
        for block in _single_row_batches(batches):
            texts, states, text_counts = _decode_block(block)
            histories = Histories.of(contexts, texts, states, max_depth)
            bucket_ids = _hash_to_buckets(histories.branch_keys(), num_buckets)
            token_indices = np.flatnonzero(
                (bucket_ids >= bucket_range.start) & (bucket_ids < bucket_range.stop)
            )
            order, bucket_ids, offsets = _group_by_bucket(bucket_ids[token_indices])
            token_indices = token_indices[order]
            states = states[token_indices]
            text_indices = texts.owners[token_indices]
            older_symbols = histories.older(token_indices, max_depth)[
                _beyond_trunk_mask(contexts, states, max_depth)
            ]
            yield (
                bucket_ids,
                np.full(len(bucket_ids), block["block"][0].as_py()),
                np.full(len(bucket_ids), text_counts.any()),
                pack_sorted(Ragged(text_indices.view(np.uint64), offsets)),
                pack(Ragged(text_counts[text_indices], offsets)),
                *pack_split(Ragged(texts.values[token_indices], offsets)),
                *pack_split(Ragged(states, offsets)),
                *pack_split(
                    Ragged(
                        older_symbols,
                        lengths_to_offsets(max_depth - contexts.depths[states])[
                            offsets
                        ],
                    )
                ),
            )

    return map_batches(blocks.drop("digests"), extract_ngrams, NGRAMS_SCHEMA)


def _parts(ngrams: pa.Table) -> list[ArrowRows]:
    """Return a bucket's training n-grams, then the rest in batches, since any number of those can share a branch."""
    unseen_batches = (
        ngrams.filter(pc.invert(ngrams["learnt"]))
        .sort_by("block")
        .combine_chunks()
        .to_batches()
    )
    return [
        ngrams.filter(ngrams["learnt"]).sort_by("block"),
        *split_batches(unseen_batches, "counts", TRANSITIONS_PER_BATCH),
    ]


def _unpack_trunk_responses(
    tree: SuffixTree, states: np.ndarray, responses: pa.Table, part_id: int
) -> Ragged:
    """Unpack the suffix counts of the transitions requested by one part."""
    counts = unpack(
        responses.filter(pc.equal(responses["part"], part_id)).sort_by("bucket")[
            "answers"
        ]
    ).values
    return Ragged(
        counts.view(np.int64), lengths_to_offsets(tree.contexts.depths[states] + 1)
    )


def _sum_by_text(predictions: DataFrame, tree_bc: Broadcast) -> DataFrame:
    """Aggregate one round's token predictions into partial scores per text. ``tree_bc`` is the broadcast trunk."""
    schema_ddl = f"block long, place int, {SCORES_SCHEMA}"
    output_schema = arrow_schema(schema_ddl)

    def aggregate_block(key: tuple, rows: pa.Table) -> pa.Table:
        text_indices = unpack_sorted(rows["texts"]).values.view(np.int64)
        word_counts = unpack(rows["word_counts"]).values.view(np.int64)
        base_log_probs = np.log10(tree_bc.value.root_probabilities(word_counts))
        metrics = (
            None,
            word_counts > 0,
            base_log_probs,
            Ragged.of_bytes(rows["logs"]).values.view("<f8"),
        )
        distinct_indices = np.flatnonzero(np.bincount(text_indices))
        sums = (
            np.bincount(text_indices, metric)[distinct_indices] for metric in metrics
        )
        return pa.table(
            [np.full(len(distinct_indices), key[0].as_py()), distinct_indices, *sums],
            schema=output_schema,
        )

    return predictions.groupBy("block").applyInArrow(aggregate_block, schema_ddl)


def _look_up_scores(digests: pa.ChunkedArray, scores: pa.Table) -> pa.Table:
    indices = pc.index_in(digests, scores["digest"])
    if indices.null_count:
        raise RuntimeError("the documents changed between two reads; store them first")
    return scores.take(indices)


def _join_scores(blocks: DataFrame, scores: DataFrame, num_buckets: int) -> DataFrame:
    """Join scores to rows by text digest. Lookups are deduplicated per block, so duplicate texts cause no skew."""
    score_cols = arrow_schema(SCORES_SCHEMA).names
    response_schema = f"block int, digest binary, {SCORES_SCHEMA}"

    def build_requests(block: pa.Table) -> pa.Table:
        return block.group_by(["block", "digest"], use_threads=False).aggregate([])

    def build_responses(bucket_requests: pa.Table, bucket_scores: pa.Table) -> pa.Table:
        return (
            _look_up_scores(bucket_requests["digest"], bucket_scores)
            .select(["digest", *score_cols])
            .add_column(0, "block", bucket_requests["block"])
        )

    def attach_scores(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return (
            _look_up_scores(block["digest"], block_responses)
            .select(score_cols)
            .add_column(0, "row", block["row"])
        )

    def bucket_by_digest(df: DataFrame) -> GroupedData:
        return _group_round_robin(
            df.withColumn("bucket", pmod(F.hash("digest"), lit(num_buckets))), "bucket"
        )

    requests = _group_round_robin(blocks, "block").applyInArrow(
        build_requests, "block int, digest binary"
    )
    responses = (
        bucket_by_digest(requests)
        .cogroup(bucket_by_digest(scores))
        .applyInArrow(build_responses, response_schema)
    )
    output_schema = StructType(
        [blocks.schema["row"], *StructType.fromDDL(SCORES_SCHEMA)]
    ).toNullable()
    scored = (
        _group_round_robin(blocks, "block")
        .cogroup(_group_round_robin(responses, "block"))
        .applyInArrow(attach_scores, output_schema)
    )
    return scored.select("row.*", *score_cols)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree model. ``tree`` is the trunk, and ``retained`` is the mask of its retained nodes.

    ``counts`` holds the next-word counts, one row per bucket. ``learnt`` holds the encoded training texts from which
    the branches are built, one row per block.
    """

    tree: SuffixTree
    retained: np.ndarray
    counts: DataFrame
    learnt: DataFrame
    buckets: int
    settings: TreeSettings

    @classmethod
    def fit(
        cls, documents: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "LanguageModel":
        """Fit on the full text of each row. A null or empty text is one end token, and duplicate rows all count."""
        texts = documents.select("text")
        contexts, num_tokens = _find_trunk_contexts(texts, settings)
        num_buckets = max(
            math.ceil(num_tokens / settings.bucket_tokens),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        train_blocks = _encode_blocks(_deduplicate_texts(texts), contexts, settings)
        counts = _count_transitions(train_blocks, contexts, num_buckets)
        tree = _build_smoothed_tree(counts, contexts, settings)
        retained = (tree.totals >= settings.min_context_count) & (
            _compute_divergences(counts, tree) >= settings.min_divergence
        )
        return cls(tree, retained, counts, train_blocks, num_buckets, settings)

    @property
    def train_tokens(self) -> int:
        return int(self.tree.totals[ROOT])

    def count_retained(self) -> int:
        """Count the retained contexts in the whole tree. This rebuilds all branches."""
        round_predictions = self._predictions(
            self.learnt, self.learnt.sparkSession.sparkContext.broadcast(self.tree)
        )
        round_counts = (
            materialise_and_clean_shuffles(df.agg(F.sum("n_retained"))).first()[0] or 0
            for df in round_predictions
        )
        return int(self.retained.sum()) + sum(round_counts)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of each full text, and ``base_score``, the same using only the root.

        Also adds ``n_tokens``, which includes the end token, and ``n_known``, the number of tokens seen in training. A
        null or empty text is scored as a single end token. All rows are preserved, regardless of id. A model fitted on
        no text has only the unknown word in its vocabulary, so both scores are 0. Each call rebuilds all branches, so
        score many documents per call.
        """
        sc = documents.sparkSession.sparkContext
        score_cols = arrow_schema(SCORES_SCHEMA).names
        train_digests = self.learnt.select(explode("digests").alias("digest")).hint(
            "merge"
        )
        unseen_texts = (
            _deduplicate_texts(documents)
            .join(train_digests, "digest", "left_anti")
            .withColumn("copies", lit(0))
        )
        # Use negative block ids to avoid collisions with the training blocks.
        unseen_blocks = _encode_blocks(
            unseen_texts, self.tree.contexts, self.settings
        ).withColumn("block", -1 - col("block"))
        blocks = self.learnt.unionByName(unseen_blocks)
        tree_bc = sc.broadcast(self.tree)
        partial_scores = [
            materialise_and_clean_shuffles(_sum_by_text(df, tree_bc))
            for df in self._predictions(blocks, tree_bc)
        ]
        total_scores = (
            reduce(DataFrame.union, partial_scores)
            .groupBy("block", "place")
            .agg(*(F.sum(c).alias(c) for c in score_cols))
        )
        digests = blocks.select(
            "block", posexplode("digests").alias("place", "digest")
        ).hint("merge")
        scores = materialise_and_clean_shuffles(
            total_scores.join(digests, ["block", "place"]).select("digest", *score_cols)
        )
        document_blocks, num_blocks = self._blocks(documents.drop(*score_cols))
        return _join_scores(document_blocks, scores, max(num_blocks, self.buckets))

    def _predictions(
        self, blocks: DataFrame, tree_bc: Broadcast
    ) -> Iterator[DataFrame]:
        """Yield per-token training counts and log10 probabilities for each round. ``tree_bc`` is the broadcast trunk."""
        settings = self.settings
        num_buckets = self.buckets
        backoff_states_bc = blocks.sparkSession.sparkContext.broadcast(
            self.tree.contexts.nearest(self.retained)
        )
        request_schema = arrow_schema(LOOKUP_REQUESTS_SCHEMA)
        output_schema = arrow_schema(PREDICTIONS_SCHEMA)

        def route(symbols: np.ndarray, states: np.ndarray) -> _TransitionRouting:
            return _route_transitions(
                tree_bc.value.contexts,
                Transitions(symbols, states, np.ones(len(states))),
                num_buckets,
            )

        def build_requests(key: tuple, rows: pa.Table) -> pa.Table:
            requests = []
            for part_id, part in enumerate(
                _parts(rows.drop_columns(["texts", "older", "wide_older"]))
            ):
                (symbols, states, _), bucket_ids, offsets, _ = route(
                    *_unpack_tokens(part)
                )
                sender_cols = np.full(len(bucket_ids), key[0].as_py()), np.full(
                    len(bucket_ids), part_id
                )
                packed_cols = pack_sorted(Ragged(symbols, offsets)), pack(
                    Ragged(states, offsets)
                )
                requests.append(
                    pa.table(
                        [bucket_ids, *sender_cols, *packed_cols], schema=request_schema
                    )
                )
            return pa.concat_tables(requests)

        def predict(rows: pa.Table, bucket_responses: pa.Table) -> pa.Table:
            tree = tree_bc.value
            branches = None
            predictions = []
            for part_id, part in enumerate(_parts(rows)):
                ngrams = _unpack_ngrams(part, tree.contexts, settings.max_depth)
                (symbols, states, _), _, _, token_indices = route(
                    ngrams.symbols, ngrams.states
                )
                counts, n_retained = _unpack_trunk_responses(
                    tree, states, bucket_responses, part_id
                ), np.zeros(len(part), np.int64)
                probability_args = (
                    (states, 0),
                    (states, 1),
                    (backoff_states_bc.value[states], 0),
                )
                trunk_probs = TrunkProbabilities(
                    *(
                        tree.probabilities(counts, symbols, *args)[token_indices]
                        for args in probability_args
                    )
                )
                if branches is None:
                    thresholds = settings.min_context_count, settings.min_divergence
                    branches, probabilities = Branches.grow(
                        tree, ngrams, trunk_probs, *thresholds
                    )
                    n_retained[:1] = branches.count_retained()
                else:
                    probabilities = branches.predict(tree, ngrams, trunk_probs)
                offsets = Ragged.of_bytes(part["symbols"]).offsets // 2
                word_counts = tree.word_counts(
                    symbols, counts.values[counts.offsets[:-1]]
                )[token_indices]
                packed_cols = (
                    pack(Ragged(word_counts, offsets)),
                    Ragged(np.log10(probabilities), offsets).to_binary(),
                )
                predictions.append(
                    pa.table(
                        [part["block"], part["texts"], *packed_cols, n_retained],
                        schema=output_schema,
                    )
                )
            return pa.concat_tables(predictions)

        rounds = _plan_shuffle_rounds(blocks, settings)
        for bucket_range in rounds:
            ngrams_df = _emit_ngrams(
                blocks, tree_bc, bucket_range, rounds[-1].stop, settings.max_depth
            )
            responses = _look_up_trunk_counts(
                _group_round_robin(ngrams_df, "bucket").applyInArrow(
                    build_requests, LOOKUP_REQUESTS_SCHEMA
                ),
                self.counts,
                tree_bc,
            )
            yield _group_round_robin(ngrams_df, "bucket").cogroup(
                _group_round_robin(responses, "sender")
            ).applyInArrow(predict, PREDICTIONS_SCHEMA)

    def _blocks(self, documents: DataFrame) -> tuple[DataFrame, int]:
        total_bytes = documents.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + lit(32).cast("long"))
        ).first()[0]
        num_cores = documents.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil((total_bytes or 0) / self.settings.block_bytes), num_cores
        )
        # Salt the hash with the input partition id to spread heavily duplicated rows across blocks.
        block_id = pmod(
            xxhash64("doc_id", "text", spark_partition_id()), lit(num_blocks)
        )
        row_struct = struct("*").cast(documents.schema.toNullable())
        return (
            documents.select(
                block_id.cast("int").alias("block"),
                _text_digest(),
                row_struct.alias("row"),
            ),
            num_blocks,
        )
