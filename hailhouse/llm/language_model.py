"""Perplexity scoring with a hierarchical Pitman-Yor bigram language model.

In Chinese restaurant process terms, each context word has a restaurant over the words that follow it. All contexts
share a parent (unigram) restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.
Table counts are drawn by Gibbs sampling, and word probabilities are averaged over the last few sweeps.

The model is never pruned or collected on one node. *Blocks* hold documents, *word shards* hold the vocabulary and
the parent restaurant, and *pair shards* hold the bigrams. Bigrams are hash-partitioned on both words, so a very
frequent context is spread over all shards. Blocks and shards exchange counts as messages.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.parcels import (
    MESSAGE_DDL,
    MessageStore,
    Inbox,
    Topic,
    process_messages,
    partition_count,
    hash_partition,
    route_to_senders,
    send,
)
from hailhouse.llm.seating import PitmanYorParams
from hailhouse.llm.text import (
    Ragged,
    iter_blocks,
    hash_strings,
    factorize_columns,
    lower_case,
    lengths_to_offsets,
    as_ragged,
    mix64,
    split_words,
)
from hailhouse.sources.scratch import materialize

_BLOCK_BYTES, _SHARD_BYTES = 6 * 2**20, 10 * 2**20
# A bigram's slot is its count if that is 0 or 1, otherwise its index among the repeated bigrams plus this offset.
_FIRST_WORD_ID = 2

_DOCUMENTS = Topic(
    "documents", np.dtype([("doc_id", "i8"), ("tokens", "i8"), ("trains", "?")])
)
_TOKENS = Topic("tokens", np.dtype("u4"))
_WORD_SHARDS = Topic("word_shards", np.dtype("u4"))
_WORDS = Topic("words", np.dtype([("hash", "u8"), ("count", "u4")]))
_WORD_IDS = Topic("word_ids", np.dtype("i8"))
_VOCABULARY = Topic("vocabulary", np.dtype("i8"))
_PAIRS = Topic("pairs", np.dtype([("context", "i8"), ("word", "i8"), ("count", "u4")]))
_PAIR_SLOTS = Topic("pair_slots", np.dtype("u4"))
# A bigram that occurs once always has exactly one table, so only repeated bigrams need resampling.
_BIGRAMS = Topic(
    "dishes", np.dtype([("context", "u4"), ("word", "u4"), ("count", "i8")])
)
_BIGRAM_WORDS = Topic("dish_words", np.dtype("i8"))
_TABLE_JOIN_COUNTS = Topic(
    "joiners", np.dtype([("id", "i8"), ("as_context", "i8"), ("as_word", "i8")])
)
_SEATING_WEIGHTS = Topic("appeal", np.dtype([("openness", "f4"), ("mass", "f4")]))
_TABLE_COUNTS = Topic("tables", np.dtype("i8"))
_DISCOUNTED_PAIR_COUNTS = Topic("pair_seats", np.dtype("f4"))
_WORD_COUNTS = Topic("word_counts", np.dtype("i8"))


def _seating_topic(sweep: int) -> Topic:
    """Return a sweep's topic for per-word counts: tables as a context, and customers and tables in the parent."""
    return Topic(
        f"seatings_{sweep}",
        np.dtype([("own_tables", "i8"), ("customers", "i8"), ("tables", "i8")]),
    )


class LanguageModelConfig(NamedTuple):
    """Pitman-Yor parameters and Gibbs schedule: ``burn_in`` sweeps, then ``samples`` sweeps that are averaged."""

    contexts: PitmanYorParams = PitmanYorParams(discount=0.8, strength=50.0)
    parent: PitmanYorParams = PitmanYorParams(discount=0.7, strength=100.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    @property
    def sampled_sweeps(self) -> range:
        return range(self.burn_in, self.burn_in + self.samples)


class _Totals(NamedTuple):
    """Counts of training ``tokens`` and ``types``, and the parent's ``customers`` and ``tables`` per completed sweep."""

    tokens: int
    types: int
    customers: tuple[int, ...] = ()
    tables: tuple[int, ...] = ()


def score_documents(
    docs: DataFrame,
    is_train: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents where ``is_train`` is true, then score every document.

    Tokens are whitespace-separated, ASCII-lowercased words plus one end-of-document (EOD) token. Returns one row per
    document with ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` (corpus total),
    ``score`` (the log10 probability of the text), ``perplexity`` and ``base_score`` (a unigram baseline with add-one
    smoothing). Results are deterministic given the same input and block boundaries.

    Null or empty text has only the EOD token, and a null ``is_train`` is treated as false. Null and duplicate ids are
    handled by ``corpus.ensure_unique_ids``. With no training documents, every token is unknown and scores 0. Empty
    input returns no rows.
    """
    spark = docs.sparkSession
    docs = corpus.ensure_unique_ids(
        corpus.select_texts(docs, F.coalesce(is_train, F.lit(False)).alias("trains"))
    )
    shards = partition_count(
        spark,
        docs.selectExpr("coalesce(sum(octet_length(text) + 1), 0)").first()[0],
        _SHARD_BYTES,
    )

    encoded = MessageStore(
        docs.mapInArrow(partial(_encode_documents, shards), MESSAGE_DDL)
    )
    words = MessageStore(
        process_messages(encoded.parcels(_WORDS), partial(_assign_word_ids, shards)),
        tallies=2,
    )
    encoded.discard(_WORDS)
    block_messages = encoded.parcels(_DOCUMENTS, _TOKENS, _WORD_SHARDS).union(
        words.parcels(_WORD_IDS)
    )
    pairs = MessageStore(
        process_messages(
            process_messages(block_messages, partial(_count_pairs, shards)),
            _aggregate_bigrams,
        )
    )
    totals, samples = _run_gibbs_sweeps(words, pairs, shards, settings)

    pair_messages = route_to_senders(pairs.parcels(_PAIR_SLOTS))
    word_messages = route_to_senders(words.parcels(_WORD_IDS))
    for sweep, sample in zip(settings.sampled_sweeps, samples):
        pair_messages = pair_messages.union(sample.parcels(_TABLE_COUNTS))
        word_messages = word_messages.union(sample.parcels(_seating_topic(sweep)))
    pair_stats = process_messages(
        pair_messages.union(pairs.parcels(_BIGRAMS)),
        partial(_send_pair_stats, settings),
    )
    word_stats = process_messages(
        word_messages.union(words.parcels(_VOCABULARY)),
        partial(_send_word_stats, shards, settings),
    )
    schema = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = process_messages(
        block_messages.union(pair_stats).union(word_stats),
        partial(_score_block, shards, settings, totals),
        schema,
    )
    scores = materialize(scores)
    for store in (encoded, words, pairs, *samples):
        store.discard()
    return scores.selectExpr(
        "*",
        f"{totals.tokens}L AS train_tokens",
        "power(10, -score / n_tokens) AS perplexity",
    )


def _run_gibbs_sweeps(
    words: MessageStore, pairs: MessageStore, shards: int, settings: LanguageModelConfig
) -> tuple[_Totals, list[MessageStore]]:
    """Run one job per sweep: resample context tables on the pair shards, then parent tables on the word shards."""
    totals, sweep_stores = _Totals(*words.tallies), []
    for sweep in range(settings.burn_in + settings.samples):
        bigrams = pairs.parcels(_BIGRAMS, _BIGRAM_WORDS)
        bigrams = (
            bigrams.union(sweep_stores[-1].parcels(_SEATING_WEIGHTS))
            if sweep_stores
            else bigrams
        )
        join_counts = process_messages(
            bigrams, partial(_resample_context_tables, shards, settings, totals)
        ).union(words.parcels(_VOCABULARY))
        sweep_stores.append(
            MessageStore(
                process_messages(
                    join_counts,
                    partial(_resample_parent_tables, shards, settings, totals),
                ),
                tallies=2,
            )
        )
        customers, tables = sweep_stores[-1].tallies
        totals = totals._replace(
            customers=(*totals.customers, customers), tables=(*totals.tables, tables)
        )
        if 0 < sweep <= settings.burn_in:
            sweep_stores.pop(0).discard()
    return totals, sweep_stores


def _encode_documents(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, size=_BLOCK_BYTES):
        block_id = block["doc_id"][0].as_py()
        is_train = block["trains"].to_numpy(zero_copy_only=False)
        codes, vocabulary, _ = split_words(lower_case(as_ragged(block["text"])))
        # The EOD token is the empty string, with code 0.
        tokens = np.insert(codes.values + 1, codes.offsets[1:], 0)
        lengths = codes.lengths + 1
        hashes = hash_strings(pa.concat_arrays([pa.array([b""]), vocabulary]))
        counts = np.bincount(
            tokens[np.repeat(is_train, lengths)], minlength=len(hashes)
        )
        yield send(
            _DOCUMENTS,
            block_id,
            _DOCUMENTS.records(block["doc_id"].to_numpy(), lengths, is_train),
        )
        yield send(_TOKENS, block_id, tokens)
        yield send(_WORD_SHARDS, block_id, hash_partition(hashes, shards))
        yield send(
            _WORDS,
            block_id,
            _WORDS.records(hashes, counts),
            hash_partition(hashes, shards),
        )


def _assign_word_ids(shards: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Assign each word the id ``rank * shards + shard``, where ``rank`` is its frequency rank within the shard."""
    requests = inbox.read(_WORDS)
    _, index = np.unique(requests["hash"], return_inverse=True)
    counts = _sum_by_index(index, requests["count"])
    order = np.argsort(-counts, kind="stable")
    yield inbox.reply(_WORDS, _WORD_IDS, np.argsort(order)[index] * shards + inbox.part)
    yield send(_VOCABULARY, inbox.part, counts[order])
    yield inbox.tally(counts.sum(), np.count_nonzero(counts))


class _TokenBlock:
    """A block's ``tokens`` and distinct bigrams (``contexts``, ``words``), all stored as indexes into ``ids``."""

    def __init__(self, inbox: Inbox, shards: int):
        self.documents = inbox.read(_DOCUMENTS)
        self.word_shards = inbox.read(_WORD_SHARDS)
        self.tokens = Ragged(
            inbox.read(_TOKENS), lengths_to_offsets(self.documents["tokens"])
        )
        self.ids = inbox.answers(_WORD_IDS, self.word_shards)
        # The context of a document's first word is the previous document's EOD token.
        keys = (
            np.roll(self.tokens.values, 1).astype(np.int64) * len(self.ids)
            + self.tokens.values
        )
        keys, self.pair_of_token = np.unique(keys, return_inverse=True)
        self.contexts, self.words = np.divmod(keys, len(self.ids))
        self.pair_shards = hash_partition(
            mix64(self.ids).view(np.int64)[self.contexts] + self.ids[self.words], shards
        )


def _count_pairs(shards: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    block = _TokenBlock(inbox, shards)
    counts = _sum_by_index(
        block.pair_of_token, np.repeat(block.documents["trains"], block.tokens.lengths)
    )
    pairs = _PAIRS.records(block.ids[block.contexts], block.ids[block.words], counts)
    yield send(_PAIRS, inbox.part, pairs, block.pair_shards)


def _aggregate_bigrams(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    requests = inbox.read(_PAIRS)
    keys = factorize_columns(requests["context"]) * len(requests) + factorize_columns(
        requests["word"]
    )
    _, index = np.unique(keys, return_inverse=True)
    counts = _sum_by_index(index, requests["count"])
    representative_rows = np.empty(len(counts), np.int64)
    slots = counts.copy()
    is_repeated = counts > 1
    representative_rows[index] = np.arange(len(index))
    slots[is_repeated] = _FIRST_WORD_ID + np.arange(is_repeated.sum())
    bigrams = requests.take(representative_rows[is_repeated])
    ids, codes = np.unique(
        np.stack([bigrams["context"], bigrams["word"]]), return_inverse=True
    )
    yield inbox.reply(_PAIRS, _PAIR_SLOTS, slots[index])
    yield send(
        _BIGRAMS,
        inbox.part,
        _BIGRAMS.records(*codes.reshape(2, -1), counts[is_repeated]),
    )
    yield send(_BIGRAM_WORDS, inbox.part, ids)


def _resample_context_tables(
    shards: int, settings: LanguageModelConfig, totals: _Totals, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Resample bigram table counts and send per-word counts of the customers that joined an existing table."""
    bigrams = inbox.read(_BIGRAMS)
    ids = inbox.read(_BIGRAM_WORDS)
    sweep = len(totals.tables)
    if sweep:
        word_weights = inbox.answers(_SEATING_WEIGHTS, ids % shards)
        parent_probs = word_weights["mass"].astype(float) / (
            settings.parent.strength + totals.customers[-1]
        )
        new_table_weights = (
            word_weights["openness"][bigrams["context"]] * parent_probs[bigrams["word"]]
        )
        rng = np.random.default_rng([settings.seed, sweep, inbox.part, 1])
        tables = settings.contexts.draw_tables(bigrams["count"], new_table_weights, rng)
    else:
        tables = np.round(bigrams["count"] ** settings.contexts.discount).astype(
            np.int64
        )
    join_counts = [
        _sum_by_index(bigrams[field], bigrams["count"] - tables, len(ids))
        for field in ("context", "word")
    ]
    yield send(
        _TABLE_JOIN_COUNTS,
        inbox.part,
        _TABLE_JOIN_COUNTS.records(ids, *join_counts),
        ids % shards,
    )
    yield send(_TABLE_COUNTS, inbox.part, tables)


def _resample_parent_tables(
    shards: int, settings: LanguageModelConfig, totals: _Totals, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Resample the parent's tables, with one customer per context table, and draw the next sweep's seating weights."""
    counts = inbox.read(_VOCABULARY)
    join_counts = inbox.read(_TABLE_JOIN_COUNTS)
    sweep = len(totals.tables)
    parent = settings.parent
    ranks = join_counts["id"] // shards
    # A word's count as a context equals its unigram count.
    context_tables, customers = (
        counts - _sum_by_index(ranks, join_counts[field], len(counts))
        for field in ("as_context", "as_word")
    )

    total_tables = totals.tables[-1] if sweep else totals.types
    new_table_weight = parent.openness(
        total_tables, np.random.default_rng([settings.seed, sweep])
    )
    rng = np.random.default_rng([settings.seed, sweep, inbox.part, 2])
    tables = parent.draw_tables(
        customers, np.full(len(counts), new_table_weight / (totals.types + 1)), rng
    )
    mass = rng.gamma(parent.seats(customers, tables)) + parent.new_seats(
        total_tables
    ) / (totals.types + 1)
    yield inbox.reply(
        _TABLE_JOIN_COUNTS,
        _SEATING_WEIGHTS,
        _SEATING_WEIGHTS.records(settings.contexts.openness(context_tables, rng), mass)[
            ranks
        ],
    )
    yield send(
        _seating_topic(sweep),
        inbox.part,
        _seating_topic(sweep).records(context_tables, customers, tables),
    )
    yield send(_TABLE_COUNTS, inbox.part, inbox.read(_TABLE_COUNTS))
    yield inbox.tally(customers.sum(), tables.sum())


def _send_pair_stats(
    settings: LanguageModelConfig, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Send the blocks each bigram's discounted count: its count minus the discount times its mean table count."""
    customers = np.append([0, 1], inbox.read(_BIGRAMS)["count"])
    tables = np.append(
        [0, 1], inbox.read(_TABLE_COUNTS).reshape(settings.samples, -1).mean(axis=0)
    )
    discounted_counts = settings.contexts.seats(customers, tables)
    yield inbox.reply(
        _PAIR_SLOTS, _DISCOUNTED_PAIR_COUNTS, discounted_counts[inbox.read(_PAIR_SLOTS)]
    )


def _send_word_stats(
    shards: int, settings: LanguageModelConfig, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    ranks = inbox.read(_WORD_IDS) // shards
    yield inbox.reply(_WORD_IDS, _WORD_COUNTS, inbox.read(_VOCABULARY)[ranks])
    for topic in map(_seating_topic, settings.sampled_sweeps):
        yield inbox.reply(_WORD_IDS, topic, inbox.read(topic).take(ranks))


def _score_block(
    shards: int, settings: LanguageModelConfig, totals: _Totals, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    block = _TokenBlock(inbox, shards)
    contexts = settings.contexts
    parent = settings.parent
    counts = inbox.answers(_WORD_COUNTS, block.word_shards)
    tokens = block.tokens
    weights = inbox.answers(_DISCOUNTED_PAIR_COUNTS, block.pair_shards).astype(float)
    for sweep in settings.sampled_sweeps:
        seating = inbox.answers(_seating_topic(sweep), block.word_shards)
        base_mass = parent.new_seats(totals.tables[sweep]) / (totals.types + 1)
        parent_probs = parent.seats(seating["customers"], seating["tables"]) + base_mass
        parent_probs /= (parent.strength + totals.customers[sweep]) * settings.samples
        weights += (
            contexts.new_seats(seating["own_tables"])[block.contexts]
            * parent_probs[block.words]
        )
    pair_scores = np.log10(weights / (contexts.strength + counts[block.contexts]))
    word_scores = np.log10((counts + 1) / (totals.tokens + totals.types + 1))
    yield pa.record_batch(
        {
            "doc_id": block.documents["doc_id"].copy(),
            "trains": block.documents["trains"].copy(),
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums((counts > 0)[tokens.values]),
            "base_score": tokens.sums(word_scores[tokens.values]),
            "score": tokens.sums(pair_scores[block.pair_of_token]),
        }
    )


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(index, values, size).astype(np.int64)
