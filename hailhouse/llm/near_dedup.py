"""Near-duplicate clustering with Order MinHash and banded alignment.

Documents with a matching sketch share an LSH bucket. Each bucket is searched in cells of bounded size. When a
bucket spans several cells, a second pass resolves the cross-cell pairs: each is already connected, pruned by an
upper bound on its shingle overlap, or compared directly. No candidate pair in a bucket is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.components import connected_components, map_to_roots
from hailhouse.llm.lookup import LookupSpec, look_up
from hailhouse.llm.order_minhash import (
    TOLERANCE,
    SimilarityConfig,
    shingle_sets,
    shingles,
    sketch,
    spanning_links,
    word_hashes,
)
from hailhouse.llm.parcels import partition_count
from hailhouse.llm.text import Ragged, iter_blocks, iter_sorted_groups
from hailhouse.sources.scratch import materialize, materialize_with_metrics

# Short documents count as this many words, which also bounds the number of documents per cell.
_MIN_LOAD = 1000
_SHINGLES_PER_BLOCK = 500_000
_IN_MULTIPLE_CLUSTERS = "int(min(lowest) < max(highest))"


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    cell_words: int = 250_000,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates, as defined by ``likeness``.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and
    ``kept`` (true for that smallest id). ``cell_words`` limits how much a task compares at once and does not
    affect the result.

    Null, empty and blank texts form one cluster. Texts shorter than a shingle match only if their words are
    identical. Null and duplicate ids are handled by ``corpus.ensure_unique_ids``. Empty input returns no rows.
    """
    docs = corpus.ensure_unique_ids(corpus.select_texts(docs))
    schema = "doc_id bigint, wording binary, load bigint, buckets array<bigint>"
    sketches = materialize(
        docs.mapInArrow(partial(_compute_sketches, likeness), schema)
    )
    exact_duplicates = _find_word_level_duplicates(sketches)
    members, num_split_members = _bucket_members(
        sketches.join(exact_duplicates, "doc_id", "anti"), cell_words
    )
    candidates = materialize(
        docs.join(
            corpus.hint_shuffle_hash(members.select("doc_id").distinct()), "doc_id"
        )
    )

    cell = F.xxhash64("bucket", _bucket_salt("cells")).alias("cell")
    roots = connected_components(
        _find_duplicate_links(
            members.select(cell, "doc_id", F.col("doc_id").alias("root")),
            candidates,
            likeness,
        )
    )
    if num_split_members:
        candidate_cells = _build_candidate_cells(
            members.where("cells > 1"), roots, candidates, likeness, cell_words
        )
        merged = connected_components(
            _find_duplicate_links(candidate_cells, candidates, likeness)
        )
        roots = materialize(map_to_roots(roots, "root", merged).union(merged))

    duplicates = materialize(map_to_roots(exact_duplicates, "root", roots).union(roots))
    duplicate_counts = materialize(
        duplicates.groupBy(F.col("root").alias("class_id")).count()
    )
    clusters = map_to_roots(
        sketches.selectExpr("doc_id", "doc_id AS class_id"), "class_id", duplicates
    )
    return clusters.join(duplicate_counts, "class_id", "left").selectExpr(
        "doc_id",
        "class_id",
        "coalesce(count, 0) + 1 AS class_size",
        "doc_id = class_id AS kept",
    )


def _find_word_level_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact word-level duplicate to its representative ``root``, the smallest id with the same words."""
    groups = sketches.groupBy("wording").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.where("copies > 1"))
    return materialize(
        sketches.join(duplicate_groups, "wording")
        .where("doc_id != root")
        .select("doc_id", "root")
    )


def _bucket_members(sketches: DataFrame, cell_words: int) -> tuple[DataFrame, int]:
    """Who shares a bucket and how many ``cells`` it needs; and how many of these rows are of split buckets."""
    entries = sketches.select("doc_id", "load", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.sum("load").alias("load"),
        F.bit_xor(F.xxhash64("doc_id")).alias("company"),
    )
    # Very similar documents collide in most of their buckets, so deduplicate buckets with identical members.
    distinct_buckets = (
        buckets.where("texts > 1")
        .groupBy("company", "load")
        .agg(F.min("bucket").alias("bucket"))
    )
    distinct_buckets = materialize(
        distinct_buckets.select(
            "bucket", F.ceil(F.col("load") / cell_words).alias("cells")
        )
    )
    members = entries.join(corpus.hint_shuffle_hash(distinct_buckets), "bucket")
    members, metrics = materialize_with_metrics(members, split="count_if(cells > 1)")
    return members, metrics["split"]


def _build_candidate_cells(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    cell_words: int,
) -> DataFrame:
    """Build cells that cover every cross-cluster pair in a split bucket that could be a near-duplicate.

    A document's overlap with one from another cluster is at most its number of cross-cluster shingles. This gives
    an upper bound, ``reach``, on the size of any match, and prunes documents that only share a passage. Remaining
    documents outside the bucket's largest cluster form the probe side (``stray``). Each probe group is paired with
    each group of target documents (``host``) within that size bound.
    """
    member_docs = texts.join(members.select("doc_id").distinct(), "doc_id").withColumn(
        "root", F.col("doc_id")
    )
    member_docs, metrics = materialize_with_metrics(
        map_to_roots(member_docs, "root", roots), bytes="sum(octet_length(text))"
    )
    build_requests = partial(_build_shingle_requests, likeness.shingle_words)
    shingle_counts = look_up(
        member_docs,
        partition_count(texts.sparkSession, metrics["bytes"] / 2, _SHINGLES_PER_BLOCK),
        LookupSpec(
            "key bigint, lowest bigint, highest bigint",
            build_requests,
            _IN_MULTIPLE_CLUSTERS,
            _count_cross_cluster_shingles,
        ),
        "doc_id bigint, root bigint, size bigint, foreign bigint",
    )
    max_match_size = (
        F.col("foreign") * (1 + 1 / likeness.threshold) - F.col("size")
    ) * (1 + TOLERANCE)
    candidates = shingle_counts.withColumn("reach", max_match_size).where(
        F.col("reach") >= F.col("size") * likeness.threshold
    )
    candidates = materialize(members.join(candidates, "doc_id"))

    clusters = candidates.groupBy("bucket", "root").agg(
        F.count("*").alias("texts"), F.min("size").alias("smallest")
    )
    largest_clusters = clusters.groupBy("bucket").agg(
        F.expr("max(struct(texts, root)).root AS main"),
        F.expr("min(smallest) AS smallest"),
    )
    probes = materialize(
        candidates.join(materialize(largest_clusters), "bucket").where(
            "root != main AND reach >= smallest"
        )
    )
    num_groups = F.ceil(F.sum("load") / cell_words)
    probe_stats = materialize(
        probes.groupBy("bucket").agg(
            num_groups.alias("stray_groups"), F.max("reach").alias("longest")
        )
    )
    targets = candidates.join(probe_stats, "bucket").where("size <= longest")
    group_counts = materialize(
        targets.groupBy("bucket", "stray_groups").agg(num_groups.alias("host_groups"))
    )

    def assign_cells(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = (
            df.select("bucket", "doc_id", "root")
            .join(group_counts, "bucket")
            .withColumn(salt_col, _bucket_salt(f"{salt_col}_groups"))
        )
        df = df.withColumn(
            replica_col, F.expr(f"explode(sequence(0L, {replica_col}_groups - 1))")
        )
        return df.select(
            F.xxhash64("bucket", "stray", "host").alias("cell"), "doc_id", "root"
        )

    return (
        assign_cells(probes, "stray", "host")
        .union(assign_cells(targets, "host", "stray"))
        .distinct()
    )


def _bucket_salt(count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.col(count_col))


def _find_duplicate_links(
    cells: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges between the ``root`` ids of near-duplicates that share a ``cell``."""
    cell_docs = (
        corpus.hint_shuffle_hash(cells)
        .join(texts, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
    )
    return cell_docs.mapInArrow(
        partial(_link_within_cells, likeness), "first bigint, second bigint"
    )


def _link_within_cells(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cell_batches in iter_sorted_groups(batches, "cell"):
        cell = pa.concat_batches(list(cell_batches))
        if links := list(
            spanning_links(word_hashes(cell["text"]), cell["root"].to_numpy(), likeness)
        ):
            yield pa.record_batch(list(np.array(links).T), ["first", "second"])


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = word_hashes(block["text"])
        keys = sketch(*shingles(words, likeness.shingle_words), likeness)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "wording": [
                    xxhash.xxh3_128_digest(words.row(index))
                    for index in range(len(block))
                ],
                "load": np.maximum(words.lengths, _MIN_LOAD),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(block) + 1) * likeness.sketches, keys.ravel()
                ),
            }
        )


def _build_shingle_requests(
    width: int, block: pa.Table
) -> tuple[np.ndarray, tuple[pa.Table, Ragged]]:
    sets = shingle_sets(word_hashes(block["text"]), width)
    roots = block["root"].to_numpy()[sets.owners()]
    cluster_ranges, index = _merge_cluster_ranges(sets.values.view(np.int64), roots)
    return cluster_ranges, (block, Ragged(index, sets.offsets))


def _count_cross_cluster_shingles(
    context: tuple[pa.Table, Ragged], is_foreign: np.ndarray
) -> pa.Table:
    block, sets = context
    cross_cluster_counts = sets.sums(is_foreign[sets.values])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "root": block["root"],
            "size": sets.lengths,
            "foreign": cross_cluster_counts,
        }
    )


def _merge_cluster_ranges(
    hashes: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max cluster id per distinct shingle, and each input shingle's index into those records."""
    keys, index = np.unique(hashes, return_inverse=True)
    min_roots = np.full(len(keys), 2**63 - 1)
    max_roots = np.full(len(keys), -(2**63))
    np.minimum.at(min_roots, index, roots)
    np.maximum.at(max_roots, index, roots)
    return (
        np.rec.fromarrays([keys, min_roots, max_roots], names="key,lowest,highest"),
        index,
    )
