"""Queries that run each operator on an input directory's full ``documents`` table, reducing large outputs to digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse.llm import corpus, toxicity
from hailhouse.llm.exact_dedup import find_exact_duplicates
from hailhouse.llm.importance import select_by_importance
from hailhouse.llm.language_model import score_documents
from hailhouse.llm.near_dedup import find_near_duplicates
from hailhouse.llm.packing import pack_pieces
from hailhouse.llm.quality_rules import screen_documents
from hailhouse.llm.recipes import tokenize_with_checksums, build_balanced_mixture
from hailhouse.llm.sharding import assign_shards, shared_line_links
from hailhouse.llm.substring_dedup import remove_repeats


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace differences."""
    groups = find_exact_duplicates(corpus.documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality verdict, using per-language cutoffs calibrated on labels."""
    verdicts = screen_documents(
        corpus.documents(spark, data_dir),
        corpus.load_labels(spark, data_dir, "quality"),
    ).verdicts
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating duplicates and documents that share lines."""
    docs = corpus.ensure_unique_ids(
        corpus.select_texts(corpus.documents(spark, data_dir))
    )
    checksums = docs.selectExpr("doc_id", "crc32(CAST(text AS BINARY)) AS text_crc32")
    assignments = assign_shards(docs, shared_line_links(docs)).join(checksums, "doc_id")
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 100-byte substring that also occurs earlier."""
    return remove_repeats(corpus.documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(text) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(corpus.documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 1,024 tokens and return each chunk's position."""
    return pack_pieces(
        tokenize_with_checksums(corpus.documents(spark, data_dir)).drop("ids")
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled, targeting the text labelled as good."""
    return select_by_importance(
        corpus.documents(spark, data_dir),
        corpus.load_labels(spark, data_dir, "quality"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Pitman-Yor model trained with one of seven folds held out."""
    scores = score_documents(corpus.documents(spark, data_dir), corpus.fold_id(7) != 2)
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate in a corpus-sized mixture rebalanced by source and language."""
    labels = corpus.load_labels(spark, data_dir, "quality")
    return build_balanced_mixture(
        corpus.documents(spark, data_dir), labels, budget=1.0, max_rate=4.0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from a model trained with the labels of one of five folds held out."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.fold_id(5) == 0
    model = toxicity.train(
        docs, corpus.load_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        F.size("offending").alias("n_offending_sentences"),
    )
