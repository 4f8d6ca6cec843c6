"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, mix and pack.

Every stage takes the session, the previous stage's output, and the input directory, from which it may read
labels. All stages treat null text as empty and return no rows for empty input. All but the last preserve the
input columns, regardless of their names, and resolve null and duplicate ids with
``corpus.ensure_unique_ids``.
"""

from pyspark.sql import DataFrame, SparkSession

from hailhouse.llm import corpus
from hailhouse.llm.exact_dedup import find_exact_duplicates
from hailhouse.llm.importance import select_by_importance
from hailhouse.llm.mixing import resample
from hailhouse.llm.near_dedup import find_near_duplicates
from hailhouse.llm.packing import pack_pieces
from hailhouse.llm.recipes import tokenize_with_checksums, build_balanced_mixture
from hailhouse.sources.scratch import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled as good as the target distribution."""
    docs = corpus.ensure_unique_ids(docs)
    return corpus.kept(
        docs, select_by_importance(docs, corpus.load_labels(spark, sf_dir, "quality"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest (the first on ties)."""
    docs = corpus.ensure_unique_ids(docs)
    return corpus.kept(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    docs = corpus.ensure_unique_ids(docs)
    return corpus.kept(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample as many words as a balanced source and language mix allows, without replacement to avoid duplicates."""
    docs = corpus.ensure_unique_ids(docs)
    return resample(
        docs,
        build_balanced_mixture(
            docs,
            corpus.load_labels(spark, sf_dir, "quality"),
            budget=None,
            max_rate=1.0,
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk of every input row, with its token ids and its position in a 1,024-token sequence."""
    return pack_pieces(tokenize_with_checksums(docs)).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
