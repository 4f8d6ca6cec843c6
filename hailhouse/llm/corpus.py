"""Helpers for loading documents and labels and enforcing unique document ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse.sources import inputs
from hailhouse.sources.scratch import materialize_with_metrics


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(inputs.path(data_dir, "documents"))


def load_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased as ``label``, from the ``labels`` table."""
    return spark.read.parquet(inputs.path(data_dir, "labels")).select(
        "doc_id", F.col(column).alias("label")
    )


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.expr("coalesce(CAST(text AS STRING), '') AS text"),
        *extra_columns,
    )


def ensure_unique_ids(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    A null id is replaced with a surrogate id of at least 2^62, hashed from the text. Rows that share an id are
    treated as versions of one document, and the one with the longest text is kept. Only those rows are shuffled.
    """
    surrogate_id = F.expr("shiftrightunsigned(xxhash64(text), 2) + shiftleft(1L, 62)")
    docs = docs.withColumn(
        "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id)
    )
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    duplicate_ids, metrics = materialize_with_metrics(duplicate_ids, ids="count(*)")
    if not metrics["ids"]:
        return docs
    versions = docs.join(duplicate_ids, "doc_id", "semi").select(
        "doc_id", F.struct("*").alias("version")
    )
    sort_key = F.expr("struct(length(version.text), xxhash64(to_json(version)))")
    deduplicated = (
        versions.groupBy("doc_id")
        .agg(F.max_by("version", sort_key).alias("version"))
        .select("version.*")
    )
    return _match_column_order(
        docs, docs.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)
    )


def kept(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false, preserving all columns. ``docs`` must have unique, non-null ids."""
    return _match_column_order(
        docs,
        docs.join(
            hint_shuffle_hash(filter_results.where("NOT kept").select("doc_id")),
            "doc_id",
            "anti",
        ),
    )


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow join side that grows with the corpus.

    That side is then hashed per partition and never broadcast, whatever its size, and the wide side isn't sorted.
    """
    return narrow_df.hint("shuffle_hash")


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring null ids, null labels and ids with conflicting labels."""
    label_bounds = labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_bounds.where("doc_id IS NOT NULL AND label = highest").drop("highest")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a deterministic sample of at most ``max_docs`` labelled ids.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    matched_labels = get_consistent_labels(labels).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    return select_texts(docs).join(
        F.broadcast(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
        ),
        "doc_id",
    )


def fold_id(num_folds: int) -> Column:
    """Return a document's zero-based fold index: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def uniform(salt: str, seed: int) -> Column:
    """Return a pseudorandom number per document, strictly between 0 and 1 and deterministic across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt} {seed}"), "doc_id"), 12) + 0.5
    ) / float(2**52)


def _match_column_order(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*("`" + name.replace("`", "``") + "`" for name in docs.columns))
