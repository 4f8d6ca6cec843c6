"""Default operator configurations shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.llm.mixing import compute_mixture, temperature_weights
from hailhouse.llm.tokens import default_tokenizer_file, tokenize_into_pieces


def build_balanced_mixture(
    docs: DataFrame, labels: DataFrame, budget: float | None, max_rate: float
) -> DataFrame:
    """Build a mixture that weights each source and language by the square root of its document count.

    Languages are the soft domains. The classifier uses ``lang`` as ground truth only for documents in ``labels``.
    """
    lang_labels = docs.selectExpr("doc_id", "lang AS label").join(
        labels.select("doc_id"), "doc_id", "semi"
    )
    # Safe to collect: every document has a posterior per language, so this list is no longer than one result row.
    lang_weights = dict(
        temperature_weights(docs.select("lang"))
        .orderBy(F.desc("weight"), "name")
        .collect()
    )
    return compute_mixture(
        docs,
        lang_labels,
        lang_weights,
        temperature_weights(docs.select("source")),
        budget=budget,
        max_rate=max_rate,
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most 1,024 byte-level tokens, each with a CRC-32 of its token ids."""
    return tokenize_into_pieces(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
