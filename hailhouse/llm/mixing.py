"""Corpus mixing to target weights with soft domain membership, using only DataFrame operations.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior probability for each
domain; source membership is a hard assignment. Projected gradient descent then fits one sampling rate per document
so that the expected token counts of every domain and source match their targets in the least-squares sense.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.sources.frames import create_local_df
from hailhouse.sources.scratch import (
    ScratchTable,
    materialize,
    materialize_with_metrics,
)

_WORD_BUCKETS = 2**14
_DOMAINS_PER_PASS = 32
_SOURCES_PER_TASK = 500_000


def temperature_weights(values: DataFrame, power: float = 0.5) -> DataFrame:
    """Return ``name`` and ``weight`` for each value of a one-column table, using ``count ** power`` to reduce skew."""
    counts = (
        values.toDF("name")
        .where("name IS NOT NULL")
        .groupBy(F.col("name").cast("string").alias("name"))
        .count()
    )
    return counts.select("name", F.pow("count", power).alias("weight"))


def compute_mixture(
    docs: DataFrame,
    labels: DataFrame,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str, float] | DataFrame,
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    max_training_docs: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling rates for a mixture of ``budget`` times the corpus's token (word) count.

    ``docs`` must include ``source``; ``labels`` has ``doc_id`` and its domain as ``label``. Weights are relative.
    ``source_weights`` may be a DataFrame of any size, with one row per ``name`` and its ``weight``.
    Returns one row per document with ``doc_id``, ``source``, ``n_tokens``, ``posteriors`` (in the order of
    ``domain_weights``), ``rate`` (from 0 to ``max_rate``) and ``copies`` (the stochastically rounded rate).

    If ``budget`` is None, use the largest budget that upsamples no source or domain by more than ``max_rate``.
    The group with the fewest tokens relative to its target then determines the size of the mixture.

    Null and unweighted sources are pooled and keep their current combined share. Infeasible targets are
    approximated as closely as possible. Null or empty text has no tokens and uniform posteriors. Null and
    duplicate ids are handled by ``corpus.ensure_unique_ids``. Empty input returns no rows.
    """
    if min([budget or 0, *domain_weights.values()]) < 0:
        raise ValueError("the budget and the weights can't be negative")
    docs = corpus.ensure_unique_ids(
        corpus.select_texts(docs, F.col("source").cast("string"))
    )
    memberships = domain_posteriors(
        docs, labels, list(domain_weights), max_training_docs
    )
    rates = fit_rates(
        memberships, list(domain_weights.values()), source_weights, budget, max_rate
    )
    return rates.withColumn(
        "copies", F.floor(F.col("rate") + corpus.uniform("mixing", seed)).cast("int")
    )


def resample(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, keeping all its columns. ``docs`` must already have unique ids."""
    sampled_ids = mixture.select(
        F.explode(F.array_repeat("doc_id", F.col("copies"))).alias("doc_id")
    )
    doc_structs = docs.select("doc_id", F.struct("*").alias("document"))
    return doc_structs.join(corpus.hint_shuffle_hash(sampled_ids), "doc_id").select(
        "document.*"
    )


def domain_posteriors(
    docs: DataFrame, labels: DataFrame, domains: Sequence[str], max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens`` and ``posteriors`` from naive Bayes over hashed words.

    Priors are uniform. Log-likelihoods are divided by the square root of the document length: words are not
    independent, so the posteriors of long texts would otherwise collapse onto one domain. Domains are processed
    in batches, with one pass over the texts per batch, to keep the broadcast model small.
    """
    sample = corpus.sample_labelled_docs(
        docs, labels.where(F.col("label").isin(list(domains))), max_docs
    )
    counts = materialize(
        _word_buckets(sample, "label")
        .where("bucket IS NOT NULL")
        .groupBy("bucket", "label")
        .count()
    )
    passes = [
        materialize(
            _compute_log_likelihoods(
                docs, counts, domains[start : start + _DOMAINS_PER_PASS]
            )
        ).withColumn("at", F.lit(start))
        for start in range(0, len(domains) or 1, _DOMAINS_PER_PASS)
    ]
    log_likelihoods = (
        reduce(DataFrame.union, passes)
        .groupBy("doc_id")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.expr(
                "flatten(sort_array(collect_list(struct(at, evidence))).evidence) AS evidence"
            ),
        )
    )
    log_likelihoods = log_likelihoods.withColumn("strongest", F.array_max("evidence"))
    odds = log_likelihoods.withColumn(
        "odds", F.expr("transform(evidence, one -> exp(one - strongest))")
    )
    posteriors_expr = "aggregate(odds, 0D, (a, b) -> a + b, total -> transform(odds, one -> one / total)) AS posteriors"
    return docs.select("doc_id", "source").join(
        odds.selectExpr("doc_id", "n_tokens", posteriors_expr), "doc_id"
    )


def _compute_log_likelihoods(
    docs: DataFrame, counts: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and per-domain ``evidence``, given word counts by ``bucket`` and ``label``."""
    domain_indexes = range(len(domains))
    counts = counts.groupBy("bucket").agg(
        F.sum("count").alias("pooled"),
        *(
            F.sum(
                F.when(F.col("label") == domains[n], F.col("count")).otherwise(0)
            ).alias(f"in_{n}")
            for n in domain_indexes
        ),
    )

    def log_lift(index: int) -> Column:
        """Return the log ratio of a bucket's in-domain frequency to its overall frequency, smoothed towards 0."""
        global_window = Window.partitionBy()
        expected = F.col("pooled") * (
            F.sum(f"in_{index}").over(global_window)
            / F.sum("pooled").over(global_window)
        )
        return F.log((F.col(f"in_{index}") + 1) / (expected + 1)).alias(f"lift_{index}")

    # The unpartitioned window and the broadcast both hold only one row per bucket.
    model = F.broadcast(
        materialize(counts.select("bucket", *map(log_lift, domain_indexes)))
    )
    words = _word_buckets(docs, "doc_id").join(model, "bucket", "left")
    return words.groupBy("doc_id").agg(
        F.count("bucket").alias("n_tokens"),
        F.array(
            *(
                F.expr(f"coalesce(sum(lift_{n}), 0D) / sqrt(count(*))")
                for n in domain_indexes
            )
        )
        .cast("array<double>")
        .alias("evidence"),
    )


def fit_rates(
    memberships: DataFrame,
    domain_weights: Sequence[float],
    source_weights: Mapping[str, float] | DataFrame,
    budget: float | None,
    max_rate: float,
    tolerance: float = 0.002,
    max_steps: int = 60,
) -> DataFrame:
    """Fit each document's sampling ``rate``. Source totals stay in a table that is joined to the documents each step.

    Converges when no group's total changes by more than ``tolerance * budget`` times its token count.
    """
    domain_metrics = {
        f"total_{n}": f"coalesce(sum(rate * n_tokens * posteriors[{n}]), 0D)"
        for n in range(len(domain_weights))
    }
    memberships = materialize(memberships)
    weights = _weight_table(memberships.sparkSession, source_weights)
    # Sources without a weight share the null pool.
    weighted = memberships.join(weights, F.col("source") == F.col("pool"), "left")
    rates = ScratchTable(
        weighted.drop("weight").withColumn("rate", F.lit(1.0)), **domain_metrics
    )
    domain_tokens = [rates.totals[name] for name in domain_metrics]
    sources, source_totals = materialize_with_metrics(
        weighted.groupBy(F.col("pool").alias("name"), "weight").agg(
            F.expr("double(sum(n_tokens)) AS supply")
        ),
        count="count(*)",
        tokens="coalesce(sum(supply), 0D)",
        named="coalesce(sum(if(name IS NULL, 0D, supply)), 0D)",
        weight="sum(if(supply > 0, weight, 0D))",
    )
    targets = _allocate_tokens(source_totals["tokens"], domain_weights, domain_tokens)
    share = F.when(
        F.col("supply") > 0, F.col("weight") / (source_totals["weight"] or 1)
    )
    source_target = F.coalesce(share * source_totals["named"], "supply").alias("target")
    sources = sources.select(
        "name", "supply", source_target, F.col("supply").alias("expected")
    )
    pools = ScratchTable(sources, cover="coalesce(min(try_divide(supply, target)), 1D)")
    if budget is None:
        budget = max_rate * min(
            [
                pools.totals["cover"],
                *(
                    size / target
                    for size, target in zip(domain_tokens, targets)
                    if target
                ),
            ]
        )

    expected, num_partitions = (
        domain_tokens,
        source_totals["count"] // _SOURCES_PER_TASK + 1,
    )
    for _ in range(max_steps):
        # With each residual normalized by its group's tokens, the curvature is at most 2, and about 1 in most directions.
        residuals = [
            (budget * target - current) / (size or 1)
            for target, current, size in zip(targets, expected, domain_tokens)
        ]
        domain_terms = F.zip_with(
            "posteriors",
            F.lit(residuals).cast("array<double>"),
            lambda posterior, residual: posterior * residual,
        )
        source_term = (F.col("target") * budget - F.col("expected")) / F.greatest(
            "supply", F.lit(1.0)
        )
        unclipped_rate = F.col("rate") + 2 / 3 * F.aggregate(
            domain_terms, source_term, lambda acc, x: acc + x
        )
        rate = F.least(
            F.greatest(unclipped_rate, F.lit(0.0)), F.lit(float(max_rate))
        ).alias("rate")
        joined = rates.rows.join(pools.rows, F.expr("pool <=> name"))
        prev_expected, stale_tables = expected, (rates, pools)
        rates = ScratchTable(
            joined.select(*memberships.columns, "pool", rate), **domain_metrics
        )
        pools = _update_expected_tokens(
            pools.rows, rates.rows, tolerance * budget, num_partitions
        )
        expected = [rates.totals[name] for name in domain_metrics]
        for table in stale_tables:
            table.discard()
        domains_converged = all(
            abs(new - old) <= tolerance * budget * size
            for new, old, size in zip(expected, prev_expected, domain_tokens)
        )
        if domains_converged and not pools.totals["moving"]:
            break
    return rates.rows.drop("pool")


def _weight_table(
    spark: SparkSession, weights: Mapping[str, float] | DataFrame
) -> DataFrame:
    """Validate the source weights and return one (``pool``, ``weight``) row per weighted source."""
    if not isinstance(weights, DataFrame):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_local_df(spark, rows, {"name": "string", "weight": "double"})
    weights = weights.selectExpr(
        "string(name) AS pool", "double(weight) AS weight"
    ).dropna()
    weights, metrics = materialize_with_metrics(
        weights, negative="count_if(weight < 0)"
    )
    if metrics["negative"]:
        raise ValueError("the budget and the weights can't be negative")
    return weights


def _update_expected_tokens(
    pools: DataFrame, rates: DataFrame, tolerance: float, num_partitions: int
) -> ScratchTable:
    """Recompute ``expected`` tokens per pool. ``moving`` counts pools that changed by over ``tolerance * supply``."""
    doc_tokens = rates.selectExpr("pool AS name", "rate * n_tokens AS expected")
    prev_totals = pools.selectExpr("name", "supply", "target", "expected AS before")
    combined = prev_totals.unionByName(doc_tokens, allowMissingColumns=True)
    totals = combined.groupBy("name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("supply", "target", "before", "expected")
        )
    )
    return ScratchTable(
        totals.coalesce(num_partitions),
        moving=f"count_if(abs(expected - before) > {tolerance}D * supply)",
    )


def _allocate_tokens(
    total_tokens: float, weights: Sequence[float], group_sizes: Sequence[float]
) -> list[float]:
    """Allocate ``total_tokens`` across the non-empty groups in proportion to their weights."""
    weights = [weight if size else 0 for weight, size in zip(weights, group_sizes)]
    return [total_tokens * weight / (sum(weights) or 1) for weight in weights]


def _word_buckets(docs: DataFrame, key_col: str) -> DataFrame:
    """Return one row per word with its hash ``bucket`` (null for empty words). Every text yields at least one row."""
    words = docs.select(
        key_col, F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")
    )
    return words.select(
        key_col,
        F.when(F.col("word") != "", F.pmod(F.hash("word"), _WORD_BUCKETS)).alias(
            "bucket"
        ),
    )
