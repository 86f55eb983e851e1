"""Mix sources to target weights using hash-based sampling, in pure Spark SQL.

Each document gets a fixed pseudorandom key. A source is repeated in full as many times as its target allows, and the
remainder is sampled by taking the documents whose key is below a threshold. The threshold comes from a histogram of
word counts by key prefix, refining only the bucket that contains the budget cutoff. Documents are never sorted, and
only histograms are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageledger.llm.jobs import Steps, stored
from stageledger.llm.texts import WORD_PATTERN
from stageledger.operators.joins import salted_lookup
from stageledger.operators.ordering import number_rows
from stageledger.workspace import create_small_df

Weights = Mapping[str | None, float] | Sequence[float]

_DIGITS_PER_PASS = 3


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the sampling plan for `docs` (`doc_id`, `text`, `source`), with one row per document and `budget`.

    A document's `size` is its word count, split on ASCII whitespace, or 0 for null text. Each budget is a multiple of
    the total corpus size and is allocated to sources in proportion to `weights`. Weights are either a mapping from
    source to weight (unlisted sources get 0) or a sequence assigned round-robin to sources in code point order. Null
    counts as its own source and sorts last. Each `target` is capped at `max_repeats` times its `source_size`, and the
    excess is redistributed by weight.

    `copies` is the integer number of times a document is sampled, and `taken` is `copies * size`. Each source's sampled
    word count is within half a document of its target. Results are deterministic, and a smaller budget never yields
    more copies of a document than a larger one. Duplicate rows count as separate documents. The input columns listed
    in `carry` are returned in the `row` struct.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Give at least one weight, and no negative one")
    # The row ID half of the key only breaks ties between duplicate rows, so it does not affect the mix's contents.
    sampling_key = F.concat(
        _hex_hash(F.lit(seed), F.col("doc_id"), F.col("text")),
        _hex_hash(F.monotonically_increasing_id()),
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes_df = stored(
        docs.select(
            F.struct(*carry).alias("row"),
            "source",
            word_count.alias("size"),
            sampling_key.alias("key"),
        ),
        "sized",
    )

    with Steps() as checkpoints:
        sources_df = checkpoints.table(
            _assign_source_weights(doc_sizes_df, weights), "sources"
        )
        targets_df = reduce(
            DataFrame.union,
            (
                _compute_source_targets(sources_df, budget, max_repeats)
                for budget in set(budgets)
            ),
        )
        thresholds_df = _compute_sampling_thresholds(
            doc_sizes_df, targets_df, checkpoints
        ).withColumnsRenamed({"source": "of_source", "budget": "of"})
        join_condition = F.expr("source <=> of_source AND budget = of")
        quotas_df = stored(
            targets_df.join(thresholds_df, join_condition, "left").drop(
                "of_source", "of"
            ),
            "quotas",
        )

    return (
        salted_lookup(doc_sizes_df, quotas_df, ["source"], "key", null_safe=["source"])
        .withColumn("copies", F.expr("int(passes + if(key < threshold, 1, 0))"))
        .selectExpr(
            "row",
            "source",
            "budget",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Drop or repeat the rows of `docs` according to `plan_mix`, preserving all columns."""
    plan_df = plan_mix(docs, weights, [budget], max_repeats, seed, carry=["*"])
    return plan_df.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _hex_hash(*columns: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def _assign_source_weights(doc_sizes_df: DataFrame, weights: Weights) -> DataFrame:
    sources_df = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_df(
            doc_sizes_df.sparkSession, rows, "named string, weight double"
        )
        return (
            sources_df.join(weights_df, F.expr("source <=> named"), "left")
            .drop("named")
            .fillna(0.0, "weight")
        )
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("place") - 1) % len(weights)).cast("int"),
    )
    return (
        number_rows(sources_df, [F.asc_nulls_last("source")], "place")
        .withColumn("weight", round_robin_weight)
        .drop("place")
    )


def _compute_source_targets(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's `target`, split into full `passes` and a remainder in words (`rest`).

    Uses water-filling: increase the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    max_words = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources_df.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, max_words)
    ).select(
        "source",
        F.lit(float(budget)).alias("budget"),
        "source_size",
        "target",
        F.expr("bigint(round(target)) DIV greatest(source_size, 1) AS passes"),
        F.expr("bigint(round(target)) % greatest(source_size, 1) AS rest"),
    )


def _compute_sampling_thresholds(
    doc_sizes_df: DataFrame, targets_df: DataFrame, checkpoints: Steps
) -> DataFrame:
    """Compute the sampling `threshold` for each source and budget with a nonzero `rest`.

    The total size of the documents whose key is below the threshold is as close to `rest` as possible.
    """
    quota_columns = ["source", "budget", "rest"]
    unresolved_df = targets_df.filter("rest > 0").select(
        *quota_columns, F.lit("").alias("prefix")
    )
    resolved_dfs = []
    for prefix_length in count(0, _DIGITS_PER_PASS):
        keys_df = doc_sizes_df.select(
            "source",
            "size",
            "key",
            F.substring("key", 1, prefix_length).alias("prefix"),
        )
        histogram_df = (
            salted_lookup(
                keys_df,
                unresolved_df,
                ["source", "prefix"],
                "key",
                null_safe=["source"],
            )
            .groupBy(
                *quota_columns,
                F.substring("key", 1, prefix_length + _DIGITS_PER_PASS).alias("prefix")
            )
            .agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy(*quota_columns).orderBy("prefix")
        ) - F.col("words")
        boundary_df = histogram_df.withColumn(
            "rest", F.col("rest") - preceding_words
        ).filter("rest >= 0 AND rest < words")
        boundary_df = checkpoints.table(boundary_df, "boundary-buckets")
        resolved_dfs.append(boundary_df.filter("documents = 1 OR rest = 0"))
        unresolved_df = boundary_df.filter("documents > 1 AND rest > 0").select(
            *quota_columns, "prefix"
        )
        if unresolved_df.isEmpty():
            break
    # 'G' sorts after every hex digit, so appending it puts the threshold just past the bucket.
    threshold_expr = "if(2 * rest < words, prefix, prefix || 'G') AS threshold"
    return reduce(DataFrame.union, resolved_dfs).selectExpr(
        "source", "budget", threshold_expr
    )
