"""Classify URLs with allow and block rules, falling back to a model trained on the URLs that match a rule.

Two character-level language models are trained on rule-matched URLs, one per verdict. Both are variable-order Markov
models: a context is used only if it meets a minimum count, and orders are interpolated with Witten-Bell smoothing.
Everything runs in Spark SQL, and the models are stored as tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageledger.llm.expressions import ascii_lower
from stageledger.llm.jobs import Steps, stored
from stageledger.operators.joins import salted_lookup, adaptive_skew_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Log ratios are summed as fixed-point integers so that summation order cannot change a verdict.
_RESOLUTION = 1_000_000
_MIN_VARIANCE = 1e-4


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_order: int = 5,
    min_context_count: int = 3,
    calibration_folds: int = 5,
    block_above: float = 0.5,
) -> DataFrame:
    """Return the `host`, `path`, `rule` and `verdict` for each row of `pages` (`page_id`, `url`).

    The host follows the first ``://`` and is ASCII-lowercased; the path follows it up to ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. A rule (`verdict`, `host`, `path`) matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest matching rule applies, with ties going to `block`.

    `score` is the mean per-character log-likelihood ratio of the block model to the allow model, using up to
    `max_order` characters of context. One in `calibration_folds` rule-matched URLs is held out of training and used
    to calibrate scores to a probability, `block_chance`, assuming equal priors. An unmatched URL is blocked if this
    exceeds `block_above`. If either verdict has no training examples, it is null and unmatched URLs are allowed.

    URLs are deduplicated before training. Other columns are ignored.
    """
    pages = pages.select(
        "page_id",
        F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)://(.*)", 1).alias(
            "address"
        ),
    )
    with Steps() as checkpoints:
        urls = checkpoints.table(
            _parse_urls(pages.select("address").distinct()), "urls"
        )
        urls_with_rules = urls.join(
            _match_longest_rules(urls, checkpoints.table(rules, "url-rules")),
            "url_id",
            "left",
        )
        held_out = F.pmod(F.xxhash64("address"), F.lit(calibration_folds)) == 0
        urls = checkpoints.table(
            urls_with_rules.withColumn("held_out", held_out), "ruled-urls"
        )

        ngrams = urls.select(
            "url_id", "verdict", "held_out", _grams(max_order).alias("gram")
        )
        counts = checkpoints.table(_count_ngrams(ngrams), "url-grams")
        log_ratios = checkpoints.table(
            _log_likelihood_ratios(counts, max_order, min_context_count), "url-model"
        )
        scores = (
            salted_lookup(
                ngrams.select("url_id", "gram"), log_ratios, ["gram"], "url_id"
            )
            .groupBy("url_id")
            .agg((F.sum("log_ratio") / F.count("*") / _RESOLUTION).alias("score"))
        )
        scored_urls = stored(urls.join(scores, "url_id"), "url-scores")

    model_verdict = F.when(F.col("block_chance") > block_above, BLOCK).otherwise(ALLOW)
    classified_urls = scored_urls.withColumn(
        "block_chance", _calibrated_block_probability(scored_urls)
    ).select(
        "address",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", model_verdict).alias("verdict"),
        "score",
        "block_chance",
    )
    return salted_lookup(pages, classified_urls, ["address"], "page_id").drop("address")


def _parse_urls(addresses: DataFrame) -> DataFrame:
    return addresses.select(
        F.monotonically_increasing_id().alias("url_id"),
        "address",
        ascii_lower(F.regexp_extract("address", r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract("address", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's longest matching `rule` with an equi-join on host suffixes. Unmatched URLs are omitted."""
    max_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -1 - depth) for depth in range(max_labels))
        )
    )
    rules_by_domain = rules.select(
        ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    url_domains = urls.select("url_id", "path", F.explode(domains).alias("domain"))
    return (
        salted_lookup(url_domains, rules_by_domain, ["domain"], "url_id")
        .filter(F.startswith("path", "rule_path"))
        .groupBy("url_id")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("longest"))
        .select("url_id", "longest.rule", "longest.verdict")
    )


def _grams(max_order: int) -> Column:
    """Explode `address` into padded byte n-grams of length `max_order + 1`, lowercased and with digits mapped to 0."""
    normalized = F.regexp_replace(F.lower("address"), "[1-9]", "0")
    padded = F.concat(F.lit("\x02" * max_order), normalized, F.lit("\x03")).cast(
        "binary"
    )

    def extract_ngrams(text: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - max_order)
        return F.transform(
            starts, lambda start: F.substring(text, start, max_order + 1)
        )

    # Bind the text to a lambda argument so that it is normalized once rather than once per n-gram.
    return F.explode(F.transform(F.array(padded), extract_ngrams)[0])


def _count_ngrams(ngrams: DataFrame) -> DataFrame:
    """Count each n-gram in the training URLs of each verdict. N-grams unseen in training get zero counts."""
    counts = (
        F.count_if((F.col("verdict") == verdict) & ~F.col("held_out")).alias(verdict)
        for verdict in VERDICTS
    )
    return ngrams.groupBy("gram").agg(*counts)


def _log_likelihood_ratios(
    counts: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last byte given its context.

    Each order interpolates the lower-order probability `p` as ``own + passed * p``, where `own` is the discounted
    probability and `passed` is the backoff weight.
    """
    suffixes = counts.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(max_order)))
    ).withColumn("ending", F.expr("substring(gram, -1 - order)"))
    context_window = Window.partitionBy(
        F.expr("substring(ending, 1, length(ending) - 1)")
    )

    def build_smoothing_terms(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        n_successors = F.count_if(F.col(verdict) > 0).over(context_window)
        meets_min_count = total >= max(min_context_count, 1)
        discounted_prob = F.when(
            meets_min_count, F.col(verdict) / (total + n_successors)
        ).otherwise(0.0)
        backoff_weight = F.when(
            meets_min_count, n_successors / (total + n_successors)
        ).otherwise(1.0)
        return F.struct(
            discounted_prob.alias("own"), backoff_weight.alias("passed")
        ).alias(verdict)

    def probability(verdict: str) -> Column:
        return F.aggregate(
            "orders",
            F.lit(1 / 256),
            lambda p, term: term[verdict]["own"] + term[verdict]["passed"] * p,
        )

    smoothing_terms = (
        suffixes.groupBy("ending")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
        .select("ending", *map(build_smoothing_terms, VERDICTS))
    )
    log_ratio = F.round(
        F.log(probability(BLOCK) / probability(ALLOW)) * _RESOLUTION
    ).cast("long")
    return (
        adaptive_skew_join(
            suffixes.select("gram", "order", "ending"), smoothing_terms, ["ending"]
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(F.struct("order", *VERDICTS))).alias("orders"))
        .select("gram", log_ratio.alias("log_ratio"))
    )


def _calibrated_block_probability(scored_urls: DataFrame) -> Column:
    """Return P(block | score), modelling each verdict's held-out scores as Gaussian with a shared variance.

    Falls back to using the raw score as the log odds if the held-out URLs are insufficient to separate the verdicts.
    """
    moments = (
        scored_urls.dropna(subset="verdict")
        .groupBy("verdict", "held_out")
        .agg(F.avg("score"), F.var_pop("score"))
    )
    stats = {
        (verdict, held_out): (mean, variance)
        for verdict, held_out, mean, variance in moments.collect()
    }
    if any((verdict, False) not in stats for verdict in VERDICTS):
        return F.lit(None).cast("double")

    slope, midpoint = 1.0, 0.0
    if all((verdict, True) in stats for verdict in VERDICTS):
        (allow_mean, allow_var), (block_mean, block_var) = (
            stats[ALLOW, True],
            stats[BLOCK, True],
        )
        if block_mean > allow_mean:
            slope = (block_mean - allow_mean) / max(
                (allow_var + block_var) / 2, _MIN_VARIANCE
            )
            midpoint = (allow_mean + block_mean) / 2
    return 1 / (1 + F.exp(-round(slope, 9) * (F.col("score") - round(midpoint, 9))))
