"""Detect license notices with an exact set-similarity join between text blocks and templates, in pure Spark SQL.

Tokens are ordered by ascending corpus frequency. The prefix, length and positional filters from Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008), then prune the candidate pairs with no false
negatives. Document text is read once and never shuffled.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.llm.expressions import ascii_lower
from stageledger.llm.jobs import stored
from stageledger.llm.license_templates import PHRASES, TEMPLATES
from stageledger.llm.texts import NORMALIZED_WORD_PATTERN
from stageledger.operators.joins import adaptive_skew_join
from stageledger.workspace import create_small_df

Notices = Sequence[tuple[str, str]]
_Tokenized = list[tuple[str, list[str]]]


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    containment: float = 0.9,
    stride: int = 24,
) -> DataFrame:
    """Return one row per row of `docs` (`doc_id`, `text`), listing the licenses mentioned anywhere in its text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; `n_words` is the word count.
    `n_base` is the number of exact matches of `phrases`. `first_word` and `last_word` are the zero-based word offsets
    where the first and last match start, or null if there are none. `base_labels` lists the matched phrases' labels.

    Blocks are sliding windows of `2 * stride` words with a step of `stride`, so any `stride` consecutive words fall
    within one block. The stride is increased to the longest template's length if needed. A block matches a template
    if the fraction of the template's distinct words it contains is at least `containment`. `labels` combines the
    matched template and phrase labels, deduplicated, sorted and comma-separated. `score` is 1 for a phrase match,
    otherwise the highest containment among matched templates, or 0 if nothing matches.

    Null text is treated as empty. Duplicate rows and IDs are scanned independently. Other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    templates, phrases = _tokenize(templates), _tokenize(phrases)
    stride = max([stride, *(len(words) for _, words in templates)])
    vocabulary = sorted({word for _, words in templates for word in words})

    words = F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(NORMALIZED_WORD_PATTERN), 0
    )
    features_df = docs.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("serial"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_matches(phrases).alias("places"),
        _token_blocks(vocabulary, stride).alias("blocks"),
    )
    scanned_df = stored(features_df, "license-blocks")

    blocks_df = scanned_df.select("serial", F.explode("blocks").alias("tokens"))
    template_matches_df = (
        _containment_join(
            blocks_df,
            templates,
            _sort_tokens_by_frequency(blocks_df, vocabulary),
            containment,
        )
        .groupBy("serial")
        .agg(F.collect_set("label").alias("met_labels"), F.max("share").alias("share"))
    )
    return scanned_df.join(template_matches_df, "serial", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, coalesce(met_labels, array()))), ',') AS labels",
        "if(size(places) > 0, 1D, coalesce(share, 0D)) AS score",
    )


def _tokenize(notices: Notices) -> _Tokenized:
    tokenized = [
        (label, re.findall(NORMALIZED_WORD_PATTERN, text.encode().lower().decode()))
        for label, text in notices
    ]
    if not all(words for _, words in tokenized):
        raise ValueError("Every template and phrase needs a word")
    return tokenized


def _find_phrase_matches(phrases: _Tokenized) -> Column:
    """Return the `label` and `start` offset of every phrase match in the `words` column."""

    def match_phrase(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size("words") - 1),
            lambda pos: (F.get("words", pos) == phrase[0])
            & (F.slice("words", pos + 1, len(phrase)) == F.lit(phrase)),
        )
        matches = F.transform(
            starts,
            lambda pos: F.struct(
                F.lit(label).alias("label"), pos.cast("long").alias("start")
            ),
        )
        return F.when(
            F.array_contains("words", max(phrase, key=len)), matches
        ).otherwise(empty_matches)

    empty_matches = F.array().cast("array<struct<label: string, start: long>>")
    return F.concat(
        empty_matches, *(match_phrase(label, phrase) for label, phrase in phrases)
    )


def _token_blocks(vocabulary: list[str], stride: int) -> Column:
    """Return the distinct tokens in each block of the `words` column.

    Out-of-vocabulary tokens are dropped because they cannot contribute to the overlap with any template.
    """

    def get_block_tokens(start: Column) -> Column:
        return F.array_distinct(
            F.filter(
                F.slice("words", start, 2 * stride), lambda word: word.isin(vocabulary)
            )
        )

    return F.transform(
        F.sequence(
            F.lit(1), F.greatest(F.size("words") - stride, F.lit(1)), F.lit(stride)
        ),
        get_block_tokens,
    )


def _sort_tokens_by_frequency(blocks_df: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort `vocabulary` by ascending block frequency. Collects one count per vocabulary token to the driver."""
    counts = dict(
        blocks_df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _containment_join(
    blocks_df: DataFrame,
    templates: _Tokenized,
    sorted_tokens: list[str],
    containment: float,
) -> DataFrame:
    """Return the `label` and containment (`share`) of each block's matching templates. May contain duplicate rows."""
    rank_by_token = {token: rank for rank, token in enumerate(sorted_tokens, start=1)}
    postings = []
    for label, words in templates:
        ranks = sorted({rank_by_token[word] for word in words})
        min_overlap = math.ceil(Fraction(str(containment)) * len(ranks))
        # Prefix filter: a block with none of these tokens cannot reach the minimum overlap.
        postings += [
            (sorted_tokens[rank - 1], rank, label, ranks, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    schema = "token string, rank long, label string, template array<long>, needed int"
    inverted_index_df = create_small_df(blocks_df.sparkSession, postings, schema)

    probes_df = blocks_df.withColumn("token", F.explode("tokens")).filter(
        F.col("token").isin([row[0] for row in postings])
    )
    sorted_tokens_col = F.lit(sorted_tokens).cast("array<string>")
    length_filter = "size(tokens) >= needed"
    # From a pair's first shared token onward, the block must have enough tokens left to reach the minimum overlap.
    positional_filter = "size(ranks) - array_position(ranks, rank) + 1 >= needed"
    return (
        adaptive_skew_join(probes_df, inverted_index_df, ["token"])
        .filter(length_filter)
        .withColumn(
            "ranks",
            F.sort_array(
                F.transform(
                    "tokens", lambda token: F.array_position(sorted_tokens_col, token)
                )
            ),
        )
        .filter(positional_filter)
        .withColumn("overlap", F.size(F.array_intersect("ranks", "template")))
        .filter("overlap >= needed")
        .selectExpr("serial", "label", "overlap / size(template) AS share")
    )
