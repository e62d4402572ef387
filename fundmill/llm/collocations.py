"""Find collocations: phrases that account for a large share of the occurrences of their parts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.llm.frequent_phrases import SHARDS, find_frequent_phrases

MIN_COUNT = 10
MAX_WORDS = 3
SUBSUMPTION_PERCENT = 50
TOP_PHRASES = 2_000

MAX_SCORE = 1_000_000


def _first_words(count: Column) -> Column:
    return F.array_join(F.slice("words", 1, count), " ")


def _words_after(count: Column) -> Column:
    return F.array_join(F.slice("words", count + 1, F.size("words")), " ")


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop a phrase if a longer phrase containing it accounts for at least `percent` percent of its occurrences.

    Checking one-word extensions is sufficient, because longer extensions cannot be more frequent.
    """
    subphrase = F.explode(
        F.array(_first_words(F.size("words") - 1), _words_after(F.lit(1)))
    )
    extensions = phrases.where(F.size("words") > 2).select(
        "lang", subphrase.alias("phrase"), "a"
    )
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    not_subsumed = F.isnull("longer") | (100 * F.col("longer") < percent * F.col("a"))
    return (
        phrases.join(max_extension_counts, ["lang", "phrase"], "left")
        .where(not_subsumed)
        .drop("longer")
    )


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each phrase with the `score` and the part counts `l` and `r` of its lowest-scoring split."""
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    parts = splits.withColumns(
        {"head": _first_words(F.col("cut")), "rest": _words_after(F.col("cut"))}
    ).drop("words")
    # Frequent words skew the join keys. Both joins read plain shuffles, so AQE can split the skewed partitions.
    joined = parts.join(counts.toDF("lang", "head", "l"), ["lang", "head"])
    joined = joined.join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr(
        f"(CAST(a AS DECIMAL(38, 0)) * a * {MAX_SCORE}) DIV (CAST(l AS DECIMAL(38, 0)) * r) AS score"
    )
    weakest = joined.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _top_k_per_language(scored: DataFrame, top_k: int, max_rows: int) -> DataFrame:
    """Take the top k within salted buckets and then per language, so no task sorts all rows of a language."""

    def take_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top_k
        )

    num_buckets = math.isqrt(max_rows // max(top_k, 1)) + 1
    return take_top_k(
        take_top_k(scored, "lang", F.pmod(F.xxhash64("phrase"), num_buckets)), "lang"
    )


def rank_collocations(
    counts: DataFrame,
    top_k: int = TOP_PHRASES,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
) -> DataFrame:
    """Rank collocations from a stored result of `find_frequent_phrases`. See `mine_collocations` for details."""
    phrases = counts.where(F.col("phrase").contains(" ")).select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    ranked = _top_k_per_language(
        _find_weakest_splits(
            _drop_subsumed_phrases(phrases, subsumption_percent), counts
        ),
        top_k,
        counts.count(),
    )
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    columns = (
        "lang",
        F.col("rank").cast("bigint"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )
    return ranked.join(totals, "lang").select(*columns)


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top_k: int = TOP_PHRASES,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    shards: int = SHARDS,
) -> DataFrame:
    """Return the `top_k` phrases of 2 to `max_words` words per `lang`, with a 1-based `rank`.

    `a` is the phrase's count, at least `min_count`, and `n` is its language's total word count. For a two-way split,
    `l` and `r` are the counts of the parts, and `score` is `a * a / (l * r)` in millionths, rounded down. The
    lowest-scoring split is used, taking the first on ties. A phrase is dropped if a longer one with at least
    `min_count` occurrences accounts for at least `subsumption_percent` percent of its count. Ties in rank are broken
    by `a` descending, then by phrase in byte order.

    A null `lang` is treated as `und` and a null text as empty. Rows are not deduplicated, and texts are not truncated.
    Columns other than `doc_id`, `text` and `lang` are ignored. Empty input returns no rows.
    """
    return rank_collocations(
        find_frequent_phrases(docs, min_count, max_words, shards),
        top_k,
        subsumption_percent,
    )
