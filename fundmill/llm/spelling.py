"""Group likely misspellings in a corpus under their more frequent canonical forms."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.frames import doc_id, sanitized_text
from fundmill.llm.variable_grams import find_single_edit_pairs
from fundmill.workspace import stage

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

MIN_LENGTH = 5
MIN_COUNT = 3
CANONICAL_FORM_RATIO = 2


def extract_words(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `word` for every run of Latin letters in the full text, lowercasing only A to Z.

    A null or empty text produces no words. Input rows are not deduplicated, and other columns are ignored.
    """
    matches = F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0)
    # With a plain `explode`, Spark would evaluate the regex a second time just to filter out texts without matches.
    exploded = docs.select(doc_id(), F.explode_outer(matches).alias("run")).where(
        "run IS NOT NULL"
    )
    is_ascii = F.octet_length("run") == F.length("run")
    ascii_lowercased = F.translate(
        "run", string.ascii_uppercase, string.ascii_lowercase
    )
    return exploded.select(
        "doc_id",
        F.when(is_ascii, F.lower("run")).otherwise(ascii_lowercased).alias("word"),
    )


def _choose_canonical_forms(words: DataFrame, form_ratio: float) -> DataFrame:
    """Return the neighbour count and any canonical `form` and `form_n` for each `word` with single-edit neighbours."""
    symmetric_pairs = F.inline(
        F.array(F.struct("one", "other"), F.expr("struct(other AS one, one AS other)"))
    )
    sort_key = F.expr("struct(-other.n AS fewer, other.word AS word)")
    neighbours = (
        find_single_edit_pairs(words)
        .select(symmetric_pairs)
        .groupBy("one.word", "one.n")
    )
    best_matches = neighbours.agg(
        F.count("*").alias("n_near"), F.min(sort_key).alias("best")
    )
    is_variant = -F.col("best.fewer") >= form_ratio * F.col("n")
    form = F.when(is_variant, F.col("best.word"))
    form_n = F.when(is_variant, -F.col("best.fewer"))
    return best_matches.select(
        "word", "n_near", form.alias("form"), form_n.alias("form_n")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each `word`'s chain of forms to its `root` by pointer jumping, doubling the distance each iteration."""
    roots = forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.where("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        joined = roots.join(next_hops, "root", "left")
        roots = stage(
            joined.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return roots.drop("moved")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: float = CANONICAL_FORM_RATIO,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and a count `n` of at least `min_count`.

    `n_near` counts the other words at edit distance 1 (one inserted, deleted or substituted code point). The most
    frequent of these, with ties broken by code point order, is the canonical `form` if its count `form_n` is at least
    `form_ratio` times `n`. Otherwise both are null. `root` is the end of the chain of forms, or the word itself if it
    has no form.

    `occurrences` has one row per word occurrence, as returned by `extract_words`, so duplicate rows are counted. Null
    words and other columns are ignored, and there is no maximum word length. Empty input produces no rows.
    """
    if form_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or chains of forms would have no end"
        )
    eligible_words = occurrences.select("word").where(F.length("word") >= min_length)
    word_counts = (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    words = stage(word_counts.withColumn("word_id", F.monotonically_increasing_id()))
    forms = stage(_choose_canonical_forms(words, form_ratio))
    joined = words.join(forms, "word", "left").join(
        _resolve_roots(forms), "word", "left"
    )
    return joined.selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )
