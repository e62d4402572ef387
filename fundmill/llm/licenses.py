"""Detect license notices and license texts in documents using only built-in Spark functions.

A license is a small part of a document, so a whole-document signature would not resemble the template's. Instead,
MinHash bands are computed over short sliding windows of both, and a band collision makes the template a candidate
for the document. Candidates are verified by exact containment: the fraction of the template's shingles found in one
passage of about the template's length. Windows are hashed and looked up map-side; only candidates are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmill.llm.frames import broadcast_if_small, doc_id, sanitized_text
from fundmill.llm.license_texts import TEMPLATES, Template
from fundmill.workspace import stage

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STEP = 2
MAX_BAND_ROWS = 3

MIN_PERCENT = 80
MISS_PROBABILITY = 1e-4

# A passage may be this much longer than its template, to allow for names and other inserted words.
SLACK_PERCENT = 25

# Broadcast threshold for a scan's total template text. Each byte of text expands to about 200 bytes of bands.
MAX_BROADCAST_TEXT = 250_000


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: str) -> Column:
    ngrams = F.transform(
        words, lambda _, pos: F.array_join(F.slice(words, pos + 1, SHINGLE_WORDS), " ")
    )
    return F.slice(ngrams, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))


def _min_hash(row: int) -> Column:
    """Return a window's MinHash value for one band row, using the hash function `factor * x` modulo 2**32."""
    hashes = (
        F.col(f"shingle{pos}") * F.col(f"factor{row}") for pos in range(WINDOW_SHINGLES)
    )
    return F.least(*(value.bitwiseAND(2**32 - 1) for value in hashes))


def _banded_windows(texts: DataFrame, step: int, num_bands: int) -> DataFrame:
    """Explode the `words` column into one row per window and band, with the band's first MinHash value in `bucket`.

    A window that extends past the end of the text is padded with the last shingle.
    """
    last_pos = F.size("words") - SHINGLE_WORDS
    starts = F.sequence(
        F.lit(0), F.greatest(last_pos - WINDOW_SHINGLES + step, F.lit(0)), F.lit(step)
    )

    def hash_shingle(pos: int) -> Column:
        start = F.least(F.col("window") + pos, last_pos)
        return F.shiftrightunsigned(
            F.xxhash64(*(F.get("words", start + i) for i in range(SHINGLE_WORDS))), 33
        )

    def build_band_sql(band: int) -> str:
        factors = (
            f"xxhash64({band}, {row}) & {2**32 - 1} | 1 AS factor{row}"
            for row in range(MAX_BAND_ROWS)
        )
        return f"struct({band} AS band, {', '.join(factors)})"

    shingles = {f"shingle{pos}": hash_shingle(pos) for pos in range(WINDOW_SHINGLES)}
    # Always true. Making the bands depend on the shingles stops codegen from rehashing the shingles for every band.
    is_hashed = F.least(*shingles) >= 0
    return (
        texts.withColumn("window", F.explode(starts))
        .withColumns(shingles)
        .select(
            "*",
            F.inline(
                F.when(
                    is_hashed,
                    F.expr(
                        f"array({', '.join(map(build_band_sql, range(num_bands)))})"
                    ),
                )
            ),
        )
        .withColumn("bucket", _min_hash(0) * num_bands + F.col("band"))
    )


def count_bands(miss_probability: float) -> int:
    """Return the number of single-row bands needed in the worst case: a template that is one shingle of a window."""
    return math.ceil(math.log(miss_probability) / math.log1p(-1 / WINDOW_SHINGLES))


def band_rows(shingles: Column, min_percent: int, miss_probability: float) -> Column:
    """Return the maximum rows per band that satisfies `miss_probability`, given a template's shingle count.

    Missing shingles split an edited copy into contiguous runs, the longest of which has at least the mean length. At
    least one document window and one template window have `overlap` shingles of that run in common.
    """
    min_matches = F.ceil(shingles * min_percent / 100)
    overlap = F.least(
        F.ceil(min_matches / (shingles - min_matches + 1)),
        F.lit(WINDOW_SHINGLES - WINDOW_STEP + 1),
    )
    similarity = overlap / (
        WINDOW_SHINGLES + F.least(shingles, F.lit(WINDOW_SHINGLES)) - overlap
    )
    collision_probability = 1 - miss_probability ** (1 / count_bands(miss_probability))
    return F.least(
        F.floor(math.log(collision_probability) / F.log(similarity)),
        F.lit(MAX_BAND_ROWS),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = F.lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    exploded = spark.range(1, numPartitions=1).select(
        F.posexplode(rows).alias("template_number", "fields")
    )
    field_cols = (
        F.col("fields")[pos].alias(name) for pos, name in enumerate(Template._fields)
    )
    tokenized = exploded.select("template_number", *field_cols).withColumn(
        "words", _tokenize(sanitized_text())
    )
    valid_templates = tokenized.where(
        F.size("words") >= SHINGLE_WORDS
    ).withColumnRenamed("name", "template")
    required_phrases = F.transform(
        F.regexp_extract_all("text", F.lit(r"\{([^}]*)\}")), _tokenize
    )
    required_shingles = F.array_intersect(
        F.flatten(F.transform(required_phrases, _shingles)), "wanted"
    )
    shingled = valid_templates.withColumn(
        "wanted", F.array_distinct(_shingles("words"))
    )
    return shingled.withColumn("required", required_shingles).drop("text")


def _find_passages(hits: DataFrame, min_percent: int) -> DataFrame:
    """Return the `first` and `last` shingle positions of each passage with enough shingles `shared` with a template.

    `hits` has one row per position (`place`) at which a text contains a template `shingle`, so the size of each group
    is bounded by the length of its text.
    """

    def build_passage(hit: Column, index: Column) -> Column:
        next_hits = F.slice("hits", index + 1, F.col("reach"))
        hits_in_range = F.filter(
            next_hits, lambda other: other["place"] < hit["place"] + F.col("reach")
        )
        return F.transform(F.array(hits_in_range), summarize_passage)[0]

    def summarize_passage(passage_hits: Column) -> Column:
        shingles = F.array_distinct(passage_hits["shingle"])
        last_index = F.array_position(
            passage_hits["shingle"], F.element_at(shingles, -1)
        ).cast("int")
        return F.struct(
            passage_hits[0]["place"].alias("first"),
            F.element_at(passage_hits, last_index)["place"].alias("last"),
            F.size(shingles).alias("shared"),
            F.size(
                F.filter(shingles, lambda shingle: shingle < F.col("n_required"))
            ).alias("required"),
        )

    def is_match(passage: Column) -> Column:
        return (100 * passage["shared"] >= min_percent * F.col("size")) & (
            passage["required"] == F.col("n_required")
        )

    keys = [name for name in hits.columns if name not in ("place", "shingle")]
    grouped = hits.groupBy(keys).agg(
        F.sort_array(F.collect_set(F.struct("place", "shingle"))).alias("hits")
    )
    return grouped.select(
        *keys, F.inline(F.filter(F.transform("hits", build_passage), is_match))
    )


def _resolve_overlaps(
    passages: DataFrame, group_col: str, *order_by: Column
) -> DataFrame:
    """Keep the top-ranked passage, including ties, in each run of overlapping passages per text and `group_col`."""
    by_position = Window.partitionBy("content", group_col).orderBy(
        "first", "last", "template"
    )
    prev_end = F.max("last").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = passages.withColumn("opens", F.col("first") > prev_end).withColumn(
        "run", F.count_if("opens").over(by_position)
    )
    rank = F.rank().over(
        Window.partitionBy("content", group_col, "run").orderBy(*order_by)
    )
    return runs.withColumn("rank", rank).where("rank = 1").select(passages.columns)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_percent: int = MIN_PERCENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return one row per document and matching license template.

    A template matches if a single passage contains at least `min_percent` of its three-word shingles and every phrase
    it marks as required, such as its version. When passages from the same family overlap, only the template with the
    most matching shingles is kept. Matching ignores case and punctuation.

    The output columns are `doc_id`, `template`, `license`, `category`, the best passage's `containment` and zero-based
    `first_word`, and `closest`, which flags the document's best match in each family (by containment, then length,
    including ties). An edited copy of a template is missed with probability at most `miss_probability`. A verbatim
    copy of seven or more words is never missed.

    Duplicate rows are reported once, rows with a null `doc_id` are scanned normally, and other columns are ignored.
    Null texts, and texts or templates shorter than three words, never match. Empty input returns no rows.
    """
    num_bands = count_bands(miss_probability)
    template_df = _build_template_table(docs.sparkSession, templates)
    can_broadcast = (
        sum(len(template.text or "") for template in templates) <= MAX_BROADCAST_TEXT
    )
    join_hint = "broadcast" if can_broadcast else "merge"
    texts = docs.select(doc_id(), sanitized_text()).withColumn(
        "content", F.xxhash64("doc_id", "text")
    )

    rows_per_band = band_rows(F.size("wanted"), min_percent, miss_probability)
    extra_rows = range(1, MAX_BAND_ROWS)
    lsh_index = _banded_windows(template_df, 1, num_bands).select(
        "template_number",
        "bucket",
        *(
            F.when(rows_per_band > row, _min_hash(row)).alias(f"minimum{row}")
            for row in extra_rows
        ),
    )
    windows = _banded_windows(
        texts.select("content", _tokenize(F.col("text")).alias("words")),
        WINDOW_STEP,
        num_bands,
    )
    collisions = windows.join(lsh_index.distinct().hint(join_hint), "bucket")
    for row in extra_rows:
        collisions = collisions.where(
            F.isnull(f"minimum{row}") | (F.col(f"minimum{row}") == _min_hash(row))
        )
    candidates = stage(
        collisions.groupBy("content").agg(
            F.collect_set("template_number").alias("candidates")
        )
    )

    # A template's required shingles get the lowest indices.
    template_shingles = template_df.select(
        "template_number",
        "template",
        "family",
        F.size("wanted").alias("size"),
        F.size("required").alias("n_required"),
        F.ceil((F.size("words") - SHINGLE_WORDS + 1) * (100 + SLACK_PERCENT) / 100)
        .cast("int")
        .alias("reach"),
        F.posexplode(F.array_union("required", "wanted")).alias("shingle", "spelling"),
    )
    hits = (
        texts.join(broadcast_if_small(candidates), "content")
        .select(
            "doc_id", "content", "candidates", _tokenize(F.col("text")).alias("words")
        )
        .select(
            "doc_id",
            "content",
            "candidates",
            F.posexplode(_shingles("words")).alias("place", "spelling"),
        )
        .join(template_shingles.hint(join_hint), "spelling")
        .where(F.array_contains("candidates", F.col("template_number")))
        .drop("candidates", "spelling")
    )
    containment = (F.col("shared") / F.col("size")).alias("containment")
    passages = _find_passages(hits, min_percent).repartition("content")
    template_matches = _resolve_overlaps(
        passages, "template_number", F.desc("shared"), F.col("last") - F.col("first")
    )
    family_matches = _resolve_overlaps(
        template_matches, "family", F.desc("shared"), F.col("size")
    )
    best_matches = family_matches.groupBy(
        "content", "doc_id", "family", "template_number", "size"
    ).agg(
        F.max("shared").alias("shared"),
        F.min_by("first", F.struct(-F.col("shared"), "first")).alias("first_word"),
    )
    rank = F.rank().over(
        Window.partitionBy("content", "family").orderBy(
            F.desc("containment"), F.desc("size")
        )
    )
    flagged = best_matches.select("*", containment).withColumn("closest", rank == 1)
    enriched = flagged.join(
        template_df.drop("family").hint(join_hint), "template_number"
    )
    return enriched.select(
        "doc_id",
        "template",
        "license",
        "category",
        "containment",
        "first_word",
        "closest",
    )
