"""Run the corpus operators with production settings on a folder of tables, reporting checksums for ids and spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.llm.bpe import encode_texts
from fundmill.llm.collocations import mine_collocations
from fundmill.llm.decontamination import find_contamination
from fundmill.llm.licenses import scan_licenses
from fundmill.llm.near_duplicates import near_duplicate_groups
from fundmill.llm.packing import pack_by_retrieval
from fundmill.llm.personal_data import find_personal_data
from fundmill.llm.quality import MIN_SCORE, score_quality, train_quality_model
from fundmill.llm.records import read_records, write_records
from fundmill.llm.secret_scan import scan_secrets
from fundmill.llm.tables import read_table
from fundmill.llm.tokens import tokenizer_path
from fundmill.llm.vector_search import build_index, quantise, search_top_k
from fundmill.workspace import scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
RECORDS_TOKENIZER = "word_bpe_49k.json"
ROUND_TRIP_TOKENIZER = "byte_bpe_50k.json"


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _count_spans(field: str, value: str) -> Column:
    return (
        F.size(F.filter("spans", lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )


def _span_summary_columns(kinds: Sequence[str]) -> list[Column]:
    """Return a span count column for each of `kinds`, plus one SHA-256 digest of all spans of those kinds."""
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return [
        *(_count_spans("kind", kind) for kind in kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
    ]


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack lexically related documents into 2,048-token sequences and return one row per document piece."""
    pieces = pack_by_retrieval(
        read_table(spark, folder, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip token ids through record files and return each document's start offset, token count and checksum."""
    path = scratch_folder(spark)
    write_records(
        read_table(spark, folder, "documents"), path, tokenizer_path(RECORDS_TOKENIZER)
    )
    return read_records(spark, path).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all its PII spans."""
    findings = find_personal_data(read_table(spark, folder, "documents"))
    summary_cols = _span_summary_columns(("email", "ip", "card", "phone"))
    return findings.select(
        "doc_id", *summary_cols, _format_spans(F.col("spans")).alias("spans")
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license notices and license texts in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication should keep it."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without the 25% `held_out` split."""
    docs = read_table(spark, folder, "documents")
    is_held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner.

    `spans` lists all assignments, access keys and hex strings. Other kinds are listed only if they may be live.
    """
    base_kinds = ("assign", "access", "hex")
    findings = scan_secrets(
        read_table(spark, folder, "documents"), repository="doc_id", owner="source"
    )
    reported_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*base_kinds)
        | span["verdict"].isin("live", "shared"),
    )
    verdict_counts = (
        _count_spans("verdict", verdict)
        for verdict in ("live", "shared", "example", "placeholder")
    )
    return findings.select(
        "doc_id",
        *_span_summary_columns(base_kinds),
        _format_spans(reported_spans).alias("spans"),
        *verdict_counts,
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbors by inner product for every 100th vector, excluding the vector itself."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    return search_top_k(build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by association score."""
    return mine_collocations(read_table(spark, folder, "documents"))


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS p(piece)
), counts AS (
    SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS words
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
                                             lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
          FROM pieces, range(1, 4) AS s(size))
    GROUP BY lang, phrase
), totals AS (
    SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM counts, range(1, 3) AS c(k)
    WHERE f >= 10 AND k < len(words)
), scored AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r,
           CAST(1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.phrase = c.head
    JOIN counts t ON t.lang = c.lang AND t.phrase = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), holders AS (
    SELECT lang, unnest([head, rest]) AS phrase, a FROM cuts
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s JOIN totals USING (lang)
WHERE NOT EXISTS (FROM holders h WHERE h.lang = s.lang AND h.phrase = s.phrase AND 100 * h.a >= 50 * s.a)
QUALIFY rank <= 2000
"""


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and the decoded text."""
    docs = read_table(spark, folder, "documents")
    return encode_texts(
        docs, tokenizer_path(ROUND_TRIP_TOKENIZER), with_decoded=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
