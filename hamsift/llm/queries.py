"""Jobs that run each corpus operator on a directory of tables with production settings.

Every job takes ``(spark, data_dir)`` and returns one row per document, page or vector. Where an
operator outputs text or token ids, the job reports their size and SHA-256 so runs can be compared.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.llm.bpe import BytePairTokenizer, encode_documents
from hamsift.llm.decontamination import find_leaks
from hamsift.llm.exact_dedup import find_duplicate_groups
from hamsift.llm.jaccard_join import cluster_near_duplicates
from hamsift.llm.language_id import fit_trigram_model, identify_languages
from hamsift.llm.line_dedup import drop_common_lines
from hamsift.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_quality
from hamsift.llm.resampling import fit_importance, resample
from hamsift.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from hamsift.llm.shared_passages import find_docs_with_shared_passages
from hamsift.llm.suffix_dedup import remove_duplicate_substrings
from hamsift.llm.surrogates import replace_personal_data
from hamsift.llm.tables import join_to_texts, read, read_texts
from hamsift.llm.token_counts import TokenCounter, count_tokens
from hamsift.llm.vector_codes import compress_vectors
from hamsift.operators.joins import row_count, salted_join
from hamsift.storage import stage

__all__ = [
    "benchmark_decontamination",
    "bpe_round_trip",
    "exact_dedup",
    "importance_resampling",
    "jaccard_join",
    "language_id",
    "line_dedup",
    "pii_surrogates",
    "quality_classifier",
    "secret_scan",
    "suffix_dedup",
    "token_counts",
    "vector_codes",
]

log = logging.getLogger(__name__)

SECRET_KEY_CONF = "spark.hamsift.surrogates.secret"
DEMO_KEY = "public key for trial runs"


def _size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def held_out() -> Column:
    """Return whether a document is in the 20% split whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~held_out())


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace PII in the documents with surrogate values.

    The key comes from the argument or the Spark config ``SECRET_KEY_CONF``. If neither is set, the
    publicly known demo key is used, which lets anyone verify a guess at an original value.
    """
    key = key or spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so the surrogates are drawn with a public key",
            SECRET_KEY_CONF,
        )
    return replace_personal_data(read_texts(spark, data_dir), key or DEMO_KEY).select(
        "doc_id", "text", _size("replacements").alias("n_replaced"), "replacements"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, verbatim or lightly edited."""
    leaks = find_leaks(read_texts(spark, data_dir), read(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    doc_ids = read(spark, data_dir, "documents").select("doc_id")
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "fewest_edits",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and pick one per group to keep."""
    return find_duplicate_groups(read_texts(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(read_texts(spark, data_dir), words=4, threshold=0.85)


NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS place FROM worded)
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode the documents with byte-level BPE, and decode them again."""
    bpe_tokenizer = BytePairTokenizer.from_file(tokenizer)
    return encode_documents(
        read_texts(spark, data_dir), bpe_tokenizer, round_trip=True
    ).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a trigram model fitted on the documents."""
    model = fit_trigram_model(read_texts(spark, data_dir))
    predictions = identify_languages(read_texts(spark, data_dir, "pages"), model)
    return predictions.withColumn("confidence", F.round("confidence", 6))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_texts(spark, data_dir)
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents; the highest ``doc_id`` keeps them."""
    return drop_common_lines(
        read_texts(spark, data_dir), min_documents=5, min_length=40
    ).select(
        "doc_id",
        "n_lines",
        _size("dropped").alias("n_dropped"),
        _sha256("text").alias("kept_sha256"),
    )


COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, detected by pattern matching or randomness tests.

    ``p_values`` holds the randomness p-value of each secret in ``spans``.
    """

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return _size(F.filter("spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return find_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        _sha256(
            format_spans(F.filter("spans", lambda span: span.kind != RANDOM))
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(RANDOM),
        F.col("spans.p").alias("p_values"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus.

    The output ``text`` has U+FFFD where a removal split a multi-byte character. ``shares_passage``
    also flags documents that share over 50 words with another, even if they span under 400 bytes.
    """
    docs = read_texts(spark, data_dir)
    overlapping_docs = find_docs_with_shared_passages(docs, surely=51).withColumn(
        "shares", F.lit(True)
    )
    return join_to_texts(
        remove_duplicate_substrings(docs, min_length=400), overlapping_docs, "left"
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
        F.isnotnull("shares").alias("shares_passage"),
        (F.size("spans") > 0).alias("has_repeats"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of the documents, favouring those similar to the benchmark."""
    docs = read_texts(spark, data_dir)
    model = fit_importance(docs, read(spark, data_dir, "benchmark"))
    resampled = resample(docs, model, share=0.05, min_words=20, seed=42)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed a model's context length."""
    counts = count_tokens(
        read_texts(spark, data_dir), TokenCounter.from_file(tokenizer)
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_pretokens", "n_whole"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes, reporting its error and its label's total error."""
    codes, codebooks = compress_vectors(
        read(spark, data_dir, "embeddings"), carried=["label"]
    )
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    # Wrap the join key in a struct so that null labels match each other.
    codes = codes.withColumn("label", F.struct("label"))
    label_stats = stage(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"), row_count())
    )
    return salted_join(codes, label_stats, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
