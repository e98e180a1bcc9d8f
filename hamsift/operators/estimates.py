"""One-pass estimates for sizing jobs on a very large corpus; only small summaries are shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.operators.corpus import usable
from hamsift.operators.profiling import message_sizes
from hamsift.session import ship_package

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 2_000
_MESSAGES_PER_CHUNK = 100_000
_TERMS_PER_CHUNK = 20_000_000


def size_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate message size percentiles per kind and class, with a rank error of at most 0.05%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        message_sizes(messages)
        .groupBy("kind", "is_spam")
        .agg(
            F.count("*").alias("group_rows"),
            F.percentile_approx("size", quantiles, _QUANTILE_ACCURACY).alias(
                "size_words"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "kind", "is_spam", "group_rows", F.inline(F.arrays_zip("pct", "size_words"))
        )
        .select("kind", "is_spam", "pct", "group_rows", "size_words")
    )


def duplicate_share(messages: DataFrame) -> DataFrame:
    """Estimate the fraction of duplicate texts per kind and class."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("message"), _REGISTER_BITS)
    )
    return (
        usable(messages)
        .groupBy("kind", "is_spam")
        .agg(
            F.count("*").alias("group_rows"),
            F.least(estimate, F.count("*")).alias("distinct_messages"),
        )
        .selectExpr("*", "1 - distinct_messages / group_rows AS duplicate_share")
    )


def vocabulary_size(term_counts: DataFrame) -> DataFrame:
    """Return exact occurrence counts and approximate distinct counts for unigrams and bigrams."""
    ngram_aggs = []
    for ngram_size, condition in ((1, ~F.col("is_pair")), (2, F.col("is_pair"))):
        sketch = F.hll_sketch_agg(F.when(condition, F.col("digest")), _REGISTER_BITS)
        ngram_aggs.append(
            F.struct(
                F.lit(ngram_size).alias("term_words"),
                F.zeroifnull(F.sum(F.when(condition, F.col("occurrences")))).alias(
                    "occurrences"
                ),
                F.hll_sketch_estimate(sketch).alias("distinct_terms"),
            )
        )
    return (
        term_counts.select(F.inline("terms"))
        .selectExpr(
            "contains(name, ' ') AS is_pair", "xxhash64(name) AS digest", "occurrences"
        )
        .agg(F.array(*ngram_aggs).alias("lengths"))
        .select(F.inline("lengths"))
    )


def frequent_terms(
    term_counts: DataFrame, num_rows: int, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find all terms with a document frequency of at least ``support * num_rows``.

    No term below ``(support - error) * num_rows`` is returned. Tasks count messages in chunks and
    emit only the terms whose share of a chunk's messages exceeds ``error``. The long tail is
    therefore never shuffled, and counts are underestimated by at most ``error * num_rows``.
    """
    ship_package(term_counts.sparkSession)

    def count_frequent_terms(
        chunk: list[pa.Array], num_messages: int
    ) -> pa.RecordBatch:
        counts = pc.value_counts(pa.chunked_array(chunk, pa.string()))
        frequent = counts.filter(
            pc.greater(counts.field("counts"), int(error * num_messages))
        )
        return pa.record_batch(frequent.flatten(), ["term", "doc_freq"])

    def count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_messages = [], 0
        for batch in batches:
            chunk.append(batch.column(0).flatten())
            num_messages += batch.num_rows
            if (
                num_messages >= _MESSAGES_PER_CHUNK
                or sum(map(len, chunk)) >= _TERMS_PER_CHUNK
            ):
                yield count_frequent_terms(chunk, num_messages)
                chunk, num_messages = [], 0
        yield count_frequent_terms(chunk, num_messages)

    return (
        term_counts.select("terms.name")
        .mapInArrow(count_in_chunks, "term string, doc_freq bigint")
        .groupBy("term")
        .agg(F.sum("doc_freq").alias("doc_freq_estimate"))
        .filter(F.col("doc_freq_estimate") >= round((support - error) * num_rows, 6))
    )
