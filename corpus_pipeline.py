"""Clean raw documents and encode them as token IDs for a training corpus.

Run with ``python corpus_pipeline.py DATA_DIR WORK_DIR`` or ``spark-submit``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last are filters that preserve the input schema and row values. Long texts are
never truncated, and empty input produces empty output. Rows with a null ID can only be removed by
quality filtering or exact deduplication, because the other stages filter by ID.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.llm.bpe import BytePairTokenizer, encode_documents
from hamsift.llm.decontamination import remove_contaminated_docs
from hamsift.llm.exact_dedup import remove_exact_duplicates
from hamsift.llm.jaccard_join import remove_near_duplicates
from hamsift.llm.quality import fit_quality_model, filter_by_quality
from hamsift.llm.queries import training_labels
from hamsift.llm.tables import read, read_texts
from hamsift.session import start_session
from hamsift.storage import staging, workspace


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``.

    The score threshold is inclusive. Null and empty texts are scored as having no words, and
    duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties).

    Null, empty and blank texts count as duplicates of each other. Identical rows are kept once.
    """
    return remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, based on 5-word shingles.

    Documents match at a Jaccard similarity of 0.8 or higher. Null and empty texts never match, and
    duplicate rows are either all kept or all dropped.
    """
    return remove_near_duplicates(docs, words=5, threshold=0.8)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a passage from ``benchmark``.

    A passage at exactly the maximum edit distance still matches. Null and empty texts are kept, and
    duplicate rows are either all kept or all dropped.
    """
    return remove_contaminated_docs(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token IDs, token count and SHA-256 digest of the decoded text.

    When overlapping pairs have the same rank, the leftmost is merged. Null and empty texts produce
    no tokens, and duplicate rows get identical encodings.
    """
    return encode_documents(
        docs, BytePairTokenizer.from_file(), round_trip=True
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``; each stage reads the previous stage's Parquet output.

    Reuse a ``work_dir`` to resume after the last completed stage. If omitted, tables are written to
    a new directory under ``spark.checkpoint.dir``. A stage's intermediate data is released as soon
    as its output table is fully written.
    """
    output_root = workspace(spark, work_dir)
    docs = read_texts(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with staging(spark):
            docs = (output_root / stage_name).read_or_write(
                partial(stage_fn, spark, docs, sf_dir)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("work_dir", help="where each stage's table is written")
    given = parser.parse_args()
    tokens = run(start_session(), given.data_dir, given.work_dir)
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
