"""End-to-end tests for the corpus jobs and pipeline."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hamsift import storage
from hamsift.llm import queries
from hamsift.llm.bpe import BytePairTokenizer
from hamsift.storage import Location, new_scratch_location, workspace
from tests.helpers import assert_same_rows, stored
from tests.llm import corpus

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def read_document_texts(data_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]


def copy_tables(data_dir: str, output_dir: Path, **overrides: pa.Table) -> str:
    for name in TABLES:
        table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{data_dir}/{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(data_dir, tmp_path_factory) -> str:
    """Copy the generated corpus, adding edge-case documents and columns with conflicting names."""
    rows = stored(data_dir, "documents")
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS, 10**12)
    ]
    table = pa.Table.from_pylist(
        [row | dict.fromkeys(corpus.CLASHING_COLUMNS, "x") for row in rows]
    )
    return copy_tables(data_dir, tmp_path_factory.mktemp("corpus"), documents=table)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_dedup, queries.DUPLICATE_GROUPS_SQL),
        (queries.jaccard_join, queries.NEAR_DUPLICATE_CLUSTERS_SQL),
        (queries.line_dedup, queries.COMMON_LINES_SQL),
    ],
    ids=["copies", "similarity", "lines"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        assert_same_rows(job(spark, corpus_dir), pa.table(conn.sql(sql)))


def test_suffix_dedup_bpe_and_secret_scan_digests_match_reference(spark, tiny_dir):
    rows = read_document_texts(tiny_dir)
    dedup_by_id, tokens_by_id, secrets_by_id = (
        {row.doc_id: row for row in job(spark, tiny_dir).collect()}
        for job in (queries.suffix_dedup, queries.bpe_round_trip, queries.secret_scan)
    )
    encoded = (
        BytePairTokenizer.from_file().encode([text for _, text in rows]).to_pylist()
    )
    for (doc_id, text), (_, spans, retained), token_ids in zip(
        rows, corpus.reference_substring_dedup(rows, 400), encoded
    ):
        n_bytes = len(text.encode())
        assert dedup_by_id[doc_id][1:5] == (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained),
        )
        assert dedup_by_id[doc_id][6:] == (
            bool(spans),
            retained.decode(errors="replace"),
        )
        assert tokens_by_id[doc_id][1:] == (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )
        assert secrets_by_id[doc_id][1:5] == secrets_by_pattern(text)


def secrets_by_pattern(text: str) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    serialized_spans = (
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    return *map(len, matches_by_kind.values()), sha256(",".join(serialized_spans))


def test_secret_scan_matches_reference_near_length_thresholds(
    spark, tiny_dir, tmp_path
):
    # The keys and passwords are randomly generated test data.
    rng = random.Random(4)
    prefixes = ["API_Key = '", "passwd:", 'Token" : "', "AKIA", " ", "é😀"]

    def generate_secret() -> str:
        alphabet = rng.choice(["0123456789abcdef", "ABCDEFGH0123", "aZ9+/_.=-"])
        return rng.choice(prefixes) + "".join(
            rng.choices(alphabet, k=rng.randint(10, 18))
        )

    texts = [
        rng.choice(["", " "]).join(generate_secret() for _ in range(6))
        for _ in range(200)
    ]
    input_dir = copy_tables(
        tiny_dir, tmp_path, documents=pa.table({"doc_id": range(200), "text": texts})
    )
    actual = sorted(queries.secret_scan(spark, input_dir).collect())
    assert [row[1:5] for row in actual] == list(map(secrets_by_pattern, texts))
    assert all(sum(row[i] for row in actual) > 20 for i in (1, 2, 3))


def test_line_dedup_matches_python_reference(spark, corpus_dir):
    def normalize_line(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    rows = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in read_document_texts(corpus_dir)
    ]
    doc_ids_by_key, expected = defaultdict(set), []
    for doc_id, lines in rows:
        for key in map(normalize_line, lines):
            doc_ids_by_key[key].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, lines in rows:
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained),
                sha256("\n".join(retained)),
            )
        )
    assert canonical_ids and corpus.to_multiset(
        queries.line_dedup(spark, corpus_dir)
    ) == corpus.to_multiset(expected)


def test_pipeline_stages_handle_long_texts_ties_and_thresholds(
    spark, tiny_dir, tmp_path
):
    rng = random.Random(5)
    labels = stored(tiny_dir, "labels")
    high_quality_text = dict(read_document_texts(tiny_dir))[
        next(row["doc_id"] for row in labels if row["quality"])
    ]
    long_text = corpus.random_text(rng, 150_000)
    words = corpus.words(rng, 14)
    benchmark_text = "abcdefghijk" * 8
    benchmark = pa.table({"item_id": [1], "text": [benchmark_text[:80]]})
    input_dir = copy_tables(tiny_dir, tmp_path, benchmark=benchmark)

    def get_retained_indices(
        stage, *texts: str, extra_rows: corpus.Rows = ()
    ) -> list[int]:
        docs = corpus.documents(spark, [*enumerate(texts, 10**12), *extra_rows])
        ids = stage(spark, docs, input_dir).select("doc_id").collect()
        return sorted(doc_id - 10**12 for (doc_id,) in ids if doc_id >= 10**12)

    low_quality_text = "$$ !! ## " * 100_000
    assert get_retained_indices(
        corpus_pipeline.drop_junk,
        high_quality_text,
        high_quality_text,
        low_quality_text,
        extra_rows=read_document_texts(tiny_dir),
    ) == [0, 1]
    assert get_retained_indices(
        corpus_pipeline.drop_copies,
        long_text,
        f" {long_text}",
        f"{long_text} ",
        f"{long_text}.",
    ) == [1, 3]
    # Of the first text's 10 shingles, the second text shares 8 and the third shares 7.
    similar_texts = (" ".join(part) for part in (words, words[:12], words[3:]))
    assert get_retained_indices(
        corpus_pipeline.drop_near_copies, *similar_texts, long_text, f"{long_text} end"
    ) == [0, 2, 3]
    six_edits, seven_edits = (
        benchmark_text[:80].replace("f", "z", edits) for edits in (6, 7)
    )
    assert get_retained_indices(
        corpus_pipeline.drop_leaks,
        f"{long_text} {six_edits}",
        f"{long_text} {seven_edits}",
    ) == [1]
    tied_merge_text = f"{long_text} !!!!!"
    encoded_df = corpus_pipeline.tokenize(
        spark, corpus.documents(spark, [(1, tied_merge_text)]), input_dir
    )
    assert encoded_df.first().decoded_sha256 == sha256(tied_merge_text)


def test_quality_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = stored(data_dir, "labels")
    holdout = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    scored = queries.quality_classifier(spark, data_dir).toArrow()
    by_id = {row["doc_id"]: row for row in scored.to_pylist()}
    assert all(by_id[row["doc_id"]]["held_out"] for row in holdout)
    n_correct = sum(
        by_id[row["doc_id"]]["predicted"] == row["quality"] for row in holdout
    )
    assert n_correct > 0.95 * len(holdout)
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row in holdout else row
        for row in labels
    ]
    flipped_dir = copy_tables(
        data_dir, tmp_path, labels=pa.Table.from_pylist(flipped_labels)
    )
    assert_same_rows(queries.quality_classifier(spark, flipped_dir), scored)


@pytest.mark.parametrize("job", [queries.pii_surrogates, queries.line_dedup])
def test_native_jobs_run_no_python_on_executors(spark, tiny_dir, monkeypatch, job):
    captured_dfs = []
    original_write = Location.write_table

    def record_write(location, df):
        captured_dfs.append(df)
        return original_write(location, df)

    monkeypatch.setattr(Location, "write_table", record_write)
    captured_dfs.append(job(spark, tiny_dir))
    for df in captured_dfs:
        plan = df._jdf.queryExecution().analyzed().toString()
        assert not re.search("Python|Arrow|Pandas|RDD", plan)


@pytest.mark.parametrize(
    "job", [*(getattr(queries, name) for name in queries.__all__), corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, tiny_dir, tmp_path, job):
    empty_tables = {
        name: pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        for name in TABLES
    }
    assert job(spark, copy_tables(tiny_dir, tmp_path, **empty_tables)).collect() == []


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, corpus_dir, tmp_path, monkeypatch
):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    null_id_doc = docs[:1].set_column(0, "doc_id", pa.nulls(1, pa.int64()))
    docs_with_duplicates = pa.concat_tables([docs, docs[:9], null_id_doc])
    data_dir = copy_tables(corpus_dir, tmp_path, documents=docs_with_duplicates)
    work = workspace(spark, str(tmp_path / "work"))
    # Use an isolated directory, since other applications may concurrently stage tables in the shared one.
    scratch_root = new_scratch_location(spark).path
    monkeypatch.setattr(storage, "_shared_root", lambda _: scratch_root)
    tokens = corpus_pipeline.run(spark, data_dir, work.folder.path).toArrow()
    staging_dir = Path(scratch_root.removeprefix("file:"))
    assert staging_dir.is_dir() and not list(staging_dir.rglob("*.parquet"))
    stage_dfs = [(work / name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.columns == docs.column_names for df in stage_dfs)
    quality_filtered, exact_deduped, near_deduped, decontaminated = (
        sorted(
            map(
                tuple, df.where("doc_id IS NOT NULL").select("doc_id", "text").collect()
            )
        )
        for df in stage_dfs
    )

    labels = stored(data_dir, "labels")
    accepted = dict(quality_filtered)
    assert sum(
        (row["doc_id"] in accepted) == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    assert [doc_id for doc_id, _ in exact_deduped] == sorted(
        {row[1] for row in corpus.reference_exact_dedup(quality_filtered)}
    )
    components = corpus.reference_similarity_components(exact_deduped, 5, "0.8")
    assert [doc_id for doc_id, _ in near_deduped] == sorted(
        {row[2] for row in components}
    )
    benchmark_texts = [row["text"].lower() for row in stored(data_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in near_deduped
        if any(item in (text or "").lower() for item in benchmark_texts)
    }
    assert decontaminated == [
        row for row in near_deduped if row[0] not in contaminated_ids
    ]
    assert (
        len(docs)
        > len(quality_filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    decoded = BytePairTokenizer.from_file().decode(tokens["token_ids"].combine_chunks())
    assert tokens["decoded_sha256"].to_pylist() == list(map(sha256, decoded))
    actual = sorted(
        row for row in zip(tokens["doc_id"].to_pylist(), decoded) if row[0] is not None
    )
    assert actual == [(doc_id, text or "") for doc_id, text in decontaminated]

    versions_before_rerun = set(tmp_path.rglob("version-*"))
    assert corpus_pipeline.run(spark, data_dir, work.folder.path).count() == len(tokens)
    assert set(tmp_path.rglob("version-*")) == versions_before_rerun
