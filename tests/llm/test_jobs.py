"""Test the corpus jobs and pipeline on sample data, and the pipeline on edge-case tables."""

import os
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, expr

import corpus_pipeline
from shoptrail.llm import jobs
from shoptrail.llm.steps import stored
from tests.llm.corpus import documents, edge_case_rows


def holdout_accuracy(spark, shop_dir: str, job, is_correct_expr: str) -> float:
    labels = jobs.read_corpus(spark, shop_dir, "labels")
    rows = (
        job(spark, shop_dir)
        .join(labels, "doc_id")
        .withColumn("right", expr(is_correct_expr))
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.right for row in rows if row.held_out]
    return sum(is_correct) / len(is_correct)


def test_classifier_accuracy_on_held_out_documents(spark, shop_dir):
    assert (
        holdout_accuracy(
            spark, shop_dir, jobs.flag_toxic_documents, "predicted = toxic"
        )
        > 0.93
    )
    assert (
        holdout_accuracy(spark, shop_dir, jobs.grade_quality, "kept = (quality = 1)")
        > 0.98
    )


def test_archive_report_matches_reference_sql(spark, shop_dir, tmp_path):
    pages = jobs.read_corpus(spark, shop_dir, "pages")
    duplicates = pages.withColumn("page_id", col("page_id") + 10_000).sample(
        0.5, seed=1
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    conn = duckdb.connect()
    conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    result = jobs.archive_web_pages(spark, str(tmp_path))
    expected = conn.sql(jobs.ARCHIVED_PAGES_SQL)
    assert result.columns == expected.columns
    assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def test_each_pipeline_stage_produces_expected_output(spark, shop_dir):
    docs = jobs.read_corpus(spark, shop_dir, "documents")
    tables = [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], shop_dir)))
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])
    _, filtered, deduped, masked, mixed, chunks = (table.collect() for table in tables)

    retained_ids = {row.doc_id for row in filtered}
    labels = jobs.read_corpus(spark, shop_dir, "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.98 * len(labels)
    assert (
        0.8 * len(filtered)
        < len(deduped)
        == len({row.text for row in deduped})
        < len(filtered)
    )
    assert any("@" in row.text for row in deduped) and len(masked) == len(deduped)
    assert not any(re.search(r"\w@\w", row.text) for row in masked)
    assert all(row.n_chars == len(row.text) for row in masked + mixed)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (masked, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=10)
    epochs = Counter(row.doc_id for row in mixed)
    assert 1 < max(epochs.values()) <= 3
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == epochs


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_tables(spark, tmp_path, rows):
    docs = documents(spark, [(*row, None) for row in rows], ", source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "int(NULL) AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    first_chunks = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    )
    expected = Counter(doc_id for doc_id, text in set(rows) if (text or "").strip())
    assert Counter(chunk.doc_id for chunk in first_chunks) == expected


def test_jobs_run_without_package_installed_on_executors(shop_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from shoptrail.llm import jobs
from shoptrail.session import build_session
spark = build_session("local[2]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
spark.conf.set("spark.sql.shuffle.partitions", 2)
for job in (jobs.score_with_language_model, jobs.group_by_simhash, jobs.find_personal_data):
    job(spark, {shop_dir!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)
