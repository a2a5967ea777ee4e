"""Tests for the corpus jobs on the sample tables, run directly and through the CLI."""

import numpy as np
import pyarrow.parquet as pq

from rankflow.cli import main
from rankflow.llm import jobs
from tests.llm.test_neighbours import brute_force_knn
from tests.support import collect_sorted_rows, sample_tables_path

PII_PATTERN = (
    r"\S+@\S+\.\w+|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-fA-F]{40}"
)


def test_job_runs_from_cli(spark, small_tables, tmp_path):
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    options = [
        "--source",
        small_tables,
        "--output",
        str(tmp_path / "texts"),
        "--quiet",
        "--conf",
        timezone_conf,
    ]
    main(["format_chat_texts", *options], modules=[jobs])
    turns = pq.read_table(f"{small_tables}/conversations.parquet")
    texts = pq.read_table(tmp_path / "texts")
    assert sorted(texts["conv_id"].to_pylist()) == np.unique(turns["conv_id"]).tolist()


def test_anonymisation_replaces_pii_and_leaves_other_documents_unchanged(
    spark, medium_tables
):
    before = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pandas()
        .text
    )
    pii_matches = before.str.findall(PII_PATTERN)
    after = collect_sorted_rows(jobs.anonymise_documents(spark, medium_tables))
    assert [
        count for _, _, count in after
    ] == pii_matches.str.len().tolist() and pii_matches.any()
    for original, entities, (_, anonymised, _) in zip(before, pii_matches, after):
        assert not any(entity in anonymised for entity in entities) and (
            entities or anonymised == original
        )


def test_recall_on_sample_embeddings(spark):
    data_dir = sample_tables_path("sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    }
    actual = {
        (row[0], row[2])
        for row in collect_sorted_rows(jobs.search_embeddings(spark, data_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
