"""Tests that each pipeline stage consumes the previous stage's output. All texts and addresses are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from rankflow.llm.inputs import read_table
from rankflow.sources.scratch import materialize, scratch_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    token_ids,
)

EMAIL_ADDRESS = "someone.12@mail.example.com"
CLEAN_DOCUMENTS = {
    doc_id: generate_prose(doc_id, 80 + doc_id) for doc_id in range(60)
} | {60: generate_prose(60, 20_000)}
LOW_QUALITY_DOCUMENTS = {
    doc_id: generate_prose(doc_id).replace(" ", "### ") for doc_id in range(100, 120)
}
SHORT, NEAR_COPY, PRIVATE = 200, 201, 202


def write_inputs(spark, data_dir, records, labels):
    table(spark, records, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCUMENTS
        | LOW_QUALITY_DOCUMENTS
        | {
            SHORT: generate_prose(SHORT, 45),
            NEAR_COPY: CLEAN_DOCUMENTS[9] + " too",
            PRIVATE: f"{generate_prose(7_000)} {EMAIL_ADDRESS}",
        }
    )
    records = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    records += [
        records[3],
        *(
            (1_000 * n or None, text, None, None, None)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCUMENTS))
        for doc_id in CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS
    ]
    data_dir = write_inputs(
        spark, tmp_path_factory.mktemp("corpus"), records, [*labels, (None, None)]
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs[1:]]


def test_each_filter_drops_expected_documents(results):
    after_classifier, after_rules, after_dedup = (
        [row.doc_id for row in rows] for rows in results[:3]
    )
    assert (
        not LOW_QUALITY_DOCUMENTS.keys() & set(after_classifier)
        and SHORT in after_classifier
    )
    assert sorted(after_rules) == sorted([*CLEAN_DOCUMENTS, 3, NEAR_COPY, PRIVATE])
    assert sorted(after_dedup) == [*CLEAN_DOCUMENTS, PRIVATE]


def test_anonymisation_changes_only_pii(results):
    texts = {row.doc_id: row.text for row in results[3]}
    assert "@" in texts[PRIVATE] and EMAIL_ADDRESS not in texts.pop(PRIVATE)
    assert texts == CLEAN_DOCUMENTS and all(
        row.n_chars == len(row.text) for row in results[3]
    )


def test_packing_uses_anonymised_texts(results):
    tokens_by_doc = {}
    for piece in sorted(results[4]):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {row.doc_id: token_ids(row.text) for row in results[3]}


def test_empty_input_returns_no_rows_and_leaves_only_stage_outputs_in_scratch(
    spark, tmp_path
):
    scratch_dir = Path(urlparse(scratch_path(spark, "probe")).path).parent
    existing_paths = set(scratch_dir.iterdir())
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).count() == 0
    )
    remaining = {
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
        if path.is_dir()
    }
    assert remaining == dict(corpus_pipeline.STAGES).keys()
