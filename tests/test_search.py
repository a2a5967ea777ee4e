"""Tests for search features against a brute-force reference, and for relevance model prediction error."""

import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import RandomForestRegressor

from rankflow.functions.stemming import stem
from rankflow.functions.text import stem_words
from rankflow.plans.search import jobs
from tests.odd_rows import generate_edge_case_rows, write_tables
from tests.support import collect_sorted_rows, run_sql, read_output_csv

FEW_TREES = 20


def stems(text):
    return [stem(word) for word in (text or "").lower().split()]


def rmse(errors):
    return (errors**2).mean() ** 0.5


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_stems_and_match_counts_equal_brute_force(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    descriptions = {
        row["product_uid"]: stems(row["product_description"])
        for row in run_sql(
            "SELECT * FROM product_descriptions ORDER BY 1", source_dir
        ).to_pylist()
    }
    expected_stems = [
        (product_uid, " ".join(words), len(words))
        for product_uid, words in descriptions.items()
    ]
    assert (
        collect_sorted_rows(jobs.stem_product_descriptions(spark, source_dir))
        == expected_stems
    )
    expected_features = []
    for pair in run_sql(
        "SELECT * FROM search_pairs ORDER BY id", source_dir
    ).to_pylist():
        words = [word for word in stems(pair["search_term"]) if word]
        texts = " ".join(stems(pair["product_title"])), " ".join(
            descriptions.get(pair["product_uid"], [])
        )
        expected_features.append(
            (
                pair["id"],
                pair["relevance"],
                len(words),
                *[sum(w in text for w in words) for text in texts],
            )
        )
    assert (
        collect_sorted_rows(jobs.search_match_features(spark, source_dir))
        == expected_features
    )


def test_relevance_predictions_fit_training_labels(
    spark, medium_tables, tmp_path, monkeypatch
):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, train_df):
        fit_calls.append(
            (regressor.getNumTrees(), regressor.getSubsamplingRate(), train_df.count())
        )
        return original_fit(regressor, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    predictions_df = jobs.search_relevance_predictions(
        spark, medium_tables, output=tmp_path / "out"
    )
    pairs_pdf = predictions_df.join(
        jobs.search_match_features(spark, medium_tables), "id", "right"
    ).toPandas()
    train_pdf = pairs_pdf[~pairs_pdf.is_test]
    assert fit_calls == [(675, 0.1, len(train_pdf))]
    assert rmse(train_pdf.predicted - train_pdf.relevance) <= 0.8 * rmse(
        train_pdf.relevance - train_pdf.relevance.mean()
    )
    assert pairs_pdf.predicted.between(
        train_pdf.relevance.min(), train_pdf.relevance.max()
    ).all()
    assert (
        pairs_pdf.groupby(["len_of_query", "word_in_title", "word_in_description"])
        .predicted.nunique()
        .max()
        == 1
    )
    header, records = read_output_csv(tmp_path / "out")
    assert (header, len(records)) == ("id,relevance", pairs_pdf.relevance.isna().sum())


def test_holdout_predictions_beat_baseline_without_label_leakage(
    spark, medium_tables, tmp_path, reports
):
    holdout_pdf = (
        jobs.relevance_model_holdout(spark, medium_tables, trees=FEW_TREES)
        .orderBy("id")
        .toPandas()
    )
    assert rmse(holdout_pdf.predicted - holdout_pdf.relevance) <= 0.9 * rmse(
        holdout_pdf.baseline - holdout_pdf.relevance
    )
    assert "baseline=" in reports.text and "model=" in reports.text
    negated_labels_query = """
        SELECT * REPLACE (if(md5(product_uid::VARCHAR) < '33', -relevance, relevance) AS relevance)
        FROM search_pairs ORDER BY search_term"""
    pq.write_table(
        run_sql(negated_labels_query, medium_tables), tmp_path / "pairs.parquet"
    )
    source = {
        "search_pairs": tmp_path / "pairs.parquet",
        "product_descriptions": f"{medium_tables}/product_descriptions.parquet",
    }
    rerun_pdf = (
        jobs.relevance_model_holdout(spark, source, trees=FEW_TREES)
        .orderBy("id")
        .toPandas()
    )
    assert rerun_pdf.drop(columns="relevance").equals(
        holdout_pdf.drop(columns="relevance")
    )


@pytest.mark.parametrize(
    "ratings", [[], [2.5], [2.0, 3.0, 3.0, 2.0]], ids=["none", "one", "four"]
)
def test_predicts_mean_rating_for_tiny_training_sets(spark, tmp_path, ratings):
    pairs = [
        (pair_id, 1, "bolt", "bolt", rating)
        for pair_id, rating in enumerate([None, *ratings])
    ]
    source_dir = write_tables(
        tmp_path,
        {
            "search_pairs": pairs,
            "product_descriptions": generate_edge_case_rows()["product_descriptions"],
        },
    )
    predicted = (
        jobs.search_relevance_predictions(spark, source_dir, trees=200)
        .first()
        .predicted
    )
    assert predicted == (pytest.approx(2.5, abs=0.2) if ratings else None)


def test_texts_are_stemmed_in_chunks_in_single_arrow_eval(spark, monkeypatch, capsys):
    monkeypatch.setattr("rankflow.functions.text.BYTES_AT_ONCE", 20)
    monkeypatch.setattr("rankflow.functions.text.REMEMBERED_STEMS", 2)
    rows = [(i, "Hinged bolts " * i or None, f"{i} running ladders") for i in range(6)]
    pairs_df = spark.createDataFrame(
        rows, "id int, title string, search string"
    ).coalesce(1)
    stemmed_df = pairs_df.select(
        "id", stem_words("title")["stemmed"], stem_words("search")["stemmed"]
    )
    stemmed_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_sorted_rows(stemmed_df) == [
        (i, *(" ".join(stems(text)) for text in texts)) for i, *texts in rows
    ]
