"""End-to-end CLI tests, from CSV inputs to output files."""

from pathlib import Path

import pytest

from rankflow.cli import discover_jobs, main
from rankflow.sources.sinks import NOTICE_FILE
from tests.support import collect_sorted_rows, read_output_csv, read_output_lines

# Synthetic inputs. Ad 1 has the highest smoothed click rate, ad 3 has no clicks and ad 4 has no training
# impressions. The user of display 21 views the landing page of ad 3 one second after the impression.
FILES = {
    "clicks_train": "display_id,ad_id,clicked\n"
    + "".join(f"{display_id},1,{int(display_id < 3)}\n" for display_id in range(1, 11))
    + "3,2,1\n4,3,0\n",
    "clicks_test": "display_id,ad_id\n21,4\n21,3\n21,2\n21,1\n",
    "candidate_lists": "display_id,ad_id\n21,4 3 2 1\n",
    "displays": "display_id,uuid,document_id,timestamp,platform,geo_location\n"
    "1,a,50,0,\\N,US\n3,a,50,0,2,US>CA\n21,b,50,100,1,\n",
    "promoted_content": "ad_id,document_id,campaign_id,advertiser_id\n2,62,1,7\n3,63,1,7\n",
    "page_views": "timestamp,platform,uuid,document_id\n1100,1,b,63\n",
    "documents_meta": "document_id,source_id\n62,5\n",
    "documents_topics": "document_id,topic_id,confidence_level\n62,1,0.9\n",
    "documents_categories": "document_id,category_id,confidence_level\n50,9,0.9\n",
}


@pytest.fixture
def run(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "UTC"})
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)

    def run_job(job, *options):
        main(
            [
                job,
                "--source",
                str(tmp_path),
                "--output",
                str(tmp_path / job),
                *map(str, options),
            ]
        )
        return tmp_path / job

    return run_job


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("job", "lines", "labelled"),
    [
        ("rank_ads_by_click_rate", ["21,1 2 3 4"], False),
        ("click_rate_ranking", ["21,1 2 3 4"], False),
        ("rank_ads_visited_first", ["21,3 4 1 2"], True),
        ("attributed_ranking", ["21,3 4 1 2", "display_id,ad_id"], True),
        ("rank_ads_by_page_context", ["21,2 1 3 4", "display_id,ad_id"], False),
        ("rerank_candidate_lists", ["21,1 2 4 3", "display_id,ad_id"], False),
        ("top_category_per_document", ["50,9", "document_id,category_id"], False),
    ],
)
def test_job_writes_expected_output_files(run, job, lines, labelled):
    output = run(job)
    assert read_output_lines(output) == lines
    assert (output / NOTICE_FILE).exists() == labelled


def test_tiered_ranking_registers_sql_views(spark, run):
    run("rank_ads_visited_first")
    visited_query = "SELECT ad_id, score FROM scored_candidates JOIN page_views ON document_id = landing_id"
    assert collect_sorted_rows(spark.sql(visited_query)) == [(3, 1.0)]


def test_ranks_from_saved_scores(run, tmp_path):
    scores_path = run("score_candidates_by_click_rate")
    header, records = read_output_csv(scores_path)
    assert (header, records[2:]) == (
        "display_id,ad_id,prop",
        [["21", "3", "0.0"], ["21", "4", ""]],
    )
    main(
        [
            "rank_from_saved_scores",
            "--scores",
            str(scores_path),
            "--header",
            "--output",
            str(tmp_path / "lines"),
        ]
    )
    assert read_output_lines(tmp_path / "lines") == ["21;1,2,3,4"]


def test_exported_rates_override_click_history(run, tmp_path):
    rates_path = run("ad_click_rates", "--format", "csv")
    (tmp_path / "clicks_train.csv").write_text("display_id,ad_id,clicked\n1,4,1\n")
    assert read_output_lines(
        run("rank_ads_by_click_rate", "--table", f"ad_rates={rates_path}")
    ) == ["21,1 2 3 4"]


@pytest.mark.parametrize("job", ["click_rate_ranking", "attributed_ranking"])
def test_evaluate_flag_prints_map_at_12(run, tmp_path, capsys, job):
    main([job, "--source", str(tmp_path), "--evaluate"])
    assert "map_at_12" in capsys.readouterr().out


def test_split_writes_output_and_logs_row_counts(run, reports):
    output = run("split_by_display", "--share", 0.3, "--seed", 1)
    (header, train), (_, valid) = read_output_csv(output / "train"), read_output_csv(
        output / "valid"
    )
    assert (header, len({record[0] for record in valid})) == (
        "display_id,ad_id,clicked",
        3,
    )
    assert f"train={len(train)}, valid={len(valid)}" in reports.text


def test_wide_click_table_writes_output_and_logs_row_counts(run, reports):
    _, records = read_output_csv(run("wide_click_table"))
    assert records == [["3", "2", "true", "50", "2", "US>CA", "7", "9", "US"]]
    assert "before_categories=1, after_categories=1" in reports.text


def test_conf_option_sets_spark_config(spark, run, configure):
    configure({"spark.sql.shuffle.partitions": "4"})
    run("ad_click_rates", "--conf", "spark.sql.shuffle.partitions=3")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_arrays_are_space_delimited_in_csv(run):
    _, records = read_output_csv(run("show_visit_timelines", "--format", "csv"))
    assert records == [["b", "63", "100", "1100"]]


def test_invalid_paths_exit_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="already exists"):
        run("activity_outcome_predictions", "--model", tmp_path)
    with pytest.raises(SystemExit, match="no table activities"):
        run("activity_outcome_predictions")


def test_writes_csv_output_with_input_table_override(run, tmp_path):
    (tmp_path / "other.csv").write_text("display_id,ad_id\n1,99\n")
    output = run(
        "unseen_test_ads",
        "--format",
        "csv",
        "--table",
        f"clicks_test={tmp_path / 'other.csv'}",
    )
    assert read_output_csv(output) == (
        "ad_id,display_count,advertiser_id",
        [["99", "1", ""]],
    )
