"""Tests for CSV readers, input tables, sinks and scratch storage."""

import gzip
import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rankflow.sources import csv_files
from rankflow.sources.csv_files import (
    CsvLayout,
    MissingColumnError,
    read_by_header,
    read_by_position,
    read_with_inference,
)
from rankflow.sources.schemas import LATIN_1
from rankflow.sources.scratch import materialize, get_checkpoint_folder
from rankflow.sources.sinks import write_csv
from rankflow.sources.tables import Tables
from tests.support import collect_sorted_rows

ID_NAME_LAYOUT = CsvLayout("id bigint, name string")


@pytest.mark.parametrize("encoding", ["UTF-8", LATIN_1])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, encoding):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "N", "é", "\x85"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    records = list(
        zip(texts, range(len(texts)), random.Random(1).sample(texts, len(texts)))
    )
    layout = CsvLayout(
        "first string, id int, last string", encoding=encoding, multiline=True
    )
    write_csv(
        spark.createDataFrame(records, layout.schema),
        tmp_path / "out",
        encoding=encoding,
    )
    assert collect_sorted_rows(
        read_by_header(spark, tmp_path / "out", layout)
    ) == sorted(records)


@pytest.fixture(params=["directly", "by tasks"])
def headers_read(request, monkeypatch):
    if request.param == "by tasks":
        monkeypatch.setattr(csv_files, "MAX_DIRECT_HEADERS", 0)
        monkeypatch.delattr(csv_files, "first_lines")


def test_large_file_header_is_read_with_configured_encoding(
    spark, tmp_path, headers_read
):
    (tmp_path / "100%.csv").write_text("prénom,id\n" + "é,1\n" * 500_000, LATIN_1)
    layout = CsvLayout(
        ID_NAME_LAYOUT.schema, aliases={"prénom": "name"}, encoding=LATIN_1
    )
    assert collect_sorted_rows(
        read_by_header(spark, tmp_path, layout).groupBy("id", "name").count()
    ) == [(1, "é", 500_000)]


def test_columns_are_resolved_by_name_in_every_file(spark, tmp_path, headers_read):
    (tmp_path / "a.csv").write_text("\N{BYTE ORDER MARK}id,name\r\n1,007\r\n")
    (tmp_path / "b [1].csv").write_text(',"name",other,id\n0,"",x,2\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"name,id\n\\N,3\n"))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_notes").write_text("not data")
    assert collect_sorted_rows(read_by_header(spark, tmp_path, ID_NAME_LAYOUT)) == [
        (1, "007"),
        (2, None),
        (3, "\\N"),
    ]


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text("id\n1\n")
    with pytest.raises(MissingColumnError, match="short.csv lacks name"):
        read_by_header(spark, tmp_path, ID_NAME_LAYOUT)


def test_reading_by_position_skips_the_header_of_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,a\n")
    (tmp_path / "b.csv").write_text("name,id\n2,b\n")
    assert collect_sorted_rows(read_by_position(spark, tmp_path, ID_NAME_LAYOUT)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\none,a\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_sorted_rows(read_by_header(spark, tmp_path, ID_NAME_LAYOUT))


def test_only_undeclared_columns_are_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,seen,flag,score\n007,2023-01-02,True,4\n")
    dtypes = read_with_inference(spark, tmp_path, ID_NAME_LAYOUT).dtypes
    assert dtypes == [
        ("name", "string"),
        ("seen", "date"),
        ("flag", "boolean"),
        ("score", "int"),
    ]


def test_tables_support_multiple_parts_and_missing_optional_columns(spark, tmp_path):
    (tmp_path / "documents_topics.csv").write_text(
        "document_id,topic_id,confidence_level\n1,5,0.9\n"
    )
    (tmp_path / "documents_categories.csv").write_text(
        "document_id,category_id,confidence_level\n1,7,0.2\n"
    )
    (tmp_path / "documents_meta.csv").write_text("document_id,source_id\n1,02\n")
    tables = Tables(spark, tmp_path)
    assert collect_sorted_rows(tables["documents_tags"]) == [
        (1, "category", 7, 0.2),
        (1, "topic", 5, 0.9),
    ]
    assert collect_sorted_rows(tables["documents_meta"]) == [(1, "02", None)]
    with pytest.raises(FileNotFoundError, match="no table people"):
        tables["people"]


def test_display_rows_without_an_integer_id_are_skipped(spark, tmp_path):
    header = "display_id,uuid,document_id,timestamp,platform,geo_location\n"
    (tmp_path / "displays.csv").write_text(f"{header}1,u,2,3,1,US\n{header}")
    assert collect_sorted_rows(Tables(spark, tmp_path)["displays"]) == [
        (1, "u", 2, 3, "1", "US")
    ]


def test_existing_output_is_not_overwritten(spark, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path)
    assert (tmp_path / "kept").exists()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1), "example").inputFiles()
    assert Path(urlparse(file).path).is_relative_to(
        urlparse(get_checkpoint_folder(spark)).path
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session({}))
