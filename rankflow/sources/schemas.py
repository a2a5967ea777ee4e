"""Schemas and CSV layouts for all input tables."""

from __future__ import annotations

from rankflow.sources.csv_files import CsvLayout


def _char_columns_ddl(first: int, last: int, data_type: str) -> str:
    return ", ".join(f"char_{index} {data_type}" for index in range(first, last + 1))


CLICKS_TEST_SCHEMA = "display_id bigint, ad_id bigint"
CLICKS_TRAIN_SCHEMA = f"{CLICKS_TEST_SCHEMA}, clicked int"
DISPLAYS_SCHEMA = "display_id bigint, uuid string, document_id bigint, ts_ms bigint, platform string, geo_location string"
PAGE_VIEWS_SCHEMA = "uuid string, document_id bigint, ts_ms bigint"
AD_COUNTS_SCHEMA = "ad_id bigint, show_count bigint, click_count bigint"
LANDING_VISITORS_SCHEMA = "document_id bigint, uuid string"
SEARCH_TEST_SCHEMA = (
    "id bigint, product_uid bigint, product_title string, search_term string"
)
SEARCH_PAIRS_SCHEMA = f"{SEARCH_TEST_SCHEMA}, relevance double"
ACT_TEST_SCHEMA = (
    "activity_id string, people_id string, activity_date date, activity_category string, "
    f"{_char_columns_ddl(1, 10, 'string')}"
)
ACTIVITIES_SCHEMA = f"{ACT_TEST_SCHEMA}, outcome int"
PEOPLE_SCHEMA = (
    "people_id string, person_date date, group_1 string, "
    f"{_char_columns_ddl(1, 9, 'string')}, {_char_columns_ddl(10, 37, 'boolean')}, char_38 int"
)

LATIN_1 = "ISO-8859-1"

LAYOUTS = {
    "clicks_train": CsvLayout(CLICKS_TRAIN_SCHEMA),
    "clicks_test": CsvLayout(CLICKS_TEST_SCHEMA),
    "ad_rates": CsvLayout(AD_COUNTS_SCHEMA),
    "candidate_lists": CsvLayout(
        "display_id bigint, ad_ids string", aliases={"ad_id": "ad_ids"}
    ),
    "displays": CsvLayout(
        DISPLAYS_SCHEMA, aliases={"timestamp": "ts_ms"}, row_id="display_id"
    ),
    "promoted_content": CsvLayout(
        "ad_id bigint, document_id bigint, campaign_id bigint, advertiser_id bigint"
    ),
    "page_views": CsvLayout(PAGE_VIEWS_SCHEMA, aliases={"timestamp": "ts_ms"}),
    "landing_visitors": CsvLayout(LANDING_VISITORS_SCHEMA),
    "visitor_sets": CsvLayout("document_id bigint, uuids string"),
    "documents_meta": CsvLayout(
        "document_id bigint, source_id string, publisher_id string",
        optional={"publisher_id"},
    ),
    "documents_tags": CsvLayout(
        "document_id bigint, kind string, tag_id bigint, confidence_level double"
    ),
    "documents_topics": CsvLayout(
        "document_id bigint, topic_id bigint, confidence_level double"
    ),
    "documents_categories": CsvLayout(
        "document_id bigint, category_id bigint, confidence_level double"
    ),
    "top_categories": CsvLayout("document_id bigint, category_id bigint"),
    "search_pairs": CsvLayout(SEARCH_PAIRS_SCHEMA, encoding=LATIN_1, multiline=True),
    "search_train": CsvLayout(SEARCH_PAIRS_SCHEMA, encoding=LATIN_1, multiline=True),
    "search_test": CsvLayout(SEARCH_TEST_SCHEMA, encoding=LATIN_1, multiline=True),
    "product_descriptions": CsvLayout(
        "product_uid bigint, product_description string", multiline=True
    ),
    "activities": CsvLayout(ACTIVITIES_SCHEMA, aliases={"date": "activity_date"}),
    "act_train": CsvLayout(ACTIVITIES_SCHEMA, aliases={"date": "activity_date"}),
    "act_test": CsvLayout(ACT_TEST_SCHEMA, aliases={"date": "activity_date"}),
    "people": CsvLayout(PEOPLE_SCHEMA, aliases={"date": "person_date"}),
    "outcome_model": CsvLayout(
        "slot bigint, feature string, code bigint, weight double"
    ),
}
