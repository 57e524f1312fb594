"""End-to-end and empty-input tests for catalog queries not covered elsewhere."""

import json

import pytest

from forecourt.operators.cards import CARD_TABLES
from forecourt.queries import cards_sql, jobs, pages, storage, storage_sql, streams
from forecourt.queries.catalog import catalog
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_validated_records,
    get_result_contract,
    run_sql,
    read_table_rows,
    write_tables,
)
from tests.test_queries_against_sql import discover_sql_queries

QUERIES_WITHOUT_SQL = sorted(
    set(catalog()) - {query.id for query in discover_sql_queries()}
)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows_or_zero_counts(spark, empty_dir, name):
    rows = [
        tuple(row.values())[:2]
        for row in collect_validated_records(name, catalog()[name](spark, empty_dir))
    ]
    stages = ("start", "merged", "found", "scraped", "streamed")
    assert rows == {
        "stream_batch_counts": [(0, 0)],
        "live_status": [(stage, 0) for stage in stages],
    }.get(name, [])


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if "key" in get_result_contract(name)]
)
def test_result_keys_are_unique(spark, data_root, name):
    assert collect_validated_records(
        name, catalog()[name](spark, str(data_root / "sf0.001"))
    )


def test_lake_jobs_on_packed_files_match_brute_force(spark, any_dir, tmp_path):
    reference_dir = write_tables(
        tmp_path,
        cards=brute_force.parse_card_file_rows(read_table_rows(any_dir, "card_files")),
    )
    for job in (jobs.batch_etl, streams.stream_etl):
        assert_same_rows(
            job(spark, any_dir), run_sql(cards_sql.CARD_TOKENIZED, reference_dir)
        )
    totals_df = streams.stream_batch_counts(spark, any_dir).drop("n_batches")
    assert_same_rows(totals_df, run_sql(cards_sql.BATCH_COUNTS, reference_dir))


def test_flat_site_a_cards_match_brute_force(spark, any_dir, tmp_path):
    cards_by_page = {
        page["page_id"]: brute_force.parse_site_a_card(page)[1]
        for page in read_table_rows(any_dir, "advert_pages")
    }
    cards = [
        brute_force.normalize_spaces(card) | {"input_file_name": str(page_id)}
        for page_id, card in cards_by_page.items()
        if card
    ]
    reference_dir = write_tables(tmp_path, cards=cards)
    for query in (
        pages.extract_site_a_cards,
        pages.compose_description,
        pages.compose_labels_and_histories,
    ):
        result_df = query(spark, any_dir)
        columns = ", ".join(
            ["input_file_name::BIGINT AS page_id", *result_df.columns[1:]]
        )
        assert_same_rows(
            result_df,
            run_sql(
                f"SELECT {columns} FROM ({storage_sql.CARD_DIRECT})", reference_dir
            ),
        )


def test_preview_returns_twenty_rows_per_table(spark, awkward_dir):
    rows = storage.preview_tables(spark, awkward_dir).collect()
    assert [row.table_name for row in rows] == [
        name for name in CARD_TABLES for _ in range(20)
    ]
    assert all(
        "price_range" in json.loads(row.row_json)
        for row in rows
        if row.table_name == "card_tokenized"
    )
