"""End-to-end CLI tests, from stored pages to the warehouse. The password here is a dummy value."""

import re
import tempfile
from pathlib import Path

import pytest

from forecourt import cli
from forecourt.plans.listings_job import open_listings
from forecourt.settings import Settings, load_settings
from forecourt.sources.lake import Lake
from forecourt.sources.registry import Registry
from forecourt.streaming.monitors import open_monitor
from tests.html_pages import (
    make_search_page,
    make_site_a_html,
    make_site_b_html,
    make_stored_page,
)
from tests.support import NOW, ORIGIN_A, ORIGIN_B, make_attempt, card, write_tables

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "forecourt.example.toml")


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        search_pages=[
            make_search_page(1, ORIGIN_A, ["/sold", "/open"]),
            make_search_page(2, ORIGIN_B, ["/a/7"]),
        ],
        advert_pages=[
            make_stored_page(1, f"{ORIGIN_A}/open", make_site_a_html()),
            make_stored_page(2, f"{ORIGIN_A}/sold", "Sold"),
        ],
        site_b_pages=[make_stored_page(1, f"{ORIGIN_B}/a/7", make_site_b_html())],
        scrape_attempts=[
            make_attempt(ads_id, parse_status="empty") for ads_id in (1, 2)
        ],
        cards=[card(), card()],
    )

    def run_command(*args: str, extra_settings: str = "") -> None:
        settings_path = tmp_path / "settings.toml"
        settings_path.write_text(
            f'data_dir = "{data_dir}"\nbase = "{tmp_path}"\n{extra_settings}\n[warehouse]\nlocation = "{tmp_path}/dw/{{table}}"'
        )
        cli.main(["--settings", str(settings_path), *args], start=lambda *_: spark)

    return run_command


def test_pipeline_loads_advert_from_search_page_into_warehouse(
    spark, tmp_path, run, capsys
):
    def run_report(query: str) -> list:
        output_path = tempfile.mkdtemp(dir=tmp_path) + "/report"
        run("report", query, "--now", "2023-06-01", "--output", output_path)
        return spark.read.parquet(output_path).collect()

    run("find-ads", "--now", "2023-05-31")
    assert len(run_report("due_ads")) == 2
    run("scrape-ads", "--now", "2023-06-01T02:00+02:00")
    registry = Registry(spark, f"{tmp_path}/registry")
    assert [
        (ad.card_url, ad.change_status_date) for ad in registry.read("ads").collect()
    ] == [("/open", NOW)]
    assert dict(registry.runs().select("process_log_id", "process_desc").collect()) == {
        1: "finder",
        2: "scraper",
    }
    assert run_report("due_ads") == []

    run("batch-etl", extra_settings='tables = "card_tokenized"')
    lake = Lake(spark, f"{tmp_path}/batch_data")
    assert [row.price_usd for row in lake.read("card_tokenized").collect()] == [35_987]
    assert not lake.has_table("card_gallery")
    run("upsert-listings")
    assert [
        row.make
        for row in open_listings(spark, f"{tmp_path}/listings")
        .read("listings")
        .collect()
    ] == ["Avrona"]

    run("pack-files")
    run(
        "stream-etl",
        "--once",
        extra_settings='card_source = "packed"\non_valid = "archive"',
    )
    run("copy-table", "card_tokenized")
    assert [
        row.card_id
        for row in spark.read.parquet(f"{tmp_path}/dw/card_tokenized_copy").collect()
    ] == ["S7"]
    assert [
        path.relative_to(tmp_path).parts[0]
        for path in tmp_path.glob("*/site_a/**/*.json")
    ] == ["archived_data"]

    run("compact-lake")
    run("recover-cards")
    run("status")
    assert re.search(r"n_cards +\| 1 ", capsys.readouterr().out)
    assert [
        (row.n_listings, row.max_price)
        for row in run_report("market_rollup")
        if row.level == 0
    ] == [(2, 35_987)]
    assert len(run_report("card_info")) == 3

    run("merge-attempts", "--once")
    assert Registry(spark, f"{tmp_path}/registry").read("ads").isEmpty()


def test_jobs_and_reports_run_directly_from_input_tables(spark, tmp_path, run, capsys):
    run("status")
    assert (
        re.search(r"n_cards +\| 0 ", capsys.readouterr().out)
        and not (tmp_path / "registry").exists()
    )
    run("rebuild-lake", extra_settings='file_format = "orc"')
    assert (
        Lake(spark, f"{tmp_path}/rebuilt_data", "orc").read("card_gallery").count() == 2
    )
    run("site-b-etl", "--now", "2023-06-01")
    assert list(
        tmp_path.glob("scrapped_data/site_b/csv/2023-06-01-00-00-00/card/*.csv")
    )
    run("monitor", "alerts", "--once", extra_settings="state_partitions = 2")
    run("monitor", "deliveries", "--once", extra_settings="state_partitions = 2")
    assert (
        open_monitor(spark, f"{tmp_path}/monitors/deliveries")
        .read("deliveries")
        .count()
        == 1
    )
    run("report", "card_info", "--now", "2024-02-03", "--output", f"{tmp_path}/info")
    assert {
        row.dl_loaded_date.year
        for row in spark.read.parquet(f"{tmp_path}/info").collect()
    } == {2024}
    run("report", "latest_listings")
    assert "Tavemis" in capsys.readouterr().out


def test_list_command_does_not_require_settings(capsys):
    cli.main(["--settings", "absent.toml", "list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"card_tokenized", "stream_etl"} <= set(
        descriptions
    ) and "None" not in descriptions.values()


def test_example_settings_match_defaults_and_do_not_expose_secrets(monkeypatch):
    monkeypatch.delenv("WAREHOUSE_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="WAREHOUSE_PASSWORD"):
        load_settings(EXAMPLE_CONFIG_PATH)
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "made-up")
    example = load_settings(EXAMPLE_CONFIG_PATH)
    assert example == Settings(
        example.data_dir, example.base, warehouse=example.warehouse, spark=example.spark
    )
    assert example.warehouse.options["password"] == "made-up" and "made-up" not in repr(
        example
    )


@pytest.mark.parametrize(
    "mistake", ['on_valid = "shred"', 'card_source = "shred"', "shred = true"]
)
def test_invalid_settings_fail_fast(run, capsys, mistake):
    with pytest.raises(SystemExit):
        run("batch-etl", extra_settings=mistake)
    assert "shred" in capsys.readouterr().err
