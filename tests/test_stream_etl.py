"""The streaming ETL job must not lose or duplicate data, regardless of batch size or point of failure.

The malformed files are synthetic test data, and the outages are simulated.
"""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.operators.cards import CARD_TABLES
from forecourt.plans.lake_jobs import batch_etl
from forecourt.plans.lake_upkeep import compact_lake
from forecourt.sources.card_files import CardFolder
from forecourt.sources.lake import Batches, Lake
from forecourt.sources.warehouse import Warehouse, deduplicate_replayed_batches
from forecourt.streaming import etl
from forecourt.streaming.runner import Schedule
from tests.support import (
    NOW,
    ODDLY_NAMED_FILES,
    assert_same_rows,
    make_card_file,
    get_top_folder_by_file,
    land_files,
)

GOOD = [make_card_file(f"good{index}", card_id=str(index % 3)) for index in range(5)]
BAD = [
    make_card_file("unpriced", price_primary="Ask"),
    make_card_file("cut", "{'title': 'cu"),
    make_card_file("empty", ""),
    make_card_file("blank", " "),
]


@pytest.fixture
def settings(spark, tmp_path) -> etl.StreamSettings:
    return etl.StreamSettings(
        source=land_files(tmp_path, GOOD + BAD),
        lake=Lake(spark, f"{tmp_path}/lake"),
        schedule=Schedule(f"{tmp_path}/checkpoint", trigger_seconds=None),
        warehouse=Warehouse(f"{tmp_path}/warehouse/{{table}}"),
        max_files=5,
        load_time=NOW,
    )


def run_with_failure_after(step: str, settings: etl.StreamSettings) -> None:
    original = getattr(etl, step)

    def run_step_and_fail(*args):
        original(*args)
        raise ConnectionError("outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(etl, step, run_step_and_fail)
        etl.stream_etl(settings).awaitTermination()


def sum_batch_counts(lake: Lake) -> tuple[int, int]:
    return tuple(lake.read("batch_counts").groupBy().sum().first())


def record_calls(step: str, monkeypatch) -> list[tuple]:
    calls, original = [], getattr(etl, step)
    monkeypatch.setattr(etl, step, lambda *args: calls.append(args) or original(*args))
    return calls


def test_stream_etl_output_matches_batch_etl(spark, settings, tmp_path):
    etl.stream_etl(settings).awaitTermination()
    batch_lake = Lake(spark, f"{tmp_path}/whole")
    batch_etl(settings.source, batch_lake, NOW)
    for name in (*CARD_TABLES, "rejected_cards"):
        assert_same_rows(settings.lake.read(name), batch_lake.read(name))
    assert_same_rows(
        deduplicate_replayed_batches(settings.warehouse.read(spark, "card_tokenized")),
        batch_lake.read("card_tokenized"),
    )
    assert (
        settings.lake.read("batch_counts").count(),
        sum_batch_counts(settings.lake),
    ) == (2, (5, 2))


@pytest.mark.parametrize("step", ["load_lake", "load_warehouse_batch", "archive_files"])
def test_restart_recovers_from_mid_batch_failure(spark, settings, tmp_path, step):
    archive_settings = replace(
        settings, on_valid="archive", on_rejected="archive", tables="card_gallery"
    )
    land_files(
        tmp_path,
        [
            {
                "file_path": GOOD[0]["file_path"].replace("scrapped", "archived"),
                "content": "older",
            }
        ],
    )
    run_with_failure_after(step, archive_settings)
    for _ in range(2):
        etl.stream_etl(archive_settings).awaitTermination()

    expected_counts = {"card_direct": 7, "card_gallery": 10, "rejected_cards": 2}
    assert {
        name: settings.lake.read(name).count() for name in expected_counts
    } == expected_counts
    assert (
        deduplicate_replayed_batches(
            settings.warehouse.read(spark, "card_tokenized")
        ).count()
        == 5
    )
    assert sum_batch_counts(settings.lake) == (5, 2)
    assert list((tmp_path / "scrapped_data").rglob("*.json")) == []
    for files, folder in [(GOOD, "archived_data"), (BAD, "bad_data")]:
        for file in files:
            assert (
                tmp_path / file["file_path"].replace("scrapped_data", folder)
            ).read_text() == file["content"]


def test_handles_unusual_file_names_and_lists_backlog_once(
    settings, tmp_path, monkeypatch
):
    source = land_files(tmp_path / "odd", ODDLY_NAMED_FILES)
    list_calls = []
    original_list_files = CardFolder.list_files
    monkeypatch.setattr(
        CardFolder,
        "list_files",
        lambda *args: list_calls.append(1) or original_list_files(*args),
    )
    archive_settings = replace(
        settings,
        source=source,
        warehouse=None,
        tables="card_direct",
        max_files=2,
        on_valid="archive",
    )
    etl.stream_etl(archive_settings).awaitTermination()
    assert list(map(tuple, settings.lake.read("batch_counts").collect())) == [
        (2, 0),
        (2, 0),
    ]
    assert (
        list(get_top_folder_by_file(tmp_path / "odd").values()) == ["archived_data"] * 4
        and len(list_calls) == 1
    )


@pytest.mark.parametrize("step", ["load_lake", "archive_files"])
def test_failed_batch_resumes_after_lake_compaction(spark, settings, tmp_path, step):
    archive_settings = replace(
        settings, warehouse=None, tables="card_gallery", max_files=9, on_valid="archive"
    )
    etl.stream_etl(archive_settings).awaitTermination()
    land_files(tmp_path, [make_card_file("later")])
    run_with_failure_after(step, archive_settings)
    compact_lake(settings.lake)
    table_names = ("card_direct", "card_gallery", "rejected_cards")
    assert [settings.lake.data_files(name)[0] for name in table_names] == [1, 1, 1]

    etl.stream_etl(archive_settings).awaitTermination()
    assert [
        settings.lake.read(name).count() for name in (*table_names, "file_dispositions")
    ] == [8, 12, 2, 10]
    assert (
        sum_batch_counts(settings.lake) == (6, 2)
        and get_top_folder_by_file(tmp_path)["later"] == "archived_data"
    )


def test_pending_batches_are_written_together_and_partitioned_by_batch_id(
    spark, settings, tmp_path, monkeypatch
):
    load_calls = record_calls("load_lake", monkeypatch)
    archive_calls = record_calls("archive_files", monkeypatch)
    archive_settings = replace(
        settings,
        warehouse=None,
        tables="card_direct",
        on_valid="archive",
        on_rejected="archive",
    )
    etl.stream_etl(replace(archive_settings, max_files=1)).awaitTermination()
    assert (len(load_calls), len(archive_calls)) == (1, 1)

    batch_counts = (
        spark.read.parquet(settings.lake.path("batch_counts"))
        .orderBy("batch_id")
        .collect()
    )
    assert [row.batch_id for row in batch_counts] == list(range(9))
    assert (
        sorted(row[:2] for row in batch_counts)
        == [(0, 0)] * 2 + [(0, 1)] * 2 + [(1, 0)] * 5
    )
    cards = (
        spark.read.parquet(settings.lake.path("card_direct"))
        .select("batch_id", "is_valid")
        .collect()
    )
    assert sorted(cards) == [
        (row.batch_id, row.n_valid == 1) for row in batch_counts if any(row[:2])
    ]
    assert (
        sorted(get_top_folder_by_file(tmp_path).values())
        == ["archived_data"] * 5 + ["bad_data"] * 4
    )


@pytest.mark.parametrize("step", ["load_lake", "batch_counts", "_log_counts"])
def test_failed_batch_group_resumes_after_lake_compaction(
    settings, tmp_path, monkeypatch, step
):
    monkeypatch.setattr(etl, "BATCHES_AT_ONCE", 2)
    archive_settings = replace(
        settings,
        warehouse=None,
        tables="card_direct",
        on_valid="archive",
        on_rejected="archive",
    )
    etl.stream_etl(archive_settings).awaitTermination()
    land_files(tmp_path, [make_card_file(f"later{index}") for index in range(3)])
    run_with_failure_after(step, replace(archive_settings, max_files=1))
    compact_lake(settings.lake)

    etl.stream_etl(archive_settings).awaitTermination()
    expected_counts = {
        "card_direct": 10,
        "rejected_cards": 2,
        "file_dispositions": 12,
        "batch_counts": 5,
    }
    assert {
        name: settings.lake.read(name).count() for name in expected_counts
    } == expected_counts
    assert sum_batch_counts(settings.lake) == (8, 2)
    assert (
        sorted(get_top_folder_by_file(tmp_path).values())
        == ["archived_data"] * 8 + ["bad_data"] * 4
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_pending_batches_use_one_warehouse_load_and_keep_batch_ids(
    spark, settings, monkeypatch, file_format
):
    lake = replace(settings.lake, file_format=file_format)
    single_file_settings = replace(
        settings, lake=lake, tables="card_tokenized", max_files=1
    )
    run_with_failure_after("load_warehouse_batch", single_file_settings)
    load_calls = record_calls("load_warehouse_batch", monkeypatch)
    etl.stream_etl(single_file_settings).awaitTermination()

    warehouse_df = settings.warehouse.read(spark, "card_tokenized")
    assert (len(load_calls), deduplicate_replayed_batches(warehouse_df).count()) == (
        1,
        5,
    )
    assert warehouse_df.columns == [
        *lake.read("card_tokenized").columns,
        "stream_id",
        "batch_id",
        "loaded_at",
    ]
    assert [
        row["count"] for row in warehouse_df.groupBy("batch_id").count().collect()
    ] == [2] * 5


def test_warehouse_load_preserves_nulls_with_csv_lake(spark, settings):
    etl.stream_etl(
        replace(settings, lake=replace(settings.lake, file_format="csv"), max_files=100)
    ).awaitTermination()
    assert [
        row.clean_title
        for row in settings.warehouse.read(spark, "card_tokenized").collect()
    ] == [None] * 5


def test_batch_counts_are_logged_without_scanning_the_lake(
    spark, settings, monkeypatch, caplog
):
    scanned_tables, original_scan = [], Batches._scan
    monkeypatch.setattr(
        Batches,
        "_scan",
        lambda lake, name: scanned_tables.append(name) or original_scan(lake, name),
    )
    with caplog.at_level("INFO", etl.log.name):
        etl.stream_batch_counts(replace(settings, max_files=1)).awaitTermination()
    assert scanned_tables == []

    stored_counts_df = spark.read.parquet(settings.lake.path("batch_counts")).select(
        "batch_id", "n_valid", "n_rejected"
    )
    logged_counts = [
        record.args for record in caplog.records if record.name == etl.log.name
    ]
    assert logged_counts == sorted(map(tuple, stored_counts_df.collect()))
    assert (len(logged_counts), sum_batch_counts(settings.lake)) == (9, (5, 2))


def test_new_file_is_processed_regardless_of_modification_time(settings, tmp_path):
    etl.stream_batch_counts(settings).awaitTermination()
    land_files(tmp_path, [make_card_file("ancient")])
    os.utime(tmp_path / make_card_file("ancient")["file_path"], (86_400, 86_400))
    etl.stream_batch_counts(settings).awaitTermination()
    assert (
        settings.lake.read("batch_counts").count(),
        sum_batch_counts(settings.lake),
    ) == (3, (6, 2))


def test_new_checkpoint_does_not_overwrite_earlier_batches(settings, tmp_path):
    etl.stream_batch_counts(settings).awaitTermination()
    etl.stream_batch_counts(
        replace(settings, schedule=Schedule(f"{tmp_path}/second", None))
    ).awaitTermination()
    assert sum_batch_counts(settings.lake) == (10, 4)


def test_running_stream_picks_up_new_files_and_handles_batch_without_cards(
    settings, tmp_path
):
    source = land_files(tmp_path / "live", [make_card_file("empty", "")])
    schedule = Schedule(f"{tmp_path}/live-checkpoint", 0.2)
    live_settings = replace(
        settings, source=source, schedule=schedule, on_rejected="archive"
    )
    query = etl.stream_etl(live_settings)
    try:
        query.processAllAvailable()
        land_files(tmp_path / "staged", GOOD[:1])
        os.link(
            tmp_path / "staged" / GOOD[0]["file_path"],
            tmp_path / "live" / GOOD[0]["file_path"],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum_batch_counts(live_settings.lake) == (1, 0)
    assert get_top_folder_by_file(tmp_path / "live") == {
        "empty": "bad_data",
        "good0": "scrapped_data",
    }
