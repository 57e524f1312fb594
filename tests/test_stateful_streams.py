"""Each stateful stream must match the batch result when its input arrives in chunks, with restarts in between."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt import schemas
from forecourt.plans.registry_jobs import discover_ads
from forecourt.queries import registry_sql, streams_sql
from forecourt.sources.registry import Registry, Run
from forecourt.sources.snapshots import SnapshotStore
from forecourt.sources.tables import read_input_stream
from forecourt.streaming import monitors, price_alerts
from forecourt.streaming.landing_delays import landing_delays, open_delays
from forecourt.streaming.registry_merge import merge_attempts
from forecourt.streaming.runner import Schedule
from tests.html_pages import make_search_page
from tests.support import (
    NOW,
    ORIGIN_A,
    advert,
    ago,
    make_arrow_table,
    assert_same_rows,
    make_attempt,
    card,
    make_df,
    run_sql,
    shuffled_rows,
    read_table_rows,
    write_tables,
)

N_WAVES = 3


def read_shuffled_rows(data_dir: str, table_name: str) -> list[dict]:
    rows = read_table_rows(data_dir, table_name)
    return random.Random(2).sample(rows, len(rows))


def feed(
    spark,
    base_dir: Path,
    job: Callable,
    open_store: Callable,
    tables: dict[str, list[dict]],
) -> SnapshotStore:
    """Run a job after each wave. In the second, a made-up outage strikes between its commit and its checkpoint."""
    original_commit = SnapshotStore.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise ConnectionError("outage")

    def run_stream() -> None:
        streams = [
            read_input_stream(spark, str(base_dir), name, max_files=1)
            for name in tables
        ]
        job(
            *streams,
            open_store(spark, f"{base_dir}/store"),
            Schedule(f"{base_dir}/checkpoint", None),
        ).awaitTermination()

    for chunk_index in range(N_WAVES):
        for name, rows in tables.items():
            (base_dir / f"{name}.parquet").mkdir(exist_ok=True)
            chunk = rows[
                chunk_index
                * len(rows)
                // N_WAVES : (chunk_index + 1)
                * len(rows)
                // N_WAVES
            ]
            pq.write_table(
                make_arrow_table(chunk, schemas.INPUT_TABLES[name]),
                base_dir / f"{name}.parquet/{chunk_index}.parquet",
            )
        if chunk_index == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="outage"
            ):
                patch.setattr(SnapshotStore, "commit", commit_and_fail)
                run_stream()
        run_stream()
    return open_store(spark, f"{base_dir}/store")


@pytest.mark.parametrize(
    ("job", "inputs", "output", "statement"),
    [
        (monitors.dedup_cards, ["cards"], "deliveries", streams_sql.STREAM_DEDUP_CARDS),
        (
            monitors.hourly_intake,
            ["cards"],
            "hourly_intake",
            streams_sql.STREAM_HOURLY_INTAKE,
        ),
        (
            monitors.scrape_sessions,
            ["ads_archive"],
            "scrape_sessions",
            streams_sql.STREAM_SCRAPE_SESSIONS,
        ),
    ],
    ids=["dedup", "hourly", "sessions"],
)
def test_monitor_matches_batch_result_with_out_of_order_input(
    spark, awkward_dir, tmp_path, job, inputs, output, statement
):
    store = feed(
        spark,
        tmp_path,
        job,
        monitors.open_monitor,
        {name: read_shuffled_rows(awkward_dir, name) for name in inputs},
    )
    assert_same_rows(store.read(output), run_sql(statement, awkward_dir))


def test_landing_delays_matches_batch_result_whichever_join_side_arrives_first(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_shuffled_rows(awkward_dir, name) for name in ("ads_archive", "cards")
    }
    store = feed(spark, tmp_path, landing_delays, open_delays, tables)
    assert_same_rows(
        store.read("landing_delays"),
        run_sql(streams_sql.STREAM_LANDING_DELAY, awkward_dir),
    )


@pytest.mark.parametrize("compaction", [1, 16])
def test_price_alerts_preserves_advert_state_across_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, compaction
):
    monkeypatch.setattr(price_alerts, "BATCHES_PER_COMPACTION", compaction)
    cards = read_table_rows(awkward_dir, "cards")
    cards.sort(
        key=lambda row: (
            row["landed_at"],
            row["scrap_date"] or row["landed_at"],
            row["input_file_name"],
        )
    )

    def start_alerts_stream(_, store: SnapshotStore, schedule: Schedule):
        return price_alerts.price_alerts(f"{tmp_path}/cards.parquet", store, schedule)

    store = feed(
        spark, tmp_path, start_alerts_stream, price_alerts.open_alerts, {"cards": cards}
    )
    assert_same_rows(
        store.read("alerts"), run_sql(streams_sql.STREAM_PRICE_ALERTS, awkward_dir)
    )


def append_input_file(base_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schemas.INPUT_TABLES[table_name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_alerts_stream(spark, base_dir: Path, *files: list[dict], **options):
    for cards in files:
        append_input_file(base_dir, "cards", cards)
    store = price_alerts.open_alerts(spark, f"{base_dir}/store")
    schedule = Schedule(f"{base_dir}/checkpoint", None)
    price_alerts.price_alerts(
        f"{base_dir}/cards.parquet", store, schedule, **options
    ).awaitTermination()
    return store.read("alerts")


def test_price_alerts_is_independent_of_file_layout_batch_size_and_restarts(
    spark, data_root, tmp_path, monkeypatch
):
    cards = read_shuffled_rows(str(data_root / "sf0.01"), "cards")
    original_commit = SnapshotStore.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise ConnectionError("a made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(SnapshotStore, "commit", commit_and_fail)
        run_alerts_stream(
            spark, tmp_path, cards[::3], cards[1::3], cards[2::3], max_cards=2_000
        )
    expected = run_sql(streams_sql.STREAM_PRICE_ALERTS, str(data_root / "sf0.01"))
    assert_same_rows(run_alerts_stream(spark, tmp_path, max_cards=1_200), expected)


def test_price_alerts_fails_on_late_card_unless_accept_late_is_set(spark, tmp_path):
    run_alerts_stream(
        spark, tmp_path, [card(scrap_date=ago(days=9), landed_at=ago(days=1))]
    )
    with pytest.raises(StreamingQueryException, match="judged already"):
        run_alerts_stream(
            spark, tmp_path, [card(scrap_date=ago(days=8), price_primary="$9")]
        )
    assert [
        row.new_price
        for row in run_alerts_stream(spark, tmp_path, accept_late=True).collect()
    ] == [9]


def test_small_registry_merge_avoids_full_rewrite_and_shuffle_and_keeps_concurrent_inserts(
    spark, tmp_path
):
    seed_dir = write_tables(
        tmp_path / "start", ads=[advert(ads_id) for ads_id in range(5_000)]
    )
    registry = Registry(spark, f"{tmp_path}/store", seed_dir)
    schedule = Schedule(f"{tmp_path}/checkpoint", None)
    pages_df = make_df(
        spark, [make_search_page(1, ORIGIN_A, ["/new"])], schemas.SEARCH_PAGE
    )
    discover_ads(pages_df, Registry(spark, registry.root), Run(1, NOW))
    ads_folders_before = Registry(spark, registry.root).folders["ads"]

    append_input_file(
        tmp_path, "scrape_attempts", [make_attempt(7, parse_status="empty")]
    )
    attempts_df = read_input_stream(spark, str(tmp_path), "scrape_attempts")
    with shuffled_rows(spark) as count_shuffled_rows:
        merge_attempts(attempts_df, registry, schedule).awaitTermination()
    assert count_shuffled_rows() < 100
    assert registry.folders["ads"] == ads_folders_before
    assert {row.ads_id for row in registry.read("ads").collect()} == set(
        range(5_001)
    ) - {7}


def test_small_landing_delays_batch_does_not_shuffle_unrelated_scrapes(spark, tmp_path):
    def run_stream(scrapes: list[dict], cards: list[dict]) -> SnapshotStore:
        append_input_file(tmp_path, "ads_archive", scrapes)
        append_input_file(tmp_path, "cards", cards)
        store = open_delays(spark, f"{tmp_path}/store")
        streams = [
            read_input_stream(spark, str(tmp_path), name)
            for name in ("ads_archive", "cards")
        ]
        landing_delays(
            *streams, store, Schedule(f"{tmp_path}/checkpoint", None)
        ).awaitTermination()
        return store

    run_stream(
        [
            advert(ads_id, row_id=ads_id, ad_status=2, change_status_date=ago(days=1))
            for ads_id in range(5_000)
        ],
        [],
    )
    with shuffled_rows(spark) as count_shuffled_rows:
        store = run_stream(
            [],
            [
                card(scrap_date=ago(days=1, seconds=drift), landed_at=NOW)
                for drift in (-61, -60, 60, 61)
            ],
        )
    assert 0 < count_shuffled_rows() < 100
    assert [
        (row.ads_id, row.delay_seconds)
        for row in store.read("landing_delays").collect()
    ] == [(1, 86_400)] * 2


def test_state_store_uses_configured_partition_count(spark, tmp_path):
    append_input_file(tmp_path, "cards", [card()])
    store = monitors.open_monitor(spark, f"{tmp_path}/store")
    schedule = Schedule(f"{tmp_path}/checkpoint", None, 3)
    query = monitors.dedup_cards(
        read_input_stream(spark, str(tmp_path), "cards"), store, schedule
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_registry_merge_archives_attempts_after_advert_is_deleted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.registry.BATCHES_PER_FOLD", 2)
    monkeypatch.setattr("forecourt.sources.registry.SHARE_TO_FOLD", 0)
    tables = {"scrape_attempts": read_shuffled_rows(awkward_dir, "scrape_attempts")}
    registry = feed(
        spark,
        tmp_path,
        merge_attempts,
        lambda *args: Registry(*args, awkward_dir),
        tables,
    )
    assert_same_rows(
        registry.read("ads"), run_sql(registry_sql.MERGE_OUTCOMES, awkward_dir)
    )
    expected_archive_sql = f"""
        SELECT ads_id, ad_status, change_status_date FROM ads_archive UNION ALL
        SELECT ads_id, ad_status, attempted_at FROM ({registry_sql.CLASSIFY_OUTCOMES}) SEMI JOIN ads USING (ads_id)"""
    archive_df = registry.read("ads_archive")
    assert_same_rows(
        archive_df.select("ads_id", "ad_status", "change_status_date"),
        run_sql(expected_archive_sql, awkward_dir),
    )
    assert archive_df.select("row_id").distinct().count() == archive_df.count()
