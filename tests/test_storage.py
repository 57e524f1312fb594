"""Tests for card files, tables, the warehouse and snapshots. The malformed files are synthetic test data."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from forecourt import schemas
from forecourt.operators.cards import with_lineage
from forecourt.queries import storage
from forecourt.queries.cards_sql import TOKENS_CTE
from forecourt.sources import card_files, filesystem, small_files, snapshots
from forecourt.sources.card_files import (
    CardFolder,
    PackedFiles,
    pack_card_files,
    read_cards,
)
from forecourt.sources.lake import Lake, preview_tables, write_tables
from forecourt.sources.landing import filter_writable_cards, read_landing, write_landing
from forecourt.sources.snapshots import ChangeSet, SnapshotStore
from forecourt.sources.tables import materialize, read_table, write_table
from forecourt.sources.warehouse import (
    Warehouse,
    copy_warehouse_table,
    load_warehouse_batch,
    deduplicate_replayed_batches,
)
from tests import brute_force, support
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    card,
    make_df,
    land_files,
    records,
    run_sql,
    read_table_rows,
)

ID_SCHEMA = schemas.table(id=schemas.LONG)


def numbers(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_card_files_match_brute_force(spark, any_dir, tmp_path):
    files = read_table_rows(any_dir, "card_files")
    folder = land_files(tmp_path / "mounted at+ü%20", files)
    expected = brute_force.parse_card_file_rows(files)
    assert_same_rows(read_cards(spark, folder), expected)
    assert_same_rows(read_cards(spark, PackedFiles.among(any_dir)), expected)
    expected_sizes = [
        {"file_path": file["file_path"], "n_bytes": len(file["content"].encode())}
        for file in files
    ]
    assert_same_rows(folder.list_files(spark).drop("landed_at"), expected_sizes)


def test_packing_skips_already_packed_files_unless_rewritten(
    spark, awkward_dir, tmp_path
):
    files = read_table_rows(awkward_dir, "card_files")
    rewritten_file = files[0] | {"content": "{}", "landed_at": ago(days=-30)}
    packed_files = PackedFiles(f"{tmp_path}/packed")
    for chunk in (files[:100], [], [*files[100:], rewritten_file]):
        pack_card_files(spark, land_files(tmp_path, chunk), packed_files)
    assert_same_rows(packed_files.read(spark), [*files, rewritten_file])


def test_missing_landing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_cards(spark, CardFolder(f"{tmp_path}/mistyped"))


def test_parse_card_files_flags_corrupt_files_and_nulls_their_fields(spark):
    valid_contents = [
        "{}",
        "{'title': 'it\\'s', 'Title': 4, 'extra': [1]}",
        '\n{\n"scrap_date": null}\n',
        '{"malformed": "x"}',
        '{"extra": {"a": 1, "a": 2}, "extra": 3, "_seal": 4, "gallery": ["a", null], "options": [null, {"items": []}]}',
    ]
    corrupt_contents = [
        *(
            "{'title': 'cut",
            "{'title': 'a', 'extra': None}",
            "{'title': 'a', 'extra': '\\xad'}",
            "{'extra': NaN}",
        ),
        *(
            "{'title': 'a'} x",
            "{'title': 'a'}, {}",
            "{'title': 'a'}]}",
            "[{'title': 'a'}]",
            "null",
            "7",
        ),
        *(
            "{'title': 'a', 'gallery': 'x'}",
            "{'title': 'a', 'options': [1]}",
            "{'options': [{'items': 'x'}]}",
        ),
        *(
            '{"card_id":"1"}, "x": 1',
            '{"card_id":"1"}} junk',
            '{}],"list":[{},{"card_id":"1"}',
        ),
        *(
            '{"gallery": [{"src": "a"}]}',
            '{"gallery": ["a", 1]}',
            '{"options": [{"items": [["a"]]}]}',
        ),
        *(
            "{'title': 'a', 'scrap_date': '2023-02-30 00:00:00'}",
            "{'scrap_date': 2023}",
            "{'scrap_date': ''}",
        ),
    ]
    files = [
        {"file_path": content, "content": content}
        for content in [*valid_contents, *corrupt_contents, "", " \n\t"]
    ]
    cards = records(
        card_files.parse_card_files(make_df(spark, files, schemas.CARD_FILE))
    )
    expected_flags = dict.fromkeys(valid_contents, False) | dict.fromkeys(
        corrupt_contents, True
    )
    assert {row["input_file_name"]: row["corrupt"] for row in cards} == expected_flags
    assert all(
        row[name] is None
        for row in cards
        if row["corrupt"]
        for name in schemas.CARD.names
    )


def test_reads_only_card_files_three_folders_deep(spark, tmp_path):
    paths = [
        "notes.json",
        "run/2021/stray.json",
        "run/2021/band/card.json",
        "run/2021/band/deeper/copy.json",
    ]
    files = [
        {"file_path": f"scrapped_data/site_a/json/{path}", "content": "{}"}
        for path in paths
    ]
    folder = land_files(tmp_path, files)
    expected = ["scrapped_data/site_a/json/run/2021/band/card.json"]
    assert [
        row.input_file_name for row in read_cards(spark, folder).collect()
    ] == expected
    assert [row.file_path for row in folder.list_files(spark).collect()] == expected


def test_read_cards_handles_unusual_file_names_and_skips_job_artifacts(spark, tmp_path):
    artifact_paths = [
        "run/2021/band/_SUCCESS",
        "run/2021/band/.a.json.crc",
        "run/_temporary/0/a.json",
    ]
    artifact_files = [
        {"file_path": f"scrapped_data/site_a/json/{path}", "content": "x"}
        for path in artifact_paths
    ]
    cards_df = read_cards(
        spark, land_files(tmp_path, support.ODDLY_NAMED_FILES + artifact_files)
    )
    assert_same_rows(
        cards_df, brute_force.parse_card_file_rows(support.ODDLY_NAMED_FILES)
    )


@pytest.mark.parametrize("range_bytes", [1, 4, 1_000])
def test_each_line_is_read_once_regardless_of_split_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(small_files, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(small_files, "BYTES_PER_TASK", 3)
    contents = ["abc\n\nlong é line\nxyz\nz", "abc\n", ""]
    land_files(
        tmp_path,
        [
            support.make_card_file(str(index), content)
            for index, content in enumerate(contents)
        ],
    )
    lines_df = CardFolder(str(tmp_path), json_lines=True).read(spark)
    expected_lines = [
        line
        for content in contents
        for line in content.splitlines(keepends=True) or [""]
    ]
    assert sorted(row.content for row in lines_df.collect()) == sorted(expected_lines)
    assert lines_df.rdd.getNumPartitions() == max(
        27 // 3, spark.sparkContext.defaultParallelism
    )


def test_write_landing_produces_valid_json_that_round_trips(spark, tmp_path):
    cards = [
        card(url="1", gallery=["a b", None]),
        card(url="2", scrap_date=ago(seconds=0.25), options=[None]),
    ]
    folder = CardFolder(str(tmp_path), json_lines=True)
    write_landing(
        filter_writable_cards(
            make_df(spark, [*cards, card(price_primary="Ask")], schemas.CARD)
        ),
        folder,
        "r1",
    )
    files = Path(folder.path).glob("run=r1/year=2021/price_range=10000-19999/*.json")
    written_records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [list(record) for record in written_records] == [schemas.CARD.names] * 2
    assert {record["scrap_date"] for record in written_records} == {
        "2023-05-12 00:00:00",
        "2023-05-31 23:59:59.750000",
    }
    expected = [
        {name: brute_force.normalize_spaces(row[name]) for name in schemas.CARD.names}
        for row in cards
    ]
    assert_same_rows(read_cards(spark, folder).select(schemas.CARD.names), expected)


def test_write_landing_overwrites_only_the_given_run(spark, tmp_path):
    folder = CardFolder(str(tmp_path))
    for run_id, title in [
        ("r1", "007 Old"),
        ("r2", "2020 Replaced"),
        ("r2", "2021 New"),
    ]:
        write_landing(
            filter_writable_cards(make_df(spark, [card(title=title)], schemas.CARD)),
            folder,
            run_id,
        )
    landed_df = read_landing(spark, folder).select("run", "year")
    assert sorted(map(tuple, landed_df.collect())) == [("r1", "007"), ("r2", "2021")]


def test_arbitrary_year_values_round_trip_in_separate_partitions(spark, tmp_path):
    path_safe_values = ["x" * 250, "я" * 125, "...NEW"]
    year_values = [
        *path_safe_values,
        "x" * 251,
        "x" * 252,
        "я" * 126,
        "/" * 83,
        "/" * 84,
        "a\0b",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    year_by_title = {f"{year} Avrona": year for year in year_values}
    cards_df = make_df(
        spark, [card(title=title) for title in year_by_title], schemas.CARD
    )
    write_landing(filter_writable_cards(cards_df), CardFolder(str(tmp_path)), "r1")
    assert (
        dict(
            read_landing(spark, CardFolder(str(tmp_path)))
            .select("title", "year")
            .collect()
        )
        == year_by_title
    )
    partition_values = {
        path.name.removeprefix("year=") for path in tmp_path.glob("**/year=*")
    }
    assert len(partition_values) == len(year_values) and partition_values > set(
        path_safe_values
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(',"\\\r\n \t#\0﻿') | st.characters(codec="utf-8")),
        min_size=30,
    )
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, values):
    rows = [
        {"first": text, "nested": [text, None], "last": text}
        for text in [*values, "x" * 100_000]
    ]
    schema = schemas.table(
        first=schemas.TEXT, nested=schemas.GALLERY, last=schemas.TEXT
    )
    assert_same_rows(
        materialize(
            make_df(spark, rows, schema), str(tmp_path_factory.mktemp("csv")), "csv"
        ),
        rows,
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_partitioned_write_overwrites_all_existing_partitions(
    spark, tmp_path, file_format
):
    schema = schemas.table(year=schemas.INT, seen=schemas.TIMESTAMP)
    rows = [
        {"year": year, "seen": ago(seconds=0.000001)} for year in (2020, 2020, None)
    ]
    write_table(
        make_df(spark, [{"year": 1999, "seen": NOW}], schema),
        str(tmp_path),
        file_format,
        partition_by=["year"],
    )
    write_table(
        make_df(spark, rows, schema),
        str(tmp_path),
        file_format,
        partition_by=["year"],
        num_files=3,
    )
    assert_same_rows(read_table(spark, str(tmp_path), schema, file_format), rows)


def test_unselected_tables_are_left_untouched(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "csv")
    for card_id, selection in [("old", "*"), ("new", "card_info")]:
        write_tables(
            with_lineage(
                make_df(spark, [card(card_id=card_id)], schemas.LANDED_CARD), NOW
            ),
            lake,
            selection,
        )
    assert [
        lake.read(name).first().card_id for name in ("card_info", "card_tokenized")
    ] == ["new", "old"]


def test_preview_prints_untruncated_values_and_price_range(spark, capsys):
    cards_df = with_lineage(
        make_df(spark, [card(comment="long " * 50)], schemas.LANDED_CARD), NOW
    )
    preview_tables(cards_df, "card_tokenized")
    output = capsys.readouterr().out
    assert (
        "long " * 50 in output
        and "10000-19999" in output
        and "card_gallery" not in output
    )


def test_file_dispositions_match_brute_force(spark, any_dir, tmp_path):
    files = read_table_rows(any_dir, "card_files")
    parsed_dir = support.write_tables(
        tmp_path, cards=brute_force.parse_card_file_rows(files)
    )
    valid_paths = {
        row["input_file_name"]
        for row in run_sql(
            f"WITH {TOKENS_CTE} SELECT input_file_name FROM valid_cards", parsed_dir
        )
    }
    target_folders = {True: "archived_data/", False: "bad_data/"}
    expected = [
        (
            path,
            path in valid_paths,
            "archive",
            path.replace("scrapped_data/", target_folders[path in valid_paths]),
        )
        for path in (file["file_path"] for file in files)
    ]
    assert sorted(
        map(tuple, storage.file_dispositions(spark, any_dir).collect())
    ) == sorted(expected)


def test_unknown_file_action_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="shred"):
        storage.file_dispositions(spark, empty_dir, on_rejected="shred")


def test_copy_warehouse_table_overwrites_existing_copy(spark, tmp_path):
    warehouse = Warehouse(
        f"{tmp_path}/{{table}}", "orc", options={"compression": "zlib"}
    )
    warehouse.write(spark.range(3), "numbers", "overwrite")
    warehouse.write(spark.range(7, 9), "numbers_copy", "overwrite")
    copy_df = copy_warehouse_table(spark, warehouse, "numbers")
    assert numbers(copy_df) == numbers(warehouse.read(spark, "numbers")) == [0, 1, 2]


def test_replayed_warehouse_batches_can_be_deduplicated(spark, tmp_path):
    warehouse = Warehouse(f"{tmp_path}/{{table}}")
    for stream_id, batch_id in [("a", 0), ("a", 1), ("a", 1), ("b", 0)]:
        load_warehouse_batch(spark.range(2), warehouse, "numbers", stream_id, batch_id)
    assert numbers(deduplicate_replayed_batches(warehouse.read(spark, "numbers"))) == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    table_schemas = {"state": ID_SCHEMA, "log": ID_SCHEMA}
    store = SnapshotStore(spark, str(tmp_path), table_schemas)
    assert numbers(store.read("state")) == []
    store.commit(replace={"state": spark.range(1)}, append={"log": spark.range(1)})
    with pytest.raises(PySparkException):
        store.commit(
            {"state": spark.range(5)},
            {"log": spark.range(1).filter(raise_error("lost").isNull())},
        )
    reopened = SnapshotStore(spark, str(tmp_path), table_schemas)
    assert numbers(reopened.read("state")) == numbers(reopened.read("log")) == [0]
    reopened.commit(
        replace={"state": spark.range(1, 2)}, append={"log": spark.range(1, 2)}
    )
    assert (numbers(reopened.read("state")), numbers(reopened.read("log"))) == (
        [1],
        [0, 1],
    )


def test_merge_appends_compacts_folders_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_MERGE", 3)
    store = SnapshotStore(spark, str(tmp_path), {"log": ID_SCHEMA})
    for row_id in range(11):
        store.commit(append={"log": spark.range(row_id, row_id + 1, numPartitions=1)})
        store.merge_appends()
    reopened = SnapshotStore(spark, str(tmp_path), {"log": ID_SCHEMA})
    assert (numbers(reopened.read("log")), len(reopened.folders["log"])) == (
        list(range(11)),
        3,
    )


def test_conflicting_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        SnapshotStore(spark, str(tmp_path), {"state": ID_SCHEMA}) for _ in range(2)
    )
    first_writer.commit(replace={"state": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit(replace={"state": spark.range(2)})
    assert numbers(
        SnapshotStore(spark, str(tmp_path), {"state": ID_SCHEMA}).read("state")
    ) == [0]


def test_concurrent_commits_to_different_tables_succeed_and_update_retries_on_conflict(
    spark, tmp_path
):
    first_writer, second_writer = (
        SnapshotStore(spark, str(tmp_path), {"state": ID_SCHEMA, "log": ID_SCHEMA})
        for _ in range(2)
    )
    first_writer.commit(replace={"state": spark.range(1)}, notes={"by": "first"})
    second_writer.commit(append={"log": spark.range(1)})
    conflicting_appends = [spark.range(1, 2)]

    def build_change_set() -> ChangeSet:
        n_entries = first_writer.read("log").count()
        if conflicting_appends:
            second_writer.commit(append={"log": conflicting_appends.pop()})
        return ChangeSet(append={"log": spark.range(n_entries, n_entries + 1)})

    first_writer.update(build_change_set)
    assert (
        numbers(first_writer.read("state")),
        numbers(first_writer.read("log")),
        first_writer.notes,
    ) == ([0], [0, 1, 2], {"by": "first"})


def test_exactly_one_concurrent_publish_to_same_path_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for file_number in range(1, 12):
            path = filesystem.numbered_file_path(str(tmp_path), file_number)
            futures = {
                text: pool.submit(filesystem.publish_text, spark, path, text)
                for text in "abcdefgh"
            }
            assert [
                text for text, future in futures.items() if not future.exception()
            ] == [filesystem.read_text(spark, path)]
            assert (
                filesystem.find_last_file_number(spark, str(tmp_path))
                == len(list(tmp_path.iterdir()))
                == file_number
            )


def test_reading_table_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    conf_before = session.conf.getAll
    materialize(session.range(1), str(tmp_path))
    assert session.conf.getAll == conf_before


def test_listing_makes_one_filesystem_call_per_folder(tmp_path):
    land_files(
        tmp_path,
        [{"file_path": f"{folder}/card.json", "content": "{}"} for folder in "ab"],
    )
    filesystem_spy = Mock(wraps=small_files.open_filesystem(tmp_path.as_uri()))
    [listing] = small_files._list_batch(
        filesystem_spy, pa.record_batch({"file_path": ["a", "b", "gone"]})
    )
    assert listing["file_path"].to_pylist() == ["a/card.json", "b/card.json"]
    assert filesystem_spy.get_file_info.call_count == 3


def test_listing_ignores_files_at_other_depths(spark, tmp_path):
    paths = [
        "top/stray",
        "top/a/stray",
        "top/a/b/stray",
        "top/a/b/c/card",
        "top/a/b/c/d/stray",
    ]
    land_files(tmp_path, [{"file_path": path, "content": ""} for path in paths])
    assert [
        row.file_path
        for row in small_files.list_files(spark, str(tmp_path), "top", 3).collect()
    ] == [paths[3]]
