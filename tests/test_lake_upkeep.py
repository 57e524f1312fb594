"""Compaction preserves all rows, and recovery changes only rows from recovered files. Corrupt files are synthetic."""

import ast

import pytest

from forecourt import schemas
from forecourt.operators.cards import CARD_TABLES
from forecourt.plans.lake_jobs import batch_etl
from forecourt.plans.lake_upkeep import compact_lake, recover_cards
from forecourt.queries import jobs
from forecourt.sources.card_files import PackedFiles
from forecourt.sources.lake import Lake
from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    make_card_file,
    land_files,
    records,
    read_table_rows,
    write_tables,
)

TABLES = (*CARD_TABLES, "rejected_cards")


def test_compaction_preserves_rows_and_interrupted_run_is_not_committed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = PackedFiles.among(awkward_dir)
    lake = Lake(spark, str(tmp_path))
    batch_etl(source, lake, NOW)
    rows_before = {name: records(lake.read(name)) for name in TABLES}
    original_path = lake.path("card_direct")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lake, "switch_to", lambda *_: 1 / 0)
        compact_lake(lake)
    assert lake.path("card_direct") == original_path

    compact_lake(lake)
    assert {lake.data_files(name)[0] for name in TABLES} == {1}
    batch_etl(source, lake, NOW)
    for name in TABLES:
        assert_same_rows(lake.read(name), rows_before[name])


def test_recovered_lake_matches_lake_loaded_from_equivalent_json(spark, tmp_path):
    def make_pair(
        name: str, python_suffix: str, json_suffix: str, **overrides
    ) -> list[dict]:
        prefix = make_card_file(name, **overrides)["content"][:-1]
        return [
            make_card_file(name, f"{prefix}, {suffix}")
            for suffix in (python_suffix, json_suffix)
        ]

    file_pairs = [
        make_pair(
            "bare",
            "'labels': None, 'a': [True,False], 'comment': 'None'}",
            '"labels": null, "comment": "None"}',
        ),
        make_pair(
            "escaped",
            r"""'title': '\'"\xad\U0001F600\U000000e9\\xad'}""",
            r""" "title": "'\"­😀é\\xad"}""",
        ),
        make_pair("unpriced", "'a': None}", '"a": null}', price_primary="Ask"),
        make_pair("beyond", *[r"'comment': '\U00110000'}"] * 2),
        make_pair("cut", *["'a': None, 'comment': 'cu"] * 2),
        make_pair("code", *["'a': __import__('os')}"] * 2),
        make_pair("sound", *['"a": 1}'] * 2),
        [make_card_file("hollow", "{}")] * 2,
    ]
    lake = Lake(spark, f"{tmp_path}/lake")
    expected_lake = Lake(spark, f"{tmp_path}/expected")
    source = land_files(tmp_path, [python_file for python_file, _ in file_pairs])
    batch_etl(source, lake, NOW, on_rejected="archive")
    batch_etl(
        PackedFiles.among(
            write_tables(
                tmp_path / "json", card_files=[json_file for _, json_file in file_pairs]
            )
        ),
        expected_lake,
        NOW,
    )

    outcomes = sorted(
        (row.corrupt, row.is_valid)
        for row in recover_cards(source, lake, NOW).collect()
    )
    assert outcomes == [(False, False), *[(False, True)] * 2, *[(True, False)] * 3]
    recovered_path = lake.path("card_direct")
    assert (
        recover_cards(source, lake, NOW).count() == 3
        and lake.path("card_direct") == recovered_path
    )
    for name in TABLES:
        assert_same_rows(lake.read(name), expected_lake.read(name))


def test_recovered_sample_cards_match_literal_eval(spark, data_dir):
    def parse_python_literal(text: str) -> tuple:
        try:
            record = ast.literal_eval(text.strip())
        except (SyntaxError, ValueError):
            return (None,) * len(text_fields)
        return tuple(map(record.get, text_fields))

    text_fields = [
        field.name for field in schemas.CARD if field.dataType == schemas.TEXT
    ]
    files = read_table_rows(data_dir, "card_files")
    corrupt_paths = {
        card["input_file_name"]
        for card in brute_force.parse_card_file_rows(files)
        if card["corrupt"]
    }
    actual = jobs.recover_card_files(spark, data_dir).collect()
    assert {
        row.input_file_name: tuple(row[name] for name in text_fields) for row in actual
    } == {
        file["file_path"]: parse_python_literal(file["content"])
        for file in files
        if file["file_path"] in corrupt_paths
    }
    assert {"unreadable", "valid"} <= {row.outcome for row in actual}
