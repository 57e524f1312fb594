"""Test data builders and assertion helpers. All cars, dealers and VINs in the tests are synthetic."""

import json
import math
import os
import tomllib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.session import session_settings
from forecourt.sources.card_files import CardFolder

NOW = datetime(2023, 6, 1)
ORIGIN_A = "https://site-a.example"
ORIGIN_B = "https://site-b.example"


def ago(**duration: float) -> datetime:
    """Return `NOW` minus the given duration."""
    return NOW - timedelta(**duration)


def card(**overrides) -> dict:
    """Build a valid card. `landed_at` defaults to `scrap_date`, or to `NOW` if that is null."""
    fields = {
        "gallery": ["https://img.example/1.jpg", "https://img.example/2.jpg"],
        "card_id": "S1001",
        "url": f"{ORIGIN_A}/listing/1/",
        "title": "2021 Avrona Tavemis Base",
        "price_primary": "$18,450",
        "price_history": "3/02/23: $18,900 | 4/11/23: $18,450 ",
        "options": [{"category": "Safety", "items": ["Rear Camera", "Lane Keeping"]}],
        "vehicle_history": "Accidents or damage: Nothing on record | 1-owner vehicle: Yes ",
        "comment": "Two keys|Kept indoors",
        "location": "1 Depot Loop",
        "labels": "Home Delivery|VIN: 0V1028VEEF0W4NDW4",
        "description": "2021, 6-Speed A/T, 2.9L V6, Gasoline (22–29 mpg), 15 261 mi. | Wagon, AWD, Silver",
        "scrap_date": ago(days=20),
        "input_file_name": "scrapped_data/site_a/json/run/2021/band/1.json",
    } | overrides
    return {"landed_at": fields["scrap_date"] or NOW} | fields


def advert(ads_id: int, **overrides) -> dict:
    """Build a registry row for a new advert."""
    return {
        "ads_id": ads_id,
        "source_id": ORIGIN_A,
        "card_url": f"/listing/{ads_id}/",
        "ad_group_id": 1,
        "insert_process_log_id": 1,
        "insert_date": ago(days=60),
        "change_status_process_log_id": None,
        "ad_status": 0,
        "change_status_date": None,
    } | overrides


def make_attempt(ads_id: int, **overrides) -> dict:
    """Build a row for a successful scrape attempt."""
    return {
        "ads_id": ads_id,
        "url": f"{ORIGIN_A}/listing/{ads_id}/",
        "process_log_id": 7,
        "attempted_at": ago(hours=1),
        "parse_status": "ok",
        "title": "2021 Avrona Tavemis",
        "price_primary": "$18,450",
    } | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts. Missing keys become nulls, and timestamps are UTC."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from dicts with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land_files(base_dir: Path, files: Iterable[dict]) -> CardFolder:
    """Write each `content` to its `file_path` under `base_dir`, setting the mtime to `landed_at` if given."""
    for file in files:
        path = base_dir / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
        if "landed_at" in file:
            os.utime(path, (file["landed_at"].replace(tzinfo=UTC).timestamp(),) * 2)
    return CardFolder(str(base_dir))


def make_card_file(name: str, content: str | None = None, **overrides) -> dict:
    """Build a landed-file record containing one card as JSON, or `content` if given."""
    fields = {
        key: value
        for key, value in card(**overrides).items()
        if key in schemas.CARD.names
    }
    text = json.dumps(fields, default=str) if content is None else content
    return {
        "file_path": f"scrapped_data/site_a/json/run/2021/band/{name}.json",
        "content": text,
        "landed_at": NOW,
    }


# Paths that Spark's built-in readers skip or that resemble job output. Each file holds one card as multiline JSON.
ODDLY_NAMED_FILES = [
    {
        "file_path": f"scrapped_data/site_a/json/{path}",
        "content": content.replace(', "', ',\n"'),
        "landed_at": NOW,
    }
    for content in [make_card_file("")["content"]]
    for path in (
        "r/2021/band/_u.json",
        "r/...NEW/band/a.json",
        "_r/2021/.band/.b.json",
        "r/2021/band/part-x.json",
    )
]


def get_top_folder_by_file(base_dir: Path) -> dict[str, str]:
    """Map each card file's stem to its top-level folder under `base_dir`."""
    return {
        path.stem: path.relative_to(base_dir).parts[0]
        for path in base_dir.glob("*/site_a/json/*/*/*/*.json")
    }


def naive(value):
    """Convert a timezone-aware datetime to naive UTC. Return other values unchanged."""
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [{key: naive(value) for key, value in row.items()} for row in rows]


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts shuffle records written since entry. Auto-broadcast is disabled in the block."""
    scala_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        scala_context.listenerBus().waitUntilEmpty()
        jobs = scala_context.statusStore().jobsList(None)
        return (
            0
            if jobs.isEmpty()
            else max(map(int, jobs.head().stageIds().mkString(" ").split())) + 1
        )

    def count_shuffle_records() -> int:
        stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo,
            range(first_stage_id, get_next_stage_id()),
        )
        return sum(
            scala_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    first_stage_id = get_next_stage_id()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield count_shuffle_records


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB statement against the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in schemas.INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(statement)
        return [
            dict(zip(result.columns, map(naive, row), strict=True))
            for row in result.fetchall()
        ]


def get_result_contract(name: str) -> dict:
    """Return a query's result contract: its expected `columns` and optional unique `key`."""
    contracts = tomllib.loads(
        Path(__file__).with_name("result_shapes.toml").read_text()
    )["shapes"]
    return next(contract for contract in contracts if name in contract["queries"])


def collect_validated_records(name: str, df: DataFrame) -> list[dict]:
    """Collect a query result as dicts, checking its schema and key uniqueness against its result contract."""
    contract = get_result_contract(name)
    assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
        contract["columns"].split()
    ), df.dtypes
    rows = records(df)
    if "key" in contract:
        assert len(
            {tuple(row[column] for column in contract["key"]) for row in rows}
        ) == len(rows)
    return rows


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a small tolerance."""

    def sort_rows(rows: DataFrame | Iterable[dict]) -> list[dict]:
        def sort_key(row: dict) -> list[str]:
            return [
                f"{value:.6g}" if isinstance(value, float) else repr(value)
                for _, value in sorted(row.items())
            ]

        return sorted(
            records(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys(), f"{list(left)} != {list(right)}"
        differences = {
            name: (left[name], right[name])
            for name in left
            if not values_match(left[name], right[name])
        }
        assert not differences, f"{differences} in {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
