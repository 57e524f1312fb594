"""Read and write tables stored as folders of Parquet, ORC, JSON or CSV files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from forecourt import schemas
from forecourt.operators.frames import repartition_for_parsing
from forecourt.session import file_listing_settings, session_settings

# RFC 4180 quoting with no whitespace trimming, so that any text round-trips unchanged.
# Multiline CSV files are not splittable, so cap the records per file to keep reads parallel.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "200000",
}
READ_OPTIONS = {"csv": CSV_OPTIONS | {"timeZone": "UTC"}, "json": {"timeZone": "UTC"}}

# Spark writes only milliseconds by default. Reads omit this option: the default parser handles the format, faster.
TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
WRITE_OPTIONS = {
    file_format: options | TIMESTAMP_OPTIONS
    for file_format, options in READ_OPTIONS.items()
}

# Opening a file has a fixed cost, so stop AQE from coalescing small partitions into a single write task.
PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

# By default, Spark's file stream source skips files that are a week older than the newest one.
NO_AGE_LIMIT = "36500d"


@dataclass(frozen=True)
class LiveFolder:
    """A drop-in replacement for a data folder path that serves the current state of the tables in `readers`."""

    path: str
    readers: Mapping[str, Callable[[], DataFrame]]

    def __str__(self) -> str:
        return self.path


def input_path(data_dir: str | LiveFolder, name: str) -> str:
    """Return the path of an input table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str | LiveFolder, name: str) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` from a data folder."""
    if isinstance(data_dir, LiveFolder) and name in data_dir.readers:
        return data_dir.readers[name]()
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        input_path(data_dir, name)
    )


def read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of stored pages, with at least one partition per core."""
    return repartition_for_parsing(read_input(spark, data_dir, name), "page_id")


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    **options: str | bool,
) -> DataFrame:
    """Stream the existing and new files of a Parquet table, at most `max_files` per micro-batch if given."""
    reader = spark.readStream.schema(schema).options(maxFileAge=NO_AGE_LIMIT, **options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Use a glob so that the path can be either a single file or a folder.
    folder, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` from a data folder as a stream."""
    return read_table_stream(
        spark, input_path(data_dir, name), schemas.INPUT_TABLES[name], max_files
    )


def _nested_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    num_files: int | None = None,
    rebalance: bool = True,
) -> None:
    """Write a table. For CSV, nested columns are serialized as JSON.

    With `partition_by`, rows are first rebalanced, so that a small partition gets one file and a large one
    is still written by many tasks. `num_files` sets a fixed number of write tasks instead.
    Disable `rebalance` if the rows are already clustered by the partition columns.
    """
    if file_format == "csv":
        df = df.withColumns(
            {name: to_json(name) for name in _nested_columns(df.schema)}
        )
    should_rebalance = partition_by and rebalance
    if num_files:
        df = df.repartition(num_files)
    elif should_rebalance:
        df = df.hint("rebalance", *partition_by)
    all_options = {
        "partitionOverwriteMode": "static",
        **WRITE_OPTIONS.get(file_format, {}),
        **(options or {}),
    }
    with session_settings(
        df.sparkSession, PARTITIONED_WRITE_CONF if should_rebalance else {}
    ):
        df.write.format(file_format).mode(mode).options(**all_options).partitionBy(
            *partition_by
        ).save(path)


def scan_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    file_format: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan files written by `write_table`, leaving nested CSV columns as JSON strings."""
    json_columns = _nested_columns(schema) if file_format == "csv" else []
    read_schema = schemas.table(
        **{
            field.name: schemas.TEXT if field.name in json_columns else field.dataType
            for field in schema
        }
    )
    reader = spark.read.format(file_format).options(
        **{**READ_OPTIONS.get(file_format, {}), **(options or {})}
    )
    with session_settings(spark, file_listing_settings(spark)):
        return reader.schema(read_schema).load(path)


def decode_table(raw_df: DataFrame, schema: StructType, file_format: str) -> DataFrame:
    """Conform the output of `scan_table` to the schema's columns and types."""
    projected = raw_df.select(schema.names)
    if file_format != "csv":
        return projected
    decoded = {
        name: from_json(name, schema[name].dataType) for name in _nested_columns(schema)
    }
    return projected.withColumns(decoded).fillna("")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table written by `write_table`. CSV cannot distinguish null from empty strings, so both read as ''."""
    return decode_table(
        scan_table(spark, path, schema, file_format, options), schema, file_format
    )


def materialize(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame and read it back, truncating its lineage."""
    write_table(df, path, file_format, partition_by=partition_by)
    return read_table(df.sparkSession, path, df.schema, file_format)
