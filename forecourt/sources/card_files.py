"""Read and parse card files from the landing folder or from a packed Parquet table."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    forall,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from forecourt import schemas
from forecourt.functions.json_values import ANY, as_type, has_type, parse_object
from forecourt.functions.text import first_word, replace_text
from forecourt.functions.urls import ARCHIVE_FOLDER, BAD_DATA_FOLDER, LANDING_FOLDER
from forecourt.operators.frames import (
    built_once,
    repartition_for_parsing,
    filter_by_keys,
    union_all,
    with_column_once,
)
from forecourt.operators.ordering import number_rows
from forecourt.session import storage_scope, stored
from forecourt.sources import filesystem, small_files
from forecourt.sources.tables import input_path, read_table_stream

# Folder levels between the landing folder and a card file.
FOLDER_LEVELS = ("run", "year", "price_range")

# A file that is rewritten or restored later counts as a new delivery.
DELIVERY_KEY = ["file_path", "landed_at"]

CARD_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
STRING_ARRAY_TYPES = ("ARRAY<STRING>", "ARRAY<VOID>")


@built_once
def _parsed_content() -> Column:
    untyped_fields = {
        "gallery": ANY,
        "options": ArrayType(schemas.table(category=ANY, items=ANY)),
    }
    raw_schema = schemas.table(
        **dict.fromkeys(schemas.CARD.names, schemas.TEXT) | untyped_fields
    )
    return parse_object(col("content"), raw_schema, single_quotes=True)


@built_once
def _typed_card_or_null() -> Column:
    """Cast `parsed` to the card schema, or return null if its timestamp or an array field is malformed."""
    card = col("parsed")
    raw_ts = card["scrap_date"]
    parsed_ts = when(
        raw_ts.rlike(CARD_TIMESTAMP_PATTERN),
        concat(raw_ts, lit("Z")).try_cast(schemas.TIMESTAMP),
    )

    def is_valid_group(group: Column) -> Column:
        return has_type(group["category"], "STRING") & has_type(
            group["items"], *STRING_ARRAY_TYPES
        )

    def cast_group(group: Column) -> Column:
        category = as_type(group["category"], "string")
        items = as_type(group["items"], "array<string>")
        return when(
            group.isNotNull(), struct(category.alias("category"), items.alias("items"))
        )

    arrays_valid = has_type(card["gallery"], *STRING_ARRAY_TYPES) & coalesce(
        forall(card["options"], is_valid_group), lit(True)
    )
    fields = {name: card[name] for name in schemas.CARD.names} | {
        "gallery": as_type(card["gallery"], "array<string>"),
        "options": transform(card["options"], cast_group),
        "scrap_date": parsed_ts,
    }
    is_well_formed = (
        card.isNotNull() & arrays_valid & (raw_ts.isNull() | parsed_ts.isNotNull())
    )
    return when(
        is_well_formed, struct(*(value.alias(name) for name, value in fields.items()))
    )


def parse_card_files(files: DataFrame) -> DataFrame:
    """Parse rows of `file_path` and `content` into cards, with `input_file_name` and a `corrupt` flag.

    Single quotes are accepted and unknown keys ignored. Rows with blank content are dropped. Content that is not
    exactly one card produces a corrupt row with all card fields null. Other columns are passed through.
    """
    content = col("content")
    non_blank = files.filter(content.startswith("{") | first_word(content).isNotNull())
    parsed = with_column_once(non_blank, "parsed", _parsed_content())
    return with_column_once(parsed, "card", _typed_card_or_null()).select(
        col("file_path").alias("input_file_name"),
        col("card").isNull().alias("corrupt"),
        "card.*",
        *(name for name in files.columns if name not in ("file_path", "content")),
    )


def _exclude_known_files(files: DataFrame, known_files: DataFrame | None) -> DataFrame:
    return (
        files
        if known_files is None
        else files.join(
            known_files.select(DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_anti"
        )
    )


@dataclass(frozen=True)
class CardFolder:
    """A landing folder of card files. Paths are recorded relative to `base`, so they are independent of the mount point.

    Files must be created atomically, e.g. by a rename. Each holds one card, which may span lines. With `json_lines`,
    each holds one card per line instead, as written by `write_landing`, and large files are split across tasks.
    """

    base: str
    subfolder: str = f"{LANDING_FOLDER}site_a/json"
    json_lines: bool = False

    @property
    def path(self) -> str:
        """The parent of the run folders."""
        return f"{self.base}/{self.subfolder}"

    def list_files(self, spark: SparkSession) -> DataFrame:
        """Return the `file_path`, `n_bytes` and `landed_at` of every card file."""
        files = small_files.list_files(
            spark, self.base, self.subfolder, len(FOLDER_LEVELS)
        )
        return files.withColumnRenamed("modified_at", "landed_at")

    def whereabouts(self, spark: SparkSession) -> DataFrame:
        """List files in the landing, archive and bad-data folders, with their original landing path in `landed_as`."""
        prefixes = (ARCHIVE_FOLDER, BAD_DATA_FOLDER, LANDING_FOLDER)
        folders = {
            replace(
                self, subfolder=self.subfolder.replace(LANDING_FOLDER, prefix)
            ): prefix
            for prefix in prefixes
        }
        return union_all(
            folder.list_files(spark).withColumn(
                "landed_as", replace_text(col("file_path"), prefix, LANDING_FOLDER)
            )
            for folder, prefix in folders.items()
        )

    def waiting_files(
        self, spark: SparkSession, known_files: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of `list_files`, excluding the deliveries in `known_files`."""
        if not filesystem.exists(spark, self.path):
            raise FileNotFoundError(f"There is no landing folder at {self.path}.")
        files = stored(self.list_files(spark), "card-file-names")
        if known_files is None:
            return files
        candidate_matches = filter_by_keys(
            known_files, xxhash64(*DELIVERY_KEY), files.select(xxhash64(*DELIVERY_KEY))
        )
        return stored(
            _exclude_known_files(files, candidate_matches), "new-card-file-names"
        )

    def read(
        self, spark: SparkSession, known_files: DataFrame | None = None
    ) -> DataFrame:
        """Read the `file_path`, `landed_at` and raw `content` of each record in `waiting_files`, including empty ones."""
        return small_files.read_files(
            self.waiting_files(spark, known_files), self.base, self.json_lines
        )


@dataclass(frozen=True)
class PackedFiles:
    """A Parquet table of card files, maintained by `pack_card_files`. The original files, if any, are under `base`."""

    path: str
    base: str | None = None

    @classmethod
    def among(cls, data_dir: str) -> "PackedFiles":
        """Create a source for the `card_files` table in `data_dir`."""
        return cls(input_path(data_dir, "card_files"))

    def table(self, spark: SparkSession) -> DataFrame:
        """Read the `file_path`, raw `content` and `landed_at` of every record."""
        return spark.read.schema(schemas.CARD_FILE).parquet(
            self.path, recursiveFileLookup=True
        )

    def read(
        self, spark: SparkSession, known_files: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, repartitioned for parsing and excluding the deliveries in `known_files`."""
        return _exclude_known_files(
            repartition_for_parsing(self.table(spark)), known_files
        )

    def read_stream(self, spark: SparkSession, max_files: int) -> DataFrame:
        """Stream existing and new rows, reading at most `max_files` Parquet files per micro-batch."""
        return read_table_stream(
            spark, self.path, schemas.CARD_FILE, max_files, recursiveFileLookup=True
        )


CardSource = CardFolder | PackedFiles


def read_cards(spark: SparkSession, source: CardSource) -> DataFrame:
    """Read all cards from a source and parse them with `parse_card_files`, keeping their landing times."""
    return parse_card_files(source.read(spark))


def pack_card_files(
    spark: SparkSession,
    folder: CardFolder,
    packed: PackedFiles,
    pack_size: int | None = None,
) -> None:
    """Append the folder's new and rewritten files to a packed table. Files already packed are not opened.

    With `pack_size`, each Parquet file holds all records of at most that many card files.
    """
    is_new_table = not filesystem.exists(spark, packed.path)
    with storage_scope(spark):
        files = folder.waiting_files(
            spark, None if is_new_table else packed.table(spark)
        )
        if not is_new_table and files.isEmpty():
            return
        if pack_size:
            files = number_rows(files, "pack", start=0).withColumn(
                "pack", floor(col("pack") / pack_size)
            )
        records = small_files.read_files(files, folder.base, folder.json_lines)
        writer = (
            records.repartition("pack").write.partitionBy("pack")
            if pack_size
            else records.write
        )
        writer.mode("append").parquet(packed.path)
