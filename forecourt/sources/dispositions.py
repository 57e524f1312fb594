"""Post-processing actions for card files: keep, archive or mark.

Actions are recorded in a manifest table and applied on the executors. Files are never deleted: `mark` leaves a file
in place and lists it in the manifest, for whoever manages the landing folder's retention policy.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from forecourt.functions.urls import ARCHIVE_FOLDER, BAD_DATA_FOLDER, relocate_path
from forecourt.operators.cards import is_valid_column
from forecourt.sources.small_files import move_files

KEEP, ARCHIVE, MARK = ACTIONS = ("keep", "archive", "mark")


def validate_actions(*actions: str) -> None:
    """Fail fast with a `ValueError` if any action is unsupported."""
    if "delete" in actions:
        raise ValueError(
            f"Input files are never deleted. Choose {ARCHIVE!r} or {MARK!r}, and set a retention rule."
        )
    if not set(actions) <= set(ACTIONS):
        raise ValueError(f"File actions must be among {ACTIONS}, not {actions}.")


def file_dispositions(
    cards: DataFrame, files: DataFrame, on_valid: str, on_rejected: str
) -> DataFrame:
    """Return one row per delivered file: whether it contains a `valid` card, its `action` and its `target_path`.

    `files` covers files that produced no cards, such as empty ones. The target is the current path for kept
    files and null for marked files.
    """
    validate_actions(on_valid, on_rejected)
    path = col("input_file_name")
    valid = col("valid")
    action = col("action")
    archive_path = when(valid, relocate_path(path, ARCHIVE_FOLDER)).otherwise(
        relocate_path(path, BAD_DATA_FOLDER)
    )
    return (
        cards.select(path, "landed_at", is_valid_column(cards).alias("valid"))
        .union(files.select("file_path", "landed_at", lit(False)))
        .groupBy(path, "landed_at")
        .agg(bool_or(valid).alias("valid"))
        .withColumn("action", when(valid, on_valid).otherwise(on_rejected))
        .withColumn(
            "target_path",
            when(action == ARCHIVE, archive_path).when(action == KEEP, path),
        )
    )


def archive_files(dispositions: DataFrame, base: str) -> None:
    """Move the files under `base` that the manifest lists for archiving, unless they have since been modified."""
    to_archive = dispositions.filter(
        (col("action") == ARCHIVE) & (col("target_path") != col("input_file_name"))
    )
    move_files(
        to_archive.withColumnsRenamed(
            {"input_file_name": "file_path", "landed_at": "modified_at"}
        ),
        base,
    )
