"""Keys derived from advert URLs and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, substr, substring_index

from forecourt.functions.text import replace_text

# Top-level directories for pending, loaded and rejected (no valid card) files.
LANDING_FOLDER = "scrapped_data/"
ARCHIVE_FOLDER = "archived_data/"
BAD_DATA_FOLDER = "bad_data/"


def advert_url() -> Column:
    """Build the full advert URL for a registry or archive row."""
    return concat("source_id", "card_url")


def card_url(url: Column, origin: Column) -> Column:
    """Return the relative URL stored in the registry, stripping the origin by length only."""
    return substr(url, length(origin) + 1)


def slug(url: Column) -> Column:
    """Convert a URL to a slug for use as a file name."""
    for separator in "/.:":
        url = replace_text(url, separator, "-")
    return url


def site_b_card_id(url: Column) -> Column:
    """Extract the advert ID from the end of a site B URL."""
    return substring_index(slug(url), "-", -1)


def site_a_url_keys(url: Column, origin: str) -> dict[str, Column]:
    """Derive the registry path and slug from a site A URL. `card_id` is null because it only appears on the page."""
    return {
        "card_url": card_url(url, lit(origin)),
        "slug": slug(substring_index(url, "?", 1)),
        "card_id": lit(None).cast("string"),
    }


def site_b_url_keys(url: Column, origin: str) -> dict[str, Column]:
    """Derive the registry path, slug and card ID from a site B URL."""
    return {
        "card_url": card_url(url, lit(origin)),
        "slug": slug(url),
        "card_id": site_b_card_id(url),
    }


def relocate_path(path: Column, target_folder: str) -> Column:
    """Replace the landing directory in a file path with `target_folder`."""
    return replace_text(path, LANDING_FOLDER, target_folder)
