"""Definitions of the two advert sites and their search parameters."""

from dataclasses import dataclass

BAND_WIDTH = 10_000


@dataclass(frozen=True)
class Site:
    """An advert site's configuration. Use `dataclasses.replace(SITE_A, origin=...)` for a host with the same layout.

    A search cell is a (model year, price band, result page) combination; `search_path` is its URL template.
    `page_size` is set if every result page but the last is full, so that a partial page ends pagination.
    """

    origin: str
    first_year: int
    highest_band: int
    max_pages: int
    page_size: int | None
    search_path: str
    result_selector: str
    link_selector: str


SITE_A = Site(
    origin="https://site-a.example",
    first_year=1900,
    highest_band=500_000,
    max_pages=100,
    page_size=100,
    search_path=(
        "/shopping/results/?list_price_max={price_max}&list_price_min={price_min}&maximum_distance=all&page_size=100"
        "&page={page_num}&stock_type=used&year_max={year}&year_min={year}&zip=60606"
    ),
    result_selector="div.vehicle-card",
    link_selector="a.image-gallery-link",
)

SITE_B = Site(
    origin="https://site-b.example",
    first_year=1901,
    highest_band=490_000,
    max_pages=499,
    page_size=None,
    search_path=(
        "/filter?year[min]={year}&year[max]={year}&price_usd[min]={price_min}&price_usd[max]={price_max}"
        "&page={page_num}"
    ),
    result_selector="div.listing-item",
    link_selector="a.listing-item__link",
)

SITES = (SITE_A, SITE_B)
