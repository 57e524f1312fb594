"""Python workers hold only a few megabytes of HTML at a time, regardless of page count. All pages are synthetic."""

from threading import Event

import pyarrow as pa
import pytest

from forecourt import schemas
from forecourt.operators import markup
from forecourt.queries import jobs
from forecourt.session import run_concurrently, session_settings, stored
from forecourt.sources import small_files
from forecourt.sources.card_files import CardFolder
from tests.html_pages import make_search_page, make_site_a_html, make_stored_page
from tests.support import ORIGIN_A, advert, make_df, write_tables

N_PAGES = 40
PADDING = f"<!--{'x' * 250_000}-->"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def enforce_html_size_limits(
    monkeypatch, max_parse_bytes: int, max_buffer_bytes: int | None = None
) -> None:
    """Patch `markup.select` to fail any task that parses or receives more HTML at once than the limits allow."""
    original_select = markup.select

    def select_with_limits(html: pa.Array, value: markup.Extractor) -> pa.Array:
        if html.nbytes > max_parse_bytes or (
            max_buffer_bytes and html.get_total_buffer_size() > max_buffer_bytes
        ):
            raise MemoryError(
                f"{html.nbytes} of {html.get_total_buffer_size()} bytes at once"
            )
        return original_select(html, value)

    monkeypatch.setattr(markup, "select", select_with_limits)


@pytest.fixture
def long_pages_dir(spark, tmp_path, monkeypatch):
    """Write 10 MB each of search and advert pages, to be processed by a single task with a 3 MB limit."""
    enforce_html_size_limits(monkeypatch, 3 << 20, 3 << 20)
    page_ids = range(1, N_PAGES + 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}, override=True):
        yield write_tables(
            tmp_path,
            ads=[advert(page_id) for page_id in page_ids],
            search_pages=[
                page | {"html": page["html"] + PADDING}
                for page in (
                    make_search_page(
                        page_id, ORIGIN_A, [f"/new/{page_id}/"], page_num=page_id
                    )
                    for page_id in page_ids
                )
            ],
            advert_pages=[
                make_stored_page(
                    page_id,
                    f"{ORIGIN_A}/listing/{page_id}/",
                    make_site_a_html() + PADDING,
                )
                for page_id in page_ids
            ],
        )


def test_large_pages_are_parsed_in_small_batches(spark, monkeypatch):
    enforce_html_size_limits(monkeypatch, 3 << 20)
    pages = [
        make_stored_page(page_id, "url", f"{PADDING}<p>{page_id}")
        for page_id in range(N_PAGES)
    ]
    parsed_df = markup.read_html(
        make_df(spark, pages, schemas.DETAIL_PAGE).repartition(1),
        markup.first("p"),
        "text",
    )
    assert dict(parsed_df.select("page_id", "text").collect()) == {
        page_id: str(page_id) for page_id in range(N_PAGES)
    }


def test_page_exceeding_batch_size_is_not_truncated(spark):
    htmls = [None, f"{PADDING * 10}<p>first", "", f"{PADDING * 10}<p>second", None]
    pages_df = make_df(
        spark,
        [make_stored_page(page_id, "url", html) for page_id, html in enumerate(htmls)],
        schemas.DETAIL_PAGE,
    )
    parsed_df = markup.read_html(
        pages_df.repartition(1), markup.first("p"), "text"
    ).orderBy("page_id")
    assert [row.text for row in parsed_df.collect()] == [
        None,
        "first",
        None,
        "second",
        None,
    ]


def test_live_status_stays_within_memory_limit(spark, long_pages_dir):
    final_status = (
        jobs.live_status(spark, long_pages_dir).filter("stage = 'streamed'").first()
    )
    assert (final_status.n_ads, final_status.n_archived, final_status.n_due) == (
        2 * N_PAGES,
        N_PAGES,
        N_PAGES,
    )


def test_crawl_to_lake_stays_within_memory_limit(spark, long_pages_dir):
    assert [
        row.card_id for row in jobs.crawl_to_lake(spark, long_pages_dir).collect()
    ] == ["S7"] * N_PAGES


def test_concurrent_runs_stay_within_memory_limit(spark, long_pages_dir):
    adverts_df = jobs.find_while_scraping(spark, long_pages_dir).select(
        "ad_status", "n_archived"
    )
    assert (
        sorted(map(tuple, adverts_df.collect()))
        == [(0, 0)] * N_PAGES + [(2, 1)] * N_PAGES
    )


def test_large_landing_file_is_read_in_small_batches(spark, tmp_path, monkeypatch):
    original_map_paths = small_files._map_paths

    def map_paths_with_limit(paths, base, process_batch, *args):
        def process_batch_with_limit(storage, batch):
            for result in process_batch(storage, batch):
                if result.nbytes > 2 << 20:
                    raise MemoryError(f"{result.nbytes} bytes at once")
                yield result

        return original_map_paths(paths, base, process_batch_with_limit, *args)

    monkeypatch.setattr(small_files, "_map_paths", map_paths_with_limit)
    landing = CardFolder(str(tmp_path), json_lines=True)
    file = tmp_path / landing.subfolder / "run=1/year=2020/price_range=0/cards.json"
    file.parent.mkdir(parents=True)
    lines = [
        f'{{"card_id": "{card_id:02}", "comment": "{PADDING}"}}\n'
        for card_id in range(N_PAGES)
    ]
    file.write_text("".join(lines))
    assert sorted(row.content for row in landing.read(spark).collect()) == lines


def test_session_with_large_arrow_batches_stays_within_memory_limit(
    spark, long_pages_dir
):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "256MB"}, override=True):
        adverts_df = jobs.find_while_scraping(spark, long_pages_dir).select(
            "ad_status", "n_archived"
        )
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "256MB"
    assert (
        sorted(map(tuple, adverts_df.collect()))
        == [(0, 0)] * N_PAGES + [(2, 1)] * N_PAGES
    )


def test_arrow_batch_limit_applies_until_last_concurrent_run_finishes(
    spark, monkeypatch
):
    enforce_html_size_limits(monkeypatch, 3 << 20, 3 << 20)
    pages = [
        make_stored_page(page_id, "url", f"{PADDING}<p>{page_id}")
        for page_id in range(N_PAGES)
    ]
    parsed_df = markup.read_html(
        make_df(spark, pages, schemas.DETAIL_PAGE).repartition(1),
        markup.first("p"),
        "text",
    )
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def materialize_in_order(df, label):
        started, can_proceed = (
            (first_started, second_started)
            if label == "first"
            else (second_started, first_finished)
        )
        started.set()
        assert can_proceed.wait(300)
        return stored(df, label)

    def run_first():
        try:
            return markup.materialize_parsed_html(parsed_df, "first")
        finally:
            first_finished.set()

    def run_second():
        assert first_started.wait(300)
        return markup.materialize_parsed_html(parsed_df, "second")

    monkeypatch.setattr(markup, "stored", materialize_in_order)
    assert [df.count() for df in run_concurrently(spark, [run_first, run_second])] == [
        N_PAGES,
        N_PAGES,
    ]
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
