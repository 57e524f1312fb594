"""Synthetic HTML pages for both sites, with realistic decoy markup, entities and unclosed tags."""

from tests.support import ORIGIN_A, ago

DECOY_HTML = """
<!DOCTYPE html><html><head><meta charset=utf-8>
<script>if (1 < 2) { t = '<section class="listing-overview"><div class="card vehicle-card listing-item">'; }</script>
</head><body><nav><ul><li><a href="/">Home</a><li><a href="/new">New</a></ul></nav>
<!-- <div class="basics-content-wrapper">old layout</div> -->
<aside><h2 class="listing-title">Car of the week</h2><div class="cards">More</div></aside>
"""

BASIC_FACTS = {
    "Exterior color": "Silver, metallic",
    "Interior color": "Black",
    "Drivetrain": "AWD",
    "MPG": "<span>24–31</span> <span>Maker&#39;s figure</span>",
    "Fuel type": "Gasoline",
    "Transmission": "6-Speed A/T",
    "Engine": "\n  3.9L V6, Turbo\n",
    "VIN": "030018VNTEHNZ7VD4",
    "Mileage": "23,303&nbsp;mi.",
    "Stock #": "S7",
}


def make_site_a_html(
    price: str = "$35,987",
    basics: dict | None = None,
    payload: str = '{"bodystyle": "Sedan"}',
) -> str:
    """Build a site A detail page. Entries in `basics` override the defaults, and None omits the field."""
    facts = {
        term: value
        for term, value in (BASIC_FACTS | (basics or {})).items()
        if value is not None
    }
    return f"""{DECOY_HTML}
<SECTION id=top CLASS="listing-overview wide">
<div class="modal-slides-and-controls"><img class="swipe-main-image" src="/1.jpg?a=1&amp;b=2" alt="a > b">
<img class="lazy swipe-main-image" src=/2.jpg><img class="thumb" src="/next.png"/></div>
<h1 class="listing-title">2021 Avrona <span>Tavemis</span>&nbsp;Base</h1>
<div class="price-section"><span class="primary-price">{price}</span><span>$599/mo</span></div>
<div class="vehicle-badging" data-override-payload='{payload}'>
<span class="sds-badge__label">Home Delivery</span><span class="sds-badge__label"> Even Price</span></div>
</SECTION>
<div class="basics-content-wrapper">
<section class="sds-page-section basics-section"><dl class="fancy-description-list">
{"".join(f"<dt>{term}</dt><dd>{value}</dd>" for term, value in facts.items())}</dl></section>
<section class="features-section"><dl class="fancy-description-list">
<dt> Safety </dt><dd><ul><li>Rear Camera<li>Lane&nbsp;Keeping</ul></dd></dl></section>
<div class="all-features-text-container"><div>Tow Hitch</div> <div>Tow Hitch</div></div>
<section class="vehicle-history-section"><dl class="fancy-description-list">
<dt>Clean title</dt><dd>Yes</dd><dt>Open recall</dt><dd>One<br>See dealer</dd></dl></section>
<section class="warranty_section"></section>
<div class="sellers-notes"><p>Two <b>keys</b>.<p>Tax &amp; fees
extra.</div>
<div class="dealer-address">1 Depot Loop</div>
</div>
<div class="price-history"><table><tr><td>4/23/23</td><td>Listed</td><td>$37,119</td></tr>
<tr><td>5/31/23</td><td>Changed</td><td>$35,987</td></tr></table></div>
<footer><p>&copy; 2023</footer></body></html>"""


def make_site_b_html(place: str = "Верхнеясенск") -> str:
    """Build a site B detail page."""
    return f"""{DECOY_HTML}
<div class="card card--open">
<h1 class="card__title">Продаётся Avrona Tavemis, 2015&nbsp;г.</h1>
<div class="gallery__stage-shaft">
<div class="gallery__frame"><img data-srcset="/0.jpeg 1x, /0.jpeg?big 2x"><img src="/zoom.svg"></div>
<div class="gallery__frame"><img data-srcset=" /1.jpeg"></div></div>
<div class="card__price-primary"><span>104&thinsp;980</span>&nbsp;р.</div>
<div class="card__price-secondary">≈ 36 200 $</div>
<div class="card__labels"><div class="badge badge--top">ТОП</div><div class="badge badge--video">Видео</div>
<div class="badge--wreck badge">Битая</div><div class="badge badge--vin">VIN</div><div>Прочее</div></div>
<div class="card__params">2015 г., вариатор, 2.9 л, бензин, 45 000 км</div>
<div class="card__description">внедорожник, передний привод, чёрный</div>
<h4 class="card__exchange-title">Без обмена</h4>
<div class="card__location">{place}</div>
<div class="card__comment-text"><p>Торг у капота.<p>Салон
"как новый".</div>
<div class="card__options-wrap"><div class="card__options-section"><h4 class="card__options-category">Салон</h4>
<ul><li class="card__options-item">кожа</li><li class="card__options-item">экран&nbsp;9"</li></ul></div>
<div class="card__options-section"><h4 class="card__options-category">Защита</h4><ul></ul></div></div>
</div>
<script id="__NEXT_DATA__" type="application/json">{{"note": "<b>a &amp; b</b>"}}</script></body></html>"""


def make_stored_page(page_id: int, url: str, html: str | None, **overrides) -> dict:
    """Build a stored page record, defaulting to a successful fetch."""
    return {
        "page_id": page_id,
        "url": url,
        "html": html,
        "status_code": 200,
        "fetched_at": ago(hours=2),
    } | overrides


def make_search_page(
    page_id: int, origin: str, links: list[str | None], **overrides
) -> dict:
    """Build a stored search results page. A None in `links` produces a result with no listing link."""
    is_site_a = origin == ORIGIN_A
    result_class, anchor_class = (
        ("vehicle-card", "image-gallery-link")
        if is_site_a
        else ("listing-item", "listing-item__link")
    )
    anchors = [
        (
            ""
            if link is None
            else f'<a class="{anchor_class}" href="{link}"><img src="/t.jpg"></a>'
        )
        for link in links
    ]
    html = DECOY_HTML + "".join(
        f'<div class="{result_class}"><a href="/saved/">Save</a>{link}<p>Car</div>'
        for link in anchors
    )
    search_params = {
        "source_id": origin,
        "year": 2021,
        "price_min": 10_000,
        "page_num": 1,
    }
    return (
        make_stored_page(page_id, f"{origin}/search/{page_id}", html)
        | search_params
        | overrides
    )
