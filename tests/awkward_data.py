"""Small synthetic test tables with deliberately malformed values and skewed keys.

Values are sampled from short lists, so ties, duplicates and boundary time gaps are common. In each table,
one hot key accounts for about a third of the rows.
"""

import json
import random
import re
from datetime import datetime, timedelta

from tests.html_pages import (
    make_search_page,
    make_site_a_html,
    make_site_b_html,
    make_stored_page,
)
from tests.support import ORIGIN_A, ORIGIN_B, advert, ago, make_attempt, card

PRICES = [
    "$0",
    "$950",
    "$9,999",
    "$10,000",
    "$18,450",
    "$18,450",
    "$49,999",
    "$50,000",
    "$120,000",
    "$9,999,999,999",
]
BAD_PRICES = [
    None,
    "",
    "Ask",
    "$18450",
    "18,450",
    " $18,450 ",
    "$18,450.50",
    "$1,23",
    "$950\n",
    "$10,000,000,000",
]
TITLES = [
    "2020 Avrona Tavemis",
    "2021 Avrona Tavemis LX",
    "2022  Avrona  Tavemis",
    "2021 AVRONA Tavemis",
    "2019 Élan Über",
]
BAD_TITLES = [
    None,
    "",
    "  ",
    "2020",
    "Used Avrona Tavemis",
    "20 1 Belvik",
    " 999 Belvik X",
    "a/b=c% Belvik Y",
]
VINS = [
    "0V1028VEEF0W4NDW4",
    "0v1028veef0w4ndw4",
    "0K0207VTAVHWK8E60",
    "030018VNTEHNZ7VD4",
    "TOO-SHORT",
    "",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    ' a, "b" \\ ',
    "line\nbreak",
    "two\r\nlines\r",
    "#1  😀 ёж",
    "null",
    '""',
    "\\",
    "\t",
]
PRICE_ENTRIES = [
    *(
        f"{day}: {price}"
        for day in ("3/2/23", "03/02/23", "4/11/23", "12/31/99")
        for price in PRICES[:5]
    ),
    *(
        "2/30/23: $950",
        "3/2/2023: $950",
        "Listed: $950",
        "3/9/23: Ask",
        "3/9/23",
        "",
        "3/9/23: $950: x",
    ),
]
HISTORY_FRAGMENTS = [
    *(
        "Clean title: Yes",
        " Clean title :  No ",
        "Clean title: ",
        "Not Clean title: x",
        "Clean title:x",
    ),
    *(
        "1-owner vehicle: a: b",
        "Personal use only: Yes",
        "Accidents or damage: None",
        "stray",
        ": no key",
        "",
    ),
]

HTML_MUTATIONS = [
    (r'class="[^"]*', r"\g<0>-old"),
    (r" (src|href|data-srcset|data-override-payload)=", " other="),
    (r"</(span|b|h1|div|section)>", ""),
    (r"<dt>.*?</dd>", ""),
    (r"<dt>.*?</dd>", r"\g<0><dt> ENGINE </dt><dd>1.0L, I3|spare</dd>"),
    (r"(?<=>)[^<]+", ""),
    (r"(?<=>)[^<]+", "-"),
    (r"<td>.*?</td>", ""),
    (r"(?<=>)[^<]+", r' &nbsp;\g<0> <!-- <div class="card"> --> &lt;3 </i>'),
]


def _random_timestamp(rng: random.Random, days: int = 70) -> datetime:
    seconds = rng.choice(
        [0, 0, 1, 59, 60, 61, 120, 1_799, 1_800, 1_801, 3_599, 3_600, 0.25]
    )
    return ago(
        days=rng.randrange(0, days, 3), hours=rng.choice([0, 1, 23])
    ) - timedelta(seconds=seconds)


def _random_skewed_key(rng: random.Random, n_keys: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(2, n_keys)


def _choose_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(typical_values if rng.random() < 0.9 else edge_cases)


def _random_description(rng: random.Random) -> str | None:
    miles = rng.choice(
        [
            0,
            5,
            5,
            10,
            20_000,
            20_005,
            79_999,
            80_000,
            99_999,
            100_000,
            100_001,
            119_999,
            120_001,
        ]
    )
    parts = [
        "2021",
        _choose_with_edge_cases(
            rng,
            [
                "Automatic",
                "6-Speed M/T",
                "Automatic CVT",
                "A/T with Manual",
                "automatic",
                "-",
            ],
            ["–", " "],
        ),
        _choose_with_edge_cases(
            rng,
            ["2.9L V6", "2 L I4", "3.25L", "V8 1.2345L", "Electric", "16V 1.5.2L"],
            ["", " – "],
        ),
        rng.choice(
            [
                "Gasoline",
                "E85 Flex (17–23 mpg)",
                "",
                "Diesel (a) (b)",
                "Hybrid (x) y",
                "()",
            ]
        ),
        _choose_with_edge_cases(
            rng,
            [f"{miles:,} mi.".replace(",", " ")],
            ["– mi.", "1234567890 mi.", "|7", "x 1 2y3"],
        )
        + rng.choice(
            [
                " | SUV",
                " | Wagon",
                " |  Sedan ",
                " | ",
                " | –",
                "",
                " | a | b",
                "|Coupe",
            ]
        ),
        _choose_with_edge_cases(rng, ["AWD", "FWD"], ["", "–"]),
        rng.choice(["Red", "", "-"]),
    ]
    return _choose_with_edge_cases(
        rng, [", ".join(parts)], [None, "", ", ".join(parts[:3]), ", ".join(parts[:6])]
    )


def _random_array_fields(rng: random.Random) -> dict:
    def sample_array(values: list) -> list | None:
        return _choose_with_edge_cases(
            rng,
            [
                [
                    _choose_with_edge_cases(rng, values, [None, ""])
                    for _ in range(rng.randrange(5))
                ]
            ],
            [None],
        )

    groups = [
        {
            "category": rng.choice(["Safety", "", None]),
            "items": sample_array(["Camera", "Hitch", 'Screen 9"', "Roof"]),
        }
        for _ in range(rng.randrange(3))
    ]
    photos = [f"photo-{rng.randrange(3_000)}" for _ in range(3)] + ["placeholder"]
    return {
        "gallery": sample_array(photos),
        "options": _choose_with_edge_cases(rng, [groups], [None, [None, *groups]]),
    }


def _random_card(rng: random.Random, index: int) -> dict:
    scraped_at = _random_timestamp(rng)
    badges = rng.sample(
        [
            "Home Delivery",
            "virtual appointments",
            "Included warranty",
            f"VIN: {rng.choice(VINS)}",
        ],
        3,
    )
    return card(
        card_id=_choose_with_edge_cases(
            rng, ["S1", "S2", "s2", "S2 ", "-"], [None, "", "–"]
        ),
        url=_choose_with_edge_cases(
            rng,
            [f"{ORIGIN_A}/listing/{_random_skewed_key(rng, 150)}/"],
            [None, "", f"{ORIGIN_A}/Listing/2/"],
        ),
        title=_choose_with_edge_cases(rng, TITLES, BAD_TITLES),
        price_primary=_choose_with_edge_cases(rng, PRICES, BAD_PRICES),
        price_history=_choose_with_edge_cases(
            rng, [" | ".join(rng.choices(PRICE_ENTRIES, k=3)) + " "], [None, "", " "]
        ),
        vehicle_history=_choose_with_edge_cases(
            rng, ["|".join(rng.choices(HISTORY_FRAGMENTS, k=4))], [None, ""]
        ),
        comment=rng.choice(EDGE_CASE_TEXTS),
        location=_choose_with_edge_cases(
            rng,
            ["1 Depot Loop", " 1 Depot Loop ", "2 Alder Ave", "3 Nettle Rd"],
            EDGE_CASE_TEXTS,
        ),
        labels=_choose_with_edge_cases(rng, ["|".join(badges)], [None, "", "VIN: "]),
        description=_random_description(rng),
        scrap_date=_choose_with_edge_cases(rng, [scraped_at], [None, scraped_at]),
        input_file_name=f"scrapped_data/{rng.choice('zA')}/scrapped_data/{index}.json",
        landed_at=scraped_at
        + rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(seconds=3_601),
                timedelta(days=9),
            ]
        ),
        **_random_array_fields(rng),
    )


def _random_card_url(rng: random.Random) -> str:
    return _choose_with_edge_cases(
        rng,
        [f"/listing/{_random_skewed_key(rng, 150)}/"],
        ["/listing/featured/?slot=top"],
    )


def _random_advert(rng: random.Random, ads_id: int, statuses: list[int]) -> dict:
    return advert(
        ads_id,
        card_url=_random_card_url(rng),
        ad_group_id=_random_skewed_key(rng, 45),
        insert_process_log_id=rng.choice([1, 2, None]),
        insert_date=_random_timestamp(rng, days=110),
        change_status_process_log_id=rng.choice([1, 1, 2, 7, 8, 99, None]),
        ad_status=rng.choice(statuses),
        change_status_date=_random_timestamp(rng),
    )


def _random_site_b_card(rng: random.Random) -> dict:
    def make_link(advert_id: int) -> dict:
        return _choose_with_edge_cases(
            rng,
            [{"id": advert_id, "publicUrl": f"{ORIGIN_B}/{advert_id}"}],
            [{"id": advert_id}, {"id": None}, {}],
        )

    advert_id = _random_skewed_key(rng, 150)
    main_advert = make_link(advert_id) | {
        "photos": _choose_with_edge_cases(rng, [[], [{"n": 1.5}, None]], [None, "[]"]),
        "properties": [{"я": None}],
    }
    similar_adverts = _choose_with_edge_cases(
        rng,
        [[make_link(rng.randrange(400)) for _ in range(rng.randrange(3))]],
        [[make_link(advert_id)], None, {}],
    )
    state = json.dumps(
        {
            "props": {
                "initialState": {
                    "advert": {"advert": main_advert, "similarAdverts": similar_adverts}
                }
            }
        }
    )
    return {
        "url": _choose_with_edge_cases(
            rng,
            [f"{ORIGIN_B}/avrona/{advert_id}"],
            [f"{ORIGIN_B}/a/", "007", f"{ORIGIN_B}/x-1?y.z"],
        ),
        "title": _choose_with_edge_cases(
            rng,
            ["Продаётся Avrona Tavemis, 2021", "Продаётся ÉLAN über X"],
            ["", "Продаётся Avrona"],
        ),
        "price_primary": "64 900 р.",
        "price_secondary": _choose_with_edge_cases(
            rng, ["≈ 22 390 $", "≈ 9 000 $", "0 $"], ["договорная", "12345678901"]
        ),
        "location": rng.choice(EDGE_CASE_TEXTS),
        "labels": rng.choice(EDGE_CASE_TEXTS),
        "comment": rng.choice(EDGE_CASE_TEXTS),
        "description": _choose_with_edge_cases(
            rng,
            [
                f"{year} г., механика, 2.9 л, 18 000 км | седан, синий | x"
                for year in (2019, 2020, 2021)
            ],
            ["", "км", "202 г., автомат, 5 миль", "2021 | "],
        ),
        "exchange": "Без обмена",
        "page_state": _choose_with_edge_cases(
            rng, [state], [None, "", state[:-9], state + " x", "null", "[]"]
        ),
        "scrap_date": _random_timestamp(rng),
        **_random_array_fields(rng),
    }


def _corrupt_html(rng: random.Random, html: str) -> str | None:
    """Randomly corrupt HTML by breaking classes, attributes or end tags, injecting markup, or truncating it."""
    for _ in range(rng.choice([0, 0, 1, 1, 3])):
        pattern, replacement = rng.choice(HTML_MUTATIONS)
        if matches := list(re.finditer(pattern, html)):
            match = rng.choice(matches)
            html = (
                html[: match.start()] + match.expand(replacement) + html[match.end() :]
            )
    return _choose_with_edge_cases(
        rng, [html], [None, "", html[: html.rfind("<", 0, rng.randrange(1, len(html)))]]
    )


def _randomize_fetch(rng: random.Random, page: dict) -> dict:
    return page | {
        "html": _corrupt_html(rng, page["html"]),
        "status_code": _choose_with_edge_cases(rng, [200], [404, 500, None]),
        "fetched_at": ago(hours=rng.randint(1, 3)),
    }


def _random_search_page(rng: random.Random, page_id: int) -> dict:
    origin = rng.choice([ORIGIN_A, ORIGIN_A, ORIGIN_B])
    path_template = "/listing/{}/" if origin == ORIGIN_A else "/avrona/{}"
    links = [
        path_template.format(_random_skewed_key(rng, 400))
        for _ in range(rng.choice([0, 1, 5, 99, 100]))
    ]
    search_params = {
        "year": _choose_with_edge_cases(
            rng, [2019, 2020, 2021, 2023], [1899, 1900, 2024]
        ),
        "price_min": _choose_with_edge_cases(
            rng, [0, 10_000, 490_000], [5, 500_000, 510_000]
        ),
        "page_num": _choose_with_edge_cases(
            rng, [1, 2, 3, 4, 7], [0, 100, 101, 499, 500]
        ),
    }
    page = _randomize_fetch(
        rng, make_search_page(page_id, origin, links, **search_params)
    )
    return page | {
        "source_id": _choose_with_edge_cases(
            rng, [origin], [origin, "https://mirror.example"]
        )
    }


def _random_card_file(rng: random.Random, index: int) -> dict:
    fields = _random_card(rng, index)
    landed_at = fields.pop("landed_at")
    fields["scrap_date"] = (
        fields["scrap_date"] and f"{fields['scrap_date']:%Y-%m-%d %H:%M:%S}"
    )
    valid_json = json.dumps(fields)
    serializations = [
        valid_json,
        json.dumps(fields, indent=2, ensure_ascii=False),
        repr(fields),
    ]
    malformed_contents = [
        "",
        " \n",
        valid_json[:-20],
        valid_json + valid_json,
        f"[{valid_json}]",
        "null",
        '{"gallery": "x"}',
        '{"scrap_date": "soon"}',
    ]
    directory = (
        f"run{index % 3}/{rng.choice(['2020', 'Used', 'a b+ё%41'])}/price_{index % 5}"
    )
    return {
        "file_path": f"scrapped_data/site_a/json/{directory}/{index}.json",
        "content": _choose_with_edge_cases(rng, serializations, malformed_contents),
        "landed_at": landed_at,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    cards = [_random_card(rng, index) for index in range(1_500)]
    attempts = [
        make_attempt(
            _random_skewed_key(rng, 260),
            url=_choose_with_edge_cases(
                rng, [ORIGIN_A], [ORIGIN_A, ORIGIN_A, f"{ORIGIN_A}/?x"]
            ),
            process_log_id=rng.choice([1, 7, 8]),
            attempted_at=_random_timestamp(rng, days=7),
            parse_status=_choose_with_edge_cases(
                rng, ["ok"], ["empty", "error", "OK", None]
            ),
            title=_choose_with_edge_cases(rng, TITLES, BAD_TITLES),
            price_primary=_choose_with_edge_cases(rng, PRICES, BAD_PRICES),
        )
        for _ in range(400)
    ]
    last_visit_times = [
        None,
        ago(hours=24, seconds=3_599),
        ago(hours=25),
        ago(hours=-1),
        ago(days=3),
        ago(days=3, seconds=60),
    ]
    return {
        "cards": cards + rng.choices(cards, k=100),
        "card_files": [_random_card_file(rng, index) for index in range(300)],
        "search_pages": [_random_search_page(rng, page_id) for page_id in range(150)],
        "advert_pages": [
            _randomize_fetch(
                rng,
                make_stored_page(
                    page_id,
                    ORIGIN_A + _random_card_url(rng),
                    make_site_a_html(price=price),
                ),
            )
            for page_id, price in enumerate(
                _choose_with_edge_cases(rng, PRICES, BAD_PRICES[1:]) for _ in range(600)
            )
        ],
        "site_b_pages": [
            _randomize_fetch(
                rng,
                make_stored_page(
                    page_id,
                    f"{ORIGIN_B}/avrona/{_random_skewed_key(rng, 400)}",
                    make_site_b_html(place=location),
                ),
            )
            for page_id, location in enumerate(rng.choices(EDGE_CASE_TEXTS[1:], k=500))
        ],
        "site_b_cards": [_random_site_b_card(rng) for _ in range(300)],
        "ads": [
            _random_advert(rng, ads_id, [0, 2, 2, 2, 1, -1])
            | {"change_status_date": rng.choice(last_visit_times)}
            for ads_id in range(1, 240)
        ],
        "ads_archive": [
            {
                "row_id": row_id,
                **_random_advert(
                    rng, _random_skewed_key(rng, 300), [2, 2, 2, 2, 2, 1, -1]
                ),
            }
            for row_id in range(1, 1_500)
        ],
        "ad_groups": [
            {
                "ad_group_id": group_id,
                "price_min": rng.choice([0, 10_000, 20_000]),
                "page_size": 100,
                "year": rng.choice([2020, 2021]),
                "page_num": rng.randint(1, 9),
                "process_log_id": rng.choice([1, 2, 99]),
                "insert_date": _random_timestamp(rng),
            }
            for group_id in (*range(1, 40), *range(50, 62))
        ],
        "scrape_attempts": attempts + rng.choices(attempts, k=40),
        "process_log": [
            {
                "process_log_id": run_id,
                "process_desc": "scraper",
                "start_date": ago(days=9),
                "end_date": end_date,
            }
            for run_id, end_date in enumerate(
                [None, ago(days=9, seconds=-1.5), ago(days=8), None, ago(days=10)],
                start=1,
            )
        ],
    }
