"""Small random test tables with nulls, duplicates, ties and malformed text. All data is synthetic."""

import random
from datetime import datetime, timedelta

IDS = [
    "0100001001",
    "0100001002",
    "0100001003",
    "0100002001",
    "0100002002",
    "0100003001",
    "0100004001",
]
EDGE_CASE_IDS = ["", "07", " 0100001001", "01000é1001", "～001", "\U0001f456001"]
TIMES = [
    datetime(2024, 11, 3, 8, 30),
    datetime(2024, 11, 3, 9, 30),
    datetime(2024, 12, 29, 23, 59, 59, 500_000),
    datetime(2024, 12, 30),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 21, 6),
    datetime(2025, 5, 5, 6),
    datetime(2025, 5, 7, 6),
    datetime(2025, 7, 1, 6),
]
RUN_TIMESTAMPS = [
    "2024-11-03 09:30",
    "2025-03-09 02:30",
    "2025-03-09 02:30:00",
    "2025-01-06 06:00",
    "2025-07-01 06:00",
]
INVALID_RUN_TIMESTAMPS = [
    "2025-03-09 0",
    "",
    "2025-02-30 06:00",
    "2025-03-09 24:00",
    "2025-3-9 02:30",
    "2025-03-09",
]
NAMES = [
    "Slim Jeans",
    "SLIM JEANS",
    " Délavé/Wide  Jeans",
    "Basic Slim Tie-waist",
    "XL",
    "デニム 501",
    "",
    None,
]
COLORS = ["Black", "black", "Dark blue/white", " Écru ", "Mist", "", None]
FITS = ["Slim fit", "Regular/Loose fit", "slim fit", "", None]
PRICES = [
    "$24.99",
    "$ 9.99",
    "$\xa019.99",
    "$1,249.99",
    "$5",
    "€19.99",
    ".99",
    "-20",
    " +7 ",
    "1e3",
    "NaN",
    "",
    None,
]
SIZES = [
    "187cm, size 31/32",
    "1840cm and 33/34/R",
    "73.5cm",
    "187 CM",
    "٣٣٣cm",
    "",
    None,
]
SAFETY_WARNINGS = [
    'Say "no", twice',
    "back\\slash\\",
    "two\nlines\r\n",
    " padded ",
    "",
    None,
]
COMPOSITIONS = [
    "Cotton 100%",
    "Shell: Cotton 97.5%, Spandex 2.5%",
    "Pocket lining: Polyester 65%, Cotton 35%",
    " TRIM : Cotton 88%, Elasterell-P 9%, Spandex 3%, note: 4",
    "Elasterell-P 60%, Lyocell 20%, Cotton 20%",
    "cotton 90%,, 10 % Polyester,",
    "Cotton, Cotton 50%",
    "Polyester 99999999999%",
    "ShPocket lining: ell: Cotton 1%",
    "",
]
LABELS = [
    "Fit",
    "Composition",
    "Composition",
    "Art. No.",
    "Art. No.",
    "Product safety",
    "Size",
    "FIT",
    "Care",
]
HTML_NOISE = [
    "",
    "\n  ",
    "<p>unclosed",
    "</em></div>",
    "<br>",
    '<!-- <span class="price-value">$0.01</span> -->',
    "<script>s = '<h1 class=\"primary product-item-headline\">Decoy</h1>'</script>",
]


def product_url(product_id: str) -> str:
    return f"https://shop.example/productpage.{product_id}.html"


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = IDS * 2 + EDGE_CASE_IDS
    timestamps = RUN_TIMESTAMPS * 6 + INVALID_RUN_TIMESTAMPS

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        return rows

    def make_history_row() -> tuple:
        product_id = choice(product_ids)
        style_id = choice([product_id[:-3]] * 9 + ["0100002"])
        text_fields = (
            choice(["slim_jeans", "wide_jeans", "", None]),
            choice(COLORS),
            choice(["slim_fit"] * 4 + FITS),
        )
        price = choice([19.99, 19.99, 24.99, 29.99, 0.99, 0.0, -20.0, None])
        composition = choice(
            [
                (0, 0, 0, 0),
                (100, 0, 0, 0),
                (100, 0, 0, 0),
                (98, 65, 2, 0),
                (88.5, 0, 3, 9),
            ]
        )
        sizes = choice(["187", None]), choice(["31/32", None])
        return (
            product_id,
            style_id,
            product_id[-3:],
            *text_fields,
            price,
            *sizes,
            *composition,
            choice(TIMES[len(product_id) % 3 :]),
        )

    def make_raw_row() -> tuple:
        product_id = choice([*product_ids, None])
        id_parts = (
            (choice([product_id[:-3]] * 9 + [None]), product_id[-3:])
            if product_id is not None
            else (None, None)
        )
        attributes = (
            choice(FITS),
            choice([*COMPOSITIONS, None]),
            product_id,
            choice(SAFETY_WARNINGS),
            choice(SIZES),
        )
        return (
            *attributes,
            *id_parts,
            choice(NAMES),
            choice(PRICES),
            choice(COLORS),
            choice(timestamps),
        )

    def sample_values(label: str) -> list[str]:
        pool = {
            "Composition": COMPOSITIONS,
            "Art. No.": product_ids,
            "Size": SIZES[:-1],
        }.get(label, FITS[:-1])
        return rng.choices(pool, k=choice([0, 1, 1, 1, 2, 3]))

    def render_element(
        tag: str, css_class: str, inner_html: str | None, **data_attrs: str | None
    ) -> str:
        attributes = "".join(
            f' data-{name}="{value}"'
            for name, value in data_attrs.items()
            if value is not None
        )
        opening_tag = choice([tag] * 5 + [tag.upper()])
        return (
            ""
            if inner_html is None
            else f"<{opening_tag} title='a > b' class=\"{css_class}\"{attributes}>{inner_html}</{tag}>"
        )

    def make_listing_page() -> str:
        tiles = (
            render_element(
                "article",
                choice(["hm-product-item", "hm-product-item featured"]),
                render_element("a", "link", choice(NAMES))
                + render_element(
                    "span", choice(["price sale", "regular price"]), choice(PRICES)
                )
                + render_element("span", "price regular", choice(PRICES)),
                articlecode=choice([*product_ids, None]),
                category=choice(["men_jeans", None]),
            )
            for _ in range(rng.randrange(9))
        )
        return render_element(
            "ul",
            choice(["products-listing small"] * 5 + ["products-listing"]),
            choice(HTML_NOISE).join(tiles),
        )

    def make_product_page(product_id: str) -> str:
        swatch_classes = ["filter-option miniature"] * 4 + [
            "filter-option miniature active",
            "miniature filter-option",
        ]
        blocks = [[label, *sample_values(label)] for label in rng.sample(LABELS, 4)]
        blocks += [
            ["Composition", choice(COMPOSITIONS)],
            choice([["Art. No.", product_id]] * 4 + [[]]),
        ]
        rng.shuffle(blocks)
        parts = [
            render_element("h1", "primary product-item-headline", choice(NAMES)),
            render_element(
                "span", choice(["price-value", "price-value former"]), choice(PRICES)
            ),
            *(
                render_element(
                    "a",
                    choice(swatch_classes),
                    "",
                    articlecode=choice([*product_ids, None]),
                    color=choice(COLORS),
                )
                for _ in range(rng.randrange(6))
            ),
            *(
                render_element(
                    "div",
                    "pdp-description-list-item",
                    "".join(f"\n  <dd>{line}</dd>" for line in lines),
                )
                for lines in blocks
            ),
        ]
        return choice(HTML_NOISE).join(parts)

    def maybe_truncate_or_null(html: str) -> str | None:
        return choice([html] * 10 + [html[: rng.randint(0, len(html))], None])

    def make_fetch_row(fetch_id: int) -> tuple:
        product_id = choice([*IDS, *EDGE_CASE_IDS, None, None, None])
        url = (
            f"https://shop.example/list/{rng.randrange(3)}"
            if product_id is None
            else product_url(product_id)
        )
        html = maybe_truncate_or_null(
            make_listing_page() if product_id is None else make_product_page(product_id)
        )
        fetched_at = datetime(2025, 3, 9, 1, 50) + timedelta(
            minutes=5 * rng.randrange(6)
        )
        return (
            fetch_id,
            url,
            html,
            choice([*RUN_TIMESTAMPS, "", "2025-03-09 0"]),
            choice([200] * 9 + [403, 429, None]),
            fetched_at,
        )

    def make_web_page() -> str | None:
        parts = [
            "<h1>A &amp; <b>B</h1>",
            '<ul><li><a href="/a?x=1&amp;y=2">a<li><a>b</ul>',
            '<div class="ad top">Buy',
        ]
        return maybe_truncate_or_null("".join(rng.choices(parts + HTML_NOISE, k=6)))

    listing_url = "https://shop.example/list/0"
    linked_ids = [*product_ids, None]
    categories = ["men_jeans", "Men_Jeans", None]
    run_events = [
        (timestamp, "finished", TIMES[-1])
        for timestamp in [*RUN_TIMESTAMPS[:4], "", "2025-08-01 06:00"]
    ]
    return {
        "crawl_runs": add_duplicates(
            [
                *run_events,
                (RUN_TIMESTAMPS[4], "aborted", TIMES[-1]),
                (RUN_TIMESTAMPS[4], "Finished", TIMES[-1]),
            ]
        ),
        "crawl_pages": add_duplicates(
            [make_fetch_row(fetch_id) for fetch_id in range(300)]
        ),
        "pages": [(page_id, None, make_web_page()) for page_id in range(40)],
        "listing_tiles": add_duplicates(
            [
                (
                    listing_url,
                    pos,
                    choice(NAMES),
                    choice(linked_ids),
                    choice(categories),
                    choice(PRICES),
                    choice(timestamps),
                )
                for pos in range(60)
            ]
        ),
        "swatch_links": add_duplicates(
            [
                (
                    choice(product_ids),
                    pos,
                    choice(linked_ids),
                    choice(COLORS),
                    choice(timestamps),
                )
                for pos in range(90)
            ]
        ),
        "attribute_blocks": add_duplicates(
            [
                (
                    product_url(choice(IDS)),
                    pos,
                    label,
                    sample_values(label),
                    choice(timestamps),
                )
                for pos, label in enumerate(rng.choices(LABELS, k=250))
            ]
        ),
        "raw_details": [
            (row_id, *row)
            for row_id, row in enumerate(
                add_duplicates([make_raw_row() for _ in range(200)])
            )
        ],
        "catalog_history": add_duplicates([make_history_row() for _ in range(150)]),
        "rival_history": add_duplicates(
            [(choice(["north.example", ""]), *make_history_row()) for _ in range(150)]
        ),
    }
