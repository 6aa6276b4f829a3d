"""Synthetic test shop with hand-computed expected rows: one style in three colours, two of them listed."""

from datetime import datetime

from tests.odd_tables import product_url

LISTING_URL = "https://shop.example/list/0.html"
LISTING_HTML = """
<ul class="products-listing small">
  <li><article class="hm-product-item" data-articlecode="0100001001" data-category="men_jeans_slim">
    <a class="item-link">photo</a><a class="link">Slim Tapered Cropped Jeans</a>
    <span class="price regular">$19.99</span>
  </article></li>
  <li><article class="hm-product-item" data-articlecode="0100001002" data-category="men_jeans_slim">
    <a class="item-link">photo</a><a class="link">Slim Jeans</a>
    <span class="price regular">$ 24.99</span>
  </article></li>
</ul>
<a class="link">Outside the list</a>
"""
COLORS = {
    "0100001001": "Black/washed out",
    "0100001002": "Denim blue",
    "0100001003": "White",
}
HEADERS = {
    "0100001001": ("Slim Tapered Cropped Jeans", "$19.99"),
    "0100001002": ("Slim Jeans", "$ 24.99"),
    "0100001003": ("Loose Délavé Jeans", "$39.99"),
}
BLOCKS = {
    "0100001001": [
        ["Size", "The model is 189cm/6'2&quot; and wears a size 32/32"],
        ["Fit", "Slim fit"],
        [
            "Composition",
            "Shell: Cotton 98%, Spandex 2%",
            "Pocket lining: Polyester 65%, Cotton 35%",
        ],
    ],
    "0100001002": [
        ["Fit", "Slim fit"],
        ["Composition", "Cotton 90%, Elasterell-P 8%, Spandex 2%"],
        ["More sustainable materials", "Recycled cotton 20%", "Organic cotton 10%"],
    ],
    "0100001003": [
        ["Fit", "Regular/Loose fit"],
        ["Composition", "Lyocell 50%, Polyester 30%, Cotton 20%"],
        ["Product safety", "Keep away from fire"],
    ],
}
EXPECTED_CLEAN_ROWS = [
    (
        "001",
        "slim_tapered_cropped",
        "black_washed_out",
        "slim_fit",
        19.99,
        "189",
        "32/32",
        98.0,
        65.0,
        2.0,
        0.0,
    ),
    (
        "002",
        "slim_jeans",
        "denim_blue",
        "slim_fit",
        24.99,
        None,
        None,
        90.0,
        0.0,
        2.0,
        8.0,
    ),
    (
        "003",
        "loose_délavé_jeans",
        "white",
        "regular_loose_fit",
        39.99,
        None,
        None,
        0.0,
        30.0,
        0.0,
        0.0,
    ),
]


def render_product_page(product_id: str) -> str:
    name, price = HEADERS[product_id]
    parts = [
        f'<h1 class="primary product-item-headline"> {name} </h1>',
        f'<span class="price-value"> {price} </span>',
    ]
    for variant_id, color in COLORS.items():
        classes = (
            "filter-option miniature active"
            if variant_id == product_id
            else "filter-option miniature"
        )
        parts.append(
            f'<a class="{classes}" data-articlecode="{variant_id}" data-color="{color}"></a>'
        )
    for label, *values in [*BLOCKS[product_id], ["Art. No.", product_id]]:
        lines = [f"  <dt>{label}</dt>", *(f"  <dd>{value}</dd>" for value in values)]
        parts += ['<div class="pdp-description-list-item">', *lines, "</div>"]
    return "\n".join(parts)


def fetches(run_timestamp: str) -> list[dict]:
    """Return one successful fetch record for each of the four pages."""
    html_by_url = {
        LISTING_URL: LISTING_HTML,
        **{
            product_url(product_id): render_product_page(product_id)
            for product_id in COLORS
        },
    }
    common_fields = {
        "scrapy_time": run_timestamp,
        "http_status": 200,
        "fetched_at": datetime.fromisoformat(run_timestamp),
    }
    first_id = datetime.fromisoformat(run_timestamp).toordinal() * 10
    return [
        {"fetch_id": fetch_id, "url": url, "html": html, **common_fields}
        for fetch_id, (url, html) in enumerate(html_by_url.items(), first_id)
    ]


def make_run_event(run_timestamp: str, outcome: str = "finished") -> tuple:
    return run_timestamp, outcome, datetime.fromisoformat(run_timestamp)


def expected_history_rows(run_timestamp: str) -> list[tuple]:
    """Return the history rows the job should write for a run."""
    return [
        (f"0100001{row[0]}", "0100001", *row, datetime.fromisoformat(run_timestamp))
        for row in EXPECTED_CLEAN_ROWS
    ]
