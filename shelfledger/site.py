"""Site-specific configuration: URL patterns, HTML selectors and label text."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from shelfledger.functions.markup import Selector


@dataclass(frozen=True)
class SiteProfile:
    """Parsing configuration for one site. Markup changes only require updating this profile."""

    # Product page URLs are prefix + article ID + suffix. Any other URL is a listing page.
    url_prefix: str = "https://shop.example/productpage."
    url_suffix: str = ".html"

    # Listing page selectors.
    listing: Selector = Selector("ul", "products-listing small")
    tile: Selector = Selector("article", "hm-product-item")
    tile_name: Selector = Selector("a", "link")
    tile_price: Selector = Selector("span", "price regular")
    tile_sale_price: Selector = Selector("span", "price sale")

    # Product page selectors.
    headline: Selector = Selector("h1", "primary product-item-headline")
    price: Selector = Selector("span", "price-value")
    swatch: Selector = Selector("a", "filter-option miniature")
    active_swatch: Selector = Selector("a", "filter-option miniature active")
    block: Selector = Selector("div", "pdp-description-list-item")

    # HTML attributes of tiles and swatches.
    article_attribute: str = "data-articlecode"
    category_attribute: str = "data-category"
    color_attribute: str = "data-color"

    # Mapping of raw column name to description block label, followed by known labels to ignore.
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "fit": "Fit",
            "composition": "Composition",
            "product_id": "Art. No.",
            "product_safety": "Product safety",
            "size": "Size",
        }
    )
    ignored_labels: Sequence[str] = ("More sustainable materials",)

    # Garment section prefixes to strip from composition lines, applied in this order.
    section_labels: Sequence[str] = (
        "Pocket lining: ",
        "Shell: ",
        "Lining: ",
        "Pocket: ",
    )

    # Material column -> (name on the page, positions to search in the comma-separated composition).
    materials: Mapping[str, tuple[str, Sequence[int]]] = field(
        default_factory=lambda: {
            "cotton": ("Cotton", (0, 1)),
            "polyester": ("Polyester", (0, 1)),
            "spandex": ("Spandex", (0, 1, 2)),
            "elasterell": ("Elasterell", (1,)),
        }
    )

    # Flags for more complete parsing. Disabled by default so new runs stay comparable with historical runs.
    search_all_slots: bool = False
    read_full_prices: bool = False

    @classmethod
    def from_json(cls, text: str) -> "SiteProfile":
        """Build a profile from a JSON object of field overrides. Selectors are given as ``[tag, class]``."""
        selector_fields = {f.name for f in fields(cls) if f.type is Selector}
        overrides = json.loads(text).items()
        return cls(
            **{
                name: Selector(*value) if name in selector_fields else value
                for name, value in overrides
            }
        )


DEFAULT_SITE = SiteProfile()
