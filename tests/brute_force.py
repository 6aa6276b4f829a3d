"""Brute-force reference implementations of the page jobs on a full DOM tree, used to verify the Spark jobs."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from itertools import zip_longest

from tests.helpers import stored_rows
from tests.odd_tables import product_url


@dataclass
class Node:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def all(self, tag: str, css_class: str = "") -> list["Node"]:
        def has_class(node: Node) -> bool:
            classes = node.attributes.get("class", "").split()
            return (
                not css_class or css_class in classes or css_class == " ".join(classes)
            )

        return [
            node
            for node in self.walk()
            if isinstance(node, Node) and node.tag == tag and has_class(node)
        ]

    def first_text(self, tag: str, css_class: str) -> str | None:
        return next((node.text for node in self.all(tag, css_class)), None)

    @property
    def text(self) -> str:
        def collapse_whitespace(text: str) -> str:
            return (
                ("\n" if "\n" in text else " ")
                if re.fullmatch(r"[ \t\n\f\r]+", text)
                else text
            )

        return "".join(
            collapse_whitespace(node) for node in self.walk() if isinstance(node, str)
        )


class TreeBuilder(HTMLParser):
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.path = [Node()]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]
        self.handle_comment("")

    def handle_comment(self, data):
        self.path[-1].children.append(Node())

    def handle_data(self, data):
        siblings = self.path[-1].children
        if self.path[-1].tag not in ("script", "style"):
            siblings.append(
                siblings.pop() + data
                if siblings and isinstance(siblings[-1], str)
                else data
            )


def parse_html_tree(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    # Any unparsed input is either text or a tag or comment truncated at the end of the page. Flush only text.
    if not re.match(r"<[a-zA-Z/!]", builder.rawdata):
        builder.close()
    return builder.path[0]


class ReferenceCrawl:
    """The parsed pages of a data directory, keyed by run and URL, and the expected rows for each job."""

    def __init__(self, data_dir: str):
        fetches = sorted(
            stored_rows(data_dir, "crawl_pages"),
            key=lambda row: (row["fetched_at"], row["fetch_id"]),
        )
        usable_fetches = [
            row
            for row in fetches
            if row["http_status"] == 200 and row["html"] is not None
        ]
        self.requested = {(row["scrapy_time"], row["url"]) for row in fetches}
        self.pages = {
            (row["scrapy_time"], row["url"]): parse_html_tree(row["html"])
            for row in usable_fetches
        }
        self.products = {
            key: page
            for key, page in self.pages.items()
            if parse_article_id(key[1]) is not None
        }
        self.containers = {
            key: container
            for key, page in self.pages.items()
            if key not in self.products
            for container in page.all("ul", "products-listing small")[:1]
        }

    def html_select(self):
        for key, page in self.pages.items():
            for tag, css_class in (
                ("span", "price-value"),
                ("a", "filter-option miniature"),
            ):
                for pos, node in enumerate(page.all(tag, css_class)):
                    yield *key, tag, pos, node.text, node.attributes.get(
                        "data-articlecode"
                    )

    def listing_extract(self):
        for key, container in self.containers.items():
            tiles = [
                extract_tile_fields(tile)
                for tile in container.all("article", "hm-product-item")
            ]
            names = [node.text for node in container.all("a", "link")]
            prices = [node.text for node in container.all("span", "price regular")]
            for pos, (name, tile, price) in enumerate(
                zip_longest(names, tiles, prices)
            ):
                yield *key, pos, name, *(tile or (None, None)), price

    def listing_extract_by_tile(self):
        for key, container in self.containers.items():
            for pos, tile in enumerate(container.all("article", "hm-product-item")):
                prices = tile.first_text("span", "price regular"), tile.first_text(
                    "span", "price sale"
                )
                yield *key, pos, tile.first_text("a", "link"), *extract_tile_fields(
                    tile
                ), *prices

    def variant_extract(self):
        for (run, url), page in self.products.items():
            for pos, swatch in enumerate(swatches(page)):
                yield run, parse_article_id(url), pos, *swatch

    def header_extract(self):
        for key, page in self.products.items():
            yield *key, *header(page)

    def attribute_extract(self):
        for key, page in self.products.items():
            for block in blocks(page):
                yield *key, *block

    def variant_expand(self):
        for run, url, pos, _, seed_id, _, _ in self.listing_extract():
            for swatch_pos, (variant_id, _) in enumerate(
                self._swatches_of(run, seed_id)
            ):
                if variant_id is not None:
                    variant_url = product_url(variant_id)
                    yield run, url, pos, seed_id, swatch_pos, variant_id, variant_url, (
                        run,
                        variant_url,
                    ) in self.pages

    def page_rejects(self):
        listing_keys = {
            key for key in self.requested if parse_article_id(key[1]) is None
        }
        seed_keys = {
            (row[0], product_url(row[4]))
            for row in self.listing_extract()
            if row[4] is not None
        }
        variant_keys = {(row[0], row[6]) for row in self.variant_expand()}
        for key in listing_keys | seed_keys | variant_keys:
            if key not in self.pages:
                yield *key, "missing_page"
            elif key in listing_keys and key not in self.containers:
                yield *key, "no_container"
            elif key in variant_keys and find_missing_fields(self.pages[key]):
                yield *key, f"no_{find_missing_fields(self.pages[key])[0]}"

    def stamp_run(self):
        for (run, url), page in self.products.items():
            for line_no, line in enumerate(extract_attribute_lines(page)):
                yield run, parse_article_id(url), *header(page)[2:], line_no, *line

    def color_join(self):
        for run, seed_id, _, variant_id in {
            (row[0], *row[3:6]) for row in self.variant_expand()
        }:
            for line_no, line, color in self._visit(run, seed_id, variant_id):
                yield run, seed_id, variant_id, line_no, line[2], color

    def collect_details(self):
        for run, _, _, seed_id, _, variant_id, url, _ in self.variant_expand():
            for _, line, color in self._visit(run, seed_id, variant_id):
                id_parts = (
                    (None, None) if line[2] is None else (line[2][:-3], line[2][-3:])
                )
                yield *line, *id_parts, *header(self.pages[run, url])[2:], color, run

    def selector_health(self):
        for run in {run for run, _ in self.products}:
            pages = [page for key, page in self.products.items() if key[0] == run]
            missing_by_page = [
                find_missing_fields(page) + ([] if swatches(page) else ["swatches"])
                for page in pages
            ]
            for name in (
                "headline",
                "price",
                "swatches",
                "composition",
                "article_number",
            ):
                n_found = sum(name not in missing for missing in missing_by_page)
                yield run, name, len(pages), n_found, n_found / len(pages)

    def price_parse_audit(self):
        for run, url, _, text, _, token in self.header_extract():
            token_price = first_match(
                r"\A[+-]?[0-9]*\.?[0-9]+\Z", token and token.replace("$", "")
            )
            text_price = first_match(r"[0-9][0-9,]*(\.[0-9]+)?", text)
            parsed_prices = token_price and float(token_price), text_price and float(
                text_price.replace(",", "")
            )
            if parsed_prices[0] != parsed_prices[1]:
                yield run, url, text, *parsed_prices

    def _swatches_of(self, run: str, article_id: str | None) -> list[tuple]:
        return (
            []
            if article_id is None
            else swatches(self.pages.get((run, product_url(article_id)), Node()))
        )

    def _visit(self, run: str, seed_id: str, variant_id: str):
        seed_swatches = [
            swatch
            for swatch in self._swatches_of(run, seed_id)
            if swatch[0] is not None
        ]
        for line_no, line in enumerate(
            extract_attribute_lines(
                self.pages.get((run, product_url(variant_id)), Node())
            )
        ):
            for color in [
                color for article_id, color in seed_swatches if article_id == line[2]
            ] or [None]:
                yield line_no, line, color


@cache
def crawl_of(data_dir: str) -> ReferenceCrawl:
    return ReferenceCrawl(data_dir)


def parse_article_id(url: str) -> str | None:
    match = re.fullmatch(r"https://shop\.example/productpage\.(.*)\.html", url)
    return match and match[1]


def first_match(pattern: str, text: str | None) -> str | None:
    match = re.search(pattern, text or "")
    return match and match[0]


def extract_tile_fields(tile: Node) -> tuple:
    return tile.attributes.get("data-articlecode"), tile.attributes.get("data-category")


def swatches(page: Node) -> list[tuple]:
    return [
        (node.attributes.get("data-articlecode"), node.attributes.get("data-color"))
        for css_class in ("filter-option miniature", "filter-option miniature active")
        for node in page.all("a", css_class)
    ]


def header(page: Node) -> tuple:
    name = page.first_text("h1", "primary product-item-headline")
    price = page.first_text("span", "price-value")
    return (
        name,
        price,
        first_match(r"\w+ ?\w+ ?\w+", name),
        first_match(r"\S[0-9]+\.?[0-9]+", price),
    )


def blocks(page: Node) -> list[tuple]:
    block_lines = [
        re.findall(r"[^\n]+", node.text)
        for node in page.all("div", "pdp-description-list-item")
    ]
    return [
        (pos, lines[0], lines[1:]) for pos, lines in enumerate(block_lines) if lines
    ]


def find_missing_fields(page: Node) -> list[str]:
    labels = {label: label for _, label, _ in blocks(page)}
    field_values = (
        *header(page)[:2],
        labels.get("Composition"),
        labels.get("Art. No."),
    )
    return [
        name
        for name, value in zip(
            ("headline", "price", "composition", "article_number"), field_values
        )
        if value is None
    ]


def extract_attribute_lines(page: Node) -> list[list]:
    if find_missing_fields(page):
        return []
    values_by_label = {label: values for _, label, values in reversed(blocks(page))}
    for prefix in ("Pocket lining: ", "Shell: ", "Lining: ", "Pocket: "):
        values_by_label["Composition"] = [
            value.replace(prefix, "") for value in values_by_label["Composition"]
        ]
    columns = [
        values_by_label.get(label) or [None]
        for label in ("Fit", "Composition", "Art. No.", "Product safety", "Size")
    ]
    return [
        [values[: line_no + 1][-1] for values in columns]
        for line_no in range(max(map(len, values_by_label.values())))
    ]
