"""Map the shop's free-text colour names to colour families."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    lit,
    lower,
    split,
    str_to_map,
    transform,
    try_element_at,
    when,
)

# Common apparel colour keywords, grouped by family.
COLOR_FAMILY_KEYWORDS = {
    "black": "black ebony jet onyx",
    "white": "white chalk cream creme crème ecru écru ivory",
    "gray": "gray grey anthracite ash charcoal graphite silver slate",
    "beige": "beige camel greige grège khaki oat sand stone taupe",
    "brown": "brown chocolate clay cognac mocha rust tan tobacco",
    "blue": "blue azure cobalt indigo navy turquoise",
    "green": "green emerald mint moss olive sage teal",
    "yellow": "yellow gold lemon mustard ochre",
    "orange": "orange apricot coral peach terracotta",
    "red": "red burgundy crimson maroon scarlet wine",
    "pink": "pink blush fuchsia rose",
    "purple": "purple lavender lilac mauve plum violet",
}


def color_family(color: Column) -> Column:
    """Return the family of the first colour keyword in a name, e.g. ``blue`` for ``dark_navy_white_stripe``.

    Names without a colour keyword map to ``other``, and nulls map to ``unknown``.
    """
    keyword_pairs = [
        (word, family)
        for family, words in COLOR_FAMILY_KEYWORDS.items()
        for word in words.split()
    ]
    family_by_keyword = str_to_map(
        lit(",".join(f"{word}:{family}" for word, family in keyword_pairs))
    )
    matched_families = transform(
        split(lower(color), r"\P{L}+"),
        lambda word: try_element_at(family_by_keyword, word),
    )
    return coalesce(
        get(array_compact(matched_families), 0),
        when(color.isNull(), "unknown"),
        lit("other"),
    )
