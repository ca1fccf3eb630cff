"""Score an HTML element as content or boilerplate from its id, class and role names.

A name made up only of boilerplate terms, such as `ad-slot`, gets a large penalty. A name that also contains an unknown
word, such as `side-effects` or `share-price`, is more likely to describe a topic and gets a small penalty.
"""

import re
from dataclasses import dataclass

# Keywords for reader comments, keywords that almost always indicate boilerplate, and keywords that topics also use.
_COMMENT_WORDS = set(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert adverts advertisement advertising alertdialog aside banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu menubar
    modal nav navbar navigation newsletter overlay pager pagination popup promo sidebar signup sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_AMBIGUOUS_WORDS = set(
    "alert discussion foot notice recommended related search share sharing side social trending".split()
)
# Each entry is (keywords, weight if the name has only known words, weight if it also has an unknown word).
_KEYWORD_WEIGHTS = (
    (_COMMENT_WORDS, -6, -3),
    (_BOILERPLATE_WORDS, -6, -2),
    (_AMBIGUOUS_WORDS, -3, -1),
)

# Keywords for a single article, for main content in general, and for layout or containers.
_ARTICLE_WORDS = set("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | set("body content main text".split())
_LAYOUT_WORDS = set(
    """area articles bar block bottom box button buttons col column container form global holder icons inner item items
    left link links list media mobile module outer page panel posts primary right row secondary section site slot
    stories thread title tools top unit wrap wrapper""".split()
)
_KNOWN_WORDS = (
    _COMMENT_WORDS
    | _BOILERPLATE_WORDS
    | _AMBIGUOUS_WORDS
    | _CONTENT_WORDS
    | _LAYOUT_WORDS
)
# Prefixes of class names that describe a layout or a topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = set("category has no tag with without".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True)
class NameFeatures:
    """The lowest `weight` of an element's names, and whether an unpenalized name indicates content or an article."""

    weight: int
    names_text: bool
    names_story: bool


def classify_names(names: str, in_article: bool) -> NameFeatures:
    """Classify an element's whitespace-separated names. An article's own header is not treated as boilerplate."""
    weight, unpenalized_words = 0, set()
    for name in names.split():
        words = [word.lower() for word in _WORD_PATTERN.findall(name)]
        if in_article or not _ARTICLE_WORDS.isdisjoint(words):
            words = [word for word in words if word != "header"]
        if _QUALIFIERS.isdisjoint(words[:-1]):
            name_weight = _name_weight(words)
            weight = min(weight, name_weight)
            unpenalized_words.update(() if name_weight else words)
    return NameFeatures(
        weight,
        not unpenalized_words.isdisjoint(_CONTENT_WORDS),
        not unpenalized_words.isdisjoint(_ARTICLE_WORDS),
    )


def _name_weight(words: list[str]) -> int:
    """Return a name's weight. Names like `content-sidebar-wrap` also cover content, so they get the smaller penalty."""
    is_generic = _KNOWN_WORDS.issuperset(words) and words[:1] != ["content"]
    weights = (
        generic_weight if is_generic else mixed_weight
        for keywords, generic_weight, mixed_weight in _KEYWORD_WEIGHTS
        if not keywords.isdisjoint(words)
    )
    return min(weights, default=0)
