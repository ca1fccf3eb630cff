"""Main content extraction from web pages by DOM tree scoring.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors, decaying at each level.
A container's score is discounted by its link density. The top-scoring container is selected, along with any siblings
that have a comparable score or look like prose.

Each element has a *weight* derived from its tag, names and content. Each unit below zero halves the scores inside the
element. At `DROPPED_WEIGHT` it is excluded from the enclosing article, and at `FURNITURE_WEIGHT` it is boilerplate and
scores zero. If no article is found, the page is rescored with names only reducing scores instead of zeroing them.
Text is never removed from the middle of a paragraph.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from embergrid.llm.element_names import classify_names
from embergrid.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page
from embergrid.llm.words import slice_batches
from embergrid.runtime import repartition_if_small

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MENU_LINK_DENSITY = 0.5
SHORT_PARAGRAPH_LENGTH = 25
PROSE_LENGTH = 80
DROPPED_WEIGHT, FURNITURE_WEIGHT = -2, -3
# Score multipliers for an <article> tag, an article-like name, and containing the lead text after the title.
ARTICLE_FACTOR = 4
NAME_FACTOR = 1.5
LEAD_FACTOR = 3

# Tags for boilerplate, for quotations, and for elements that are part of the body text rather than containers of it.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_QUOTE_TAGS = {"blockquote", "figure"}
_NESTED_CONTENT_TAGS = (
    PARAGRAPH_TAGS | _QUOTE_TAGS | {"dl", "header", "hgroup", "ol", "ul"}
)
_TABLE_PART_TAGS = {"td", "th", "tr"}
_LEAF_TAGS = PARAGRAPH_TAGS | _TABLE_PART_TAGS
_TAG_WEIGHTS = dict.fromkeys(_BOILERPLATE_TAGS, -6) | dict.fromkeys(
    [*_QUOTE_TAGS, "p", "pre", "section", "table"], 1
)
_TAG_WEIGHTS |= {"article": 2}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Requires no shuffle. Null, empty and boilerplate-only pages produce empty text. Pages are parsed in full regardless
    of length or depth, and ties go to the first container. Every input row produces one output row, including
    duplicates and rows with nulls. Other columns are ignored regardless of name, and empty input gives empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            articles = pa.array(
                map(main_text, batch["text"].to_pylist()), batch["text"].type
            )
            yield batch.drop_columns("text").append_column("text", articles)

    html_df = repartition_if_small(
        pages.selectExpr("page_id", "url", "coalesce(html, '') AS text")
    )
    return html_df.mapInArrow(extract_batches, html_df.schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return a page's article, one block per line in page order, with entities decoded and whitespace collapsed."""
    page = WeightedPage(html)
    blocks = ScoredTree(page).article()
    if (
        len(blocks) < 2
        and sum(map(len, blocks)) < PROSE_LENGTH
        and not page.declares_article()
    ):
        fallback_blocks = ScoredTree(page, trusts_names=False).article()
        # A single block inside boilerplate is an ad or a notice, not an article with a misleading name.
        blocks = fallback_blocks if len(fallback_blocks) > 1 else blocks
    return "\n".join(blocks)


@dataclass(frozen=True)
class _Paragraph:
    """Text in the block-level element `owner`. `holder` is either `owner` or an inline element wrapping all of it."""

    owner: int
    holder: int
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        n_commas = sum(map(self.text.count, ",，、،"))
        base_score = min(len(self.text) / SHORT_PARAGRAPH_LENGTH, 1) * (
            1 + n_commas + min(len(self.text) / 100, 3)
        )
        return base_score * (1 - self.link_chars / len(self.text))


class WeightedPage:
    """A page's `elements` and `paragraphs`, with per-element name classifications (`namings`) and `weights`."""

    def __init__(self, html: str) -> None:
        page = Page(html)
        self.elements = page.elements
        self.paragraphs = list(self._read(page))
        self.namings, self._in_article, in_code = (
            [],
            [False] * len(self.elements),
            [False] * len(self.elements),
        )
        for idx, element in enumerate(self.elements):
            in_article = self._in_article[element.parent]
            in_code[idx] = in_code[element.parent] or element.tag in ("code", "pre")
            # Names on headings, code and an article's table cells describe their topic, not their layout role.
            is_topical = (
                element.tag in HEADING_TAGS
                or in_code[idx]
                or (in_article and element.tag in _TABLE_PART_TAGS)
            )
            self.namings.append(
                classify_names(
                    "" if is_topical else element.names,
                    in_article or element.tag == "tr",
                )
            )
            starts_article = (
                element.tag == "section"
                or _is_landmark(element)
                or self.namings[-1].names_story
            )
            self._in_article[idx] = in_article or starts_article
        self.weights = list(self._weigh())

    def totals(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """Sum `(element index, value)` pairs over each element's subtree, including the element itself."""
        totals = [0] * len(self.elements)
        for idx, value in values:
            totals[idx] += value
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals

    def factors(self, trusts_names: bool = True) -> list[float]:
        """Return each element's score multiplier, derived from its own weight and those of its ancestors.

        If `trusts_names` is false, boilerplate identified only by name still scores, and the outermost is only halved.
        """
        factors = [1.0]
        for element, weight in zip(self.elements[1:], self.weights[1:]):
            parent_factor = factors[element.parent]
            if weight > FURNITURE_WEIGHT:
                factors.append(parent_factor * 2 ** min(weight, 0))
            elif trusts_names or element.tag in _BOILERPLATE_TAGS - {"form"}:
                factors.append(0)
            else:
                factors.append(
                    parent_factor * 2 ** (weight if parent_factor < 1 else -1)
                )
        return factors

    def declares_article(self) -> bool:
        """Return whether the page has an article or main landmark outside boilerplate, even an empty one."""
        return any(
            factor and _is_landmark(element)
            for element, factor in zip(self.elements, self.factors())
        )

    def _read(self, page: Page) -> Iterator[_Paragraph]:
        subtree_sizes = self.totals((idx, 1) for idx in range(len(self.elements)))
        for block in page.blocks:
            if text := " ".join("".join(piece for _, piece in block.pieces).split()):
                link_text = " ".join(
                    " ".join(
                        piece for i, piece in block.pieces if self.elements[i].in_link
                    ).split()
                )
                text_indices = [i for i, piece in block.pieces if not piece.isspace()]
                wrapper = (
                    block.owner
                    if self.elements[block.owner].tag in _LEAF_TAGS
                    else text_indices[0]
                )
                min_idx = min(text_indices)
                max_idx = max(text_indices)
                while (
                    not wrapper <= min_idx <= max_idx < wrapper + subtree_sizes[wrapper]
                ):
                    wrapper = self.elements[wrapper].parent
                yield _Paragraph(
                    block.owner, wrapper, text, min(len(link_text), len(text))
                )

    def _weigh(self) -> Iterator[int]:
        """Yield each element's weight.

        An element containing the declared main content, or the title and most paragraphs, is a layout wrapper and
        never gets a negative weight, regardless of its tag or names.
        """

        def count_tags(*tags: str) -> list[int]:
            return self.totals(
                enumerate(element.tag in tags for element in self.elements)
            )

        n_titles = count_tags("h1")
        n_headings = count_tags(*HEADING_TAGS)
        n_paragraphs = count_tags("p")
        prose_chars = self.totals(
            (para.owner, len(para.text) - 2 * para.link_chars)
            for para in self.paragraphs
        )
        n_landmarks = self.totals(
            (idx, _is_main(element) or (element.tag == "article" and n_titles[idx] > 0))
            for idx, element in enumerate(self.elements)
        )
        text_parents = {
            element.parent for element in self.elements if element.tag == "p"
        } - {0}
        for idx, (element, name_info) in enumerate(zip(self.elements, self.namings)):
            is_article_header = element.tag == "header" and (
                self._in_article[idx] or element.parent in text_parents
            )
            weight = (
                name_info.weight
                + name_info.names_text
                + (0 if is_article_header else _TAG_WEIGHTS.get(element.tag, 0))
            )
            weight += n_headings[idx] > 0 and prose_chars[idx] >= PROSE_LENGTH * (
                1 if element.tag == "section" else 3
            )
            has_most_content = (
                element.tag != "header"
                and n_titles[idx]
                and 2 * n_paragraphs[idx] > n_paragraphs[0]
            )
            yield max(weight, 0) if n_landmarks[idx] or has_most_content else weight


class ScoredTree:
    """Content scores for every element of a page. If `trusts_names` is false, only tags identify boilerplate."""

    def __init__(self, page: WeightedPage, trusts_names: bool = True) -> None:
        self._page = page
        self.elements = page.elements
        factors = page.factors(trusts_names)
        self._paragraphs = [
            paragraph for paragraph in page.paragraphs if factors[paragraph.holder]
        ]
        self._chars = page.totals(
            (para.owner, len(para.text)) for para in self._paragraphs
        )
        self._link_chars = page.totals(
            (para.owner, para.link_chars) for para in self._paragraphs
        )
        self._titles = page.totals(
            (para.owner, self._is_title(para)) for para in self._paragraphs
        )
        self._links = page.totals(
            enumerate(
                el.in_link > self.elements[el.parent].in_link for el in self.elements
            )
        )
        self._wrappers = self._paragraph_wrappers()
        self._leads = set(self._lead_containers())
        self._points, self._own_points = ([0.0] * len(self.elements) for _ in range(2))
        for paragraph in self._paragraphs:
            score = paragraph.points * factors[paragraph.holder]
            self._own_points[next(self._containers(paragraph))] += score
            for weight, container in zip(
                ANCESTOR_SCORE_WEIGHTS, self._containers(paragraph)
            ):
                self._points[container] += weight * score

    def score(self, idx: int) -> float:
        """Return an element's score after applying the multipliers and the link density penalty."""
        has_content_name = (
            _is_main(self.elements[idx]) or self._page.namings[idx].names_text
        )
        factor = (
            ARTICLE_FACTOR
            if self.elements[idx].tag == "article"
            else NAME_FACTOR if has_content_name else 1
        )
        factor *= LEAD_FACTOR if idx in self._leads else 1
        return factor * self._points[idx] * (1 - self._link_density(idx))

    def article(self) -> list[str]:
        """Return the text blocks of the best container and its related siblings, excluding menus and boilerplate."""
        top = max(range(len(self.elements)), key=self.score)
        best = self._widened(top)
        top_ancestors = set(self._ancestry(top))
        siblings = self._continuation(best)
        keep = [False] * len(self.elements)
        for idx, element in enumerate(self.elements):
            if idx in top_ancestors:
                keep[idx] = idx >= best
            elif self._page.weights[idx] > DROPPED_WEIGHT and (
                keep[element.parent] or idx in siblings
            ):
                keep[idx] = not self._is_menu(idx)
        return [
            paragraph.text
            for paragraph in self._paragraphs
            if keep[paragraph.owner] and keep[paragraph.holder]
        ]

    def _widened(self, best: int) -> int:
        """Return the enclosing <article> if there is one, otherwise the outermost wrapper that adds no text."""
        for idx in self._ancestry(best):
            if self.elements[idx].tag == "article":
                return idx
        while best and not _is_landmark(self.elements[best]):
            if (
                self._chars[parent := self.elements[self.elements[best].parent].block]
                > self._chars[best]
            ):
                break
            best = parent
        return best

    def _continuation(self, best: int) -> set[int]:
        """Return the best container, the siblings that continue it, and any body text between them, however short."""
        parent = self.elements[best].parent
        weights = self._page.weights
        siblings = [
            idx
            for idx, element in enumerate(self.elements)
            if idx and element.parent == parent
        ]
        selected = {
            best,
            *(
                idx
                for idx in siblings
                if weights[idx] > DROPPED_WEIGHT and self._goes_with(idx, best)
            ),
        }
        span = range(min(selected), max(selected))
        return selected.union(
            idx
            for idx in siblings
            if idx in span and self.elements[idx].tag in _NESTED_CONTENT_TAGS
        )

    def _goes_with(self, sibling: int, best: int) -> bool:
        """Return whether a sibling continues the best container. Landmarks require a matching tag and names."""
        sibling_element = self.elements[sibling]
        best_element = self.elements[best]
        if self._titles[sibling] and not self._titles[best]:
            return sibling < best and not self._is_menu(sibling)
        has_same_markup = (sibling_element.tag, sibling_element.names) == (
            best_element.tag,
            best_element.names,
        )
        scores = self._own_points if self._titles[best] else self._points
        meets_threshold = scores[sibling] >= max(
            MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * self._points[best]
        )
        if _is_landmark(best_element):
            return has_same_markup and meets_threshold
        if self._link_density(sibling) >= MENU_LINK_DENSITY / 2 or (
            self._titles[best] and sibling < best
        ):
            return False
        if sibling_element.tag in _NESTED_CONTENT_TAGS:
            return self._chars[sibling] >= PROSE_LENGTH or (
                sibling_element.tag in HEADING_TAGS and not self._titles[best]
            )
        return bool(has_same_markup and sibling_element.names) or meets_threshold

    def _is_menu(self, idx: int) -> bool:
        """Return whether a block-level container is mostly links. With only one link, its weight must be negative."""
        element = self.elements[idx]
        is_container = (
            element.block == idx
            and element.tag not in _LEAF_TAGS
            and element.tag not in _QUOTE_TAGS
        )
        has_links = self._links[idx] > 1 or self._page.weights[idx] < 0
        return (
            is_container and has_links and self._link_density(idx) > MENU_LINK_DENSITY
        )

    def _paragraph_wrappers(self) -> set[int]:
        """Return the <div>s used as paragraphs: siblings with the same names that each hold exactly one paragraph."""
        n_paragraphs = self._page.totals(
            Counter(para.owner for para in self._paragraphs).items()
        )
        groups = defaultdict(list)
        for idx, element in enumerate(self.elements):
            if element.tag == "div" and element.parent and n_paragraphs[idx] == 1:
                groups[element.parent, element.names].append(idx)
        return {
            idx for indices in groups.values() if len(indices) > 1 for idx in indices
        }

    def _lead_containers(self) -> Iterator[int]:
        """Yield the containers of the text after a title, up to the first prose paragraph or menu item."""
        after_title = False
        for paragraph in self._paragraphs:
            if after_title:
                yield next(self._containers(paragraph))
            lead_continues = (
                after_title
                and paragraph.link_chars < len(paragraph.text) < PROSE_LENGTH
            )
            after_title = lead_continues or self._is_title(paragraph)

    def _is_title(self, paragraph: _Paragraph) -> bool:
        return self.elements[paragraph.owner].tag == "h1" and not paragraph.link_chars

    def _containers(self, paragraph: _Paragraph) -> Iterator[int]:
        ancestors = (
            idx for idx in self._ancestry(paragraph.owner) if idx not in self._wrappers
        )
        return (
            idx
            for idx in ancestors
            if self.elements[idx].tag not in _NESTED_CONTENT_TAGS
        )

    def _ancestry(self, idx: int) -> Iterator[int]:
        while idx:
            yield idx
            idx = self.elements[self.elements[idx].parent].block
        yield 0

    def _link_density(self, idx: int) -> float:
        return self._link_chars[idx] / max(self._chars[idx], 1)


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.names == "main"


def _is_landmark(element: Element) -> bool:
    return element.tag == "article" or _is_main(element)
