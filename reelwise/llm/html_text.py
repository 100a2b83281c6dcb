"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the points propagate to its ancestors,
decaying with distance. An element's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to continue the article.

Class and id tokens only weight the points. No element is dropped by name before it is scored, and
ancestors of the best container are never removed, so a misleading name does not drop the article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwise.llm.columns import apply_row_udf, to_utf8_bytes
from reelwise.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element, Page
from reelwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Class and id tokens that indicate boilerplate (such as ads and comments), page layout and article
# content, respectively. Layout tokens also appear on wrappers around whole articles.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts comment comments consent cookie cookies disqus gdpr "
    "newsletter promo replies reply signup sponsor sponsored subscribe".split()
)
LAYOUT_NAMES = set(
    "banner breadcrumb breadcrumbs footer masthead menu modal nav navbar navigation notice pager "
    "pagination popup related share sharing sidebar social toolbar topbar widget".split()
)
CONTENT_NAMES = set("article body content entry main post story text".split())
CONTENT_TAGS = {"article", "main"}
INTRUDER_FACTOR = 0.01
LAYOUT_FACTOR = 0.1
CONTENT_FACTOR = 1.5
# Cap the total weight of a comment thread at that of a thread with this many characters.
THREAD_CHARS = 4000
# To qualify as an article, down-weighted text must still score as much as one plain sentence.
MIN_SCALED_POINTS = 1

# Fraction of a paragraph's points given to each ancestor container, nearest first.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SHORT_PARAGRAPH, LONG_PARAGRAPH = 25, 80
SIBLING_SHARE = 0.2
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.5
# Lists, tables and quotations are part of the text, so they are not candidate containers.
TEXT_STRUCTURE_TAGS = (PARAGRAPH_TAGS - {"td"}) | set(
    "dl figure ol table tbody tfoot thead tr ul".split()
)
TITLE_TAGS = {"h1", "header", "hgroup"}

ElementScores = dict[Element | None, float]


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's article text, excluding menus, notices, ads, forms, markup and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in
    document order. Pages are parsed in full, however long, deeply nested or malformed. Null or
    empty HTML, and pages without an article, yield an empty string. Ties go to the first container.
    Rows are processed independently, so duplicate rows get the same result, empty input returns no
    rows and no shuffle is needed. An existing ``text_column`` is overwritten.
    """
    html = to_utf8_bytes(col(html_column))
    text = apply_row_udf(
        lambda data: parse_main_text(data.decode("utf-8-sig", "replace")),
        "string",
        html,
    )
    return pages.withColumn(text_column, text)


def parse_main_text(html: str) -> str:
    """Return the article text of a single HTML page."""
    page = Page(html, BOILERPLATE_NAMES | LAYOUT_NAMES)
    weights = {None: 1.0}
    for element in page.elements:
        weights[element] = weights[element.parent] * _name_factor(
            element, page.elements[0]
        )
    scores, subtree_points = _score_elements(page, weights)

    def is_eligible(element: Element) -> bool:
        return weights[element] == 1 or subtree_points[element] >= MIN_SCALED_POINTS

    candidates = (
        node for node in page.elements if scores.get(node) and is_eligible(node)
    )
    best = max(
        candidates, key=lambda node: scores[node] * _content_factor(node), default=None
    )
    if best is None:
        return ""
    container = _expand_to_container(best)
    best_and_ancestors = set(_iter_self_and_ancestors(best))

    def should_prune(element: Element) -> bool:
        """Check if an element is down-weighted by its own name and is boilerplate or small."""
        if weights[element] == weights[element.parent]:
            return False
        is_large = (
            is_eligible(element)
            and subtree_points[element] >= SIBLING_SHARE * subtree_points[container]
        )
        return _is_boilerplate(element) or not is_large

    selected = {container}
    for element in page.elements[1:]:
        if element.parent in selected:
            is_content = (
                element.tag in PARAGRAPH_TAGS
                or element.link_density <= MENU_LINK_DENSITY
            )
        elif element.parent is container.parent:
            has_high_score = scores.get(element, 0) >= SIBLING_SHARE * scores[best]
            is_content = _is_article_continuation(element, container, has_high_score)
        else:
            continue
        if element in best_and_ancestors or (is_content and not should_prune(element)):
            selected.add(element)
    return " ".join(block.text for block in page.blocks if block.element in selected)


def _is_boilerplate(element: Element) -> bool:
    return not BOILERPLATE_NAMES.isdisjoint(element.names | element.topic)


def _name_factor(element: Element, root: Element) -> float:
    """Return the weight that an element's class and id tokens apply to all text inside it."""
    names, factor = element.names, 1.0
    has_content_name = not CONTENT_NAMES.isdisjoint(names)
    if _is_boilerplate(element):
        factor = INTRUDER_FACTOR * THREAD_CHARS / max(element.n_chars, THREAD_CHARS)
    elif (
        names & LAYOUT_NAMES
        or element.tag == "form"
        or ("header" in names and not has_content_name)
    ):
        factor = LAYOUT_FACTOR
    wraps_page = element.has_main or (
        element.has_headline and 2 * element.n_chars > root.n_chars
    )
    if (
        wraps_page
        or element.tag in {"html", "body", "main"}
        or element.tag in HEADING_TAGS
    ):
        return 1.0
    return factor**0.5 if has_content_name else factor


def _content_factor(element: Element) -> float:
    has_content_hint = element.tag in CONTENT_TAGS or not CONTENT_NAMES.isdisjoint(
        element.names
    )
    return CONTENT_FACTOR if has_content_hint else 1.0


def _score_elements(
    page: Page, weights: ElementScores
) -> tuple[ElementScores, ElementScores]:
    """Return the container scores and the total text points in each element's subtree."""
    containers = {None: None}
    for element in page.elements:
        is_text_structure = element.tag in TEXT_STRUCTURE_TAGS
        containers[element] = (
            containers[element.parent] if is_text_structure else element
        )

    raw_scores = defaultdict(float)
    subtree_points = defaultdict(float)
    for text, element in page.blocks:
        n_commas = sum(map(text.count, ",，、،"))
        points = (
            min(len(text) / SHORT_PARAGRAPH, 1) + n_commas + min(len(text) // 100, 3)
        )
        points *= weights[element]
        subtree_points[element] += points
        # Treat a div or section that contains only this text as a paragraph.
        is_generic_block = (
            element.tag in ("div", "section") and _content_factor(element) == 1
        )
        if is_generic_block and element.n_chars == len(text):
            element = element.parent
        for share in ANCESTOR_SHARES:
            if (element := containers[element]) is None:
                break
            raw_scores[element] += points * share
            element = element.parent
    for element in reversed(page.elements):
        subtree_points[element.parent] += subtree_points[element]
    return {
        element: total * (1 - element.link_density)
        for element, total in raw_scores.items()
    }, subtree_points


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _expand_to_container(best: Element) -> Element:
    """Return the nearest enclosing ``<article>``, or else the outermost wrapper adding no text."""
    article = next(
        (node for node in _iter_self_and_ancestors(best) if node.tag == "article"), None
    )
    return (
        article
        or [
            node
            for node in _iter_self_and_ancestors(best)
            if node.n_chars == best.n_chars
        ][-1]
    )


def _is_article_continuation(
    sibling: Element, container: Element, has_high_score: bool
) -> bool:
    """Check whether a sibling of the container is part of the same article.

    An ``<article>`` or ``<main>`` container is trusted as the article boundary, so apart from a
    title, only high-scoring siblings with the same tag and names extend it.
    """
    if container.tag in CONTENT_TAGS:
        is_content = has_high_score and (sibling.tag, sibling.names) == (
            container.tag,
            container.names,
        )
    else:
        is_prose = (
            sibling.tag in TEXT_STRUCTURE_TAGS and sibling.n_chars >= LONG_PARAGRAPH
        )
        is_content = has_high_score or is_prose
    is_title = (
        sibling.tag in TITLE_TAGS
        and sibling.has_headline
        and not container.has_headline
    )
    return (is_content or is_title) and sibling.link_density <= PROSE_LINK_DENSITY
