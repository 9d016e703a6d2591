"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each node's density is its characters per tag, penalised by its ratio of link text and link tags. The node with the
highest sum of child densities contains the article. The minimum density on the path from that node to the body is
the threshold for adding other elements to the article and for pruning elements inside it.

Density alone can't distinguish an article from other prose, such as a long comment or a notice. Elements whose
markup identifies them as boilerplate are therefore excluded from both the density sums and the extracted text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.llm.buffers import as_bytes
from carstrata.llm.documents import text_or_empty
from carstrata.llm.dom import HEADING_TAGS, INLINE_TAGS, Element, Page
from carstrata.shipping import ship_package

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies discussion footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe toolbar".split()
)
# Class names that describe an element's context or topic rather than the element itself.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Elements that are part of an article's text flow, and so can't be the article container.
_PARAGRAPH_TAGS = frozenset("blockquote dl figure ol p pre table ul".split())
_FLOW_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | _PARAGRAPH_TAGS
    | {"dd", "dt", "figcaption", "li", "tbody", "thead", "tr"}
)
_MIN_PART_FRACTION = 0.2
_BYLINE_CHARS = 60
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.75


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a trailing ``text`` column containing each page's ``main_text``.

    Null HTML is treated as empty, and malformed HTML is parsed on a best-effort basis. Returns one row per input
    row, without a shuffle. Other columns pass through unchanged, except that an existing ``text`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.decode(errors="replace")) for page in as_bytes(html)],
            pa.string(),
        )

    return (
        pages.drop("text")
        .withColumn("text", main_text_udf(text_or_empty("html")))
        .drop("html")
    )


def main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed to single spaces."""
    page = Page(html)
    is_content = _DensityStats(page).content()
    fragments = (
        text
        for element, text in page.pieces
        if element is None or is_content[element.number]
    )
    return " ".join("".join(fragments).split())


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute a node's composite text density from its subtree counts. Zero divisors are treated as 1."""
    if not chars:
        return 0.0
    tags = tags or 1
    link_tags = link_tags or 1
    nonzero_link_chars = link_chars or 1
    base = math.log(
        chars / (chars - link_chars or 1) * nonzero_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(chars / nonzero_link_chars * tags / link_tags, base)


class _DensityStats:
    """Per-element counts and text densities for a page, stored in lists indexed by element number."""

    def __init__(self, page: Page):
        self.elements = elements = page.elements
        self.chars, self.link_chars, self.tags, self.link_tags = (
            [0] * len(elements) for _ in range(4)
        )
        for element, text in page.pieces:
            if element:
                self.chars[element.number] += len(" ".join(text.split()))
        direct_chars = self.chars.copy()
        for element in reversed(elements[1:]):
            node = element.number
            parent = element.parent.number
            is_link = "href" in element.attributes
            self.link_chars[node] = (
                self.chars[node] if is_link else self.link_chars[node]
            )
            self.chars[parent] += self.chars[node]
            self.link_chars[parent] += self.link_chars[node]
            self.tags[parent] += self.tags[node] + 1
            self.link_tags[parent] += self.link_tags[node] + is_link

        link_ratio = self.link_chars[0] / (self.chars[0] or 1)
        counts = zip(
            self.chars, self.link_chars, self.tags, self.link_tags, strict=True
        )
        self.density = [
            composite_density(*node_counts, link_ratio) for node_counts in counts
        ]
        self.is_furniture = _flag_boilerplate(elements, self.chars)
        # Count an element's direct text as an extra child, to handle pages that separate paragraphs with line breaks.
        self.sums = [
            composite_density(n_chars, 0, 0, 0, link_ratio) for n_chars in direct_chars
        ]
        for element in elements[1:]:
            if not self.is_furniture[element.number]:
                self.sums[element.parent.number] += self.density[element.number]
        # Cap the sum so that a single paragraph can't outscore the parent it contributes its density to.
        block_parents = {
            element.parent for element in elements if element.tag not in INLINE_TAGS
        }
        for element in elements:
            if element not in block_parents:
                self.sums[element.number] = min(
                    self.sums[element.number], self.density[element.number]
                )

    def content(self) -> list[bool]:
        """Return a flag per element indicating whether its direct text is part of the article."""
        densest = self._densest()
        if not self.sums[densest.number]:
            return [False] * len(self.elements)
        path = list(_iter_self_and_ancestors(densest))
        threshold = min(self.density[element.number] for element in path)
        containers = [element for element in path if element.tag not in _FLOW_TAGS]
        article = next(
            (element for element in containers if element.tag == "article"),
            containers[0],
        )
        lead = self._lead_of(article)

        is_content = [article.number == 0]
        for element in self.elements[1:]:
            if is_content[element.parent.number]:
                in_article = not self._is_menu(element, threshold)
            else:
                in_article = element in (article, lead) or self._continues(
                    element, article, threshold
                )
            is_content.append(in_article and not self.is_furniture[element.number])
        return is_content

    def _densest(self) -> Element:
        """Return the element with the highest density sum, preferring one near the headline unless it is far lower."""

        def max_by_density_sum(elements: Iterable[Element]) -> Element:
            return max(elements, key=lambda element: self.sums[element.number])

        candidates = [
            element
            for element in self.elements
            if not self.is_furniture[element.number]
        ]
        headlines = [element for element in candidates if element.tag == "h1"]
        if not headlines:
            return max_by_density_sum(candidates)
        headline_ancestors = _collect_with_ancestors(set(headlines), self.elements)
        replies = set(
            _get_subtree_elements(self._threads() - headline_ancestors, candidates)
        )
        containers = [
            element for element in headline_ancestors if self.sums[element.number]
        ]
        articles, mains = (
            {element for element in containers if element.tag == tag}
            for tag in ("article", "main")
        )
        story_elements = _get_subtree_elements(
            articles or mains or {self._story_of(headlines[-1])}, candidates
        )
        local_best = max_by_density_sum(
            element for element in story_elements if element not in replies
        )
        global_best = max_by_density_sum(
            e for e in candidates if e not in replies or not self._has_prose(local_best)
        )
        return (
            local_best
            if self.sums[local_best.number]
            >= _MIN_PART_FRACTION * self.sums[global_best.number]
            else global_best
        )

    def _lead_of(self, body: Element) -> Element | None:
        """If ``body`` has no headline, return the preceding ``article`` or ``main`` element that contains one."""
        headlines = [
            e
            for e in self.elements
            if e.tag == "h1" and not self.is_furniture[e.number]
        ]
        preceding = [
            headline for headline in headlines if headline.number < body.number
        ]
        if not preceding or body in _collect_with_ancestors(
            set(headlines), self.elements
        ):
            return None
        container = next(
            (
                e
                for e in _iter_self_and_ancestors(preceding[-1])
                if e.tag in ("article", "main")
            ),
            None,
        )
        return None if container in _iter_self_and_ancestors(body) else container

    def _story_of(self, headline: Element) -> Element:
        """Return the headline's nearest ancestor that also contains prose, falling back to the page body."""
        headline_chars = self.chars[headline.number]
        return next(
            (
                e
                for e in _iter_self_and_ancestors(headline)
                if self._has_prose(e, headline_chars)
            ),
            self.elements[0],
        )

    def _has_prose(self, element: Element, excluded_chars: int = 0) -> bool:
        return (
            self.chars[element.number]
            - self.link_chars[element.number]
            - excluded_chars
            > _BYLINE_CHARS
        )

    def _threads(self) -> set[Element]:
        """Find comment threads: elements made up mostly of posts that start with a short, non-heading byline."""
        post_sizes = defaultdict(list)
        for element, next_element in pairwise(self.elements):
            is_candidate = (
                element.tag in ("article", "div")
                and next_element.parent is element
                and next_element.tag not in HEADING_TAGS
            )
            if is_candidate and 0 < self.chars[next_element.number] < min(
                _BYLINE_CHARS, self.chars[element.number]
            ):
                post_sizes[element.parent].append(self.chars[element.number])
        return {
            e
            for e, sizes in post_sizes.items()
            if len(sizes) > 1 and 2 * sum(sizes) > self.chars[e.number]
        }

    def _continues(self, element: Element, article: Element, threshold: float) -> bool:
        """Check whether an element outside the article is its headline, a sibling paragraph or a similar section."""
        node = element.number
        is_sibling = element.parent is article.parent
        if (
            is_sibling
            and article.tag not in ("article", "main")
            and element.tag in HEADING_TAGS | _PARAGRAPH_TAGS
        ):
            is_headline = (
                element.tag in HEADING_TAGS
                and node < article.number
                and not self.link_tags[node]
            )
            return is_headline or (
                article.parent.number > 0 and self.density[node] >= threshold
            )
        class_name = article.attributes.get("class")
        is_similar = (
            element.tag == article.tag and element.attributes.get("class") == class_name
        )
        if not is_similar or self.density[node] < threshold:
            return False
        if is_sibling and (class_name or element.tag == "section"):
            return True
        return (
            bool(class_name)
            and self.sums[node] >= _MIN_PART_FRACTION * self.sums[article.number]
        )

    def _is_menu(self, element: Element, threshold: float) -> bool:
        node = element.number
        is_link_heavy = (
            self.link_tags[node] >= _MENU_LINKS
            and self.link_chars[node] >= _MENU_LINK_SHARE * self.chars[node]
        )
        return (
            is_link_heavy
            and self.density[node] < threshold
            and element.tag not in INLINE_TAGS
        )


def _flag_boilerplate(elements: list[Element], chars: list[int]) -> list[bool]:
    """Return a flag per element indicating whether it is boilerplate or nested inside boilerplate.

    Some sites wrap the whole page in a form, or name a wrapper after its sidebar. Elements that contain ``main``, or
    the headline along with most of the page's text, are therefore exempt.
    """
    wrappers = _collect_with_ancestors(
        {element for element in elements if element.tag == "main"}, elements
    )
    headline = next((element for element in elements if element.tag == "h1"), None)
    wrappers.update(
        e
        for e in _iter_self_and_ancestors(headline)
        if 2 * chars[e.number] > chars[0] and e.tag not in ("header", "nav")
    )

    is_boilerplate, in_article = [False], [False]
    for element in elements[1:]:
        parent = element.parent.number
        in_article.append(in_article[parent] or element.tag in ("article", "main"))
        is_boilerplate.append(
            is_boilerplate[parent]
            or (
                _has_boilerplate_markup(element, in_article[-1])
                and element not in wrappers
            )
        )
    return is_boilerplate


def _has_boilerplate_markup(element: Element, in_article: bool) -> bool:
    """Check whether the tag or attributes indicate boilerplate. An article's header is its headline, so is exempt."""
    tag, attributes = element.tag, element.attributes
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes:
        return False
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    if "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"]):
        return True
    # Avoid false positives: heading ids repeat the heading text, and syntax highlighting uses classes like "comment".
    if tag in HEADING_TAGS or element.parent.tag in ("code", "pre"):
        return False
    names = _DESCRIPTIVE_NAME_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    return not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and not in_article
    )


def _get_subtree_elements(
    roots: set[Element], elements: list[Element]
) -> list[Element]:
    """Filter ``elements``, which must be in document order, to the roots and their descendants."""
    subtree_elements = {}
    for element in elements:
        if element in roots or element.parent in subtree_elements:
            subtree_elements[element] = None
    return list(subtree_elements)


def _collect_with_ancestors(
    leaves: set[Element], elements: list[Element]
) -> set[Element]:
    """Return the leaves and all their ancestors. ``elements`` must be in document order."""
    collected = set(leaves)
    for element in reversed(elements[1:]):
        if element in collected:
            collected.add(element.parent)
    return collected


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
