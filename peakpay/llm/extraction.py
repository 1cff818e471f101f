"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Each page is parsed into one line per text block, regardless of source line wrapping. Content has many characters
per tag and boilerplate has few. The ratios are smoothed with a Gaussian kernel and clustered to find a threshold.
Lines that reach it identify the content region, which is extracted in full to preserve its short lines.

Semantic markup is also used: link text and elements marked as boilerplate do not contribute to a ratio.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from peakpay.llm.batches import map_texts

# HTML elements grouped by their role in text layout.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS | {"hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
#: The open blocks that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
#: Classes such as ``has-sidebar`` or ``tag-social`` describe the content, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"\S*?(?<![^\s_-])(?:category|has|no|tag|with)[_-]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

#: Weights of lines inside and outside the page's main element, relative to lines in an article element.
_MAIN_WEIGHT, _OUTSIDE_WEIGHT = 0.2, 0.04
#: Score multiplier for the headline's container when selecting the content region.
_HEADLINE_WEIGHT = 3
#: Minimum content in an additional article section, as a fraction of the main section's content.
_MIN_SECTION_SHARE = 0.15
#: A line outside a paragraph or heading is treated as a menu entry if its link density exceeds this value.
_MAX_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Apply :func:`extract_page_text` to the full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null pages and pages without content yield an empty string. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, sigma) for html in batch.to_pylist()], pa.string()
        )

    extracted_df = pages.select(
        "page_id", "url", map_texts("html", extract_batch, "string").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's article blocks in order, joined by blank lines, with entities decoded and whitespace collapsed.

    ``sigma`` is the smoothing kernel's standard deviation, in lines. Malformed HTML is parsed on a best-effort basis.
    """
    lines = _LineReader().read(html)
    ratios = np.array(
        [line.is_prose * line.weighted_chars / max(line.n_tags, 1) for line in lines]
    )
    if not ratios.any():
        return ""
    smoothed = _smooth(ratios, sigma)
    is_content = (ratios > 0) & (
        smoothed >= _find_cluster_threshold(smoothed[ratios > 0])
    )
    return "\n\n".join(
        line.text for line in _find_content_region(lines, is_content) if line.is_prose
    )


@dataclass(eq=False)
class _Element:
    tag: str
    parent: Self | None = None
    #: Elements are numbered in preorder, so this element's subtree spans ``number`` to ``last_inside``.
    number: int = 0
    last_inside: float = np.inf
    #: A hash of the tags and classes on the path from the root. Sections of the same article share this value.
    style: int = 0
    is_unseen: bool = False
    is_furniture: bool = False
    is_in_main: bool = False
    holds_headline: bool = False
    #: The element's line count and character count, with link characters excluded.
    n_lines: int = 0
    n_chars: int = 0
    #: The nearest enclosing block, container and article element. Each may be this element itself.
    block: Self | None = None
    container: Self | None = None
    article: Self | None = None

    def holds(self, other: Self) -> bool:
        return self.number <= other.number <= self.last_inside


@dataclass(frozen=True)
class _Line:
    text: str
    block: _Element
    n_tags: int
    n_chars: int
    n_link_chars: int

    @property
    def home(self) -> _Element:
        """The enclosing article element, or else the nearest container, skipping a single-line wrapper."""
        container = self.block.container
        if (
            container.n_lines == 1
            and container.parent
            and container.parent.container.tag not in ("", "html", "body")
        ):
            container = container.parent.container
        return self.block.article or container

    @property
    def weighted_chars(self) -> float:
        if self.block.article:
            return self.n_chars
        return self.n_chars * (
            _MAIN_WEIGHT if self.block.is_in_main else _OUTSIDE_WEIGHT
        )

    @property
    def is_prose(self) -> bool:
        is_menu_entry = self.n_link_chars > _MAX_LINK_DENSITY * (
            self.n_chars + self.n_link_chars
        )
        return not self.block.is_furniture and (
            self.block.tag in _HEADINGS | {"p"} or not is_menu_entry
        )


class _LineReader(HTMLParser):
    """Parses HTML into text lines without recursion, so nesting depth is unlimited."""

    def __init__(self):
        super().__init__()
        self._open = root = _Element("")
        root.block = root.container = root
        self._elements = [root]
        self._open_tags = Counter()
        self._lines = []
        self._pieces = []
        self._n_tags = 0
        self._n_chars = 0
        self._n_link_chars = 0
        self._after_break = False

    def read(self, html: str) -> list[_Line]:
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._end_line()
        self._settle_roles()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._close_implied_by(tag)
        if not self._open.is_unseen and (
            tag in _BLOCKS or tag == "br" and self._after_break
        ):
            self._end_line()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags[tag]:
            while self._leave().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open.is_unseen:
            return
        self._pieces.append(data)
        n_chars = sum(map(len, data.split()))
        self._after_break &= n_chars == 0
        if self._open_tags["a"]:
            self._n_link_chars += n_chars
        else:
            self._n_chars += n_chars

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown marked sections."""
        return self.parse_bogus_comment(i)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open
        classes = attributes.get("class", "")
        role = attributes.get("role", "")
        # Skip keyword matching for headings, whose ids are usually generated from their text.
        names = (
            ""
            if tag in _HEADINGS
            else _DESCRIPTIVE_CLASS.sub(
                "", f"{classes} {attributes.get('id', '')} {role}"
            )
        )
        has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(
            word.lower() for word in _NAME_WORD.findall(names)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element = _Element(
            tag,
            parent,
            number=len(self._elements),
            style=hash((parent.style, tag, classes)),
            is_unseen=parent.is_unseen
            or tag in _SKIPPED_TAGS
            or is_hidden
            or has_boilerplate_name
            and tag not in _BLOCKS,
            is_furniture=tag in _BOILERPLATE_TAGS
            or has_boilerplate_name
            and tag not in ("html", "body", "main"),
            is_in_main=parent.is_in_main or "main" in (tag, role),
            holds_headline=tag in ("h1", "main"),
        )
        element.block = element if tag in _BLOCKS else parent.block
        element.container = element if tag in _CONTAINERS else parent.container
        element.article = element if "article" in (tag, role) else parent.article
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._open = element

    def _leave(self) -> _Element:
        element = self._open
        if element.tag in _BLOCKS and not element.is_unseen:
            self._end_line()
        element.last_inside = len(self._elements) - 1
        self._open_tags[element.tag] -= 1
        self._open = element.parent
        return element

    def _close_implied_by(self, tag: str) -> None:
        """Close any open paragraph, list item, cell or row that ``tag`` implicitly ends under HTML rules."""
        tags_to_close = ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
        while (block := self._open.block).tag in tags_to_close:
            while self._leave() is not block:
                pass

    def _end_line(self) -> None:
        """Flush buffered text as a line. If there is none, the tag count carries over to the next non-empty line."""
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(
                _Line(
                    text,
                    self._open.block,
                    self._n_tags,
                    self._n_chars,
                    self._n_link_chars,
                )
            )
            self._open.block.n_lines += 1
            self._open.block.n_chars += self._n_chars
            self._n_tags = 0
        self._pieces, self._n_chars, self._n_link_chars, self._after_break = (
            [],
            0,
            0,
            False,
        )

    def _settle_roles(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting page wrappers and article headlines."""
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.n_lines += element.n_lines
            element.parent.n_chars += element.n_chars
            element.parent.holds_headline |= element.holds_headline
        for element in elements:
            parent, article = element.parent, element.article
            may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
            wraps_page = (
                may_wrap
                and element.holds_headline
                and 2 * element.n_chars > root.n_chars
            )
            element.is_furniture = (
                parent.is_furniture or element.is_furniture and not wraps_page
            )
            if element.tag == "h1" and article and not article.is_furniture:
                element.is_furniture = False


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, radius), kernel / kernel.sum(), "valid")


def _find_cluster_threshold(values: np.ndarray) -> float:
    """Split values into two clusters, with the lower centroid fixed at 0, and return the upper cluster's minimum.

    In one dimension, evaluating every split of the sorted values gives the optimal clustering.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1))
    ]


def _find_content_region(lines: list[_Line], is_content: np.ndarray) -> list[_Line]:
    """Return the lines of the highest-scoring container and any sections that continue it.

    An article element counts as one container. The region spans the first to the last container with the same
    ``style`` hash and a sufficient share of the content, and includes the headings immediately before it.
    """
    weights = Counter()
    for line in compress(lines, is_content):
        weights[line.home] += line.weighted_chars
    best = max(
        weights,
        key=lambda element: weights[element]
        * (_HEADLINE_WEIGHT if element.holds_headline else 1),
    )
    sections = [
        element
        for element, weight in weights.items()
        if element.style == best.style and weight >= _MIN_SECTION_SHARE * weights[best]
    ]
    first, last = (best, best) if best.holds_headline else (sections[0], sections[-1])
    start = next(index for index, line in enumerate(lines) if first.holds(line.block))
    stop = max(index for index, line in enumerate(lines) if last.holds(line.block)) + 1
    while (
        start and not first.holds_headline and lines[start - 1].block.tag in _HEADINGS
    ):
        start -= 1
    return lines[start:stop]
