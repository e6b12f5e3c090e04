"""Main text of web pages from parser events, text-to-tag ratios and threshold clustering.

The standard library's parser streams tags and text. Every block of text is a line with
the number of its tags. The ratio of characters to tags per line is smoothed with a
Gaussian kernel, and lines above the standard deviation are content. The articles that hold
content lines are the main text, or else the closest common container of all content lines,
with all their lines, so that short paragraphs and headings between long ones stay.

Names such as "has-sidebar" and forms may mark an advertisement or the whole page. So marked
text is kept until the page is read, and only left out where it is not the bulk of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantmap.llm import words

# Elements that are never main text, and words in a class, id or role that mark what is probably none, as a form does.
SKIPPED = frozenset("head script style noscript template nav header footer aside button select textarea iframe svg canvas dialog".split())
MARKS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus
    footer header login menu nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social
    sponsor sponsored subscribe widget contentinfo complementary search""".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
REGIONS = frozenset("article main section div td body".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SIGMA = 1.0


class PageLines(HTMLParser):
    """Collects lines of text with their tags, and the tree of containers and marked elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._lines: list[tuple[list[tuple[str, int]], int, int]] = []  # pieces of text with their element, tags, element
        self._text: list[tuple[str, int]] = []
        self._tags = 0
        # Of each element: the one around it, the outermost article around it or 0, whether it is marked.
        self.parents, self.articles, self._marked = [0], [0], [False]
        self._mains: set[int] = set()
        self._open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, element, tags before it
        self._skipped = ""
        self._depth = 0

    def _end_line(self) -> None:
        if any(text.strip() for text, _ in self._text):
            self._lines.append((self._text, self._tags, self._open[-1][1]))
            self._tags = 0
        self._text = []

    def _is_skipped(self, tag: str) -> bool:
        return tag in SKIPPED and (tag != "header" or not self.articles[self._open[-1][1]])  # an article's own header holds its title

    @staticmethod
    def _is_marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        return tag == "form" or any(name in ("class", "id", "role") and value and not MARKS.isdisjoint(re.split(r"[^a-z0-9]+", value.lower())) for name, value in attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            self._depth += tag == self._skipped
            return
        if tag == "body":
            self._text = []
        if self._is_skipped(tag):
            self._end_line()
            self._skipped, self._depth = tag, 1
            return
        marked = tag not in VOID and self._is_marked(tag, attrs)
        self._tags += not marked
        if tag in BLOCKS or tag == "form":
            self._end_line()
        elif tag == "br":
            self._text.append((" ", self._open[-1][1]))
        if marked or tag in REGIONS or tag not in VOID and any(tag == t for t, _, _ in self._open):
            around, new = self._open[-1][1], len(self.parents)
            self.parents.append(around)
            self._marked.append(marked)
            self.articles.append(self.articles[around] or (new if tag in ("article", "main") else 0))
            if tag == "main":
                self._mains.add(new)
            self._open.append((tag, new, self._tags))
            if marked:
                self._tags = 0

    def handle_endtag(self, tag: str) -> None:
        if self._skipped:
            self._depth -= tag == self._skipped
            if not self._depth or tag == "body":
                self._skipped = ""
            return
        self._tags += 1
        if tag in BLOCKS or tag == "form":
            self._end_line()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                # Tags of a marked element don't count for the text around it.
                self._tags = next((tags for _, element, tags in self._open[i:] if self._marked[element]), self._tags)
                del self._open[i:]
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._text.append((data, self._open[-1][1]))

    def close(self) -> None:
        super().close()
        self._end_line()

    def _left_out(self) -> list[bool]:
        """Whether each element lies in a marked one that is not the bulk of the page.

        The bulk holds the main element, or an article longer than all unmarked text, or, if
        no article is unmarked, more than half of the text.
        """
        n = len(self.parents)
        sizes, longest, under = [0] * n, [0] * n, [False] * n
        for i in range(1, n):
            under[i] = self._marked[i] or under[self.parents[i]]
        unmarked, has_article = 0, False
        for pieces, _, _ in self._lines:
            for text, element in pieces:
                size = len(text.strip())
                sizes[element] += size
                if size and not under[element]:
                    unmarked += size
                    has_article = has_article or self.articles[element] > 0
        total = sum(sizes)
        for i in range(n - 1, 0, -1):
            if self.articles[i] == i and sizes[i]:
                longest[i] = total + 1 if i in self._mains else sizes[i]
            sizes[self.parents[i]] += sizes[i]
            longest[self.parents[i]] = max(longest[self.parents[i]], longest[i])
        out = [False] * n
        for i in range(1, n):
            out[i] = out[self.parents[i]] or self._marked[i] and (has_article or 2 * sizes[i] <= total) and longest[i] <= unmarked
        return out

    def lines(self) -> list[tuple[str, int, int]]:
        """Text, tags and element of every line that is not left out."""
        out = self._left_out()
        found = ((" ".join("".join(t for t, element in pieces if not out[element]).split()), tags, element) for pieces, tags, element in self._lines)
        return [line for line in found if line[0]]

    def around(self, element: int) -> list[int]:
        """The elements that hold ``element``, outermost first, and itself."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path[::-1]


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Lines whose smoothed ratio reaches the standard deviation of all."""
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= smooth.std()


def main_text(html: str) -> str:
    """Blocks of the main text in page order, joined by an empty line."""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.lines()
    if not lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    content = content_lines(ratios) & (ratios >= ratios.std() / 2)
    if not content.any():
        content = ratios >= ratios.max()
    held = {element for (_, _, element), is_content in zip(lines, content) if is_content}
    if articles := {page.articles[element] for element in held} - {0}:
        return "\n\n".join(text for text, _, element in lines if page.articles[element] in articles)
    common = [level[0] for level in zip(*map(page.around, held)) if len(set(level)) == 1][-1]
    return "\n\n".join(text for text, _, element in lines if common in page.around(element))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page. A null, empty or textless page has an empty text.

    Reads ``page_id``, ``url`` and ``html`` only; repeated rows give repeated results.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "html"):
            found = [main_text(h or "") for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
