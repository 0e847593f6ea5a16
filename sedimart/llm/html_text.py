"""Render the visible text of HTML pages, keeping its layout.

A parser follows the open elements, closes those that a new element implies
closed, and knows which are hidden. Blocks become line breaks and blank lines,
list items get marks and indents, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.text import text_slices

HIDDEN = frozenset("head title script style template noscript datalist object iframe audio video canvas svg".split())
RAW = frozenset("script style textarea title iframe noscript".split())
# All that a head may hold; anything else begins the body.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks set apart by a blank line, and those that only start a new line.
SPACED_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = SPACED_BLOCKS | frozenset(
    "address article aside body caption dd details div dt fieldset figcaption footer form header html legend li "
    "main nav option section summary tr".split())
# Open elements that a new element closes, and those it does not look beyond.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
} | {tag: ({"p"}, {"td", "th", "table"}) for tag in BLOCKS - {"li", "dt", "dd", "option", "tr", "body", "html"}}
# Columns are padded to this width at most, so that one long cell widens no other row.
WIDEST_COLUMN = 40
# Columns or rows that one cell may take up.
WIDEST_SPAN = 1000

CELLS = ("td", "th")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s\"'][^\s]*)))?")
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\s*(?:!\s*important\s*)?(?:;|$)", re.I)
_NUMBER = re.compile(r"\s*([-+]?\d{1,9})")


def _attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


class _Flow:
    """Lines of text in the making; a break is written once text follows it."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.mark = ""

    def text(self, text: str, keep: bool = False) -> None:
        if not text or not (keep or text.strip()):
            self.space |= bool(text)
            return
        if self.breaks or self.mark:
            self.parts.append("\n" * self.breaks * bool(self.parts) + self.mark)
            self.mark = ""
        elif self.parts and (self.space or text[0].isspace()) and not keep:
            self.parts.append(" ")
        self.parts.append(text if keep else " ".join(text.split()))
        self.breaks, self.space = 0, not keep and text[-1].isspace()

    def line(self, count: int) -> None:
        self.breaks = max(self.breaks, count)

    def __str__(self) -> str:
        return "".join(self.parts)


def _span(value: str | None) -> int:
    """How many columns or rows a cell takes up."""
    number = _NUMBER.match(value or "")
    return min(max(int(number[1]), 1), WIDEST_SPAN) if number else 1


def _in_columns(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int]]]:
    """Cells with the columns they take up, after empty ones for cells that reach down from above.

    Spans that blow up a table far beyond its cells are ignored.
    """
    room = 1000 + 20 * sum(map(len, rows))
    held: dict[int, int] = {}  # by column, the last row that a cell from above reaches
    placed = []
    for number, row in enumerate(rows):
        at, line = 0, []
        for text, columns, height in row:
            while held.get(at, -1) >= number:
                line.append(("", 1))
                at += 1
                room -= 1
            line.append((text, columns))
            room -= columns
            if room < 0:
                return [[(text, 1) for text, _, _ in row] for row in rows]
            if height > 1:
                held.update(dict.fromkeys(range(at, at + columns), number + height - 1))
            at += columns
        placed.append(line)
    return placed


def _aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    cells = [[(text.split("\n"), columns) for text, columns in row] for row in _in_columns(rows)]
    widths = [0] * max((sum(columns for _, columns in row) for row in cells), default=0)
    for row in cells:
        at = 0
        for lines, columns in row:
            if columns == 1:
                widths[at] = min(WIDEST_COLUMN, max([widths[at], *map(len, lines)]))
            at += columns
    out = []
    for row in cells:
        ends = list(accumulate(columns for _, columns in row))
        room = [sum(widths[end - columns:end]) + 2 * (columns - 1) for (_, columns), end in zip(row, ends)]
        for k in range(max((len(lines) for lines, _ in row), default=0)):
            out.append("  ".join((lines[k] if k < len(lines) else "").ljust(width)
                                 for (lines, _), width in zip(row, room)).rstrip())
    return "\n".join(line for line in out if line)


class _Page:
    def __init__(self):
        self.open: list[tuple[str, bool]] = []
        self.counts: Counter[str] = Counter()
        # Open elements within each open cell, and outside of all cells.
        self.within: list[Counter[str]] = [Counter()]
        self.hidden = 0
        self.flows = [_Flow()]
        self.tables: list[list[list[tuple[str, int, int]]]] = []
        self.spans: list[tuple[int, int]] = []
        self.lists: list[int | None] = []

    def leave_head(self, tag: str | None = None) -> None:
        """Close a head left open, before an element of the body or, without ``tag``, before text."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> None:
        self.leave_head(tag)
        closes, scope = IMPLIED.get(tag, ((), ()))
        known = self.within[-1] if "td" in scope else self.counts
        if any(known[c] for c in closes):
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth][0]
                if name in closes:
                    self.close(depth)
                    break
                if name in scope:
                    break
        if tag == "br" and not self.hidden:
            self.flows[-1].breaks += 1
        if tag in BLOCKS:
            self.flows[-1].line(1 + (tag in SPACED_BLOCKS and not (tag in ("ul", "ol") and self.lists)))
        if tag in VOID:
            return
        named = _attributes(attributes) if attributes else {}
        unseen = tag in HIDDEN or "hidden" in named or bool(_UNSEEN.search(named.get("style", "")))
        self.open.append((tag, unseen))
        self.counts[tag] += 1
        if tag in CELLS:
            self.within.append(Counter())
        else:
            self.within[-1][tag] += 1
        self.hidden += unseen
        if tag in ("ul", "ol"):
            first = _NUMBER.match(named.get("start", ""))
            self.lists.append(int(first[1]) if first else 1) if tag == "ol" else self.lists.append(None)
        elif tag == "li" and not self.hidden:
            number = self.lists[-1] if self.lists else None
            self.flows[-1].mark = "  " * min(20, len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.flows.append(_Flow())
            self.spans.append((_span(named.get("colspan")), _span(named.get("rowspan"))))

    def end(self, tag: str) -> None:
        beyond_cell = tag in CELLS or tag in ("tr", "table", "thead", "tbody", "tfoot", "body", "html")
        if not (self.counts if beyond_cell else self.within[-1])[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name == tag:
                self.close(depth)
                return
            if name in CELLS and not beyond_cell:
                return

    def close(self, depth: int) -> None:
        """Close the element at this depth with all that is open in it."""
        while len(self.open) > depth:
            tag, unseen = self.open.pop()
            self.counts[tag] -= 1
            if tag in CELLS:
                self.within.pop()
            else:
                self.within[-1][tag] -= 1
            if tag in ("td", "th"):
                cell, spans = str(self.flows.pop()), self.spans.pop()
                if self.tables:
                    if not self.tables[-1]:
                        self.tables[-1].append([])
                    if not self.hidden:
                        self.tables[-1][-1].append((cell, *spans))
                else:
                    self.flows[-1].text(cell)
            elif tag == "table":
                rows = _aligned(self.tables.pop())
                self.flows[-1].text(rows, keep=True)
            elif tag in ("ul", "ol"):
                self.lists.pop()
            elif tag == "li":
                self.flows[-1].mark = ""
            self.hidden -= unseen
            if tag in BLOCKS:
                self.flows[-1].line(1 + (tag in SPACED_BLOCKS and not (tag in ("ul", "ol") and self.lists)))

    def text(self, text: str) -> None:
        if self.hidden and text and not text.isspace():
            self.leave_head()
        if not self.hidden and text:
            if "&" in text:
                text = html.unescape(text)
            self.flows[-1].text(text, keep=self.counts["pre"] > 0)


def visible_text(page: str | None) -> str | None:
    """The text a reader would see; null for a null page."""
    if page is None:
        return None
    state, at = _Page(), 0
    # No tag ends beyond the last >, but a comment left open hides all that follows.
    last = len(page) if page.rfind("<!--") > page.rfind("-->") else page.rfind(">") + 1
    while found := _MARKUP.search(page, at, last):
        state.text(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            state.end(tag)
            continue
        state.start(tag, found[3])
        if tag in RAW:
            closing = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            until = closing.start() if closing else len(page)
            state.text(page[at:until])
            at = until
    state.text(page[at:])
    state.close(0)
    return str(state.flows[0])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "html"):
            yield pa.record_batch({"page_id": part.column("page_id"), "text": pa.array(
                [visible_text(p) for p in part.column("html").to_pylist()], pa.string())})


def page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Id and visible ``text`` of every page; broken markup is read as far as it goes."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"page_id {kind}, text string").withColumnRenamed("page_id", id_col)


def visible_pages(spark, folder: str) -> DataFrame:
    """Visible text of the pages table."""
    return page_text(spark.read.parquet(f"{folder}/pages.parquet"))
