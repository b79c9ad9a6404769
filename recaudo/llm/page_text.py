"""Render web pages as the text a reader would see.

A tokenizer feeds a tree builder that supplies the tags HTML lets authors leave
out.  Its open elements decide what is visible and how it is laid out: blocks on
lines of their own, paragraphs set apart, list items marked and indented, table
cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import other_columns, unpacked, with_rest

#: Quotes enclose a value only right after its equals sign; elsewhere they are ordinary characters.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^ \t\n\r\f/>]*+)"""
    r"""((?:[ \t\n\r\f]++|/(?!>)|[^ \t\n\r\f/>][^ \t\n\r\f/>=]*+(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^ \t\n\r\f>]*+))?+)*+(?=/?>)|[^>]*+)(/?)>""", re.S
)
SPACE = re.compile(r"[ \t\n\r\f]+")
#: An attribute's name, and its value in double, in single or without quotes.
ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+(?:"([^"]*)"|'([^']*)'|([^ \t\n\r\f>]*+)))?+""")
SHOWN = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head title script style template noscript iframe noembed noframes datalist audio video canvas object".split())
#: Parts of formulas and drawings that are never drawn where they stand.
UNDRAWN = frozenset("annotation annotation-xml defs desc metadata symbol title".split())
#: Elements of formulas and drawings whose content is HTML again.
HTML_INSIDE = frozenset("foreignobject desc title mi mo mn ms mtext".split())
#: HTML that ends a formula or drawing left open.
ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure form fieldset".split())
BLOCKS = APART | frozenset("address article aside body dd details dialog div dt figcaption footer header hr html legend li main menu nav section summary caption tr".split())
#: Elements that can stand in a head; any other, and any text, ends it.
IN_HEAD = frozenset("title meta link base script style noscript template".split())
#: A new element of the first kind ends an open one of the second, up to the nearest of the third.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, {"html"}),
}
#: A paragraph ends where any of these begins.
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "tr", "caption"}
#: What closing tags don't reach beyond.
SCOPES = frozenset({"table", "td", "th", "foreignobject"})
#: Closing tags of other elements don't reach beyond these.
SPECIAL = SCOPES | BLOCKS | frozenset("button marquee object select tbody template tfoot thead".split())
#: Elements that only format text; their closing tags leave blocks open that began inside.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
#: Table columns are padded as long as that takes at most so many characters for each of text, and this many beside.
PADDING, FREE_PADDING = 4, 10_000
#: Widest padding in tables that would take more.
WIDEST = 40


def _attributes(raw: str) -> dict[str, str]:
    """Values by lower-case name; the first of several attributes with one name counts."""
    return {name.lower(): unescape(a or b or c) for name, a, b, c in reversed(ATTRIBUTE.findall(raw))}


def _hides(raw: str, drawn: bool) -> tuple[bool, bool | None]:
    """Do these attributes take their element out, and do they make its text invisible (None: as around it)?

    In drawings, properties can be attributes of their own.
    """
    lower = raw.lower()
    if "hidden" not in lower and "none" not in lower and "visib" not in lower:
        return False, None
    given = _attributes(raw)
    style = {name: given[name].strip().lower() for name in ("display", "visibility") if drawn and name in given}
    style |= {name.lower(): value.lower() for name, value in SHOWN.findall(given.get("style", ""))}
    visibility = {"hidden": True, "collapse": True, "visible": False}.get(style.get("visibility", ""))
    return "hidden" in given or style.get("display") == "none", visibility


class _Lines:
    """Text under construction: runs of spaces fold, breaks wait until text follows."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.mark = 0, False, ""

    def end_line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, as_is: bool) -> None:
        if not as_is:
            folded = SPACE.sub(" ", text)
            self.space |= folded.startswith(" ")
            text = folded.strip(" ")
        if not text:
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space:
            self.parts.append(" ")
        self.parts += (self.mark, text)
        self.breaks, self.space, self.mark = 0, not as_is and folded.endswith(" "), ""

    def text(self) -> str:
        return "".join(self.parts)


class _Element:
    __slots__ = ("drawn", "given", "gone", "invisible", "lines", "number", "rows", "span", "tag")

    def __init__(self, tag: str, lines: _Lines, gone: bool = False, invisible: bool = False, drawn: bool = False):
        self.tag, self.lines, self.span = tag, lines, 1
        self.gone, self.invisible = gone, invisible  # what is inside an invisible element can be visible again
        self.drawn = drawn  # part of a formula or drawing
        self.number, self.rows, self.given = 0, None, {}

    @property
    def hidden(self) -> bool:
        return self.gone or self.invisible


def _shown_options(select: dict[str, str], options: list[tuple[dict[str, str], str]]) -> list[str]:
    """What a closed menu shows, the chosen option; a list box shows all.  Both take attributes, options their text too."""
    if "multiple" in select or select.get("size", "").strip() not in ("", "0", "1"):
        return [text for given, text in options if "hidden" not in given]
    chosen = [text for given, text in options if "selected" in given][-1:]
    return chosen or [text for given, text in options if "disabled" not in given][:1]


def _span(attributes: str) -> int:
    """How many columns a cell takes; browsers read at most 1,000."""
    given = _attributes(attributes).get("colspan", "").strip() if "colspan" in attributes.lower() else ""
    return min(max(int(given), 1), 1000) if given.isascii() and given.isdigit() and len(given) < 10 else 1


def _padding(cells: list[tuple[int, list[str]]], starts: dict[int, int]) -> int:
    """About the spaces that a row takes: each line reaches to its last cell."""
    spaces, seen = 0, 0
    for at, lines in reversed(cells):
        spaces += starts[at] * max(0, len(lines) - seen)
        seen = max(seen, len(lines))
    return spaces


def _laid_out(rows: list[list[tuple[str, int]]]) -> str:
    """Cells, each with its number of columns, in columns as wide as their longest line.

    Cells of several lines go on within their column.  Where a few long lines would
    pad very many others, they run over the width of their column instead.
    """
    placed, widths, size = [], {}, 0
    for row in rows:
        at, cells = 0, []
        for text, span in row:
            lines = text.split("\n")
            widths[at] = max(widths.get(at, 0), *map(len, lines if span == 1 else [""]))
            if text:
                cells.append((at, lines))
                size += len(text)
            at += span
        if cells:
            placed.append(cells)
    columns = sorted(widths)
    for widest in (None, WIDEST, 0):
        starts, start = {}, 0
        for column in columns:
            starts[column] = start
            start += (widths[column] if widest is None else min(widths[column], widest)) + 2 if widest != 0 else 0
        if sum(_padding(cells, starts) for cells in placed) <= PADDING * size + FREE_PADDING:
            break
    out = []
    for cells in placed:
        for parts in zip_longest(*(lines for _, lines in cells), fillvalue=""):
            line, length = [], 0
            for (at, _), part in zip(cells, parts, strict=True):
                if part:
                    gap = max(starts[at] - length, 2 if length else 0)
                    line += (" " * gap, part)
                    length += gap + len(part)
            out.append("".join(line))
    return "\n".join(out)


class _Builder:
    def __init__(self):
        self.root = _Lines()
        self.open = [_Element("", self.root)]
        self.names: Counter[str] = Counter()  # of the open elements
        self.lists = self.pre = 0

    def write(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        if self.open[-1].tag == "head" and text.strip(" \t\n\r\f"):
            self.close()
        if not self.open[-1].hidden:
            self.open[-1].lines.write(text, as_is=self.pre > 0)

    def start(self, tag: str, attributes: str, closed: bool = False) -> None:
        """Open an element; ``closed`` if its tag ends with a slash, which counts in formulas and drawings only."""
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close()
        while tag in ENDS_DRAWING and self.open[-1].drawn and self.open[-1].tag not in HTML_INSIDE:
            self.close()
        if tag in ENDS_PARAGRAPH:
            self.end_until({"p"}, SCOPES)
        if tag in IMPLIED_END:
            ended, limit = IMPLIED_END[tag]
            while self.end_until(ended, limit):
                pass
        if tag in ("td", "th") and self.open[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self.start("tr", "")
        over = self.open[-1]
        drawn = tag in ("svg", "math") or over.drawn and over.tag not in HTML_INSIDE
        if tag == "br":
            over.lines.breaks, over.lines.space = over.lines.breaks + 1, False
        elif tag in BLOCKS:
            over.lines.end_line(2 if tag in APART and not (self.lists and tag in ("ul", "ol")) else 1)
        elif drawn and tag in ("text", "mtr"):
            over.lines.end_line(1)
        elif drawn and tag == "mtd":
            over.lines.space = True
        if tag in VOID or drawn and closed:
            return
        gone, invisible = _hides(attributes, drawn) if tag != "option" else (False, None)
        gone = gone or over.gone or tag in UNSEEN or drawn and tag in UNDRAWN
        element = _Element(tag, over.lines, gone, over.invisible if invisible is None else invisible, drawn)
        if tag == "table":
            element.rows = []
        elif tag == "tr" and (table := self.nearest("table")) is not None:
            table.rows.append([])
        elif tag in ("td", "th") and self.nearest("table") is not None:
            element.lines, element.span = _Lines(), _span(attributes)
        elif tag == "select" or tag == "option" and self.nearest("select") is not None:
            element.lines, element.rows, element.given = _Lines(), [], _attributes(attributes)
        elif tag == "li":
            over.number += 1
            element.lines.mark = "  " * (self.lists - 1) + (f"{over.number}. " if over.tag == "ol" else "- ")
        self.lists += tag in ("ul", "ol")
        self.pre += tag == "pre"
        self.open.append(element)
        self.names[tag] += 1

    def nearest(self, tag: str) -> _Element | None:
        return next((x for x in reversed(self.open) if x.tag == tag), None)

    def end_until(self, tags: set[str] | frozenset[str], limit: set[str] | frozenset[str]) -> bool:
        """Close the nearest open element of ``tags`` and all in it, unless one of ``limit`` comes first."""
        if not any(self.names[tag] for tag in tags):
            return False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self.close()
                return True
            if self.open[i].tag in limit:
                return False
        return False

    def end(self, tag: str) -> None:
        """Read a closing tag."""
        if tag in ("table", "tr", "tbody", "thead", "tfoot"):
            self.end_until({tag}, {"table"} - {tag})
        elif tag in SPECIAL or self.open[-1].drawn:
            self.end_until({tag}, SCOPES - {tag})
        elif not self.end_until({tag}, SPECIAL) and tag in FORMATTING and self.names[tag]:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in SCOPES:
                    return
                if self.open[i].tag == tag:
                    del self.open[i]
                    self.names[tag] -= 1
                    return

    def close(self) -> None:
        element = self.open.pop()
        self.names[element.tag] -= 1
        tag, lines = element.tag, self.open[-1].lines
        self.lists -= tag in ("ul", "ol")
        self.pre -= tag == "pre"
        if tag == "li":
            element.lines.mark = ""
        if tag == "option" and (select := self.nearest("select")) is not None:
            select.rows.append((element.given, element.given.get("label") or element.lines.text()))
        elif tag == "select" and not element.hidden:
            for i, text in enumerate(_shown_options(element.given, element.rows)):
                lines.end_line(1 if i else 0)
                lines.write(f" {text} ", as_is=False)
        elif element.lines is not lines and not element.gone:  # a cell
            if (table := self.nearest("table")) is not None:
                table.rows = table.rows or [[]]
                table.rows[-1].append((element.lines.text(), element.span))
        elif tag == "table" and not element.gone and (text := _laid_out(element.rows)):
            lines.end_line(2)
            lines.write(text, as_is=True)
        if element.drawn and tag in ("text", "mtr"):
            lines.end_line(1)
        if tag in BLOCKS:
            lines.end_line(2 if tag in APART and not (self.lists and tag in ("ul", "ol")) else 1)


def render(html: str) -> str:
    """The visible text of a page.  Broken markup is read as browsers would, never refused."""
    builder, at = _Builder(), 0
    while True:
        token = TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text:
            builder.write(text)
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if tag == "br":
                builder.start("br", "")
            else:
                builder.end(tag)
            continue
        builder.start(tag, token[3], closed=bool(token[4]))
        if tag in RAW and not builder.open[-1].drawn:  # its content is no markup
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])|\Z", re.I).search(html, at)
            if tag in ("textarea", "xmp"):
                builder.open[-1].lines.write(unescape(html[at : end.start()]), as_is=True)
            at = end.start()
    while len(builder.open) > 1:
        builder.close()
    return builder.root.text()


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the pages' HTML by ``text``, what a reader sees of it.

    Returns the other input columns and ``text``, which replaces a column of that
    name.  Null and empty pages, and pages without visible text, give an empty text.
    """
    packed = pages.select(F.coalesce(F.col(html_col), F.lit("")).alias("html"), other_columns(pages, html_col))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                yield pa.RecordBatch.from_pydict({"rest": part["rest"], "text": pa.array([render(x.as_py()) for x in part["html"]], pa.string())})

    return unpacked(packed.mapInArrow(per_task, with_rest(packed, "text string")), pages, html_col, ["text"])
