"""Visible text of web pages, laid out as a reader sees it.

A forgiving tree builder supplies the tags that authors leave out and drops the
ones that match nothing.  Hidden elements are skipped.  Everything else is
written in reading order: paragraphs apart, list items with their markers and
indentation, table cells in aligned columns, preformatted text as it stands.
Nothing recurses, so pages may be nested to any depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
UNSEEN = RAW - {"textarea"} | {"head", "svg", "datalist", "object", "audio", "video", "canvas"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "form",
                   "li", "dt", "dd", "tr", "caption", "address", "fieldset", "legend", "figcaption", "details",
                   "summary", "hr", "option", "center"}
# A tag that opens ends an open tag of its row, up to the element named last.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
        "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}),
        "tbody": ({"thead", "tbody", "tfoot", "tr"}, {"table"}), "tfoot": ({"thead", "tbody", "tr"}, {"table"}),
        "body": ({"head"}, {"html"})}
SCOPE = {"table", "td", "th", "caption"}
STRUCTURE = {"table", "tr", "tbody", "thead", "tfoot", "body", "html"}  # their end tags also reach out of a cell
# What can stand in a head; anything else ends it.
HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style",
        "template", "title"}
HIDING = re.compile("hidden|style", re.I)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?""")
NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
START = re.compile(r"""start\s*=\s*["']?(\d{1,9})""", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
DIGITS = re.compile(r"\s*0*([0-9]{1,9})")
WIDEST = 40


def tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Split markup into ('text', text, ''), ('open', name, attributes) and ('close', name, '')."""
    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        if start < 0:
            start = size
        if start > at:
            yield "text", html[at:start], ""
        if start == size:
            return
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        name = NAME.match(html, start + 1)
        if not name and html[start + 1:start + 2] not in ("!", "?", "/"):
            yield "text", "<", ""
            at = start + 1
            continue
        end = html.find(">", start)
        for quote in "\"'":
            if f"={quote}" in html[start:end] and html.count(quote, start, end) % 2:
                closing = html.find(quote, end)
                end = html.find(">", closing) if closing >= 0 else end
        end = size if end < 0 else end
        at = end + 1
        if not name:
            continue
        tag = name[1].lower()
        if html[start + 1] == "/":
            yield "close", tag, ""
            continue
        yield "open", tag, html[name.end():end]
        if tag in RAW:
            close = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            inner_end = close.start() if close else size
            if tag == "textarea":
                yield "text", html[at:inner_end], ""
            at = inner_end


def read_attributes(attributes: str) -> dict[str, str]:
    """Values by lower-case name; of repeated attributes the first counts."""
    values: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        values.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return values


def visibility(tag: str, attributes: str) -> tuple[bool, bool | None]:
    """Whether an element is left out with all that it holds, and whether its own text shows (None: as around it)."""
    if tag in UNSEEN:
        return True, None
    if tag != "dialog" and not HIDING.search(attributes):
        return False, None
    values, style = read_attributes(attributes), {}
    for declaration in sorted(unescape(values.get("style", "")).lower().split(";"), key=lambda d: "!" in d):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    gone = "hidden" in values or style.get("display") == "none" or tag == "dialog" and "open" not in values
    return gone, {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility", ""))


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    """How many columns or rows a cell covers; ``most`` is the standard's limit."""
    digits = DIGITS.match(attributes.get(name, ""))
    return min(max(int(digits[1]), 1), most) if digits else 1


class Page:
    """Text being laid out: finished lines, the line under way and the space owed before the next one."""

    def __init__(self):
        self.lines, self.line, self.gap = [], [], 0

    def add(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, gap: int = 0, indent: str = "") -> None:
        text = "".join(self.line).rstrip()
        if text:
            self.put([indent + text])
        self.line = []
        self.gap = max(self.gap, gap)

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.lines.extend(lines)
        self.gap = 0


@dataclass
class Cell:
    """A table cell: its lines once they are laid out, and how many columns and rows it covers."""

    columns: int = 1
    rows: int = 1
    lines: list[str] = field(default_factory=list)


def _table(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table with its columns aligned; a cell wider than ``WIDEST`` pushes its own row only.

    A cell's text stands in the first row and column that it covers, and other cells keep clear of the rest.
    """
    widths: list[int] = []
    taken: dict[int, int] = {}  # column: number of the row from which it is free again
    placed = []
    for number, row in enumerate(rows):
        at, places = 0, []
        for cell in row:
            while taken.get(at, 0) > number:
                at += 1
            places.append(at)
            if cell.rows > 1:
                taken.update(dict.fromkeys(range(at, at + cell.columns), number + cell.rows))
            widths.extend([0] * (at + 1 - len(widths)))
            if cell.columns == 1:
                widths[at] = max(widths[at], *(min(WIDEST, len(line)) for line in cell.lines), 0)
            at += cell.columns
        placed.append(places)
    for row, places in zip(rows, placed):
        for cell, at in zip(row, places):
            covered = widths[at:at + cell.columns]
            need = max((min(WIDEST, len(line)) for line in cell.lines), default=0) - sum(covered) - 2 * (len(covered) - 1)
            widths[at + len(covered) - 1] += max(need, 0)
    starts = [0, *accumulate(w + 2 if w else 0 for w in widths)]  # empty columns take no room
    out = []
    for row, places in zip(rows, placed):
        for k in range(max((len(cell.lines) for cell in row), default=0)):
            line, pushed = "", 0
            for cell, at in zip(row, places):
                if k < len(cell.lines) and cell.lines[k]:
                    line = line.ljust(starts[at] + pushed) + cell.lines[k]
                    pushed = max(pushed, len(line) + 2 - starts[min(at + cell.columns, len(widths))])
            out.append(line.rstrip())
    return out


def visible_text(html: str | None) -> str:
    """All visible text of a page; an empty string for null or empty markup."""
    page, open_tags, lists, marker = Page(), [], [], ""
    outer: list[tuple[Page, list, list, str]] = []  # of each table: the page around it, its rows, the lists around it
    places = defaultdict(list)  # where open tags of each name stand in ``open_tags``
    hidden, verbatim, shown = 0, 0, True

    def last(names: Iterable[str]) -> int:
        return max((places[n][-1] for n in names if places[n]), default=-1)

    def indent() -> str:
        nonlocal marker
        lead = "  " * max(0, len(lists) - 1)
        lead, marker = (lead + marker if marker else lead + "  " * bool(lists)), ""
        return lead

    def end_line(gap=0):
        page.end_line(gap, indent() if "".join(page.line).strip() else "")

    def close() -> None:
        nonlocal page, hidden, verbatim, shown, lists, marker
        tag, was_hidden, laid_out, shown = open_tags.pop()
        places[tag].pop()
        hidden -= was_hidden
        verbatim -= tag == "pre" and laid_out
        if not laid_out:
            return
        if tag in BLOCKS:
            end_line(int(tag in SPACED and not (tag in ("ul", "ol") and len(lists) > 1)))
        if tag in ("ul", "ol") and lists:
            lists.pop()
        elif tag == "li":
            marker = ""
        elif tag in ("td", "th") and outer and outer[-1][1]:
            end_line()
            outer[-1][1][-1][-1].lines = page.lines
            page = Page()
        elif tag == "table":
            end_line()
            around, rows, lists, marker = outer.pop()
            caption, page = page.lines, around
            if caption or rows:
                page.put([*caption, *_table(rows)])
            page.gap = 1

    for kind, value, attributes in tags(html or ""):
        if open_tags and open_tags[-1][0] == "head" and (
                kind == "open" and value not in HEAD or kind == "text" and value.strip(" \t\n\r\f")):
            close()
        if kind == "text":
            if hidden or not shown:
                continue
            value = unescape(value) if "&" in value else value
            if verbatim:
                first, *rest = value.split("\n")
                page.line.append(first)
                for line in rest:
                    page.lines.append("".join(page.line).rstrip())
                    page.line = [line]
            else:
                page.add(value)
        elif kind == "open":
            if value in ENDS:
                ended, limit = ENDS[value]
                while last(ended) > last(limit):
                    close()
            if value in BLOCKS and last(["p"]) > last(SCOPE):
                for _ in range(len(open_tags) - last(["p"])):
                    close()
            unseen, own = visibility(value, attributes)
            if value in VOID:
                if not hidden and not unseen and value in ("br", "hr"):
                    end_line()
                continue
            hidden += unseen
            places[value].append(len(open_tags))
            open_tags.append((value, unseen, not hidden, shown))
            shown = shown if own is None else own
            if hidden:
                continue
            if value in BLOCKS:
                end_line(int(value in SPACED and not (value in ("ul", "ol") and lists)))
            if value == "pre":
                end_line()
                page.put([])
                verbatim += 1
            elif value in ("ul", "ol"):
                start = START.search(attributes)
                lists.append(None if value == "ul" else int(start[1]) if start else 1)
            elif value == "li":
                marker = "- "
                if lists and lists[-1] is not None:
                    marker = f"{lists[-1]}. "
                    lists[-1] += 1
            elif value == "table":
                outer.append((page, [], lists, marker))
                page, lists, marker = Page(), [], ""
            elif value == "tr" and outer:
                outer[-1][1].append([])
            elif value in ("td", "th") and outer:
                if not outer[-1][1]:
                    outer[-1][1].append([])
                spans = read_attributes(attributes) if "span" in attributes.lower() else {}
                outer[-1][1][-1].append(Cell(_span(spans, "colspan", 1000), _span(spans, "rowspan", 65534)))
        else:
            found = last([value])
            if found >= 0 and (value in STRUCTURE or found >= last(SCOPE)):
                for _ in range(len(open_tags) - found):
                    close()
    while open_tags:
        close()
    end_line()
    return "\n".join(page.lines)


def extract(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the visible text of ``html_col``, to ``pages``; other columns stay.

    Null markup gives an empty text.  A column already named ``out`` is replaced.
    """

    @F.arrow_udf("string")
    def laid_out(column: pa.Array) -> pa.Array:
        return pa.array([visible_text(x.as_py()) for x in column], pa.string())

    return pages.withColumn(out, laid_out(F.col(html_col)))
