"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder closes and opens the tags that HTML lets authors leave
out.  As elements open and close, their text flows into lines: blocks start new
lines, paragraphs and headings keep a blank line, list items get markers and
indents, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T

from quotaflow.llm.text import arrow_column

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?>[^>"']|"[^"]*"|'[^']*'|["'])*+)>""",
    re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"']++))?""")
SPACE = re.compile(r"[ \t\n\f\r]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template title noscript iframe object video audio canvas datalist "
                   "noembed noframes annotation annotation-xml mphantom".split())
# Any other tag, and any text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
# Blank lines around these, a new line around the other blocks.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre xmp blockquote figure fieldset hr".split())
BLOCKS = SPACED | frozenset("html body address article aside details dialog dd div dt figcaption footer form header "
                            "hgroup legend li main nav search section summary caption center option optgroup".split())
# An opening tag ends the open elements on the left, up to the nearest element on the right.
SCOPE = frozenset("table template html".split())
IMPLIED_END = {
    **{block: (frozenset("p"), frozenset("button td th caption".split()) | SCOPE) for block in BLOCKS},
    "li": (frozenset("li p".split()), frozenset("ul ol td th".split()) | SCOPE),
    **{t: (frozenset("dt dd p".split()), frozenset("dl td th".split()) | SCOPE) for t in ("dt", "dd")},
    **{t: (frozenset("td th p caption".split()), SCOPE) for t in ("td", "th")},
    "tr": (frozenset("tr td th p caption colgroup".split()), SCOPE),
    **{t: (frozenset("thead tbody tfoot tr td th p caption colgroup".split()), SCOPE) for t in ("thead", "tbody", "tfoot")},
    "body": (frozenset(("head",)), frozenset()),
    "option": (frozenset(("option",)), frozenset(("select", "datalist")) | SCOPE),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select", "datalist")) | SCOPE),
}
FOREIGN = frozenset(("svg", "math"))
# Of a drawing, only the text in these is shown, and none in definitions.
DRAWN = frozenset(("text", "foreignobject"))
NOT_DRAWN = frozenset("defs symbol clippath mask pattern marker desc metadata".split())
# The parts of these formula elements stand apart.
APART = frozenset("mfrac mroot msub msup msubsup munder mover munderover mtr".split())
MAX_CELL_PADDING = 60


class Flow:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._gap = self._space = False
        self.indent, self.marker = "", ""

    def text(self, words: str) -> None:
        """Inline text; white space counts as one space, none at the ends of a line."""
        words = SPACE.sub(" ", words)
        if words.strip(" "):
            self._start((self._space or words[0] == " ") and bool(self._line))
            self._line.append(words.strip(" "))
            self._space = words[-1] == " "
        elif words:
            self._space = True

    def verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self._start(False)
                self.end_line()
            if line:
                self._start(False)
                self._line.append(line)

    def _start(self, space: bool) -> None:
        if not self._line:
            if self._gap and self.lines:
                self.lines.append("")
            self._gap = False
            self._line.append(self.indent + self.marker)
            self.indent, self.marker = self.indent + " " * len(self.marker), ""
        elif space:
            self._line.append(" ")

    def end_line(self, gap: bool = False) -> None:
        if self._line:
            self.lines.append("".join(self._line).rstrip())
        self._line, self._space, self._gap = [], False, self._gap or gap

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


def _attributes(attrs: str) -> dict[str, str]:
    return {k.lower(): (v or "").strip("\"'").lower() for k, v in ATTRIBUTE.findall(attrs)}


def _hidden(name: str, attrs: str) -> bool:
    if name in HIDDEN or name == "dialog" and "open" not in _attributes(attrs):
        return True
    if not attrs or not re.search("hidden|style", attrs, re.I):
        return False
    values = _attributes(attrs)
    style = re.sub(r"\s", "", values.get("style", ""))
    return "hidden" in values or "display:none" in style


def _visibility(attrs: str) -> bool | None:
    """Whether an element's style shows or hides its text, if it says so.  Unlike other hiding, parts can undo it."""
    if "visibility" not in attrs.lower():
        return None
    style = re.sub(r"\s", "", _attributes(attrs).get("style", ""))
    stated = re.findall("(?:^|;)visibility:(visible|hidden|collapse)", style)
    return stated[-1] == "visible" if stated else None


class Table:
    """Rows of cells, each a list of lines and the number of columns that it spans."""

    def __init__(self):
        self._rows: list[list[tuple[list[str], int]]] = []
        # Of each column: in how many more rows a cell from above stands in it.
        self._below: list[int] = []
        self._column = 0

    def add_row(self) -> None:
        self._skip(to_end=True)
        self._rows.append([])
        self._column = 0

    def _skip(self, to_end: bool = False) -> None:
        """Leave columns empty in which a cell from above stands; ``to_end`` also those that the row lacks."""
        while self._column < len(self._below) and (self._below[self._column] or to_end):
            if self._rows:
                self._rows[-1].append(([], 1))
            self._below[self._column] = max(0, self._below[self._column] - 1)
            self._column += 1

    def add_cell(self, lines: list[str], columns: int, rows: int) -> None:
        if not self._rows:
            self.add_row()
        self._skip()
        self._rows[-1].append((lines, columns))
        end = self._column + columns
        self._below += [0] * (end - len(self._below))
        self._below[self._column:end] = [rows - 1] * columns
        self._column = end

    def lines(self) -> Iterator[str]:
        """The rows as text with the columns aligned; a cell over several columns doesn't widen them."""
        widths = [0] * len(self._below)
        for row in self._rows:
            column = 0
            for cell, span in row:
                if span == 1 and cell:
                    widths[column] = max(widths[column], min(max(map(len, cell)), MAX_CELL_PADDING))
                column += span
        for row in self._rows:
            places, column = [], 0
            for cell, span in row:
                if cell:
                    places.append((cell, sum(widths[:column]) + 2 * column))
                column += span
            for k in range(max((len(cell) for cell, _ in places), default=0)):
                line = ""
                for cell, at in places:
                    if k < len(cell) and cell[k]:
                        line = (line + "  " if line else "").ljust(at) + cell[k]
                yield line


def _spans(attrs: str) -> tuple[int, int]:
    """Columns and rows that a cell spans, within the limits that HTML sets."""
    values = _attributes(attrs) if "span" in attrs.lower() else {}
    number = lambda name: int(values.get(name, "")) if re.fullmatch("[0-9]{1,9}", values.get(name, "")) else 1
    return min(max(number("colspan"), 1), 1000), min(max(number("rowspan"), 1), 65534)


class Page:
    """Builds the element stack of one page and renders it as the elements open and close."""

    def __init__(self):
        self._open: list[str] = []
        # How often each element is open, so that stray end tags needn't be looked for.
        self._count: Counter[str] = Counter()
        # Depths of closed <details>, of which only the summary shows.
        self._folded: list[int] = []
        self._hidden_from: int | None = None
        # Depths of the open elements that state whether they are visible, and what they state.
        self._visible: list[tuple[int, bool]] = []
        self._flow = Flow()
        self._lists: list[tuple[int, str, str]] = []
        # Of each open table: the flow around it and its cells.
        self._tables: list[tuple[Flow, Table]] = []
        self._spans: list[tuple[int, int]] = []
        self._pre = 0
        # The open drawings and formulas, and the elements with text in drawings.
        self._foreign: list[str] = []

    def render(self, source: str) -> str:
        at = 0
        # No tag ends after the last ">", so that a long text with stray "<" isn't searched again for each.
        last = source.rfind(">") + 1
        while True:
            tag = TAG.search(source, at, last)
            self._text(source[at:tag.start()] if tag else source[at:].partition("<!--")[0])
            if not tag:
                break
            at = tag.end()
            if not tag["name"]:
                if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                    break
                continue
            name = tag["name"].lower()
            if tag["close"]:
                self._end(name)
                continue
            self._begin(name, tag["attrs"])
            # Only in and of drawings and formulas does a slash close an element.
            if self._foreign and self._foreign[-1] != "foreignobject" and tag["attrs"].endswith("/") and name not in VOID:
                self._close()
                continue
            if name in RAW:
                end = re.compile(f"</{re.escape(name)}", re.I).search(source, at)
                start, at = at, end.start() if end else len(source)
                if name in ("textarea", "xmp"):
                    self._typed(source[start:at] if name == "xmp" else html.unescape(source[start:at]))
        while self._open:
            self._close()
        return "\n".join(self._flow.finish())

    def _text(self, raw: str) -> None:
        if raw and self._open and self._open[-1] == "head" and raw.strip():
            self._close()
        if raw and self._shown() and self._foreign[-1:] != ["svg"] and not self._in_fold():
            text = html.unescape(raw) if "&" in raw else raw
            if self._pre:
                self._flow.verbatim(text)
            elif not self._tables or self._open[-1] not in ("table", "tr", "tbody", "thead", "tfoot") or text.strip():
                self._flow.text(text)

    def _shown(self) -> bool:
        return self._hidden_from is None and (not self._visible or self._visible[-1][1])

    def _in_fold(self) -> bool:
        return bool(self._folded) and len(self._open) == self._folded[-1]

    def _typed(self, text: str) -> None:
        """Text shown as it is typed, on lines of its own."""
        if text and self._shown():
            self._flow.end_line()
            self._flow.verbatim(text.removeprefix("\n"))
            self._flow.end_line()

    def _begin(self, name: str, attrs: str) -> None:
        if self._open and self._open[-1] == "head" and name not in IN_HEAD:
            self._close()
        ended, scope = IMPLIED_END.get(name, (frozenset(), frozenset()))
        if any(self._count[e] for e in ended):
            last = None
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i] in scope:
                    break
                if self._open[i] in ended:
                    last = i
                elif name not in ("tr", "td", "th", "thead", "tbody", "tfoot", "li", "dt", "dd") and self._open[i] in BLOCKS:
                    break
            while last is not None and len(self._open) > last:
                self._close()
        if name in ("td", "th") and self._open and self._open[-1] in ("table", "thead", "tbody", "tfoot"):
            self._begin("tr", "")
        if self._hidden_from is None:
            if name in VOID:
                if name in ("br", "hr") and self._shown() and not self._in_fold():
                    if name == "br":
                        self._flow._start(False)
                    self._flow.end_line(name == "hr")
                return
            if _hidden(name, attrs) or self._foreign and name in NOT_DRAWN or self._in_fold() and name != "summary":
                self._hidden_from = len(self._open)
            else:
                self._show(name, attrs)
        if name not in VOID:
            self._open.append(name)
            self._count[name] += 1
            visible = _visibility(attrs)
            if visible is not None:
                self._visible.append((len(self._open), visible))
            if name == "details" and self._hidden_from is None and "open" not in _attributes(attrs):
                self._folded.append(len(self._open))
            if name in FOREIGN or self._foreign and name in DRAWN:
                self._foreign.append(name)

    def _show(self, name: str, attrs: str) -> None:
        if self._foreign and name in DRAWN:
            self._flow.end_line()
        if name in BLOCKS:
            self._flow.end_line(name in SPACED and not (name in ("ul", "ol") and self._lists))
        if name in ("ul", "ol"):
            start = re.search(r"\bstart\s*=\s*[\"']?(\d{1,9})", attrs, re.I) if name == "ol" else None
            self._lists.append((int(start[1]) if start else 1, name, self._flow.indent))
        elif name == "li":
            number, kind, indent = self._lists[-1] if self._lists else (1, "ul", "")
            self._flow.indent, self._flow.marker = indent, f"{number}. " if kind == "ol" else "- "
            if self._lists:
                self._lists[-1] = (number + 1, kind, indent)
        elif name == "table":
            self._tables.append((self._flow, Table()))
        elif name == "tr" and self._tables:
            self._tables[-1][1].add_row()
        elif name in ("td", "th") and self._tables:
            self._flow = Flow()
            self._spans.append(_spans(attrs))
        elif name == "pre":
            self._pre += 1

    def _end(self, name: str) -> None:
        if name == "p" and not self._count["p"]:
            self._begin("p", "")
        for i in range(len(self._open) - 1, -1, -1) if self._count[name] else ():
            if self._open[i] == name:
                while len(self._open) > i:
                    self._close()
                return
            if self._open[i] in ("table", "td", "th") and name not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def _close(self) -> None:
        if self._in_fold():
            self._folded.pop()
        if self._visible and self._visible[-1][0] == len(self._open):
            self._visible.pop()
        name = self._open.pop()
        self._count[name] -= 1
        drawn = bool(self._foreign) and name == self._foreign[-1]
        if drawn:
            self._foreign.pop()
        if self._hidden_from is not None:
            if len(self._open) == self._hidden_from:
                self._hidden_from = None
            return
        if drawn and name in DRAWN:
            self._flow.end_line()
        elif self._open and self._open[-1] in APART:
            self._flow.text(" ")
        if name in ("td", "th") and self._tables:
            self._tables[-1][1].add_cell(self._flow.finish(), *self._spans.pop())
            self._flow = self._tables[-1][0]
        elif name == "table" and self._tables:
            self._flow, table = self._tables.pop()
            for line in table.lines():
                if line:
                    self._flow.verbatim(line)
                    self._flow.end_line()
        elif name in ("ul", "ol") and self._lists:
            self._flow.end_line()
            self._flow.indent, self._flow.marker = self._lists.pop()[2], ""
        elif name == "pre":
            self._pre -= 1
        if name in BLOCKS:
            self._flow.end_line(name in SPACED and not (name in ("ul", "ol") and self._lists))


def visible_text(source: Column) -> Column:
    """The visible text of an HTML page.

    Scripts, styles, the head, closed dialogs and details, and elements hidden
    by attribute or inline style are left out.  Broken markup is read as far as
    it goes: an unclosed element ends with the page.  A null page gives null, an
    empty one an empty text.
    """

    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([None if page is None else Page().render(page) for page in column.to_pylist()], pa.string())

    return arrow_column(render, T.StringType(), source)
