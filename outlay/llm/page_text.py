"""The visible text of web pages, laid out as a browser would place it.

A tree builder follows the markup with a stack of open elements, adds the end
tags that HTML lets authors leave out, and reports elements and text in tree
order; names inside drawings and formulas begin with svg: and math:. The layout turns them into lines: blocks stand apart, list items carry
their marks, preformatted text keeps its spaces and table cells are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset(
    "head script style template noscript iframe noembed noframes object audio video canvas datalist title meta link"
    " svg:title svg:desc svg:metadata svg:script svg:style"
    # Not drawn where they stand.
    " svg:defs svg:symbol svg:clippath svg:mask svg:marker svg:pattern"
    " math:annotation math:annotation-xml math:mphantom".split()
)
# Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre xmp blockquote figure fieldset hr menu".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer main nav address li dt dd tr caption figcaption form details summary legend center dir".split()
)
PREFORMATTED = frozenset("pre xmp".split())
# A start tag ends these open elements, if no element of the second set stands between.
_CELLS = frozenset("td th".split())
_ROWS = frozenset("thead tbody tfoot".split())
ENDED_BY = {
    "li": (frozenset(["li"]), frozenset("ul ol menu dir".split())),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])),
    "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "optgroup": (frozenset("option optgroup".split()), frozenset(["select"])),
    **dict.fromkeys("select input textarea".split(), (frozenset(["select"]), frozenset("table td th caption template".split()))),
    "tr": (_CELLS | {"tr", "caption"}, frozenset(["table"])),
    "td": (_CELLS, frozenset("tr table".split())),
    "th": (_CELLS, frozenset("tr table".split())),
    **dict.fromkeys(_ROWS, (_CELLS | _ROWS | {"tr", "caption"}, frozenset(["table"]))),
    "body": (frozenset(["head"]), frozenset()),
}
# All else that stands directly in a head ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
# End tags don't reach through these.
SCOPES = frozenset("table td th caption template html svg:foreignobject".split())
# Drawings and formulas have rules of their own, but these parts of them hold HTML,
HOLD_HTML = frozenset("svg:foreignobject svg:desc svg:title math:mi math:mo math:mn math:ms math:mtext math:annotation-xml".split())
# and these tags end them.
END_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre"
    " ruby s small span strong strike sub sup table tt u ul var".split()
)
# Their parts stand apart from each other.
_APART = frozenset("math:mfrac math:mroot math:mtable math:mtr".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(>?)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNDRAWN = re.compile(r"(?<![\w-])(?:display\s*=\s*[\"']?none|visibility\s*=\s*[\"']?(?:hidden|collapse))", re.I)
_HIDING = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# As in browsers, elements don't nest deeper; those beyond stand beside each other.
DEEPEST = 512


def _attributes(attributes: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}


def _hidden(tag: str, attributes: str) -> bool:
    if tag in UNSEEN or tag.startswith("svg") and _UNDRAWN.search(attributes):
        return True
    lowered = attributes.lower()
    if "hidden" not in lowered and "style" not in lowered:
        return tag == "dialog" and "open" not in lowered
    found = _attributes(attributes)
    return "hidden" in found or bool(_HIDING.search(unescape(found.get("style", "")))) or (tag == "dialog" and "open" not in found)


def _drawn(attributes: str, inherited: bool) -> bool:
    """Whether an element's own text is drawn; the elements in it may choose otherwise."""
    if "visibility" not in attributes.lower():
        return inherited
    chosen = _VISIBILITY.findall(unescape(_attributes(attributes).get("style", "")))
    return chosen[-1].lower() == "visible" if chosen else inherited


def _button_label(attributes: str) -> str:
    """What a button made with an input element says; empty for other inputs."""
    found = _attributes(attributes)
    usual = {"submit": "Submit", "reset": "Reset", "button": ""}.get(found.get("type", "").lower())
    return "" if usual is None else unescape(found.get("value", usual))


def _columns(attributes: str) -> int:
    """Number of columns that a table cell spans."""
    number = re.match(r"\s*\d{1,9}", _attributes(attributes).get("colspan", "")) if "colspan" in attributes.lower() else None
    return min(max(int(number[0]), 1), 1000) if number else 1


def elements(html: str) -> Iterator[tuple[str, str, str]]:
    """("start", tag, attributes), ("end", tag, "") and ("text", text, "") in tree order, every start with its end."""
    opened: list[str] = []
    # What names in each open element begin with.
    spaces = [""]
    at, end = 0, len(html)

    def closed(down_to: int) -> Iterator[tuple[str, str, str]]:
        while len(opened) > down_to:
            spaces.pop()
            yield "end", opened.pop(), ""

    while at < end:
        found = _MARKUP.search(html, at)
        start = found.start() if found else end
        if start > at:
            text = unescape(html[at:start])
            if opened and opened[-1] == "head" and text.strip(" \t\n\f\r"):
                yield from closed(len(opened) - 1)
            yield "text", text, ""
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if tag and not found[4]:
            # The page ends inside a tag, which shows nothing.
            break
        if not tag:
            if found[0] == "<![CDATA[":
                stop = html.find("]]>" if spaces[-1] else ">", at)
                if spaces[-1]:
                    yield "text", html[at : stop if stop >= 0 else end], ""
                at = end if stop < 0 else stop + (3 if spaces[-1] else 1)
            continue
        if opened and opened[-1] == "head" and tag not in IN_HEAD and (not found[1] or tag == "br"):
            yield from closed(len(opened) - 1)
        if spaces[-1]:
            if not found[1] and tag in END_FOREIGN or found[1] and tag in ("br", "p"):
                yield from closed(max(i for i, space in enumerate(spaces) if not space))
            elif f"{spaces[-1]}{tag}" in opened or not found[1] and tag not in ("svg", "math"):
                tag = spaces[-1] + tag
        elif found[1] and tag not in opened:
            # The end of a part that holds HTML.
            tag = next((space + tag for space in ("svg:", "math:") if space + tag in HOLD_HTML), tag)
        if found[1]:
            if tag == "br":
                yield from (("start", "br", ""), ("end", "br", ""))
            for i in range(len(opened) - 1, -1, -1):
                if opened[i] == tag:
                    yield from closed(i)
                    break
                if opened[i] in SCOPES and tag not in SCOPES | _ROWS | {"tr", "body"}:
                    break
            continue
        if tag in BLOCKS and "p" in opened:
            i = len(opened) - 1
            while opened[i] != "p" and opened[i] not in SCOPES:
                i -= 1
            if opened[i] == "p":
                yield from closed(i)
        if tag in ENDED_BY:
            ended, within = ENDED_BY[tag]
            last = None
            for i in range(len(opened) - 1, -1, -1):
                if opened[i] in within:
                    break
                if opened[i] in ended:
                    last = i
            if last is not None:
                yield from closed(last)
        if len(opened) >= DEEPEST:
            yield from closed(DEEPEST - 1)
        if opened and opened[-1] in _APART:
            yield "text", " ", ""
        yield "start", tag, found[3]
        if tag in VOID or found[3].endswith("/") and tag not in BLOCKS | RAW:
            yield "end", tag, ""
            continue
        opened.append(tag)
        spaces.append(f"{tag}:" if tag in ("svg", "math") else "" if tag in HOLD_HTML else spaces[-1])
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            if tag in ("textarea", "xmp"):
                text = html[at : stop.start() if stop else end]
                yield "text", text if tag == "xmp" else unescape(text), ""
            yield from closed(len(opened) - 1)
            at = stop.end() if stop else end
    yield from closed(0)


class _Flow:
    """Lines of one block context: the page or a table cell."""

    def __init__(self, columns: int = 1) -> None:
        self.columns = columns
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = 0
        self.mark = ""
        self.lists: list[int | None] = []
        self.kept = 0

    def break_line(self, gap: int = 0) -> None:
        text = "".join(self.inline)
        self.inline.clear()
        rows = text.strip("\n").split("\n") if self.kept else [" ".join(text.split())]
        if any(row.strip() for row in rows):
            if self.lines and self.gap:
                self.lines.append("")
            self.gap = 0
            indent = "  " * max(0, len(self.lists) - 1)
            for row in rows:
                self.lines.append((indent + (self.mark or "  " * bool(self.lists)) + row).rstrip())
                self.mark = ""
        self.gap = max(self.gap, gap)

    def add_lines(self, lines: list[str]) -> None:
        self.break_line()
        if self.lines and self.gap and lines:
            self.lines.append("")
        self.gap = 0 if lines else self.gap
        self.lines += lines


class _Choice:
    """The options of a select element: a list box shows all, a drop-down menu the selected one."""

    def __init__(self, attributes: str) -> None:
        found = _attributes(attributes)
        size = re.match(r"\s*\d+", found.get("size", ""))
        self.is_list = "multiple" in found or bool(size and int(size[0]) > 1)
        self.group_disabled = False
        self.labels: list[str] = []
        self.selected: int | None = None
        self.enabled: int | None = None

    def open_group(self, attributes: str) -> None:
        found = _attributes(attributes)
        self.group_disabled = "disabled" in found
        if self.is_list:
            self.labels.append(unescape(found.get("label", "")))

    def open_option(self, attributes: str) -> None:
        found = _attributes(attributes)
        if "selected" in found:
            self.selected = len(self.labels)
        if self.enabled is None and not self.group_disabled and "disabled" not in found:
            self.enabled = len(self.labels)
        self.labels.append(unescape(found.get("label", "")))

    def shown(self) -> list[str]:
        at = self.enabled if self.selected is None else self.selected
        return [label for label in self.labels if label] if self.is_list else [] if at is None else [self.labels[at]]


def _aligned(rows: list[list[_Flow]]) -> list[str]:
    """Lines of a table whose cells hold lines of their own.

    Columns are as wide as their widest cell, but the last of a row needs no
    width. Cells over several columns widen the last of them if they must.
    """
    widths: dict[int, int] = {}
    across = lambda at, columns: sum(widths.get(k, 0) for k in range(at, at + columns)) + 2 * (columns - 1)
    placed = []
    for row in rows:
        ends = list(accumulate(cell.columns for cell in row))
        placed.append([(cell, end - cell.columns) for cell, end in zip(row, ends)])
    for cell, at in sorted((p for row in placed for p in row[:-1]), key=lambda p: p[0].columns):
        missing = max(map(len, cell.lines), default=0) - across(at, cell.columns)
        if missing > 0:
            last = at + cell.columns - 1
            widths[last] = widths.get(last, 0) + missing
    lines = []
    for row in placed:
        sizes = [across(at, cell.columns) for cell, at in row[:-1]] + [0]
        for i in range(max((len(cell.lines) for cell, _ in row), default=0)):
            parts = [(cell.lines[i] if i < len(cell.lines) else "").ljust(size) for (cell, _), size in zip(row, sizes)]
            lines.append("  ".join(parts).rstrip())
    return [line for line in lines if line]


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for null, and never an error for broken markup."""
    flows = [_Flow()]
    tables: list[list[list[_Flow]]] = []
    choices: list[_Choice] = []
    unseen = 0
    # Whether text is drawn, for the page and each open element.
    drawn = [True]
    # How many elements are open inside each details element that is shut, and whether its summary is still to come.
    shut: list[tuple[int, bool]] = []
    for kind, name, attributes in elements(html or ""):
        flow = flows[-1]
        if kind == "start":
            # A menu shows its selected option even if that is hidden in the opened list.
            in_menu = name == "option" and choices and not choices[-1].is_list
            if unseen or not in_menu and _hidden(name, attributes):
                unseen += 1
                continue
            if shut and shut[-1][0] == len(drawn):
                if name != "summary" or not shut[-1][1]:
                    unseen += 1
                    continue
                shut[-1] = len(drawn), False
            drawn.append(_drawn(attributes, drawn[-1]))
            if name == "details" and "open" not in _attributes(attributes):
                shut.append((len(drawn), True))
            if name == "input" and drawn[-1] and _button_label(attributes):
                flow.inline += [" ", _button_label(attributes), " "]
            elif name == "select":
                choices.append(_Choice(attributes))
                flows.append(_Flow())
            elif name == "optgroup" and choices:
                choices[-1].open_group(attributes)
            elif name == "option" and choices:
                choices[-1].open_option(attributes)
                flows.append(_Flow())
            elif name == "svg:text":
                flow.break_line()
            elif name == "br":
                if flow.kept:
                    flow.inline.append("\n")
                else:
                    flow.break_line()
            elif name == "table":
                flow.break_line(1)
                tables.append([])
            elif name == "tr" and tables:
                tables[-1].append([])
            elif name in _CELLS and tables:
                if not tables[-1]:
                    tables[-1].append([])
                flows.append(_Flow(_columns(attributes)))
            elif name in BLOCKS:
                flow.break_line(int(name in SPACED and not (flow.lists and name in ("ul", "ol"))))
                if name in ("ul", "ol", "menu", "dir"):
                    flow.lists.append(0 if name == "ol" else None)
                elif name == "li" and flow.lists:
                    if flow.lists[-1] is None:
                        flow.mark = "- "
                    else:
                        flow.lists[-1] += 1
                        flow.mark = f"{flow.lists[-1]}. "
                elif name in PREFORMATTED:
                    flow.kept += 1
        elif kind == "end":
            if unseen:
                unseen -= 1
                continue
            if shut and shut[-1][0] == len(drawn):
                shut.pop()
            drawn.pop()
            if name == "select":
                flows.pop()
                choice = choices.pop()
                if choice.is_list:
                    flows[-1].add_lines(choice.shown())
                else:
                    flows[-1].inline += [" ", *choice.shown(), " "]
            elif name == "optgroup" and choices:
                choices[-1].group_disabled = False
            elif name == "option" and choices:
                flow.break_line()
                text = " ".join(flows.pop().lines)
                choices[-1].labels[-1] = choices[-1].labels[-1] or text
            elif name == "svg:text":
                flow.break_line()
            elif name == "table" and tables:
                flow.add_lines(_aligned(tables.pop()))
                flow.gap = 1
            elif name in _CELLS and len(flows) > 1 and tables:
                flow.break_line()
                tables[-1][-1].append(flows.pop())
            elif name in BLOCKS and name != "tr":
                flow.break_line(int(name in SPACED and not (len(flow.lists) > 1 and name in ("ul", "ol"))))
                if name in ("ul", "ol", "menu", "dir") and flow.lists:
                    flow.lists.pop()
                elif name == "li":
                    flow.mark = ""
                elif name in PREFORMATTED:
                    flow.kept -= 1
        elif not unseen and drawn[-1] and not (shut and shut[-1][0] == len(drawn)):
            flow.inline.append(name)
    flows[0].break_line()
    return "\n".join(flows[0].lines)


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 512):
            part = batch.slice(first, 512)
            texts = [visible_text(html.as_py()) for html in part["html"]]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def rendered_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text.

    Null and empty pages have an empty text. Other columns are ignored.
    """
    wanted = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return wanted.mapInArrow(_rendered, "page_id long, url string, text string")
