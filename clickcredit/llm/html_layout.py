"""Visible text of HTML pages, laid out as a reader sees it.

Tags are matched to a tree as browsers do it: missing end tags are implied, and
stray ones ignored.  Hidden elements say nothing.  Blocks stand on lines of
their own, list items have their marks, and the cells of a table are aligned.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?|[^<]++|<""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?+""")
_SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
_SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_HIDDEN = frozenset("script style title head template noscript iframe object audio video canvas datalist noembed noframes".split())
#: What a head may hold; anything else ends it.
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Elements of drawings and formulas that aren't shown, or only where others refer to them.
_HIDDEN_FOREIGN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol".split())
#: Elements of drawings and formulas with HTML inside.
_HTML_INSIDE = frozenset("annotation-xml desc foreignobject mi mn mo ms mtext title".split())
#: Elements of drawings that show text, on lines of their own.
_DRAWN_TEXT = frozenset({"text", "foreignobject"})
#: HTML tags that end a drawing or formula left open.
_ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Blocks with an empty line around them, and blocks on lines of their own.
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure menu".split())
_BLOCKS = _SPACED | frozenset(
    "html body div section article aside header footer main nav address form fieldset legend li dt dd tr caption figcaption details summary dialog hr option center search".split()
)
#: Elements that a start tag ends, and the elements beyond which it ends none.
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"body"}),
}
_CELLS = frozenset({"td", "th", "caption"})
#: Columns and rows that a cell may cover, as in HTML.
MAX_COLUMNS, MAX_ROWS = 1000, 65534
#: The widest gap between two cells of a line, in characters.  Beside a cell of endless
#: text, the cells of other rows would stand behind as many spaces.
WIDEST_GAP = 1000


class _Element:
    """An open element; ``parts`` is its own text if it is laid out by itself, else that of an outer one.

    ``foreign`` elements hold parts of a drawing or formula, not HTML.  ``drawn``
    ones hold a drawing outside its texts, where characters aren't shown.
    ``hidden`` elements are left out whole.  In ``unseen`` ones inner elements may
    be shown again.
    """

    def __init__(self, tag: str, hidden: bool, parts: list[str | int], own: bool, pre: bool, foreign: bool = False, drawn: bool = False):
        self.tag, self.hidden, self.parts, self.own, self.pre = tag, hidden, parts, own, pre
        self.foreign, self.drawn = foreign, drawn
        self.next_column = 0
        self.unseen = False
        self.number = 0
        # Of a table: the cells of each row by column, and the last row that a cell above reaches in each column.
        self.rows: list[dict[int, str]] = []
        self.taken: dict[int, int] = {}
        # Of a cell: how many columns and rows it covers.
        self.span = (1, 1)

    def add_cell(self, text: str, columns: int, rows: int) -> None:
        """Puts a cell into the first free column of a table's last row."""
        self.rows = self.rows or [{}]
        row, at = len(self.rows) - 1, self.next_column
        while self.taken.get(at, -1) >= row:
            at += 1
        self.rows[-1][at] = text
        self.next_column = at + columns
        if rows > 1:
            self.taken |= dict.fromkeys(range(at, at + columns), row + rows - 1)

    def add_row(self) -> None:
        self.rows.append({})
        self.next_column = 0


def _joined(parts: list[str | int]) -> str:
    """Joins texts; a number between them asks for at least so many line breaks."""
    out: list[str] = []
    breaks = 0
    for part in parts:
        if isinstance(part, int):
            breaks = max(breaks, part)
            continue
        at_start = breaks or not out or out[-1].endswith((" ", "\n"))
        part = part[1:] if at_start and part.startswith(" ") else part
        if not part:
            continue
        if breaks and out:
            out[-1] = out[-1].removesuffix(" ")
            out.append("\n" * breaks)
        breaks = 0
        out.append(part)
    return "".join(out).strip(" \n")


def _table(rows: list[dict[int, str]]) -> str:
    """Lines with the cells of each column below each other, two spaces apart."""
    cells = [{k: cell.split("\n") for k, cell in row.items()} for row in rows if any(row.values())]
    widths: dict[int, int] = {}
    for row in cells:
        for k, cell in row.items():
            widths[k] = max(widths.get(k, 0), *map(len, cell))
    begins, end = {}, 0
    for k in sorted(widths):
        begins[k], end = end, end + widths[k] + 2
    lines = []
    for row in cells:
        for at in range(max(map(len, row.values()))):
            line = ""
            for k, cell in row.items():
                if at < len(cell) and cell[at]:
                    line += "  " if line else ""
                    line = line.ljust(min(begins[k], len(line) + WIDEST_GAP)) + cell[at]
            lines.append(line)
    return "\n".join(lines)


def _shown(style: str) -> dict[str, str]:
    """What a style says on ``display`` and ``visibility``: the last value, or the last important one."""
    found: dict[str, tuple[bool, str]] = {}
    for name, value, important in _SHOWING.findall(style):
        if important or not found.get(name.lower(), (False, ""))[0]:
            found[name.lower()] = bool(important), value.lower()
    return {name: value for name, (_, value) in found.items()}


def visible_text(source: str | None) -> str:
    """The text that a browser would show for ``source``, in reading order; empty for null."""
    root = _Element("", False, [], True, False)
    stack, open_tags = [root], Counter()

    def space(tag: str) -> int:
        return 2 if tag in _SPACED and not (tag in ("ul", "ol", "menu") and open_tags["li"]) else 1

    def close() -> None:
        element = stack.pop()
        open_tags[element.tag] -= 1
        outer = stack[-1]
        if element.own and not element.hidden:
            if element.tag in _CELLS:
                table = next((e for e in reversed(stack) if e.tag == "table"), None)
                text = _joined(element.parts)
                if table is None or element.tag == "caption":
                    outer.parts += [1, text, 1]
                else:
                    table.add_cell(text, *element.span)
            elif element.tag == "table":
                outer.parts += [2, _joined(element.parts), 1, _table(element.rows), 2]
            else:
                mark = "" if element.unseen else f"{element.number}. " if element.number else "- "
                text = re.sub(r"\n(?!\n)", "\n" + " " * len(mark), _joined(element.parts))
                outer.parts += [1, mark + text, 1]
        elif not element.hidden and element.tag in (_DRAWN_TEXT if outer.drawn else _BLOCKS):
            element.parts.append(space(element.tag))

    def close_last(tags: set[str], beyond: set[str]) -> None:
        if any(open_tags[t] > 0 for t in tags):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in tags:
                    while len(stack) > k:
                        close()
                    return
                if stack[k].tag in beyond:
                    return

    def start(tag: str, written: str) -> bool:
        """Opens an element; False if it can't hold anything."""
        if stack[-1].tag == "head" and tag not in _IN_HEAD:
            close()
        while stack[-1].foreign and tag in _ENDS_FOREIGN:
            close()
        if stack[-1].foreign:
            pass
        elif tag in _IMPLIED:
            close_last(*_IMPLIED[tag])
        elif tag in _BLOCKS:
            close_last({"p"}, {"td", "th", "caption", "button", "li", "table"})
        outer = stack[-1]
        if tag == "br":
            outer.parts += [] if outer.hidden or outer.unseen else ["\n"]
            return False
        found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(written)} if written.strip(" /") else {}
        style = _shown(found["style"]) if "style" in found else {}
        hidden = outer.hidden or tag in _HIDDEN or style.get("display", "none" if "hidden" in found else "") == "none"
        hidden = hidden or tag == "dialog" and "open" not in found or outer.foreign and tag in _HIDDEN_FOREIGN
        hidden = hidden or outer.tag == "details" and outer.number == 1 and tag != "summary"
        if tag in _VOID:
            outer.parts += [1] if tag == "hr" and not hidden else []
            return False
        foreign = outer.foreign or tag in ("svg", "math")
        if foreign and written.endswith("/"):
            return False
        own = tag in _CELLS or tag in ("li", "table")
        element = _Element(
            tag,
            hidden,
            [] if own else outer.parts,
            own,
            outer.pre or tag in ("pre", "textarea"),
            foreign and not (outer.foreign and tag in _HTML_INSIDE),
            tag == "svg" or outer.drawn and tag not in _DRAWN_TEXT,
        )
        element.unseen = style["visibility"] in ("hidden", "collapse") if style.get("visibility", "inherit") != "inherit" else outer.unseen
        if tag == "details":
            element.number = int("open" not in found)
        elif tag == "li" and (place := next((e for e in reversed(stack) if e.tag in ("ul", "ol", "menu")), None)) and place.tag == "ol":
            place.number += not hidden
            element.number = place.number
        elif tag == "tr" and not hidden and (table := next((e for e in reversed(stack) if e.tag == "table"), None)):
            table.add_row()
        elif tag in _CELLS:
            columns, rows = (int(n) if (n := found.get(name, "")[:9]).isdecimal() else 1 for name in ("colspan", "rowspan"))
            # Without a number of rows, a cell reaches the end of its table.
            element.span = min(columns or 1, MAX_COLUMNS), min(rows or MAX_ROWS, MAX_ROWS)
        if not own and not hidden and tag in (_DRAWN_TEXT if outer.drawn else _BLOCKS):
            element.parts.append(space(tag))
        stack.append(element)
        open_tags[tag] += 1
        return True

    source, at = source or "", 0
    while token := _TOKEN.match(source, at):
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        if not tag:
            text = token[0]
            if stack[-1].tag == "head" and not text.startswith(("<!", "<?")) and text.strip(" \t\n\r\f"):
                close()
            here = stack[-1]
            if here.hidden or here.unseen or here.drawn or here.tag == "details" and here.number == 1 or text.startswith(("<!", "<?")):
                continue
            text = html.unescape(text)
            here.parts.append(text if here.pre else _SPACE.sub(" ", text))
        elif token[1] or token[4]:
            close_last({tag}, {"table"} if tag not in ("table", "html", "body") and open_tags["table"] else set())
        elif start(tag, token[3] or token[6] or "") and tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(source, at)
            if not (stack[-1].hidden or stack[-1].unseen):
                stack[-1].parts.append(html.unescape(source[at : end.start() if end else None]))
            at = end.start() if end else len(source)
    while len(stack) > 1:
        close()
    return _joined(root.parts)


def extract_text(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """Adds the visible text of each page as ``output``, which replaces a column of that name.

    A null page, and one that shows nothing, has an empty text.
    """

    @F.pandas_udf("string")
    def rendered(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield column.map(visible_text, na_action=None)

    return pages.withColumn(output, rendered(html_column))
