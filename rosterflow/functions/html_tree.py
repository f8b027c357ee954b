"""A page's elements and text, nested the way a browser nests them.

It follows the published HTML standard where misnested markup changes which text lies in which element: end
tags implied by start tags, formatting elements that go on in the next block, and content of a table outside
its cells, which moves in front of the table. What changes no text is left out: elements that a browser adds,
such as ``tbody``, and the page's own ``html``, ``head`` and ``body``, so nothing ends at a ``</body>``. What a
``template`` holds isn't part of the page. Markup inside ``svg`` and ``math`` is nested like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

IGNORED = frozenset("html head body frame frameset".split())
VOID = frozenset("area base basefont bgsound br col embed hr image img input keygen link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that go on behind an end tag or block that cuts them short.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Start tags that end an open paragraph, if it isn't further out than a button.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp".split()
)
# Start tags besides those before which no formatting element goes on.
PLAIN = BLOCKS | frozenset(
    "base basefont bgsound iframe link meta noembed noframes noscript param rb rp rt rtc script source style template "
    "textarea title track".split()
)
# Elements that an end tag of another name can't end.
SPECIAL = BLOCKS | frozenset(
    "applet area base basefont bgsound br button caption col colgroup embed iframe img input keygen link marquee meta "
    "noembed noframes noscript object param script select source style tbody td template textarea tfoot th thead "
    "title tr track wbr".split()
)
# Elements whose end no end tag inside can cause, and those among them in which formatting starts afresh.
SCOPE = frozenset("applet caption marquee object table td template th".split())
FRESH = SCOPE - {"table"}
# Elements that a new block or list item doesn't look beyond for an open paragraph or item to end.
PARAGRAPH_BOUNDS, ITEM_BOUNDS = SCOPE | {"button"}, SPECIAL - {"address", "div", "p"}

CELLS, ROW, SECTIONS = ("td", "th"), ("tr",), ("tbody", "tfoot", "thead")
# For each part of a table, the parts that can hold it; all others end where it starts.
PART_HOLDERS = {
    **dict.fromkeys(CELLS, frozenset(("table", "template", *SECTIONS, "tr"))),
    "tr": frozenset(("table", "template", *SECTIONS)),
    **dict.fromkeys(("caption", "colgroup", *SECTIONS), frozenset(("table", "template"))),
    "col": frozenset(("table", "template", "colgroup")),
}
OUTSIDE_CELLS = frozenset(("table", *SECTIONS, "tr"))
TABLE_PLACES = OUTSIDE_CELLS | {"td", "th", "caption", "template"}

#: Formatting elements started again on one page; beyond that it is broken markup, and none goes on.
MOST_COPIES = 100_000


# A tag as most are written, with the text behind it: lower-case names, values in double quotes, no character references.
PLAIN_TAG = re.compile(r"""<(?:([a-z][a-z0-9]*)((?:[ ][a-z][a-z0-9_-]*="[^"&]*")*)|/([a-z][a-z0-9]*))>(?:([^<&]+)(?=<))?""")
PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9_-]*)="([^"]*)"')
# Elements whose start tag changes how the markup behind it is read.
RAW_TEXT = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())


class Element:
    __slots__ = ("tag", "attrs", "parent", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.parent: Element | None = None
        self.children: list[Element | str] = []

    def inside(self) -> Iterator[Element | str]:
        """All elements and texts inside this one, in document order."""
        left = self.children[::-1]
        while left:
            node = left.pop()
            yield node
            if node.__class__ is Element and node.children:
                left += node.children[::-1]

    def elements(self) -> Iterator[Element]:
        """All elements inside this one, in document order."""
        left = self.children[::-1]
        while left:
            node = left.pop()
            if node.__class__ is Element:
                yield node
                left += node.children[::-1]

    def text(self) -> str:
        if len(self.children) == 1 and self.children[0].__class__ is str:
            return self.children[0]
        return "".join([node for node in self.inside() if node.__class__ is str])

    def has_class(self, name: str) -> bool:
        return "class" in self.attrs and name in self.attrs["class"].split()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#page", {})
        self.open = [self.root]
        self.formatting: list[Element | None] = []  # None where it starts afresh
        self.copies = 0
        self.form: Element | None = None
        self.quirks = True  # a page without a document type lets paragraphs hold tables

    def handle_decl(self, decl: str) -> None:
        if decl[:7].lower() == "doctype":
            self.quirks = False

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers, and counting them takes time

    def parse_starttag(self, i: int) -> int:
        """Read the tag at ``i`` and all plain markup behind it; where it ends.

        The standard parser gives the same, but takes several times as long, so it only reads tags that aren't plain.
        """
        start = i
        while (found := PLAIN_TAG.match(self.rawdata, i)) is not None:
            tag, attrs, ended, text = found.groups()
            if ended:
                self.handle_endtag(ended)
            elif tag in RAW_TEXT:
                break
            else:
                self.handle_starttag(tag, PLAIN_ATTRIBUTE.findall(attrs) if attrs else [])
            if text:
                self.handle_data(text)
            i = found.end()
        return i if i > start else super().parse_starttag(i)

    # -- where things go -------------------------------------------------------------------
    def _nearest(self, tags, bounds=SCOPE) -> int:
        """Place of the innermost open element named in ``tags``, or 0 if one of ``bounds`` comes first."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if tag in tags:
                return at
            if tag in bounds:
                return 0
        return 0

    def _end_from(self, at: int) -> None:
        """End the open element at ``at`` and all inside it."""
        if at:
            for element in reversed(self.open[at:]):
                if element.tag in FRESH:
                    while self.formatting and self.formatting.pop() is not None:
                        pass
            del self.open[at:]

    def _put(self, node: Element | str, holder: Element) -> None:
        """Add ``node`` at the end of ``holder``, or in front of the table if it may not be there."""
        if holder.tag in OUTSIDE_CELLS:
            at = self._nearest(("table",), ("template",))
            table = self.open[at]
            if at and table.parent is not None:
                place = next(i for i, child in enumerate(table.parent.children) if child is table)
                table.parent.children.insert(place, node)
                holder = table.parent
            else:
                holder = self.open[at - 1] if at else holder
                holder.children.append(node)
        else:
            holder.children.append(node)
        if node.__class__ is Element:
            node.parent = holder

    def _start(self, tag: str, attrs: dict[str, str]) -> Element:
        element = Element(tag, attrs)
        self._put(element, self.open[-1])
        if tag not in VOID:
            self.open.append(element)
        return element

    # -- formatting elements ---------------------------------------------------------------
    def _is_open(self, element: Element) -> bool:
        return any(other is element for other in self.open)

    def _go_on(self) -> None:
        """Start again the formatting elements that were cut short."""
        first = len(self.formatting)
        while first and self.formatting[first - 1] is not None and not self._is_open(self.formatting[first - 1]):
            first -= 1
        self.copies += len(self.formatting) - first
        if self.copies > MOST_COPIES:
            self.formatting = [None]
        for at in range(first, len(self.formatting)):
            cut = self.formatting[at]
            self.formatting[at] = self._start(cut.tag, cut.attrs)

    def _format(self, element: Element) -> None:
        """Remember a formatting element, at most three that are alike."""
        alike = []
        for at in range(len(self.formatting) - 1, -1, -1):
            other = self.formatting[at]
            if other is None:
                break
            if other.tag == element.tag and other.attrs == element.attrs:
                alike.append(at)
        if len(alike) >= 3:
            del self.formatting[alike[-1]]
        self.formatting.append(element)

    def _last_formatting(self, tag: str) -> Element | None:
        for element in reversed(self.formatting):
            if element is None or element.tag == tag:
                return element
        return None

    def _drop(self, elements: list, element: Element) -> None:
        elements[:] = [other for other in elements if other is not element]

    def _end_formatting(self, tag: str) -> None:
        """End a formatting element; blocks that began inside it keep what they had of it."""
        for _ in range(8):
            ended = self._last_formatting(tag)
            if ended is None:
                return self._end_other(tag)
            at = next((i for i, element in enumerate(self.open) if element is ended), 0)
            if not at:
                return self._drop(self.formatting, ended)
            if any(element.tag in SCOPE for element in self.open[at + 1 :]):
                return None
            block_at = next((i for i in range(at + 1, len(self.open)) if self.open[i].tag in SPECIAL), 0)
            if not block_at:
                self._end_from(at)
                return self._drop(self.formatting, ended)
            self._split(ended, at, block_at)
        return None

    def _split(self, ended: Element, at: int, block_at: int) -> None:
        """Move the block out of the formatting element, with copies of both inside and around it."""
        block, inner = self.open[block_at], self.open[block_at]
        place = next(i for i, element in enumerate(self.formatting) if element is ended)
        for count, between in enumerate(reversed(self.open[at + 1 : block_at]), 1):
            known = next((i for i, element in enumerate(self.formatting) if element is between), -1)
            if known >= 0 and count > 3:
                del self.formatting[known]
                place -= known < place
                known = -1
            if known < 0:
                self._drop(self.open, between)
                continue
            copy = Element(between.tag, between.attrs)
            self.formatting[known] = copy
            self.open[next(i for i, element in enumerate(self.open) if element is between)] = copy
            if inner is block:
                place = known + 1
            self._move(inner, copy)
            inner = copy
        self._move(inner, None)
        self._put(inner, self.open[at - 1])
        copy = Element(ended.tag, ended.attrs)
        copy.children, block.children = block.children, [copy]
        for child in copy.children:
            if child.__class__ is Element:
                child.parent = copy
        copy.parent = block
        self.formatting.insert(place, copy)
        self._drop(self.formatting, ended)
        self._drop(self.open, ended)
        self.open.insert(next(i for i, element in enumerate(self.open) if element is block) + 1, copy)

    def _move(self, element: Element, holder: Element | None) -> None:
        if element.parent is not None:
            self._drop(element.parent.children, element)
        element.parent = holder
        if holder is not None:
            holder.children.append(element)

    # -- markup ----------------------------------------------------------------------------
    def handle_data(self, data: str) -> None:
        holder = self.open[-1]
        if holder.tag in OUTSIDE_CELLS and data.isspace():
            holder.children.append(data)
            return
        if self.formatting and self.formatting[-1] is not None:
            self._go_on()
        self._put(data, self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash says nothing in HTML

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in IGNORED:
            return
        given: dict[str, str] = {}
        for name, value in attrs:
            given.setdefault(name, value or "")
        if tag in PART_HOLDERS:
            if self._nearest(("table",), ("template",)):
                self._end_from_inside(PART_HOLDERS[tag])
                element = Element(tag, given)
                element.parent = self.open[-1]
                element.parent.children.append(element)
                if tag not in VOID:
                    self.open.append(element)
                if tag in FRESH:
                    self.formatting.append(None)
            return
        if tag in BLOCKS:
            self._start_block(tag, given)
            return
        if tag == "template":
            self.open.append(Element(tag, given))  # held by no element of the page
            self.formatting.append(None)
            return
        if tag in ("option", "optgroup") and self.open[-1].tag == "option":
            self._end_from(len(self.open) - 1)
        elif tag == "button":
            self._end_from(self._nearest(("button",)))
        elif tag in ("rb", "rp", "rt", "rtc") and self.open[-1].tag in ("rb", "rp", "rt") and self._nearest(("ruby",)):
            self._end_from(len(self.open) - 1)
        elif tag == "a" and (before := self._last_formatting("a")) is not None:
            self._end_formatting("a")
            self._drop(self.formatting, before)
            self._drop(self.open, before)
        if tag not in PLAIN and self.formatting and self.formatting[-1] is not None:
            self._go_on()
        if tag == "nobr" and self._nearest(("nobr",)):
            self._end_formatting("nobr")
            self._go_on()
        element = self._start(tag, given)
        if tag in FORMATTING:
            self._format(element)
        elif tag in FRESH:
            self.formatting.append(None)

    def _end_from_inside(self, holders: frozenset) -> None:
        """End all that is open inside the innermost of ``holders``."""
        self._end_from(at if (at := self._nearest(holders, ()) + 1) < len(self.open) else 0)

    def _start_block(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "form" and self.form is not None:
            return
        if tag == "table" and self.open[self._nearest(TABLE_PLACES, ())].tag in OUTSIDE_CELLS:
            self._end_from(self._nearest(("table",), ()))
        if tag in ("li", "dd", "dt"):
            self._end_from(self._nearest(("li",) if tag == "li" else ("dd", "dt"), ITEM_BOUNDS))
        if (tag != "table" or not self.quirks) and (paragraph := self._nearest(("p",), PARAGRAPH_BOUNDS)):
            self._end_from(paragraph)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self._end_from(len(self.open) - 1)
        element = self._start(tag, attrs)
        if tag == "form":
            self.form = element

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or tag in IGNORED:
            return
        if tag == "form":
            if self.form is not None and self._nearest(("form",)):
                self._drop(self.open, self.form)
            self.form = None
        elif tag in FORMATTING:
            self._end_formatting(tag)
        elif tag == "table" or tag in PART_HOLDERS or tag == "template":
            self._end_from(self._nearest((tag,), ("table", "template")))
        elif tag in HEADINGS:
            self._end_from(self._nearest(HEADINGS))
        elif tag == "li":
            self._end_from(self._nearest(("li",), SCOPE | {"ol", "ul"}))
        elif tag == "p":
            self._end_from(self._nearest(("p",), PARAGRAPH_BOUNDS))
        elif tag in SPECIAL or tag in SCOPE:
            self._end_from(self._nearest((tag,)))
        else:
            self._end_other(tag)

    def _end_other(self, tag: str) -> None:
        self._end_from(self._nearest((tag,), SPECIAL))


def page_tree(html: str) -> Element:
    """The page as one element that holds all others."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root
