"""A plain DOM tree and tree queries, used in tests as an independent statement of what the
page extractor must return. It builds the whole tree first and then selects, the way a reader of
the page would, instead of extracting while tokenizing."""

from __future__ import annotations

from html.parser import HTMLParser

VOID = set("area base br col embed hr img input keygen link meta param source track wbr".split())
BLOCK = set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table "
    "ul li".split()
)


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def descendants(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.descendants()

    def classes(self):
        return (self.attrs.get("class") or "").split()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == "p":
                    del self.open[i:]
                    break
        a = {}
        for k, v in attrs:
            a.setdefault(k, "" if v is None else v)
        node = Node(tag, a, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def first(node, pred):
    return next((d for d in node.descendants() if pred(d)), None)


def is_div_with(cls):
    return lambda n: n.tag == "div" and cls in n.classes()


FIELDS = ["col_text0", "col_text1", "col_text2", "col_text3", "col_text4", "col_text5"]


def board(html):
    """(reason, rows) where rows are (raw_name, six field texts)."""
    if html is None:
        return "null_html", None
    root = parse(html)
    table = first(root, is_div_with("table"))
    if table is None:
        return "no_board", None
    rows = [d for d in table.descendants() if is_div_with("datarow")(d)]
    if any("name" not in r.attrs for r in rows):
        return "missing_name", None
    if any(r.attrs["name"].count(",") != 1 for r in rows):
        return "bad_name", None
    out = []
    for r in rows:
        vals = []
        for fid in FIELDS:
            el = first(r, lambda n, fid=fid: n.attrs.get("id") == fid)
            if el is None:
                return "missing_field", None
            vals.append(el.text())
        out.append((r.attrs["name"], *vals))
    return None, out


def cutline(html):
    if html is None:
        return "null_html", None
    root = parse(html)
    sweat = first(root, is_div_with("cut-sweat"))
    if sweat is None:
        return "no_cutline", None
    out = []
    for col in [d for d in sweat.descendants() if is_div_with("cut-col")(d)]:
        vdiv = first(col, is_div_with("cut-value"))
        span = first(vdiv, lambda n: n.tag == "span") if vdiv is not None else None
        pct = first(col, lambda n: n.tag == "span" and "cut-percent" in n.classes())
        if span is None or pct is None:
            return "missing_cut_field", None
        out.append((span.text(), pct.text()))
    return None, out
