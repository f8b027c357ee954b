"""Extraction of the live leaderboard and the cut-line block from one page.

It runs inside Spark tasks (see ``rosterflow.sources.pages.parse_pages``), one call per page, on the page's
elements as ``html_tree`` nests them.

What is extracted (all text is the concatenation of descendant text, entities decoded, untrimmed):

* board: the first ``div`` whose class has the token ``table``; every descendant ``div.datarow``
  in document order gives one row with its ``name`` attribute and the text of the first element
  inside it with id ``col_text0`` .. ``col_text5``.
* cut line: the first ``div.cut-sweat``; every descendant ``div.cut-col`` gives the text of the
  first ``span`` inside its first ``div.cut-value`` and of its first ``span.cut-percent``.

A page the extractors cannot use gets a reason instead of rows, so one bad page never stops a job.
"""

from __future__ import annotations

from rosterflow.functions.html_tree import Element, page_tree

# Board fields in page order: element id -> output field.
FIELD_IDS = ("col_text0", "col_text1", "col_text2", "col_text3", "col_text4", "col_text5")
FIELD_NAMES = (
    "place",
    "display_name",
    "total_score",
    "thru_hole",
    "today_score",
    "perc_make_cut",
)

# Rejection reasons, in the order they are reported.
NULL_HTML = "null_html"
NO_BOARD = "no_board"
MISSING_NAME = "missing_name"
BAD_NAME = "bad_name"
MISSING_FIELD = "missing_field"
NO_CUTLINE = "no_cutline"
MISSING_CUT_FIELD = "missing_cut_field"


def _first(element: Element, tag: str, class_name: str | None = None) -> Element | None:
    """The first ``tag`` inside ``element``, in document order, with that class if one is given."""
    for node in element.elements():
        if node.tag == tag and (class_name is None or node.has_class(class_name)):
            return node
    return None


def _all_divs(element: Element, class_name: str) -> list[Element]:
    return [node for node in element.elements() if node.tag == "div" and node.has_class(class_name)]


def _fields(row: Element) -> list[str | None]:
    """The text of the first element inside ``row`` for each field id, None where there is none."""
    found: dict[str, Element] = {}
    for node in row.elements():
        if "id" in node.attrs:
            found.setdefault(node.attrs["id"], node)
    return [found[field].text() if field in found else None for field in FIELD_IDS]


def _board(page: Element) -> tuple[str | None, list[tuple] | None]:
    board = _first(page, "div", "table")
    if board is None:
        return NO_BOARD, None
    rows = _all_divs(board, "datarow")
    names = [row.attrs.get("name") for row in rows]
    if None in names:
        return MISSING_NAME, None
    if any(name.count(",") != 1 for name in names):
        return BAD_NAME, None
    fields = [_fields(row) for row in rows]
    if any(None in texts for texts in fields):
        return MISSING_FIELD, None
    return None, [(name, *texts) for name, texts in zip(names, fields)]


def _cuts(page: Element) -> tuple[str | None, list[tuple] | None]:
    block = _first(page, "div", "cut-sweat")
    if block is None:
        return NO_CUTLINE, None
    cuts = []
    for column in _all_divs(block, "cut-col"):
        holder = _first(column, "div", "cut-value")
        value = None if holder is None else _first(holder, "span")
        percent = _first(column, "span", "cut-percent")
        if value is None or percent is None:
            return MISSING_CUT_FIELD, None
        cuts.append((value.text(), percent.text()))
    return None, cuts


def extract_page(html: str | None):
    """Extract one page.

    Returns ``(board_reason, board_rows, cut_reason, cut_rows)``. ``board_rows`` is a list of
    ``(raw_name, place, display_name, total_score, thru_hole, today_score, perc_make_cut)`` in
    page order and ``cut_rows`` a list of ``(cut_value, cut_percent)``; each is ``None`` when its
    reason is set.
    """
    if html is None:
        return NULL_HTML, None, NULL_HTML, None
    page = page_tree(html)
    return *_board(page), *_cuts(page)


BOARD_ROW_FIELDS = ("raw_name",) + FIELD_NAMES
CUT_ROW_FIELDS = ("cut_value", "cut_percent")


#: Pages of a batch that are held as text and as parsed rows at the same time.
PAGES_AT_ONCE = 20


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_arrow_batches(batches):
    """``mapInArrow`` body: pages in, one parsed row per page out, a few pages at a time.

    Input columns: snapshot_id, event_id, fetched_at, html. Output: the first three unchanged plus
    board_reason, board (list of row structs), cut_reason and cuts (list of cut structs). Copies
    of a snapshot (same snapshot_id) met earlier in the same partition are skipped, so a page
    stored many times is parsed once per partition.
    """
    import pyarrow as pa

    board_type = pa.list_(pa.struct([(f, pa.string()) for f in BOARD_ROW_FIELDS]))
    cut_type = pa.list_(pa.struct([(f, pa.string()) for f in CUT_ROW_FIELDS]))
    seen = set()
    for batch in _slices(batches):
        ids = batch.column("snapshot_id").to_pylist()
        keep = []
        for i, sid in enumerate(ids):
            if sid is None or sid not in seen:
                seen.add(sid)
                keep.append(i)
        if len(keep) < len(ids):
            batch = batch.take(pa.array(keep, type=pa.int64()))
        pages = batch.column("html").to_pylist()
        board_reasons, boards, cut_reasons, cuts = [], [], [], []
        for html in pages:
            board_reason, board, cut_reason, cut = extract_page(html)
            board_reasons.append(board_reason)
            boards.append(
                None if board is None else [dict(zip(BOARD_ROW_FIELDS, r)) for r in board]
            )
            cut_reasons.append(cut_reason)
            cuts.append(None if cut is None else [dict(zip(CUT_ROW_FIELDS, c)) for c in cut])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("snapshot_id"),
                batch.column("event_id"),
                batch.column("fetched_at"),
                pa.array(board_reasons, type=pa.string()),
                pa.array(boards, type=board_type),
                pa.array(cut_reasons, type=pa.string()),
                pa.array(cuts, type=cut_type),
            ],
            names=[
                "snapshot_id",
                "event_id",
                "fetched_at",
                "board_reason",
                "board",
                "cut_reason",
                "cuts",
            ],
        )
