"""Plain-Python statements of the board, roster and refresh jobs, row by row, for tests.

Everything here loads the stored tables with pyarrow and walks them with loops and dicts, the way
a person would check a few pages and workbooks by hand. Pages are read with the whole-tree reader
of ``dom_reference``, names are keyed with Python's own string methods and the ``regex`` module,
and cells are a dict from (book_id, tab, row_no, col_no) to text.
"""

from __future__ import annotations

import os
from functools import cached_property

import pyarrow.parquet as pq
import regex

import dom_reference as ref

COURSE_TAG = regex.compile(r" *\([\p{L}\p{N}_]+\) *")
STATS = ("place", "total_score", "thru_hole", "today_score")
MISS = ("???", "", "", "")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def flip(raw: str) -> str:
    last, first = raw.split(",")
    return first.strip().upper() + " " + last.strip().upper()


def scraped_key(raw: str, aliases: dict) -> str:
    key = COURSE_TAG.sub("", flip(raw)).replace("-", "")
    return aliases.get(key, key)


def fold(s: str) -> str:
    return " ".join(s.split())


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


class Tables:
    """The stored tables of one folder and everything derived from them."""

    def __init__(self, folder: str):
        self.folder = folder

    # -- pages --------------------------------------------------------------------------------
    @cached_property
    def snapshots(self) -> dict:
        """snapshot_id -> the (single distinct) stored row."""
        return {r["snapshot_id"]: r for r in load(self.folder, "page_snapshots")}

    @cached_property
    def parsed(self) -> dict:
        """snapshot_id -> (board_reason, board rows, cut_reason, cut rows)."""
        out = {}
        for sid, r in self.snapshots.items():
            board_reason, board = ref.board(r["html"])
            cut_reason, cuts = ref.cutline(r["html"])
            if r["html"] is None:
                cut_reason = "null_html"
            out[sid] = (board_reason, board, cut_reason, cuts)
        return out

    @cached_property
    def aliases(self) -> dict:
        return {r["from_key"]: r["to_key"] for r in load(self.folder, "name_aliases")}

    def keyed_board(self, sid) -> list[tuple]:
        """(row_pos, player_key, raw row) of one usable page, in page order."""
        _, rows, _, _ = self.parsed[sid]
        return [(pos, scraped_key(row[0], self.aliases), row) for pos, row in enumerate(rows)]

    def dedup(self, sid) -> dict:
        """player_key -> (row_pos, raw row): the last row of the page wins."""
        out = {}
        for pos, key, row in self.keyed_board(sid):
            out[key] = (pos, row)
        return out

    @cached_property
    def usable(self) -> list:
        return [sid for sid, p in self.parsed.items() if p[0] is None]

    @cached_property
    def current_page(self) -> dict:
        """event_id -> snapshot_id of the current page."""
        best = {}
        for sid in self.usable:
            r = self.snapshots[sid]
            if r["event_id"] is None:
                continue
            k = (r["fetched_at"], sid)
            if r["event_id"] not in best or k > best[r["event_id"]]:
                best[r["event_id"]] = k
        return {e: k[1] for e, k in best.items()}

    @cached_property
    def current_board(self) -> dict:
        """event_id -> {player_key: (row_pos, raw row)}."""
        return {e: self.dedup(sid) for e, sid in self.current_page.items()}

    # -- workbooks ----------------------------------------------------------------------------
    @cached_property
    def cells(self) -> dict:
        return {
            (c["book_id"], c["tab"], c["row_no"], c["col_no"]): c["value"]
            for c in load(self.folder, "sheet_cells")
        }

    @cached_property
    def books(self) -> dict:
        return {w["book_id"]: w["event_id"] for w in load(self.folder, "workbooks")}

    @cached_property
    def golf_tab_books(self) -> set:
        return {t["book_id"] for t in load(self.folder, "sheet_tabs") if t["title"] == "GOLF"}

    @cached_property
    def rosters(self) -> dict:
        """book_id -> [(row_no, name)] of the GOLF tab, rows 2 to the last used, gaps as ''."""
        name_col, last = {}, {}
        for (b, tab, r, c), v in self.cells.items():
            if tab != "GOLF" or not 1 <= c <= 5:
                continue
            if r == 1 and v == "Name":
                name_col[b] = min(c, name_col.get(b, c))
            if r >= 2:
                last[b] = max(r, last.get(b, r))
        return {
            b: [(r, self.cells.get((b, "GOLF", r, col), "")) for r in range(2, last[b] + 1)]
            for b, col in name_col.items()
            if b in last
        }

    def validation_reason(self, book_id):
        event = self.books[book_id]
        if event is None:
            return "no_event"
        if book_id not in self.golf_tab_books:
            return "no_golf_tab"
        has_header = any(
            b == book_id and t == "GOLF" and r == 1 and 1 <= c <= 5 and v == "Name"
            for (b, t, r, c), v in self.cells.items()
        )
        if not has_header:
            return "no_name_header"
        if book_id not in self.rosters:
            return "empty_roster"
        if event not in self.current_page:
            return "no_page"
        return None

    @cached_property
    def standings(self) -> dict:
        """(book_id, row_no) -> (name, key, matched, four stats) for books with a current page."""
        out = {}
        for b, roster in self.rosters.items():
            event = self.books.get(b)
            if event is None or event not in self.current_page:
                continue
            board = self.current_board[event]
            for r, name in roster:
                key = name.upper().replace("-", "")
                hit = board.get(key)
                stats = MISS if hit is None else (hit[1][1], hit[1][3], hit[1][4], hit[1][5])
                out[(b, r)] = (name, key, hit is not None, stats)
        return out

    def refreshed_cells(self) -> dict:
        """The whole cells dict after the live refresh."""
        cells = dict(self.cells)

        def put(key, value):
            if value == "":
                cells.pop(key, None)
            else:
                cells[key] = value

        for b in self.books:
            if self.validation_reason(b) is not None:
                continue
            for r, _ in self.rosters[b]:
                for k, v in enumerate(self.standings[(b, r)][3]):
                    put((b, "GOLF", r, 6 + k), v)
            sid = self.current_page[self.books[b]]
            _, _, cut_reason, cuts = self.parsed[sid]
            if cut_reason is None:
                for pos, (value, percent) in enumerate(cuts):
                    put((b, "GOLF", 4 + pos, 12), value)
                    put((b, "GOLF", 4 + pos, 14), percent)
        return cells
