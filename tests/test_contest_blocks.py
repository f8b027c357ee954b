"""Blocks worked out from contest entries, against plain Python over the same stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property
from math import floor

import pytest

import brute_force
from rosterflow import jobs
from rosterflow.operators import contest_blocks
from rosterflow.sources import pages, store


class Contests(brute_force.Tables):
    """Entries per contest tab, and what the tabs' layouts say."""

    @cached_property
    def slots(self) -> list[dict]:
        return list({(r["entry_id"], r["slot"]): r for r in brute_force.load(self.folder, "lineup_slots")}.values())

    @cached_property
    def entries(self) -> dict:
        """(book_id, tab) -> entry_id -> its slots in order."""
        out = defaultdict(lambda: defaultdict(list))
        for r in sorted(self.slots, key=lambda r: r["slot"]):
            out[r["book_id"], r["tab"]][r["entry_id"]].append(r)
        return out

    @cached_property
    def regions(self) -> dict:
        rows = brute_force.load(self.folder, "sheet_layouts")
        return {(r["tab"], r["region"]): (r["r0"], r["c0"], r["r1"] or 10**9, r["c1"]) for r in rows}

    @cached_property
    def paid(self) -> dict:
        rows = sorted(brute_force.load(self.folder, "contest_details"), key=lambda r: (r["updated_at"], r["contest_id"]))
        return {(r["book_id"], r["tab"]): r["positions_paid"] for r in rows}

    @cached_property
    def headers(self) -> dict:
        """(book_id, tab) -> header text -> its first column."""
        out = defaultdict(dict)
        for (b, t, r, c), v in sorted(self.cells.items()):
            r0, c0, r1, c1 = self.regions.get((t, "header"), (1, 1, 0, 0))
            if r0 <= r <= r1 and c0 <= c <= c1:
                out[b, t].setdefault(v, c)
        return out

    def rebuilt(self, frames: dict, written: dict) -> dict:
        """The cells with each tab's frame replaced by the written cells."""
        kept = {}
        for (b, t, r, c), v in self.cells.items():
            r0, c0, r1, c1 = frames.get((b, t), (1, 1, 0, 0))
            if not (r0 <= r <= r1 and c0 <= c <= c1):
                kept[b, t, r, c] = v
        return kept | {k: v for k, v in written.items() if v not in (None, "")}


@pytest.fixture(scope="module")
def stored(folder):
    return Contests(folder)


def as_dict(cells) -> dict:
    rows = cells.collect()
    out = {(r.book_id, r.tab, r.row_no, r.col_no): r.value for r in rows}
    assert len(out) == len(rows)
    return out


def share(part: int, whole: int) -> str:
    tenths = floor(Fraction(1000 * part, whole) + Fraction(1, 2))
    return f"{tenths // 10}.{tenths % 10}%"


def roster_key(name: str) -> str:
    return name.upper().replace("-", "")


def test_trains(spark, folder, stored):
    frames, written, rejected = {}, {}, set()
    for (b, t), entries in stored.entries.items():
        if (t, "train") not in stored.regions:
            continue
        used = defaultdict(list)
        for e, slots in entries.items():
            used[tuple(sorted(s["player"] for s in slots))].append((slots[0]["entry_rank"], e))
        top = sorted(used.items(), key=lambda x: (-len(x[1]), min(x[1])[0], min(e for _, e in x[1])))[:8]
        if any(len(players) > 11 for players, _ in top):
            rejected.add((b, t))
            continue
        frames[b, t] = r0, c0, _, _ = stored.regions[t, "train"]
        for i, (players, who) in enumerate(top):
            for k, v in enumerate([str(len(who)), str(min(who)[0]), *players]):
                written[b, t, r0 + i, c0 + k] = v
    assert as_dict(jobs.lineup_train_refresh(spark, folder)) == stored.rebuilt(frames, written)
    quarantined = store.current_table(spark, "train_quarantine").collect()
    assert {(r.book_id, r.tab) for r in quarantined} == rejected


def test_train_wider_than_its_region_is_rejected(spark):
    # made up for the test: tab A has a lineup of three players in a region for two
    slots = [(1, t, e, 1, s, f"p{s}") for t, e, n in (("A", 1, 3), ("B", 2, 2)) for s in range(n)]
    slots = spark.createDataFrame(slots, "book_id long, tab string, entry_id long, entry_rank int, slot int, player string")
    layouts = spark.createDataFrame([("A", "train", 3, 1, 10, 4), ("B", "train", 3, 1, 10, 4)],
                                    "tab string, region string, r0 int, c0 int, r1 int, c1 int")
    cells = spark.createDataFrame([(1, t, 5, 2, "old") for t in "AB"] + [(1, "B", 11, 2, "")],
                                  "book_id long, tab string, row_no int, col_no int, value string")
    trains = contest_blocks.TrainBlocks(slots, layouts)
    assert [tuple(r) for r in trains.quarantine().collect()] == [(1, "A", "overflow")]
    assert as_dict(trains.write(cells)) == {
        (1, "A", 5, 2): "old", (1, "B", 11, 2): "",
        (1, "B", 3, 1): "1", (1, "B", 3, 2): "1", (1, "B", 3, 3): "p0", (1, "B", 3, 4): "p1"}


def test_non_cashing(spark, folder, stored):
    frames, written = {}, {}
    for (b, t), entries in stored.entries.items():
        paid = stored.paid.get((b, t))
        losing = [s for s in entries.values() if paid is not None and s[0]["entry_rank"] > paid]
        if not losing or (t, "non_cashing") not in stored.regions:
            continue
        counts = Counter(p for slots in losing for p in {s["player"] for s in slots})
        frames[b, t] = r0, c0, _, _ = stored.regions[t, "non_cashing"]
        for i, (player, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:14]):
            written[b, t, r0 + i, c0] = player
            written[b, t, r0 + i, c0 + 1] = share(n, len(losing))
    assert written
    assert as_dict(jobs.non_cashing_refresh(spark, folder)) == stored.rebuilt(frames, written)


def test_ownership(spark, folder, stored):
    frames, written = {}, {}
    for (b, t), entries in stored.entries.items():
        if "Name" not in stored.headers[b, t]:
            continue
        held = Counter(k for slots in entries.values() for k in {roster_key(s["player"]) for s in slots})
        col = 10 if t == "GOLF" else 9
        frames[b, t] = (2, col, 10**9, col)
        for (b2, t2, r, c), v in stored.cells.items():
            if (b2, t2, c) == (b, t, stored.headers[b, t]["Name"]) and r > 1 and v:
                written[b, t, r, col] = share(held[roster_key(v)], len(entries))
    assert written
    assert as_dict(jobs.ownership_column_refresh(spark, folder)) == stored.rebuilt(frames, written)


def test_standings(spark, folder, stored):
    frames, written = {}, {}
    for (b, t), entries in stored.entries.items():
        heads = stored.headers[b, t]
        if "Name" not in heads or (t, "standings") not in stored.regions:
            continue
        frames[b, t] = stored.regions[t, "standings"]
        players = {}
        for _, slots in sorted(entries.items()):
            for s in slots:
                players.setdefault(s["player"], s)
        for i, (player, s) in enumerate(sorted(players.items())):
            for head, v in (("Name", player), ("Salary", s["salary"]), ("Pts", s["fpts"]), ("Own", s["ownership"])):
                if head in heads and v is not None:
                    written[b, t, 2 + i, heads[head]] = str(v)
    assert written
    assert as_dict(jobs.standings_refresh(spark, folder)) == stored.rebuilt(frames, written)


def test_entrant_record(spark, folder, stored):
    want = defaultdict(lambda: [set(), 0, 0, 0, False])
    for contest, entries in stored.entries.items():
        for slots in entries.values():
            record, paid = want[slots[0]["entrant"].strip().lower()], stored.paid.get(contest)
            record[0].add(contest)
            record[1] += 1
            record[2] += paid is not None
            record[3] += paid is not None and slots[0]["entry_rank"] <= paid
            record[4] |= slots[0]["tracked"]
    got = {r.entrant_key: tuple(r)[1:] for r in jobs.entrant_record(spark, folder).collect()}
    assert got == {k: (len(c), n, j, w, w / j if j else None, t) for k, (c, n, j, w, t) in want.items()}


def _percent(text: str) -> float:
    try:
        return float(text[:-1]) / 100 if text.endswith("%") else 0.0
    except ValueError:
        return 0.0


def test_cut_outlook(spark, folder, stored):
    want = {}
    for (b, t), entries in stored.entries.items():
        board = stored.current_board.get(stored.books.get(b))
        if t != "GOLF" or board is None:
            continue
        for e, slots in entries.items():
            hits = [board[k] for s in slots if (k := roster_key(s["player"])) in board]
            want[b, e] = (len(slots), len(hits), pytest.approx(sum(_percent(row[6]) for _, row in hits)))
    got = {(r.book_id, r.entry_id): tuple(r)[2:] for r in jobs.lineup_cut_outlook(spark, folder).collect()}
    assert want and got == want


def test_live_cards(spark, folder, stored):
    """The lineup report's cells, with place and score beside each golfer's name."""
    want = as_dict(jobs.lineup_report(spark, folder))
    tile = as_dict(jobs.lineup_tile(spark, folder))
    rejected = {(r.book_id, r.tab) for r in jobs.lineup_quarantine(spark, folder).collect()}
    for (b, t, r, c), v in tile.items():
        board = stored.current_board.get(stored.books.get(b))
        if t != "GOLF" or (b, t) in rejected or v != "Name" or tile.get((b, t, r, c + 6)) != "Score" or board is None:
            continue
        row = r + 1
        while tile[b, t, row, c] != "rank":
            hit = board.get(roster_key(tile[b, t, row, c]))
            for col, text in ((c + 5, hit[1][1] if hit else "???"), (c + 6, hit[1][3] if hit else "")):
                want.pop((b, t, row, col), None)
                if text:
                    want[b, t, row, col] = text
            row += 1
    assert as_dict(jobs.live_lineup_refresh(spark, folder)) == want


def test_saved_pages(spark, folder, stored):
    path = jobs.save_pages(spark, folder)
    assert store.newest_version(spark, "page_files").endswith(path.rsplit("/", 1)[1])
    saved = pages.read_saved_pages(spark, path)
    latest = {}
    for sid, r in stored.snapshots.items():
        if r["html"] is not None:
            latest[r["event_id"]] = max(latest.get(r["event_id"], (r["fetched_at"], sid)), (r["fetched_at"], sid))
    assert {r.event_id: r.html for r in saved.collect()} == {
        e: stored.snapshots[sid]["html"] for e, (_, sid) in latest.items()}

    stored = Contests(folder)
    stored.current_page = {e: sid for e, (_, sid) in latest.items() if stored.parsed[sid][0] is None}
    assert as_dict(jobs.saved_page_refresh(spark, folder, saved)) == stored.refreshed_cells()


def test_strict_refresh_stops_before_writing(spark, folder):
    rows = [(1, 1, None, "<p>no board here</p>")]  # made up for the test
    bad = spark.createDataFrame(rows, "snapshot_id long, event_id long, fetched_at timestamp_ntz, html string")
    before = store.newest_version(spark, "cells")
    with pytest.raises(ValueError, match="leaderboard of event 1 is rejected"):
        jobs.saved_page_refresh(spark, folder, bad, strict=True)
    assert store.newest_version(spark, "cells") == before
