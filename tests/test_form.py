"""Records, calibration, event matches and name repairs against plain-Python statements of the same."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rosterflow import jobs

import brute_force as bf


@pytest.fixture(scope="module")
def tables(folder):
    return bf.Tables(folder)


def rows(df) -> list[tuple]:
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_player_season_record(spark, folder, tables):
    starts = {t["event_id"]: t["start_date"] for t in bf.load(folder, "tournaments")}
    seen = defaultdict(list)
    for event, board in tables.current_board.items():
        for key, (_, row) in board.items():
            if event in starts:
                seen[key].append((starts[event], event, row[1]))
    want = []
    for key, lines in seen.items():
        places = [int(p.removeprefix("T")) for _, _, p in lines if bf.regex.fullmatch("T?[0-9]{1,4}", p)]
        _, event, place = max(lines)
        want.append((key, len(lines), len(places), sum(p <= 10 for p in places), min(places, default=None),
                     round(sum(places) / len(places), 9) if places else None, event, place))
    assert rows(jobs.player_season_record(spark, folder)) == sorted(want, key=repr)


def _percent(text: str) -> float | None:
    if text == "CUT":
        return 0.0
    return float(text[:-1]) if bf.regex.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%", text) else None


def test_cut_chance_calibration(spark, folder, tables):
    bands = defaultdict(list)
    for sid in tables.usable:
        event = tables.snapshots[sid]["event_id"]
        if sid == tables.current_page.get(event):
            continue
        for key, (_, row) in tables.dedup(sid).items():
            chance, last = _percent(row[6]), tables.current_board[event].get(key)
            outcome = _percent(last[1][6]) if last else None
            if chance is not None and 0 < chance < 100 and outcome in (0, 100):
                bands[int(chance // 10)].append((chance / 100, outcome == 100))
    want = [(band, len(x), sum(m for _, m in x), round(sum(c for c, _ in x) / len(x), 9), round(sum(m for _, m in x) / len(x), 9))
            for band, x in bands.items()]
    assert rows(jobs.cut_chance_calibration(spark, folder)) == sorted(want, key=repr)


def test_workbook_event_match(spark, folder, tables):
    players = defaultdict(set)
    for sid in tables.usable:
        players[tables.snapshots[sid]["event_id"]] |= set(tables.dedup(sid))
    want = []
    for book, own in tables.books.items():
        held = {name.upper().replace("-", "") for _, name in tables.rosters.get(book, []) if name}
        if held:
            overlap = {event: len(held & keys) for event, keys in players.items()}
            most = max(overlap.values(), default=0)
            best = min((e for e, n in overlap.items() if n == most), key=lambda e: (e != own, e)) if most else None
            want.append((book, own, len(held), overlap.get(own, 0), best, most))
    assert rows(jobs.workbook_event_match(spark, folder)) == sorted(want, key=repr)


def test_roster_name_repair(spark, folder, tables):
    cells, repaired = dict(tables.cells), 0
    present = defaultdict(set)
    for (book, _), (_, key, _, _) in tables.standings.items():
        present[book].add(key)
    for (book, row), (name, key, matched, _) in tables.standings.items():
        if matched or not name:
            continue
        near = [(bf.edit_distance(bf.fold(key), bf.fold(k)), k) for k in tables.current_board[tables.books[book]]]
        closest = [k for d, k in near if d == min(near)[0]]
        if near and len(closest) == 1 and min(near)[0] <= 1:
            new = closest[0]
            if new not in present[book] and new.upper().replace("-", "") == new:
                col = min(c for (b, t, r, c), v in tables.cells.items() if (b, t, r, v) == (book, "GOLF", 1, "Name") and c <= 5)
                cells[book, "GOLF", row, col] = new
                repaired += 1
    assert repaired
    got = {tuple(r)[:4]: r.value for r in jobs.roster_name_repair(spark, folder).collect()}
    assert got == cells
