"""Board, roster and refresh jobs against the plain-Python statements in ``brute_force``."""

from __future__ import annotations

import math

import pytest

from rosterflow import jobs

import brute_force as bf


@pytest.fixture(scope="module")
def tables(folder):
    return bf.Tables(folder)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def srt(items):
    return sorted(items, key=repr)


def test_leaderboard_extract(spark, folder, tables):
    want = []
    for sid in tables.usable:
        event = tables.snapshots[sid]["event_id"]
        for pos, row in enumerate(tables.parsed[sid][1]):
            want.append((sid, event, pos, *row))
    assert rows(jobs.leaderboard_extract(spark, folder)) == srt(want)


def test_cutline_extract_and_block(spark, folder, tables):
    want, blocks = [], []
    for sid, (_, _, reason, cuts) in tables.parsed.items():
        if reason is None:
            for pos, (value, percent) in enumerate(cuts):
                want.append((sid, tables.snapshots[sid]["event_id"], pos, value, percent))
                blocks.append((sid, pos, [value, None, percent]))
    assert rows(jobs.cutline_extract(spark, folder)) == srt(want)
    assert rows(jobs.cutline_block(spark, folder)) == srt(blocks)


def test_page_quarantine(spark, folder, tables):
    want = []
    for sid, (board_reason, _, cut_reason, _) in tables.parsed.items():
        event = tables.snapshots[sid]["event_id"]
        if board_reason:
            want.append((sid, event, "leaderboard", board_reason))
        if cut_reason:
            want.append((sid, event, "cutline", cut_reason))
    assert rows(jobs.page_quarantine(spark, folder)) == srt(want)


def test_name_steps_and_player_key(spark, folder, tables):
    want_keys, want_steps = [], []
    for sid in tables.usable:
        for pos, key, row in tables.keyed_board(sid):
            flipped = bf.flip(row[0])
            stripped = bf.COURSE_TAG.sub("", flipped)
            dehyphenated = stripped.replace("-", "")
            want_keys.append((sid, pos, row[0], key))
            want_steps.append((sid, pos, flipped, stripped, dehyphenated, key))
    assert rows(jobs.player_key(spark, folder)) == srt(want_keys)
    flip = rows(jobs.name_flip(spark, folder), ["snapshot_id", "row_pos", "flipped"])
    assert flip == srt((s[0], s[1], s[2]) for s in want_steps)
    strip = rows(jobs.name_strip_tag(spark, folder), ["snapshot_id", "row_pos", "stripped"])
    assert strip == srt((s[0], s[1], s[3]) for s in want_steps)
    dehy = rows(jobs.name_strip_hyphen(spark, folder), ["snapshot_id", "row_pos", "dehyphenated"])
    assert dehy == srt((s[0], s[1], s[4]) for s in want_steps)
    resolved = rows(jobs.alias_resolve(spark, folder), ["snapshot_id", "row_pos", "resolved"])
    assert resolved == srt((s[0], s[1], s[5]) for s in want_steps)


def _board_row(key, pos, row):
    return (key, pos, row[1], row[3], row[4], row[5], row[6])


def test_board_dedup(spark, folder, tables):
    want = []
    for sid in tables.usable:
        event = tables.snapshots[sid]["event_id"]
        for key, (pos, row) in tables.dedup(sid).items():
            want.append((sid, event, *_board_row(key, pos, row)))
    assert rows(jobs.board_dedup(spark, folder)) == srt(want)


def test_current_board_and_cutline(spark, folder, tables):
    want, cuts = [], []
    for event, sid in tables.current_page.items():
        for key, (pos, row) in tables.current_board[event].items():
            want.append((event, sid, *_board_row(key, pos, row)))
        _, _, reason, cut_rows = tables.parsed[sid]
        if reason is None:
            cuts += [(event, sid, i, v, p) for i, (v, p) in enumerate(cut_rows)]
    assert rows(jobs.current_board(spark, folder)) == srt(want)
    assert rows(jobs.cutline_current(spark, folder)) == srt(cuts)


def test_board_completeness(spark, folder, tables):
    want = []
    for t in bf.load(folder, "tournaments"):
        sid = tables.current_page.get(t["event_id"])
        n_rows = len(tables.parsed[sid][1]) if sid is not None else 0
        n_players = len(tables.current_board[t["event_id"]]) if sid is not None else 0
        want.append((t["event_id"], t["field_size"], sid is not None, n_rows, n_players))
    assert rows(jobs.board_completeness(spark, folder)) == srt(want)


def test_player_board_history(spark, folder, tables):
    by_event = {}
    for sid in tables.usable:
        r = tables.snapshots[sid]
        by_event.setdefault(r["event_id"], []).append((r["fetched_at"], sid))
    want = []
    for event, snaps in by_event.items():
        last_place = {}
        for seq, (fetched_at, sid) in enumerate(sorted(snaps)):
            for key, (_, row) in tables.dedup(sid).items():
                want.append((event, sid, seq, fetched_at, key, row[1], row[3], last_place.get(key)))
            for key, (_, row) in tables.dedup(sid).items():
                last_place[key] = row[1]
    assert rows(jobs.player_board_history(spark, folder)) == srt(want)


def test_roster_standings_enrich_unmatched_and_rate(spark, folder, tables):
    st = tables.standings
    want = [(b, r, name, key, hit, *stats) for (b, r), (name, key, hit, stats) in st.items()]
    assert rows(jobs.roster_standings(spark, folder)) == srt(want)
    enrich = [(b, r, list(stats)) for (b, r), (_, _, _, stats) in st.items()]
    assert rows(jobs.roster_enrich(spark, folder)) == srt(enrich)
    unmatched = [(b, r, key) for (b, r), (_, key, hit, _) in st.items() if not hit]
    assert rows(jobs.roster_unmatched(spark, folder)) == srt(unmatched)
    per_book = {}
    for (b, _), (_, _, hit, _) in st.items():
        n, m = per_book.get(b, (0, 0))
        per_book[b] = (n + 1, m + hit)
    rate = [(b, n, m, n - m, m / n) for b, (n, m) in per_book.items()]
    assert rows(jobs.roster_match_rate(spark, folder)) == srt(rate)


def test_workbook_validation(spark, folder, tables):
    want = [(b, tables.validation_reason(b)) for b in tables.books]
    assert rows(jobs.workbook_validation(spark, folder)) == srt(w for w in want if w[1])


def _cell_rows(cells: dict):
    return srt((*k, v) for k, v in cells.items())


def test_live_refresh_and_diff(spark, folder, tables):
    new = tables.refreshed_cells()
    assert rows(jobs.live_refresh(spark, folder)) == _cell_rows(new)
    old = tables.cells
    diff = [
        (*k, old.get(k), new.get(k)) for k in set(old) | set(new) if old.get(k) != new.get(k)
    ]
    assert rows(jobs.refresh_diff(spark, folder)) == srt(diff)


@pytest.mark.parametrize("width", [1, 4])
def test_write_column_and_columns(spark, folder, tables, width):
    cells = dict(tables.cells)
    for (b, r), (_, _, _, stats) in tables.standings.items():
        for k, v in enumerate(stats[:width]):
            if v == "":
                cells.pop((b, "GOLF", r, 6 + k), None)
            else:
                cells[(b, "GOLF", r, 6 + k)] = v
    job = jobs.write_column if width == 1 else jobs.write_columns
    assert rows(job(spark, folder)) == _cell_rows(cells)


def test_unmatched_name_suggestions(spark, folder, tables):
    want = []
    for (b, r), (_, key, hit, _) in tables.standings.items():
        if hit:
            continue
        board = tables.current_board[tables.books[b]]
        scored = [(bf.edit_distance(bf.fold(key), bf.fold(k)), k) for k in board]
        scored = [(d, k) for d, k in scored if d <= 3]
        if scored:
            best = min(d for d, _ in scored)
            want += [(b, r, key, k, d) for d, k in scored if d == best]
    assert rows(jobs.unmatched_name_suggestions(spark, folder)) == srt(want)


def test_unmatched_keys_approx_is_within_five_percent(spark, folder, tables):
    tours = {t["event_id"]: t["tour"] for t in bf.load(folder, "tournaments")}
    exact = {}
    for (b, _), (_, key, hit, _) in tables.standings.items():
        if not hit:
            tour = tours.get(tables.books[b])
            exact.setdefault(None, set()).add(key)
            if tour is not None:
                exact.setdefault(tour, set()).add(key)
    got = {t: n for t, n in rows(jobs.unmatched_keys_approx(spark, folder))}
    for tour, keys in exact.items():
        assert math.isclose(got[tour], len(keys), rel_tol=0.05), tour
    assert all(n == 0 for t, n in got.items() if t not in exact)


def _percent(text):
    if bf.regex.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%?", text or ""):
        return float(text[:-1]) / 100 if text.endswith("%") else float(text)
    return None


def test_cutline_history(spark, folder, tables):
    by_event = {}
    for sid, (_, _, reason, cuts) in tables.parsed.items():
        if reason is None:
            r = tables.snapshots[sid]
            by_event.setdefault(r["event_id"], []).append((r["fetched_at"], sid, cuts))
    want = []
    for event, snaps in by_event.items():
        last = {}
        for seq, (fetched_at, sid, cuts) in enumerate(sorted(snaps, key=lambda x: x[:2])):
            pcts = [_percent(p) for _, p in cuts]
            top = max((p for p in pcts if p is not None), default=None)
            for pos, ((value, text), pct) in enumerate(zip(cuts, pcts)):
                is_top = pct is not None and pct == top
                want.append((event, sid, seq, fetched_at, pos, value, text, pct, is_top, last.get(value)))
                last[value] = pct
    assert rows(jobs.cutline_history(spark, folder)) == srt(want)


def test_stale_live_stats(spark, folder, tables):
    want = []
    for b in tables.books:
        if tables.validation_reason(b) is not None:
            continue
        last_row = max(r for r, _ in tables.rosters[b])
        _, _, cut_reason, cuts = tables.parsed[tables.current_page[tables.books[b]]]
        n_cuts = len(cuts) if cut_reason is None else 0
        for (book, tab, r, c), v in tables.cells.items():
            if book != b or tab != "GOLF":
                continue
            if 6 <= c <= 9 and r > last_row:
                want.append((b, tab, r, c, "live_stats", v))
            elif c in (12, 14) and r >= 4 + n_cuts:
                want.append((b, tab, r, c, "cutline", v))
    assert rows(jobs.stale_live_stats(spark, folder)) == srt(want)
