"""The page extractor: worked cases, and agreement with a whole-tree reading of every stored page."""

from __future__ import annotations

import os

import duckdb
import pytest

from rosterflow.functions.html_extract import extract_page

import dom_reference as ref

# Page markup and player names below are made up for the test.
ROW = (
    '<div class="datarow" name="{name}"><div id="col_text0">{p}</div>'
    '<div id="col_text1"><b>X</b> y</div><div id="col_text2">-3</div><div id="col_text3">F</div>'
    '<div id="col_text4">E</div><div id="col_text5">50%</div></div>'
)
CUT = (
    '<div class="cut-sweat"><div class="cut-col"><div class="cut-value"><span>-1</span></div>'
    '<span class="cut-percent">40.5%</span></div></div>'
)


def page(rows, cut=CUT, head='<div class="table-head"><div class="datarow" name="Decoy, Dan"></div></div>'):
    return f"<html><body>{head}<div class=\"table live\">{''.join(rows)}</div>{cut}</body></html>"


def test_board_and_cut_rows_in_page_order():
    reason, rows, cut_reason, cuts = extract_page(page([ROW.format(name="Ash, Kim", p="1"), ROW.format(name="Birch, Lee", p="T2")]))
    assert reason is None and cut_reason is None
    assert [r[0] for r in rows] == ["Ash, Kim", "Birch, Lee"]
    assert rows[0][1:] == ("1", "X y", "-3", "F", "E", "50%")
    assert cuts == [("-1", "40.5%")]


def test_decoy_head_is_ignored_and_empty_board_is_not_rejected():
    reason, rows, _, _ = extract_page(page([]))
    assert reason is None and rows == []


def test_second_table_is_ignored():
    html = page([ROW.format(name="Ash, Kim", p="1")]) + '<div class="table"><div class="datarow" name="Other, One"></div></div>'
    _, rows, _, _ = extract_page(html)
    assert [r[0] for r in rows] == ["Ash, Kim"]


def test_entities_decoded_and_text_untrimmed():
    row = ROW.format(name="O&#x27;Neil, Al", p="<b>T</b>3&nbsp;")
    _, rows, _, _ = extract_page(page([row]))
    assert rows[0][0] == "O'Neil, Al"
    assert rows[0][1] == "T3 "


def test_text_that_looks_like_a_tag_start_is_text():
    row = ROW.format(name="Ash, Kim", p="1").replace("50%", "<1%")
    _, rows, _, _ = extract_page(page([row]))
    assert rows[0][6] == "<1%"


def test_missing_field_rejects_the_board_only():
    row = ROW.format(name="Ash, Kim", p="1").replace('<div id="col_text5">50%</div>', "")
    reason, rows, cut_reason, cuts = extract_page(page([row]))
    assert reason == "missing_field" and rows is None
    assert cut_reason is None and cuts == [("-1", "40.5%")]


def test_rejection_reasons_in_order():
    no_name = '<div class="datarow"><div id="col_text0">1</div></div>'
    bad = ROW.format(name="Ash", p="1")
    assert extract_page(page([bad, no_name]))[0] == "missing_name"
    assert extract_page(page([bad]))[0] == "bad_name"
    assert extract_page(page([ROW.format(name="Ash, Jr., Kim", p="1")]))[0] == "bad_name"
    assert extract_page("<p>no board</p>")[0] == "no_board"
    assert extract_page(None) == ("null_html", None, "null_html", None)


def test_no_cut_block_keeps_the_board():
    reason, rows, cut_reason, cuts = extract_page(page([ROW.format(name="Ash, Kim", p="1")], cut=""))
    assert reason is None and len(rows) == 1
    assert cut_reason == "no_cutline" and cuts is None


def test_cut_column_without_value_span_is_rejected():
    cut = '<div class="cut-sweat"><div class="cut-col"><div class="cut-value">-1</div><span class="cut-percent">4%</span></div></div>'
    assert extract_page(page([], cut=cut))[2] == "missing_cut_field"


def test_unclosed_and_void_tags_nest_like_a_browser():
    html = (
        '<div class="nav"><a href="/">home</a><br><p>refresh</div>'
        '<div class="table"><div class="datarow" name="Ash, Kim"><div id="col_text0">1<br/>2</div>'
        '<div id="col_text1"><p>x</div><div id="col_text2">a</div><div id="col_text3">b</div>'
        '<div id="col_text4">c</div><div id="col_text5">d</div></div></div>'
    )
    reason, rows, _, _ = extract_page(html)
    assert reason is None
    assert rows == [("Ash, Kim", "12", "x", "a", "b", "c", "d")]


def _fields(first: str) -> list[str]:
    """The six field texts of a made-up row whose markup starts with ``first``."""
    rest = "".join(f'<span id="col_text{i}">{i}</span>' for i in range(6))
    reason, rows, _, _ = extract_page(f'<div class="table"><div class="datarow" name="Ash, Kim">{first}{rest}</div></div>')
    assert reason is None and len(rows) == 1
    return list(rows[0][1:])


def test_a_link_closes_the_one_before_it():
    assert _fields('<a id="col_text0">one<a>two</a>')[0] == "one"


def test_table_parts_count_only_inside_a_table():
    assert _fields('<td id="col_text0">cell</td>')[0] == "0"
    table = '<table><tr><td id="col_text0">one<td id="col_text1">two<tr><td id="col_text2">three</table>'
    assert _fields(table)[:3] == ["one", "two", "three"]
    nested = '<table><tr><td id="col_text0">a<table><tr><td>b</table>c<td id="col_text1">d</table>'
    assert _fields(nested)[:2] == ["abc", "d"]


def test_template_content_is_not_read():
    assert _fields('<template><b id="col_text0">hidden</b></template>')[0] == "0"
    assert _fields('<b id="col_text0">seen<template>hidden</template></b>')[0] == "seen"


def _stored_pages(root, name):
    path = os.path.join(root, name, "page_snapshots.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no pages in {name}")
    return duckdb.connect().execute(f"SELECT DISTINCT snapshot_id, html FROM '{path}'").fetchall()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_agrees_with_whole_tree_reading_on_stored_pages(data_root, name):
    pages = _stored_pages(data_root, name)
    assert pages
    for sid, html in pages:
        board_reason, board, cut_reason, cuts = extract_page(html)
        want_reason, want_rows = ref.board(html)
        assert (board_reason, board) == (want_reason, want_rows), sid
        want_cut_reason, want_cuts = ref.cutline(html)
        if want_reason == "null_html":
            assert cut_reason == "null_html"
        else:
            assert (cut_reason, cuts) == (want_cut_reason, want_cuts), sid


def test_arrow_parse_skips_copies_within_a_partition():
    import datetime as dt

    import pyarrow as pa

    from rosterflow.functions.html_extract import parse_arrow_batches

    html = page([ROW.format(name="Ash, Kim", p="1")])
    when = dt.datetime(2026, 5, 1, 12, 0)

    def batch(ids):
        return pa.RecordBatch.from_pydict(
            {
                "snapshot_id": pa.array(ids, pa.int64()),
                "event_id": pa.array([1] * len(ids), pa.int64()),
                "fetched_at": pa.array([when] * len(ids), pa.timestamp("us")),
                "html": pa.array([html if i != 3 else None for i in ids], pa.string()),
            }
        )

    out = list(parse_arrow_batches([batch([1, 2, 1]), batch([2, 3, 3, 4])]))
    ids = [sid for b in out for sid in b.column("snapshot_id").to_pylist()]
    assert ids == [1, 2, 3, 4]
    reasons = [r for b in out for r in b.column("board_reason").to_pylist()]
    assert reasons == [None, None, "null_html", None]
