"""How misnested markup is read: worked cases after the HTML standard, and the boards of such pages.

All markup and names are made up for the tests.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.functions.html_extract import extract_page
from rosterflow.functions.html_tree import Element, page_tree


def written(element: Element) -> str:
    return "".join(c if isinstance(c, str) else f"<{c.tag}>{written(c)}</{c.tag}>" for c in element.children)


@pytest.mark.parametrize("html, nested", [
    # formatting goes on behind what cuts it short
    ("<p>1<b>2<i>3</b>4</i>5</p>", "<p>1<b>2<i>3</i></b><i>4</i>5</p>"),
    ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    ("<a>1<div>2<div>3</a>4</div>5</div>", "<a>1</a><div><a>2</a><div><a>3</a>4</div>5</div>"),
    ("<a>1<div>2<a>3</div>4", "<a>1</a><div><a>2</a><a>3</a></div><a>4</a>"),
    ("<p><b><b><b><b><p>x", "<p><b><b><b><b></b></b></b></b></p><p><b><b><b>x</b></b></b></p>"),
    ("<a>1<marquee>2<a>3</marquee>4", "<a>1<marquee>2<a>3</a></marquee>4</a>"),
    ("<b><em><foo><fox><aside></b></em>", "<b><em><foo><fox></fox></foo></em></b><em></em><aside><em><b></b></em></aside>"),
    # content of a table outside its cells moves in front of it
    ("<table><b><tr><td>1</td></tr>2</table>3", "<b></b><b>2</b><table><tr><td>1</td></tr></table><b>3</b>"),
    ("<table><tr>1 <td>2</table>3", "1 <table><tr><td>2</td></tr></table>3"),
    ("<table><tr> <td><b>1<td>2</table>3", "<table><tr> <td><b>1</b></td><td>2</td></tr></table>3"),
    ("<table><td>1<table><td>2</table>3", "<table><td>1<table><td>2</td></table>3</td></table>"),
    ("<table><tr><table><td>1</table>", "<table><tr></tr></table><table><td>1</td></table>"),
    ("<p>1<table><td>2</table>", "<p>1<table><td>2</td></table></p>"),
    ("<!doctype html><p>1<table><td>2</table>", "<p>1</p><table><td>2</td></table>"),
    # start tags that end an earlier element
    ("<h1>1<h2>2</h1>3", "<h1>1</h1><h2>2</h2>3"),
    ("<h1>1<div>2<h2>3</div>4", "<h1>1<div>2<h2>3</h2></div>4</h1>"),
    ("<select><option>1<option>2</select>", "<select><option>1</option><option>2</option></select>"),
    ("<button>1<i>2<button>3", "<button>1<i>2</i></button><i><button>3</button></i>"),
    ("<ul><li>1<div>2<li>3<ul><li>4</ul>5", "<ul><li>1<div>2</div></li><li>3<ul><li>4</li></ul>5</li></ul>"),
    ("<li>1<section><li>2", "<li>1<section><li>2</li></section></li>"),
    ("<ruby>1<rt>2<rt>3</ruby>", "<ruby>1<rt>2</rt><rt>3</rt></ruby>"),
    # end tags that end nothing, or less than they seem to
    ("<div>1</body>2</html>3</div>4", "<div>123</div>4"),
    ("<div>1<span>2</div>3</span>4", "<div>1<span>2</span></div>34"),
    ("<div><form><div>1</form>2</div>3</div>4", "<div><form><div>12</div></form>3</div>4"),
])
def test_nesting(html, nested):
    assert written(page_tree(html)) == nested


FIELDS = "".join(f'<span id="col_text{i}">{i}</span>' for i in range(6))


def _row(name: str, start: str = "") -> str:
    return f'<div class="datarow" name="{name}">{start}{FIELDS}</div>'


def _board(rows: str) -> list[tuple]:
    reason, board, _, _ = extract_page(f'<html><body><div class="table">{rows}</div></body></html>')
    assert reason is None
    return board


def test_players_after_a_misplaced_end_of_the_page_are_kept():
    assert [row[0] for row in _board(_row("Ash, Kim") + "</body></html>" + _row("Birch, Lee"))] == ["Ash, Kim", "Birch, Lee"]


@pytest.mark.parametrize("start, fields", [
    ('<h1 id="col_text0">T2<h2 id="col_text1">KIM</h2>', ("T2", "KIM")),
    ('<select><option id="col_text0">T2<option id="col_text1">KIM</select>', ("T2", "KIM")),
    ('<button id="col_text0">T2<button id="col_text1">KIM</button>', ("T2", "KIM")),
    ('<a id="col_text0">T<div>2</div><a id="col_text1">KIM</a>', ("T2", "KIM")),
    ('<table><tr><td id="col_text1">KIM</td><i id="col_text0">T2</i></tr></table>', ("T2", "KIM")),
    ('<div id="col_text0"><table><tr>T2<td>!</td></tr></table></div><b id="col_text1">KIM</b>', ("T2!", "KIM")),
])
def test_fields_in_misnested_markup(start, fields):
    assert _board(_row("Ash, Kim", start))[0][1:3] == fields


TAGS = ["a", "b", "i", "nobr", "p", "div", "h1", "li", "table", "tr", "td", "tbody", "caption", "form", "button",
        "template", "option", "span", "marquee", "br", "body"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from([f"<{t}>" for t in TAGS] + [f"</{t}>" for t in TAGS]), st.just("x"))))
def test_any_markup_keeps_all_text_once(pieces):
    page = page_tree("".join(pieces))
    held = [node for node in page.inside() if isinstance(node, Element)]
    assert len({id(node) for node in held}) == len(held)
    assert all(any(child is node for child in node.parent.children) for node in held)
    if "<template>" not in pieces:
        assert page.text().count("x") == pieces.count("x")


def test_a_page_of_unclosed_formatting_stays_small():
    page = page_tree("".join(f'<font size="{i}"><p>x' for i in range(3000)))
    assert page.text() == "x" * 3000
    assert sum(1 for _ in page.inside()) < 120_000


def test_plain_markup_is_read_without_the_standard_parser(monkeypatch):
    read = []
    standard = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: read.append(self.rawdata[i : i + 4]) or standard(self, i))
    plain = '<div class="a b" id="x"><b>one</b> two<br>three</div><p>four<p>five &amp; six<i>seven</i>'
    assert _nested(page_tree(plain)) == _nested(page_tree(plain.replace('"', "'").replace("<b>", "<B >")))
    assert read == ["<div", "<B >"]  # both from the second spelling


@pytest.mark.parametrize("tag", ["script", "style"])
def test_markup_in_raw_text_stays_text_behind_plain_markup(tag):
    page = page_tree(f'<p>one</p><{tag}><p class="a">two</p></{tag}><p>three</p>')
    assert [element.tag for element in page.elements()] == ["p", tag, "p"]
    assert page.text() == 'one<p class="a">two</p>three'


def test_text_at_the_end_and_references_are_whole_behind_plain_markup():
    for text in ("last", "a &lt; b", "a & b", "&#65;&amp", "1 < 2"):
        assert page_tree(f"<p><b>x</b>{text}").text() == "x" + unescape(text)


def _nested(element):
    return [child if isinstance(child, str) else (child.tag, child.attrs, _nested(child)) for child in element.children]
