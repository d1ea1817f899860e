"""Visible text of pages written out by hand, and of broken ones."""

import pytest

from clickcredit.llm.html_layout import extract_text, visible_text


@pytest.mark.parametrize(
    "source, text",
    [
        (None, ""),
        ("a  b\n c&amp;d&nbsp;e", "a b c&d e"),
        ("<p>One<p>Two <b>bold</b> text<div>Three</div>four", "One\n\nTwo bold text\n\nThree\nfour"),
        ("x<br>y<hr>z", "x\ny\nz"),
        ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
        ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name       N\nlong name  1"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>x<td>y<td>z</table>", "ab     c\nx   y  z"),
        ("<table><tr><td><table><tr><td>in</table>a<td>b</table>", "in  b\n\na"),
        ("<head><title>T</title></head><body>B<script>var a='</p>';</script><style>p{}</style>C", "BC"),
        ("<div style='display: none'>no<p>no</div>yes<p hidden>no</p><span>!</span>", "yes!"),
        ("<details>no<summary>Yes</summary>no</details><details open>a</details>", "Yes\na"),
        ("<pre>a  b\n  c</pre>", "a  b\n  c"),
        ("</div></p>a</table>b<i>c", "abc"),
        ("1 < 2 <!-- <p> --> 3 <a href='>'>l</a> <a title=\"x>y</a>", "1 < 2 3 l y"),
        ("<html><head><title>T</title><p>Hello", "Hello"),
        ("<head>\n<meta charset=utf-8><!-- c --><style>p{}</style>\nHello <b>you</b>", "Hello you"),
        ("<p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> then", "If x=1 then"),
        ("<svg><title>no</title><defs><text>no</text></defs>no<path d='M0'/><text>Jan</text><text>F<tspan>eb</tspan></text></svg>!", "Jan\nFeb\n!"),
        ("<p>a <svg/>b <svg><defs/><g><foreignObject><p>c</p></foreignObject><text>d</text><p>e", "a b\n\nc\n\nd\n\ne"),
        ("<p style='backface-visibility: hidden'>yes</p><p style='color:red;visibility:hidden'>no", "yes"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e</table>", "a  b  c\nd     e"),
        (f"<table><tr><td>{'w' * 90}<td>b<tr><td>c<td>d</table>", f"{'w' * 90}  b\nc{' ' * 91}d"),
        ("<table><tr><td colspan=150>a<td>b<tr>" + "<td>c" * 150 + "<td>d</table>", "a" + " " * 449 + "b\n" + "c  " * 150 + "d"),
        ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes<b style='visibility:inherit'>!</b></p>no</div>", "yes!"),
        ("<p style='display:none;display:block'>yes</p><p style='display:none!important;display:block'>no", "yes"),
        ("<p hidden style='display:block'>yes</p><ul style='visibility:hidden'><li>no<li><b style='visibility:visible'>a</b></ul>", "yes\n\na"),
        ("<noscript>no</noscript><textarea> <b> </textarea>", "<b>"),
    ],
)
def test_layout(source, text):
    assert visible_text(source) == text


def test_large_and_deep_pages_take_linear_time():
    assert visible_text("<div>" * 50_000 + "x") == "x"
    assert visible_text("<b>a" * 50_000 + "</i>" * 50_000) == "a" * 50_000
    assert visible_text("<a " + "x='" * 50_000).strip() == ""
    assert visible_text("<" * 100_000) == "<" * 100_000
    wide = "w" * 300_000
    assert visible_text(f"<table><tr><td>{wide}<td>b" + "<tr><td>c<td>d" * 20_000) == f"{wide}  b" + ("\nc" + " " * 1002 + "d") * 20_000
    assert visible_text("<table>" + "<tr><td colspan=1000 rowspan=3>a" * 5_000).count("a") == 5_000


def test_columns_of_a_long_table_are_aligned():
    cell = "w" * 900
    assert visible_text(f"<table><tr><td>{cell}<td>b" + "<tr><td>c<td>d" * 20_000) == f"{cell}  b" + ("\nc" + " " * 901 + "d") * 20_000


def test_every_page_has_a_text(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old"), (3, "", "old")], "page_id int, html string, text string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "a", 2: "", 3: ""}
    assert extract_text(pages.limit(0)).count() == 0
