"""Blocks and main text of small made-up pages."""

from __future__ import annotations

from marquee.llm.blocks import leaf_blocks
from marquee.llm.main_text import extract_main_text

PAGE = """<html><head><title>T</title><script>var t = "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="advert">Buy now, cheap things</div>
<article><h1>Rivers</h1><p>The first   <b>para</b>graph tells of hills &amp; rivers, at length.<p>The
second one ends here.</article><footer>&copy; 2020 All rights reserved.</footer></body></html>"""


def test_blocks_survive_unclosed_and_nested_elements():
    blocks = leaf_blocks(PAGE)
    assert [b.text for b in blocks] == [
        "Home", "News", "Buy now, cheap things", "Rivers",
        "The first paragraph tells of hills & rivers, at length.", "The second one ends here.",
        "© 2020 All rights reserved."]
    assert blocks[0].linked == 1 and blocks[3].linked == 0
    assert "article" in blocks[5].path and "article" not in blocks[6].path


def test_text_after_drawings_and_custom_elements_is_kept():
    def words(html):
        return " ".join(b.text for b in leaf_blocks(html)).split()

    assert words('<p>one <svg class="a>b" /> two</p><p>three') == ["one", "two", "three"]
    assert words("<p>one</p><svg/><p>two</p><svg><text>no</text></svg>three") == [
        "one", "two", "three"]
    assert words("<svg-icon></svg-icon>one <title-bar>two</title-bar> <select-box>three") == [
        "one", "two", "three"]
    assert words("<svg\nwidth='1'><path d='M0'/><text>no</text></svg>one<title>no</title>") == ["one"]


def test_quotes_and_pictures_do_not_break_blocks():
    def texts(html):
        return [b.text for b in leaf_blocks(html)]

    assert texts("<p title=it's>Hello world</p><p>don't stop</p><p>end</p>") == [
        "Hello world", "don't stop", "end"]
    assert texts('<p class="a"b">text<p class="open>more') == ["text", "more"]
    assert texts('<p title = "a > b">smile<img src=x>. <x-mark>A</x-mark>B') == ["smile. AB"]


def test_main_text_of_pages(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<<<p> </b> <!-- "), (5, PAGE)]
    found = {r.page_id: r.main_text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found[1] == found[5] == (
        "Rivers The first paragraph tells of hills & rivers, at length. The second one ends here.")
    assert found[2] == found[3] == ""
