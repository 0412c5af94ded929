"""Tests for selectors and malformed HTML handling. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfdrift.extraction import Field, PageSpec, extract_cards
from shelfdrift.extraction.scanner import PageScanner
from tests.support.plain_html import parse_page

SPEC = PageSpec(
    card="div.card",
    fields={
        "name": Field("p.name"),
        "link": Field('a[rel="x y"]', attribute="href"),
        "badge": Field('i[style*="/mall.png"]', flag=True),
    },
    page_fields={"heading": Field("h1")},
)
FRAGMENTS = [
    *[
        '<div class="card">',
        "<DIV class='a card'>",
        "<div class=cards>",
        '<div class="card"/>',
    ],
    *["</div>", "</DIV >", "<p class=name>", "</p>"],
    *["<b>", "</b>", "<h1>", "</h1>", "<br>", "</br>"],
    *[
        '<a rel="x y" href="?a&amp;b>">',
        '<a rel="x y" href=/a/>',
        '<a rel="x">',
        "</a>",
    ],
    *[
        '<i style="url(&quot;/mall.png&quot;)">',
        '<i style="/small.png">',
        "<!DOCTYPE html>",
    ],
    *[
        "<!-- <div class=card> -->",
        "<script>'<p class=name></p>'</script>",
        "<style>a>b{}</style>",
    ],
    *["text", " ", "&amp;", "&#2547;", "1 < 2", "it's"],
]


def names(html: str | None) -> list[str | None]:
    return [card["name"] for card in PageScanner(SPEC).scan(html)[0]]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, []),
        ("<div class=Card></div><div class=card-x></div><span class=card></span>", []),
        ("<div class=card></div><p class=name>outside</p>", [None]),
        ("<div class=card><p class=name></p><p class=name>second</p></div>", [""]),
        (
            "<div class=card><p class=name> a<b>&amp;</b><!-- x -->b </p></div>",
            [" a&b "],
        ),
        ("<div class=card><p class=name>&am<wbr>p;</p></div>", ["&amp;"]),
        ("<div class=card><p class=name>open</div>after", ["open"]),
        ("<div class=card><p class=name>a</span>b</p></div>", ["ab"]),
        (
            "<div class=card><div class=card><p class=name>inner</p></div></div>",
            ["inner"] * 2,
        ),
        ("<div class=card><p class=name>cut off", ["cut off"]),
        ('<div class=card><p class=name>cut<a href="in > a tag', ["cut"]),
        ("<div class=card><p class=name>cut<!-- in a comment", ["cut"]),
        ("<div class=card><p class=name>cut<script>in a script", ["cut"]),
    ],
)
def test_parsing_rules(html, expected):
    assert names(html) == expected


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_scanner_matches_reference_tree_parser(html):
    assert PageScanner(SPEC).scan(html) == parse_page(html, SPEC)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("<>/!-=\"' ap&#;1\x00", max_size=40))
def test_scanner_handles_arbitrary_text(text):
    assert len(names(f"<div class=card><p class=name>{text}")) == 1


@pytest.mark.parametrize(
    "junk",
    ["<a " * 100_000, "<b></u>" * 100_000, "<a b='" * 100_000, "&#" + "1" * 100_000],
    ids=["unended tags", "stray end tags", "unended quotes", "endless entity"],
)
def test_pathological_html_is_parsed_in_linear_time(junk):
    start_time = time.thread_time()
    assert len(names(f"<div class=card><p class=name>{junk}")) == 1
    assert time.thread_time() - start_time < 10


@pytest.mark.parametrize(
    "config",
    [
        {"card": "div > p", "fields": {"a": "b"}},
        {"card": "div", "fields": {}},
        {"card": "div", "fields": {"a": "b[c=d]"}},
        {"card": "div", "fields": {"pos_in_pg": "b"}},
        {"card": "div", "fields": {"a": "b"}, "page_fields": {"A": "b"}},
        {
            "card": "div",
            "fields": {"a": {"selector": "b", "attribute": "c", "flag": True}},
        },
        {"card": "div", "fields": {"a": {"css": "b"}}},
        {"card": "div", "fields": ["b"]},
        {"fields": {"a": "b"}},
    ],
)
def test_malformed_specifications_are_rejected(config):
    with pytest.raises(ValueError):
        PageSpec.from_config(config)


def test_field_shadowing_page_column_is_rejected(spark):
    pages_df = spark.createDataFrame([], "name string, html string")
    with pytest.raises(ValueError, match="name"):
        extract_cards(pages_df, SPEC)
