"""Main texts of short and broken pages, which are made up for the test."""

import re
import time

import pytest

from snapmerge.llm import page_text

HEADING = "<h1>Bridge plan moves on</h1>"
TEXT = (
    "<p>The council met on Tuesday to talk about the new bridge and how the town would pay for it this year.</p>"
    "<p>Most people who came spoke in favour of the plan, though some asked for a later vote on the matter.</p>"
)
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
FOOTER = "<footer><p>Copyright 2024 The Town Paper. All rights reserved.</p></footer>"


@pytest.mark.parametrize(
    "around",
    [
        "<article>{}</article>", '<article class="football">{}</article>', '<article class="platform-news">{}</article>', '<article class="transformation">{}</article>',
        "<main>{}</main>", "<div>{}</div>", "<div><div>{}</div></div>", "{}",
    ],
)
def test_short_articles_are_kept_whole(around):
    page = f"<html><head><title>x</title></head><body>{MENU}{around.format(HEADING + TEXT)}{FOOTER}</body></html>"
    assert page_text.main_text(page, page_text.trained_model()) == "\n".join(re.findall(">([^<>]+)<", HEADING + TEXT))


@pytest.mark.parametrize("tag", ["article", "main"])
def test_a_heading_in_the_articles_own_header_is_kept(tag):
    page = f"<body><header><p>The Town Paper</p></header>{MENU}<{tag}><header>{HEADING}</header>{TEXT}</{tag}>{FOOTER}"
    assert page_text.main_text(page, page_text.trained_model()) == "\n".join(re.findall(">([^<>]+)<", HEADING + TEXT))


@pytest.mark.parametrize("name", ["siteFooter", "page-footer", "top_nav", "Newsletter", "reader comments", "navbar"])
def test_class_names_are_read_by_word(name):
    page = page_text.Page(f'<body><div class="{name}">text</div></body>')
    assert 1 in page.features[-1]


@pytest.mark.parametrize("broken", ["<a ", "<div>", "<p>", "<a href='", "<!", "<ul><li><div>", "<body>", '<a x="', "<div></x>"])
def test_a_megabyte_of_broken_markup_takes_seconds(broken):
    start = time.monotonic()
    page_text.main_text(broken * (1_000_000 // len(broken)), page_text.trained_model())
    assert time.monotonic() - start < 20
