"""Boilerplate on short pages and small sites, made up for the test."""

from __future__ import annotations

from wirescreen.llm.site_lines import drop_site_boilerplate

MENU = "Home | About us | Products | Delivery | Contact | Imprint | Terms"


def texts(spark, pages):
    return {r.doc_id: r.text for r in drop_site_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}


def test_a_page_that_is_mostly_boilerplate_loses_it(spark):
    got = texts(spark, [(i, f"{MENU}\nPage {i}\n{MENU}", "shop") for i in range(40)])
    assert got == {i: f"Page {i}" for i in range(40)}


def test_a_small_site_loses_the_line_on_all_its_pages(spark):
    got = texts(spark, [(i, f"{MENU}\nSomething of its own on page {i}.", "blog") for i in range(4)])
    assert got == {i: f"Something of its own on page {i}." for i in range(4)}


def test_copies_of_a_page_do_not_make_its_lines_common(spark):
    pages = [(i, "A whole page.\nCopied many times.", "shop") for i in range(30)] + [(100 + i, f"Page {i}", "shop") for i in range(10)]
    assert texts(spark, pages) == {i: t for i, t, _ in pages}
