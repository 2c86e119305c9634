"""Tests for main text extraction. All pages, including the malformed HTML, are synthetic."""

import html
import re
from math import log

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from dueline.llm import queries
from dueline.llm.html_outline import Outline
from dueline.llm.style_tree import (
    extract_main_text,
    extract_page_text,
    compute_node_ids,
    build_site_style_tree,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text

PAGES_SCHEMA = "page_id long, url string, html string"


def random_sentence(seed, n_words=12):
    return random_text(seed, n_words).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def extract_standalone_text(page):
    return extract_page_text("host", Outline(page), {}, 0.4)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b\n &lt;c&gt;&#33; <b>bo</b>ld<br>next<p>second",
            "a&b <c>! bold next\n\nsecond",
        ),
        (
            "<title>t</title><script>var t='</p>';</script><STYLE>p{}</STYLE><!-- <p>x --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<nav>menu</nav><div class='top ad'>buy</div><p>text</p><form>sign up</form><footer>c</footer>",
            "text",
        ),
        (
            "<p>teaser<article><header><h1>Title</h1></header>body<article>a reply</article></article>",
            "Title\n\nbody",
        ),
        (
            "<form><div class=has-sidebar><main><p>text<span hidden>x</span></main></div></form>",
            "text",
        ),
        (
            "<div><a href=/a>Home</a> <a href=/b>Shop</a></div><div>see <a href=/c>it</a> here</div>",
            "see it here",
        ),
        (
            "<div>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f</div><div id=comments>wow",
            "\n\n".join("abcdef"),
        ),
        (
            "<div class=main-header><h1>Site</h1></div><div class=post-header><h1>A</h1></div><div>b</div>",
            "A\n\nb",
        ),
        (
            "<aside><article><h1>Teaser</h1></article></aside><article><h1>Own</h1></article>",
            "Own",
        ),
        (
            "<div><p>buy now</div><div><h1>A</h1><p>the long body</div><div>small print</div>",
            "A\n\nthe long body",
        ),
        (
            "<div><h1>A</h1><p>first part</div><div><h2>B</h2><p>c</div><ul><li>d",
            "A\n\nfirst part\n\nB\n\nc\n\nd",
        ),
        (
            "<article><div>a</div><div><h1>B</h1><p>body</div><div>c</div></article>",
            "a\n\nB\n\nbody\n\nc",
        ),
        (
            "<div><h1>A</h1><p>b</div><div><h1>C</h1><p>longer</div>",
            "A\n\nb\n\nC\n\nlonger",
        ),
        ("<div><h1>A long title</h1></div><div>b</div>", "A long title\n\nb"),
        ("</div></b><p>cut short <a href='", "cut short"),
        ("<nav><a href=/>only a menu</a></nav>", ""),
    ],
)
def test_extracts_standalone_page_using_markup(page, text):
    assert extract_standalone_text(page) == text


def test_handles_deeply_nested_and_long_pages():
    assert (
        extract_standalone_text("<div><i>" * 20_000 + "deep" + "</b>" * 20_000)
        == "deep"
    )
    assert extract_standalone_text("<p>word" * 100_000).count("word") == 100_000


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div> </div> <li> <td> <b> </b> <nav> <article> <!-- & ' x".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_standalone_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize("most_broadcast", [0, 1_000])
def test_style_tree_removes_boilerplate_without_markup_hints(spark, most_broadcast):
    boilerplate = random_sentence(-1, 200)
    rows = []
    expected = []
    for page_id in range(6):
        article = [
            random_sentence(10 * page_id + i + 2) for i in range(2 + page_id % 3)
        ]
        paragraphs = "".join(f"<p>{text}</p>" for text in article)
        page = f"<div>{boilerplate}</div><div><div>{paragraphs}<div>Pass it on</div></div></div><p>Hello, visitor {page_id}"
        rows.append((page_id, f"https://Shop.example:{page_id}/{page_id}", page))
        expected.append((page_id, "\n\n".join(article)))
    # Add many duplicates of one article, and another host whose only article is the boilerplate text.
    rows += [(10, "http://shop.example/copy", rows[0][2])] * 30 + [
        (11, "http://other.example/", f"<div>{boilerplate}</div>")
    ]
    expected += [(10, expected[0][1])] * 30 + [(11, boilerplate)]
    rows += [
        (None, None, "<p>no address"),
        (12, "http://shop.example/", None),
        (12, "not a url", ""),
    ]
    expected += [(None, "no address"), (12, ""), (12, "")]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS text", "3 AS page_key", "4 AS node"
    )
    assert_same_rows(
        extract_main_text(pages_df, most_broadcast=most_broadcast).select(
            "page_id", "text"
        ),
        expected,
    )


def test_entropies_match_hand_computed_values(spark):
    pages = [
        f"<div>same</div><div>{content}</div>"
        for content in ("<p>aa</p>", "<p>bb</p>", "<h2>cc</h2><p>aa</p>")
    ]
    tree_df = build_site_style_tree(
        spark.createDataFrame([(0, "//host", page) for page in pages], PAGES_SCHEMA)
    )
    body_id, static_id, varying_id = compute_node_ids(
        "host", Outline(pages[0]).sections
    )
    layout_entropy = -(2 / 3 * log(2 / 3, 4) + 1 / 3 * log(1 / 3, 4))
    expected = [
        (body_id, 3, 0.0, 0.0),
        (static_id, 3, 0.0, 1 - log(3, 4)),
        (varying_id, 3, layout_entropy, 1 - log(2, 4) / 2),
    ]
    assert_same_rows(tree_df.drop("importance"), expected)


def test_handles_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_extracts_sample_articles_without_semantic_tags_or_classes(spark, small):
    pages_df = spark.read.parquet(f"{small}/pages.parquet")
    stripped_df = pages_df.withColumn(
        "html",
        regexp_replace("html", "<(/?)(?:nav|div|article|footer)[^>]*>", "<$1div>"),
    )
    assert_same_rows(
        extract_main_text(stripped_df),
        [tuple(row) for row in extract_main_text(pages_df).collect()],
    )


def test_report_contains_every_sample_article(spark, medium):
    expected = []
    for page in pq.read_table(f"{medium}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<b>|<br>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium), expected)
