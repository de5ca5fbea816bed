"""All pages, hosts and reader comments in these tests are synthetic."""

import random
import re
from html import unescape
from itertools import chain, product

import pytest

from quotemill.llm import queries
from quotemill.llm.html_extraction import infer_templates, extract_main_text
from tests.llm.corpora import run_duckdb_query, sort_rows, prose
from tests.support import values


def _create_pages_df(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return pages.selectExpr("*", "1 as host", "2 as slot", "3 as text")


def _make_non_semantic_page(rng: random.Random, n_paragraphs: int) -> tuple[str, str]:
    """Return an HTML page without semantic markup and its expected article text."""
    title = prose(rng, 4)
    paragraphs = [prose(rng, 40) for _ in range(n_paragraphs)]
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    html = f"""<body><div>The Daily Example, since ever</div><div><div>{prose(rng, 12)}</div>
        <div><h2>{title}</h2><div class=x1>Please read our terms.</div>{body}<p>Thanks for reading!</div></div>
        <div>Served in {rng.random()} seconds</div>"""
    return html, " ".join([title, *paragraphs])


def test_inferred_template_extracts_article_from_non_semantic_markup(spark):
    rng = random.Random(15)
    pages = [_make_non_semantic_page(rng, n % 6) for n in range(40)]
    rows = [
        (n, f"http{'s' * (n % 2)}://News.example:80/{n}", html)
        for n, (html, _) in enumerate(pages)
    ]
    rows += [
        (40, "http://lone.example/", pages[0][0]),
        (41, "http://news.example/other", "<main><p>Another layout"),
    ]
    text_by_page_id = dict(
        values(extract_main_text(_create_pages_df(spark, rows)), "page_id", "text")
    )
    assert [text_by_page_id[n] for n in range(40)] == [article for _, article in pages]
    assert (
        "Please read our terms." in text_by_page_id[40]
        and text_by_page_id[41] == "Another layout"
    )


# Layouts with non-descriptive class names, as (page template, reader comment template) pairs.
COMMENT_SECTION_LAYOUTS = {
    "beside": (
        "<div class=a>{title}{body}</div><div class=b>{comments}</div>",
        "<div class=c><p>{name}: {words}</div>",
    ),
    "unnamed": (
        "<div><div>{title}</div><div>{body}</div><div>{comments}</div></div>",
        "<div><b>{name}</b><p>{words}</div>",
    ),
    "unwrapped": (
        "<div class=a>{title}<div class=b>{body}</div>{comments}</div>",
        "<div class=c><div class=d>{name}</div><div class=e>{words}</div></div>",
    ),
    "listed": (
        "<main>{title}<div class=a>{body}</div><section><h3>{count} voices</h3><ol>{comments}</ol></section></main>",
        "<li><cite>{name}</cite><p>{words}</li>",
    ),
    "inside": (
        "<article>{title}{body}<div class=a><h3>Have your say</h3>{comments}</div></article>",
        "<div class=b><h4>{name}</h4><p>{words}</div>",
    ),
    "tabled": (
        "<table><tr><td><a href=/>{count} more</a><td>{title}{body}<td>{comments}</table>",
        "<p>{name}: {words}",
    ),
}


def test_removes_unmarked_reader_comments_even_when_longer_than_article(spark):
    rng, rows, expected = random.Random(18), [], []
    for (host, (page_template, comment_template)), n in product(
        COMMENT_SECTION_LAYOUTS.items(), range(24)
    ):
        title, paragraphs = prose(rng, 5), [prose(rng, 40) for _ in range(1 + n % 4)]
        comments = [
            comment_template.format(name=prose(rng, 2), words=prose(rng, 30))
            for _ in range(n % 12)
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = page_template.format(
            title=f"<h1>{title}</h1>",
            body=body,
            comments="".join(comments),
            count=len(comments),
        )
        expected.append(
            (len(rows), f"http://{host}.example/{n}", " ".join([title, *paragraphs]))
        )
        rows.append((*expected[-1][:2], html))
    assert (
        values(
            extract_main_text(_create_pages_df(spark, rows)), "page_id", "url", "text"
        )
        == expected
    )


# Elements that repeat within an article, as (wrapper template, element template) pairs.
ARTICLE_LAYOUTS = {
    "sections": (
        "<div class=b>{}</div>",
        "<section><h2>{short}</h2><p>{long}</section>",
    ),
    "boxes": ("{}", "<div><h2>{short}</h2><p>{long}</div>"),
    "table": ("<div class=b><table>{}</table></div>", "<tr><td>{short}<td>{long}"),
    "terms": ("<ul>{}</ul>", "<li><b>{short}</b><p>{long}</li>"),
    "questions": (
        "<div class=b>{}</div>",
        "<div class=c><b>{short}</b><p>{long}</div>",
    ),
    "quotations": ("{}", "<blockquote><cite>{short}</cite><p>{long}</blockquote>"),
}


@pytest.mark.parametrize("url", [None, "http://{}.example/"])
def test_preserves_repeated_article_elements(spark, url):
    rng, rows, expected = random.Random(19), [], []
    for (host, (wrapper_template, element_template)), n in product(
        ARTICLE_LAYOUTS.items(), range(8)
    ):
        title, lead = prose(rng, 5), prose(rng, 60)
        elements = [(prose(rng, 2), prose(rng, 30)) for _ in range(2 + n % 4)]
        body = wrapper_template.format(
            "".join(
                element_template.format(short=short, long=long)
                for short, long in elements
            )
        )
        expected.append((len(rows), " ".join([title, lead, *chain(*elements)])))
        rows.append(
            (
                len(rows),
                url and url.format(host),
                f"<div class=a><h1>{title}</h1><p>{lead}</p>{body}</div>",
            )
        )
    assert (
        values(extract_main_text(_create_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


def test_preserves_posts_when_page_has_no_other_content(spark):
    rng = random.Random(20)
    pages = [[(prose(rng, 2), prose(rng, 30)) for _ in range(2 + n)] for n in range(6)]
    rows = [
        (
            n,
            "http://forum.example/",
            "".join(
                f"<div class=a><b>{author}</b><p>{text}</div>" for author, text in posts
            ),
        )
        for n, posts in enumerate(pages)
    ]
    expected = [(n, " ".join(chain(*posts))) for n, posts in enumerate(pages)]
    assert (
        values(extract_main_text(_create_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


def test_template_inference_requires_consistent_element_order(spark):
    rng = random.Random(16)
    elements = [f"<div class={name}>Fixed {name}</div>" for name in "abcd"]
    rows = [
        (n, f"http://{host}/", f"{''.join(order)}<div class=z>{prose(rng, 50)}</div>")
        for n in range(20)
        for host, order in (
            ("steady.example", elements),
            ("shuffled.example", rng.sample(elements, 4)),
        )
    ]
    templates = values(infer_templates(_create_pages_df(spark, rows)), "host", "fixed")
    assert [(host, len(fixed)) for host, fixed in templates] == [("steady.example", 4)]


def test_duplicate_articles_and_common_lines_are_not_treated_as_boilerplate(spark):
    rng = random.Random(17)
    duplicate_text = prose(rng, 60)
    common_line = "A line that most articles share."
    articles = [("copies", [duplicate_text])] * 8 + [
        ("lines", [prose(rng, 60), *[common_line] * (n > 0)]) for n in range(8)
    ]
    rows = [
        (
            n,
            f"http://{host}.example/{n}",
            f"<div>Visit {n}</div><article><p>{'<p>'.join(paragraphs)}</article>",
        )
        for n, (host, paragraphs) in enumerate(articles)
    ]
    expected = [(n, " ".join(paragraphs)) for n, (_, paragraphs) in enumerate(articles)]
    assert (
        values(extract_main_text(_create_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just 1 < 2 &amp;\n words": "just 1 < 2 & words",
    "<nav><a href=/>Home</a></nav><footer>Bye": "",
    "<P>in<b>line</b>&nbsp;&#x1F600;&lt;p&gt;<br>next<p title='a>b'>last</i></div>": "inline 😀<p> next last",
    '<title>T</title><script>a="</p><p>x"</SCRIPT><style>p{}</style><p>kept<!-- <p>no --> too<script>cut': "kept too",
    """<header><h1>Site</h1></header><div id=cookieNotice>Accept</div><main class=sidebar-left><article>
       <header><h1>Title</h1></header><p>One<span class=ad><span>Buy</span> now</span>.<div class="ad-slot">Buy</div>
       <ul><li>Two<li><a href=x>Three</a></ul><aside>Also</aside><form><p>Name<input></form><p hidden>Hidden
       <table><tr><td>Four<td>Five</table><section class=comments><article><p>Nice post!</article></section>
       </article></main><footer>Bye</footer>""": "Title One. Two Three Four Five",
    "<ul><li><a href=a>Menu</a></ul><h1>Title</h1><div class=has-sidebar><p>The whole story": "Title The whole story",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>word</p>" * 30_000: " ".join(["word"] * 30_000),
    "<p>a&#" + "9" * 5000 + ';b<p class="cut': "a\N{REPLACEMENT CHARACTER}b",
}


@pytest.mark.parametrize("url", [None, "http://host{}.example/"])
def test_single_page_falls_back_to_markup_heuristics(spark, url):
    rows = [
        (n, url and url.format(n), html) for n, html in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [(None, "no url", "<p>twice")] * 2
    expected = [*enumerate(SINGLE_PAGE_CASES.values()), *[(None, "twice")] * 2]
    assert (
        values(extract_main_text(_create_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert values(extract_main_text(_create_pages_df(spark, []))) == []


def test_query_extracts_article_text_from_each_page(spark, given_dir):
    expected = []
    for page in run_duckdb_query(given_dir, "SELECT * FROM pages"):
        article = "".join(
            re.findall(r"<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(unescape(re.sub(r"<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(queries.page_texts(spark, given_dir)) == sort_rows(expected)
