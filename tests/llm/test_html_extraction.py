"""Tests for HTML text extraction. The pages, ads and reader comments defined here are synthetic."""

import html
import json
import re

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from cabinpulse.llm import dom, queries
from cabinpulse.llm.tree_matching import UNMATCHED, align, extract_layout
from cabinpulse.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm import support
from tests.llm.support import bag, prose

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &amp; more": "just text & more",
    "<nav>Menu</nav><footer>End</footer>": "",
    "<p>a<b>b</b>\n\t c&nbsp;&#x41;&eacute;<p>d<br>e<!-- no --><script>x='</p>'</script><![if x]>": "ab c Aé\nd\ne",
    "<title>T</title><ul><li>one<li>two</ul><table><tr><td>x<td>y</table><p hidden>no</p><div cla": "one\ntwo\nx\ny",
    "<P title='a>b' data-x=it's>1 < 2<svg/> <SCRIPT src=/x/>a<b</scripts></Script >&lt;p&gt;<!-->!": "1 < 2 <p>!",
    "<p>seen<p STYLE='display: none'>no<p>too<style>p{}": "seen\ntoo",
    **{"kept" + unclosed * 50_000: "kept" for unclosed in ("<a ", "<!--", "<p x='")},
    "<div>" * 2000 + "deep": "deep",
    "<p>word</p>" * 20_000: "\n".join(["word"] * 20_000),
    (
        "<form><div class='page has-sidebar'><header><h1>Site</h1></header><div id='cookieNotice'>Accept?</div>"
        "<main><article><header><h1>Title</h1><p>by Kim</p></header><p>Body <a href=/x>link</a>.</p>"
        "<div class='ad-slot'>Buy</div><p><a href=/y>Source</a></p><form><p>Mail us</p></form>"
        "<section class=comments><article><p>A long comment that says very little indeed.</p></article></section>"
        "<p>The closing words of it.</p></article></main><aside>More</aside></div></form>"
    ): "Title\nBody link.\nSource\nThe closing words of it.",
    (
        "<div><a href=/>Home</a> <a href=/n>News</a></div><h1>Title</h1><div class=part><p>First part of it.</p></div>"
        "<div class=part><h2>Next</h2><p>Second.</p></div><div class=x><p>Other</p></div>"
    ): "Title\nFirst part of it.\nNext\nSecond.",
}


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


def unmarked_page(number):
    """Return a page row with no semantic markup, and its expected article text."""
    lines = [
        prose(100 * number + line_no, 4 if number == 5 else 60)
        for line_no in range(2 + number % 3)
    ]
    banner = "<div class=k0><p>Closed on Sunday.</p></div>" if number % 4 == 1 else ""
    comments = "".join(
        f"<div class=q><p>{prose(-number * 9 - n - 10**6, 30)}</p></div>"
        for n in range(number % 7)
    )
    markup = (
        f"<body>{banner}<div class=a><p>Example News, {prose(1, 300)}</p></div><div class=b><h2>{lines[0]}</h2>"
        f"<div class=z>Offer {'ABC'[number % 3]}</div>{''.join(f'<p>{line}</p>' for line in lines[1:])}"
        f"<p>Thank you for reading.</p></div><div class=c>{comments}</div><div class=d>Printed on recycled bits.</div>"
    )
    return (number, f"https://news.example/{number}", markup), "\n".join(lines)


# Sites with no semantic markup, as (page template, paragraph template, comment template).
SITE_TEMPLATES = {
    "soup": (
        "<div><div>{menu}</div><div>{title}{body}</div><div>{comments}</div></div>",
        "<p>{}</p>",
        "<p>{}</p>",
    ),
    "table": (
        "<table><tr><td>{menu}<td>{title}{body}<td>{teaser}<tr><td>{comments}</table>",
        "{}<br><br>",
        "<p>{}",
    ),
    "divs": (
        "<div class=m>{menu}</div><div class=n>{title}{body}</div><div class=o>{comments}</div>",
        "<div class=t>{}</div>",
        "<div class=u>{}</div>",
    ),
    "breaks": (
        "{title}<div>{body}</div><div class=s><p>{teaser}</p></div><div class=c><ul>{comments}</ul></div>",
        "{}<br>",
        "<li>{}",
    ),
}


def make_site_page(site, number):
    page_template, paragraph_template, comment_template = SITE_TEMPLATES[site]
    title, *lines = [
        prose(100 * number + line_no, 40 if line_no else 6)
        for line_no in range(2 + number % 4)
    ]
    sections = {
        "menu": "".join(
            f"<a href=/{n}>{prose(7000 + number + n, 2)}</a> " for n in range(5)
        ),
        "title": f"<h1>{title}</h1>",
        "body": "".join(map(paragraph_template.format, lines)),
        "teaser": prose(8000 + number, 25),
        "comments": "".join(
            comment_template.format(prose(9000 + 10 * number + n, 45))
            for n in range(number % 7)
        ),
    }
    markup = f"<p>We value your privacy.</p>{page_template.format(**sections)}<p>Example Press, since 1901.</p>"
    return (number, f"https://{site}.example/{number}", markup), "\n".join(
        [title, *lines]
    )


def layout(markup):
    return extract_layout(dom.parse(markup).elements)[0]


def test_sample_text_matches_article_elements(spark, medium_data):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert bag(queries.page_texts(spark, medium_data).collect()) == bag(expected)


def test_wrapper_extracts_article_without_semantic_markup(spark, both_plans):
    rows, texts = zip(*map(unmarked_page, range(1, 25)))
    duplicates = [
        (100 + i, f"https://news.example/copy/{i}", rows[0][2]) for i in range(200)
    ]
    actual = dict(
        extract_main_text(pages(spark, [*rows, *duplicates]))
        .select("page_id", "text")
        .collect()
    )
    assert actual == dict(enumerate(texts, 1)) | {
        row[0]: texts[0] for row in duplicates
    }
    assert extract_main_text(pages(spark, rows[:1])).first().text != texts[0]


def test_distinguishes_articles_from_longer_comments_across_layouts(spark):
    rows, texts = zip(
        *[
            make_site_page(site, number)
            for site in SITE_TEMPLATES
            for number in range(14)
        ]
    )
    actual = dict(extract_main_text(pages(spark, rows)).select("url", "text").collect())
    assert [row[1] for row, text in zip(rows, texts) if actual[row[1]] != text] == []


def test_wrappers_are_independent_of_partitioning_and_apply_to_unseen_pages(spark):
    training_pages = pages(spark, [unmarked_page(number)[0] for number in range(6, 30)])
    wrappers, (unseen_page, text) = induce_wrappers(training_pages), unmarked_page(5)
    assert (
        wrappers.collect() == induce_wrappers(training_pages.repartition(3)).collect()
    )
    assert extract_main_text(pages(spark, [unseen_page]), wrappers).first().text == text


def test_single_page_hosts_and_edge_cases(spark):
    rows = [
        (page_id, f"http://host{page_id}.example/", markup)
        for page_id, markup in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [(None, None, rows[2][2]), rows[4], rows[4]]
    result = extract_main_text(support.with_conflicting_columns(pages(spark, rows)))
    assert bag(result.collect()) == bag(
        (page_id, url, SINGLE_PAGE_CASES[markup]) for page_id, url, markup in rows
    )


def test_layout_collapses_consecutive_matching_siblings():
    assert (
        layout("<ul><li>a<li>b</ul><p>c<p>d<p>e")
        == layout("<ul><li>a</ul><p>c")
        != layout("<p>c<ul><li>a</ul>")
    )


def test_alignment_prefers_larger_subtree_and_preserves_order():
    page = layout("<h1></h1><div><ul><li></ul></div>")
    pivot = layout("<div><p></div><div><ul><li></ul></div><h1></h1>")
    labels = [[label for _, label in json.loads(tree)] for tree in (page, pivot)]
    assert labels == [
        ["body", "h1", "div", "ul", "li"],
        ["body", "div", "div", "h1", "p", "ul", "li"],
    ]
    assert align(page, pivot) == (0, UNMATCHED, 2, 5, 6)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <td> <tr> <svg> </a> <![ <!-- < & x".split()
        )
    )
)
def test_malformed_html_parses_and_aligns_with_itself(fragments):
    tree = layout("<a href>".join(["".join(fragments)] * 2))
    assert align(tree, tree) == tuple(range(len(json.loads(tree))))


def test_empty_table(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
