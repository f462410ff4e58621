"""Test article extraction and boilerplate removal on pages with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.extraction import MIN_PAGES, extract_main_text
from shelfcast.llm.markup import Page
from shelfcast.llm.templates import Template, main_text
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import (
    assert_preserves_other_columns,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.llm.layouts import LAYOUTS, story
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [*"< > </ p div h1 li nav a main article label = \" ' x".split(), " "]


def make_non_semantic_page(page_id, paragraphs):
    """Build a synthetic page with no semantic tags or class names to identify its sections."""
    comments = "".join(
        f"<div class=q><div class=w>user{n}</div><p>{generate_text(page_id * 50 + n, 25)}</p></div>"
        for n in range(page_id % 7)
    )
    return f"""<body><div class=a><div>The Daily Example</div><div>{generate_text(-1, 300)}</div></div>
        <div class=b><h1>Story {page_id}</h1>
        <div class=c><p>Please tell your friends about us.<p>{"<p>".join(paragraphs)}
        <div class=d>Printed on recycled electrons</div></div></div>
        <div class=e>{comments}</div><div class=f>Visitor number {page_id}</div>"""


def make_layout_cases(css_class, page_ids):
    """Yield (non-semantic HTML, expected text) pairs with the article wrapped in `css_class`."""
    for n in page_ids:
        paragraphs = [generate_text(-9 * n - p - 3, 30) for p in range(2 + n % 3)]
        page = make_non_semantic_page(n, paragraphs).replace(
            "class=b>", f"class={css_class}>"
        )
        yield page, "\n".join([f"Story {n}", *paragraphs])


def assert_single_host_extraction(spark, cases):
    rows = [(n, f"https://a.example/{n}", page) for n, (page, _) in enumerate(cases)]
    extracted_df = extract_main_text(
        create_small_dataframe(spark, rows, PAGES_SCHEMA)
    ).select("page_id", "text")
    assert_same_rows(extracted_df.collect(), list(enumerate(text for _, text in cases)))


def test_report_matches_article_text(spark, large_dir):
    expected = []
    for page_id, url, page in read_rows(large_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.html_extraction(spark, large_dir).collect(), expected)


def test_template_removes_boilerplate_missed_by_single_page_extraction(
    spark, without_broadcasts
):
    # Every other page has the same article body, and the last article is shorter than any comment.
    topics = [n if n % 2 else 0 for n in range(20)]
    articles = [
        [generate_text(9 * topic + p + 3, 30) for p in range(2 + topic % 3)]
        for topic in topics
    ]
    articles.append(["Brief."])
    rows = [
        (n, f"https://a.example/{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    expected = [
        (n, "\n".join([f"Story {n}", *article])) for n, article in enumerate(articles)
    ]
    assert main_text(Page(rows[1][2]), Template()) != expected[1][1]
    extracted_df = extract_main_text(create_small_dataframe(spark, rows, PAGES_SCHEMA))
    assert_same_rows(extracted_df.select("page_id", "text").collect(), expected)


def test_rare_layouts_on_large_host_get_separate_templates(spark):
    layouts = {
        "usual": range(400),
        "rare": range(400, 421),
        "rarest": range(421, 421 + MIN_PAGES),
    }
    cases = [
        case
        for css_class, page_ids in layouts.items()
        for case in make_layout_cases(css_class, page_ids)
    ]
    short_page = make_non_semantic_page(503, ["Brief."]).replace(
        "class=b>", "class=rare>"
    )
    assert_single_host_extraction(spark, [*cases, (short_page, "Story 503\nBrief.")])


def test_host_with_only_rare_layouts(spark):
    layouts = (
        make_layout_cases("x" * (k + 1), range(5 * k, 5 * k + 5)) for k in range(12)
    )
    assert_single_host_extraction(
        spark, [case for layout in layouts for case in layout]
    )


def test_layout_nested_in_article_slot_of_another_layout(spark, without_broadcasts):
    unwrapped_cases = [
        (f"<h1>{title}</h1><p>{lead}", f"{title}\n{lead}")
        for title, lead, *_ in map(story, range(200))
    ]
    assert_single_host_extraction(
        spark, [*unwrapped_cases, *make_layout_cases("rare", range(8))]
    )


def test_duplicate_articles_with_distinct_markup_are_not_boilerplate(spark):
    def render_page(title, paragraphs, extra_html=""):
        return f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</p>{extra_html}</article>"

    cases = [
        (render_page(story(n)[0], story(n)[1:]), "\n".join(story(n))) for n in range(60)
    ]
    title, *paragraphs = story(99)
    blockquote_page = render_page(
        title, paragraphs[:-1], f"<blockquote>{paragraphs[-1]}</blockquote>"
    )
    div_page = (
        f"<div class=k><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</div><div>Visitor"
    )
    duplicates = [blockquote_page] * 5 + [f"{div_page} {n}" for n in range(5)]
    assert_single_host_extraction(
        spark, cases + [(page, "\n".join(story(99))) for page in duplicates]
    )


def test_extracts_articles_from_common_layouts(spark):
    rows, expected = [], []
    for layout in LAYOUTS:
        for n in range(1, 25):
            (title, *paragraphs), url = (
                story(n),
                f"https://{layout.__name__}.example/{n}",
            )
            rows.append((n, url, layout(n, title, paragraphs)))
            expected.append((url, "\n".join(story(n))))
    extracted_df = extract_main_text(create_small_dataframe(spark, rows, PAGES_SCHEMA))
    assert_same_rows(extracted_df.select("url", "text").collect(), expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text &amp; 1 < 2", "plain text & 1 < 2"),
        (
            "<p>un<b>broken</b>\n word<br>next &#233;&lt;p&gt;",
            "unbroken word\nnext é<p>",
        ),
        (
            '<script>"</p><p>x"</script><!-- <p>y --><p title="a>b">kept<style>p{}',
            "kept",
        ),
        ("<nav>Home</nav><article></article><footer>Legal</footer>", ""),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Text</div></form>",
            "Title\nText",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>by X</header>"
            "<section><p>One <span class=ad>buy <span>it</span> now</span>two</section>"
            "<section><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></section>"
            "<ol><li><a href=x>More</a></ol><form><p>Sign up</form><div hidden>Secret</div>"
            f"<div id=userComments><p>{generate_text(1, 99)}</div></article><aside>Links</aside>",
            "Title\nOne two\na\nb\nc\nd",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["text", "inline", "code", "no article", "wrappers", "furniture", "deep"],
)
def test_single_page_extraction(page, text):
    assert main_text(Page(page), Template()) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text(Page("".join(fragments)), Template())
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_case_rows(spark):
    duplicate_page = "<article><h1>Same</h1><p>on every page</article>"
    long_text = generate_text(1, 50_000)
    cases = [(1, "http://copies.example/", duplicate_page, "Same\non every page")] * 6
    cases += [(None, None, f"<p>{long_text}", long_text)]
    cases += [(2, "", None, ""), (3, "b.example", "", "")]
    pages = create_small_dataframe(
        spark, [(*case[:3], "old") for case in cases], f"{PAGES_SCHEMA}, text string"
    )
    extracted_df = extract_main_text(add_conflicting_columns(pages))
    assert_preserves_other_columns(extracted_df)
    assert_same_rows(
        extracted_df.select("page_id", "url", "html", "text").collect(), cases
    )
    assert (
        extract_main_text(create_small_dataframe(spark, [], PAGES_SCHEMA)).collect()
        == []
    )
