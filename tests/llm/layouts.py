"""Synthetic sites in common HTML layouts. Each layout function renders an article as page `n`."""

from tests.llm.corpus import generate_text


def story(n):
    """Generate article `n` as a list containing its title followed by its paragraphs."""
    return [
        generate_text(100 * n, 6),
        *(generate_text(100 * n + p, 20 + 7 * p) for p in range(1, 2 + n % 4)),
    ]


def _format_each(template, texts):
    return "".join(map(template.format, texts))


def _make_comments(n):
    return [generate_text(100 * n + 50 + i, 60) for i in range(n % 6)]


def _make_link_list(n):
    return _format_each(
        "<li><a href=x>{}</a>", (generate_text(100 * n + 70 + i, 3) for i in range(5))
    )


def blog_with_topic_classes(n, title, paragraphs):
    return f"""<div class="page has-sidebar"><ul class=menu>{_make_link_list(n)}</ul>
        <article class="post post-{n} category-social tag-ads"><h1>{title}</h1>
        <div class=entry>{_format_each("<p>{}</p>", paragraphs)}</div></article></div>
        <div id=comments>{_format_each("<div class=comment><p>{}</p></div>", _make_comments(n))}</div>"""


def remarks_as_nested_articles(n, title, paragraphs):
    return f"""<article><h1>{title}</h1>{_format_each("<p>{}</p>", paragraphs)}
        <section>{_format_each("<article><p>{}</p></article>", _make_comments(n))}</section></article>"""


def body_as_a_nested_article(n, title, paragraphs):
    return f"""<article><header><h1>{title}</h1><p>by writer {n}</p></header>
        <article>{_format_each("<p>{}</p>", paragraphs)}</article></article>"""


def paragraphs_in_wrappers(n, title, paragraphs):
    lead, *rest = paragraphs
    return f"""<article><h1>{title}</h1><p>{lead}</p>
        <div class=v>{_format_each("<div class=w><div class=x><p>{}</p></div></div>", rest)}</div>
        </article><div class=z>Page {n} of many</div>"""


def headline_in_a_header(n, title, paragraphs):
    return f"""<div class=site-header><h1>The Daily Example</h1></div>
        <div class=post><div class=post-header><h1>{title}</h1><p>by writer {n}</p></div>
        <div class=post-body>{_format_each("<p>{}</p>", paragraphs)}</div></div>"""


def table_cells(n, title, paragraphs):
    return f"""<table><tr><td colspan=2>The Daily Example<tr><td><ul>{_make_link_list(n)}</ul>
        <td><h1>{title}</h1>{_format_each("<p>{}", paragraphs)}<tr><td>All rights reserved</table>"""


def paragraphs_as_divs(n, title, paragraphs):
    return f"""<ul>{_make_link_list(n)}</ul><div class=k><h2>{title}</h2>
        {_format_each("<div class=t>{}</div>", paragraphs)}</div><div class=z>Page {n} of many</div>"""


def paragraphs_between_breaks(n, title, paragraphs):
    return f"""<div id=top><ul>{_make_link_list(n)}</ul></div>
        <div id=text><h1>{title}</h1>{"<br><br>".join(paragraphs)}</div>
        <div id=talk>{_format_each("<div><b>reader</b><p>{}</div>", _make_comments(n))}</div>"""


def unmarked_remarks_beside_the_story(n, title, paragraphs):
    comments = _format_each(
        "<div class=r><div class=u>reader</div><p>{}</p></div>", _make_comments(n)
    )
    return f"""<main><div class=m><h1>{title}</h1>{_format_each("<p>{}</p>", paragraphs)}
        <div class=s>{comments}</div></div></main>"""


def adverts_between_paragraphs(n, title, paragraphs):
    ad_html = f"<ins class=adsbyexample>{generate_text(-n, 9)}</ins><div data-ad-slot=1>Buy {n}</div>"
    return f"""<article><h1>{title}</h1>{_format_each("<p>{}</p>" + ad_html, paragraphs)}
        <div aria-hidden=true>Loading {n}</div><p style="DISPLAY: None">Counter {n}</article>"""


LAYOUTS = [
    blog_with_topic_classes,
    remarks_as_nested_articles,
    body_as_a_nested_article,
    paragraphs_in_wrappers,
    headline_in_a_header,
    table_cells,
    paragraphs_as_divs,
    paragraphs_between_breaks,
    unmarked_remarks_beside_the_story,
    adverts_between_paragraphs,
]
