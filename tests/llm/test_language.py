"""Test language identification from text, with markup, TLD and host signals for ambiguous text."""

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import jobs
from shelfcast.llm.language import (
    declared_language,
    fit_text_model,
    identify_languages,
    filter_identified,
)
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Occurs equally often in every training document, so it carries no language signal.
NEUTRAL_WORD = "ok"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (generate_text(n, 300, lang)[:1200], lang)
        for lang in SYLLABLES
        for n in range(5)
    ]
    rows = [
        (n, f"{text} {NEUTRAL_WORD}", lang, None)
        for n, (text, lang) in enumerate(texts)
    ]
    return fit_text_model(
        create_small_dataframe(
            spark, rows + [(None, None, "en", None)], DOCUMENTS_SCHEMA
        )
    )


def test_accuracy_on_held_out_documents_and_all_pages(spark, medium_dir):
    report = jobs.language_id(spark, medium_dir).collect()
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    urls = dict(read_rows(medium_dir, "pages", "page_id", "url"))
    assert len(report) == len(labels) + len(urls)
    doc_matches = [row.language == labels[row.doc_id] for row in report if row.held_out]
    page_matches = [
        f"/{row.language}/" in urls[row.page_id] for row in report if row.doc_id is None
    ]
    assert sum(doc_matches) > 0.99 * len(doc_matches) > 0 and sum(
        page_matches
    ) > 0.99 * len(urls)


def test_each_signal_disambiguates_neutral_text(spark, model, without_broadcasts):
    hosts = {"de": "www.one.example", "fr": "blog.two.example", "en": "three.example"}
    rows = [
        (f"{lang}{n}", generate_text(n, 30, lang), f"https://{host}/{n}", lang)
        for lang, host in hosts.items()
        for n in range(40)
    ]
    cases = {
        "host": (NEUTRAL_WORD, "HTTP://user@WWW.ONE.EXAMPLE:80/x", None, "de"),
        "domain": (NEUTRAL_WORD, "https://new.two.example/", None, "fr"),
        "suffix": (NEUTRAL_WORD, "https://example.de/", None, "de"),
        "markup": (NEUTRAL_WORD, None, "fr", "fr"),
        "no text": (None, "three.example", None, "en"),
        "text against all": (
            generate_text(99, 30, "fr"),
            "https://www.one.example/",
            "de",
            "fr",
        ),
    }
    rows += [(name, *case[:3]) for name, case in cases.items()]
    df = create_small_dataframe(
        spark, rows, "name string, text string, url string, tag string"
    )
    predictions = collect_by_key(
        identify_languages(df, model, *map(col, ("name", "url", "tag"))), "key"
    )
    assert [predictions[name].language for name in cases] == [
        case[3] for case in cases.values()
    ]
    assert not predictions["no text"].accepted


def test_filter_keeps_only_known_languages(spark, model):
    valid_rows = [
        (1, generate_text(1, 30_000), None, None),
        (None, generate_text(2, 20, "de"), "en", ""),
    ]
    valid_rows += [(2, generate_text(3, 20, "fr").upper(), "fr", "s")] * 2
    rejected_texts = [None, "", "12 + 34 = 46"]
    rejected_texts += ["這是一段沒有人教過的文字", "этого языка модель не знает"]
    docs = add_conflicting_columns(
        create_small_dataframe(
            spark,
            valid_rows + [(2, t, "en", "s") for t in rejected_texts],
            DOCUMENTS_SCHEMA,
        )
    )
    filtered_df = filter_identified(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows((row[:4] for row in filtered_df.collect()), valid_rows)


def test_empty_and_unlabelled_tables(spark, model):
    assert (
        filter_identified(
            create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), model
        ).collect()
        == []
    )
    docs = create_small_dataframe(
        spark, [(1, "some text", None, None)], DOCUMENTS_SCHEMA
    )
    empty_model = fit_text_model(docs)
    assert filter_identified(docs, empty_model).count() == 1
    (prediction,) = identify_languages(
        docs, empty_model, col("doc_id"), col("source")
    ).collect()
    assert tuple(prediction) == (1, "und", 1.0, "und", False)


def test_parses_declared_language_from_html(spark):
    expected_by_html = {
        "<HTML class=x LANG='pt-BR'>": "pt",
        '<html xml:lang="de"><p lang="fr">': "de",
        '<html><meta http-equiv="Content-Language" content="es">': "es",
        '<meta content="de-AT" http-equiv=content-language>': "de",
        "<meta name=og:locale:alternate content=it><meta property=og:locale content=fr_CA>": "fr",
        '<meta name="description" content="An essay on content-language">': None,
        '<html lang=""><p lang="fr">': None,
        None: None,
    }
    df = create_small_dataframe(spark, zip(expected_by_html), "html string")
    assert (
        dict(df.select("html", declared_language(col("html"))).collect())
        == expected_by_html
    )
