"""Main text extraction from web pages by per-host template inference (Arasu and Garcia-Molina 2003).

A page's tokens are its elements and text blocks, identified by path. Tokens with the same
occurrence vector (per-page counts) across a host form an equivalence class. The valid classes are
nested to build the host's template, and the article is the remaining slot with the highest weight
(see `templates`). If only some pages match that template, the matching and non-matching pages each
get their own, and the split repeats until each of the host's layouts has its own group.

Occurrence vectors are never collected: a grouped aggregation over all of the host's pages sums each
one into a single hash, so there is no limit on the size of a host.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    from_json,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import lengths_to_parent_indices
from shelfcast.llm.markup import Page
from shelfcast.llm.tables import extract_host
from shelfcast.llm.templates import (
    Template,
    Token,
    infer_template,
    main_text,
    page_tokens,
    select_template,
)
from shelfcast.llm.texts import to_list_array, records, make_text_udf, utf8_bytes
from shelfcast.operators.joins import LookupTable
from shelfcast.sources.scratch import materialize

MIN_PAGES = 4

_GROUP_KEYS = ("host", "layout")
_TOKEN_TYPES = {name: "string" if name == "tag" else "long" for name in Token._fields}


def infer_host_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer each `host`'s `template` (JSON keyed by layout) from the `url` and `html` of `pages`.

    Every layout with at least `min_pages` pages gets a template, regardless of its share of the
    host. Pages are parsed once, and later passes read only the tokens of newly split groups.
    """
    token_schema = ", ".join(f"{name}: {dtype}" for name, dtype in _TOKEN_TYPES.items())
    with_host = pages.select(extract_host(col("url")).alias("host"), "url", "html")
    pending = with_host.filter("host IS NOT NULL").select(
        "host",
        lit("").alias("layout"),
        xxhash64("url", utf8_bytes("html")).alias("page"),
        make_text_udf(_tokenize_pages, f"array<struct<{token_schema}>>")(
            utf8_bytes("html")
        ).alias("tokens"),
    )
    template_dfs = []
    while pending is not None:
        tokenized = materialize(pending)
        template_dfs.append(materialize(_infer_layout_templates(tokenized, min_pages)))
        pending = _split_layouts(tokenized, template_dfs[-1], min_pages)
    entries = sort_array(collect_list(struct("layout", "template")))
    templates_json = to_json(map_from_entries(entries)).alias("template")
    return reduce(DataFrame.union, template_dfs).groupBy("host").agg(templates_json)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with each page's article, one block per line, with boilerplate removed.

    By default, `templates` are inferred from `pages`. If a page's host has no template (e.g. its
    `url` is null), extraction falls back to the page's own structure. Null or empty `html` yields
    an empty string, and long or malformed pages are processed in full. Duplicate pages each keep
    their article. Empty input yields empty output, and an existing `text` column is replaced.
    """
    lookup = LookupTable(
        infer_host_templates(pages) if templates is None else templates, ["host"]
    )
    page_structs = pages.drop("text").select(struct("*").alias("page"))
    joined = lookup.join(
        page_structs.withColumn("host", extract_host(col("page.url"))),
        "left",
        "page.url",
    )
    return joined.select(
        "page.*", page_text(utf8_bytes("page.html"), col("template")).alias("text")
    )


def page_text(html: Column, template: Column | None = None) -> Column:
    """Extract the main text from a page's HTML bytes, using its layout's template if available."""
    template = lit(None).cast("string") if template is None else template
    return make_text_udf(_texts, "string")(html, coalesce(template, lit("{}")))


def _infer_layout_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Infer a JSON `template` per `host` and `layout` from the `tokens` of each `page`."""
    sum_cols = ("pages", "occurrences", "position")
    class_keys = (*_GROUP_KEYS, "vector", "pages", "occurrences")
    # A sum of 32-bit hashes cannot overflow, and duplicate pages do not cancel out as with XOR.
    vector_hash = F.sum(F.hash("page", "occurrences")).alias("vector")
    token_stats = (
        pages.select(*_GROUP_KEYS, "page", inline("tokens"))
        .groupBy(*_GROUP_KEYS, "token", "parent", "tag")
        .agg(vector_hash, *(F.sum(name).alias(name) for name in (*sum_cols, "chars")))
        .withColumn("elements", count("tag").over(Window.partitionBy(*class_keys)))
    )

    # A text token is page content rather than template if it is rare, or if its class has no
    # element to nest it in. Only its length is kept, rolled up into the parent element.
    is_candidate = (col("pages") >= min_pages) & (col("elements") > 0)
    details = when(is_candidate, struct("parent", "tag", *sum_cols, "vector"))
    candidates = (
        token_stats.filter(is_candidate | col("tag").isNull())
        .groupBy(
            *_GROUP_KEYS,
            when(is_candidate, col("token")).otherwise(col("parent")).alias("token"),
        )
        .agg(collect_list(details).alias("details"), F.sum("chars").alias("chars"))
        .select(*_GROUP_KEYS, "token", "chars", inline("details"))
    )
    members = collect_list(struct(*Token._fields)).alias("members")
    classes = candidates.groupBy(*class_keys).agg(members)
    infer_udf = arrow_udf(_infer_templates, "string")
    return classes.groupBy(*_GROUP_KEYS).agg(
        infer_udf(collect_list("members")).alias("template")
    )


def _split_layouts(
    pages: DataFrame, templates: DataFrame, min_pages: int
) -> DataFrame | None:
    """Split groups in which some pages match the template and at least `min_pages` do not.

    Returns the pages of those groups, or None if there are none. Appends 1 to a page's `layout` if
    it matches and 0 otherwise; `select_template` follows the same path.
    """
    holders = from_json("template", "holders array<long>")["holders"].alias("holders")
    joined = LookupTable(templates.select(*_GROUP_KEYS, holders), _GROUP_KEYS).join(
        pages, "inner", "page"
    )
    text_tokens = F.filter("tokens", lambda token: token["tag"].isNull())
    flagged = joined.withColumn(
        "fits", arrays_overlap(text_tokens["parent"], "holders").cast("int")
    )
    is_mixed = (F.sum("fits") > 0) & (F.sum(1 - col("fits")) >= max(min_pages, 1))
    groups = flagged.groupBy(*_GROUP_KEYS).agg(is_mixed.alias("is_mixed"))
    mixed_groups = LookupTable(
        groups.filter("is_mixed").select(*_GROUP_KEYS), _GROUP_KEYS
    )
    if mixed_groups.table.isEmpty():
        return None
    layout = concat("layout", col("fits").cast("string")).alias("layout")
    return mixed_groups.join(flagged, "left_semi", "page", pages).select(
        "host", layout, "page", "tokens"
    )


def _parse_pages(html: pa.Array) -> Iterator[Page]:
    return (Page(source.decode(errors="replace")) for source in html.to_pylist())


def _tokenize_pages(html: pa.Array) -> pa.Array:
    tokens_by_page = [page_tokens(page) for page in _parse_pages(html)]
    page_indices = lengths_to_parent_indices(
        np.array([len(tokens) for tokens in tokens_by_page])
    )
    values = zip(*(token for tokens in tokens_by_page for token in tokens))
    columns = {
        name: pa.array(column, pa.string() if name == "tag" else pa.int64())
        for name, column in zip(Token._fields, values)
    }
    return to_list_array(page_indices, records(**columns), len(tokens_by_page))


def _infer_templates(layouts: pa.Array) -> pa.Array:
    def infer_template_json(classes: pa.ListScalar) -> str:
        members = ([Token(**token) for token in tokens] for tokens in classes.as_py())
        return json.dumps(asdict(infer_template(members)))

    return pa.array(map(infer_template_json, layouts), pa.string())


def _texts(html: pa.Array, templates: pa.Array) -> pa.Array:
    def parse_templates(json_str: str) -> dict[str, Template]:
        return {
            layout: Template(**json.loads(value))
            for layout, value in json.loads(json_str).items()
        }

    def extract_text(page: Page, json_str: str) -> str:
        return main_text(page, select_template(page, parsed_templates[json_str]))

    json_strings = templates.to_pylist()
    parsed_templates = {
        json_str: parse_templates(json_str) for json_str in set(json_strings)
    }
    return pa.array(map(extract_text, _parse_pages(html), json_strings), pa.string())
