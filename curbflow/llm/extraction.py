"""Extract the main text of web pages using per-host templates (wrapper induction); see ``wrappers``."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.dom import parse_page
from curbflow.llm.frames import sanitize_text
from curbflow.llm.tasks import map_groups
from curbflow.llm.urls import extract_host
from curbflow.llm.wrappers import SiteTemplate
from curbflow.operators.joins import LookupTable

COHORT_PAGES = 64
PAGE_GROUP_BYTES = 8 << 20


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row with ``page_id``, ``url`` and ``html``.

    The text is the full article, one block per line in page order, with character references decoded and whitespace
    collapsed. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.

    Each host's pages are hash-partitioned into groups of up to roughly ``COHORT_PAGES`` pages or ``PAGE_GROUP_BYTES``,
    so even large hosts are distributed across the cluster. Each group learns a template from all of its pages.

    Null or empty HTML yields an empty string. A page whose URL has no host forms its own group. Duplicate rows are
    extracted once and share the result. If regions tie on the amount of prose, the first is taken as the article.
    Other columns are ignored, and empty input yields empty output.
    """
    df = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    page_hash = F.xxhash64("page_id", "url", "html")
    df = df.withColumn(
        "host",
        F.when(
            extract_host("url").isNotNull(), F.xxhash64(extract_host("url"))
        ).otherwise(page_hash),
    )
    weight = F.greatest(F.octet_length("html"), F.lit(PAGE_GROUP_BYTES // COHORT_PAGES))
    large_hosts = (
        df.groupBy("host")
        .agg(F.ceil(F.sum(weight) / PAGE_GROUP_BYTES).alias("cohorts"))
        .where("cohorts > 1")
    )
    df = LookupTable(large_hosts, ["host"]).joined_to(df, "left")
    group_key = F.xxhash64("host", F.pmod(page_hash, F.coalesce("cohorts", F.lit(1))))
    keyed_pages = df.select(
        "page_id", "url", "html", page_hash.alias("identity"), group_key.alias("cohort")
    )
    schema = df.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    extracted = map_groups(keyed_pages, "cohort", _extract_page_group, schema)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_page_group(cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by("identity")
    encoded_html = cohort["html"].combine_chunks().dictionary_encode()
    trees = [parse_page(html) for html in encoded_html.dictionary.to_pylist()]
    template = SiteTemplate(trees)
    texts = pa.array(map(template.main_text, trees), pa.string())
    return cohort.select(["page_id", "url"]).append_column(
        "text", texts.take(encoded_html.indices)
    )
