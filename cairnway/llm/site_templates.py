"""Extract the main text of web pages by removing each site's template.

Every block subtree of every page is hashed, and Spark counts the hashes per host. Subtrees that
recur across many of a host's pages are removed. Boilerplate that frequency cannot detect, such as
user comments or the menu of a single-page host, is then removed based on its markup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.values import column_named
from cairnway.llm.batches import MEBIBYTE, split_text_batches
from cairnway.llm.page_layout import Page
from cairnway.llm.texts import decodable_text
from cairnway.operators.joins import balanced_join
from cairnway.session import checkpoint, ship_package

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
# Sentinel digest added to every page to count pages per host. Real digests are non-negative.
_ANY_PAGE = -1


@dataclass(frozen=True)
class Recurrence:
    """Minimum count (``pages``) and fraction (``share``) of a host's pages a subtree must be on."""

    pages: int
    share: float

    def __post_init__(self) -> None:
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError("pages must be 2 or more, and share above 0 and at most 1")

    def holds(self) -> Column:
        """Return whether a row's ``n_pages`` out of ``host_pages`` meets both thresholds."""
        return F.col("n_pages") >= F.greatest(
            F.lit(self.pages), self.share * F.col("host_pages")
        )


def find_site_templates(
    pages: DataFrame,
    recurring_threshold: Recurrence = Recurrence(pages=3, share=0.01),
    constant_threshold: Recurrence = Recurrence(pages=5, share=0.9),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the template subtree digests for each ``host`` that has a template.

    ``recurring`` subtrees are removed around the article and from non-prose blocks within it.
    Articles can quote each other, so only ``constant`` subtrees are removed from their prose. Pages
    with the same content count once, so duplicate articles never become a template. Regardless of
    page count, each list is bounded by the host's average blocks per page divided by ``share``.
    """
    ship_package(pages.sparkSession)
    html_df = pages.select(
        _extract_host(url_column), decodable_text(html_column).alias("text")
    ).dropna()
    digest_counts = checkpoint(
        html_df.mapInArrow(
            _compute_digests, "host string, article long, digests array<long>"
        )
        .select("host", "article", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(F.count_distinct("article").alias("n_pages"))
        .filter(
            F.col("n_pages") >= min(recurring_threshold.pages, constant_threshold.pages)
        )
    )
    is_total = F.col("digest") == _ANY_PAGE
    host_totals = digest_counts.filter(is_total).select(
        "host", F.col("n_pages").alias("host_pages")
    )
    rules = {
        "recurring": recurring_threshold.holds(),
        "constant": constant_threshold.holds(),
    }
    return checkpoint(
        balanced_join(digest_counts.filter(~is_total), host_totals, "host")
        .filter(recurring_threshold.holds() | constant_threshold.holds())
        .groupBy("host")
        .agg(
            *(
                F.collect_list(F.when(rule, F.col("digest"))).alias(name)
                for name, rule in rules.items()
            )
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and removed ``template_chars`` count.

    ``templates`` defaults to the result of :func:`find_site_templates` on ``pages``. Character
    references are decoded, blocks are joined with a space in page order, and consecutive
    whitespace is collapsed to a single space.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. A
    page whose URL is null or has no host is cleaned using only its markup. Null ids and duplicate
    rows are passed through, other columns are ignored, and empty input returns no rows.
    """
    ship_package(pages.sparkSession)
    if templates is None:
        templates = find_site_templates(
            pages, url_column=url_column, html_column=html_column
        )
    html_df = pages.select(
        column_named(id_column).cast("long").alias("page_id"),
        column_named(url_column).cast("string").alias("url"),
        decodable_text(html_column).alias("text"),
        _extract_host(url_column),
    )
    return balanced_join(html_df, templates, "host", "left").mapInArrow(
        _extract_main_texts,
        "page_id long, url string, text string, template_chars long",
    )


def _extract_host(url_column: str) -> Column:
    host = F.regexp_extract(F.lower(column_named(url_column)), _HOST_PATTERN, 1)
    return F.nullif(host, F.lit("")).alias("host")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 2 * MEBIBYTE):
        article_hashes, digests = [], []
        for page in map(Page, batch["text"].to_pylist()):
            article_hashes.append(page.identity())
            digests.append([_ANY_PAGE, *{block.digest for block in page.blocks()}])
        yield pa.record_batch(
            {"host": batch["host"], "article": article_hashes, "digests": digests}
        )


def _extract_main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 2 * MEBIBYTE):
        templates_by_host = {}
        texts = []
        template_chars = []
        for row_index, host in enumerate(batch["host"].to_pylist()):
            if host not in templates_by_host:
                digest_lists = (
                    batch[name][row_index].as_py() for name in ("recurring", "constant")
                )
                templates_by_host[host] = [
                    frozenset(digests or ()) for digests in digest_lists
                ]
            text, n_chars = _strip_template(
                Page(batch["text"][row_index].as_py()), *templates_by_host[host]
            )
            texts.append(text)
            template_chars.append(n_chars)
        extracted = {
            "text": pa.array(texts, pa.string()),
            "template_chars": template_chars,
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **extracted}
        )


def _strip_template(
    page: Page, recurring: frozenset, constant: frozenset
) -> tuple[str, int]:
    prose = page.prose()
    removed = page.within(
        {
            block
            for block in page.blocks()
            if block.digest in (constant if block in prose else recurring)
        }
    )
    n_chars = sum(
        element.n_chars for element in removed if element.parent not in removed
    )
    return page.main_text(removed), n_chars
