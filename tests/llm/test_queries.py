"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from cairnway.llm import prepare, queries
from cairnway.llm.simhash import simhash_components
from cairnway.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_same_rows


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    scored = queries.document_quality(spark, sample_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(_table(sample_dir, "labels"))
    assert (held_out.predicted == held_out.quality).mean() > 0.97


def test_nearest_embeddings_has_high_recall(spark, sample_dir):
    table = _table(sample_dir, "embeddings").set_index("vec_id")
    vectors = np.stack(table.embedding).astype(float)
    expected = {
        (query, vec_id)
        for query in table.index[table.index % 20 == 0]
        for vec_id in table.index[np.argsort(-vectors @ table.embedding[query])].drop(
            query
        )[:20]
    }
    rows = (
        queries.nearest_embeddings(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(rows) == len(expected)
    assert len(expected & set(map(tuple, rows))) > 0.99 * len(expected)


def test_stored_token_checksums_match_tokenized_texts(
    spark, sample_dir, plain_ids, tmp_path
):
    docs = _table(sample_dir, "documents").sort_values("doc_id")
    encoded = [np.array([*plain_ids(text), 2], "<u4") for text in docs.text]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(docs.doc_id, offsets, map(len, encoded), map(zlib.crc32, encoded))
    prepare.main(["stored_tokens", sample_dir, str(tmp_path)])
    assert_same_rows(pq.read_table(tmp_path / "result"), expected)
    assert (tmp_path / "tables" / "manifest").is_dir()


def test_extracts_article_text_from_each_page(spark, sample_dir):
    def extract_article_text(markup):
        article_html = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = _table(sample_dir, "pages")
    texts = [extract_article_text(markup) for markup in pages.html]
    actual = queries.page_texts(spark, sample_dir).drop("template_chars")
    assert_same_rows(actual, zip(pages.page_id, pages.url, texts, map(len, texts)))


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, plain_ids
):
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).toPandas()
    paths = [f"{tmp_path}/{name}" for name, _ in corpus_pipeline.STAGES[:3]]
    docs = _table(sample_dir, "documents")
    labels = _table(sample_dir, "labels")
    filtered, deduped, mixed = (pq.read_table(path).to_pandas() for path in paths)
    assert list(filtered) == list(deduped) == list(mixed) == list(docs)

    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() > 0.98
    groups = simhash_components(spark.read.parquet(paths[0])).collect()
    assert sorted(deduped.doc_id) == sorted({row.component_id for row in groups})
    assert len(deduped) < len(filtered) and deduped.text.is_unique

    words_before, words_after = (
        table.text.str.split().str.len().groupby(table.source).sum()
        for table in (deduped, mixed)
    )
    assert mixed.doc_id.is_unique and mixed.doc_id.isin(deduped.doc_id).all()
    assert 0.78 < words_after.sum() / words_before.sum() < 0.82
    assert (
        words_after.max() / words_after.min() < words_before.max() / words_before.min()
    )

    n_tokens = {row.doc_id: len(plain_ids(row.text)) + 1 for row in mixed.itertuples()}
    assert pieces.groupby("doc_id").length.sum().to_dict() == n_tokens


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 60) for seed in range(30)),
        prose(0, 50_000),
    ]
    rows = [
        (doc_id, text, [None, "a"][doc_id % 2]) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[-2], (None, "no id", None)]
    docs = create_local_df(spark, rows, "doc_id long, text string, source string")
    invalid_utf8 = spark.sql("SELECT 99, string(X'61FF2062'), 'a'")
    docs = with_conflicting_columns(
        docs.union(invalid_utf8), "score row fingerprint mix_epoch start"
    )
    labels = create_local_df(
        spark, [(9, 1), (None, 0), (10, None)], "doc_id long, quality int"
    )
    for data_dir, n_rows in (
        (tmp_path / "odd", len(rows) + 1),
        (tmp_path / "empty", 0),
    ):
        docs.limit(n_rows).write.parquet(f"{data_dir}/documents.parquet")
        labels.limit(n_rows).write.parquet(f"{data_dir}/labels.parquet")
        pieces = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
        mixed = spark.read.parquet(f"{data_dir}/out/source_mixing")
        assert mixed.exceptAll(docs).isEmpty() and mixed.isEmpty() == (n_rows == 0)
        assert_same_rows(
            pieces.where("start = 0").select("doc_id"), mixed.select("doc_id")
        )
