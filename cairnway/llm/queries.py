"""Queries that run the operators with production settings on the tables in a directory.

Each query takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding, label), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Token ids are reported as
checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.llm.chat import format_conversations, loss_texts
from cairnway.llm.chat_template import ChatTemplate
from cairnway.llm.embedding_dedup import embedding_components
from cairnway.llm.mixing import SourceMixer
from cairnway.llm.neighbours import build_bit_code_index, nearest_neighbours
from cairnway.llm.packing import pack_documents, packed_pieces
from cairnway.llm.perplexity import score_documents
from cairnway.llm.pitman_yor import fit_pitman_yor
from cairnway.llm.quality import fit_quality_model, score_quality
from cairnway.llm.simhash import simhash_components
from cairnway.llm.site_templates import extract_main_text
from cairnway.llm.temperature import MixingTarget
from cairnway.llm.token_store import write_token_store
from cairnway.llm.tokenizing import DocumentTokenizer
from cairnway.plans.tables import load
from cairnway.session import new_scratch_path

VOCABULARY = "byte_bpe_50k.json"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_components(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    model = fit_quality_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_bit_code_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding out 10% from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _fold_id(10).eqNullSafe(0)
    model = fit_pitman_yor(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document order for a corpus-sized training run with a near-uniform source mix."""
    mixer = SourceMixer(MixingTarget(entropy=0.999, max_repeats=4, budget=1))
    return mixer.mix(load(spark, data_dir, "documents")).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_report(load(spark, data_dir, "documents")).drop("token_ids")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and component within its label, at cosine similarity >= 0.93."""
    return embedding_components(load(spark, data_dir, "embeddings"), threshold=0.93)


def stored_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarise each document."""
    tokenizer = DocumentTokenizer.load(spark, VOCABULARY, end_id=2)
    docs = load(spark, data_dir, "documents")
    path = target or new_scratch_path(spark, "tokens")
    stored_df = write_token_store(docs, tokenizer, path).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_chars")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(load(spark, data_dir, "conversations"))


def packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and list the chunks with token ids and checksums."""
    tokenizer = DocumentTokenizer.load(docs.sparkSession, VOCABULARY, end_id=1)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_pieces(pack_documents(docs, tokenizer, capacity=2048)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then hash each conversation's re-parsed turns and loss-span text.

    Hashing needs the whole conversation as one value, so multi-part conversations are reassembled.
    """
    parsed = ChatTemplate().parse(F.col("text"))
    lines = F.transform(
        "parsed", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join(loss_texts(F.col("text"), F.col("loss_spans")), "")
    parts = (
        format_conversations(turns)
        .withColumn("parsed", parsed)
        .withColumns(
            {
                "turns": F.array_join(lines, ""),
                "loss": loss_text,
                "n_turns": F.size("parsed").cast("long"),
                "formatted_chars": F.length("text").cast("long"),
            }
        )
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "turns", "loss")))
    reassembled_df = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            *(
                F.array_join(sorted_parts[name], "").alias(name)
                for name in ("turns", "loss")
            ),
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        )
    )
    conversations = (
        parts.filter("n_parts = 1").select(reassembled_df.columns).union(reassembled_df)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
