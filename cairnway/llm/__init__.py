"""Operators that turn raw pages, documents and conversations into language-model training data.

Nothing else in the library depends on this subpackage. It additionally requires ``tokenizers``,
``xxhash`` and ``zstandard``.
"""

from cairnway.llm.chat import format_conversations, loss_texts
from cairnway.llm.chat_template import ChatTemplate
from cairnway.llm.embedding_dedup import embedding_components
from cairnway.llm.graph_search import GraphSettings
from cairnway.llm.mixing import SourceMixer
from cairnway.llm.neighbours import (
    build_bit_code_index,
    nearest_neighbours,
    neighbour_recall,
)
from cairnway.llm.packing import pack_documents, packed_pieces
from cairnway.llm.perplexity import score_documents
from cairnway.llm.pitman_yor import fit_pitman_yor
from cairnway.llm.quality import fit_quality_model, keep_good_documents, score_quality
from cairnway.llm.restaurants import Prior
from cairnway.llm.simhash import (
    drop_near_duplicates,
    simhash_components,
    simhash_fingerprints,
)
from cairnway.llm.site_templates import (
    Recurrence,
    extract_main_text,
    find_site_templates,
)
from cairnway.llm.temperature import MixingTarget
from cairnway.llm.token_store import Segment, TokenStore, write_token_store
from cairnway.llm.tokenizing import DocumentTokenizer

__all__ = [
    "ChatTemplate",
    "DocumentTokenizer",
    "GraphSettings",
    "MixingTarget",
    "Prior",
    "Recurrence",
    "Segment",
    "SourceMixer",
    "TokenStore",
    "build_bit_code_index",
    "drop_near_duplicates",
    "embedding_components",
    "extract_main_text",
    "find_site_templates",
    "fit_pitman_yor",
    "fit_quality_model",
    "format_conversations",
    "keep_good_documents",
    "loss_texts",
    "nearest_neighbours",
    "neighbour_recall",
    "pack_documents",
    "packed_pieces",
    "score_documents",
    "score_quality",
    "simhash_components",
    "simhash_fingerprints",
    "write_token_store",
]
