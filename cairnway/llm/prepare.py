"""Apply one training-data operator to a folder of tables, and write its rows to <target>/result."""

from __future__ import annotations

from collections.abc import Sequence

from cairnway.jobs.launch import CommandLineApp
from cairnway.llm import queries

STEPS = (
    queries.page_texts,
    queries.document_quality,
    queries.document_perplexity,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.nearest_embeddings,
    queries.source_mixture,
    queries.formatted_conversations,
    queries.packed_documents,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the step selected on the command line."""
    app = CommandLineApp(__doc__)
    for step in STEPS:
        app.add_analysis(step)
    app.run(argv)


if __name__ == "__main__":
    main()
