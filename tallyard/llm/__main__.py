"""CLI entry point for the corpus queries. See ``python -m tallyard.llm --help``."""

from tallyard.cli import main
from tallyard.llm import queries

COMMANDS = (
    queries.document_quality,
    queries.duplicate_documents,
    queries.near_duplicate_documents,
    queries.simhash_documents,
    queries.document_runs,
    queries.document_secrets,
    queries.document_notices,
    queries.document_toxicity,
    queries.document_tokens,
    queries.packed_documents,
    queries.document_shards,
    queries.conversation_faults,
    queries.conversation_examples,
)

if __name__ == "__main__":
    main(jobs={command.__name__: command for command in COMMANDS})
