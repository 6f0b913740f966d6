"""``python -m isotherm.llm QUERY DATA_DIR OUTPUT`` writes a corpus query's result as Parquet."""

import argparse

from isotherm.llm import queries
from isotherm.session import build_session

QUERIES = (
    queries.repeated_passages,
    queries.document_languages,
    queries.document_toxicity,
    queries.nearest_embeddings,
    queries.near_duplicate_groups,
    queries.license_notices,
    queries.source_mix,
    queries.packed_sequences,
    queries.archived_pages,
    queries.document_fingerprints,
)

if __name__ == "__main__":
    by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="isotherm.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    by_name[arguments.query](build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )
