"""Run one corpus query on a data folder and write its result as Parquet."""

import argparse

from shelfledger.llm import queries
from shelfledger.session import build_session

QUERIES = [
    queries.language_model_scores,
    queries.url_verdicts,
    queries.license_mentions,
    queries.packed_sequences,
    queries.benchmark_contamination,
    queries.embedding_groups,
    queries.toxicity_scores,
    queries.token_counts,
    queries.token_file_index,
    queries.simhash_groups,
]


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m shelfledger.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_folder).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()
