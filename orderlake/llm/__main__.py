"""Apply one corpus operator to a corpus folder, and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from orderlake.llm import (
    alignment,
    bpe,
    contamination,
    digests,
    language,
    licenses,
    main_text,
    pieces,
    pii,
    repeats,
    search,
    simhash,
    toxicity,
)
from orderlake.session import build_session

QUERIES = (
    main_text.page_texts,
    language.languages,
    toxicity.toxicity_scores,
    licenses.license_notices,
    simhash.simhash_groups,
    repeats.repeated_passages,
    digests.document_digests,
    contamination.benchmark_contamination,
    pii.pseudonymised_texts,
    bpe.byte_pair_tokens,
    pieces.sentence_piece_tokens,
    alignment.token_alignments,
    search.benchmark_rankings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m orderlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "folder", help="the corpus folder, on any file system that Spark reaches"
        )
        subparser.add_argument("out", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    if args.query is pii.pseudonymised_texts:
        pii.require_secret_key()
    args.query(build_session(), args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
