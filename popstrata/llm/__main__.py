"""Run a corpus job on a directory of tables and write its report as Parquet.

python -m popstrata.llm near_copies /data/corpus /data/reports/near_copies --master "local[*]"
"""

import argparse
import inspect
from collections.abc import Sequence

from popstrata.llm import queries
from popstrata.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.url_verdicts,
        queries.quality_scores,
        queries.exact_copies,
        queries.near_copies,
        queries.benchmark_overlap,
        queries.secrets_per_document,
        queries.tokens_per_document,
        queries.source_mix,
        queries.replica_findings,
    )
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m popstrata.llm", description="Run one job on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder to read")
        subparser.add_argument("out", help="a new folder for the report")
        subparser.add_argument(
            "--master", help="by default the one given to spark-submit"
        )
        if job is queries.exact_copies:
            subparser.add_argument(
                "--index-path",
                help="the digest index to consult and extend; by default a new one",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``. An existing report is never overwritten."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("out")
    spark = build_session(options.pop("master"))
    job(spark, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
