"""``python -m lanewise.llm``: run one corpus job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from lanewise.llm.jobs import JOBS
from lanewise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show its first rows or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="lanewise.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local threads instead of where spark-submit says",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_cmd = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_cmd.add_argument("data_dir", help="the folder of tables")
        job_cmd.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        if "out_dir" in inspect.signature(job).parameters:
            job_cmd.add_argument(
                "--out-dir", help="where the job keeps what a later run can build on"
            )
    options = vars(parser.parse_args(argv))
    spark = build_session(options.pop("cores"))
    job = JOBS[options.pop("job")]
    save_dir = options.pop("save")
    result = job(spark, **options)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
