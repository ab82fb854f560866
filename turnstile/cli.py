"""Command-line interface: ``python -m turnstile JOB DATA_DIR [options]``.

A job's options are derived from its keyword arguments; run ``JOB --help`` to list them.
``--as-of`` defaults to the command's start time. All other date options are required.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from turnstile.desk.admission import Policy
from turnstile.jobs import JOBS
from turnstile.session import build_session
from turnstile.streaming.runner import Pace


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("turnstile").setLevel(logging.INFO)
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    try:
        result = job(build_session(), options.pop("data_dir"), **options)
    except ValueError as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="turnstile", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="folder of the tables, or an earlier --out-dir"
        )
        subparser.add_argument(
            "--save-to", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "out_dir":
            parser.add_argument(
                flag, required=True, help="where the changed tables are published"
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that are there"
            )
            parser.add_argument(
                "--interval", help='keep running, with a batch every "1 minute"'
            )
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif name == "as_of":
            parse = datetime.fromisoformat
            now = datetime.now()
            parser.add_argument(flag, type=parse, default=now, help="default: now")
        elif isinstance(default, date):
            parser.add_argument(flag, type=type(default).fromisoformat, required=True)
        elif name in ("year", "month"):
            parser.add_argument(flag, type=int, required=True)
        elif type(default) in (int, str, Policy):
            arg_type = type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
