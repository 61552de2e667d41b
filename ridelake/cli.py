"""Command-line interface: ``python -m ridelake JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import (
    crawl,
    files,
    network,
    polling,
    realtime,
    ridership,
    streams,
    timetable,
    warehouse,
)
from ridelake.session import build_session
from ridelake.sources.api import LiveApi
from ridelake.sources.database import Database
from ridelake.sources.workbooks import decode_excel, decode_json_lines
from ridelake.streaming.base import POLL_INTERVAL

_log = logging.getLogger(__name__)

_JOB_MODULES = (
    crawl,
    files,
    polling,
    warehouse,
    ridership,
    timetable,
    network,
    realtime,
    streams,
)
_DECODERS = {"excel": decode_excel, "json-lines": decode_json_lines}

# Maps job parameters to CLI options. A job exposes only the options for parameters in its signature.
_OPTIONS = {
    "output_dir": {
        "--output-dir": {"required": True, "help": "where the job stores its tables"}
    },
    "catalog_prefix": {
        "--catalog-prefix": {"help": "register tables as PREFIX_layer.table"}
    },
    "clock_unit": {
        "--clock-unit": {"choices": ["hhmmss", "seconds"], "help": "unit of durations"}
    },
    "history_dir": {
        "--history-dir": {"help": "arrival table to read in place of realtime_log"}
    },
    "batch_name": {
        "--batch-name": {"help": "tells this input from others that lay in its folder"}
    },
    "extra_fields": {
        "--extra-fields": {
            "nargs": 2,
            "action": "append",
            "metavar": ("ENDPOINT", "FIELDS"),
            "help": "more fields to keep, as in: lines 'operator string, night boolean'",
        }
    },
    "model_kinds": {
        "--model-kinds": {
            "nargs": 2,
            "action": "append",
            "metavar": ("LAYER.TABLE", "KIND"),
            "help": "save this model as a view or as a table",
        }
    },
    "network": {"--network": {"help": "text that marks the cluster codes to poll"}},
    "schema": {
        "--schema": {"help": "columns and types, as in 'id string, lat double'"}
    },
    "table": {"--table": {"help": "name of the database table"}},
    "decoder": {
        "--decoder": {
            "choices": list(_DECODERS),
            "help": "format of the workbook files",
        }
    },
    "interval": {
        "--interval": {
            "nargs": "?",
            "const": POLL_INTERVAL,
            "help": f"keep running at this interval ({POLL_INTERVAL} if none is given)",
        }
    },
    "api": {
        "--api-url": {
            "help": "ask this server instead of replaying recorded responses"
        },
        "--header": {"nargs": 2, "action": "append", "metavar": ("NAME", "VALUE")},
        "--max-in-flight": {"type": int, "help": "most requests open at once"},
    },
    "database": {
        "--jdbc-url": {"help": "address of the database to append to"},
        "--jdbc-option": {"nargs": 2, "action": "append", "metavar": ("NAME", "VALUE")},
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, result_dir = (
        options.pop(key) for key in ("job", "data_dir", "save_result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)

    spark = build_session(f"ridelake {job_name}")
    start_time = time.monotonic()
    result = discover_jobs()[job_name](
        spark, data_dir, **_build_job_parameters(spark, options)
    )
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)
    _log.info("%s finished in %.1f s", job_name, time.monotonic() - start_time)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelake", description="Public-transport jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the job's input")
        subparser.add_argument(
            "--save-result", help="write the result to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters:
            for flag, settings in _OPTIONS.get(parameter, {}).items():
                subparser.add_argument(flag, default=argparse.SUPPRESS, **settings)
    return parser


def _build_job_parameters(spark: SparkSession, options: dict) -> dict:
    parameters = dict(options)
    headers, jdbc_options = (
        dict(parameters.pop(key, ())) for key in ("header", "jdbc_option")
    )
    max_in_flight = parameters.pop("max_in_flight", LiveApi.max_in_flight)
    if url := parameters.pop("api_url", None):
        parameters["api"] = LiveApi(
            spark, url, headers=headers, max_in_flight=max_in_flight
        )
    if url := parameters.pop("jdbc_url", None):
        parameters["database"] = Database(spark, url, jdbc_options)
    for name in parameters.keys() & {"extra_fields", "model_kinds"}:
        parameters[name] = dict(parameters[name])
    if "decoder" in parameters:
        parameters["decoder"] = _DECODERS[parameters["decoder"]]
    return parameters
