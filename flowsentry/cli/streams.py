"""The ``stream`` command, which runs a Structured Streaming job on incoming flows."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowsentry.learning.bundle import Bundle
from flowsentry.session import build_session
from flowsentry.sources.parquet import read_parquet
from flowsentry.sources.registry import read_registry
from flowsentry.streaming.detection import (
    AlertingJob,
    HourlyDetectionJob,
    RunningMetricsJob,
)
from flowsentry.streaming.job import await_all
from flowsentry.streaming.preparation import (
    CleaningJob,
    CsvIngestionJob,
    SamplingJob,
    ScalerFittingJob,
)
from flowsentry.streaming.retraining import RetrainingJob

# Maps each job name to its class and the options passed as arguments to its ``start`` method.
_JOBS = {
    "ingest": (CsvIngestionJob, ["exports", "registry"]),
    "clean": (CleaningJob, ["input"]),
    "sample": (SamplingJob, ["input"]),
    "scaler": (ScalerFittingJob, ["input"]),
    "alerts": (AlertingJob, ["input", "models"]),
    "hourly": (HourlyDetectionJob, ["input", "models"]),
    "metrics": (RunningMetricsJob, ["input"]),
    "retrain": (RetrainingJob, ["input", "validation", "model"]),
}
_OPTIONS = {
    "exports": {"help": "the folder below which each dataset's CSV files arrive"},
    "registry": {"help": "the table of datasets: Parquet, or a .json array"},
    "input": {
        "help": "the folder in which Parquet files arrive; it must hold one already"
    },
    "models": {"help": "the folders of the datasets' bundles", "nargs": "+"},
    "validation": {"help": "a Parquet table of clean flows by which models are judged"},
    "model": {"help": "the folder of the bundle to start from"},
}


def add_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    stream_parser = add_parser("stream", help="handle flows that keep arriving")
    subparsers = stream_parser.add_subparsers(dest="job", required=True)
    for name, (job_cls, required_options) in _JOBS.items():
        docstring = inspect.getdoc(job_cls)
        parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parser.set_defaults(carry_out=_run_job)
        parser.add_argument(
            "--folder", required=True, help="for the job's tables and progress"
        )
        parser.add_argument(
            "--interval", help="such as '1 minute'; default: end when caught up"
        )
        for option in required_options:
            parser.add_argument(f"--{option}", required=True, **_OPTIONS[option])


def _run_job(options: Namespace) -> None:
    spark, (job_cls, required_options) = (
        build_session(options.master),
        _JOBS[options.job],
    )
    readers = {
        "exports": lambda: options.exports,
        "registry": lambda: read_registry(spark, options.registry, options.exports),
        "input": lambda: _read_parquet_stream(spark, options.input),
        "models": lambda: [Bundle.load(spark, folder) for folder in options.models],
        "validation": lambda: read_parquet(spark, options.validation),
        "model": lambda: Bundle.load(spark, options.model),
    }
    start_args = [readers[option]() for option in required_options]
    await_all(job_cls(spark, options.folder, options.interval).start(*start_args))


def _read_parquet_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
