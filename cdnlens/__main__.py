"""Run one job from the command line.

    python -m cdnlens JOB DATA_DIR [--param NAME=VALUE ...] [--output PATH] [--show N]
    python -m cdnlens daily_url_traffic /data/logs --param day=20250307 --show 20

The job reads the named tables of DATA_DIR. With ``--output`` the result is
written there as Parquet (the folder must not exist); otherwise the first
``--show`` rows are printed. Jobs that write their own tables use the
session's checkpoint folder unless given targets through ``--param``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cdnlens.plans import (
    capacity,
    deliveries,
    log_jobs,
    networks,
    nightly,
    people,
    reports,
    sensors_words,
    storage,
)
from cdnlens.streaming import ingest as streaming

_MODULES = (
    log_jobs,
    reports,
    storage,
    deliveries,
    capacity,
    networks,
    nightly,
    people,
    sensors_words,
    streaming,
)


def _jobs() -> dict:
    """Public functions of the job modules whose first two parameters are
    ``spark`` and ``data_dir``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _typed(fn, name: str, text: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, tuple):
        return tuple(text.split(","))
    return text


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="cdnlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    fn = jobs[args.job]
    kwargs = {}
    for item in args.param:
        name, _, value = item.partition("=")
        kwargs[name] = _typed(fn, name, value)
    spark = SparkSession.builder.appName(f"cdnlens-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
