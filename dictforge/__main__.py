"""Run one job from the command line.

    python -m dictforge <job> <tables_folder> [--set name=value ...] [--out path]

The job is looked up by name in the plan and streaming modules; ``--set`` gives
its parameters (converted to the type of the parameter's default). The result is
written as Parquet to ``--out``, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from dictforge.plans import catalog, dictionary, history, layouts, legacy, models, products, trade, workbooks
from dictforge.session import build_session
from dictforge.streaming import latest_state

JOB_MODULES = (dictionary, trade, legacy, layouts, history, products, catalog, models, workbooks, latest_state)


def job_names() -> list[str]:
    """Names of the jobs: public functions of the job modules taking (spark, folder, ...)."""
    names = []
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:1] == ["spark"] and len(params) > 1 and params[1] in ("base_dir", "folder"):
                names.append(name)
    return sorted(names)


def find_job(name: str):
    if name in job_names():
        for module in JOB_MODULES:
            fn = getattr(module, name, None)
            if inspect.isfunction(fn):
                return fn
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def convert(value: str, default):
    """A command-line value in the type of the parameter's default."""
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes", "y")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(value)
    if isinstance(default, tuple):
        return tuple(v for v in value.split(",") if v)
    return value


def parse_params(fn, pairs: list[str]) -> dict:
    params = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in params or name in ("spark", "base_dir", "folder"):
            raise SystemExit(f"job {fn.__name__} has no parameter {name!r}")
        out[name] = convert(value, params[name].default)
    return out


def main(argv: list[str] | None = None, spark=None):
    parser = argparse.ArgumentParser(prog="python -m dictforge", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables", help="folder of <table>.parquet files (or of workbooks for workbook jobs)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result as Parquet here")
    args = parser.parse_args(argv)
    fn = find_job(args.job)
    spark = spark or build_session()
    result = fn(spark, args.tables, **parse_params(fn, args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return result


if __name__ == "__main__":
    main()
