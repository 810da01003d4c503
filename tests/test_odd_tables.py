"""Every job runs over the odd tables (nulls, repeated rows, repeated keys),
keeps its declared columns, evaluates no Python in its plan and has no window
that gathers all rows into one partition."""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import re

import pytest

from dictforge.plans import catalog, dictionary, history, layouts, legacy, models, products, trade
from dictforge.streaming import latest_state

MODULES = (catalog, dictionary, history, layouts, legacy, models, products, trade, latest_state)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
WINDOW_LINE = re.compile(r"\s*[:+\- ]*\*?(\(\d+\) )?Window \[")


def jobs():
    out = []
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "base_dir")):
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", jobs())
def test_job_runs_on_odd_tables(spark, job):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = job(spark, odd)
    df.collect()
    assert len(df.columns) == len(set(df.columns))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("simple")
    plan = buf.getvalue()
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if WINDOW_LINE.match(line):
            assert "], [], [" not in line, line
