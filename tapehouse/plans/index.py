"""Registry of built-in jobs by name, for the command line and for schedulers."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse.plans import audits, catalogs, loads, markets, models, series, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (series, catalogs, loads, audits, markets, models, streams)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_PARSERS = {
    int: int,
    date: date.fromisoformat,
    tuple[str, str] | None: lambda ids: tuple(ids.partition(",")[::2]),
}


def configure_job(name: str, options: Mapping[str, str]) -> Job:
    """Parse string options, such as `indicator` or `as_of`, and bind them to the named job."""
    job = JOBS[name]
    param_types = _get_parameter_types(job)
    if unknown := sorted(set(options) - set(param_types)):
        raise ValueError(
            f"{name} has no option {unknown[0]}; it has {list(param_types)}"
        )
    kwargs = {
        key: _PARSERS.get(param_types[key], str)(value)
        for key, value in options.items()
    }
    return partial(job, **kwargs)


def _get_parameter_types(job: Job) -> dict[str, object]:
    """Return the type annotation of each parameter after the session and the data directory."""
    _, _, *options = inspect.signature(job).parameters.values()
    return {option.name: option.annotation for option in options}


def describe_job(job: Job) -> str:
    """Return the first line of the job's docstring, followed by its option names."""
    options = "".join(f" [{name}]" for name in _get_parameter_types(job))
    return inspect.getdoc(job).splitlines()[0] + options
