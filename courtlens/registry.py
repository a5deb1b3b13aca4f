"""Registry of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from courtlens.streaming.job import StreamJob

JOB_PACKAGES = (
    "plans",
    "merges",
    "quality",
    "reports",
    "estimates",
    "models",
    "streaming",
)


def job_functions() -> dict[str, Callable[..., DataFrame]]:
    """Return batch jobs by name: public functions whose only required parameters are ``spark`` and ``source``."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and _required_parameters(member) == ["spark", "source"]
    }


def stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the concrete streaming job classes by name."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isclass(member)
        and issubclass(member, StreamJob)
        and not inspect.isabstract(member)
    }


def _iter_public_members() -> Iterator[tuple[str, object]]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for member_name, member in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    not member_name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield member_name, member


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
