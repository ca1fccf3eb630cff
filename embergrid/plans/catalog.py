"""Plan discovery, used by the CLI to look up plans by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = """
    files cube variants inference timeline shapes places movement journeys estimates learning upkeep replays
""".split()


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of every topic module, keyed by name and in definition order."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
