"""Job discovery and lookup by name for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

TOPICS = {
    "analysis": "trialmill.plans.analysis.jobs",
    "ingest": "trialmill.plans.ingest.jobs",
    "quality": "trialmill.plans.quality.jobs",
    "conditions": "trialmill.plans.conditions.jobs",
    "portfolio": "trialmill.plans.portfolio.jobs",
    "durations": "trialmill.plans.durations.jobs",
    "trends": "trialmill.plans.trends.jobs",
    "networks": "trialmill.plans.networks.jobs",
    "updates": "trialmill.plans.updates.jobs",
    "streaming": "trialmill.streaming.jobs",
    "models": "trialmill.models.jobs",
    "steps": "trialmill.plans.steps.jobs",
}


def get_topic_jobs(topic: str) -> dict[str, Job]:
    return get_module_jobs(import_module(TOPICS[topic]))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a ``jobs`` module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job for topic in TOPICS for name, job in get_topic_jobs(topic).items()
    }
