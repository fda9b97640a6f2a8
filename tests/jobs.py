"""Find a job of the flight warehouse by name."""

import importlib

PLAN_MODULES = ["martkit.plans." + m for m in (
    "warehouse", "analytics", "checks", "quality_jobs", "rotations", "distributions", "network", "loads",
    "connections", "airport_ids", "catch_up", "storage", "models", "history", "incremental_jobs")] + ["martkit.streaming.jobs"]


def job(name: str):
    for module in PLAN_MODULES:
        try:
            mod = importlib.import_module(module)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)
