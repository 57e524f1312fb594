"""Catalog of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame

from forecourt.queries import (
    cards,
    history,
    jobs,
    market,
    models,
    pages,
    registry,
    site_b,
    storage,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in (
            pages,
            registry,
            cards,
            site_b,
            storage,
            jobs,
            streams,
            market,
            history,
            models,
        )
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
