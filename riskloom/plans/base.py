"""Base class and step decorator shared by the three mart plans."""

import threading
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame

from riskloom.options import RunOptions
from riskloom.session import map_concurrently
from riskloom.sources.inputs import Inputs
from riskloom.sources.scratch import Scratch
from riskloom.sources.value_sets import ValueSets

Related = TypeVar("Related", bound="Plan")


class Plan:
    """A group of related DataFrames, each defined as a `step` that is built lazily on first access.

    Assigning to a step overrides it for all steps built afterwards. Materialized steps
    remain in the shared scratch directory until `scratch.clear()` is called.
    """

    def __init__(
        self,
        inputs: Inputs,
        options: RunOptions | None = None,
        values: ValueSets | None = None,
    ):
        self.inputs = inputs
        self.options = options or RunOptions()
        self.values = values or ValueSets(inputs)
        self.scratch = Scratch(inputs.spark)
        self._stored: set[str] = set()
        self._locks: dict[str, threading.RLock] = {}

    def related(self, plan_class: type[Related]) -> Related:
        """Create a plan that shares this plan's inputs, options, value sets and scratch storage."""
        plan = plan_class(self.inputs, self.options, self.values)
        plan.scratch = self.scratch
        return plan

    def lock(self, name: str):
        """Return the lock that guards building and materializing a step."""
        return self._locks.setdefault(name, threading.RLock())

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Override a step with an already materialized DataFrame."""
        setattr(self, name, df)
        self._stored.add(name)

    def store(self, *names: str) -> None:
        """Materialize the named steps concurrently so that downstream steps read the stored results."""

        def store_once(name: str) -> None:
            with self.lock(name):
                if name not in self._stored:
                    self.use_stored(name, self.scratch.store(getattr(self, name), name))

        map_concurrently(
            self.inputs.spark,
            store_once,
            [name for name in names if name not in self._stored],
        )


class step(cached_property):
    """A thread-safe cached property that is evaluated once per plan."""

    def __get__(self, plan: Plan | None, owner: type | None = None):
        if plan is None:
            return self
        with plan.lock(self.attrname):
            return super().__get__(plan, owner)
