"""One consistent build of the warehouse from a set of feeds.

:class:`Build` derives Silver lazily, keys the six dimensions once (so every
table of the build agrees on the keys), and exposes the fact and the reporting
view.  Analyses that need no key read :meth:`Build.reporting_rows`, which skips
the dimension builds entirely.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame

from ..sources.feeds import Feeds
from . import gold, silver
from .dimensions import Dimensions, build_dimensions


class Build:
    def __init__(self, feeds: Feeds, at: Column | None = None):
        self.feeds = feeds
        self.at = at

    @cached_property
    def silver_incidents(self) -> DataFrame:
        return silver.silver_incidents(self.feeds.incidents, self.at)

    @cached_property
    def silver_losses(self) -> DataFrame:
        return silver.silver_losses(self.feeds.losses, self.at)

    @cached_property
    def silver_market(self) -> DataFrame:
        return silver.silver_market(self.feeds.market, self.at)

    @cached_property
    def gold_input(self) -> DataFrame:
        """The incident columns that Gold reads, cleaned and stored once for all dimensions and the fact."""
        return gold.number_rows(self.silver_incidents)

    @cached_property
    def dimensions(self) -> Dimensions:
        """The six keyed dimensions; each is built and written on first use."""
        return build_dimensions(self.gold_input)

    @cached_property
    def gold_rows(self) -> DataFrame:
        return gold.gold_rows(self.gold_input, self.silver_losses, self.silver_market,
                              self.dimensions, self.at)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_cyber_incident(self.gold_rows)

    @cached_property
    def reporting_view(self) -> DataFrame:
        return gold.reporting_view(self.gold_rows)

    @cached_property
    def reporting_rows(self) -> DataFrame:
        return gold.reporting_rows(self.silver_incidents, self.silver_losses, self.silver_market, self.at)
