"""Incremental maintenance of exact aggregate counts under new, late and duplicate answers.

Every count in the reports is additive over surveys: a survey's contribution depends only on its
own rows, even if they are duplicated or conflicting. The delta for a delivery is therefore the new
contribution of its surveys minus their previous contribution. This handles resent rows, surveys
split across deliveries and late-arriving ages, at a cost proportional to the delivery size.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pulsecard.jobs.deliveries import Delivery, SurveyLog
from pulsecard.operators.tallies import sums
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.scratch import temporary_tables

Transform = Callable[[DataFrame], DataFrame]


class IncrementalAggregate:
    """An incrementally maintained table of counts and the answer history it is derived from.

    Args:
        table: The target table. The history is stored in a subfolder of it.
        keys: The grouping columns.
        count: Aggregates answer rows into ``keys`` and count columns. At least one count must
            always be nonzero.
        present: Adds the columns stored alongside the counts, such as goals.
        basis: A fingerprint of the lookup tables used by ``count`` and ``present``. A change
            triggers a full recomputation from the history.
    """

    def __init__(
        self,
        table: PublishedTable,
        keys: Sequence[str],
        count: Transform,
        present: Transform = lambda counts_df: counts_df,
        basis: str = "",
    ) -> None:
        self.table = table
        self._history = SurveyLog(table.folder / "history")
        self._keys = keys
        self._count = count
        self._present = present
        self._basis = basis

    def apply(self, delivery: Delivery) -> None:
        """Apply a delivery idempotently, skipping it if it has already been applied."""
        if self.table.exists() and self.table.version.notes["basis"] != self._basis:
            self.recount(
                self._count, list(self.table.version.parts), {"basis": self._basis}
            )
        if self.table.has_applied(delivery.name):
            return
        tagged_df = delivery.rows.withColumn("delivery", lit(delivery.name))
        self._history.add(Delivery(delivery.name, tagged_df))
        if self.table.exists():
            self._add_difference(delivery)
        else:
            counts_df = self._present(self._count(delivery.rows))
            self.table.append(
                counts_df, delivery.name, {**delivery.notes, "basis": self._basis}
            )

    def recount(
        self, count: Transform, partitions: Collection[str], notes: Mapping[str, str]
    ) -> None:
        """Recompute ``partitions`` from the history. ``count`` must not emit rows outside them."""
        counts_df = self._present(count(self._counted(self._history.read())))
        self.table.replace_partitions(counts_df, partitions, notes=notes)

    def _counted(self, history_df: DataFrame) -> DataFrame:
        """Return the history rows reflected in the stored counts, excluding pending deliveries."""
        pending = set(self._history.table.version.changes) - set(
            self.table.version.changes
        )
        return history_df.where(~col("delivery").isin(sorted(pending))).drop("delivery")

    def _add_difference(self, delivery: Delivery) -> None:
        with temporary_tables(self.table.folder.spark, "delivery") as materialize:
            prior_df = materialize(
                self._counted(self._history.of_surveys(delivery.rows))
            )
            before_df = self._count(prior_df)
            after_df = self._count(delivery.rows.unionByName(prior_df))
            retractions_df = before_df.withColumns(
                {name: -col(name) for name in self._measures(before_df)}
            )
            delta_df = materialize(self._net(after_df.unionByName(retractions_df)))
            self.table.merge(delta_df, self._combine, delivery.name, delivery.notes)

    def _combine(self, stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        counts_df = stored_df.select(*delta_df.columns).distinct()
        return self._present(self._net(counts_df.unionByName(delta_df)))

    def _net(self, counts_df: DataFrame) -> DataFrame:
        """Sum the counts by key and drop groups whose counts are all zero."""
        measures = self._measures(counts_df)
        any_nonzero = reduce(or_, (col(name) != 0 for name in measures))
        return counts_df.groupBy(*self._keys).agg(*sums(*measures)).where(any_nonzero)

    def _measures(self, counts_df: DataFrame) -> list[str]:
        return [name for name in counts_df.columns if name not in self._keys]
