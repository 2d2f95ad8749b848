"""Filtering, listing and aggregating deduplicated survey answers.

:class:`AnswerSet` stores one row per answer and is the reference implementation.
:class:`PackedAnswerSet` returns the same results from rows whose questions are packed in bitmaps.

For example, a survey that answers 5 to questions one and two and 4 to the third packs to two rows::

    value  top_box  bits
    5      1        011
    4      0        100

If the last two questions make up a domain, its mask is 110. The domain's answer count is the number
of set bits after masking, which is two. One of them is on a row with ``top_box`` set. The survey
counts as one respondent, because the bitwise OR of its rows, 111, overlaps the mask.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit

from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.packing import Bitmap
from pulsecard.operators.tallies import (
    FLAG_COLUMNS,
    count_respondents,
    row_count,
    sums,
    tally,
)
from pulsecard.sources.schemas import create_inline_table

# Count measures. Every other measure is the sum of the column with the same name.
RESPONDENTS = "respondents"
ROW_COUNT = "row_count"


@dataclass(frozen=True)
class AnswerSet:
    """Answers stored as rows with survey, value and question columns."""

    table: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per answer and question label."""
        return self.table

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Self:
        """Apply a transformation that is independent of the question, e.g. a department lookup."""
        return replace(self, table=func(self.table, *args))

    def transform_questions(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation that reads only the question's id and labels."""
        return self.transform(func)

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns that don't depend on the question."""
        return replace(self, table=self.table.withColumns(columns))

    def where(self, condition: Column) -> Self:
        """Filter answers by a condition on survey or value columns."""
        return replace(self, table=self.table.where(condition))

    def of_questions(self, condition: Column) -> Self:
        """Filter answers by a condition on the question's id or labels."""
        return self.transform_questions(lambda df: df.where(condition))

    def in_a_domain(self) -> Self:
        """Filter to questions that belong to a domain, which excludes the age question."""
        return self.of_questions(col("domain").isNotNull())

    def occurring(self, keys: Sequence[str]) -> DataFrame:
        """Return the distinct combinations of ``keys``, which must not depend on the question."""
        return self.rows().select(*keys).distinct()

    def by_month(self) -> Self:
        """Rebalance by ``received_month``, splitting large months across partitions."""
        return self.transform(DataFrame.hint, "rebalance", "received_month")

    def tally(self, keys: Sequence[str], *measures: str) -> DataFrame:
        """Group the answers by ``keys`` and compute the named measures."""
        if not measures:
            return self.rows().select(*keys).distinct()
        counts = {RESPONDENTS: count_respondents(), ROW_COUNT: row_count()}
        aggregates = [
            counts[name] if name in counts else sums(name)[0] for name in measures
        ]
        return self.rows().groupBy(*keys).agg(*aggregates)

    def tally_appearances(self, keys: Sequence[str], period: str) -> DataFrame:
        """Aggregate by ``keys``, ``period`` and ``last_seen``.

        ``last_seen`` is the previous period in which the survey appears in the same group.

        Distinct respondent counts are not additive over time, since a survey can be received more
        than once. These counts are: the distinct count for a range of periods is the sum of its
        ``respondents`` where ``last_seen`` is null or precedes the range. This one small result can
        therefore serve any number of overlapping ranges. Each window partition below has at most
        one row per period, regardless of how many answers the survey has.
        """
        survey_window = Window.partitionBy(*keys, "survey_id").orderBy(period)
        appearances = self.tally([*keys, "survey_id", period], *FLAG_COLUMNS)
        appearances = appearances.withColumn(
            "last_seen", lag(period).over(survey_window)
        )
        return tally(appearances, [*keys, period, "last_seen"], row_count(RESPONDENTS))


@dataclass(frozen=True)
class PackedAnswerSet(AnswerSet):
    """Answers stored as one row per survey and value, with a bitmap of the matching questions.

    Attributes:
        question_steps: Transformations deferred until the questions are unpacked.
    """

    bitmap: Bitmap
    question_steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def rows(self) -> DataFrame:
        return self._labelled(self.bitmap.unpack(self.table))

    def transform_questions(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        return replace(self, question_steps=(*self.question_steps, func))

    def occurring(self, keys: Sequence[str]) -> DataFrame:
        return self.transform(self.bitmap.merge, keys).unpacked().occurring(keys)

    def unpacked(self) -> AnswerSet:
        """Return the same answers as an unpacked :class:`AnswerSet`."""
        return AnswerSet(self.rows())

    def tally(self, keys: Sequence[str], *measures: str) -> DataFrame:
        """Aggregate without unpacking, by counting the set bits under each label's bitmask.

        Rows are grouped by the survey-level keys, with one sum per set of questions that share a
        label. Only those few totals are then exploded to one row per label. Grouping by
        ``survey_id`` gains nothing from this, so it falls back to unpacking.
        """
        if "survey_id" in keys:
            return self.unpacked().tally(keys, *measures)
        survey_keys = [key for key in keys if key in self.table.columns]
        labels = self._labels([key for key in keys if key not in survey_keys])
        label_to_ids = _group_questions_by_label(labels)
        if not label_to_ids:
            return self.unpacked().tally(keys, *measures)

        # A sum can be 0 even when answers exist, so use a count to detect a group's labels.
        count_measure = RESPONDENTS if RESPONDENTS in measures else ROW_COUNT
        question_groups = sorted(set(label_to_ids.values()))
        totals = self._totals(
            survey_keys, sorted({*measures, count_measure}), question_groups
        )
        label_lookup = create_inline_table(
            self.table.sparkSession,
            [
                (question_groups.index(ids), *label)
                for label, ids in label_to_ids.items()
            ],
            {"_label": "int", **dict(labels.dtypes[1:])},
        )
        return (
            totals.selectExpr("*", f"posexplode({count_measure}) AS (_label, _count)")
            .where("_count > 0")
            .withColumns(
                {name: expr(f"coalesce({name}[_label], 0)") for name in measures}
            )
            .join(broadcast_if_small(label_lookup), "_label")
            .select(*keys, *measures)
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        for step in self.question_steps:
            df = step(df)
        return df

    def _labels(self, columns: Sequence[str]) -> DataFrame:
        """Apply ``question_steps`` to the bitmap's questions and select the id and ``columns``."""
        members = [(member, member) for member in self.bitmap.members]
        schema = {"_member": "bigint", self.bitmap.column: "bigint"}
        questions = create_inline_table(self.table.sparkSession, members, schema)
        return self._labelled(questions).select("_member", *columns)

    def _totals(
        self,
        keys: Sequence[str],
        measures: Sequence[str],
        groups: Iterable[Sequence[int]],
    ) -> DataFrame:
        """Group by ``keys`` and return each measure as an array of totals per question group."""
        sums_sql = ", ".join(
            f"sum(_weight * least({self.bitmap.count_sql(group)}, _at_most))"
            for group in groups
        )
        pivot_exprs = (
            expr(f"any_value(_totals) FILTER (WHERE _measure = '{name}') AS {name}")
            for name in measures
        )
        return (
            self._weighted(keys, measures)
            .groupBy(*keys, "_measure")
            .agg(expr(f"array({sums_sql}) AS _totals"))
            .groupBy(*keys)
            .agg(*pivot_exprs)
        )

    def _weighted(self, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Unpivot to bitmap rows with a ``_measure`` and the ``_weight`` each set bit adds to it.

        Respondents are counted on one bitmap per survey, with ``_at_most`` capping each label's
        count at 1. The exact distinct count thus shuffles one row per survey, not one per answer.
        """
        sum_measures = sorted({*measures, ROW_COUNT} - {RESPONDENTS})
        answers = (
            self.table.withColumn(ROW_COUNT, lit(1))
            .unpivot([*keys, *self.bitmap.words], sum_measures, "_measure", "_weight")
            .where(col("_measure").isin(*measures) & (col("_weight") != 0))
            .selectExpr("*", "CAST(NULL AS int) AS _at_most")
        )
        if RESPONDENTS not in measures:
            return answers
        surveys = self.bitmap.merge(self.table, [*keys, "survey_id"]).drop("survey_id")
        return answers.union(surveys.select("*", lit(RESPONDENTS), lit(1), lit(1)))


def _group_questions_by_label(labels: DataFrame) -> dict[tuple, tuple[int, ...]]:
    """Map each label to the sorted ids of its in-scope questions, preserving duplicates."""
    label_to_ids = defaultdict(list)
    for question_id, *label in labels.collect():
        label_to_ids[tuple(label)].append(question_id)
    return {label: tuple(sorted(ids)) for label, ids in label_to_ids.items()}
