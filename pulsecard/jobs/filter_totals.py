"""Compute exact totals for any combination of dashboard filters from monthly pre-aggregates.

Respondent counts are not additive: one survey answers many questions and may appear in two months
or two departments. Each summary row therefore stores its surveys as a bitmap, and the distinct
respondent count for any set of rows is the cardinality of the union of their bitmaps.

Survey IDs within a department are sparse, so surveys get new indexes ordered by month and
department. Each answer then takes only a few bits, regardless of the original IDs. Each bitmap
covers one index range, which keeps rows small and parallelizes even the grand total.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    substring,
    trunc,
)

from pulsecard.config import ALL_AGES
from pulsecard.functions.dates import FISCAL_START_MONTH, first_of_month
from pulsecard.operators.joins import join_skewed
from pulsecard.operators.segments import with_all_ages_totals
from pulsecard.operators.tallies import FLAG_COLUMNS, sums, tally, with_score
from pulsecard.plans.scoring import placed_answers, filter_reportable
from pulsecard.sources.files import Location
from pulsecard.sources.published import PublishedTable, publish
from pulsecard.sources.scratch import materialize, resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

SUMMARIES_TABLE = "filter_summaries"
SURVEY_KEYS = ("received_month", "service_line", "department_key", "age_segment")
GROUP_KEYS = (*SURVEY_KEYS, "domain", "question_id")

# Spark bitmaps hold 2**15 bits, far more than the monthly survey count of most departments.
_RANGE_BITS = 10


@dataclass(frozen=True)
class Filters:
    """Allowed values for each dimension; omitted dimensions are not filtered.

    Attributes:
        months: Any date in each month to include.
        age_segments: May include ``All``, and ``None`` for surveys with unknown age.
    """

    months: Sequence[date] | None = None
    service_lines: Sequence[str] | None = None
    department_keys: Sequence[int] | None = None
    age_segments: Sequence[str] | None = None
    domains: Sequence[str] | None = None
    questions: Sequence[int] | None = None

    def partitions(self) -> list[str] | None:
        """Return the month partitions to read, or ``None`` for all of them."""
        return (
            None
            if self.months is None
            else [str(first_of_month(day)) for day in self.months]
        )

    def condition(self) -> Column:
        """Build the filter predicate for summary rows within the selected partitions."""
        allowed_values = {
            "service_line": self.service_lines,
            "department_key": self.department_keys,
            "age_segment": (
                None if ALL_AGES in (self.age_segments or ()) else self.age_segments
            ),
            "domain": self.domains,
            "question_id": self.questions,
        }
        predicates = (
            col(key).isin(*values) | (col(key).isNull() & lit(None in values))
            for key, values in allowed_values.items()
            if values is not None
        )
        return reduce(and_, predicates, lit(True))


def dashboard_filter_totals(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Publish mergeable summaries and roll them up to exact month, quarter and fiscal year totals.

    Each period is aggregated by age segment, service line and domain. A null service line or domain
    marks a subtotal over all values, while a null age segment means the age is unknown.
    """
    summaries = build_monthly_summaries(Warehouse.open(spark, source))
    folder = resolve_output_folder(spark, output) / SUMMARIES_TABLE
    return compute_period_totals(
        publish(summaries, folder, partition_by="received_month")
    )


def chosen_totals(
    spark: SparkSession,
    *,
    summaries: str,
    filters: Filters = Filters(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exact respondents, counts and score for the given filters, reading only summaries.

    Args:
        summaries: The output folder of ``dashboard_filter_totals``.
        by: Columns to group by: received_month, service_line, department_key,
            age_segment, domain or question_id.
    """
    if unknown_keys := set(by) - set(GROUP_KEYS):
        raise ValueError(f"the summaries have no key {', '.join(sorted(unknown_keys))}")
    summary_table = PublishedTable(Location(spark, str(summaries)) / SUMMARIES_TABLE)
    return with_score(
        _totals(summary_table.read(filters.partitions()).where(filters.condition()), by)
    )


def build_monthly_summaries(warehouse: Warehouse) -> DataFrame:
    """Aggregate answers with a domain by :data:`GROUP_KEYS` and ``range``.

    Each row has a ``surveys`` bitmap. Bitmaps from different calls cannot be merged.
    """
    survey_index = col("survey_number")
    range_bitmap = bitmap_construct_agg(survey_index % 2**_RANGE_BITS)
    answers = (
        placed_answers(warehouse, responses=warehouse["responses"])
        .in_a_domain()
        .transform(join_skewed, _assign_survey_indexes(warehouse), "survey_id")
        .with_columns(range=shiftright(survey_index, _RANGE_BITS))
        # Colocate each range first, or partial aggregation would shuffle one bitmap per answer.
        .transform(DataFrame.hint, "rebalance", "range")
    )
    return tally(answers.rows(), [*GROUP_KEYS, "range"], _truncate_bitmap(range_bitmap))


def compute_period_totals(summaries: DataFrame) -> DataFrame:
    """Compute the totals for :func:`dashboard_filter_totals` from its stored summaries."""
    month = col("received_month")
    fiscal_offset = FISCAL_START_MONTH - 1
    period_starts = {
        "month": month,
        "quarter": trunc(month, "quarter"),
        "fiscal_year": add_months(
            trunc(add_months(month, -fiscal_offset), "year"), fiscal_offset
        ),
    }
    periods = [
        struct(lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    merged_df = _merge_summaries(
        summaries, ["received_month", "service_line", "age_segment", "domain"]
    )
    for key in ("service_line", "domain"):
        merged_df = merged_df.withColumn(key, explode(array(key, lit(None))))
    keys = ["period_kind", "period_start", "age_segment", "service_line", "domain"]
    totals = _totals(merged_df.select("*", inline(array(*periods))), keys)
    return with_score(with_all_ages_totals(totals, keys))


def _assign_survey_indexes(warehouse: Warehouse) -> DataFrame:
    """Assign each survey a unique index, consecutive within each sorted partition."""
    sort_keys = ("received_month", "department_key")
    surveys = filter_reportable(warehouse, warehouse["responses"]).groupBy("survey_id")
    sorted_df = surveys.agg(*(F.min(name).alias(name) for name in sort_keys)).orderBy(
        *sort_keys, "survey_id"
    )
    survey_index = monotonically_increasing_id().alias("survey_number")
    return materialize(sorted_df.select("survey_id", survey_index), "survey-numbers")


def _truncate_bitmap(bitmap: Column) -> Column:
    return substring(bitmap, 1, 2**_RANGE_BITS // 8).alias("surveys")


def _merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tally(
        summaries, [*keys, "range"], _truncate_bitmap(bitmap_or_agg("surveys"))
    )


def _totals(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    range_totals = _merge_summaries(summaries, keys).withColumn(
        "respondents", bitmap_count("surveys")
    )
    return range_totals.groupBy(*keys).agg(*sums("respondents", *FLAG_COLUMNS))
