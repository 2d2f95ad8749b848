"""Assigning surveys to age segments and rolling the segments up into an all-ages total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from pulsecard.config import ALL_AGES, SurveyProgram
from pulsecard.functions.answers import age_segment, truncate_answer, parse_integer
from pulsecard.operators.tallies import sums


def filter_age_answers(responses: DataFrame, program: SurveyProgram) -> DataFrame:
    """Return the non-null answers to the age question, regardless of service or date."""
    is_age_question = col("question_id") == program.age_question
    return responses.where(is_age_question & col("value").isNotNull())


def max_age_text(value: Column) -> Column:
    """Aggregate a survey's age answers to the lexicographic maximum, so '9' ranks above '45'."""
    return F.max(truncate_answer(value))


def parse_age_segment(age_text: Column, program: SurveyProgram) -> Column:
    """Return the segment for a raw age string, or null if it is not an integer."""
    return age_segment(parse_integer(age_text), program.adult_age)


def build_survey_segments(age_answers: DataFrame, program: SurveyProgram) -> DataFrame:
    """Derive one ``age_segment`` per ``survey_id`` from the answers to the age question."""
    return (
        age_answers.groupBy("survey_id")
        .agg(max_age_text(col("value")).alias("age_text"))
        .select(
            "survey_id",
            parse_age_segment(col("age_text"), program).alias("age_segment"),
        )
    )


def explode_all_ages_segment(df: DataFrame) -> DataFrame:
    """Emit each row twice: with its own ``age_segment``, even if null, and with ``ALL_AGES``."""
    return df.withColumn("age_segment", explode(array("age_segment", lit(ALL_AGES))))


def with_all_ages_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add all-ages rollup rows to totals grouped by ``keys``, which must include ``age_segment``.

    Each survey has exactly one segment, so even distinct survey counts are additive across
    segments, and the underlying answers don't need to be duplicated.
    """
    measures = [name for name in totals.columns if name not in keys]
    return explode_all_ages_segment(totals).groupBy(*keys).agg(*sums(*measures))
