"""Parse free-text answers into ratings, numbers, scores and age segments."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, substring, try_divide, when

from pulsecard.config import ADULT, MAX_ANSWER_LENGTH, CHILD

RATINGS = (1, 2, 3, 4, 5)
TOP_RATING = RATINGS[-1]
MIDDLE_RATING = 3
POINTS_PER_STEP = 25

# Nine digits never overflow an int. \z, unlike $, does not accept a trailing newline.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"

# Every representation of the top rating that matches INTEGER_PATTERN, without surrounding spaces.
TOP_BOX_VALUES = tuple(
    f"{sign}{TOP_RATING:0{digits}d}" for sign in ("", "+") for digits in range(1, 10)
)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_question_in(questions: Iterable[int]) -> Column:
    """Return whether a row's ``question_id`` is in ``questions``."""
    # Use a single SQL IN expression, as ``isin`` would make several JVM calls per question.
    id_list = ", ".join(f"{question:d}L" for question in questions)
    return expr(f"question_id IN ({id_list})") if id_list else lit(False)


def truncate_answer(value: Column) -> Column:
    """Truncate the answer to the width of the dashboard's column for use in reports."""
    return substring(value, 1, MAX_ANSWER_LENGTH)


def is_rating(value: Column) -> Column:
    """Return whether the answer is exactly one of '1' to '5'; '05' and '5 ' do not match."""
    return value.isin([str(rating) for rating in RATINGS])


def parse_rating(value: Column) -> Column:
    """Parse the answer as a rating from 1 to 5; null for anything else."""
    return when(is_rating(value), value.try_cast("int"))


def parse_integer(value: Column) -> Column:
    """Parse the answer as an integer, allowing a sign and surrounding spaces; null if invalid."""
    return when(is_rating(value) | value.rlike(INTEGER_PATTERN), value.try_cast("int"))


def rating_to_points(rating: Column) -> Column:
    """Rescale a rating, or a mean of ratings, from 1-5 to 0-100."""
    return (rating - 1) * POINTS_PER_STEP


def scaled_value(value: Column) -> Column:
    """Convert ratings to points; other integers pass through unchanged."""
    return coalesce(rating_to_points(parse_rating(value)), parse_integer(value))


def top_box_flag(value: Column) -> Column:
    """Return 1 if the answer parses to the top rating, regardless of formatting, else 0."""
    return to_flag(parse_integer(value) == TOP_RATING)


def answered_flag(value: Column) -> Column:
    """Return 1 for any non-null answer, including the empty string, else 0."""
    return to_flag(value.isNotNull())


def age_segment(age: Column, adult_age: int) -> Column:
    """Return the segment for an age in years; null if the age is null."""
    return when(age < adult_age, CHILD).when(age >= adult_age, ADULT)


def count_non_null(values: Sequence[Column]) -> Column:
    """Return the row-wise count of non-null values."""
    return reduce(add, [value.isNotNull().cast("int") for value in values])


def sum_non_null(values: Sequence[Column]) -> Column:
    """Return the row-wise sum, ignoring nulls."""
    return reduce(add, [coalesce(value, lit(0)) for value in values])


def mean_non_null(values: Sequence[Column]) -> Column:
    """Return the row-wise mean, ignoring nulls; null if all values are null."""
    return try_divide(sum_non_null(values), count_non_null(values))
