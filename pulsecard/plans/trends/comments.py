"""Associations between phrases in patient comments and overall ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    transform,
    try_divide,
    zip_with,
)

from pulsecard.functions.answers import TOP_RATING, rating_to_points, parse_rating
from pulsecard.operators.joins import join_skewed
from pulsecard.operators.tallies import row_count
from pulsecard.plans.scoring import filter_program_service
from pulsecard.sources.scratch import materialize
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


def comment_rating_drivers(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    comment_question: int = 2001,
    min_surveys: int = 5,
) -> DataFrame:
    """Compute the overall score of the surveys whose comments contain each unigram or bigram.

    ``score_gap`` is their mean score minus that of the other rated surveys with a comment. A survey
    counts once per phrase, regardless of how often the phrase occurs.
    """
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    responses = warehouse["responses"]
    question_id = col("question_id")
    value = col("value")
    overall_rating = col("overall")
    ratings = (
        filter_program_service(responses, program)
        .where(question_id == program.overall_question)
        .groupBy("survey_id")
        .agg(F.max(parse_rating(value)).alias("overall"))
        .dropna()
    )
    # Append a null phrase to every comment so that the null group holds the grand totals.
    survey_phrases = (
        responses.where((question_id == comment_question) & value.isNotNull())
        .select(
            "survey_id", explode(array_append(phrases(value), None)).alias("phrase")
        )
        .distinct()
    )
    phrase_stats = (
        join_skewed(survey_phrases, ratings, "survey_id")
        .groupBy("phrase")
        .agg(
            row_count("surveys"),
            count_if(overall_rating == TOP_RATING).alias("top_box"),
            F.sum(rating_to_points(overall_rating)).alias("points"),
        )
    )
    is_total = col("phrase").isNull()
    survey_count = col("surveys")
    points = col("points")
    phrase_stats = materialize(
        phrase_stats.where(is_total | (survey_count >= min_surveys)), "phrases"
    )
    total_surveys, total_points = phrase_stats.where(is_total).select(
        survey_count, points
    ).first() or (0, 0)
    mean_without_phrase = try_divide(
        total_points - points, total_surveys - survey_count
    )
    return phrase_stats.where(~is_total).select(
        "phrase",
        "surveys",
        "top_box",
        (points / survey_count).alias("mean_score"),
        (points / survey_count - mean_without_phrase).alias("score_gap"),
    )


def phrases(text: Column) -> Column:
    """Extract distinct lowercase unigrams and bigrams; only spaces may separate a bigram's words."""
    words = regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    next_words = regexp_extract_all(
        text, lit(f"{_WORD_CHAR_PATTERN}++(?= *+({_WORD_CHAR_PATTERN}*+))"), 1
    )
    bigrams = zip_with(
        words,
        next_words,
        lambda word, next_word: rtrim(concat_ws(" ", word, next_word)),
    )
    return array_distinct(
        transform(concat(words, bigrams), lambda phrase: lower(phrase))
    )
