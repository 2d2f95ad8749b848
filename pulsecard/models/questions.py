"""Correlation and reliability analysis of the survey questions."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from pulsecard.functions.answers import (
    is_question_in,
    count_non_null,
    is_rating,
    rating_to_points,
    parse_rating,
    sum_non_null,
)
from pulsecard.functions.statistics import (
    scaled_covariance,
    correlation_aggregates,
    pearson,
)
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.lookups import get_question_domains
from pulsecard.operators.moments import compute_pairwise_sums
from pulsecard.operators.tallies import row_count
from pulsecard.plans.scoring import filter_program_service, filter_reportable
from pulsecard.plans.surveys import (
    max_rating_columns,
    rating_column_name,
    rating_columns,
    survey_wide_table,
)
from pulsecard.sources.schemas import create_inline_table
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def question_correlations(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute the Pearson correlation of each question pair, over the surveys that rated both."""
    warehouse = Warehouse.open(spark, source)
    questions = warehouse.program.rating_questions
    question_pairs = create_inline_table(
        spark,
        [(*first, *second) for first, second in combinations(enumerate(questions), 2)],
        dict.fromkeys(("first", "question_a", "second", "question_b"), "bigint"),
    )
    pairwise_sums = compute_pairwise_sums(
        survey_wide_table(spark, warehouse).select(rating_columns(questions))
    )
    return question_pairs.join(pairwise_sums, ["first", "second"], "left").select(
        "question_a",
        "question_b",
        coalesce("pairs", lit(0)).alias("surveys"),
        pearson().alias("correlation"),
    )


def improvement_priorities(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute each question's mean score and correlation with the overall rating, per department.

    ``priority`` is the mean score's shortfall from 100 multiplied by that correlation.
    """
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    overall_col = rating_column_name(program.overall_question)
    rating_structs = [
        struct(
            lit(question).cast("bigint").alias("question_id"),
            col(rating_column_name(question)).alias("rating"),
        )
        for question in program.specific_questions
    ]
    return (
        survey_wide_table(spark, warehouse)
        .select("department_key", overall_col, inline(array(*rating_structs)))
        .dropna()
        .groupBy("department_key", "question_id")
        .agg(*correlation_aggregates(col("rating"), col(overall_col)))
        .select(
            "department_key",
            "question_id",
            col("pairs").alias("surveys"),
            rating_to_points(col("sum_x") / col("pairs")).alias("mean_score"),
            pearson().alias("correlation"),
        )
        .withColumn("priority", (100 - col("mean_score")) * col("correlation"))
    )


def domain_reliability(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute Cronbach's alpha per domain, over the surveys that rated all its standard questions.

    Which surveys are complete is only known after a full scan. To avoid a second pass, sums are
    grouped by the number of questions rated, and the complete group is selected at the end.
    """
    dispersion_df = _compute_item_dispersion(Warehouse.open(spark, source))
    is_total = col("item") == 0
    item_count = col("question_count")
    domain_items = collect_set(when(~is_total, col("item"))).over(
        Window.partitionBy("domain")
    )

    def sum_if_complete(condition: Column, col_name: str) -> Column:
        return F.sum(when(condition & (col("rated") == item_count), col(col_name)))

    variance_ratio = try_divide(
        sum_if_complete(~is_total, "spread"), sum_if_complete(is_total, "spread")
    )
    return (
        dispersion_df.withColumn("question_count", size(domain_items))
        .groupBy("domain", "question_count")
        .agg(
            coalesce(sum_if_complete(is_total, "surveys"), lit(0)).alias(
                "complete_surveys"
            ),
            (try_divide(item_count, item_count - 1) * (1 - variance_ratio)).alias(
                "alpha"
            ),
        )
    )


def _compute_item_dispersion(warehouse: Warehouse) -> DataFrame:
    """Compute ``surveys`` and ``spread`` (scaled variance) by domain, ``rated`` count and ``item``.

    Item 0 is the survey's total rating in the domain; the other items are the standard questions.
    """
    questions = warehouse.program.standard_questions
    domains = broadcast_if_small(get_question_domains(warehouse["question_attrs"]))
    surveys = (
        filter_reportable(
            warehouse, filter_program_service(warehouse["responses"], warehouse.program)
        )
        .where(is_question_in(questions) & is_rating(col("value")))
        .withColumn("rating", parse_rating(col("value")))
        .join(domains, "question_id")
        .groupBy("domain", "survey_id")
        .agg(*max_rating_columns(questions))
    )
    items = rating_columns(questions)
    value = col("given")
    scaled_variance = scaled_covariance(
        count("*"), F.sum(value), F.sum(value), F.sum(value * value)
    )
    return (
        surveys.withColumn("rated", count_non_null(items))
        .select("domain", "rated", posexplode(array(sum_non_null(items), *items)))
        .toDF("domain", "rated", "item", "given")
        .where(value.isNotNull())
        .groupBy("domain", "rated", "item")
        .agg(row_count("surveys"), scaled_variance.alias("spread"))
    )
