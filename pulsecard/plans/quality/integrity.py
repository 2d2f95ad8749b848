"""Data quality checks for referential integrity, conflicting rows and duplicate surveys."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from pulsecard.config import UNASSIGNED_DEPARTMENT, UNMATCHED_KEY
from pulsecard.functions.answers import RATINGS, is_rating, parse_rating
from pulsecard.functions.labels import resolve_department_key, map_values
from pulsecard.operators.components import connected_components
from pulsecard.operators.joins import join_skewed
from pulsecard.operators.lookups import question_labels
from pulsecard.operators.packing import Bitmap
from pulsecard.operators.tallies import row_count
from pulsecard.sources.schemas import RESPONSES_SCHEMA
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


class ForeignKey(NamedTuple):
    """A foreign key of ``responses``, with its referenced key and placeholder for unresolved rows."""

    column: str
    table: str
    key: str
    placeholder: int | None = None


FOREIGN_KEYS = (
    ForeignKey("question_id", "questions", "question_id"),
    ForeignKey("account_key", "accounts", "account_key", UNMATCHED_KEY),
    ForeignKey("patient_key", "patients", "patient_key", UNMATCHED_KEY),
    ForeignKey("physician_key", "physicians", "physician_key", UNMATCHED_KEY),
    ForeignKey(
        "department_key", "departments", "department_key", UNASSIGNED_DEPARTMENT
    ),
    ForeignKey("received_date", "calendar", "day_date"),
    ForeignKey("discharge_date", "calendar", "day_date"),
)


def orphan_key_audit(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count the null, matched, placeholder and orphan rows for each foreign key of ``responses``.

    A single scan counts the rows per value of all seven columns, so only distinct values are
    joined to the lookup tables and hot keys cannot skew the join.
    """
    warehouse = Warehouse.open(spark, source)
    key_counts = (
        warehouse["responses"]
        .unpivot(
            [],
            [_key_as_number(fk, fk.column) for fk in FOREIGN_KEYS],
            "column_name",
            "key",
        )
        .groupBy("column_name", "key")
        .agg(row_count("rows"))
    )
    lookup_keys = reduce(
        DataFrame.union,
        (
            warehouse[fk.table].select(
                lit(fk.column), _key_as_number(fk, fk.key), lit(True)
            )
            for fk in FOREIGN_KEYS
        ),
    ).toDF("column_name", "key", "is_listed")

    placeholders = {fk.column: fk.placeholder for fk in FOREIGN_KEYS}
    placeholder = map_values(col("column_name"), placeholders, default=lit(None))
    match_status = (
        when(col("key").isNull(), "null")
        .when(col("is_listed"), "matched")
        .when(col("key") == placeholder, "placeholder")
        .otherwise("orphan")
    )
    status_counts = (
        key_counts.join(lookup_keys, ["column_name", "key"], "left")
        .withColumn("kind", match_status)
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(col("kind") == status, col("rows"))).alias(f"{status}_rows")
                for status in ("null", "matched", "placeholder", "orphan")
            ),
            count_if(col("kind") == "orphan").alias("orphan_values"),
        )
    )
    fk_columns = spark.range(1).select(
        explode(lit(list(placeholders))).alias("column_name")
    )
    return fk_columns.join(status_counts, "column_name", "left").fillna(0)


def conflicting_answers(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Find questions with multiple distinct answers in one survey. Reports count each such answer.

    Nearly all answers are ratings, and a question's distinct ratings fit in a five-bit bitmap, so
    only the few non-rating answers need a separate shuffle to be deduplicated.
    """
    responses = Warehouse.open(spark, source)["responses"].where(
        col("question_id").isNotNull()
    )
    keys = ["survey_id", "question_id"]
    value = col("value")
    rating_bitmap = Bitmap("rating", RATINGS)
    question_stats = rating_bitmap.merge(
        rating_bitmap.encode(responses.withColumn("rating", parse_rating(value))),
        keys,
        row_count(),
        count_if(~is_rating(value)).alias("text_rows"),
        F.min(parse_rating(value)).cast("string").alias("lowest_rating"),
        F.max(parse_rating(value)).cast("string").alias("highest_rating"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).withColumn("ratings", expr(rating_bitmap.count_sql()))
    text_stats = (
        responses.where(~is_rating(value))
        .groupBy(*keys)
        .agg(
            count_distinct(value).alias("texts"),
            F.min(value).alias("lowest_text"),
            F.max(value).alias("highest_text"),
        )
    )
    return (
        question_stats.where(col("ratings") + col("text_rows") > 1)
        .join(text_stats, keys, "left")
        .select(
            *keys,
            "row_count",
            (col("ratings") + coalesce("texts", lit(0))).alias("distinct_values"),
            least("lowest_rating", "lowest_text").alias("lowest_value"),
            greatest("highest_rating", "highest_text").alias("highest_value"),
            "first_loaded_at",
            "last_loaded_at",
        )
        .where(col("distinct_values") > 1)
    )


def lookup_fanout_audit(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Measure the join fan-out caused by conflicting question and department lookup rows."""
    warehouse = Warehouse.open(spark, source)
    keys = ["lookup_name", "lookup_key"]
    labels = question_labels(warehouse["question_attrs"]).dropna(subset="question_id")
    locations = warehouse["departments"].join(
        warehouse["locations"].distinct(), "department_id"
    )
    conflicts = (
        labels.select(lit("question_attrs"), "question_id")
        .union(locations.select(lit("locations"), "department_key"))
        .toDF(*keys)
        .groupBy(*keys)
        .agg(row_count("variants"))
        .where(col("variants") > 1)
    )
    lookup_key_cols = [
        col("question_id").alias("question_attrs"),
        resolve_department_key(warehouse.program).alias("locations"),
    ]
    response_keys = warehouse["responses"].unpivot([], lookup_key_cols, *keys)
    return (
        conflicts.join(
            response_keys.groupBy(*keys).agg(row_count("response_rows")), keys, "left"
        )
        .fillna(0, "response_rows")
        .withColumn("extra_rows", col("response_rows") * (col("variants") - 1))
    )


def duplicate_survey_groups(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Group surveys from the same visit, using the minimum ``survey_id`` as the group ID.

    Surveys are linked transitively by a shared account, or by a shared patient and discharge date.
    Each survey gets an edge only to the minimum survey ID of its account or stay, which yields the
    same connected components as generating all pairs.
    """
    responses = Warehouse.open(spark, source)["responses"]
    # Both match keys share a schema: (account_key, null) or (patient_key, discharge_date).
    account_struct = struct(
        col("account_key").alias("key"), lit(None).cast("date").alias("discharge_date")
    )
    stay_struct = struct(col("patient_key").alias("key"), "discharge_date")
    match_keys = (
        responses.select("survey_id", "account_key", "patient_key", "discharge_date")
        .distinct()
        .select(
            "survey_id",
            inline(
                array(
                    account_struct, when(col("discharge_date").isNotNull(), stay_struct)
                )
            ),
        )
        .where(col("key") != UNMATCHED_KEY)
    )
    shared_keys = (
        match_keys.groupBy("key", "discharge_date")
        .agg(F.min("survey_id").alias("lowest"), F.max("survey_id").alias("highest"))
        .where(col("lowest") < col("highest"))
    )
    edges = join_skewed(match_keys, shared_keys, "key", within=["discharge_date"])
    components = connected_components(edges.select("survey_id", "lowest"))
    members = components.toDF("survey_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(row_count("group_size"))
    return join_skewed(members, group_sizes, "group_id")


def _key_as_number(foreign_key: ForeignKey, column: str) -> Column:
    """Convert an integer or date key to ``bigint`` so that all keys can share one column."""
    is_date = RESPONSES_SCHEMA[foreign_key.column] == "date"
    numeric_key = unix_date(column) if is_date else col(column)
    return numeric_key.cast("bigint").alias(foreign_key.column)
