"""Rating changes between a patient's consecutive surveys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from pulsecard.config import UNMATCHED_KEY
from pulsecard.functions.answers import is_rating, parse_rating
from pulsecard.operators.joins import join_skewed
from pulsecard.operators.ordering import with_previous_row
from pulsecard.plans.scoring import filter_program_service
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def repeat_patient_change(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare each matched patient's overall rating with their previous one, by discharge date."""
    warehouse = Warehouse.open(spark, source)
    surveys = (
        filter_program_service(warehouse["responses"], warehouse.program)
        .where(col("question_id") == warehouse.program.overall_question)
        .where(is_rating(col("value")) & col("discharge_date").isNotNull())
        .where(col("patient_key") != UNMATCHED_KEY)
        .groupBy("patient_key", "survey_id")
        .agg(
            F.max("discharge_date").alias("discharge_date"),
            F.max(parse_rating(col("value"))).alias("rating"),
        )
    )
    matched_surveys = join_skewed(
        surveys, warehouse["patients"], "patient_key", "left_semi"
    )
    return (
        with_previous_row(
            matched_surveys, "patient_key", ["discharge_date", "survey_id"]
        )
        .where(col("previous").isNotNull())
        .select(
            *surveys.columns,
            col("previous.survey_id").alias("previous_survey_id"),
            col("previous.rating").alias("previous_rating"),
            datediff("discharge_date", "previous.discharge_date").alias("days_between"),
            (col("rating") - col("previous.rating")).alias("rating_change"),
        )
    )
