"""Stratified sampling of surveys for manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, row_number, sha2

from pulsecard.operators.joins import join_null_safe
from pulsecard.operators.tallies import row_count
from pulsecard.plans.scoring import filter_reportable
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def audit_sample(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    per_stratum: int = 20,
    seed: str = "audit",
) -> DataFrame:
    """Return a deterministic sample of surveys, stratified by department and fiscal year.

    Surveys are ranked by a SHA-256 hash of the seed and survey ID, so the sample can be reproduced
    with any tool. Spark applies the rank limit in each task before the shuffle, so only the
    top-ranked rows of a large stratum are shuffled.
    """
    warehouse = Warehouse.open(spark, source)
    strata_cols = ["fiscal_year", "department_key"]
    surveys = (
        filter_reportable(warehouse, warehouse["responses"])
        .select(*strata_cols, "survey_id")
        .distinct()
    )
    survey_hash = sha2(concat(lit(f"{seed}:"), col("survey_id").cast("string")), 256)
    rank = row_number().over(
        Window.partitionBy(*strata_cols).orderBy(survey_hash, "survey_id")
    )
    sampled = surveys.withColumn("sample_rank", rank).where(
        col("sample_rank") <= per_stratum
    )
    stratum_sizes = surveys.groupBy(*strata_cols).agg(row_count("stratum_surveys"))
    return join_null_safe(sampled, stratum_sizes, strata_cols)
