"""Estimation of physician effects on the overall rating, adjusted for department effects.

The model is ``score = mean + physician effect + department effect``, with a ridge penalty that
shrinks small-sample effects towards zero. Given the department effects, each physician effect has
a closed form, and substituting it leaves one equation per department. That system is solved by
matrix-free conjugate gradient, with one Spark pass over the physician-department cells per
iteration. Only one value per department is collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, lit

from pulsecard.functions.answers import rating_to_points
from pulsecard.operators.classes import Classes, cached
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.tallies import row_count, sums
from pulsecard.plans.surveys import rating_column_name, survey_wide_table
from pulsecard.sources.scratch import materialize
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

# Maximum absolute error of any effect from the exact solution, in points.
_TOLERANCE = 1e-10


def adjusted_physician_effects(
    spark: SparkSession, source: WarehouseSource, *, ridge: float = 10.0
) -> DataFrame:
    """Estimate each physician's and each department's effect on the overall rating, in points.

    Args:
        ridge: The L2 penalty, equal to the number of surveys at which an effect is shrunk by half.
    """
    if ridge <= 0:
        raise ValueError("without a ridge penalty the effects are not unique")
    cells = materialize(_cells(Warehouse.open(spark, source)), "cells")
    total_surveys, total_points = cells.agg(*sums("surveys", "points")).first()
    departments = Classes.of(cells, "department_key")
    surveys = col("surveys")
    centered_points = col("points") - surveys * (total_points / max(total_surveys, 1))
    cells = departments.numbered(cells)

    # Window partitions stay small: a physician has at most one cell per department.
    physician_window = Window.partitionBy("physician_key")
    share = surveys / (F.sum(surveys).over(physician_window) + ridge)
    with cached(cells.withColumn("share", share)) as weighted_cells:

        def sum_residuals_by_department(value: Column) -> np.ndarray:
            physician_fit = col("share") * F.sum(value).over(physician_window)
            return departments.sums(
                weighted_cells.withColumn("left", value - physician_fit), col("left")
            )

        effects = _solve_conjugate_gradient(
            lambda x: sum_residuals_by_department(surveys * departments.pick(x))
            + ridge * x,
            sum_residuals_by_department(centered_points),
            departments.sums(weighted_cells, surveys * (1 - col("share"))) + ridge,
            _TOLERANCE * ridge,
        )

    department_effect = departments.pick(effects)
    physician_effect = F.sum(centered_points - surveys * department_effect) / (
        F.sum(surveys) + ridge
    )
    physician_df = cells.groupBy("physician_key").agg(F.sum(surveys), physician_effect)
    department_df = cells.groupBy("department_key").agg(
        F.sum(surveys), any_value(department_effect)
    )
    return (
        physician_df.select(lit("physician"), "*")
        .union(department_df.select(lit("department"), "*"))
        .toDF("entity_kind", "entity_key", "surveys", "effect")
    )


def _cells(warehouse: Warehouse) -> DataFrame:
    """Count rated surveys and sum their points for each known physician and department pair."""
    overall_col = rating_column_name(warehouse.program.overall_question)
    return (
        survey_wide_table(warehouse.spark, warehouse)
        .dropna(subset=overall_col)
        .groupBy("physician_key", "department_key")
        .agg(
            row_count("surveys"),
            F.sum(rating_to_points(col(overall_col))).alias("points"),
        )
        .join(broadcast_if_small(warehouse["physicians"]), "physician_key", "left_semi")
        .join(
            broadcast_if_small(warehouse["departments"]), "department_key", "left_semi"
        )
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` to a residual norm of ``tolerance``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    while np.linalg.norm(residual) > tolerance:
        product = matvec(direction)
        prev_rho = residual @ (residual / diagonal)
        step_size = prev_rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / prev_rho * direction
        )
    return solution
