"""Dimension lookups that enrich answers with question, physician and location attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pulsecard.functions.labels import OTHER_SERVICE_LINE, UNKNOWN, resolve_service_line
from pulsecard.operators.joins import broadcast_if_small, prepare_and_broadcast_lookup

PHYSICIAN_LABELS = ("physician_name", "physician_dept", "physician_division")


def question_labels(question_attrs: DataFrame) -> DataFrame:
    """Return each question's domain and text, deduplicated across services."""
    return question_attrs.select("question_id", "domain", "question_text").distinct()


def get_question_domains(question_attrs: DataFrame) -> DataFrame:
    """Return the distinct non-null (``question_id``, ``domain``) pairs."""
    return question_attrs.select("question_id", "domain").dropna().distinct()


def join_question_labels(
    rows: DataFrame, questions: DataFrame, question_attrs: DataFrame
) -> DataFrame:
    """Filter to known questions and left join their labels, producing one row per label."""
    matched = rows.join(broadcast_if_small(questions), "question_id")
    return matched.join(
        prepare_and_broadcast_lookup(question_attrs, question_labels),
        "question_id",
        "left",
    )


def canonicalize_physician_keys(rows: DataFrame, physicians: DataFrame) -> DataFrame:
    """Map physicians with identical labels to one canonical ``physician_key``.

    Reports identify a physician by three labels. Comparing one integer key instead keeps those
    strings out of the shuffle. Unknown physicians, and those with all-null labels, get a null key.
    """
    canonical_key = F.min("physician_key").over(Window.partitionBy(*PHYSICIAN_LABELS))
    key_mapping = prepare_and_broadcast_lookup(
        physicians.dropna("all", subset=PHYSICIAN_LABELS),
        lambda lookup: lookup.select(
            "physician_key", canonical_key.alias("shared_key")
        ),
    )
    return (
        rows.join(key_mapping, "physician_key", "left")
        .drop("physician_key")
        .withColumnRenamed("shared_key", "physician_key")
    )


def with_physician(rows: DataFrame, physicians: DataFrame) -> DataFrame:
    """Replace ``physician_key`` with the physician's labels, keeping unmatched rows."""
    # Deduplicating on the key lets Spark eliminate the join in reports that use none of the labels.
    deduplicated = prepare_and_broadcast_lookup(
        physicians, lambda lookup: lookup.dropDuplicates(["physician_key"])
    )
    return rows.join(deduplicated, "physician_key", "left").drop("physician_key")


def with_place(
    rows: DataFrame, departments: DataFrame, locations: DataFrame, unit: str
) -> DataFrame:
    """Join the department on ``department_key``, then its location and service line.

    Both are left joins, so unmatched rows are kept. A location with conflicting labels produces one
    row per variant. ``department_id`` and ``department_name`` come from the location, so they are
    null when no location matches.
    """
    service_line = resolve_service_line(
        col("service_line"), col("operational_service"), unit
    )
    location_lookup = locations.select(
        "department_id",
        "department_name",
        "service_line_id",
        service_line.alias("service_line"),
    )
    location_lookup = prepare_and_broadcast_lookup(
        location_lookup, lambda lookup: lookup.distinct()
    )
    department_lookup = departments.withColumnRenamed(
        "department_id", "survey_department_id"
    )
    survey_dept_id = col("survey_department_id")
    return (
        rows.join(broadcast_if_small(department_lookup), "department_key", "left")
        .join(location_lookup, survey_dept_id == col("department_id"), "left")
        .withColumns(
            {
                "survey_department_id": coalesce(
                    survey_dept_id.cast("string"), lit(UNKNOWN)
                ),
                "service_line": coalesce("service_line", lit(OTHER_SERVICE_LINE)),
            }
        )
    )
