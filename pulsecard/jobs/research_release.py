"""Release ratings to external analysts with tokenized IDs and k-anonymous quasi-identifiers."""

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    least,
    lit,
    lower,
    sha2,
    unhex,
    when,
    year,
)

from pulsecard.functions.answers import parse_integer
from pulsecard.operators.joins import broadcast_if_small, join_null_safe
from pulsecard.operators.segments import max_age_text
from pulsecard.operators.tallies import row_count, sums
from pulsecard.plans.surveys import rating_columns, survey_wide_table
from pulsecard.sources.published import PublishedTable, publish
from pulsecard.sources.scratch import resolve_output_folder, temporary_tables
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

RELEASE_TABLE = "research_release"
REPORT_TABLE = "research_release_report"

# For demo runs only: this secret is public, so anyone can recompute its tokens.
DEMO_SECRET = "release"

QUASI_IDENTIFIERS = ("department_key", "received_year", "sex", "age_band")
SUPPRESSION_ORDER = ("department_key", "sex", "age_band")

_MAX_AGE_BAND = 90
_HASH_BLOCK_BYTES = 64


def survey_research_release(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Run :func:`release_for_research` with the public demo secret. Never distribute the output."""
    return release_for_research(spark, source, secret=DEMO_SECRET)


def release_for_research(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    secret: str,
    smallest_group: int = 11,
    output: str | None = None,
) -> DataFrame:
    """Publish each survey's ratings with a tokenized ID and k-anonymous quasi-identifiers.

    For groups below ``smallest_group``, department is suppressed first, then sex, then age band.
    Surveys whose group is still too small are withheld. The ``research_release_report`` table
    counts the surveys at each ``mask_level``, where null means withheld.

    Args:
        secret: The HMAC key for the tokens. Do not share it with the analysts. It appears in this
            run's query plans but is not written to any table.
    """
    if not secret:
        raise ValueError("the tokens need a secret")
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output)
    mask_level = col("mask_level")
    release = PublishedTable(folder / RELEASE_TABLE)
    masked_columns = {
        name: when(mask_level <= level, col(name))
        for level, name in enumerate(SUPPRESSION_ORDER)
    }
    with temporary_tables(spark, "release") as materialize:
        surveys = materialize(_select_quasi_identifiers(warehouse))
        groups = surveys.groupBy(*QUASI_IDENTIFIERS).agg(row_count("surveys"))
        groups = groups.withColumn("mask_level", lit(None).cast("int"))
        for level in range(len(SUPPRESSION_ORDER) + 1):
            groups = _assign_suppression_level(
                materialize(groups), level, smallest_group
            )
        groups = materialize(groups)
        release_df = (
            join_null_safe(surveys, broadcast_if_small(groups), QUASI_IDENTIFIERS)
            .where(mask_level.isNotNull())
            .withColumns(masked_columns)
            .select(
                hmac_sha256(col("survey_id"), secret).alias("survey_token"),
                *QUASI_IDENTIFIERS,
                mask_level,
                *rating_columns(warehouse.program.rating_questions),
            )
        )
        staged_output = release.write(release_df.orderBy("survey_token"))
        schema = dict(release_df.dtypes)
        group_sizes = (
            release.open(staged_output, schema).groupBy(*QUASI_IDENTIFIERS).count()
        )
        if not group_sizes.where(col("count") < smallest_group).isEmpty():
            raise RuntimeError(
                f"a group of fewer than {smallest_group} surveys would be released"
            )
        publish(groups.groupBy(mask_level).agg(*sums("surveys")), folder / REPORT_TABLE)
    release.commit(staged_output, schema)
    return release.read()


def hmac_sha256(value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of a value cast to string."""
    key = secret.encode()
    if len(key) > _HASH_BLOCK_BYTES:
        key = sha256(key).digest()

    def hash_with_pad(message: Column, pad: int) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_HASH_BLOCK_BYTES, b"\0"))
        return unhex(sha2(concat(lit(padded_key), message), 256))

    return lower(
        F.hex(reduce(hash_with_pad, (0x36, 0x5C), value.cast("string").cast("binary")))
    )


def _select_quasi_identifiers(warehouse: Warehouse) -> DataFrame:
    reported_age = when(
        col("question_id") == warehouse.program.age_question, col("value")
    )
    respondents = (
        warehouse["responses"]
        .groupBy("survey_id", reported_age.alias("stated"))
        .agg(F.max("patient_key").alias("patient_key"))
        .groupBy("survey_id")
        .agg(
            F.max("patient_key").alias("patient_key"),
            max_age_text("stated").alias("age"),
        )
    )
    age = parse_integer(col("age"))
    surveys = survey_wide_table(warehouse.spark, warehouse).join(
        respondents, "survey_id"
    )
    return surveys.join(warehouse["patients"], "patient_key", "left").select(
        "survey_id",
        "department_key",
        year("received_date").alias("received_year"),
        "sex",
        when(age >= 0, least(age - age % 10, lit(_MAX_AGE_BAND))).alias("age_band"),
        *rating_columns(warehouse.program.rating_questions),
    )


def _assign_suppression_level(
    groups: DataFrame, level: int, smallest_group: int
) -> DataFrame:
    """Assign ``level`` to unassigned groups that reach the minimum size when merged at it."""
    unmasked_columns = [
        name for name in QUASI_IDENTIFIERS if name not in SUPPRESSION_ORDER[:level]
    ]
    merged_groups = (
        groups.where(col("mask_level").isNull())
        .groupBy(*unmasked_columns)
        .agg(when(F.sum("surveys") >= smallest_group, level).alias("reached"))
    )
    joined_df = join_null_safe(groups, merged_groups, unmasked_columns, "left")
    return joined_df.withColumn("mask_level", coalesce("mask_level", "reached")).drop(
        "reached"
    )
