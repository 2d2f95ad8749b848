"""Document quality filtering by perplexity under a language model trained on trusted text.

Perplexity is not comparable across languages, so each language gets its own threshold, as in
Wenzek et al., "CCNet" (2020). Training documents have an unrepresentatively low perplexity, so they
are still scored but are excluded when computing the thresholds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, exp, log

from pulsecard.llm.kneser_ney import LanguageModel, compute_perplexity
from pulsecard.operators.joins import broadcast_if_small, join_null_safe
from pulsecard.sources.scratch import materialize

KEEP_FRACTION = 0.9

# Quantiles are exact over log-perplexity bins, each spanning 0.1% of perplexity.
_STEPS_PER_NAT = 1000


def select_trusted_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    label: str = "quality",
) -> DataFrame:
    """Return the documents labelled 1 in ``labels``. Null ids and null labels never match."""
    trusted_ids = labels.where(col(label).cast("int") == 1).select(doc_id)
    return docs.join(broadcast_if_small(trusted_ids), doc_id, "left_semi")


def score_quality(
    docs: DataFrame,
    model: LanguageModel,
    *,
    seen: DataFrame | None = None,
    kept_share: float = KEEP_FRACTION,
    doc_id: str = "doc_id",
    language: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, language, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``.

    The threshold is the ``kept_share`` quantile of perplexity over the language's unseen documents,
    and ties are kept. A null language forms its own group. Null and blank texts are never kept and
    do not affect thresholds. Texts are never truncated, and duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input returns an empty result.

    Args:
        seen: Ids of the documents the model was trained on. A language with no unseen documents has
            no threshold, and all of its documents that contain words are kept.
    """
    scored = compute_perplexity(docs.select(doc_id, language, text), model, text=text)
    scored = scored.withColumn("step", ceil(log("perplexity") * _STEPS_PER_NAT))
    has_words = col("n_tokens") > 1

    unseen = scored
    if seen is not None:
        unseen = scored.join(
            broadcast_if_small(seen.select(doc_id)), doc_id, "left_anti"
        )
    by_language = Window.partitionBy(language)
    cdf = F.sum("count").over(by_language.orderBy("step")) / F.sum("count").over(
        by_language
    )
    thresholds = (
        unseen.where(has_words)
        .groupBy(language, "step")
        .count()
        .withColumn("reached", cdf)
        .where(col("reached") >= kept_share)
        .groupBy(language)
        .agg(F.min("step").alias("limit"))
    )
    thresholds = broadcast_if_small(materialize(thresholds, "thresholds"))
    return join_null_safe(scored, thresholds, [language], "left").select(
        doc_id,
        language,
        "n_tokens",
        "perplexity",
        exp(col("limit") / _STEPS_PER_NAT).alias("threshold"),
        (has_words & (col("step") <= coalesce("limit", "step"))).alias("kept"),
    )
