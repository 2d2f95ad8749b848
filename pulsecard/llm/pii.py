"""Finding and redacting personal data, with built-in functions only.

Generous patterns propose spans, which may overlap. Gradient-boosted trees score each from its
format and the words around it, and a threshold for each kind, calibrated on held-out examples,
selects the redactions. Well-formed emails, IPv4 addresses, card numbers and international phone
numbers are certain: they stay whatever the trees say. Applying a model is one scan with no shuffle.

The patterns use possessive quantifiers and start only where a run of their characters does, so that
no text makes them backtrack far or overflow the stack.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    count,
    count_if,
    desc,
    exists,
    expr,
    forall,
    inline,
    lead,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rlike,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pulsecard.functions.literals import typed_literal
from pulsecard.llm.expressions import words_pattern
from pulsecard.llm.rows import deterministic_sample, text_of
from pulsecard.llm.spans import (
    SpanGenerator,
    drop_nested_spans,
    find_candidate_spans,
    redact_spans,
)
from pulsecard.llm.trees import to_feature_vectors, score_spans, tree_sql
from pulsecard.sources.scratch import temporary_tables

MAX_TRAINING_ROWS = 200_000
TARGET_PRECISION = 0.95

# The kinds of personal data, each with the words that tend to stand near it.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach",
    "ip": "ip ipv4 ipv6 host address client server",
    "card": "card visa mastercard amex credit debit cvv expires",
    "phone": "phone tel telephone call mobile cell fax whatsapp",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer",
    "birthdate": "born birth birthday birthdate dob",
}
PII_TYPES = tuple(CONTEXT_KEYWORDS)

# Words that tend to stand near numbers that belong to things and not to people.
NON_PII_KEYWORDS = (
    "order invoice tracking serial ref isbn sku part version build ticket bytes"
)

_EMAIL_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_OBFUSCATED_AT = r"(?: at | ?[\[(]at[\])] ?)"
_OBFUSCATED_DOMAIN = r"[A-Za-z0-9-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[a-z]{2,}+)++"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        number = (F.ascii(digit) - ord("0")) * (1 + place % 2)
        return when(number > 9, number - 9).otherwise(number)

    terms = transform(split(reverse(_extract_digits(value)), ""), weighted)
    return aggregate(terms, lit(0), lambda total, term: (total + term) % 10) == 0


def _passes_mod_97(value: Column) -> Column:
    def append(remainder: Column, sign: Column) -> Column:
        number = conv(sign, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), append) == 1


def _is_ipv4(value: Column) -> Column:
    parts = split(value, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


GENERATORS = (
    SpanGenerator(
        "email",
        _EMAIL_START + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=lambda value: lit(True),
    ),
    SpanGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", needs="[0-9]", certain=_is_ipv4
    ),
    SpanGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", certain=_is_card),
    SpanGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", certain=_is_phone),
    SpanGenerator(
        "email",
        _EMAIL_START + _OBFUSCATED_AT + _OBFUSCATED_DOMAIN,
        needs=r"at[ \])] ?" + _OBFUSCATED_DOMAIN,
    ),
    SpanGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])",
        needs=":",
    ),
    SpanGenerator(
        "phone", r"(?<![\w+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+", needs="[0-9]"
    ),
    SpanGenerator(
        "ssn", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])", needs="[0-9]"
    ),
    SpanGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        needs="[0-9]",
    ),
    SpanGenerator(
        "birthdate",
        r"(?<![\w.])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}\b",
        needs="[0-9]",
    ),
)


@dataclass(frozen=True)
class PiiModel:
    """The boosted trees as SQL, and the least score at which a span of each kind is selected."""

    score_sql: str
    thresholds: Mapping[str, float]


def train(
    annotated: DataFrame,
    *,
    precision: float = TARGET_PRECISION,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 12,
    depth: int = 5,
) -> PiiModel:
    """Learn from rows of ``text`` and the ``spans`` (kind, start, end) of all its personal data.

    The trees are fitted on three quarters of the texts. On the rest, each kind gets the threshold
    that selects most true spans at the wanted ``precision``; a kind with no such threshold adds
    nothing to the certain spans. So does a model trained on no rows. Rows with null spans are left
    out, and at most ``max_rows`` candidates are used, chosen by hash.
    """
    candidates = annotated.where(col("spans").isNotNull()).select(
        "spans", xxhash64("text").alias("digest"), inline(_candidates("text"))
    )

    def holds_it(true: Column) -> Column:
        inside = (true["start"] <= col("start")) & (col("end") <= true["end"])
        return inside & (true["kind"] == col("kind"))

    labelled = candidates.withColumn("label", exists("spans", holds_it)).drop("spans")
    held_out = pmod("digest", lit(4)) == 0
    with temporary_tables(annotated.sparkSession, "pii") as keep:
        sample = keep(deterministic_sample(labelled.dropna(), max_rows))
        if sample.where(~held_out).isEmpty():
            return PiiModel("0D", {})
        booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.4, seed=0)
        fitted = booster.fit(to_feature_vectors(sample.where(~held_out)))
        terms = zip(fitted.treeWeights, map(tree_sql, fitted.trees), strict=True)
        margin = " + ".join(f"{weight}D * {tree}" for weight, tree in terms)
        score_sql = f"1D / (1D + exp(-2D * ({margin})))"
        return PiiModel(
            score_sql,
            _calibrate_thresholds(sample.where(held_out), score_sql, precision),
        )


def with_personal_data(
    docs: DataFrame,
    model: PiiModel,
    *,
    text: str = "text",
    output: str = "personal_data",
) -> DataFrame:
    """Add the array ``output`` of spans (kind, start, end, certain, score), in text order.

    A selected span that lies within another is left out unless it is certain; of equal spans, the
    earlier generator's stays. Null and empty texts have no spans, and texts of any length are
    searched whole. Every row is kept and judged by itself. A column named ``output`` is replaced,
    and an empty table gives an empty result.
    """
    thresholds = typed_literal(dict(model.thresholds), "map<string, double>")
    selected = F.filter(
        score_spans(output, model.score_sql),
        lambda span: span["certain"] | (span["score"] >= thresholds[span["kind"]]),
    )
    return docs.withColumn(output, _candidates(text)).withColumn(
        output, drop_nested_spans(selected)
    )


def redact_personal_data(
    docs: DataFrame, model: PiiModel, *, text: str = "text", length: str | None = None
) -> DataFrame:
    """The same rows and columns, with marks such as ``[EMAIL]`` in the text; null stays null.

    Args:
        length: A column of character counts to keep true.
    """
    return redact_spans(
        partial(with_personal_data, docs, model, text=text), text, length
    )


def _candidates(text: str) -> Column:
    return find_candidate_spans(text_of(text), GENERATORS, _build_features)


def _build_features(span: Column) -> list[Column]:
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )
    cues = {name: words_pattern(words) for name, words in CONTEXT_KEYWORDS.items()}
    own_cue = typed_literal(cues, "map<string, string>")[kind]
    other_cue = words_pattern(NON_PII_KEYWORDS)
    return [
        *(kind == name for name in PII_TYPES),
        span["certain"],
        F.length(value),
        F.length(_extract_digits(value)),
        F.length(regexp_extract(value, "^[0-9]*", 0)),
        *(
            regexp_count(value, lit(signs))
            for signs in ("[A-Za-z]", " ", "-", r"\.", r"[\[(]")
        ),
        value.rlike("^[0(+]"),
        (kind == "card") & _passes_luhn(value)
        | (kind == "iban") & _passes_mod_97(value),
        before.rlike(r"[0-9][ .-]?\z") | after.rlike("^[ .-]?[0-9]"),
        rlike(before, own_cue) | rlike(after, own_cue),
        before.rlike(other_cue),
        after.rlike(other_cue),
    ]


def _calibrate_thresholds(
    held_out: DataFrame, score_sql: str, precision: float
) -> dict[str, float]:
    """For each kind, halfway between the lowest true score that is precise enough and the next."""
    downwards = Window.partitionBy("kind").orderBy(desc("score"))
    cuts = (
        held_out.withColumn("span", struct("features"))
        .groupBy("kind", expr(score_sql).alias("score"))
        .agg(count_if("label").alias("true"), count("*").alias("all"))
        .withColumn(
            "precision", F.sum("true").over(downwards) / F.sum("all").over(downwards)
        )
        .withColumn("cut", (col("score") + lead("score", 1, 0.0).over(downwards)) / 2)
        .where((col("true") > 0) & (col("precision") >= precision))
    )
    return dict(cuts.groupBy("kind").agg(F.min("cut")).collect())
