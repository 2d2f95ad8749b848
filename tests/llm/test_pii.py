"""Test PII detection against reference regular expressions. All personal data is synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from pulsecard.llm import pii, starter_examples
from pulsecard.llm.queries import personal_data_spans
from tests.comparing import get_physical_plan
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, column, make_documents


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return starter_examples.generate_pii_examples(spark, copies=150)


@pytest.fixture(scope="module")
def model(examples):
    return pii.train(examples.where("crc32(text) % 5 != 0"))


def test_high_confidence_spans_match_reference_patterns(
    spark, model, tmp_path, monkeypatch
):
    fragments = "a@b.c x_ @ . - + 😀 é 0 7 256 1.2 0001.2.3.4 +1 (555) 4111111111111111 4111-1111"
    rng = random.Random(0)
    texts = [
        None,
        *(
            "".join(rng.choices([*fragments.split(), " ", "\n"], k=40))
            for _ in range(400)
        ),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(pii, "train", lambda examples: model)
    result = personal_data_spans(spark, tmp_path)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    for row in result.collect():
        spans = find_high_confidence_spans(texts[row.doc_id])
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans)
            for kind in HIGH_CONFIDENCE_RULES
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_reaches_calibrated_precision_on_held_out_examples(examples, model):
    detected = pii.with_personal_data(examples.where("crc32(text) % 5 = 0"), model)
    confusion_matrix = detected.groupBy(
        size("spans") > 0, size("personal_data") > 0
    ).count()
    counts = {
        (actual, predicted): count
        for actual, predicted, count in confusion_matrix.collect()
    }
    true_positives = counts[True, True]
    assert (
        counts.get((False, True), 0) < 0.07 * true_positives
        and counts.get((True, False), 0) < 0.07 * true_positives
    )


def test_redaction_depends_on_context(spark, model):
    cases = {
        "😀 Mail jo@example.com or +1 (202) 555-0143.": "😀 Mail [EMAIL] or [PHONE].",
        "Please call 2025550143 today": "Please call [PHONE] today",
        "Your order 2025550143 has left": "Your order 2025550143 has left",
        "jo [at] example [dot] com, born 1980-02-11": "[EMAIL], born [BIRTHDATE]",
        "It was updated 1980-02-11 at 10:25:31": "It was updated 1980-02-11 at 10:25:31",
        f"{LONG_TEXT} 192.0.2.1": f"{LONG_TEXT} [IP]",
        None: None,
    }
    redacted = pii.redact_personal_data(make_documents(spark, list(cases)), model)
    assert column(redacted, "text") == list(cases.values())


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark, model):
    texts = [
        "1" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + "@",
        "a@" + "b." * 50_000,
        "a@b.c " * 5000,
    ]
    detected = pii.with_personal_data(make_documents(spark, texts), model)
    high_confidence_count = size(
        F.filter("personal_data", lambda span: span["certain"])
    )
    assert column(detected.withColumn("certain", high_confidence_count), "certain") == [
        0,
        0,
        0,
        1,
        5000,
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    detected = pii.with_personal_data(odd_docs, model, output="spans")
    assert detected.columns == odd_docs.columns and column(detected, "spans") == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert pii.redact_personal_data(no_docs, model).isEmpty()


def test_model_trained_on_empty_input_redacts_only_high_confidence_spans(
    spark, examples
):
    docs = make_documents(spark, ["call 2025550143 or jo@example.com"])
    redacted = pii.redact_personal_data(docs, pii.train(examples.limit(0)))
    assert column(redacted, "text") == ["call 2025550143 or [EMAIL]"]
