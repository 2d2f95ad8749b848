"""Test secret detection and redaction. All credentials are fake and grant no access."""

import random
import string
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import avg, lit, regexp_count, size

from pulsecard.llm import secret_scan, starter_examples
from pulsecard.llm.queries import secret_findings
from pulsecard.llm.rows import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    column,
    make_documents,
    make_documents_from_rows,
)

HEX_TOKEN = "9f3c1e7ab24d58e06c9b7d31f4a8e25b"
FAKE_AWS_KEY = "AKIA" + "Q7WZ3LMN5RTV2XKB"


@pytest.fixture(scope="module")
def findings(spark):
    return starter_examples.generate_secret_examples(spark, copies=250)


@pytest.fixture(scope="module")
def model(findings):
    return secret_scan.train(findings.where("crc32(text) % 5 != 0"))


def test_classifies_held_out_findings_accurately(findings, model):
    detected = secret_scan.with_secrets(
        findings.where("crc32(text) % 5 = 0"), model, path="path"
    )
    detection_rate = avg((size("secrets") > 0).cast("int"))
    rates_by_label = dict(detected.groupBy("is_secret").agg(detection_rate).collect())
    assert rates_by_label[True] > 0.97 and rates_by_label[False] < 0.05


def test_redacts_secrets_but_not_hashes_or_placeholders(spark, model):
    cases = {
        f'😀 token = "{HEX_TOKEN}" and {FAKE_AWS_KEY}.': '😀 token = "[SECRET]" and [API_KEY].',
        f"﻿password={HEX_TOKEN[:18]}": "﻿password=[SECRET]",
        "mysql://shop:Zk8qLw3vTb1x@db.example.com": "mysql://shop:[PASSWORD]@db.example.com",
        f"{LONG_TEXT} {FAKE_AWS_KEY}": f"{LONG_TEXT} [API_KEY]",
    }
    benign_texts = [
        f"fixed in commit {HEX_TOKEN}",
        "password = your_password_here",
        "api_key: ${API_KEY}",
    ]
    docs = make_documents(spark, [*cases, *benign_texts])
    redacted = sorted(
        secret_scan.redact_secrets(docs, model, length="n_chars").collect()
    )
    assert [row.text for row in redacted] == [*cases.values(), *benign_texts]
    assert all(row.n_chars == len(row.text) for row in redacted)


def test_redacts_entire_secret_regardless_of_special_characters_or_format(spark, model):
    key_line = "MIIEvQIBADANBgkqhkiG9w0BAQEFAASCBKcwggSjAgEAAoIBAQC7VJTUt9Us8cKj"
    format_boundary = "-----{} PRIVATE KEY{}-----".format
    pem_headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,1A2B3C4D5E6F7081"
    secrets_by_template = {
        'password = "{}"': [
            "Zk8qLw3v(Tb1xQ9rm",
            "Zk8;qLw3vTb1xQ9rm",
            'Zk8q, Lw3\\"vT<b1x]',
        ],
        "'password' => '{}'": ["Zk8qLw3vTb1x"],
        "<password>{}</password>": ["Zk8qLw3vTb1x"],
        "login --password {} --verbose": ["Zk8qLw3vTb1x"],
        "my password is {}.": ["Zk8qLw3vTb1x"],
        "Server=db;Password={};Pool=5": ["Zk8qLw3v(Tb1xQ9rm"],
    }
    cases = {
        template.format(secret): template.format("[SECRET]")
        for template in secrets_by_template
        for secret in secrets_by_template[template]
    }
    for kind, suffix, headers in (
        ("RSA", "", pem_headers),
        ("PGP", " BLOCK", "Version: 2.1-beta"),
    ):
        parts = (
            format_boundary(f"BEGIN {kind}", suffix),
            headers,
            "",
            key_line,
            key_line[::-1],
            format_boundary(f"END {kind}", suffix),
        )
        cases["Key:\n" + "\n".join(parts) + "\nBye"] = "Key:\n[PRIVATE_KEY]\nBye"
    for benign_text in (
        "primary key: customer_id2",
        "the password is incorrect",
        "a token is needed",
    ):
        cases[benign_text] = benign_text
    redacted = secret_scan.redact_secrets(make_documents(spark, list(cases)), model)
    assert column(redacted, "text") == list(cases.values())


def test_generalizes_to_unseen_formats(spark, model):
    rng = random.Random(0)

    def generate_token():
        alphabet = string.ascii_letters + string.digits
        return "".join(rng.choices(alphabet, k=rng.randint(14, 44)))

    secret_templates = [
        *(
            "X-Api-Key: {}",
            "spring.datasource.password={}",
            "//registry.example/:_authToken={}",
        ),
        *(
            '<add key="db" password="{}"/>',
            "ENV SMTP_PASSWD={}",
            "$secret = '{}';",
            "--token {}",
        ),
        *(
            "<apiKey>{}</apiKey>",
            "aws_secret_access_key = {}",
            "redis://:{}@cache:6379",
        ),
    ]
    benign_templates = [
        *(
            "integrity sha512-{}",
            "trace_id: {}",
            "image@sha256:{}",
            "https://example.org/v/{}",
        ),
        *("password: str", "token = lexer.next_token()", "secret: see the vault"),
        *(
            "key: description",
            "The secret is patience.",
            'label = "Forgot your password?"',
        ),
    ]
    texts = [
        template.format(generate_token())
        for template in (*secret_templates, *benign_templates)
        for _ in range(10)
    ]
    detected = column(
        secret_scan.with_secrets(make_documents(spark, texts), model), "secrets"
    )
    true_positives = sum(map(bool, detected[:100]))
    false_positives = sum(map(bool, detected[100:]))
    print(
        f"recall {true_positives / 100:.2f}, precision {true_positives / (true_positives + false_positives):.2f}"
    )
    assert (
        true_positives >= 90
        and true_positives / (true_positives + false_positives) >= 0.85
    )


def test_candidates_and_features_match_reference(spark):
    values = ["Ab1-x_9ZZ", "passworddata77", "éé✓aaBB", HEX_TOKEN]
    texts = [f"😀 Name: '{value}' end" for value in values]
    dictionary = ["pass", "password", "data"]
    candidates = secret_scan._candidates("text", None, dictionary).alias("found")
    candidates_per_doc = column(
        make_documents(spark, texts).select("doc_id", candidates), "found"
    )

    def classify_char(char):
        alphabets = string.ascii_lowercase, string.ascii_uppercase, string.digits
        return [char in alphabet for alphabet in alphabets]

    for value, (candidate, *others) in zip(values, candidates_per_doc, strict=True):
        lowered, length = value.lower(), len(value)
        counts = [
            len(list(groupby(value, classify_char))),
            sum(left == right for left, right in pairwise(value)),
            sum(
                any("".join(bigram) in word for word in dictionary)
                for bigram in pairwise(lowered)
            ),
            sum(map(str.isdigit, value)),
            length - len(lowered.replace("password", "").replace("data", "")),
            sum(char in string.ascii_lowercase + "_. " for char in value),
        ]
        ratios = [count / length for count in counts]
        expected = [0, 0, 0, 1, 0, length, len(set(value)), *ratios, 0, 0, 0, 0, 0, 0]
        assert (candidate["start"], candidate["end"]) == (9, 9 + length)
        assert candidate["features"] == pytest.approx(expected)
        assert [other["kind"] for other in others] == ["token"] * (length >= 20)


def test_builds_dictionary_from_corpus(spark):
    docs = make_documents(
        spark, ["zebra zebra zebra ox", "yak Newt", "yak emu", "emu yak", None]
    )
    assert set(secret_scan.common_words(docs, 2)) - set(
        secret_scan.BASE_DICTIONARY
    ) == {"yak", "emu"}


def test_path_distinguishes_test_files_from_config_files(spark, model):
    paths = ["deploy/settings.yaml", "tests/test_login.py"]
    docs = make_documents_from_rows(
        spark, [(i, "password=Wnorth41!", "en", path) for i, path in enumerate(paths)]
    )
    detected = secret_scan.with_secrets(docs, model, path="source")
    assert list(map(len, column(detected, "secrets"))) == [1, 0]


def test_finding_counts_match_credentials_in_sample_documents(spark, medium):
    detected = secret_findings(spark, medium).join(
        read_table(spark, medium, "documents"), "doc_id"
    )
    expected_count = regexp_count(
        "text", lit('(?i:password=|token = ")|AKIA[A-Z0-9]{16}')
    )
    counts = detected.select(size("secrets"), expected_count).collect()
    assert any(expected for _, expected in counts) and all(
        actual == expected for actual, expected in counts
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    detected = secret_scan.with_secrets(odd_docs, model, path="source", output="spans")
    assert detected.columns == odd_docs.columns and column(detected, "spans") == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert secret_scan.with_secrets(no_docs, model).isEmpty()


def test_model_trained_on_empty_input_redacts_all_candidates(spark, findings):
    untrained = secret_scan.train(findings.limit(0))
    redacted = secret_scan.redact_secrets(
        make_documents(spark, [f"commit {HEX_TOKEN}", None]), untrained
    )
    assert column(redacted, "text") == ["commit [TOKEN]", None]
