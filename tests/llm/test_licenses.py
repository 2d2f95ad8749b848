"""Test license notice detection against a brute-force comparison of all blocks and templates."""

import random
import re
from itertools import pairwise

import pytest

from pulsecard.llm.__main__ import main
from pulsecard.llm.licenses import scan_licenses
from pulsecard.llm.queries import license_labels
from tests.llm.corpus import LONG_TEXT, WORDS, column, make_documents


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("share", [0.5, 0.7, 1.0])
def test_filters_keep_all_matching_blocks(spark, share):
    rng = random.Random(0)

    def random_text(length):
        return " ".join(rng.choices(WORDS[:6], [9, 5, 3, 2, 1, 1], k=length))

    templates = [(f"license {i}", random_text(2 + i % 9)) for i in range(18)]
    texts = [random_text(length) for length in range(80)]
    expected = []
    for bigrams in (list(pairwise(text.split())) for text in texts):
        notices = [
            (
                start,
                label,
                len(template_bigrams & set(bigrams[start : start + 20]))
                / len(template_bigrams),
            )
            for start in range(0, len(bigrams), 10)
            for label, template_bigrams in (
                (label, set(pairwise(template.split())))
                for label, template in templates
            )
        ]
        expected.append(sorted(notice for notice in notices if notice[2] >= share))
    options = {"templates": templates, "min_containment": share, "block_words": 20}
    actual = column(scan_licenses(make_documents(spark, texts), **options), "notices")
    assert [
        [tuple(notice.values()) for notice in notices] for notices in actual
    ] == expected


def test_labels_are_derived_from_phrases_and_notices(spark, tmp_path):
    expected = {
        None: (0, 0, None, None, "", "", 0),
        "cc": (1, 0, None, None, "", "", 0),
        "by cc by ÀLL rights reserved": (5, 0, None, None, "", "", 0),
        "CC_BY-NC; all\nRIGHTS reserved, cc by": (
            8,
            3,
            0,
            6,
            "cc-by,reserved",
            "cc-by,cc-by-nc,reserved",
            1,
        ),
        "Offered under the Apache License, Version 2.0": (
            8,
            0,
            None,
            None,
            "",
            "apache",
            6 / 7,
        ),
        f"{LONG_TEXT} GNU Lesser General Public License": (
            200_005,
            1,
            200_002,
            200_002,
            "gpl",
            "gpl,lgpl",
            1,
        ),
    }
    make_documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(license_labels(spark, tmp_path).collect())
    assert [row[1:] for row in rows] == list(expected.values())


def test_cli_saves_labels(spark, small, tmp_path):
    main(["license_labels", "--data", str(small), "--save", f"{tmp_path}/labels"])
    assert column(spark.read.parquet(f"{tmp_path}/labels"), "doc_id") == list(
        range(200)
    )


def test_edge_case_rows(odd_docs):
    expected = [len(tokenize(text)) for text in column(odd_docs, "text")]
    assert column(scan_licenses(odd_docs), "n_words") == expected


def test_empty_table_and_templates_without_tokens(spark, no_docs):
    assert scan_licenses(no_docs).isEmpty()
    for templates in ([], [("short", "free")]):
        result = scan_licenses(
            make_documents(spark, ["free text"]), templates=templates
        )
        assert column(result, "notices") == [[]]
