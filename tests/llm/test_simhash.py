"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from pulsecard.llm import simhash
from pulsecard.llm.queries import simhash_groups
from pulsecard.llm.rows import read_table
from pulsecard.sources.schemas import create_inline_table
from tests.comparing import get_physical_plan
from tests.llm.corpus import column, make_documents, generate_text


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=2):
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize(
    ("bits", "radius"), [(64, 0), (64, 2), (64, 3), (11, 2), (5, 4)]
)
def test_masks_cover_all_differences_within_hamming_radius(bits, radius):
    masks = simhash.build_covering_masks(list(range(bits)), radius)
    assert all(masks)
    for differing_bits in combinations([1 << bit for bit in range(bits)], radius):
        assert not all(mask & sum(differing_bits) for mask in masks)


def test_groups_match_all_pairs_reference(spark, small):
    fingerprints = list(
        map(plain_fingerprint, column(read_table(spark, small, "documents"), "text"))
    )
    groups = reference_groups(fingerprints)
    component_ids = [min(map(fingerprints.index, groups[fp])) for fp in fingerprints]
    expected = [
        (i, f"{fp:016x}", component_ids[i], component_ids[i] == i)
        for i, fp in enumerate(fingerprints)
    ]
    assert sorted(map(tuple, simhash_groups(spark, small).collect())) == expected


def test_splitting_oversized_buckets_preserves_clusters(spark):
    rng = random.Random(0)
    base_fingerprint = -rng.getrandbits(62)
    variable_bits = rng.sample(range(63), 24)
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(variable_bits, 4))
        for _ in range(500)
    ]
    df = create_inline_table(spark, zip(fingerprints), {"fingerprint": "bigint"})
    expected = {
        fp: min(group)
        for fp, group in reference_groups(fingerprints).items()
        if len(group) > 1
    }
    assert dict(simhash.cluster_fingerprints(df, max_bucket=4).collect()) == expected


def test_fingerprints_match_reference_for_short_and_non_ascii_texts(spark):
    texts = [
        None,
        "",
        "One",
        "one\x0bTWO",
        "É é x y",
        "a b c d",
        generate_text(500, seed=0),
    ]
    df = make_documents(spark, texts).withColumn("print", simhash.fingerprint("text"))
    assert [fp % 2**64 for fp in column(df, "print")] == list(
        map(plain_fingerprint, texts)
    )


def test_handles_edge_case_rows(odd_docs):
    groups = simhash.find_near_duplicate_groups(odd_docs)
    assert column(groups, "component_id") == [1, 1, 1, 4, 4, 5, 5, 6, 7, 8, None]


def test_deduplication_does_not_shuffle_text(spark):
    docs = make_documents(spark, [generate_text(40, seed % 3) for seed in range(7)])
    deduplicated = simhash.drop_near_duplicates(docs)
    assert column(deduplicated, "doc_id") == [
        0,
        1,
        2,
    ] and "Exchange hashpartitioning" not in get_physical_plan(deduplicated)


def test_deduplication_shuffles_text_once_when_keys_exceed_broadcast_limit(
    odd_docs, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(simhash, "broadcast_if_small", lambda keys: keys)
    deduplicated = simhash.drop_near_duplicates(odd_docs)
    plan_above_scan = get_physical_plan(deduplicated).partition(
        "FileScan parquet [doc_id"
    )[0]
    assert plan_above_scan.count("Exchange") == 1
    assert column(deduplicated, "doc_id") == [1, 4, 5, 5, 6, 7, 8, None]


def test_handles_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
