import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from pricetrail.llm import components, queries
from pricetrail.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    simhash,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    reference_connected_components,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


def plain_fingerprint(text, width=3):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_duplicate_groups(ids, fingerprints, max_distance=2):
    edges = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(ids, edges)


def signed(value):
    return value - (value >> 63 << 64)


def test_query_matches_brute_force_reference(spark, sample_tables):
    ids, texts = zip(
        *read_sample_rows(sample_tables, "documents", "doc_id", "text"), strict=True
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(
            ids,
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            reference_duplicate_groups(ids, fingerprints),
            strict=True,
        )
    )
    assert_same_rows(
        collect_rows(queries.simhash_duplicates(spark, sample_tables)), expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = make_documents_df(
        spark, [(1, "Two  WORDS"), (2, "one\ttwo É")]
    ).withColumn("print", simhash(col("text")))
    hashes = spark.sql("SELECT xxhash64('two words'), xxhash64('one two É')").first()
    assert dict(collect_rows(fingerprints_df, "doc_id", "print")) == {
        1: hashes[0],
        2: hashes[1],
    }


def test_handles_edge_cases_and_empty_input(spark):
    ids = [row[0] for row in EDGE_CASE_ROWS]
    fingerprints = [plain_fingerprint(row[1]) for row in EDGE_CASE_ROWS]
    expected = list(
        zip(
            ids,
            map(signed, fingerprints),
            reference_duplicate_groups(ids, fingerprints),
            strict=True,
        )
    )
    assert_same_rows(
        collect_rows(simhash_groups(make_documents_df(spark, EDGE_CASE_ROWS))), expected
    )
    assert collect_rows(simhash_groups(make_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 1), (2, 1024), (2, 4), (3, 30)]
)
def test_preserves_edges_across_split_buckets_and_tasks(
    spark, monkeypatch, distance, bucket_limit
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
    rng, fingerprints = random.Random(distance), []
    for flippable_bits in (range(64), range(12), range(50, 64)):
        base_fingerprint = rng.getrandbits(64)
        fingerprints += [
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
            for _ in range(120)
        ]
    for _ in range(60):
        fingerprints.append(
            fingerprints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    ids = rng.sample(range(10_000), len(fingerprints))
    fingerprints_df = make_df(
        spark,
        "id long, fingerprint long",
        list(zip(ids, map(signed, fingerprints), strict=True)),
    )
    actual = collect_rows(
        group_fingerprints(fingerprints_df, distance, bucket_limit),
        "id",
        "component_id",
    )
    assert_same_rows(
        actual,
        list(
            zip(
                ids,
                reference_duplicate_groups(ids, fingerprints, distance),
                strict=True,
            )
        ),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (3, text),
        (2, text.upper()),
        (4, text + " more"),
        (None, text),
        (2, generate_text(2, 50)),
        *EDGE_CASE_ROWS,
    ]
    input_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    duplicate_rows = {
        (3, text),
        (4, text + " more"),
        (None, text),
        (9002, ""),
        (9003, " \n\t "),
    }
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        list(set(rows) - duplicate_rows),
    )
