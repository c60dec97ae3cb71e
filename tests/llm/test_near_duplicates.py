"""Test near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_matches_sql,
    count_rows,
    generate_words,
    table,
)
from yearbook.llm import minhash, near_duplicates, prefix_filter, queries, sql
from yearbook.llm.components import connected_components
from yearbook.llm.minhash import SimilarityConfig
from yearbook.plans.scratch import materialize


def shingles_of(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def meets_jaccard_threshold(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def components_by_brute_force(texts):
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if groups[left] is not groups[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(group))
        for doc_id, group in groups.items()
    }


def replace_random_words(words, num_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def make_similar_texts(count):
    """Generate texts by slightly mutating earlier ones, so many pairs fall on either side of the Jaccard threshold."""
    rng = random.Random(1)
    texts = [generate_words(120, "ancestor")]
    while len(texts) < count:
        texts.append(
            replace_random_words(
                rng.choice([texts[0], rng.choice(texts)]), rng.randint(1, 5), len(texts)
            )
        )
    return texts


def test_groups_match_brute_force_with_hot_buckets_and_threshold_pairs(spark):
    unique_words = [f"w{i}" for i in range(404)]
    passage = generate_words(60, "passage")
    texts = [
        *make_similar_texts(260),
        *(
            passage + generate_words(suffix_length, suffix_length)
            for suffix_length in range(1, 40)
        ),
        # Sharing 300 of 400 shingles meets the threshold exactly; 299 falls below it.
        *(unique_words, unique_words[:304], unique_words[101:]),
    ]
    texts = dict(
        zip(random.Random(2).sample(range(-500, 500), len(texts)), map(" ".join, texts))
    )
    result = near_duplicates.group_near_duplicates(
        table(spark, TEXTS_SCHEMA, texts.items())
    ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in result
    } == components_by_brute_force(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_doc = generate_words(200_000, "long")
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n\t")],
        *[
            (5, "Two Words"),
            (6, " two\nwords "),
            (7, "words two"),
            (8, "TWÖ words"),
            (9, "twö words"),
        ],
        *[
            (10, "said twice"),
            (10, "said twice"),
            (11, "said twice"),
            (12, "one version"),
            (12, "another version"),
        ],
        *[(None, "two words"), (None, "no name")],
        *[
            (13, " ".join(long_doc)),
            (14, " ".join(replace_random_words(long_doc, 500, 0))),
            (15, " ".join(long_doc[:100_000])),
        ],
    ]
    return table(
        spark,
        TEXTS_SCHEMA,
        rows,
        clashing=["version", "row", "component_id", "kept", "_place", "sketch"],
    )


def test_assigns_edge_case_rows_to_expected_groups(odd_documents):
    groups = count_rows(
        near_duplicates.group_near_duplicates(odd_documents),
        "doc_id",
        "component_id",
        "kept",
    )
    duplicate_of = {6: 5, 11: 10, 14: 13}
    expected = {
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of): 1
        for doc_id in range(1, 16)
    }
    assert groups == expected | {(None, None, True): 2}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    deduplicated_df = near_duplicates.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = {
        (doc_id, "extra"): 1 for doc_id in range(1, 16) if doc_id not in (6, 11, 14)
    }
    assert count_rows(deduplicated_df, "doc_id", "kept") == expected | {
        (None, "extra"): 2
    }


def test_deduplication_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(table(spark, TEXTS_SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        sql.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )


def test_shingle_set_sizes_match_reference():
    texts = [
        "",
        "a",
        "a b c d",
        "a b c d e",
        "a a a a a a a",
        "A b\x0bc\x0cd\re f",
        "a\xa0b c d e f",
        " ",
    ]
    sizes = minhash.shingle_sets(pa.array(texts), 5).value_lengths().to_pylist()
    assert (
        sizes == [len(shingles_of(text)) for text in texts] == [0, 1, 1, 1, 1, 2, 1, 0]
    )


def test_lsh_recall_at_threshold_respects_max_miss_rate():
    config = SimilarityConfig(max_miss=0.05)
    documents = [[f"p{pair_id}w{i}" for i in range(44)] for pair_id in range(3000)]
    sketches = [
        minhash.sketch(pa.array(" ".join(words[:end]) for words in documents), config)
        for end in (44, 34)
    ]
    full_hashes, prefix_hashes = (
        np.reshape(sketch.field("halves").to_pylist(), (len(documents), 2, -1))
        for sketch in sketches
    )
    assert (full_hashes == prefix_hashes).mean() == pytest.approx(0.75**3, abs=0.01)
    assert (full_hashes == prefix_hashes).any(axis=2).all(axis=1).mean() >= 0.95


def make_templated_texts(count, values):
    """Generate texts from a 200-word template with twelve slots, each with ``values`` possible values."""
    rng = random.Random(0)
    words = generate_words(200, "template")
    slots = range(10, 200, 16)
    return [
        " ".join(
            f"value{rng.randrange(values)}" if i in slots else word
            for i, word in enumerate(words)
        )
        for _ in range(count)
    ]


def make_labelled_sets(spark, texts, labels):
    shingle_sets = minhash.sets_with_bitmaps(pa.array(texts), 5).to_pylist()
    rows = [
        (doc_id, labels[doc_id], float(doc_id), *fields.values())
        for doc_id, fields in enumerate(shingle_sets)
    ]
    schema = f"doc_id BIGINT, label BIGINT, centrality DOUBLE, {minhash.SET_TYPE}"
    return materialize(table(spark, schema, rows), "sets")


@pytest.mark.parametrize(
    "pairs_per_entry", [16, 0.01], ids=["plain buckets", "divided buckets"]
)
def test_prefix_filter_finds_all_cross_group_matches_and_skips_same_group_pairs(
    spark, pairs_per_entry
):
    texts = [
        *map(" ".join, make_similar_texts(150)),
        *make_templated_texts(400, values=6),
    ]
    shingle_sets = list(map(shingles_of, texts))
    labels = [0 if doc_id % 3 else doc_id for doc_id in range(len(texts))]
    entries_df = prefix_filter.build_bucket_entries(
        make_labelled_sets(spark, texts, labels), 75, materialize, pairs_per_entry
    )
    candidates = {
        frozenset(pair)
        for pair in count_rows(
            prefix_filter.find_candidate_pairs(entries_df, 75), "doc_id", "other_id"
        )
    }
    cross_group_pairs = {
        frozenset(pair)
        for pair in combinations(range(len(shingle_sets)), 2)
        if labels[pair[0]] != labels[pair[1]]
    }
    matches = {
        pair
        for pair in cross_group_pairs
        if meets_jaccard_threshold(*(shingle_sets[doc_id] for doc_id in pair))
    }
    assert matches and matches <= candidates <= cross_group_pairs
    assert len(candidates) < len(cross_group_pairs) / 20
    assert entries_df.filter("bound > rest").isEmpty() == (pairs_per_entry == 16)


def test_bucket_splitting_limits_candidate_pairs_for_templated_texts(spark):
    count = 3000
    sets_df = make_labelled_sets(
        spark, make_templated_texts(count, values=20), range(count)
    )
    unsplit_df, split_df = (
        prefix_filter.build_bucket_entries(sets_df, 75, materialize, limit)
        for limit in (count, 2)
    )
    pair_counts = [
        sum(size**2 for size in count_rows(df, "key").values())
        for df in (unsplit_df, split_df)
    ]
    assert (
        pair_counts[1] < pair_counts[0] / 5
        and prefix_filter.find_candidate_pairs(split_df, 75).count() < count / 10
    )


def test_connected_components_converges_quickly_on_long_chains(spark):
    materialized_labels = []

    def materialize_spy(df, label):
        materialized_labels.append(label)
        return materialize(df, label)

    edges_df = spark.range(200).filter("id != 149").selectExpr("id", "id + 1")
    labels = dict(connected_components(edges_df, materialize_spy).collect())
    assert [
        len({labels[node] for node in nodes})
        for nodes in (range(150), range(150, 201), range(201))
    ] == [1, 1, 2]
    assert materialized_labels.count("names") <= 14


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(percent=0)
