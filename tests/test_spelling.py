"""Tests for the similarity join and the operators built on it. All misspellings are synthetic."""

import random
from itertools import combinations

import pytest

from tests.support.brute_force import find_connected_components, similar
from tests.support.frames import get_query_plan, table, to_sorted_tuples
from visitprep.operators import long_texts, similar_texts
from visitprep.operators.similar_texts import similar_pairs, similarity_links
from visitprep.operators.spelling import cluster_spellings, repair_with_dictionary
from visitprep.runtime.limits import HOT_BUCKET_THRESHOLD
from visitprep.runtime.scratch import measure


def generate_spelling_variants(
    seed: int, lengths: list[int], n_variants: int
) -> list[str]:
    """Generate variants of random texts, a few edits apart, so that pairs fall on both sides of any threshold."""
    rng = random.Random(seed)
    alphabet = "abcdeı🦴 "
    texts = set()
    for length in lengths:
        original = rng.choices(alphabet, k=length)
        for _ in range(n_variants):
            chars = list(original)
            for _ in range(rng.randint(0, 1 + length // 4)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            texts.add("".join(chars))
    return sorted(texts - {""})


def create_texts_df(spark, texts):
    return table(
        spark,
        "scope int, id bigint, text string",
        [(0, *entry) for entry in enumerate(texts)],
    )


@pytest.mark.parametrize("threshold", [40, 70, 85, 100])
def test_similarity_join_matches_brute_force(any_spark, threshold):
    texts = generate_spelling_variants(
        threshold, [1, 2, 3, 4, 6, 7, 8, 9, 10, 13, 14, 15, 20], 50
    ) + generate_spelling_variants(0, [70], 6)
    words, terms = sorted(texts), sorted(texts[::2])
    pairs_df = similar_pairs(
        create_texts_df(any_spark, words), create_texts_df(any_spark, terms), threshold
    )
    expected = [
        (word, term)
        for word in words
        for term in terms
        if similar(word, term, threshold)
    ]
    assert to_sorted_tuples(pairs_df.select("text", "other_text")) == expected
    assert "Cartesian" not in get_query_plan(
        pairs_df
    ) and "NestedLoop" not in get_query_plan(pairs_df)


@pytest.mark.parametrize("threshold", [75, 85, 92])
@pytest.mark.parametrize("crowded_from", [0, 1000], ids=["in_passes", "at_once"])
def test_similarity_links_match_brute_force_components(spark, crowded_from, threshold):
    session = spark.newSession()
    session.conf.set(HOT_BUCKET_THRESHOLD.setting, crowded_from)
    texts = generate_spelling_variants(threshold, [3, 5, 7, 8, 9, 10, 19, 20, 21], 60)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if similar(texts[a], texts[b], threshold)
    ]
    assert find_connected_components(
        similarity_links(create_texts_df(session, texts), threshold).collect()
    ) == find_connected_components(pairs)


def test_large_near_duplicate_cluster_is_connected_with_few_pairs(spark, monkeypatch):
    pair_counts = []

    def verify_and_count(candidates_df, threshold, verify=similar_texts._verified):
        pairs = measure(verify(candidates_df, threshold))
        pair_counts.append(pairs.n_rows)
        return pairs.frame

    monkeypatch.setattr(similar_texts, "_verified", verify_and_count)
    # About one pair in six is similar, which is tens of millions of pairs in total.
    near_duplicates_df = spark.range(20_000).selectExpr(
        "0 AS scope", "id", "'disk bozuklugu, ' || (100000 + 37 * id) AS text"
    )
    assert find_connected_components(
        similarity_links(near_duplicates_df.checkpoint(), 85).collect()
    ) == {frozenset(range(20_000))}
    assert sum(pair_counts) < 50 * 20_000


def test_long_labels_are_compared_without_truncation(spark):
    prefix = "".join(random.Random(5).choices("abcdefgh ", k=3000))
    labels = [
        ("c", prefix + "x" * 1000, 2),
        ("c", prefix + "y" * 1000, 1),
        ("c", "z" * 300 + prefix + "x" * 900, 1),
    ]
    clusters_df = cluster_spellings(
        table(spark, "column_name string, label string, n int", labels), "n"
    )
    assert [
        (len(row.label), row.label[-1], row.group_size)
        for row in sorted(clusters_df.collect())
    ] == [
        (4000, "x", 2),
        (4000, "y", 1),
        (4200, "x", 2),
    ]


def test_candidate_filter_prunes_most_unrelated_long_labels():
    rng = random.Random(6)
    syllables = [
        consonant + vowel for consonant in "bdgklmnrstyz" for vowel in "aeıiou"
    ]
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(400)]
    labels = [" ".join(rng.choices(words, k=30)) for _ in range(2000)]
    assert (
        sum(map(len, long_texts.find_candidates(labels, labels, 85))) < 0.01 * 2000**2
    )


def test_long_text_links_across_blocks_match_brute_force_components(
    any_spark, monkeypatch
):
    monkeypatch.setattr(long_texts, "BLOCK_LETTERS", 700)
    texts = generate_spelling_variants(3, [42, 46, 48, 52, 64, 90, 130], 14) + [
        "a" * 200,
        "a" * 150,
        "a" * 112,
        "a" * 80,
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if similar(texts[a], texts[b], 85)
    ]
    assert find_connected_components(
        similarity_links(create_texts_df(any_spark, texts), 85).collect()
    ) == find_connected_components(pairs)


def test_clusters_are_transitive_and_scoped_by_column(any_spark):
    labels = [
        ("a", "polen", 1),
        ("a", "polenn", 2),
        ("a", "pollenn", 2),
        ("a", "toz", 9),
        ("b", "polen", 7),
    ]
    assert not similar("polen", "pollenn", 85)
    clusters_df = cluster_spellings(
        table(any_spark, "column_name string, label string, n int", labels), "n"
    )
    assert [row[3:] for row in to_sorted_tuples(clusters_df)] == [
        *[("polenn", 3)] * 3,
        ("toz", 1),
        ("polen", 1),
    ]


def test_dictionary_repair_preserves_label_boundaries_and_prefers_lowest_term_id(
    any_spark,
):
    terms_df = table(
        any_spark,
        "term_id int, term string",
        [(2, "lumbago"), (1, "lumbagoo"), (3, "ağrısı"), (0, "DİZ")],
    )
    df = table(
        any_spark,
        "line int, cell string",
        enumerate([" Lumbago\tAğrsı, ,diz,diz ", "lumbagoo", " , ", None]),
    )
    assert to_sorted_tuples(repair_with_dictionary(df, "cell", terms_df, "line")) == [
        (0, "lumbagoo ağrısı,diz,diz", 2),
        (1, "lumbagoo", 0),
        (2, "", 0),
        (3, None, 0),
    ]
