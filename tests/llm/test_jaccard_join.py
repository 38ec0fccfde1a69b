"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from quarterbook.llm import jaccard_join
from quarterbook.llm.lsh_forest import LshForest
from quarterbook.storage import scratch, stash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_stored,
    documents,
    generate_text,
    make_document_rows,
    add_duplicate_and_null_ids,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan


def shingles(text):
    words = split_words(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def all_links(shingle_sets):
    for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                yield a, b, overlap / (len(left) + len(right) - overlap)


def brute_force(texts):
    """Return each text's index, the lowest index in its cluster, and its neighbour count."""
    neighbours, cluster_ids = defaultdict(set), {}
    for a, b, _ in all_links(dict(enumerate(map(shingles, texts)))):
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in range(len(texts)):
        queue = [start]
        for node in queue:
            if node not in cluster_ids:
                cluster_ids[node] = start
                queue += neighbours[node] - cluster_ids.keys()
    return [(n, cluster_ids[n], len(neighbours[n])) for n in range(len(texts))]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicates on both sides of the threshold, a dense cluster, a chain, duplicates and boilerplate."""
    rng = random.Random(15)
    originals = [generate_text(rng, 150) for _ in range(40)]
    cluster_base = generate_text(rng, 200)
    boilerplate = generate_text(rng, 90)
    chain_words = [f"w{n}" for n in range(500)]
    corpus = originals + [
        apply_random_edits(rng, text, rng.randrange(6)) for text in originals * 2
    ]
    corpus += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(300)
    ] + [cluster_base.upper()] * 250
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    corpus += [
        boilerplate + " " + generate_text(rng, rng.randrange(5, 40)) for _ in range(120)
    ]
    corpus += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c",
        "A  b\nc",
        "a b",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(corpus)
    return corpus


def test_clusters_and_link_counts_match_brute_force(spark, as_if_large, texts):
    clusters = jaccard_join.cluster_near_duplicates(
        documents(spark, make_document_rows(texts))
    )
    assert_same_rows(
        clusters,
        [(n, root, n_links, n == root) for n, root, n_links in brute_force(texts)],
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    base = " ".join(f"w{n}" for n in range(60))
    tiles = []
    original = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tiles.append(stash(original(*args))) or tiles[-1],
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{base} seen at ' || id AS text"
    )
    clusters = (
        jaccard_join.cluster_near_duplicates(docs)
        .groupBy("class_id", "n_links")
        .count()
    )
    assert_same_rows(clusters, [(0, 19_999, 20_000)])
    assert tiles[0].isEmpty()


def test_documents_colliding_in_multiple_trees_share_one_node(spark):
    rng = random.Random(17)
    originals = [generate_text(rng, 200) for _ in range(5)]
    docs = documents(
        spark, make_document_rows(originals + [f"{text} end" for text in originals])
    )
    distinct = jaccard_join._select_representatives(
        LshForest().sign(docs.selectExpr("doc_id AS key", "text"))
    )
    with scratch(spark) as scratch_space:
        candidates = jaccard_join._find_candidates(
            scratch_space.stash(distinct), LshForest(), scratch_space
        )
        assert_same_rows(
            candidates.selectExpr("key", "home", "size(nodes)"),
            [(n, n % 5, 1) for n in range(10)],
        )


def test_sparse_group_within_one_block_assigns_each_text_to_one_tile(
    spark, monkeypatch
):
    rng = random.Random(19)
    tiles = []
    original = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tiles.append(stash(original(*args))) or tiles[-1],
    )
    base = generate_text(rng, 200)
    texts = [
        apply_random_edits(rng, base, 8),
        base,
        *(apply_random_edits(rng, base, rng.randint(2, 6)) for _ in range(40)),
    ]
    clusters = jaccard_join.cluster_near_duplicates(
        documents(spark, make_document_rows(texts))
    )
    assert_same_rows(clusters.drop("is_first"), brute_force(texts))
    assert_same_rows(tiles[0].select("key"), [(n,) for n in range(len(texts))])


def test_counts_links_for_null_ids_duplicate_ids_and_blank_texts(spark):
    text = generate_text(random.Random(18), 100)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} end"),
        (3, None),
        (4, ""),
        (5, "alone"),
        (None, " "),
    ]
    clusters = jaccard_join.cluster_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    expected = [
        (1, 1, 2),
        (1, 1, 2),
        (2, 1, 2),
        (3, 4, 2),
        (4, 4, 2),
        (5, 6, 0),
        (None, 4, 2),
    ]
    assert_same_rows(clusters.drop("is_first"), expected)


def test_representative_pairs_have_exact_jaccard_similarity(spark, texts):
    first_ids = {shingles(text): n for n, text in reversed(list(enumerate(texts)))}
    expected = list(
        all_links(
            {
                n: grams
                for grams, n in sorted(first_ids.items(), key=lambda item: item[1])
            }
        )
    )
    assert_same_rows(
        jaccard_join.find_similar_pairs(documents(spark, make_document_rows(texts))),
        expected,
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster_with_duplicate_ids(spark):
    rng = random.Random(16)
    texts = [generate_text(rng, 100) for _ in range(3)]
    rows = add_duplicate_and_null_ids(
        make_document_rows([*texts, apply_random_edits(rng, texts[0], 1)])
    )
    rows += [
        {**rows[0], "text": "another text under a used id"},
        {**rows[0], "doc_id": None, "text": "no id"},
    ]
    expected = [as_stored(rows[n]) for n in (0, 1, 5, 7, 8, 9)]
    assert_same_rows(
        jaccard_join.drop_near_duplicates(documents(spark, rows)), expected
    )


def test_prefix_depth_decreases_until_expected_and_measured_recall_meet_target(spark):
    def create_probes_df(*depths):
        return spark.createDataFrame(
            [(depth,) for depth in depths], "probe_depth bigint"
        )

    assert [
        LshForest(target_recall=target).matched_depth(create_probes_df(8))
        for target in (0.9, 0.9999, 0.999999)
    ] == [8, 6, 4]
    assert LshForest().matched_depth(create_probes_df(8, 8, 3)) == 3
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2).matched_depth(create_probes_df(8))


def test_tries_are_range_partitioned_by_tree_then_label_and_key(spark):
    signatures = LshForest().sign(
        spark.range(3).selectExpr("id AS key", "'a b c' AS text")
    )
    partitioning = re.search(
        r"rangepartitioning\((.*?)\)", get_query_plan(LshForest().nodes(signatures, 6))
    )[1]
    assert re.findall(r"(\w+)#", partitioning) == ["tree", "label", "key"]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).collect() == []
