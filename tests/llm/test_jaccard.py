import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskframe.errors import InputError
from riskframe.llm import queries
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.shingles import Tile, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_tokenize,
    random_words,
    read_parquet_rows,
    table,
)
from tests.support import assert_same_rows


def brute_force_clusters(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingles = []
    for words in (reference_tokenize(text) for _, text in rows):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for index in merged:
                clusters[index] = merged
    return [
        (
            doc_id,
            len(doc_shingles),
            min({rows[index][0] for index in cluster} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, cluster in zip(rows, shingles, clusters)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def make_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate near-threshold clusters, a chain of edits, shared passages and very short texts."""
    rng = random.Random(seed)
    base, revision, passage = (
        random_words(rng, 120),
        random_words(rng, 150),
        random_words(rng, 60),
    )
    texts = [apply_random_edits(rng, base, rng.randrange(1, 8)) for _ in range(150)]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(1, 40)) + passage for _ in range(60)]
    texts += [random_words(rng, rng.randrange(1, 9), vocabulary=3) for _ in range(60)]
    for length in range(10, 400, 13):
        original = random_words(rng, length)
        texts += [
            original,
            apply_random_edits(rng, original, length // 30),
            original[: length * 6 // 7],
        ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_components_match_brute_force(spark):
    texts = [
        *make_near_duplicate_corpus(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "words two",
        "ä ö",
        "Ä Ö",
    ]
    result_df = JaccardJoin(width=4, threshold=0.85).components(
        make_documents_df(spark, texts)
    )
    assert_same_rows(result_df, brute_force_clusters(list(enumerate(texts)), 4, 85))


def test_components_are_exact_with_small_tiles_skew_and_undersized_sketch(
    spark, as_if_large
):
    texts = make_near_duplicate_corpus(2)
    texts += texts[:1] * 200
    join = JaccardJoin(sketch_bits=8, block_bytes=30_000)
    result_df = join.components(make_documents_df(spark, texts))
    assert_same_rows(result_df, brute_force_clusters(list(enumerate(texts)), 5, 80))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    at_threshold = [f"a{n}" for n in range(100)]
    below_threshold = [f"b{n}" for n in range(100)]
    prefix = [f"c{n}" for n in range(300_000)]
    suffix = [f"d{n}" for n in range(100_000)]
    texts = [
        at_threshold,
        at_threshold[:85],
        below_threshold,
        below_threshold[:84],
        prefix,
        prefix + suffix,
        prefix[9:] + suffix,
    ]
    result_df = JaccardJoin(width=1, threshold=0.85).components(
        make_documents_df(spark, map(" ".join, texts))
    )
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_deduplicate_keeps_one_row_per_cluster_regardless_of_ids_and_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (2, "other"),
        (None, "alone"),
    ]
    rows += [(7, None), (8, None), (9, "")]
    conflicting_cols = {
        name: lit(name) for name in ("node", "copy", "identity", "row", "_key")
    }
    documents_df = table(spark, rows, "doc_id int, text string").withColumns(
        conflicting_cols
    )
    deduped_df = JaccardJoin().deduplicate(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = [
        (2, "A  b"),
        (2, "other"),
        (None, "alone"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    assert_same_rows(deduped_df, [(*row, *conflicting_cols) for row in expected])


def test_more_shingle_orderings_reduce_candidate_pairs():
    rng = random.Random(3)
    passage = random_words(rng, 20)
    texts = [
        " ".join(random_words(rng, 60) + passage[rng.randrange(16) :])
        for _ in range(200)
    ]
    shingles = shingle_sets(pa.array(texts), 4)
    sketch = np.zeros(256, np.uint8)

    def count_candidate_pairs(num_orderings: int) -> int:
        tile = Tile(shingles, Fraction(4, 5), num_orderings, sketch)
        return sum(
            len(tile.candidates(probe, np.arange(probe)))
            for probe in range(len(shingles))
        )

    assert (
        count_candidate_pairs(1) > count_candidate_pairs(3) > count_candidate_pairs(12)
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(-50, 50), 100)
    edges = [
        *zip(nodes, nodes[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    expected = [(node, -50) for node in range(-49, 50)]
    expected += [(node, 100) for node in [*range(101, 150), 200]]
    assert_same_rows(
        connected_components(table(spark, edges, "a long, b long")), expected
    )


def test_rejects_zero_threshold():
    with pytest.raises(InputError):
        JaccardJoin(threshold=0)


def test_group_near_duplicates_matches_brute_force(spark, tiny):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(tiny, "documents")
    ]
    assert_same_rows(
        queries.group_near_duplicates(spark, tiny), brute_force_clusters(rows, 4, 85)
    )
