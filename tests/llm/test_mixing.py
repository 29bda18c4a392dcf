from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskframe.errors import InputError
from riskframe.llm import queries
from riskframe.llm.mixing import plan_mix, repeat_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_tokenize,
    save,
    read_parquet_rows,
    table,
)
from tests.support import assert_same_rows


def reference_mix_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]
    return targets


def assert_well_mixed(result: list, documents: list[tuple]) -> None:
    expected = [
        (doc_id, len(reference_tokenize(text)), source)
        for doc_id, text, source in documents
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in result], expected)
    by_source = defaultdict(list)
    for row in result:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in reference_mix_targets(sizes).items():
        rows, full_epochs = by_source[name], target // (sizes[name] or 1)
        assert all(row.source_size == sizes[name] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(full_epochs <= row.copies <= min(full_epochs + 1, 3) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-3
        )


def test_mix_documents_meets_all_source_targets(spark, small):
    documents = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_parquet_rows(small, "documents")
    ]
    assert_well_mixed(queries.mix_documents(spark, small).collect(), documents)


def test_mix_documents_handles_caps_skewed_sources_and_edge_case_rows(
    spark, as_if_large, tmp_path
):
    counts = {
        "": 2,
        "B": 300,
        "a": 1,
        "z": 30,
        "é": 9,
        "\U0001f600": 60,
        "￮": 80,
        None: 200,
    }
    rows = [
        (n, "w " * (n % 17), name)
        for name, count in counts.items()
        for n in range(count)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, "the same row", "copies")
    ] * 300
    documents_df = table(spark, rows, "doc_id long, text string, source string")
    result_df = queries.mix_documents(spark, save(documents_df, tmp_path, "documents"))
    assert_well_mixed(result_df.collect(), rows)


def test_fixed_count_sample_matches_inclusion_probabilities(spark):
    df = spark.range(8_000).selectExpr("id", "id div 8 AS source", "id % 8 AS kind")
    priority = lit([1.0, 2.0, 3.0, 4.0, 10.0, 90.0, 0.0, float("nan")])[
        col("kind").cast("int")
    ]
    plan_df = plan_mix(
        df, [1], share=3 / 8, size=lit(1), priority=priority, fixed="count"
    )
    copies = plan_df.orderBy("id").toArrow()["copies"].to_numpy().reshape(-1, 8)
    assert set(copies.sum(axis=1)) == {3}
    np.testing.assert_allclose(copies.mean(axis=0)[:4], [0.1, 0.2, 0.3, 0.4], atol=0.05)
    assert copies.mean(axis=0)[4:].tolist() == [1, 1, 0, 0]


def test_plan_mix_handles_named_weights_conflicting_columns_and_repartitioning(spark):
    rows = [(n, "one two three", "en", ("a", None, "c")[n % 3]) for n in range(120)]
    conflicting_cols = {name: lit(name) for name in ("target", "rank", "scale")}

    def build_plan(num_files: int):
        documents_df = table(spark, rows, DOCUMENT_SCHEMA, num_files).withColumns(
            conflicting_cols
        )
        return plan_mix(documents_df, {"a": 3, None: 1})

    plan_df = build_plan(1)
    assert plan_df.columns[4:] == [
        "rank",
        "scale",
        "size",
        "source_size",
        "target",
        "copies",
    ]
    assert_same_rows(build_plan(5), plan_df)
    counts_df = repeat_rows(plan_df).groupBy("source", "rank").count()
    assert_same_rows(counts_df, [("a", "rank", 90), (None, "rank", 30)])


@pytest.mark.parametrize("weights", [[], [-1], {"a": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(InputError):
        plan_mix(spark.range(1), weights)
