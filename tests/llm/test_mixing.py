"""Test source mixing against a reference based on a sort and running sum."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from shoptrail.llm.mixing import cyclic_weights, allocate_mix_tokens, build_mixed_corpus
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def make_sizes_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, size long")
    )


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def test_allocates_exact_budgets_in_hash_order_after_redistribution(spark):
    rng = random.Random(2)
    rows, ids = [], iter(range(10_000))
    for source, total in {"hot": 8900, "small": 1000, None: 100}.items():
        boundaries = [0, *sorted(rng.choices(range(total), k=total // 20)), total]
        rows += [
            (next(ids), source, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        ]
    docs = make_sizes_df(spark, rows)
    weights = make_weights_df(spark, {"hot": 5, "small": 3, None: 4})
    mix = allocate_mix_tokens(docs, weights, seed=3)
    result = (
        mix.withColumn("order", xxhash64(lit(3), "doc_id", "size"))
        .sort("order")
        .collect()
    )

    # The null source hits its cap first; redistributing its excess takes "small" to its cap too.
    for source, target in {"hot": 6700, "small": 3000, None: 300}.items():
        source_rows = [row for row in result if row.source == source]
        epochs, remaining = divmod(target, source_rows[0].source_size)
        for row in source_rows:
            assert row.target == pytest.approx(target)
            assert row.taken == epochs * row.size + min(remaining, row.size)
            remaining -= min(remaining, row.size)
        assert sum(row.taken for row in source_rows) == target
    assert {row.key for row in result} == {"theirs"}
    assert Counter(
        allocate_mix_tokens(docs.repartition(5), weights, seed=3).collect()
    ) == Counter(mix.collect())


def test_ties_split_budget_evenly_and_unweighted_sources_get_no_tokens(spark):
    rows = [(None, "a", 10)] * 4 + [
        (1, "a", None),
        (2, "a", -5),
        (3, "b", 20),
        (4, "c", 0),
    ]
    mix = allocate_mix_tokens(
        make_sizes_df(spark, rows), make_weights_df(spark, {"a": 1, "c": 1})
    )
    allocations = Counter((row.doc_id, row.taken) for row in mix.collect())
    assert allocations == {(None, 15): 4, (1, 0): 1, (2, 0): 1, (3, 0): 1, (4, 0): 1}


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = make_sizes_df(spark, [(1, "a", 5), (2, "b", 7)])
    mix = allocate_mix_tokens(
        docs, make_weights_df(spark, {"a": 1, "b": 2}), share=10, max_epochs=2
    )
    assert {row.doc_id: row.taken for row in mix.collect()} == {1: 10, 2: 14}


def test_mix_repeats_and_truncates_texts_without_python_udfs(spark):
    rng = random.Random(3)
    rows = [(doc_id, random_text(rng, 900), "rare") for doc_id in range(20)]
    rows += [(*row, None) for row in edge_case_rows()]
    docs = documents(spark, rows, ", source string")
    mix = build_mixed_corpus(docs, make_weights_df(spark, {"rare": 1, None: 1}))

    word_counts = Counter()
    for row in mix.collect():
        word_counts[row.source] += len(row.text.encode().split())
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
    words_per_source = (
        sum(len((text or "").encode().split()) for _, text, _ in rows) / 2
    )
    assert word_counts == pytest.approx(
        {"rare": words_per_source, None: words_per_source}, abs=0.5
    )
    assert mix.columns == docs.columns
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Arrow" not in plan


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "～", "😀", None]
    docs = make_sizes_df(spark, [(1, source, 1) for source in sources * 2])
    weights = dict(cyclic_weights(docs, (1, 2, 3)).collect())
    assert [weights[source] for source in sources] == [1, 2, 3, 1, 2, 3, 1]


def test_empty_table_returns_empty_mix(spark):
    docs = documents(spark, [], ", source string")
    assert build_mixed_corpus(docs, cyclic_weights(docs, (1, 2))).collect() == []
