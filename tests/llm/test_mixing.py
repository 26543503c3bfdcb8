import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows, table
from tests.support.compare import get_physical_plan, collect_rows
from tonearm.llm.mixing import (
    WORD_PATTERN,
    MixSettings,
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
    word_count,
)
from tonearm.llm.queries import source_mix

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: 1 + i % 3 for i, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                source
                for source, weight in weights.items()
                if weight * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_balanced(plan: list, docs: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text, source in docs
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4, abs=0.5
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        log_rates_per_word = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-300 < row.rate < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )


def test_word_count_splits_on_ascii_whitespace(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, " " * 1_000_000, "é " * 1_000_000]
    texts += [
        "".join(rng.choices(" \t\n\v\f\r\x1c\x85\xa0\x00w🙂", k=rng.randrange(9)))
        for _ in range(500)
    ]
    word_counts = table(spark, zip(texts), "text string").select(word_count("text"))
    assert collect_rows(word_counts) == [
        (len((text or "").encode().split()),) for text in texts
    ]


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    mix = source_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(mix) and "Arrow" not in get_physical_plan(
        mix
    )
    plan = mix.collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_balanced(
        plan,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_sample_rows(sample_dir, "documents")
        ],
    )


def test_edge_case_rows_are_mixed_deterministically(spark, without_broadcasts):
    rng = Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "￮", "🙂", "", None], [60, 8, 1, 6, 9, 12, 1, 9], k=600
    )
    docs = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1.3)), source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [(700 + i, text, "B") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        (800, "w " * 30_000, "hot"),
        (801, None, "wordless"),
        (None, "no id", "a"),
        *[(802, "w", "é")] * 2,
    ]
    df = table(spark, docs, DOCS_SCHEMA)
    weights = cyclic_weights([1, 2, 3])
    plan = plan_mix(df, weights).collect()
    assert_balanced(plan, docs)
    mixed = mix_documents(df.repartition(3), weights)
    assert mixed.columns == df.columns
    assert Counter(row[0] for row in collect_rows(mixed)) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_named_weights_with_budget_capped_by_max_copies(spark):
    docs = table(
        spark,
        [(1, "a b", "kept"), (2, "c", None), (3, "d e f", "unnamed")],
        DOCS_SCHEMA,
    )
    plan = plan_mix(
        docs, named_weights({"kept": 0.1, None: 5}), MixSettings(budget=9, max_copies=2)
    )
    assert sorted(collect_rows(plan.select("doc_id", "target", "copies"))) == [
        (1, 4.0, 2),
        (2, 2.0, 2),
        (3, 0.0, 0),
    ]


def test_empty_input(spark):
    assert (
        mix_documents(table(spark, [], DOCS_SCHEMA), cyclic_weights([1, 2, 3])).count()
        == 0
    )
