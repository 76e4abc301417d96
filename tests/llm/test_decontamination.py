from random import Random

import numpy as np
import pytest

from showtally.llm import queries
from showtally.llm.bloom import BloomFilter
from showtally.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    flag_contaminated,
)
from showtally.llm.definitions import CONTAMINATED_DOCUMENTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    get_shingles,
    write_corpus,
)
from tests.support import assert_same_rows, to_multiset, create_df, run_sql


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(threshold=0.4, width=3)]
)
def test_flag_contaminated_matches_brute_force(spark, rule):
    rng = Random(12)
    items = [generate_text(rng, size) for size in (5, 6, 8, 13, 20, 21, 40, 150, 700)]
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(rng, 60_000)} {items[3].upper()}"]
    for item in items:
        words = item.split()
        variants = [
            item,
            *(apply_random_edits(rng, item, 1 + len(words) // n) for n in (12, 18, 30)),
        ]
        variants += [
            " ".join(words[: 4 + (len(words) - 4) * 3 // 4 + delta])
            for delta in (-1, 0, 1)
        ]
        middle = len(words) // 2
        variants.append(
            " ".join([*words[middle:], generate_text(rng, 900), *words[: middle + 3]])
        )
        texts += [
            f"{generate_text(rng, 40)} {variant}\n{generate_text(rng, 300)}"
            for variant in variants
        ]
    items = list(enumerate([*items, items[4], *EDGE_CASE_TEXTS]))

    benchmark_df = create_df(spark, SCHEMAS["benchmark"], items + items)
    rows = flag_contaminated(
        create_documents_df(spark, list(enumerate(texts))), benchmark_df, rule
    ).collect()
    item_shingles = {
        item_id: get_shingles(text, rule.width)
        for item_id, text in items
        if get_shingles(text)
    }
    assert len(rows) == len(texts)
    for row in rows:
        doc_shingles = get_shingles(texts[row.doc_id], rule.width)
        scores = [
            (len(item & doc_shingles) / len(item), item_id)
            for item_id, item in item_shingles.items()
        ]
        expected = sorted(
            (match for match in scores if match[0] >= rule.threshold), reverse=True
        )
        assert (row.contaminated, list(map(tuple, row.matches))) == (
            bool(expected),
            expected,
        )


def test_contaminated_documents_match_reference_sql(spark, medium_dir):
    expected = run_sql(CONTAMINATED_DOCUMENTS_SQL, medium_dir)
    assert_same_rows(queries.contaminated_documents(spark, medium_dir), expected)


def test_matching_ignores_case_and_punctuation(spark, tmp_path):
    # These benchmark items are synthetic test data.
    items = [
        "el niño pidió más café, según él",
        "die große Straße führt über den Fluß",
        "ο δρόμος προς τους λόφους kırmızı",
        "2 * 3 - 1 ?",
    ]
    texts = [f"Before: {item.upper()} and after" for item in items]
    texts += [
        "«El niño, pidió ¿más café? (según él)»",
        "el nino pidio mas cafe, segun el",
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*enumerate(texts)], benchmark=[*enumerate(items)]
    )
    result_df = queries.contaminated_documents(spark, corpus_dir)
    expected = {(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 0, 1), (5, None, 0)}
    assert set(to_multiset(result_df, "doc_id", "best_item", "containment")) == expected
    assert_same_rows(result_df, run_sql(CONTAMINATED_DOCUMENTS_SQL, corpus_dir))


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    item = generate_text(Random(13), 20)
    clean_text = generate_text(Random(14), 20)
    rows = [(doc_id, text) for doc_id in (1, None) for text in (item, item, clean_text)]
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(None, item)])
    clean_df = drop_contaminated(create_documents_df(spark, rows), benchmark_df)
    assert to_multiset(clean_df, "doc_id", "text") == {
        (1, clean_text): 1,
        (None, clean_text): 1,
    }


def test_bloom_filter_over_capacity_has_no_false_negatives(spark):
    keys_df = spark.range(3000).toDF("key")
    probe_keys = np.arange(100_000, dtype=np.uint64)
    assert BloomFilter.of(keys_df, 3000).positions_of_members(
        probe_keys
    ).tolist() == list(range(3000))
    assert set(BloomFilter.of(keys_df, 40).positions_of_members(probe_keys)) > set(
        range(3000)
    )
