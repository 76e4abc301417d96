from itertools import combinations
from random import Random

from pyspark.sql.functions import count, count_distinct

from showtally.llm import linking
from showtally.llm.lines import _build_bucket_members
from showtally.operators.lineage import materialize_as_parquet
from tests.llm.corpus import components, apply_random_edits, generate_text
from tests.support import create_df


def test_bucket_members_are_not_duplicated_per_shared_block(spark):
    rng = Random(32)
    template = generate_text(rng, 50)
    lines = sorted({apply_random_edits(rng, template, 2) for _ in range(300)})
    rows = [(node, len(line), line) for node, line in enumerate(lines)]
    members_df = _build_bucket_members(
        create_df(spark, "node long, length int, text string", rows), 0.9
    )
    n_rows, n_nodes = members_df.agg(count("*"), count_distinct("node")).first()
    assert n_nodes == len(lines) and n_rows <= 3 * n_nodes


def test_merged_nodes_are_linked_only_if_they_shared_an_original_bucket(spark):
    def are_linked(texts, left, right):
        numbers = texts.cast("int64").to_numpy()
        return (numbers[left] > 0) & (numbers[right] > 0)

    buckets = [[0, *range(start, start + 150)] for start in (1, 150, 400, 600)] + [
        [800, 801]
    ]
    rows = [*enumerate(buckets[1:], 1), (0, buckets[0][:70]), (0, buckets[0][70:])]
    members_df = materialize_as_parquet(
        linking.merge_buckets(create_df(spark, "key long, nodes array<long>", rows))
    )
    assert members_df.select("key").distinct().count() == 2

    texts_df = spark.range(802).selectExpr("id AS node", "string(id) AS text")
    roots_df = linking.find_connected_components(
        members_df,
        lambda pairs_df: linking.compare_texts(pairs_df, texts_df, are_linked),
        lambda remaining_df: linking.compare_in_tiles(
            remaining_df, texts_df, are_linked
        ),
    )
    edges = [
        pair for nodes in buckets for pair in combinations(nodes, 2) if 0 not in pair
    ]
    assert components(range(802), roots_df.collect()) == components(range(802), edges)
