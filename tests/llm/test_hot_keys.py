from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from foldwright.llm import hot_keys
from foldwright.llm.hot_keys import join_salted
from foldwright.llm.line_duplicates import drop_duplicate_lines
from foldwright.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from foldwright.llm.url_filter import apply_url_rules
from foldwright.operators.frames import create_local_table
from tests.llm.support import make_documents, random_text


@pytest.fixture
def every_repeat_is_hot(monkeypatch):
    monkeypatch.setattr(hot_keys, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, every_repeat_is_hot, how):
    left_df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 40 END AS a", "id % 2 AS b"
    )
    right_df = spark.range(70).selectExpr(
        "nullif(id % 30, 0) AS a", "id % 2 AS b", "id AS found"
    )
    assert Counter(
        join_salted(left_df, right_df, ["a", "b"], "id", how).collect()
    ) == Counter(left_df.join(right_df, ["a", "b"], how).collect())


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    left_df = spark.range(400_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    right_df = spark.range(400_000).selectExpr("id AS key").hint("merge")
    joined_df = join_salted(left_df, right_df, ["key"], "id", "left")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("payload"))
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == 400_000
    assert max(stats.rows for stats in partition_stats) < 200_000


def test_salted_join_of_empty_inputs_returns_no_rows(spark):
    empty_df = spark.range(0).selectExpr("id", "id AS key")
    assert join_salted(empty_df, empty_df.select("key"), ["key"], "id").collect() == []


def test_splitting_skewed_groups_finds_all_duplicates(spark, every_repeat_is_hot):
    passage = random_text(1, 120, 5000)
    docs = make_documents(
        spark,
        [(n, f"{passage} {'abcdefghij'[n % 10]}") for n in range(30)]
        + [(30, random_text(2, 120, 5000))],
    )

    groups = mark_near_duplicates(docs, SimilarityConfig(tile_places=4)).collect()
    assert {row.doc_id: row.component_id for row in groups} == dict.fromkeys(
        range(30), 0
    ) | {30: 30}
    assert {row.doc_id for row in drop_duplicate_lines(docs).collect() if row.text} == {
        0,
        30,
    }


def test_salting_hot_urls_and_paths_preserves_verdicts(spark, every_repeat_is_hot):
    urls_expr = "array('http://a.test/x', concat('http://a.test/x?page=', id), 'http://b.test/', 'http://c.test/', NULL)"
    pages = spark.range(50).selectExpr(
        "id AS key",
        f"{urls_expr}[int(id % 5)] AS url",
        "map(id, id) AS row",
        "1 AS _salt",
    )
    rules = create_local_table(
        spark, [("block", "a.test", "/")], "action string, host string, path string"
    )
    links = create_local_table(
        spark, [("http://b.test/", "http://a.test/x")], "source string, target string"
    )

    actual = apply_url_rules(pages, rules, links).orderBy("key").collect()
    assert [page.verdict for page in actual] == [
        "block",
        "block",
        "block",
        "allow",
        "allow",
    ] * 10
    assert [tuple(page)[:4] for page in actual] == list(map(tuple, pages.collect()))
