"""Ranked search against SQL on whole tables and against a plain version on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from kontora.llm import search
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

SCHEMA = "doc_id long, text string, item_id long, score long, terms string"


def documents(spark, rows):
    """Rows with extra columns whose names the search uses itself."""
    return spark.createDataFrame([(i, text, 5, 6, "x") for i, text in rows], SCHEMA)


def plain_search(rows, queries, k):
    split = lambda text: re.findall(search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [(i, Counter(split(text))) for i, text in rows if split(text)]
    total, n_terms = len(texts), sum(sum(words.values()) for _, words in texts)
    uses = Counter(word for _, words in texts for word in words)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(split(text))
    found = []
    for item, terms in asked.items():
        scored = []
        for i, words in texts:
            m = 10 + 90 * sum(words.values()) * total // n_terms
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * uses[term] + 1)))
                        * (10**9 * words[term] // (1000 * words[term] + 8 * m)) for term in terms if term in words)
            if score:
                scored.append((-score, i is not None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def got(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_search_matches_sql(spark, sf0001):
    assert_same(search.benchmark_matches(spark, sf0001), duck(sf0001), search.BENCHMARK_MATCHES_SQL,
                ["item_id", "rank", "doc_id", "score"])


@pytest.mark.parametrize("occurrences", [2_000_000, 200])
def test_search_matches_plain_version(spark, monkeypatch, occurrences):
    pick = random.Random(3)
    common, rare = ["der", "und", "ein", "Über", "x1"], [f"w{i}" for i in range(60)]
    text = lambda: " -".join(pick.choices(common, k=pick.randint(0, 12)) + pick.choices(rare, k=pick.randint(0, 5)))
    rows = [(i, text()) for i in range(400)] + [(400, None), (401, ""), (402, "?!"), (None, "w1 und w2"), (7, "w1 w2"), (7, "w1 w2")]
    rows += [(500, "UND w3 " * 20_000), (501, "w5"), (502, "w5"), (503, "w5")]
    queries = [(i, text()) for i in range(30)] + [(30, None), (31, "unheard of"), (1, "w5"), (None, "w5"), (32, "w5 W5")]
    monkeypatch.setattr(search, "BLOCK_OCCURRENCES", occurrences)
    found = search.search(documents(spark, rows), documents(spark, queries), k=4, query_id_column="doc_id")
    assert got(found) == plain_search(rows, queries, 4)


def test_queries_are_worked_off_in_groups(spark, monkeypatch):
    rows = [(i, f"a{i % 3} b{i % 5}") for i in range(30)]
    queries = [(i, f"a{i} b{i}") for i in range(5)]
    monkeypatch.setattr(search, "QUERY_BYTES", 10)
    assert got(search.search(documents(spark, rows), documents(spark, queries), query_id_column="doc_id")) == plain_search(rows, queries, 10)


def test_empty_tables_give_no_matches(spark):
    some, none = documents(spark, [(1, "a b")]), documents(spark, [])
    for left, right in [(some, none), (none, some), (none, none)]:
        assert search.search(left, right, query_id_column="doc_id").count() == 0
