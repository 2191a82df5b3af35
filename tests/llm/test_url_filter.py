"""Tests for URL rules, and trust scores against the exact linear solution. All sites are fictional."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from faregauge.llm import queries
from faregauge.llm.link_graph import (
    MAX_ADJACENCY_LIST_SIZE,
    host_reputation,
    link_graph,
)
from faregauge.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    extract_host_links,
    derive_seed_hosts,
)
from faregauge.storage.scratch import materialize
from tests.llm.corpus import PAGES, sample_dir, table
from tests.support.compare import read_input_rows, collect_rows, collect_sorted_values


def make_seeds_df(spark, **trusted):
    return spark.createDataFrame(
        pa.table({"host": [*trusted], "trusted": [*trusted.values()]})
    )


def make_page(page_id, host, *targets):
    return (
        page_id,
        f"http://{host}/",
        "".join(f'<a href="//{target}/x">x</a>' for target in targets),
    )


@pytest.mark.parametrize(
    ("session", "list_links"),
    [("spark", MAX_ADJACENCY_LIST_SIZE), ("shuffling_spark", 4)],
)
def test_trust_propagates_forward_and_distrust_backward(request, session, list_links):
    spark = request.getfixturevalue(session)
    rng = Random(14)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(200)]
    edges += [(host, 0) for host in range(100)] * 2
    edge_rows = [(f"h{src}", f"h{dst}") for src, dst in edges] + [
        (None, "h0"),
        ("h1", None),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edge_rows)), ["host", "target"])
    )

    seeds_df = make_seeds_df(spark, h1=True, h2=True, h0=False)
    reputation_df = host_reputation(edges_df, seeds_df, 0.4, 1e-3, list_links)
    reputation_by_host = {row["host"]: row for row in collect_rows(reputation_df)}

    adjacency = np.zeros((150, 150))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    for score_col, links, seed_ids in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transitions = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        expected = 0.6 * np.linalg.solve(
            np.eye(150) - 0.4 * transitions.T, np.isin(range(150), seed_ids)
        )
        scores = [
            reputation_by_host.get(f"h{host}", {score_col: 0})[score_col]
            for host in range(150)
        ]
        assert scores == pytest.approx(expected, abs=1e-3)


def test_hub_adjacency_list_is_split_and_propagation_does_not_shuffle_links(spark):
    edges_df = spark.range(2000).selectExpr(
        "'hub' AS host", "concat('h', id) AS target"
    )
    frontier_df = spark.range(1).selectExpr(
        "true AS trusting", "'hub' AS host", "4000D AS mass"
    )
    with link_graph(edges_df, list_links=50) as graph:
        assert max(len(row["targets"]) for row in collect_rows(graph.lists)) < 100
        propagated_df = graph.passed_on(materialize(frontier_df, "wave"), 0.5)
        plan = propagated_df._jdf.queryExecution().executedPlan().toString()
        join_to_scan_plan = plan[
            plan.index("SortMergeJoin") : plan.index("Bucketed: true")
        ]
        assert "Exchange" not in join_to_scan_plan
        assert collect_sorted_values(propagated_df, "mass") == [1] * 2000
    assert spark.sql("SHOW TABLES LIKE 'faregauge_links_*'").isEmpty()


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted_or_allowlisted(
    spark,
):
    pages = [
        make_page(0, "good", "vouched", "bad"),
        make_page(1, "bad", "victim"),
        make_page(2, "farm", "bad"),
        make_page(3, "feeder", "farm"),
        make_page(4, "vouched", "bad"),
        make_page(5, "victim"),
        make_page(6, "unknown"),
        (7, "http://farm/help", None),
    ]
    seeds_df = make_seeds_df(spark, good=True, bad=False)
    rules = [UrlRule(ALLOW, "farm", "/help")]
    verdicts = collect_sorted_values(
        filter_urls(table(spark, PAGES, pages), rules, seeds_df), "page_id", "verdict"
    )
    assert [page_id for page_id, verdict in verdicts if verdict == BLOCK] == [1, 2, 3]


def test_unrelated_seeds_do_not_affect_scores_or_verdicts(spark):
    pages_df = table(
        spark, PAGES, [make_page(0, "feeder", "farm"), make_page(1, "farm", "bad")]
    )
    seeds_df = make_seeds_df(
        spark, bad=False, **{f"other{i}": False for i in range(100)}
    )
    rows = collect_rows(filter_urls(pages_df, [], seeds_df).orderBy("page_id"))
    assert [row["distrust"] for row in rows] == pytest.approx(
        [0.15 * 0.85**2, 0.15 * 0.85]
    )
    assert [row["verdict"] for row in rows] == [BLOCK, BLOCK]


def test_propagation_runs_enough_iterations_for_low_threshold(spark):
    pages_df = table(
        spark, PAGES, [make_page(0, "feeder", "farm"), make_page(1, "farm", "bad")]
    )
    verdicts_df = filter_urls(
        pages_df, [], make_seeds_df(spark, bad=False), min_distrust=1e-5, damping=0.005
    )
    assert collect_sorted_values(verdicts_df, "verdict") == [BLOCK, BLOCK]


def test_extracts_edges_only_from_followable_links_with_hosts(spark):
    html = """<A class=x HREF = 'HTTPS://One.org?q'>1</A> <a href=http://two.org>2</a>
        <a href="/local">3</a> <a href="//paid.org" rel="ugc nofollow">4</a> <link href="//css.org">
        <!-- <a href="//hidden.org"> --> <script>s = '<a href="//script.org">'</script>"""
    pages = [
        (1, "http://A.org", html + "<p>" * 100_000),
        (2, None, html),
        (3, "http://b", None),
    ]
    edges = collect_sorted_values(
        extract_host_links(table(spark, PAGES, pages)), "host", "target"
    )
    assert edges == [("a.org", "one.org"), ("a.org", "two.org")]


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("x://É.com/de/\n://org/", "É.com", "/de/\n://org/", "com/de/", BLOCK),
        ("http://big-casino.com/fr/", "big-casino.com", "/fr/", "com/fr/", ALLOW),
        ("http://big-casino.com/en/", "big-casino.com", "/en/", None, BLOCK),
        ("http://roads.net/", "roads.net", "/", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    pages_df = table(spark, PAGES, [*rows, (None, None), (None, None)])
    verdicts_df = filter_urls(
        pages_df, queries.URL_RULES, derive_seed_hosts(pages_df, queries.URL_RULES)
    )
    assert collect_sorted_values(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == [
        *[(None, *cases[-1][1:])] * 2,
        *((page_id, *case[1:]) for page_id, case in enumerate(cases)),
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, PAGES, [])
    assert filter_urls(pages_df, [], derive_seed_hosts(pages_df, [])).isEmpty()


def test_classifies_every_sample_page_without_python_udfs(spark):
    verdicts_df = queries.url_filter(spark, sample_dir())
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert collect_sorted_values(verdicts_df, "page_id") == sorted(
        row["page_id"] for row in read_input_rows(sample_dir(), "pages")
    )
