import random
from urllib.parse import urljoin

from foldwright.llm import jobs, jobs_sql
from foldwright.llm.url_filter import extract_alias_links, apply_url_rules
from foldwright.operators.frames import create_local_table
from tests.llm.support import least_reachable, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows

RULE_SCHEMA = "action string, host string, path string"
LINK_SCHEMA = "source string, target string"


def run_url_filter(spark, urls, rules, links=()):
    pages = with_clashing_columns(create_local_table(spark, zip(urls), "url string"))
    return apply_url_rules(
        pages,
        create_local_table(spark, rules, RULE_SCHEMA),
        create_local_table(spark, links, LINK_SCHEMA),
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *jobs.URL_RULES * 2,
        ("block", "Tie.test", None),
        ("allow", "tie.test", ""),
        ("?", "net", "/"),
    ]
    expected = [
        (
            "https://M.Example.ORG/es/1?x#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "https://example.org?to=http://example.com/de/",
            "example.org",
            "",
            None,
            "allow",
        ),
        ("http://É.example.net/de/", "É.example.net", "/de/", None, "allow"),
        ("http://tie.test", "tie.test", "", "tie.test", "allow"),
        (
            f"http://{'a.' * 50_000}com/de/",
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = run_url_filter(
        spark, [row[0] for row in expected], [*rules, ("block", None, "/")]
    )
    assert_same_rows(
        result.select("url", "host", "path", "rule", "verdict").collect(), expected
    )


def test_verdicts_match_brute_force_on_random_link_graph(spark):
    rng = random.Random(0)
    action_by_site = {"bad": "block", "good": "allow"}
    sites = rng.choices(["bad", "good", "plain"], [3, 1, 12], k=200)
    urls = [f"https://n{node}.{site}.test/" for node, site in enumerate(sites)]
    links = [rng.sample(range(200), 2) for _ in range(90)]
    component_ids = least_reachable(range(200), links)

    def get_expected_verdict(node):
        alias_actions = {
            action_by_site.get(site)
            for other, site in enumerate(sites)
            if component_ids[other] == component_ids[node]
        }
        return action_by_site.get(sites[node]) or (
            "block" if alias_actions - {None} == {"block"} else "allow"
        )

    rules = [(action, f"{site}.test", "/") for site, action in action_by_site.items()]
    result = run_url_filter(spark, urls, rules, [(urls[a], urls[b]) for a, b in links])
    assert dict(result.select("url", "verdict").collect()) == {
        url: get_expected_verdict(n) for n, url in enumerate(urls)
    }


def test_block_rules_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    links = [(f"http://hop{n}.test/", f"http://hop{n + 1}.test/") for n in range(5)]
    links += [
        ("http://hop5.test", "https://bad.test/a"),
        ("http://bad.test/a", "http://mirror.test/?p=1"),
    ]
    links += [
        ("http://bad.test/b", "http://good.test/"),
        ("http://short.test/", "http://good.test/"),
    ]
    links += [
        ("http://x.test/", "http://y.test/"),
        ("http://y.test/", "http://x.test/"),
        (None, "http://bad.test/a"),
    ]
    expected = [
        ("https://HOP0.test:443/#top", "block", "bad.test/"),
        ("http://mirror.test/?p=1", "block", "bad.test/"),
        ("http://mirror.test/?p=2", "allow", None),
        ("http://bad.test/b", "block", None),
        ("http://good.test/", "allow", None),
        ("http://short.test/", "allow", "good.test/"),
        ("http://x.test/", "allow", None),
        (None, "allow", None),
    ]
    result = run_url_filter(spark, [row[0] for row in expected], rules, links)
    assert_same_rows(result.select("url", "verdict", "alias_rule").collect(), expected)


def test_alias_links_resolve_against_page_url(spark):
    base_url = "https://site.test/a/b/c.html?q=1"
    hrefs = [
        "http://other.test/x",
        "//cdn.test/y",
        "/root",
        "d.html",
        "../up?x=1",
        "./",
        "../../../..",
        "?page=2",
    ]
    pages = [(base_url, f'<LINK href="{href}" rel=canonical>') for href in hrefs]
    pages += [
        (
            base_url,
            """<meta content="0; URL='/moved?a=1&amp;b=2'" http-equiv='Refresh'/>""",
        ),
        (base_url, None),
    ]
    pages += [
        (None, '<link rel="canonical" href="/x">'),
        (base_url, '<link rel="stylesheet" href="/style">'),
    ]
    pages += [
        (
            base_url,
            '<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/js>"</script>',
        )
    ]
    expected = [
        (base_url, urljoin(base_url, href)) for href in [*hrefs, "/moved?a=1&b=2"]
    ]
    assert_same_rows(
        extract_alias_links(
            create_local_table(spark, pages, "url string, html string")
        ).collect(),
        expected,
    )


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], jobs.URL_RULES).collect() == []
    assert run_url_filter(spark, ["http://a.test/"], []).first().verdict == "allow"


def test_classify_page_urls_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.classify_page_urls(spark, data_dir),
        jobs_sql.URL_VERDICTS_WITHOUT_ALIASES,
        data_dir,
    )
