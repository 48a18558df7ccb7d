"""Test URL rule matching and block propagation through redirects. All sites are fictional."""

from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from fraudloom.llm import urls
from fraudloom.llm.recipe import URL_RULES
from fraudloom.llm.url_filter import filter_urls, create_rules_df
from tests.builders import frame
from tests.llm.texts import are_colliding_columns_preserved, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def judged(spark, pages: dict, rules=URL_RULES, redirects=None) -> dict:
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(page_id, *page) for page_id, page in enumerate(pages.items())],
    )
    redirects = redirects and frame(spark, "source string, target string", redirects)
    return {
        row.url: row
        for row in filter_urls(
            pages_df, create_rules_df(spark, rules), redirects
        ).collect()
    }


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://shop.com/a": ("shop.com", "/a", "com/", "allow"),
        "http://shop.com?a/": ("shop.com", "", None, "allow"),
        "HTTP://Blog.EXAMPLE.com/en/1?x#y": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/2": (
            "a.www.example.com",
            "/en/2",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com:8080/en/": ("example.com:8080", "/en/", None, "allow"),
        "://net/es/\n/b://c": ("net", "/es/\n/b://c", "net/es/", "block"),
        "http://É.net/fr#/": ("É.net", "/fr", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("block", "tie.org/"),
        ("allow", "tie.org/"),
        (None, "org/"),
        ("block", None),
        ("x", "net/"),
    ]
    rows_by_url = judged(spark, dict.fromkeys(expected), rules)
    assert {
        url: (row.host, row.path, row.rule, row.verdict)
        for url, row in rows_by_url.items()
    } == expected


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://spam.net/es/1"
    blocked_pages = {
        "http://a.org/1": make_canonical_link_html(blocked_url),
        "http://a.org/x/2": "<META content='0; URL=../1?utm_source=x' http-equiv=Refresh>",
        "https://www.a.org/1/#top": None,
        "http://b.org/": make_canonical_link_html("//good.com/1"),
        "http://c.org/0": "",
    }
    allowed_pages = {
        "http://good.com/1": make_canonical_link_html(blocked_url),
        "http://a.org/1?page=2": f"<!-- {make_canonical_link_html(blocked_url)} --><script>'{make_canonical_link_html(blocked_url)}'</script>",
        "http://a.org/3": f'<link rel="stylesheet" href="{blocked_url}"><a href="{blocked_url}">',
        "http://loop.org/1": make_canonical_link_html("/2"),
        "http://loop.org/2": make_canonical_link_html("1"),
    }
    redirect_chain = [
        (f"http://c.org/{hop}", f"http://c.org/{hop + 1}") for hop in range(40)
    ]
    redirect_chain += [("http://c.org/40", "http://a.org/1"), (None, "://d.org")]
    rows_by_url = judged(spark, blocked_pages | allowed_pages, redirects=redirect_chain)
    verdicts = {
        url: (row.verdict, row.blocked_alias) for url, row in rows_by_url.items()
    }
    assert verdicts == dict.fromkeys(
        blocked_pages, ("block", blocked_url)
    ) | dict.fromkeys(allowed_pages, ("allow", None))


def test_url_resolution_matches_urljoin(spark):
    base_url = "http://a.org/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g.org/x",
        "?y",
        "g?y#s",
        "../g",
        "../../../g",
        "g/../h",
        "https://x.org/",
    ]
    resolved = frame(spark, "reference string", zip([*references, "mailto:someone"]))
    resolved = resolved.select(
        urls.resolve_url(lit(base_url), col("reference"))
    ).collect()
    assert [row[0] for row in resolved] == [
        *(urljoin(base_url, reference) for reference in references),
        None,
    ]


def test_handles_skewed_urls_large_pages_and_colliding_columns(spark, as_if_large):
    pages = [
        (
            n,
            f"http://hot.org/{n % 2 * n}",
            make_canonical_link_html("http://spam.net/fr/"),
        )
        for n in range(300)
    ]
    pages += [
        (
            None,
            "http://" + "a." * 20_000 + "org/" + "b/" * 20_000,
            "<link <script " * 20_000,
        )
    ] * 2
    rows = filter_urls(
        with_colliding_columns(frame(spark, PAGE_SCHEMA, pages)),
        create_rules_df(spark, URL_RULES),
    ).collect()
    assert sorted(row.verdict for row in rows) == ["allow"] * 2 + ["block"] * 300
    assert are_colliding_columns_preserved(rows)
