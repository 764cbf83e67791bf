from itertools import product
from urllib.parse import urljoin

from pyspark.sql import functions as F

from flowsentry.llm import queries, url_filter, urls
from tests.llm.corpora import index_by_id
from tests.support import make_df, collect_sorted

# All URLs and pages in these tests are synthetic.
PAGES_SCHEMA = "page_id long, url string, html string"


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    redirects = redirects and make_df(spark, redirects, "url string, target string")
    rules = url_filter.create_rule_table(spark, rules)
    verdicts = index_by_id(
        url_filter.apply_url_rules(pages_df, rules, redirects), "page_id"
    )
    return [verdicts[page_id] for page_id in range(len(pages))]


def make_canonical_link_html(href):
    return f'<head><LINK href="{href}" rel="Canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net/fr/x://y": ("É.net", "/fr/x://y", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "file:///es/1": ("", "/es/1", None, "allow"),
        "example.net/es/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [(url, None) for url in cases])
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(
        cases.values()
    )


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    rules = [
        ("block", "bad.test", None),
        ("allow", "good.test", "/"),
        ("shrug", "test", "/"),
    ]
    rules += [
        ("block", "tie.test", "/"),
        ("allow", "TIE.test", "/"),
        ("block", None, "/"),
    ]
    meta_refresh = """<meta content="0; URL='//mirror.test/a'" http-equiv=refresh>"""
    cases = [
        (
            "http://mirror.test/a",
            make_canonical_link_html("https://bad.test/a#top"),
            "block",
            "alias",
        ),
        ("http://door.test/", meta_refresh, "block", "alias"),
        (
            "http://mirror.test/deep/b",
            make_canonical_link_html("../a"),
            "block",
            "alias",
        ),
        ("https://www.mirror.test/a/?utm_source=x", "", "block", "alias"),
        ("http://hop0.test/", None, "block", "alias"),
        (
            "http://quiet.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/a')} -->",
            "allow",
            "default",
        ),
        ("http://mirror.test/a?page=2", "<link " * 50_000, "allow", "default"),
        (
            "http://bad.test/z",
            make_canonical_link_html("http://shared.test/z"),
            "block",
            "rule",
        ),
        (
            "http://good.test/z",
            make_canonical_link_html("http://shared.test/z"),
            "allow",
            "rule",
        ),
        ("http://shared.test/z", None, "allow", "alias"),
        ("http://tie.test/", None, "allow", "rule"),
        (None, make_canonical_link_html("http://bad.test/a"), "allow", "default"),
    ]
    redirect_chain = [
        (f"http://hop{n}.test", f"http://hop{n + 1}.test") for n in range(30)
    ]
    redirects = [
        *redirect_chain,
        ("http://hop30.test", "http://bad.test/c"),
        (None, "http://bad.test/"),
    ]
    rows = run_url_filter(spark, [case[:2] for case in cases], rules, redirects)
    assert [(row["verdict"], row["decided_by"]) for row in rows] == [
        case[2:] for case in cases
    ]
    assert {row["alias_class"] for row in rows[:4]} == {"bad.test/a"}


def test_resolve_reference_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h/g",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
    ]
    references += map("/".join, product(["g", "h", ".", ".."], repeat=5))
    pairs = [
        (ref, base) for ref in references for base in ("http://a/b/c/d?q", "https://a")
    ]
    df = make_df(spark, pairs, "reference string, base string")
    resolved = df.select(
        "*", urls.resolve_reference(F.col("reference"), F.col("base"))
    ).collect()
    assert [url for _, _, url in resolved] == [
        urljoin(base, ref) for ref, base, _ in resolved
    ]


def test_resolves_megabyte_sized_links(spark):
    deep_path = "a/" * 200_000
    padding = " " * 1_000_000
    pages = [
        ("http://a.net/", make_canonical_link_html(f"es/{deep_path}{deep_path}")),
        (
            "http://b.net/",
            make_canonical_link_html(deep_path + "../" * 200_000 + "es/"),
        ),
        ("http://c.net/", f"<link rel={padding}>" + make_canonical_link_html("fr/")),
    ]
    assert [row["verdict"] for row in run_url_filter(spark, pages)] == ["block"] * 3


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark):
    pages = make_df(spark, [(None, "http://a.net/es/", "")] * 2, PAGES_SCHEMA)
    pages = pages.withColumns({"host": F.lit(1), "targets": F.lit(2), "rule": F.lit(3)})
    rules = url_filter.create_rule_table(spark, queries.URL_RULES)
    verdicts = url_filter.apply_url_rules(pages, rules).select("page_id", "verdict")
    assert collect_sorted(verdicts) == [(None, "block")] * 2
    assert url_filter.apply_url_rules(pages.limit(0), rules.limit(0)).count() == 0
