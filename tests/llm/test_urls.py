import hashlib
import re

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support.results import collect_sorted_tuples
from twofold.llm.queries import URL_RULES
from twofold.llm.url_rules import ALLOW, Rule
from twofold.llm.url_templates import TemplateSettings, fit_template_tree

PAGE_SCHEMA = "page_id bigint, url string, bad boolean"


def slug(seed):
    return "".join(
        chr(ord("g") + byte % 20)
        for byte in hashlib.sha256(str(seed).encode()).digest()[:8]
    )


@pytest.fixture(scope="module")
def pages(frame):
    return lambda rows: with_conflicting_columns(
        frame([(n, *row) for n, row in enumerate(rows)], PAGE_SCHEMA)
    )


@pytest.fixture(scope="module")
def tree(pages):
    # These sites are synthetic test data.
    rows = [
        (f"http://shop.test/{segment}/{slug(n)}{slug(segment)}", True)
        for segment in ("tag", "search")
        for n in range(8)
    ]
    rows += [
        (f"http://shop.test/{segment}/{n}.html", n == 0)
        for segment in ("item", "news")
        for n in range(40)
    ]
    rows += [(f"http://shop.test/help/{n}", None) for n in range(10)]
    rows += [(f"http://shop.test/forum/{n}", n % 2 == 0) for n in range(20)]
    rows += [(f"http://blog.test/tag/{slug(n)}", False) for n in range(20)] + [
        ("http://tiny.test/spam", True)
    ]
    rows += [
        (f"http://trap.test/a/{hashlib.md5(bytes(n)).hexdigest()}/{'b/' * n}", True)
        for n in range(1, 30)
    ]
    return fit_template_tree(pages(rows), TemplateSettings(max_depth=2))


def test_paths_are_generalised_and_similar_branches_merged(tree):
    assert collect_sorted_tuples(
        tree.templates.select(
            "host", "template", "n_pages", "n_labelled", "n_bad", "rejected"
        )
    ) == [
        ("blog.test", "/tag/*", 20, 20, 0, False),
        ("shop.test", "/forum/{n}", 20, 20, 10, False),
        ("shop.test", "/help/{n}", 10, 0, 0, False),
        ("shop.test", "/{item..news}/{n}.html", 80, 80, 2, False),
        ("shop.test", "/{search..tag}/*", 16, 16, 16, True),
        ("tiny.test", "/*", 1, 1, 1, False),
        ("trap.test", "/a/{id}/**", 29, 29, 29, True),
    ]
    purities = dict(collect_sorted_tuples(tree.templates.select("template", "purity")))
    assert (
        purities["/*"] == pytest.approx((1 + 4 * 58 / 166) / 5)
        and purities["/help/{n}"] is None
    )


def test_unseen_urls_use_host_templates_unless_a_rule_matches(tree, pages):
    expected = {
        "https://SHOP.test/tag/new?x=/item/1.html": "block",
        "http://shop.test/search/new": "block",
        "http://shop.test/search/wanted": "allow",
        "http://shop.test/item/77.html": "allow",
        "http://shop.test/help/3": "allow",
        "http://blog.test/tag/new": "allow",
        "http://other.test/tag/new": "allow",
        f"http://trap.test/a/{'f' * 32}/c/d": "block",
    }
    verdicts_df = tree.judge(
        pages((url, None) for url in expected),
        [Rule(ALLOW, "shop.test", "/search/wanted")],
    )
    assert [
        verdict
        for _, verdict in collect_sorted_tuples(
            verdicts_df.select("page_id", "verdict")
        )
    ] == list(expected.values())
    assert not re.search(
        "Python|Pandas|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_outlier_branch_is_not_merged_with_siblings(pages):
    branch_counts = {"a": (1000, 0), "b": (1000, 0), "c": (40, 8)}
    rows = [
        (f"x://h/{segment}/{n}", n < n_bad)
        for segment, (size, n_bad) in branch_counts.items()
        for n in range(size + 1)
    ]
    rows += [("x://h/a/0", True), ("x://h/b/0", True)] * 3
    assert collect_sorted_tuples(
        fit_template_tree(pages(rows)).templates.select("template")
    ) == [("/c/{n}",), ("/{a..c}/{n}",)]


def test_branches_diverging_deep_in_path_are_classified_separately(pages):
    # This site is synthetic test data.
    prefix = "/g/h/i/j/k/l/m/n/o"
    rows = [
        (f"http://deep.test{prefix}/{segment}/{n}", segment == "spam")
        for segment in ("spam", "news")
        for n in range(20)
    ]
    pages_df = pages([*rows, (f"http://deep.test{prefix}/news/1" + "/x" * 500, None)])
    tree = fit_template_tree(pages_df)
    assert collect_sorted_tuples(
        tree.judge(pages_df).select("template", "verdict").distinct()
    ) == [
        (prefix + "/news/{n}", "allow"),
        (prefix + "/news/{n}" + "/*" * 500, "allow"),
        (prefix + "/spam/{n}", "block"),
    ]
    assert len(tree.levels) == 11


def test_edge_case_urls_are_parsed_and_matched_against_rules(frame):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://A.É.COM?x=http://b.net/es/": ("a.É.com", "", None, "allow"),
        "http://com/#/en/": ("com", "/", "com/", "allow"),
        "http://example.com/en/\n1": (
            "example.com",
            "/en/\n1",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://m.www.example.com/en/x": (
            "m.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.net/fr/"
        + "ab/" * 20_000: ("a.net", "/fr/" + "ab/" * 20_000, "net/fr/", "block"),
    }
    pages_df = with_conflicting_columns(
        frame([(None, url, None) for url in expected] * 2, PAGE_SCHEMA)
    )
    verdicts_df = fit_template_tree(pages_df, TemplateSettings(max_depth=2)).judge(
        pages_df, URL_RULES
    )
    assert sorted(
        collect_sorted_tuples(verdicts_df.select("host", "path", "rule", "verdict")),
        key=str,
    ) == sorted([*expected.values()] * 2, key=str)


def test_tree_fitted_on_empty_input_allows_all_urls(pages):
    empty_tree = fit_template_tree(pages([]))
    assert empty_tree.judge(pages([])).collect() == []
    assert (
        empty_tree.judge(pages([("http://a.test/b", None)])).first().verdict == "allow"
    )
