from urllib.parse import urlsplit

from tests.llm.support import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import extract_url_aliases, apply_url_rules


def make_rules_df(spark, *rows):
    return spark.createDataFrame(rows, "action string, host string, path string")


def make_canonical_link(href: str) -> str:
    return f'<LINK href="{href}" rel="Canonical">'


def test_resolves_links_and_ignores_comments_and_scripts(spark):
    html = f"""<!-- {make_canonical_link("/commented")} --><script>'{make_canonical_link("/scripted")}'</script>
        {make_canonical_link("../b?x=1&copy=2&amp;y=3")}<link rel=stylesheet href=/style>{make_canonical_link("http://[broken")}
        <base href="//cdn.test/dir/"><meta http-equiv=refresh content="0; URL='next'">
        <meta http-equiv=refresh content=30>"""
    targets_df = extract_url_aliases(
        table(spark, "pages", [(1, "https://a.test/x/y/z", html)])
    ).select("target")
    assert_same_rows(
        targets_df,
        [("https://a.test/x/b?x=1&copy=2&y=3",), ("https://cdn.test/dir/next",)],
    )


def test_block_propagates_to_all_aliases_unless_explicitly_allowed(spark):
    redirects = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(6)
    ] + [(None, "x")]
    redirects += [
        ("http://hop.test/6", "http://BAD.test/uncrawled"),
        ("http://hop.test/6", "http://hop.test/0"),
    ]
    pages = [
        (1, "https://hop.test:443/0?utm_source=mail#top", None),
        (2, "http://mirror.test/", make_canonical_link("//hop.test/3")),
        (3, "http://bad.test/fine/page", make_canonical_link("//hop.test/2")),
        (4, "http://harmless.test/a", make_canonical_link("/b")),
        (5, "http://harmless.test/b", make_canonical_link("/b")),
        (6, "http://hop.test/0?page=2", None),
    ]
    rules_df = make_rules_df(
        spark, ("block", "bad.test", "/"), ("allow", "bad.test", "/fine/")
    )
    verdicts_df = apply_url_rules(
        table(spark, "pages", pages),
        rules_df,
        spark.createDataFrame(redirects, "url string, target string"),
    )
    alias_group = "bad.test/fine/page"
    blocked_via = "http://BAD.test/uncrawled"
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict", "alias_group", "blocked_via"),
        [
            (1, None, "block", alias_group, blocked_via),
            (2, None, "block", alias_group, blocked_via),
            (3, "bad.test/fine/", "allow", alias_group, None),
            (4, None, "allow", "harmless.test/a", None),
            (5, None, "allow", "harmless.test/a", None),
            (6, None, "allow", "hop.test/0?page=2", None),
        ],
    )


def test_handles_edge_case_rows(spark):
    long_host = "a." * 50_000 + "bad.test"
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("bad.test/x", "", "", None, "allow"),
        ("http://notbad.test/x", "notbad.test", "/x", None, "allow"),
        ("http://bad.test?to=://x/y", "bad.test", "", None, "allow"),
        ("x://Ü.BAD.test/A\n#/b", "Ü.bad.test", "/A\n", "bad.test/", "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test", "allow"),
        (f"http://{long_host}/", long_host, "/", "bad.test/", "block"),
    ]
    rules = [("block", "Bad.test", "/")] * 2 + [
        ("block", "tie.test", None),
        ("allow", "tie.test", ""),
    ]
    rules += [("block", None, "/"), (None, "test", "/x"), ("block", "", "")]
    pages_df = with_conflicting_columns(
        table(spark, "pages", [(None, url, "refresh") for url, *_ in expected]), "host"
    )
    actual = apply_url_rules(pages_df, make_rules_df(spark, *rules)).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        expected,
    )
    assert preserves_conflicting_columns(actual)


def test_handles_empty_input(spark):
    assert apply_url_rules(table(spark, "pages", []), make_rules_df(spark)).count() == 0


def test_applies_longest_matching_rule_to_sample_data(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page in read_rows(data_dir, "pages"):
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = [
            (rule["host"] + rule["path"], rule["action"])
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule['host']}") and path.startswith(rule["path"])
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest_match))
    assert_same_rows(
        url_verdicts(spark, data_dir).drop("alias_group", "blocked_via"), expected
    )
