"""Tests for URL allowlist and blocklist rules. All URLs are synthetic."""

import random

import pytest

from popstrata.llm import queries
from popstrata.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_trie,
    apply_url_rules,
    find_longest_match,
)
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_matches_definition,
    get_executed_plan,
    with_conflicting_columns,
    write_corpus,
)

EXPECTED_URL_DECISIONS = {
    "https://shop.com/x": ("shop.com", "/x", "com/", ALLOW),
    "http://A.Example.COM/en/1?x=/#y": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "x://É.net/es/a\nb://c": ("É.net", "/es/a\nb://c", "net/es/", BLOCK),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
    "http://example.com?/en/": ("example.com", "", None, ALLOW),
    f"://{'a.' * 20_000}net/fr/{'b/' * 20_000}": (
        f"{'a.' * 20_000}net",
        f"/fr/{'b/' * 20_000}",
        "net/fr/",
        BLOCK,
    ),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_url_rules_produce_expected_decisions(spark):
    pages_df = with_conflicting_columns(
        literal_table(
            spark, [(url,) for url in EXPECTED_URL_DECISIONS] * 2, "url string"
        )
    )
    result_df = apply_url_rules(pages_df, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
    assert result_df.columns == pages_df.columns
    expected = [
        (url, *decision, "extra") for url, decision in EXPECTED_URL_DECISIONS.items()
    ] * 2
    assert_rows(
        result_df.select("url", "host", "path", "rule", "verdict", "score"), expected
    )


def test_query_on_sample_data_uses_one_trie_lookup_and_no_shuffle(spark, small_dir):
    assert_matches_definition(queries.url_verdicts, spark, small_dir)
    plan = get_executed_plan(queries.url_verdicts(spark, small_dir))
    assert plan.count("decide(") == 1 and "Exchange" not in plan and "html" not in plan


@pytest.mark.parametrize(
    "rows",
    [[(None, url) for url in EXPECTED_URL_DECISIONS] * 2, []],
    ids=["odd", "empty"],
)
def test_query_matches_definition_on_edge_cases(spark, tmp_path, rows):
    assert_matches_definition(
        queries.url_verdicts, spark, write_corpus(tmp_path, pages=rows)
    )


def test_trie_lookup_matches_brute_force():
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        path = (
            "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))
            if rng.random() < 0.9
            else ""
        )
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))), path

    rules = [(*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(80)]
    rule_lists = (
        [host + path for host, path, verdict in rules if verdict == action]
        for action in (ALLOW, BLOCK)
    )
    trie = build_trie(*rule_lists)
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matches = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        assert (
            find_longest_match(trie, host, path, "none")
            == max(matches, default=(0, 0, None, "none"))[2:]
        )


def test_tie_break_prefers_longer_host_then_block_rule():
    trie = build_trie(["a.org/", "B.org/", None, ""], ["org/ab", "b.org/"])
    assert find_longest_match(trie, "a.org", "/abc", BLOCK) == ("a.org/", ALLOW)
    assert find_longest_match(trie, "b.org", "/", ALLOW) == ("b.org/", BLOCK)


def test_rejects_rules_exceeding_broadcast_limit():
    with pytest.raises(ValueError, match="too much to broadcast"):
        build_trie(["a.org/"], ["b.org/"], max_chars=11)
