"""URL allowlist and blocklist filtering using a broadcast trie.

The trie is traversed by host label from right to left, then by path segment under each matching host.
Lookup cost therefore depends on the length of the URL, not on the number of rules.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract

from popstrata.llm.documents import text_or_empty
from popstrata.llm.text import ascii_lower

ALLOW, BLOCK = "allow", "block"

# Default broadcast limit, in total characters across all rules. This allows about 400,000 hosts, whose
# trie takes about 400 MB in each Python worker.
MAX_RULE_CHARS = 1 << 23

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A node maps host labels or path segments to child nodes. These non-string sentinel keys link a host to the root
# of its path trie, and a path to the rules that end in the next segment.
_PATHS, _ENDINGS = 0, 1


def build_trie(
    allowlist: Iterable[str], blocklist: Iterable[str], max_chars: int = MAX_RULE_CHARS
) -> dict:
    """Build a trie from ``host/path`` rules. A rule without a slash matches any path, including an empty one."""
    trie, n_chars = {}, 0
    for rule, verdict in chain(
        zip(allowlist, repeat(ALLOW)), zip(blocklist, repeat(BLOCK))
    ):
        if not rule:
            continue
        if (n_chars := n_chars + len(rule)) > max_chars:
            raise ValueError(
                f"The rules hold more than {max_chars} characters, which is too much to broadcast."
            )
        host, slash, path = rule.partition("/")
        *segments, last_segment = (slash + path).split("/")
        node = trie
        for key in (
            *reversed(host.translate(_ASCII_LOWER).split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        node[last_segment] = (len(rule), len(host), rule, verdict)
    return trie


def _iter_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, int, str, str]]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length, rules_by_prefix in node.get(_ENDINGS, {}).items():
                if entry := rules_by_prefix.get(segment[:length]):
                    yield entry
            node = node.get(segment)


def find_longest_match(
    trie: dict, host: str, path: str, default: str
) -> tuple[str | None, str]:
    """Return the longest matching rule and its verdict, or ``(None, default)`` if no rule matches."""
    return max(_iter_matching_rules(trie, host, path), default=(0, 0, None, default))[
        2:
    ]


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (the ASCII-lowercased authority after the first ``://``) and the path, without query or fragment."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), regexp_extract(
        url, _HOST_AND_PATH_PATTERN, 2
    )


def apply_url_rules(
    pages: DataFrame,
    allowlist: Iterable[str],
    blocklist: Iterable[str],
    default: str = ALLOW,
    max_chars: int = MAX_RULE_CHARS,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` for each ``url``, without a shuffle.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins,
    with ties going to the longer host; a rule on both lists blocks. If none matches, ``rule`` is null and the verdict
    is ``default``. A URL that is null or lacks ``://`` has an empty host and path. Null and empty rules are ignored.

    Rows are evaluated independently, so duplicates are preserved and empty input gives empty output. Existing
    columns with any of the four output names are overwritten, and all others pass through.
    """
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        build_trie(allowlist, blocklist, max_chars)
    )

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        decisions = [
            find_longest_match(broadcast_trie.value, host, path, default)
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = extract_host_and_path(text_or_empty("url"))
    decision = match_rules("host", "path")
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )
