"""Brute-force reference implementations of the library's distributed computations."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import permutations

from popstrata.functions.missing import NULL_MARKERS
from tests.tables import read_table


def split_csv(text: str, separator: str) -> list[list[str]] | None:
    """Parse CSV text into rows of fields, character by character. Return None for an unterminated quote."""
    lines = []
    fields = [""]
    state = "start"
    is_blank = True
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if state == "quoted":
            if pair == '""':
                fields[-1] += '"'
                pos += 1
            elif char == '"':
                state = "plain"
            else:
                fields[-1] += char
        elif char == "\n" or pair == "\r\n":
            pos += pair == "\r\n"
            lines += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        else:
            is_blank = False
            if char == separator:
                fields, state = [*fields, ""], "start"
            elif char == '"' and state == "start":
                state = "quoted"
            else:
                fields[-1] += char
                state = "plain"
    return None if state == "quoted" else lines + ([] if is_blank else [fields])


@dataclass
class CsvFile:
    file_id: int
    container: str
    file_name: str
    modified_at: datetime
    content: bytes

    def __post_init__(self):
        self.table_name = self.file_name.split(".")[0]
        self.problem, self.header, self.records = None, [], []
        try:
            lines = split_csv(
                self.content.decode("utf-8-sig"),
                ";" if self.container == "gold" else ",",
            )
        except UnicodeDecodeError:
            self.problem = "bad_encoding"
            return
        if not lines:
            self.problem = "open_quote" if lines is None else "empty"
            return
        for name in lines[0]:
            candidates = (f"{name}.{n}" if n else name for n in range(len(lines[0])))
            self.header.append(
                next(
                    candidate
                    for candidate in candidates
                    if candidate not in self.header
                )
            )
        self.records = lines[1:]

    @property
    def status(self) -> str:
        has_extra_fields = any(
            len(record) > len(self.header) for record in self.records
        )
        return self.problem or ("too_many_fields" if has_extra_fields else "ok")

    def fields(self) -> list[dict[str, str]]:
        """Return each record's raw fields, keyed by column name."""
        return [dict(zip(self.header, record, strict=False)) for record in self.records]

    def values(self) -> list[dict[str, str]]:
        """Return `fields` with null markers omitted."""
        return [
            {name: text for name, text in row.items() if text not in NULL_MARKERS}
            for row in self.fields()
        ]


def load_csv_files(
    data_dir: str, containers: Sequence[str] = ("bronze", "silver", "gold")
) -> list[CsvFile]:
    rows = sorted(read_table(data_dir, "stored_files"), key=lambda row: row["file_id"])
    return [
        CsvFile(**row)
        for row in rows
        if row["container"] in containers and row["file_name"].endswith(".csv")
    ]


def parse_response_counts(body: str | None) -> tuple[int, int, int] | None:
    """Parse the view, like and comment counts of a response body with the standard library's JSON parser."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        statistics = json.loads(body, parse_constant=reject_constant)["items"][0][
            "statistics"
        ]
        raw_counts = [
            str(statistics.get(name, 0))
            for name in ("viewCount", "likeCount", "commentCount")
        ]
    except (AttributeError, LookupError, TypeError, ValueError):
        return None
    return (
        tuple(map(int, raw_counts))
        if all(re.fullmatch("[0-9]{1,15}", text) for text in raw_counts)
        else None
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    if min(len(a), len(b)) < 5:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def count_shared_teams(teams: Iterable[Iterable[str]]) -> dict[str, Counter]:
    """Count the teams shared by each pair of members, omitting members with no partner."""
    counts = defaultdict(Counter)
    for team in teams:
        for member, partner in permutations(set(team), 2):
            counts[member][partner] += 1
    return counts


def compute_page_rank(
    weights: dict[str, Counter], iterations: int = 20
) -> dict[str, float]:
    scores = {node: 1 / len(weights) for node in weights}
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(weights)
            + 0.85
            * sum(scores[v] * w / weights[v].total() for v, w in neighbors.items())
            for node, neighbors in weights.items()
        }
    return scores


def find_root_and_depth(node: Hashable, parents: dict) -> tuple:
    """Return a node's root and depth, or (None, None) if its parent chain contains a cycle."""
    for depth in range(len(parents)):
        if parents[node] is None:
            return node, depth
        node = parents[node]
    return None, None
