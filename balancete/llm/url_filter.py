"""Allowing and blocking URLs by the longest rule that fits host and path.

The rules form a trie over the host's labels from the last to the first and from there over path segments. It is
as large as the list of rules, whatever the number of URLs, and goes to every task with the function.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ALLOW, BLOCK = "allow", "block"


@dataclass
class Node:
    """A host label or path segment: what may follow, and the rules that end here."""

    next: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None  # of a host's rules that name a path
    rules: list[tuple[str, tuple[int, int, bool], str]] = field(default_factory=list)  # beginning of the next segment, rank, rule

    def child(self, name: str) -> Node:
        return self.next.setdefault(name, Node())


def build_trie(rules: list[tuple[str, str]]) -> Node:
    """Trie of (verdict, rule) pairs; a rule is a host, or a host and the beginning of a path, like `example.org/en/`."""
    root = Node()
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"verdict {verdict!r} of rule {rule!r}")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.child(label)
        rank = (len(rule), len(host), verdict == BLOCK)
        if slash:
            node.paths = node = node.paths or Node()
            *whole, path = path.split("/")
            for segment in whole:
                node = node.child(segment)
        node.rules.append((path, rank, rule))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z only) and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [rest.find(c) for c in "?#"]
    rest = rest[: min((e for e in ends if e >= 0), default=len(rest))]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def longest_rule(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """(verdict, rule) of the longest rule that fits; of equally long ones that with the longer host, then the one that blocks."""
    best = None
    segments = path.split("/")[1:]
    node = trie
    for label in reversed(host.split(".")):
        node = node.next.get(label)
        if node is None:
            break
        fits = [(rank, rule) for _, rank, rule in node.rules]
        below = node.paths
        for segment in segments:
            if below is None:
                break
            fits += [(rank, rule) for start, rank, rule in below.rules if segment.startswith(start)]
            below = below.next.get(segment)
        best = max([*fits, *([best] if best else [])], default=None)
    return (BLOCK if best[0][2] else ALLOW, best[1]) if best else None


def judge(url: Column | str, rules: list[tuple[str, str]], otherwise: str = ALLOW) -> Column:
    """Struct of host, path, rule and verdict for a URL column. A URL that no rule fits has a null rule and the verdict `otherwise`."""
    trie = build_trie(rules)

    @arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def verdict_of(urls: pa.Array) -> pa.Array:
        rows = []
        for u in urls:
            host, path = split_url(u.as_py())
            verdict, rule = longest_rule(trie, host, path) or (otherwise, None)
            rows.append((host, path, rule, verdict))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=["host", "path", "rule", "verdict"])

    return verdict_of(url)
