"""Allow or block URLs by looking up the longest matching rule in a broadcast trie."""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.tasks import broadcast_model
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"
# A trie built from this many pattern characters (about 100,000 rules) uses roughly 80 MB per worker.
BLOCK_CHARACTERS = 2_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict on a host, its subdomains, and the paths there that start as given: ``example.com/en/``."""

    verdict: str
    pattern: str


class RuleTrie:
    """A trie keyed by host labels from right to left, then by path segments.

    Nodes are integer ids, with 0 as the root. Each rule is stored at its last node, keyed by the prefix
    that the next path segment must match.
    """

    # Sentinel edge from a host to its paths. It cannot collide with a host label.
    _PATHS = "/"

    def __init__(self, rules: Iterable[Rule]):
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[int, dict[str, Rule]] = {}
        for rule in rules:
            self._insert(rule)

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the longest pattern. Block rules win ties."""
        return max(self._matches(host, path.split("/")), key=_precedence, default=None)

    def _insert(self, rule: Rule) -> None:
        host, slash, path = (rule.pattern or "").partition("/")
        if rule.verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {rule}"
            )
        labels = host.translate(str.maketrans(_UPPER, _LOWER)).split(".")
        *segments, prefix = (slash + path).split("/")
        node = 0
        for edge in (*reversed(labels), self._PATHS, *segments):
            node = self._children.setdefault((node, edge), len(self._children) + 1)
        node_rules = self._rules.setdefault(node, {})
        node_rules[prefix] = max(rule, node_rules.get(prefix, rule), key=_precedence)

    def _matches(self, host: str, segments: list[str]) -> Iterator[Rule]:
        domain_node = 0
        for label in reversed(host.split(".")):
            if not (domain_node := self._children.get((domain_node, label))):
                return
            node = self._children.get((domain_node, self._PATHS))
            for segment in segments:
                if not node:
                    break
                yield from _iter_prefix_rules(segment, self._rules.get(node, {}))
                node = self._children.get((node, segment))


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add host, path, rule and verdict columns based on ``url``. Unmatched URLs get the ``default`` verdict.

    Rules are split into chunks of about ``block_characters``, each broadcast as a trie. The first trie is applied
    to every row. Any others are applied only to distinct (host, path) pairs, and the matches are joined back once.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs from
    there to ``?`` or ``#``. If the URL is null or has no ``://``, both are empty and no rule matches. URLs are
    never truncated, and duplicate rows are preserved. Existing columns with the four output names are
    overwritten; all others are kept. Empty input returns no rows.
    """
    default_columns = {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    classified_df = pages.withColumns(
        {"host": extract_host("url"), "path": _url_part("url", 2), **default_columns}
    )
    rule_chunks = _blocks(rules, block_characters)
    first_chunk = next(rule_chunks)
    if second_chunk := next(rule_chunks, None):
        classified_df = _join_rule_matches(
            classified_df, chain([second_chunk], rule_chunks)
        )
    return _apply_trie(
        classified_df, broadcast_model(pages.sparkSession, RuleTrie(first_chunk))
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host from a URL, as described in `classify_urls`."""
    return F.translate(_url_part(url, 1), _UPPER, _LOWER)


def _blocks(rules: Iterable[Rule], max_characters: int) -> Iterator[list[Rule]]:
    chunk, n_characters = [], 0
    for rule in map(Rule._make, rules):
        if n_characters >= max_characters:
            yield chunk
            chunk, n_characters = [], 0
        chunk.append(rule)
        n_characters += len(rule.pattern or "")
    yield chunk


def _join_rule_matches(df: DataFrame, rule_chunks: Iterable[list[Rule]]) -> DataFrame:
    """Join each row to its best matching rule across all chunks, broadcasting one chunk at a time."""
    with workspace(df.sparkSession, "urls") as checkpoint:
        distinct_urls_df = df.select("host", "path", "rule", "verdict").distinct()
        for chunk in rule_chunks:
            trie = broadcast_model(df.sparkSession, RuleTrie(chunk))
            distinct_urls_df = checkpoint(_apply_trie(distinct_urls_df, trie), "places")
            trie.destroy()
        matches_df = materialize(distinct_urls_df.filter("rule IS NOT NULL"), "matches")
    updated_row = (
        F.col("row")
        .withField("rule", F.col("rule"))
        .withField("verdict", F.coalesce("verdict", "row.verdict"))
    )
    keyed_df = df.select("host", "path", F.struct("*").alias("row"))
    return (
        lookup(keyed_df, matches_df, ["host", "path"])
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _apply_trie(df: DataFrame, trie: Broadcast) -> DataFrame:
    best_rule = _best_rule(trie)
    return df.withColumns(
        {"rule": best_rule["pattern"], "verdict": best_rule["verdict"]}
    )


def _best_rule(trie: Broadcast) -> Column:
    """Return the trie's match for each row, unless the row's current rule takes precedence."""

    def resolve_rule(host: str, path: str, verdict: str, pattern: str | None) -> Rule:
        matched = trie.value.longest_match(host, path)
        current = Rule(verdict, pattern)
        return (
            max(matched, current, key=_precedence)
            if matched and pattern
            else matched or current
        )

    def longest_match(
        hosts: pa.Array, paths: pa.Array, verdicts: pa.Array, patterns: pa.Array
    ) -> pa.Array:
        best_rules = map(
            resolve_rule,
            *(column.to_pylist() for column in (hosts, paths, verdicts, patterns)),
        )
        return pa.array(best_rules, pa.struct(dict.fromkeys(Rule._fields, pa.string())))

    return F.arrow_udf(longest_match, "verdict STRING, pattern STRING")(
        "host", "path", "verdict", "rule"
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _iter_prefix_rules(segment: str, rules: dict[str, Rule]) -> Iterator[Rule]:
    """Yield rules keyed by a prefix of ``segment``, scanning the rules or the prefixes, whichever are fewer."""
    prefixes = (
        rules
        if len(rules) <= len(segment)
        else (segment[:end] for end in range(len(segment) + 1))
    )
    return (
        rules[prefix]
        for prefix in prefixes
        if prefix in rules and segment.startswith(prefix)
    )


def _precedence(rule: Rule) -> tuple:
    return len(rule.pattern), rule.verdict == BLOCK, rule.pattern
