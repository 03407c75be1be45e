"""URL allowlist and blocklist matching, using a trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import Columns, add_columns, sliced, sanitize_text_column

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# The trie is broadcast, so its size is capped at about half a million domains, or 250 MB in a Python worker.
MAX_RULE_CHARACTERS = 8_000_000
# Each node maps a host label or path segment to a child node. Neither can contain a slash, so these sentinel keys are
# safe. PATHS holds a host's path subtree; ENDINGS holds the rules ending at a path node, keyed by next-segment prefix.
PATHS, ENDINGS = "/", "//"


def build_trie(
    allow: Iterable[str],
    block: Iterable[str],
    max_characters: int = MAX_RULE_CHARACTERS,
) -> dict:
    """Build a trie from rules such as `example.com/de/`. The blocklist takes precedence for a rule on both lists."""
    root, total_characters = {}, 0
    for entry, verdict in chain(
        ((entry, ALLOW) for entry in allow), ((entry, BLOCK) for entry in block)
    ):
        total_characters += len(entry)
        if total_characters > max_characters:
            raise ValueError(
                f"the rules hold more than {max_characters} characters, too many to broadcast"
            )
        host, slash, path = entry.partition("/")
        if not host:
            raise ValueError(f"rule {entry!r} names no host")
        host = host.encode().lower().decode()
        *segments, prefix = (slash + path).split("/")
        node = root
        for key in (*reversed(host.split(".")), PATHS, *segments, ENDINGS):
            node = node.setdefault(key, {})
        node[prefix] = (host + slash + path, verdict)
    return root


def find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    """Yield each matching (rule, verdict) pair, from the shortest host to the longest."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(PATHS)
        for segment in segments:
            if node is None:
                break
            rules = node.get(ENDINGS, {})
            candidates = (
                rules
                if len(rules) <= len(segment)
                else (segment[:end] for end in range(len(segment) + 1))
            )
            yield from (
                rules[prefix]
                for prefix in candidates
                if prefix in rules and segment.startswith(prefix)
            )
            node = node.get(segment)


def apply_url_rules(
    pages: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    url_col: str = "url",
    default: str = ALLOW,
    max_characters: int = MAX_RULE_CHARACTERS,
) -> DataFrame:
    """Add each URL's `host`, `path`, matched `rule` and `verdict` without a shuffle.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, so it includes any port or
    user name; the path follows up to `?` or `#`. A rule matches its host and all subdomains by path prefix. The
    longest rule wins, with ties broken by the longer host. If no rule matches, `rule` is null and the verdict is
    `default`. The same applies to null URLs and URLs without `://`, whose host and path are empty. Rows are evaluated
    independently, and existing columns with these four names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        build_trie(allow, block, max_characters)
    )

    def classify_url(trie: dict, location: str) -> tuple[str, str, str | None, str]:
        host, slash, rest = location.partition("/")
        matches = sorted(
            find_matching_rules(trie, host, slash + rest),
            key=lambda match: len(match[0]),
        )
        return host, slash + rest, *(matches[-1] if matches else (None, default))

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        trie = broadcast_trie.value
        for locations in sliced(batches):
            yield list(
                zip(
                    *(
                        classify_url(trie, location)
                        for location in locations.to_pylist()
                    )
                )
            )

    host, path = (
        F.regexp_extract(sanitize_text_column(url_col), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    location = F.concat(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path
    )
    return add_columns(
        pages,
        location,
        "host string, path string, rule string, verdict string",
        classify_batches,
    )
