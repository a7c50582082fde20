"""Allow or block web pages by URL rules.

A rule is a host and a path, such as ``example.com/en/``; ``*`` in the path
stands for any characters.  It fits the host itself and its subdomains when the
page's path starts with the rule's path.  Each rule is filed under its rarest
whole literal token (the one fewest rules share).  A URL's own tokens fetch
the few rules that could fit, and only those run their regular expression, so
the cost per page hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardspark.llm.common import corpus_table

#: The list is sent to every executor; a longer one is refused.
MAX_RULES = 1_000_000

PAGE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

_TOKEN = re.compile(r"[A-Za-z0-9]+")
#: Tokens of a rule's path that stand whole in every URL it fits: something that is no letter, digit or * ends them.
_WHOLE = re.compile(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])")
_UPPER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


class RuleIndex:
    """Rules filed under their rarest literal token."""

    def __init__(self, rules: Sequence[tuple[str, str]]):
        parsed = []
        for text, verdict in rules:
            host, slash, path = text.partition("/")
            host = host.translate(_UPPER)
            path = ".*".join(re.escape(part) for part in (slash + path).split("*")) or "(?=/|$)"
            pattern = re.compile((rf"(?:[^/]*\.)?{re.escape(host)}" if host else "[^/]*") + path, re.DOTALL)
            tokens = _TOKEN.findall(host) + _WHOLE.findall(text[text.find("/"):] if slash else "")
            parsed.append((text, verdict, pattern, tokens))
        shared = Counter(t for *_, tokens in parsed for t in set(tokens))
        self.by_token: dict[str | None, list] = defaultdict(list)
        for text, verdict, pattern, tokens in parsed:
            key = min(tokens, key=lambda t: (shared[t], -len(t), t)) if tokens else None
            self.by_token[key].append((text, verdict, pattern))

    def judge(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of equally long ones the first in text order."""
        best = None
        for token in {None, *_TOKEN.findall(host), *_TOKEN.findall(path)}:
            for text, verdict, pattern in self.by_token.get(token, ()):
                if (best is None or (-len(text), text) < (-len(best[0]), best[0])) and pattern.match(host + path):
                    best = (text, verdict)
        return best


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``key``, host, path, the deciding rule (null: none fits) and the verdict.

    One pass without a shuffle.  A null URL, or one without ``://``, has an
    empty host and path.  Pages that no rule fits get ``default``.  Repeated rows
    stay; other columns of ``pages`` are neither read nor returned.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every executor")
    rules = list(rules)

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules)
        for batch in batches:
            split = [split_url(u) for u in batch.column(1).to_pylist()]
            found = [index.judge(*s) or (None, default) for s in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), pa.string()) for c in (*zip(*split), *zip(*found)))]
                if split else [batch.column(0), *[pa.array([], pa.string())] * 4],
                names=["key", "host", "path", "rule", "verdict"])

    chosen = pages.select(pages[key].alias("key"), pages[url].alias("url"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(judged, f"key {kind}, host string, path string, rule string, verdict string") \
        .withColumnRenamed("key", key)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the standing page rules on every page of the crawl."""
    return judge_urls(corpus_table(spark, root, "pages"), PAGE_RULES)
