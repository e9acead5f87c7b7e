"""URL filter: all wildcard rules are matched at once by one bit-parallel automaton.

A rule is a glob over the canonical URL, which is a dot, the lower-case host and the path. ``*`` stands for any
characters but ``/``, ``**`` for any characters. Every character of every rule owns one bit of a state that
spans several 64-bit words; reading a byte shifts the state and masks it, which advances all rules together.
Tasks run it over many URLs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.text_arrays import utf8


@dataclass(frozen=True)
class UrlRule:
    """A glob with its verdict. Named rules go before unnamed ones, then longer ``weight``, then list order."""

    glob: str
    verdict: str
    name: str | None = None

    @property
    def weight(self) -> int:
        return len(self.name if self.name is not None else self.glob)


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and a path prefix, as in ``example.org/en/``."""
    return UrlRule(f"*.{site}**", verdict, site)


#: Hosts that advertise rather than inform, for URLs that no named rule covers.
SPAM_HOSTS = tuple(UrlRule(f"*{word}**", "block") for word in ("casino", "cheap-pills", "spam", "viagra"))


class GlobAutomaton:
    """Shift-And masks of a list of globs; state bits beyond 64 carry over into the next word."""

    def __init__(self, globs: Sequence[str]):
        symbols: list[tuple[int, int]] = []  # per bit: the byte it expects (-1: start of a rule), its wildcard
        self.last = []
        for glob in globs:
            symbols.append((-1, 0))
            raw, i = glob.encode(), 0
            while i < len(raw):
                stars = len(raw[i:]) - len(raw[i:].lstrip(b"*"))
                if stars:
                    symbols[-1] = (symbols[-1][0], max(symbols[-1][1], min(stars, 2)))
                else:
                    symbols.append((raw[i], 0))
                i += max(1, stars)
            self.last.append(len(symbols) - 1)
        self.words = max(1, -(-len(symbols) // 64))
        self.first = np.zeros(self.words, np.uint64)
        self.enter, self.stay = np.zeros((256, self.words), np.uint64), np.zeros((256, self.words), np.uint64)
        for at, (byte, wildcard) in enumerate(symbols):
            word, bit = at // 64, np.uint64(1 << (at % 64))
            if byte < 0:
                self.first[word] |= bit
            else:
                self.enter[byte, word] |= bit
            if wildcard:
                self.stay[:, word] |= bit
            if wildcard == 1:
                self.stay[ord("/"), word] &= ~bit

    def matches(self, column: pa.Array) -> np.ndarray:
        """Which texts match which globs as a whole (text, glob)."""
        data, bounds = utf8(column)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.first, (len(lengths), 1))
        reading = len(order)
        for step in range(int(lengths.max(initial=0))):
            while reading and lengths[order[reading - 1]] <= step:
                reading -= 1
            byte, now = data[bounds[order[:reading]] + step], state[:reading]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:reading] = (moved & self.enter[byte]) | (now & self.stay[byte])
        out = np.zeros((len(lengths), len(self.last)), bool)
        for rule, at in enumerate(self.last):
            out[order, rule] = (state[:, at // 64] >> np.uint64(at % 64)) & np.uint64(1)
        return out


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict, glob`` for every row of ``pages``.

    ``rule`` names the deciding named rule and ``glob`` the deciding glob; both are null where none matches and
    the verdict is ``otherwise``. A null URL or one without ``://`` has an empty host and path. Repeated rows
    stay.
    """
    rank = sorted(range(len(rules)), key=lambda i: (rules[i].name is None, -rules[i].weight, i))
    ranked = [rules[i] for i in rank]
    automaton = GlobAutomaton([r.glob for r in ranked])
    names, globs, verdicts = (np.array([*values, last], object) for values, last in (
        ([r.name for r in ranked], None), ([r.glob for r in ranked], None), ([r.verdict for r in ranked], otherwise)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = automaton.matches(rows.column("canonical"))
            best = np.where(found.any(1), found.argmax(1), len(ranked)) if ranked else np.zeros(len(found), int)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("page_id", "host", "path")), *(pa.array(v[best], pa.string())
                                                                          for v in (names, verdicts, globs))],
                ["page_id", "host", "path", "rule", "verdict", "glob"])

    host = F.translate(F.coalesce(F.regexp_extract("url", _PARTS, 1), F.lit("")), _UPPER, _LOWER)
    path = F.coalesce(F.regexp_extract("url", _PARTS, 2), F.lit(""))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("canonical", F.concat(F.lit("."), "host", "path"))
            .mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, glob string"))
