"""URL filters: many wildcard rules matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL: a dot, the host in lower case and the path
without query and fragment, as in ``.www.example.com/en/page``. In a glob, ``*`` stands for
any characters within the host or one folder, and ``**`` for any characters at all. The
automaton keeps one bit per rule and character of its glob, packed into as many 64-bit
words as that takes (multiword Shift-And). One step over the next byte moves the bits of
all rules, for all URLs of a batch side by side.

Domain rules name a host, which stands for its subdomains too, and the start of a path; the
longest one that fits decides. URLs that none fits are judged by globs for kinds of pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches

ALLOW, BLOCK = "allow", "block"
# Verdicts by host and start of the path.
DOMAIN_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Spam, advertising, pages behind a login or a shop's till, and files that hold no text.
BLOCKED_GLOBS = (
    "*casino*/**", "*poker*/**", "*pills*/**", "*pharmacy*/**", "*porn*/**", "*xxx*/**", "*.ads.*/**", "*.doubleclick.*/**",
    "**/login*", "**/signin*", "**/signup*", "**/register*", "**/cart/**", "**/checkout/**", "**/wp-admin/**", "**/cgi-bin/**",
    "**/*.zip", "**/*.gz", "**/*.exe", "**/*.apk", "**/*.iso", "**/*.jpg", "**/*.jpeg", "**/*.png", "**/*.gif", "**/*.mp3", "**/*.mp4", "**/*.css", "**/*.js",
)
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

_BYTES = np.arange(256)
_RUNS = {"*": _BYTES != ord("/"), "**": _BYTES >= 0}


class GlobAutomaton:
    """Globs side by side, each with a bit for its start and one for every plain character.

    ``moves[b]`` has the bits that byte b leads to from the bit below them, and
    ``stays[b]`` those where a wildcard takes b without moving on.
    """

    def __init__(self, globs: Iterable[str]):
        starts, self.ends, moves, stays = [], [], [], []

        def add(moved_by: np.ndarray) -> None:
            moves.append(moved_by)
            stays.append(np.zeros(256, bool))

        for glob in globs:
            starts.append(len(moves))
            add(np.zeros(256, bool))
            for part in re.findall(r"\*\*|\*|[^*]+", glob):
                if part in _RUNS:
                    stays[-1] |= _RUNS[part]
                else:
                    for byte in part.encode():
                        add(_BYTES == byte)
            self.ends.append(len(moves) - 1)
        self._width = -(-max(1, len(moves)) // 64) * 64
        self.start = self._packed(np.isin(np.arange(len(moves)), starts).reshape(1, -1))
        self.moves, self.stays = (self._packed(np.array(rows, bool).reshape(-1, 256).T) for rows in (moves, stays))

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        """Rows of bits as rows of 64-bit words, lowest bit first."""
        padded = np.pad(bits, ((0, 0), (0, self._width - bits.shape[1])))
        return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view("<u8")

    def matches(self, urls: pa.BinaryArray) -> np.ndarray:
        """Whether each URL (row) matches each glob (column) from end to end."""
        offsets = np.frombuffer(urls.buffers()[1], np.int32)[urls.offset : urls.offset + len(urls) + 1]
        data = np.frombuffer(urls.buffers()[2] or b"", np.uint8)
        # With the longest URLs first, those not yet at their end are always the first rows.
        order = np.argsort(-np.diff(offsets), kind="stable")
        begins, lengths = offsets[:-1][order], np.diff(offsets)[order]
        state = np.repeat(self.start, len(urls), axis=0)
        for at in range(lengths.max(initial=0)):
            going = np.searchsorted(-lengths, -at)
            byte, before = data[begins[:going] + at], state[:going]
            shifted = before << np.uint64(1)
            shifted[:, 1:] |= before[:, :-1] >> np.uint64(63)
            state[:going] = shifted & self.moves[byte] | before & self.stays[byte]
        ends = np.array(self.ends, np.int64)
        found = np.empty((len(urls), len(ends)), bool)
        found[order] = state[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)
        return found


def _judge_batches(batches: Iterator[pa.RecordBatch], rules: Mapping[str, str], globs: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    longest_first = sorted(rules, key=len, reverse=True)
    automaton = GlobAutomaton([*(f"*.{rule}**" for rule in longest_first), *globs])
    # One more name than there are rules or globs: none.
    rule_names, glob_names = pa.array([*longest_first, None], pa.string()), pa.array([*globs, None], pa.string())
    by_rule = np.array([*(rules[rule] for rule in longest_first), ""], object)
    for batch in batches:
        found = automaton.matches(batch["canonical"].cast(pa.binary()))
        none = np.ones((len(found), 1), bool)
        rule = np.hstack([found[:, : len(rules)], none]).argmax(axis=1)
        glob = np.where(rule == len(rules), np.hstack([found[:, len(rules) :], none]).argmax(axis=1), len(globs))
        verdict = np.where(rule < len(rules), by_rule[rule], np.where(glob < len(globs), BLOCK, ALLOW))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["host"], batch["path"], rule_names.take(pa.array(rule)), pa.array(verdict, pa.string()), glob_names.take(pa.array(glob))],
            ["page_id", "host", "path", "rule", "verdict", "glob"],
        )


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = DOMAIN_RULES, globs: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """Per page: host, path, verdict, and the domain rule or the glob that decided it.

    Needs ``page_id`` and ``url``; other columns are ignored. The host is what stands
    between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case;
    the path goes on to ``?`` or ``#``. The longest domain rule that fits gives its
    verdict. Otherwise a page that matches a glob is blocked, and any other one allowed.

    A null URL, or one without ``://``, has an empty host and path, and is allowed.
    Repeated rows and rows without an id are judged one by one; no rows give no rows.
    """
    part = lambda k: F.coalesce(F.regexp_extract("url", HOST_AND_PATH, k), F.lit(""))
    split = pages.select("page_id", F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path"))
    canonical = split.withColumn("canonical", F.concat(F.lit("."), "host", "path"))
    judge = partial(_judge_batches, rules=dict(rules), globs=tuple(globs))
    return map_batches(canonical, judge, "page_id long, host string, path string, rule string, verdict string, glob string")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
