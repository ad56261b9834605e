"""Allow and block rules for web addresses, looked up in a memory-mapped array of digests."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import publish_file

MAX_RULE_BYTES = 1 << 28  # size up to which a rule list is handed to every executor

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST = re.compile(r"[^/?#]*")
_PATH = re.compile(r"[^?#]*")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z in lower case, and the path of an address; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = _HOST.match(rest).group()
    return host.translate(_LOWER), _PATH.match(rest, len(host)).group()


def rule_file(rules: Sequence[tuple[str, str]]) -> bytes:
    """The rules sorted by the 64-bit digest of their text, in the form ``RuleIndex`` maps.

    The number of rules, the digests, the bounds of the texts, one byte per verdict (1 for block),
    and the texts. If a rule occurs with both verdicts, block counts.
    """
    verdicts: dict[str, bool] = {}
    for rule, verdict in rules:
        verdicts[rule] = verdicts.get(rule, False) or verdict == "block"
    texts = [r.encode() for r in verdicts]
    digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
    order = np.argsort(digests, kind="stable")
    texts = [texts[i] for i in order]
    bounds = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    blocks = np.array(list(verdicts.values()), np.uint8)[order]
    head = np.array([len(texts)], np.int64)
    return b"".join([head.tobytes(), digests[order].tobytes(), bounds.tobytes(), blocks.tobytes(), *texts])


class RuleIndex:
    """A rule file mapped into memory: a machine's workers share it, and only probed pages are read."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.bounds = data[8 + 8 * n : 16 + 16 * n].view(np.int64)
        self.blocks = data[16 + 16 * n : 16 + 17 * n]
        self.texts = data[16 + 17 * n :]

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The number of the rule that equals each text, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        first = np.searchsorted(self.digests, digests)
        last = np.searchsorted(self.digests, digests, "right")
        out = np.full(len(texts), -1)
        for i in np.flatnonzero(last > first):
            for rule in range(first[i], last[i]):  # several only if digests collide
                if self.texts[self.bounds[rule] : self.bounds[rule + 1]].tobytes() == texts[i]:
                    out[i] = rule
        return out


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """The longest rule that fits each page's address, and its verdict.

    ``rules`` has ``rule`` (a host, a slash and the beginning of a path, such as ``example.com/en/``)
    and ``verdict`` (``allow`` or ``block``). A rule fits its host and all subdomains, where the
    address's path begins with the rule's. Rules without a slash or with a null never fit.

    Returns one row per page, repeated rows included: ``page_id, host, path, rule`` (null if none
    fits) and ``verdict`` (then ``default``). A null address, or one without ``://``, has an empty
    host and path and fits no rule. Other columns are left out. A rule list over
    ``MAX_RULE_BYTES`` is refused, since every executor gets a copy.
    """
    spark = pages.sparkSession
    usable = rules.select("rule", "verdict").where("instr(rule, '/') > 0 and verdict is not null")
    size = usable.agg(F.sum(F.octet_length("rule") + 17)).first()[0] or 0
    if size > MAX_RULE_BYTES:
        raise ValueError(f"the rules take {size} bytes; at most {MAX_RULE_BYTES} are handed out")
    listed = [(r.rule, r.verdict) for r in usable.collect()]
    path_lengths = sorted({len(r) - r.index("/") for r, _ in listed}, reverse=True)
    most_labels = max((r.partition("/")[0].count(".") + 1 for r, _ in listed), default=0)
    name = publish_file(spark, "url-rules", rule_file(listed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            parts = [host_and_path(u) for u in batch.column("url").to_pylist()]
            row, probes = [], []
            for i, (host, path) in enumerate(parts):
                labels = host.split(".")
                for labels_left in range(1, min(len(labels), most_labels) + 1):
                    domain = ".".join(labels[-labels_left:])
                    fitting = [domain + path[:n] for n in path_lengths if n <= len(path)]
                    probes += [p.encode() for p in fitting]
                    row += [i] * len(fitting)
            rule: list[str | None] = [None] * len(parts)
            verdict = [default] * len(parts)
            found = index.find(probes)
            for k in np.flatnonzero(found >= 0):
                text = probes[k].decode()
                if len(text) > len(rule[row[k]] or ""):
                    rule[row[k]] = text
                    verdict[row[k]] = "block" if index.blocks[found[k]] else "allow"
            hosts, paths = [h for h, _ in parts], [p for _, p in parts]
            columns = [batch.column("page_id"), *(pa.array(x, pa.string()) for x in (hosts, paths, rule, verdict))]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"))
    return rows.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
