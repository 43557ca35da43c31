"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates.  A page is read as a stream of block
tags and text marks.  The streams of a host are aligned one after the other into
one union-free regular expression, the host's wrapper: runs that occur several
times in a row become repeated groups, parts that some pages lack become
optional groups, and text becomes slots, which keep the path of containers they
have on their pages.  The wrapper's slots are then divided into article text and
surroundings (menus, notices, adverts, comments ...), and each page yields the
text of its article slots.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WorkTables, small_batches

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|textarea|select|svg|iframe|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Blocks that hold other blocks; the open ones form a slot's path.
CONTAINERS = BLOCKS - frozenset("h1 h2 h3 h4 h5 h6 hr p".split())
SURROUNDINGS = frozenset("nav footer aside form menu dialog header".split())
# Words in an element's class, id or role that mark surroundings.
SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice popup "
    "modal overlay newsletter subscribe signup comment comments disqus reply replies sidebar related recommended share sharing "
    "social breadcrumb breadcrumbs menu nav navbar navigation footer pagination pager widget login toolbar hidden".split()
)
# Longest run of stream tokens that is recognised as a repeated group.
LONGEST_GROUP = 12
TEXT = "#"
# Streams aligned in one task, and wrappers of a host's parts that are then aligned with each other in one task.
PART_STREAMS = 500
FAN_IN = 16


def _label(name: str, attributes: str) -> str:
    """A tag's name, followed by ``!`` if its class, id, role or style marks surroundings."""
    words = re.findall(r"[a-z]+", " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()) if attributes else ()
    marked = name in SURROUNDINGS or not SURROUNDING_NAMES.isdisjoint(words) or (attributes and _HIDDEN.search(attributes))
    return name + "!" if marked else name


def slots(html: str) -> Iterator[tuple[str, str, str]]:
    """Events of a page in order: (``open``/``close``/``text``/``inline``, label or raw text, path of open containers)."""
    path: list[str] = []
    joined, end = "", 0
    for match in _TOKEN.finditer(html):
        if match.start() > end:
            yield "text", html[end : match.start()], joined
        end = match.end()
        name = (match[3] or "").lower()
        if name not in BLOCKS:
            if name in ("br", "img", "input", "wbr"):
                yield "inline", name, joined
            continue
        if match[2]:
            label = name
            if name in CONTAINERS:
                open_ = [i for i, p in enumerate(path) if p.rstrip("!") == name]
                if open_:
                    label = path[open_[-1]]
                    del path[open_[-1] :]
        else:
            label = _label(name, match[4])
            if name in CONTAINERS:
                path.append(label)
        joined = "/".join(path)
        yield "close" if match[2] else "open", label, joined
    if end < len(html):
        yield "text", html[end:], joined


def stream(html: str, with_paths: bool = False) -> tuple:
    """The page's block tags and text marks, with runs that repeat in a row folded into groups.

    ``with_paths`` adds to each text mark the path of its open containers, so that
    only text in the same place is aligned.
    """
    out: list = []

    def add(token) -> None:
        out.append(token)
        for n in range(1, min(LONGEST_GROUP, len(out) - 1) + 1):
            run = tuple(out[-n:])
            before = out[-n - 1]
            if before == ("+", run):
                del out[-n:]
                return
            if len(out) >= 2 * n and tuple(out[-2 * n : -n]) == run:
                out[-2 * n :] = [("+", run)]
                return

    for kind, value, path in slots(html):
        if kind == "text":
            mark = TEXT + path if with_paths else TEXT
            if value.strip() and (not out or out[-1] != mark):
                add(mark)
        elif kind != "inline":
            add(("/" if kind == "close" else "") + value)
    return tuple(out)


def _parts(wrapper: tuple) -> list[tuple]:
    """The wrapper's tokens, each with the number of the optional group that it stands in (none: it is always there)."""
    found: list[tuple] = []
    for i, token in enumerate(wrapper):
        found += [(t, i) for t in token[1]] if token[0] == "?" else [(token, None)]
    return found


def _optional(parts: list[tuple]) -> list[tuple]:
    """Optional groups of the tokens in ``parts``; tokens stay together if they did before."""
    return [("?", tuple(t for t, *_ in run)) for _, run in groupby(parts, lambda p: p[1:])]


def align(wrapper: tuple, other: tuple) -> tuple:
    """The union-free expression that covers both token streams.

    Optional groups take part token by token and never hold each other, so that the
    expression grows with what is new in a stream, not with the number of streams.
    """
    ours, theirs = _parts(wrapper), _parts(other)
    tokens, others = [t for t, _ in ours], [t for t, _ in theirs]
    result: list = []
    for kind, a, b, c, d in SequenceMatcher(None, tokens, others, autojunk=False).get_opcodes():
        if kind == "equal":
            both = [(t, g, h) for (t, g), (_, h) in zip(ours[a:b], theirs[c:d])]
            for always, run in groupby(both, lambda p: p[1] is None and p[2] is None):
                result += [t for t, *_ in run] if always else _optional(list(run))
            continue
        for one, run in ((ours[a:b], others[c:d]), (theirs[c:d], tokens[a:b])):
            if len(one) == 1 and one[0][0] == ("+", tuple(run)):
                # A single occurrence of a repeated group.
                result += [one[0][0]] if {g for _, g in ours[a:b] + theirs[c:d]} == {None} else _optional(one)
                break
        else:
            result += _optional(ours[a:b]) + _optional(theirs[c:d])
    return tuple(result)


def _flat(wrapper: tuple) -> Iterator[str]:
    for token in wrapper:
        if isinstance(token, tuple):
            yield from _flat(token[1])
        else:
            yield token


def _marked(path: str) -> bool:
    """Whether the path lies in an element that marks an article."""
    return not {"article", "main"}.isdisjoint(path.split("/"))


def _inside(path: str) -> bool:
    """Whether the path lies outside all surroundings; a header inside an article belongs to it."""
    parts = path.split("/")
    start = next((i for i, p in enumerate(parts) if p in ("article", "main")), len(parts))
    return not any(p.endswith("!") and not (p == "header!" and i > start) for i, p in enumerate(parts))


def article_paths(wrapper: tuple) -> set[str]:
    """Paths of the wrapper's slots that can hold article text: all but surroundings."""
    return {t[len(TEXT) :] for t in _flat(wrapper) if t.startswith(TEXT) and _inside(t[len(TEXT) :])}


def article_text(html: str, paths: set[str]) -> str:
    """The blocks of the slots in ``paths``: references decoded, white space made one space, joined by an empty line.

    If the page marks its article (``article`` or ``main``), only slots in there count.
    """
    blocks, parts = [], []
    events = list(slots(html))
    if any(_marked(path) and _inside(path) for path in {path for _, _, path in events}):
        paths = {path for path in paths if _marked(path)}
    for kind, value, path in events:
        if kind == "text":
            if path in paths:
                parts.append(value)
        elif kind == "inline":
            parts.append(" ")
        elif parts:
            blocks.append(" ".join(unescape("".join(parts)).split()))
            parts = []
    if parts:
        blocks.append(" ".join(unescape("".join(parts)).split()))
    return "\n\n".join(b for b in blocks if b)


def _nested(value):
    return tuple(_nested(v) for v in value) if isinstance(value, list) else value


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Null and empty pages, and pages without article text, give an empty text.
    Pages without a url are treated as one host.  Repeated rows stay repeated.
    """
    work = WorkTables(pages.sparkSession, "page-text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = {(h, stream(t, with_paths=True)) for h, t in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())}
            hosts, tokens = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(hosts), pa.array(map(json.dumps, tokens))], ["host", "stream"])

    def infer(table: pa.Table) -> pa.Table:
        tokens = sorted((_nested(json.loads(t)) for t in table.column("stream").to_pylist()), key=repr)
        wrapper = tokens[0]
        for other in tokens[1:]:
            wrapper = align(wrapper, other)
        return pa.table({"host": table.column("host")[:1], "part": table.column("part")[:1], "stream": [json.dumps(wrapper)]})

    distinct = work.save(rows.select("host", "html").mapInArrow(streams, "host string, stream string").distinct(), "streams")
    parts = F.ceil(F.count(F.lit(1)) / PART_STREAMS).alias("parts")
    large = work.save(distinct.groupBy("host").agg(parts).where("parts > 1"), "large_hosts")
    part = F.expr("coalesce(pmod(xxhash64(stream), parts), 0L)").alias("part")
    wrappers = distinct.join(F.broadcast(large), "host", "left").select("host", part, "stream")
    left, round_ = large.agg(F.max("parts")).first()[0] or 1, 0
    while True:
        wrappers = wrappers.groupBy("host", "part").applyInArrow(infer, "host string, part long, stream string")
        wrappers = work.save(wrappers, f"wrappers{round_}")
        if left == 1:
            break
        wrappers = wrappers.withColumn("part", F.floor(F.col("part") / FAN_IN))
        left, round_ = -(-left // FAN_IN), round_ + 1

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 10):
            paths = [sorted(article_paths(_nested(json.loads(w)))) for w in batch.column("stream").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.list_(pa.string()))], ["_host", "paths"])

    # Pages meet the few paths of their host's article slots, never the wrapper itself.
    slots_of = work.save(wrappers.select("host", "stream").mapInArrow(divide, "_host string, paths array<string>"), "paths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pages_ = zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())
            found = [article_text(html, set(paths)) for html, paths in pages_]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = rows.join(slots_of, rows["host"] == slots_of["_host"]).select("page_id", "url", "html", "paths")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")
