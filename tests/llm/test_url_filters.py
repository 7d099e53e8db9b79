"""URL verdicts against regular expressions and a plain search of the domain rules."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from tillroll.llm.url_filters import BLOCKED_GLOBS, DOMAIN_RULES, GlobAutomaton, judge_urls, judged_pages


def as_regex(glob: str) -> re.Pattern:
    parts = {"**": b".*", "*": b"[^/]*"}
    return re.compile(b"".join(parts.get(p) or re.escape(p.encode()) for p in re.findall(r"\*\*|\*|[^*]+", glob)), re.S)


def expected(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
    path = re.split("[?#]", rest[len(host) :])[0]
    fitting = []
    for rule in DOMAIN_RULES:
        domain, slash, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith(slash + start):
            fitting.append(rule)
    rule = max(fitting, key=len, default=None)
    blocked = any(as_regex(g).fullmatch(f".{host}{path}".encode()) for g in BLOCKED_GLOBS)
    return host, path, rule, DOMAIN_RULES[rule] if rule else "block" if blocked else "allow"


def test_automaton():
    random.seed(5)
    text = lambda alphabet, n: "".join(random.choices(alphabet, k=random.randrange(n)))
    globs = [text(["a", "b", "/", "é", "a", "*", "**"], 7) for _ in range(150)]
    urls = [text("ab/é", 14) for _ in range(3000)] + [""]
    found = GlobAutomaton(globs).matches(pa.array([u.encode() for u in urls])[3:])
    assert found.tolist() == [[bool(as_regex(g).fullmatch(u.encode())) for g in globs] for u in urls[3:]]


def test_pages(spark, sf001, odd):
    for tables in (sf001, odd):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
        rows = judged_pages(spark, tables).collect()
        assert len(rows) == len(urls)
        assert all((r.host, r.path, r.rule, r.verdict) == expected(urls[r.page_id]) for r in rows)


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme", "://", "http://", "HTTP://COM", "http://com/", "http://xcom/", "https://A.Example.COM/en/", "http://example.com/en", "http://www.example.com/en/x",
        "http://example.org/a.com/", "http://a.org?u=http://b.net/fr/", "http://b.net/fr/#x", "http://x.net/fr", "http://É.net/es/é?", "http://casino.org/x", "http://a.org/casino", "http://a.org/b/login.php",
        "http://a.org/x.ZIP", "http://a.org/x.zip?y", "http://a.org/\n.zip", "http://b.net/fr/" + "x" * 100_000, "http://com/", "http://a.com:80/",
    ]
    frame = spark.createDataFrame([(k if k else None, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rows = {r.page_id: r for r in judge_urls(frame).collect()}
    assert [tuple(rows[k or None])[1:5] for k in range(len(urls))] == [expected(u) for u in urls]
    assert rows[16].glob == "*casino*/**" and rows[6].glob is None
    assert judge_urls(frame.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(frame, {}, ()).collect()} == {"allow"}
