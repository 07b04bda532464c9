import random
import re

from marquee.llm import url_filters

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("com", "/de/", "block"), ("x.com", "", "block"), ("x.com", "", "allow")]
RULE_SCHEMA = "host string, path string, verdict string"


def split(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule_for(url):
    host, path = split(url)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p) and host]
    best = max(fits, key=lambda f: f[:2], default=None)
    return (best[2], min(f[3] for f in fits if f[2] == best[2])) if best else (None, None)


def judged(pages, links):
    """Verdicts by walking the aliases of every page."""
    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = []
    for page, url in pages:
        rule, verdict = rule_for(url)
        seen, todo = set(), [url]
        while todo:
            u = todo.pop()
            if u not in seen:
                seen.add(u)
                todo += near.get(u, ())
        said = {rule_for(u)[1] for u in seen}
        out.append((page, url, *split(url), rule, verdict or ("block" if "block" in said and "allow" not in said else "allow")))
    return sorted(out, key=str)


def made_up_urls(rng, n):
    hosts = ["example.org", "www.Example.org", "a.b.example.com", "com", "myexample.org", "example.net", "x.com", "m.x.com:80", "é.net", ""]
    paths = ["", "/", "/es/1", "/en/12", "/en/2", "/fr/", "/de/x?u=http://a.org/", "/de", "?q=/de/", "#/fr/", "/fr//a\nb"]
    return [rng.choice(["http://", "https://", "x://"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "#t", "/z", "0"])
            for _ in range(n)] + [None, "", "no address", "://", "http:/example.org/es/", "http://" + "a." * 3000 + "org/" + "p" * 9000]


def test_verdicts_equal_a_walk_over_aliases(make):
    rng = random.Random(3)
    urls = made_up_urls(rng, 300)
    pages = [(i if i % 40 else None, u) for i, u in enumerate(urls + urls[:20])]
    links = [(rng.choice(urls[80:]), rng.choice(urls[80:])) for _ in range(60)] + [("http://new.example.net/", "http://b.com/de/")]
    links += [(u, "http://hub.net/") for u in urls[:80] if rule_for(u)[0] is None] + [("http://hub.net/", "http://gone.com/de/")]
    got = url_filters.judge_urls(make([(*p, "other", 1) for p in pages], "page_id long, url string, verdict string, n int"),
                                 make(RULES, RULE_SCHEMA), make(links, "url string, alias string"))
    assert got.columns == ["page_id", "url", "n", "host", "path", "rule", "verdict"]
    rows = sorted((tuple(r) for r in got.drop("n").collect()), key=str)
    assert rows == judged(pages, links)
    assert {r[5] for r in rows if r[4] is None} == {"allow", "block"}


def test_pages_name_their_aliases(make):
    # Made-up markup.
    pages = [("http://a.net/x/y?q", '<LINK href="/z" rel="canonical"><link rel=icon href=i>'),
             ("http://a.net/x/y", "<link rel='canonical' href='//b.net/z'>"),
             ("http://a.net/x/y", "<meta http-equiv=refresh content='0; url=w.html'>"),
             ("http://a.net", "<link\nrel=canonical\nhref=https://c.net/>"), ("http://a.net/", "canonical refresh"), (None, None)]
    got = [r["alias"] for r in url_filters.declared_aliases(make(pages, "url string, html string")).collect()]
    assert sorted(got) == ["http://a.net/x/w.html", "http://a.net/z", "http://b.net/z", "https://c.net/"]


def test_empty_tables(make):
    pages, rules, links = make([], "page_id long, url string"), make([], RULE_SCHEMA), make([], "url string, alias string")
    assert url_filters.judge_urls(pages, make(RULES, RULE_SCHEMA), links).count() == 0
    one = url_filters.judge_urls(make([(1, "http://b.com/de/")], "page_id long, url string"), rules, links).first()
    assert tuple(one) == (1, "http://b.com/de/", "b.com", "/de/", None, "allow")
