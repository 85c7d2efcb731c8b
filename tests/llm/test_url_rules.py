"""Rules decide urls, and aliases inherit blocks unless one of them is allowed."""

import random

import pytest

from eventide.llm.components import connected_components
from eventide.llm.url_rules import RULES, judge_urls

LINK = '<html><link href="{}" rel="canonical"></html>'
MOVED = '<meta http-equiv="refresh" content="0; url={}">'

# urls made up for the test: url, html, host, path, rule, verdict
CASES = [
    (None, None, "", "", None, "allow"),
    ("no scheme", "", "", "", None, "allow"),
    ("HTTP://A.Example.ORG/es/X?q#f", "", "a.example.org", "/es/X", "example.org/es/", "block"),
    ("http://example.org/en/123", "", "example.org", "/en/123", "example.org/en/1", "block"),
    ("http://example.org?x=/en/1", "", "example.org", "", None, "allow"),
    ("http://notexample.org/es/", "", "notexample.org", "/es/", "org/", "allow"),
    ("http://x.com/de/a", "", "x.com", "/de/a", "com/de/", "block"),
    ("http://com/fr/", "", "com", "/fr/", "com/fr/", "allow"),
    # a.net names b.net, which redirects to a blocked address: both are blocked
    ("http://a.net/1", LINK.format("http://b.net/2"), "a.net", "/1", None, "block"),
    ("http://b.net/2", MOVED.format("http://x.com/de/a"), "b.net", "/2", None, "block"),
    # one page of the same host; another host is only an alias when a link says so
    ("https://a.net/1.html", "", "a.net", "/1.html", None, "block"),
    ("https://www.a.net/1", "", "www.a.net", "/1", None, "allow"),
    ("https://m.a.net/1", LINK.format("http://a.net/1"), "m.a.net", "/1", None, "block"),
    # linked to a blocked and to an allowed address: the explicit allow wins
    ("http://c.net/", LINK.format("http://x.com/de/b"), "c.net", "/", None, "allow"),
    ("http://x.com/fr/b", LINK.format("http://c.net/"), "x.com", "/fr/b", "com/fr/", "allow"),
    ("http://x.com/de/b", "", "x.com", "/de/b", "com/de/", "block"),
]


def test_verdicts(spark):
    rows = [(i, c[0], c[1], "x") for i, c in enumerate(CASES)]
    pages = spark.createDataFrame(rows + rows[2:3], "page_id long, url string, html string, verdict string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[r.page_id][2:], CASES[r.page_id]


def plain_verdicts(pages, rules):
    """The same by hand: the longest fitting rule, else what the linked addresses say."""
    def rule(host, path):
        fits = [(len(r), r, v) for v, r in rules for h, p in [r.split("/", 1)]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return max(fits, default=(0, None, None))[1:]

    linked = {}
    for a, b in pages:
        for x in (a, b or a):
            linked.setdefault(x, {x})
        group = linked[a] | linked[b or a]
        for x in group:
            linked[x] = group
    out = []
    for a, _ in pages:
        found = {rule(*x)[1] for x in linked[a]} - {None}
        name, verdict = rule(*a)
        out.append((*a, name, verdict or ("block" if found == {"block"} else "allow")))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_a_search_by_hand(spark, seed):
    r = random.Random(seed)
    page = lambda: (r.choice(["", "www.", "m."]) + r.choice(["x.com", "example.org", "b.net", "c.net", "com"]),
                    r.choice(["/de/", "/fr/", "/es/", "/en/", "/"]) + str(r.randrange(12)))
    pages = [(page(), page() if r.random() < .3 else None) for _ in range(400)]
    rows = [(i, f"http://{a[0]}{a[1]}?q", b and r.choice([LINK, MOVED]).format(f"https://{b[0]}{b[1]}") + "x" * 9000)
            for i, (a, b) in enumerate(pages)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    want = plain_verdicts(pages, RULES)
    assert [(x.host, x.path, x.rule, x.verdict) for x in sorted(got)] == want
    assert {w[3] for w in want if w[2] is None} == {"allow", "block"}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


def test_components_of_chains_stars_and_copies(spark):
    edges = ([(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
             + [(200, 1), (1, 200), (200, 1)])
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}, 1: 1, 200: 1}
