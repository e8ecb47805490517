"""URL rules and trust over host links, against plain Python."""

from collections import defaultdict

import pytest

from sluice.llm import hosts

RULES = {"good.net/": "allow", "bad.net/": "block", "good.net/ads/": "block"}


@pytest.mark.parametrize(("url", "host", "path"), [
    (None, "", ""), ("no scheme", "", ""), ("http://A.É.Com", "a.É.com", ""), ("x://h/p/a?q://z/y#f", "h", "/p/a"),
    ("https://h?x", "h", ""), ("https://h#x/y", "h", ""), ("://h/\nb", "h", "/\nb"), ("", "", "")])
def test_url_parts(spark, url, host, path):
    df = spark.createDataFrame([(url,)], "url string")
    assert tuple(df.select(*hosts.url_parts("url")).first()) == (host, path)


def slow_scores(links, seeds, steps=10):
    out, back = defaultdict(dict), defaultdict(dict)
    for source, target, weight in links:
        out[source][target] = back[target][source] = weight
    totals = []
    for edges, kind in ((out, 0), (back, 1)):
        moving = {host: scores[kind] for host, scores in seeds.items()}
        total = dict(moving)
        for _ in range(steps):
            onward = defaultdict(float)
            for host, score in moving.items():
                for target, weight in edges[host].items():
                    onward[target] += 0.5 * score * weight / sum(edges[host].values())
            moving = onward
            for host, score in moving.items():
                total[host] = total.get(host, 0) + score
        totals.append(total)
    return totals


def test_propagation(spark):
    links = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("d", "c", 1.0), ("e", "f", 1.0)]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 0.5), "z": (0.2, 0.1)}
    found = hosts.propagate(spark.createDataFrame(links, "source string, target string, weight double"),
                            spark.createDataFrame([(h, *s) for h, s in seeds.items()],
                                                  "host string, trust double, distrust double")).collect()
    trust, distrust = slow_scores(links, seeds)
    assert {r.host: r.trust for r in found if r.trust} == pytest.approx({h: s for h, s in trust.items() if s})
    assert {r.host: r.distrust for r in found if r.distrust} == pytest.approx({h: s for h, s in distrust.items() if s})


def test_verdicts(spark):
    def page(*targets):
        return "".join(f'<p><a class=x href="https://{t}/x">t</a>' for t in targets) + '<a href="/own">o</a>'

    rows = [(1, "http://www.good.net/a", page("friend.org")), (2, "http://good.net/ads/1", None),
            (3, "http://bad.net/", page("victim.org")), (4, "http://friend.org/x", ""), (5, "http://farm.org/", page("BAD.net")),
            (6, "http://victim.org/", page()), (7, None, None), (7, None, None), (None, "http://sub.farm.org", "")]
    df = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, trust string")
    found = hosts.judge_pages(df, RULES).collect()
    assert sorted((r.page_id or 0, r.rule, r.verdict) for r in found if r.page_id != 7) == [
        (0, None, "block"), (1, "good.net/", "allow"), (2, "good.net/ads/", "block"), (3, "bad.net/", "block"),
        (4, None, "allow"), (5, None, "block"), (6, None, "allow")]
    assert [(r.host, r.rule, r.verdict) for r in found if r.page_id == 7] == [("", None, "allow")] * 2
    assert hosts.judge_pages(df.limit(0), RULES).count() == 0
