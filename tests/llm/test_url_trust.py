"""Trust over made-up link graphs."""

from __future__ import annotations

import numpy as np

from fuelflow.llm.url_trust import DAMPING, TOLERANCE, Rule, judge_urls

SCHEMA = "page_id long, url string, html string"
RULES = [Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/"), Rule("block", "mixed.org", "/es/")]


def page(i, host, *links, path="/"):
    return i, f"http://{host}{path}", "".join(f'<a href="https://{to}/x">y</a>' for to in links)


def judged(spark, pages):
    return {r.id: r for r in judge_urls(spark.createDataFrame(pages, SCHEMA), RULES).collect()}


def test_one_bad_link_in_many_pages_blocks_nothing(spark):
    large = [page(i, "large.org", *(["bad.org"] if i == 0 else [])) for i in range(200)]
    lure = [page(300 + i, "lure.org", "bad.org") for i in range(3)]
    got = judged(spark, large + lure)       # bad.org has no pages of its own here
    assert {i for i, r in got.items() if r.verdict == "block"} == {300, 301, 302}
    assert abs(got[0].distrust - DAMPING / 200) < TOLERANCE
    more = judged(spark, large + lure + [page(400, "other.org", "third.org"), page(401, "good.org", "other.org")])
    assert {i: r.verdict for i, r in got.items()} == {i: more[i].verdict for i in got}


def test_scores_equal_the_solved_equations(spark):
    rng = np.random.default_rng(5)
    names = ["good.org", "bad.org", "mixed.org", *(f"h{i}.org" for i in range(9))]
    pages = [page(i, names[rng.integers(12)], *(names[j] for j in rng.integers(12, size=rng.integers(4))),
                  path=["/", "/es/"][rng.integers(2)]) for i in range(150)]
    seeds, gives, takes, n = np.zeros((2, 12)), np.zeros((12, 12)), np.zeros((12, 12)), np.zeros(12)
    for _, url, html in pages:
        host = url.split("/")[2]
        h, rule = names.index(host), "good" if host == "good.org" else "bad" if host == "bad.org" or host == "mixed.org" and "/es/" in url else ""
        n[h] += 1
        seeds[:, h] += rule == "good", rule == "bad"
        to = [j for j, name in enumerate(names) if f"//{name}/" in html and j != h]
        for j in to:
            gives[h, j] += (rule != "bad") / len(to)
            takes[h, j] += (rule == "") / len(to)
    seeds, gives, takes = seeds / n, gives / n[:, None], takes / n[:, None]
    trust = np.linalg.solve(np.eye(12) - DAMPING * gives.T, seeds[0])
    distrust = np.linalg.solve(np.eye(12) - DAMPING * takes, seeds[1])
    for r in judged(spark, pages).values():
        h = names.index(r.host)
        assert abs(r.trust - trust[h]) < TOLERANCE and abs(r.distrust - distrust[h]) < TOLERANCE
