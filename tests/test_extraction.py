"""URL and HTML feature expressions on hand-written inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from urlscope.functions import html, scores


PAGE = """<html><head><TITLE>  Hello World </title>
<link rel="stylesheet" href="/a.css"><link rel='icon' href=/f.ico>
<meta name="viewport" content="x"><META NAME=robots content=noindex>
<script src="x.js"></script><script>window.open('x'); window.location='y'</script>
</head><body><img src=a><IMG/><iframe src=x></iframe><imgx>
<a href="/home">h</a><a href='//cdn.x'>c</a><a href="#">e</a><a href="">e2</a>
<a HREF="https://chirp.social/p">s</a><a name=x>n</a>
<form action="http://evil.example/post"><input type="hidden"><input type=password>
<button type='submit'>go</button></form><!-- <img src=c> --> &copy; 2024
</body></html>"""


def test_page_counts(spark):
    df = spark.createDataFrame([(1, PAGE)], "id int, h string")
    r = html.page_counts(df, "h", ["id"]).collect()[0]
    assert r.line_count == PAGE.count("\n") + 1
    assert r.largest_line == max(len(x) for x in PAGE.split("\n"))
    assert (r.n_images, r.n_css, r.n_js, r.n_iframes) == (3, 1, 1, 1)
    assert (r.n_self_refs, r.n_empty_refs, r.n_external_refs) == (1, 2, 1)
    assert (r.n_popups, r.n_redirects) == (1, 1)


def test_page_flags(spark):
    df = spark.createDataFrame([(1, PAGE), (2, "<p>no title</p>")], "id int, h string")
    rows = {r.id: r for r in html.page_flags(df, "h", ["id"]).collect()}
    r = rows[1]
    assert r.title == "Hello World" and r.has_title == 1
    assert (r.has_favicon, r.robots, r.is_responsive, r.has_description) == (1, 1, 1, 0)
    assert (r.has_external_form, r.has_submit, r.has_hidden, r.has_password) == (1, 1, 1, 1)
    assert (r.has_social, r.has_copyright) == (1, 1)
    e = rows[2]
    assert e.title is None and e.has_title == 0 and e.has_copyright == 0 and e.has_social == 0


def test_tags_end_at_the_next_angle_bracket(spark):
    pages = ["<img alt=it's> it's <img src=x>", '<script data-x="a>b" src=y.js>', "<a href='/x>y'>", "<a href=\"/x"]
    df = spark.createDataFrame(list(enumerate(pages)), "id int, h string")
    r = sorted(html.page_counts(df, "h", ["id"]).collect())
    assert r[0].n_images == 2 and r[1].n_js == 0
    assert [x.n_self_refs for x in r] == [0, 0, 1, 0]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_known_host_matches_comparing_all_pairs(spark):
    """Hosts are known ones with random edits, made up for the test."""
    draw = random.Random(4)
    known = [(h, i) for i, h in enumerate({"".join(draw.choices("abc.", k=draw.randint(1, 9))) for _ in range(150)})]
    hosts = {h for h, _ in known[:20]} | {"", "a" * 300}
    for _ in range(300):
        host = list(draw.choice(known)[0])
        for _ in range(draw.randint(1, 4)):
            host[draw.randint(0, len(host)) : draw.randint(0, len(host))] = draw.choice(["", "a", "d"])
        hosts.add("".join(host))
    asked = spark.createDataFrame([(h,) for h in [*hosts, *hosts]] + [(None,)], "host string")
    found = scores.nearest_known_host(asked, spark.createDataFrame(known, "host string, rank int"))
    expected = {h: min((edit_distance(h, k), rank, k) for k, rank in known) for h in hosts if h}
    assert sorted(map(tuple, found.collect())) == sorted((h, k, d) for h, (d, _, k) in expected.items() if d <= 2)


def test_host_scores(spark):
    known = spark.createDataFrame([("ab",), ("aa",)], "host string")
    df = spark.createDataFrame([("ab",), ("zz",), ("",)], "host string").withColumn("_l", scores.char_transitions(known))
    found = {r.host: r.p for r in df.select("host", scores.url_char_prob(F.col("host"), F.col("_l")).alias("p")).collect()}
    # Pairs: start-a 2, ab 1, b-end 1, aa 1, a-end 1; firsts: start 2, a 3, b 1; three characters with the end.
    assert math.isclose(found["ab"], (3 / 5 * 2 / 6 * 2 / 4) ** (1 / 3))
    assert math.isclose(found["zz"], (1 / 5 * 1 / 3 * 1 / 3) ** (1 / 3))
    assert math.isclose(found[""], 1 / 5)


def test_title_words_cover_the_domain(spark):
    draw = random.Random(6)
    text = lambda n: "".join(draw.choices("abé", k=n))
    rows = [(text(draw.randint(1, 9)), [text(draw.randint(2, 4)) for _ in range(draw.randint(0, 3))]) for _ in range(200)]
    df = spark.createDataFrame(rows, "label string, words array<string>")
    for label, words, share in df.select("*", scores.covered_share(F.col("label"), F.col("words"))).collect():
        covered = {i + j for w in words for i in range(len(label)) if label.startswith(w, i) for j in range(len(w))}
        assert share == len(covered) / len(label)


def test_title_scores(spark):
    rows = [("www.paypal.com", "https://www.paypal.com/", "PayPal: Log in"), ("lumfo.net", "lumfo.net", " Lum, umfo\n"),
            ("ab12--x.io", "http://ab12--x.io/a", None), ("10.0.0.1", "http://10.0.0.1/", "10"), ("lumfo.net", "lumfo.net", "| -")]
    df = spark.createDataFrame(rows, "host string, u string, title string")
    found = df.select(scores.domain_title_match(F.col("host"), F.col("title")), scores.url_title_match(F.col("u"), F.col("title")),
                      scores.char_continuation_rate(F.col("u"))).collect()
    assert [r[0] for r in found] == [100, 100, 0, 0, 0]
    assert math.isclose(found[0][1], 100 / 3) and [r[1] for r in found[1:]] == [100, 0, 100, 0]
    # "http://ab12--x.io/a": letters run 4 ("http"), digits run 2, other run 3 ("://") over 19 characters
    assert found[2][2] == (4 + 2 + 3) / 19
