"""Main text of small made-up sites: marked and unmarked content, broken markup, fixed text and odd rows."""

import random

from sluice.llm import markup, templates


def plain_site(pages, rng):
    """Pages without telling names: a menu, an article, and lines that all pages share."""
    for i in range(pages):
        said = [" ".join(rng.choices("abcdefghij", k=30)) + str(i) for _ in range(rng.randrange(1, 6))]
        links = "".join(f"<li><a href=/{j}>{rng.random()}</a>" for j in range(rng.randrange(2, 8)))
        body = "".join(f"<p>{text}" for text in said)
        yield (f"<html><head><title>x</title></head><body><div class=a{i}><ul>{links}</ul></div><div class=b><h1>Title {i}</h1>"
               f"<div>Printed for you</div>{body}<div>All rights &copy; kept</div></div></body>", [f"Title {i}", *said])


def test_template_of_a_site_without_names(spark):
    site = list(plain_site(30, random.Random(1)))
    df = spark.createDataFrame([(i, f"https://Plain.example/{i}", html, "old") for i, (html, _) in enumerate(site)],
                               "page_id long, url string, html string, host string")
    found = {row.page_id: row for row in templates.extract_text(df.repartition(4)).collect()}
    assert {i: row.text for i, row in found.items()} == {i: "\n".join(said) for i, (_, said) in enumerate(site)}
    assert found[0].asDict().keys() == {"page_id", "url", "host", "text"} and found[0].host == "old"


def test_copies_are_no_template(spark):
    df = spark.createDataFrame([(1, "http://copies.example/", "<article><h1>One</h1><p>Same text.</article>")] * 20,
                               "page_id int, url string, html string")
    assert {row.text for row in templates.extract_text(df).collect()} == {"One\nSame text."}


MARKED = """<!DOCTYPE html><title>No</title><script>var t="</p><article>";</script><style>p{}</style>
<header>Site</header><nav><ul><li><a href="/a">A</a></ul></nav><!-- <p>no --><div class="ad">Buy</div><div class="cookie-notice">OK?</div>
<article class="post has-comments"><header><h1>Head &amp;&nbsp; line</h1></header><p title="a>b"><b>One <i>t</i>wo<br><p>Three&#33;
  four &lt;p&gt;</p><form><input value=x>Send</form><div id="comments-2"><p>Me too</div><aside>See also</aside></article>
<footer>&copy; us</footer><foot"""


def test_marked_content_and_odd_rows(spark):
    long = "word " * 200_000
    rows = [(1, "https://m.example/1", MARKED), (2, "https://m.example/2", None), (3, None, MARKED), (4, "x", ""), (5, "http://a/", "1 < 2 &amp &am"),
            (6, "https://m.example/6", f"<main><p>{long}</main>"), (7, "https://n.example/", "<nav>menu</nav>"),
            (8, "https://o.example/", "<p>" * 50_000 + "deep" + "<!-- " * 1000)]
    df = spark.createDataFrame([(*row, "old", 0) for row in rows], "page_id long, url string, html string, template string, token int")
    text = "Head & line\nOne two\nThree! four <p>"
    found = templates.extract_text(df)
    assert found.columns == ["page_id", "url", "template", "token", "text"]
    assert {row.page_id: row.text for row in found.collect()} == {
        1: text, 2: "", 3: text, 4: "", 5: "1 < 2 & &am", 6: long.strip(), 7: "", 8: "deep"}
    assert templates.extract_text(df.limit(0)).count() == 0


def test_blocks_name_their_elements():
    blocks = list(markup.text_blocks("<ul><li>a<ul><li>b</ul><li><a href=x>c</a> d</ul>"))
    assert [(block.text, block.linked, [element.tag for element in block.path[1:]]) for block in blocks] == [
        ("a", 0, ["ul", "li"]), ("b", 0, ["ul", "li", "ul", "li"]), ("c d", 1, ["ul", "li"])]
