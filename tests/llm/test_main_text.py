from churnscope.llm.main_text import Node, align, extract_main_text, main_text, page_texts, template_texts

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no</p>";</script></head><body>
<header><p>Site {n}</p></header><nav><ul><li><a href=x>Menu {n}</a><li>More</ul></nav><div class="cookie-notice">Agree {n}?</div>
<div id=content><h1>Title&nbsp;{n} &amp; co</h1><p>First <b>bo</b>ld {n}<br>line<p>Second   &lt;para&gt; {n}</div>
<div class=tagline><p>Brought to you by the daily example</p></div>
<div class="comments"><p>Nice {n}</p></div><form><p>Name</p></form><footer>&copy; {n}</footer></body></html>"""


def wanted(n):
    return f"Title {n} & co\nFirst bold {n} line\nSecond <para> {n}"


def test_pages_of_one_host(spark):
    rows = [(n, f"https://www.example.com/{n}?q", PAGE.format(n=f"number {n} of many")) for n in range(8)]
    article = "<article><p>Same words</p><p>1 &lt; 2 <!-- no --> 3</p></article><aside>x</aside>"
    rows += [(20, "http://copies.example.org/a", article), (21, "http://copies.example.org/b", article), (22, None, "plain < text"), (23, "x", None), (24, "", ""), (25, "http://e.example/", "<p>a</p>" * 20000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' as host", "'clash' as template")
    texts = {r.page_id: r.text for r in extract_main_text(pages.union(pages)).collect()}
    assert {n: texts[n] for n in range(8)} == {n: wanted(f"number {n} of many") for n in range(8)}
    assert texts[20] == texts[21] == "Same words\n1 < 2 3"
    assert (texts[22], texts[23], texts[24]) == ("plain < text", "", "")
    assert texts[25] == "\n".join("a" * 20000)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_deep_and_long_pages():
    deep = ["<div>" * 20000 + "<p>same<p>" + f"own text {n}" + "</p></section>" * 20000 for n in range(2)]
    assert template_texts(deep) == ["same"]
    assert main_text(deep[0], {"same"}) == "own text 0"
    long = ["<p>shared</p>" + "".join(f"<h2 id=s{i}>head {i} {n}</h2><p>line {i} {n}</p>" for i in range(3000)) for n in range(2)]
    assert template_texts(long) == ["shared"]


def test_alignment_keeps_order():
    node = lambda **children: Node(set(), children)
    left = node(a=node(), b=node(x=node(), y=node()), c=node(), d=node())
    right = node(c=node(), a=node(), b=node(y=node(), z=node()), e=node(), d=node())
    size, pairs = align(left, right)
    assert size == len(pairs) == 5
    assert all(any(a is n for n in (left, left.children["a"], left.children["b"], left.children["b"].children["y"], left.children["d"])) for a, _ in pairs)


def test_hosts_with_several_templates():
    page = lambda menu, n: f"<div><p>{menu}</p></div><section><h1>News {n}</h1><p>What happened on day {n}</p></section>"
    mixed = [page(menu, n) for n, menu in enumerate(["Home Blog", "Shop Cart"] * 3 + ["Rare"])]
    assert template_texts(mixed) == ["Home Blog", "Shop Cart"]
    assert template_texts([mixed[0]] * 3) == template_texts(mixed[:1]) == []
    assert main_text(mixed[0], {"Home Blog"}) == "News 0\nWhat happened on day 0"


def test_furniture_without_telling_names(spark, tmp_path):
    """A fifth of a host's pages share a line that no name gives away, and one
    page is stored many times."""
    story = lambda n: " ".join(f"event{n}-{k}" for k in range(20))

    def page(n):
        extra = "<div class=x7><p>Opening hours: nine to five</p></div>" if n % 5 == 0 else ""
        return f"<div class=x1><p>Home Shop Contact</p></div>{extra}<div class=x2><h1>News {n}</h1><p>{story(n)}</p></div>"

    rows = [(n, "https://www.example.com/x", page(n % 400)) for n in range(400)] + [(n, "https://www.example.com/y", page(0)) for n in range(400, 500)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts = {r.page_id: (r.text, r.n_chars) for r in page_texts(spark, str(tmp_path)).collect()}
    wanted = [f"News {n}\n{story(n)}" for n in [*range(400), *[0] * 100]]
    assert texts == {n: (text, len(text)) for n, text in enumerate(wanted)}


def test_article_parts_with_unlucky_names_stay():
    page = "<article><h2 id='comments-policy'>Rules</h2><table class='menu'><tr><td>Soup</td></tr></table><div class='comments'><p>First!</p></div></article>"
    assert main_text(page, set()) == "Rules\nSoup"
