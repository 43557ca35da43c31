"""Vector links and page texts against plain versions."""

import numpy as np

from tillroll.llm import html_text, vector_dedup


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    vectors = [(centres[i % 12] + random.normal(size=16) * 0.12 * (i % 4)).tolist() for i in range(150)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0], [1.0, 0.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    got = {r.vec_id: r for r in vector_dedup.link_vectors(frame, window=64).collect()}
    whole = [i for i, v in enumerate(vectors) if v and len(v) == 16 and np.linalg.norm(v) > 0]
    x = np.array([vectors[i] for i in whole])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    component = {i: i for i in range(len(vectors))}
    for _ in whole:
        for k, i in enumerate(whole):
            component[i] = min(component[whole[j]] for j in np.flatnonzero(near[k]))
    links = dict.fromkeys(component, 0) | {i: int(near[k].sum()) - 1 for k, i in enumerate(whole)}
    assert {i: r.n_links for i, r in got.items()} == links
    assert {i: r.component_id for i, r in got.items()} == component
    assert vector_dedup.link_vectors(frame.where("vec_id < 0")).count() == 0


def test_clusters_larger_than_a_window_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_BYTES", 16_000)
    random = np.random.default_rng(5)
    x = random.normal(size=(2, 16))[np.arange(900) % 3 // 2] + random.normal(size=(900, 16)) * np.linspace(0.02, 0.3, 900)[:, None]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.link_vectors(frame, window=32).collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert got == dict(enumerate(((x @ x.T >= 0.95).sum(1) - 1).tolist()))


def test_page_text_keeps_the_article_only(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp;\n line</h1>{}"
        "<div class=\"ad\">Buy</div></article><div id='comments'><p>First!</p></div><footer>End</footer></body></html>"
    )
    bodies = ["<p>One <b>two</b>.</p>", "<p>One</p><p>Two<br>three</p><p>&lt;four&gt;</p>", "<ul><li>x</li><li>y</li></ul>", ""]
    rows = [(i, "http://a.example/x", page.format(b)) for i, b in enumerate(bodies)]
    rows += [(8, None, None), (9, "http://b.example", ""), (10, "http://c.example", "<p>No article<p>here")]
    got = {r.page_id: r for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {
        0: "Head & line\n\nOne two.",
        1: "Head & line\n\nOne\n\nTwo three\n\n<four>",
        2: "Head & line\n\nx\n\ny",
        3: "Head & line",
        8: "",
        9: "",
        10: "No article\n\nhere",
    }
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_chars == len(r.text) for r in got.values())


def page_texts(spark, pages):
    rows = [(i, "http://a.example/x", p) for i, p in enumerate(pages)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_pages_without_article_tags_keep_their_text(spark):
    pages = ["<article><p>One</p></article><div>More</div>", "<nav>Menu</nav><div><p>Two</p></div>", "<article></article><div>More</div>"]
    assert page_texts(spark, pages) == ["One", "Two", ""]


def test_pages_that_differ_in_a_container_keep_its_text(spark):
    pages = [f"<article><h1>T</h1>{p}</article>" for p in ("<ul><li>a</li></ul>", "<ol><li>b</li></ol>")]
    pages += [f"<article><h1>T</h1><div{c}><p>{t}</p></div></article>" for c, t in (("", "c"), (" class='ad'", "Buy"))]
    assert page_texts(spark, pages[:2]) == ["T\n\na", "T\n\nb"]
    assert page_texts(spark, pages[2:]) == ["T\n\nc", "T"]


def test_wrappers_of_a_large_host_meet_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(html_text, "PART_STREAMS", 2)
    monkeypatch.setattr(html_text, "FAN_IN", 2)
    tags = ["ul", "ol", "table", "div", "section", "dl", "blockquote", "figure", "details"]
    pages = [f"<article><{a}><{b}><p>{a} {b}</p></{b}></{a}></article>" for a in tags for b in tags]
    assert page_texts(spark, pages) == [f"{a} {b}" for a in tags for b in tags]


def test_wrappers_align_into_one_expression():
    short, long = (html_text.stream(f"<ul>{'<li>x</li>' * n}</ul><p>t</p>") for n in (1, 4))
    wrapper = html_text.align(short, long)
    assert ("+", ("li", "#", "/li")) in wrapper
    assert html_text.align(wrapper, html_text.stream("<ul><li>x</li></ul>"))[-1] == ("?", ("p", "#", "/p"))


def test_wrapper_of_many_different_pages_stays_small_and_flat():
    # Made-up pages that differ in the order and number of their parts.
    parts = ["<h2>t</h2>", "<p>t</p>", "<ul><li>t</li></ul>", "<table><tr><td>t</td></tr></table>", "<pre>t</pre>"]
    pages = ["<main>" + "".join(parts[i // 5**k % 5] for k in range(5)) + "</main>" for i in range(0, 3125, 2)]
    streams = sorted({html_text.stream(p, with_paths=True) for p in pages}, key=repr)
    assert len(streams) > 1000
    wrapper = streams[0]
    for other in streams[1:]:
        wrapper = html_text.align(wrapper, other)
    depth = lambda tokens: 1 + max((depth(t[1]) for t in tokens if isinstance(t, tuple)), default=0)
    size = lambda tokens: len(list(html_text._flat(tokens)))
    assert depth(wrapper) <= 1 + max(map(depth, streams)) and 10 * size(wrapper) < sum(map(size, streams))
    assert html_text.article_paths(wrapper) == {t[1:] for s in streams for t in html_text._flat(s) if t.startswith("#")}
