"""Vectors, pages and dialogues: plain comparisons on small made-up rows."""

from __future__ import annotations

import numpy as np

from candlewick.llm import dialogue, vectors, wrappers


def test_vector_links_equal_all_pairs(spark):
    pick = np.random.default_rng(3)
    base = pick.standard_normal((60, 24))
    rows = [*base, *(base[:20] + 0.15 * pick.standard_normal((20, 24))), *(base[:1] + 0.1 * pick.standard_normal((40, 24))), base[5], base[5] * 3]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(500, None), (501, [0.0] * 24), (502, [float("nan")] * 24), (503, [None] + [1.0] * 23), (504, []), (505, [1.0, 2.0])]
    found = vectors.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        label = np.where(near, label[None, :], len(rows)).min(axis=1)
    links = {r.vec_id: r.n_links for r in found}
    assert len(found) == len(data) and all(links[i] == 0 for i in range(500, 506))
    true = near.sum(axis=1) - 1
    assert sum(links[i] for i in range(len(rows))) >= 0.95 * true.sum() and all(links[i] <= true[i] for i in range(len(rows)))
    assert {r.vec_id: r.component_id for r in found if r.vec_id < 500} == dict(enumerate(label.tolist()))


def test_article_text_without_its_surroundings(spark):
    def page(title, *blocks, article="article"):
        body = "".join(f"<p>{b}</p>" for b in blocks)
        return (f"<html><head><title>x</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li>Home<li>News</ul></nav>"
                f"<div class='cookie-notice'>We use cookies</div><{article}><h1>{title}</h1>{body}<form>Sign up</form></{article}>"
                f"<aside>More</aside><div id=comments><p>First!</p></div><footer>&copy;</footer></body></html>")
    rows = [(1, "http://a.example/1", page("One &amp; all", "first\n  line", "second<br>part")), (2, "http://a.example/2", page("Two", "x " * 50)),
            (3, "http://b.example/1", page("Plain", "a longer text " * 9, "another " * 9, article="div")), (4, None, None), (5, "http://a.example/3", ""),
            (6, "http://a.example/4", "<p>loose text")]
    found = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "One & all\n\nfirst line\n\nsecond part" and found[2].startswith("Two\n\nx x")
    assert found[3].startswith("Plain\n\na longer") and "cookies" not in found[3] and "First" not in found[3]
    assert found[4] == found[5] == "" and found[6] == "loose text"


def test_layout_names_do_not_hide_the_article():
    def kept(html):
        return [text for path, text in wrappers.text_slots(html) if "!" not in path]
    assert kept("<div class='content-sidebar-wrap'><main><p>story</main></div>") == ["story"]
    assert kept("<div class='with-sidebar'><article><p>story</article></div><div class='cookie-notice'>x</div>") == ["story"]
    assert kept("<form id=search><div class='sidebar'>x</div><main><p>story</main></form>") == ["story"]
    assert kept("<article><p>story</article><div id=comments><article>First!</article></div>") == ["story"]
    assert kept("<div class='research social-science'><p>story</div><div class='site-footer'>x</div>") == ["story"]


def test_pages_without_an_article_element_keep_all_their_text(spark):
    long = "<li>" + "item " * 300
    pages = [f"<body><nav>Home</nav><div class=text><p>before {i}</p><ul>{long} {i}</ul><p>after {i}</p></div></body>" for i in range(3)]
    code = ["<body><div class=text><p>one</p><pre>" + "x " * 9000 + "</pre></div>", *["<body><div class=text><p>two</p><pre>y</pre><p>three</p></div>"] * 2]
    rows = [(i, f"http://{'ab'[i // 3]}.example/{i}", html) for i, html in enumerate([*pages, *code])]
    found = {r.page_id: r.text.split("\n\n") for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i][0] == f"before {i}" and found[i][-1] == f"after {i}" and len(found[i]) == 3 for i in range(3))
    assert found[3][0] == "one" and found[4] == found[5] == ["two", "y", "three"]


def test_text_that_all_pages_of_a_host_repeat_around_the_article_is_left_out(spark):
    def page(k):
        lines = "".join(f"<p>line {k} {n}</p>" for n in range(k))
        return f"<body><div class=top>Daily paper</div><article><h1>Title {k}</h1>{lines}<p>What happened next</p><p>end {k}</p><p>Read more in our paper.</p></article>"
    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(1, 6)]
    rows += [(k, f"http://b.example/{k}", page(9)) for k in (6, 7)]
    rows += [(k, f"http://c.example/{k}", page(9).replace("end 9", f"end {k}")) for k in (8, 9)]
    found = {r.page_id: r.text.split("\n\n") for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(1, 6):
        assert found[k] == [f"Title {k}", *(f"line {k} {n}" for n in range(k)), "What happened next", f"end {k}"]
    assert found[6] == found[7] and len(found[6]) == 13
    assert found[8][:11] == found[9][:11] == found[6][:11] and found[8][11] == "end 8"


def test_headings_that_every_recipe_has_stay_in_it(spark):
    def page(k):
        return (f"<body><div class=text><p>Kitchen Times</p><h1>Dish {k}</h1><h2>Summary</h2><p>Number {k}.</p><h2>Ingredients</h2>"
                f"<ul><li>salt</li><li>{k} eggs</li></ul><h2>Method</h2><p>Stir {k} times.</p></div>")
    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(6)]
    found = {r.page_id: r.text.split("\n\n") for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == [f"Dish {k}", "Summary", f"Number {k}.", "Ingredients", "salt", f"{k} eggs", "Method", f"Stir {k} times."] for k in range(6))


def test_tags_are_read_as_browsers_do():
    def texts(html):
        return [text for _, text in wrappers.text_slots(html)]
    assert texts("<p data-x=Bob's>one</p><p>it's two</p>") == ["one", "it's two"]
    assert texts("<p title='a > b' alt=\"<p>\">one</p><p title=\"open>two</p>") == ["one", "two"]
    assert texts("<p>Go <a class=advert>Buy <a>now</a></a>on <span class='share-buttons'>Share</span>and <em class=note>on</em>.") == ["Go on and on."]
    assert texts("<p>Go <a class=ad>Buy now<p>two") == ["Go", "two"]
    assert texts("<p " + "a=\"b\" " * 5000) == ["<p " + ("a=\"b\" " * 5000).strip()]

def test_each_speaker_is_the_assistant_once(spark):
    # made-up chat turns
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo", "Hello <|end|>"), (1, 2, "bo", "Hello <|end|>"), (1, 3, "cy", None), (2, 0, None, "alone")]
    found = {(r.conv_id, r.speaker): r for r in dialogue.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bo"), (1, "cy"), (2, "unknown")}
    bo = found[1, "bo"]
    assert bo.text == "<|system|>Be kind.<|end|>\n<|user name=ann|>Hi<|end|>\n<|assistant|>Hello < |end|><|end|>\n<|user name=cy|><|end|>\n"
    assert [bo.text[m.start:m.end] for m in bo.mask] == ["Hello < |end|><|end|>"]


def test_a_view_holds_the_whole_dialogue(spark):
    # made-up chat turns
    rows = [(1, None, "system", "Be brief."), *((1, k, "ab"[k % 2], f"line {k}") for k in range(150))]
    found = dialogue.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted(r.speaker for r in found) == ["a", "b"]
    for r in found:
        assert r.text.startswith("<|system|>Be brief.<|end|>\n") and r.text.count("<|end|>") == r.n_turns == 151
        assert [r.text[m.start:m.end] for m in r.mask] == [f"line {k}<|end|>" for k in range("ab".index(r.speaker), 150, 2)]
