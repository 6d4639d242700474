"""Chat formatting, page text and vector search on small rows made up for the tests."""

import math
import random
import time

from fdscope.llm.chat import preference_examples
from fdscope.llm.neighbours import nearest_neighbours
from fdscope.llm.pages import article_paths, extract_main_text, main_text, page_wrapper


def test_preferences_share_one_prompt(spark):
    schema = "conv_id bigint, turn int, role string, text string, label int"
    start = [(1, 0, "system", "Be kind", 0), (1, 1, "user", "Hi", 0)]
    chosen = spark.createDataFrame(
        [*start, start[0], (1, 2, "assistant", "Hello!", 0), (1, 3, "user", None, 0), (2, 0, None, "a", 0),
         (None, 0, "user", "lost", 0)], schema)
    rejected = spark.createDataFrame([*start, (1, 2, "assistant", "No.", 0), (2, 0, None, "a", 0)], schema)
    one, two = preference_examples(chosen, rejected).orderBy("pair_id").collect()
    assert one.prompt == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert one.n_shared == 2
    assert one.chosen == "<|im_start|>assistant\nHello!<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert [one.chosen[s.first:s.first + s.length] for s in one.chosen_trained] == ["Hello!<|im_end|>\n"]
    assert [one.rejected[s.first:s.first + s.length] for s in one.rejected_trained] == ["No.<|im_end|>\n"]
    assert (two.prompt, two.chosen, two.rejected_trained) == ("<|im_start|>user\na<|im_end|>\n", "", [])
    assert preference_examples(chosen.limit(0), rejected.limit(0)).count() == 0


def test_preferences_run_without_python(spark):
    table = spark.createDataFrame([(1, 0, "user", "x")], "conv_id bigint, turn int, role string, text string")
    plan = preference_examples(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def page(body, around=""):
    return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>Home</a></nav>"
            f"<div class='cookie-notice'>We store things</div><div class=post-12>{body}</div>{around}"
            "<div id=comments><p>I liked this very much, thank you for writing it</div>"
            "<form>Join</form><footer>&copy; us</footer></body></html>")


def test_main_text_of_pages_of_a_template(spark):
    rows = [(i, "https://a.example/x", page(f"<h1>Title {i}</h1><p>One &amp; t<b>w</b>o<br>three<p>{'more ' * 9}"))
            for i in range(5)]
    rows += [(6, "https://a.example/y", page("<ul><li>a<li>b</ul>", "<aside>See also</aside>")),
             (7, None, "just text"), (8, "https://b.example", None), (9, "", ""), (None, "x", "<p>1 < 2</p>"),
             (10, "https://c.example", "<div>" * 3000 + "deep")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(table).collect()}
    assert got[3][0] == "Title 3 One & two three " + " ".join(["more"] * 9)
    assert {k: got[k][0] for k in (6, 7, 8, 9, None, 10)} == {
        6: "a b", 7: "just text", 8: "", 9: "", None: "1 < 2", 10: "deep"}
    assert all(len(t) == n for t, n in got.values()) and len(got) == len(rows)
    assert extract_main_text(table.limit(0)).count() == 0


def test_elements_that_hold_the_article_are_no_surroundings(spark):
    long = "A story told in one long line. " * 5
    column = "<div class=no-sidebar><p>{} {}</p></div><div id=comments><p>{}</p></div><nav>Home</nav>"
    pages = {
        "body": "<html><body class=has-sidebar><article><p>{} {}</p></article><aside>More</aside></body></html>",
        "form": "<form id=page><nav>Home</nav><main><div class=with-banner><p>{} {}</p></div></main></form>",
        "column": column.replace("{}</p></div><nav>", "I liked this " * 40 + "</p></div><nav>"),
        "related": "<div class=menu-open><article>{} {}</article><div class=related><article>Next</article></div></div>"}
    rows = [(f"{name} {i}", f"https://{name}.example/{i}", html.format(i, long))
            for name, html in pages.items() for i in range(3)]
    table = spark.createDataFrame(rows, "page_id string, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert got == {key: f"{key[-1]} {long.strip()}" for key, *_ in rows}


def test_text_of_the_template_is_left_out(spark):
    legal = "<div class=legal><p>All rights are with <b>us</b>, as ever</p></div>"
    post = "<html><body><div class=post><h1>Post {0}</h1><p>Day {0} was long and we walked far</p>{1}</div></body></html>"
    rows = [(i, f"https://a.example/{i}", post.format(i, legal)) for i in range(5)]
    rows += [(5, "https://a.example/5", post.format(5, "<blockquote>Only here</blockquote>"))]
    # copies of one page, and a host with a single page, don't show what the template is
    rows += [(10 + i, f"https://b.example/{i}", post.format(1, legal)) for i in range(5)]
    rows += [(20, "https://c.example", post.format(1, legal))]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    text = "Post {0} Day {0} was long and we walked far"
    whole = text.format(1) + " All rights are with us, as ever"
    assert got == {i: text.format(i) for i in range(5)} | {5: text.format(5) + " Only here"} | {
        i: whole for i in [*range(10, 15), 20]}


def test_template_text_is_told_from_all_pages(spark):
    # made-up pages: a line stands on some of them, and only its share of all different pages matters
    post = "<html><body><div class=post><h1>Post {0}</h1><p>Day {0} was long and we walked far</p>{1}</div></body></html>"
    line = "<div class=legal><p>All rights are with us</p></div>"
    rows = [(f"{host} {i}", f"https://{host}{draw}.example/{i}", post.format(f"{i}{draw}", line if i < most else ""))
            for host, most in (("few", 19), ("most", 21)) for draw in "abcdefgh" for i in range(40)]
    rows += [("copy", "https://fewa.example/copy", rows[0][2])] * 60  # copies of a page count once
    table = spark.createDataFrame(rows, "page_id string, url string, html string").repartition(5)
    got = extract_main_text(table).collect()
    assert len(got) == len(rows)
    assert {r.page_id.split(" ")[0] for r in got if "All rights" in r.text} == {"few", "copy"}
    assert sum("All rights" in r.text for r in got) == 8 * 19 + 60


def test_names_inside_an_article_hide_no_text(spark):
    body = ("<div class='article-header'><h1 class=header>Title {0}</h1></div><p class='share-price'>Up {0}</p>"
            "<pre>x = {0} <span class='hljs-comment'># why</span></pre><section id='social-history'>Then {0}</section>"
            "<p>wo<img src=a.png>rd {0}</p>")
    extra = "<div class='ad'>Buy {0}</div><div id=comments><p>I liked {0}</p></div><form>Join {0}</form>"
    want = "Title {0} Up {0} x = {0} # why Then {0} word {0}"
    rows = [(f"{tag} {i}", f"https://{tag}.example/{i}", f"<body><nav>Home</nav><{tag}>{(body + extra).format(i)}</{tag}></body>")
            for tag in ("article", "main") for i in range(4)]
    table = spark.createDataFrame(rows, "page_id string, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert got == {key: want.format(key[-1]) for key, *_ in rows}


def test_long_mixed_pages_are_joined_quickly():
    draw = random.Random(8)
    one, two = ("".join(f"<{t}>{draw.random()}</{t}>" for t in draw.choices(["p", "h2", "ul", "pre", "table"], k=2000))
                for _ in range(2))
    wrappers = page_wrapper(one), page_wrapper(two)
    start = time.process_time()
    wrappers[0].join(wrappers[1])
    assert time.process_time() - start < 1


def test_deeply_nested_elements_keep_their_tags():
    def text(html):
        return main_text(html, tuple(article_paths(page_wrapper(html))))

    deep = "<div>" * 60
    assert text(f"{deep}t<b>w</b>o<p>three") == "two three"
    assert text(f"{deep}<p>before</p><article>the <i>st</i>ory</article>after") == "the story"
    assert text(deep + "<article>" * 3000 + "story") == "story"


def test_wrapper_folds_repeats_and_marks_options():
    wrapper = page_wrapper("<ul><li>a</li><li>b</li></ul><p>same</p>")
    wrapper.join(page_wrapper("<ul><li>a</li></ul><hr><p>same</p>"))
    items, rule, text = wrapper.kids
    assert items.kids[0].many and len(items.kids) == 1 and items.kids[0].kids[0].text is None
    assert rule.maybe and not text.maybe and text.kids[0].text == "same"
    assert article_paths(page_wrapper("<main><p>x</p></main>")) == [">main"]


def test_neighbours_against_all_distances(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(20)]) for i in range(3000)]
    rows += [(3000 + i, rows[0][1]) for i in range(15)] + [rows[1]]
    odd = [(4000, None), (4001, [0.0] * 20), (4002, [math.nan] * 20), (4003, [1.0]), (4004, [None] * 20),
           (None, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.vec_id % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    vectors = dict(rows)
    assert set(found) == {i for i in vectors if i % 100 == 0}
    hits = 0
    for query, near in found.items():
        exact = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)[:10]
        assert len(near) == 10 and near == sorted(near)
        assert all(math.isclose(s, math.dist(vectors[query], vectors[i]), abs_tol=1e-12) for s, i in near)
        hits += len({i for _, i in near} & {i for _, i in exact})
    assert hits >= 9 * len(found)
    assert [i for _, i in found[0]] == list(range(3000, 3010))
    few = nearest_neighbours(table.where("vec_id < 4"), table.vec_id == 0)
    assert few.count() == 3
    assert nearest_neighbours(table.limit(0), table.vec_id == 0).count() == 0


def test_repeated_ids_leave_room_for_other_neighbours(spark):
    rows = [(i, [100.0, float(i), 0.0, 1.0]) for i in range(12)] + [(1, [100.0, 1.0, 0.0, 1.0])] * 20
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, table.vec_id == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, float(i)) for i in range(1, 11)]
