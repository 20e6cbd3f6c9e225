"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import random

from civicflow.llm.main_text import extract_main_text, main_text, site_wrappers, wrapper_expression
from civicflow.llm.page_tokens import DEEPEST, read_page
from civicflow.llm.page_wrappers import expression, fold, merge, page_wrapper

SCHEMA = "page_id bigint, url string, html string, host string, wrapper int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeiou lmnrst", k=9)).strip() + "x" for _ in range(n)).replace("  ", " ")


def article(rng: random.Random) -> list[str]:
    return [" ".join(prose(rng, 6).split())] + [" ".join(prose(rng, rng.randint(5, 60)).split()) for _ in range(rng.randint(1, 6))]


def links(rng: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="/{i}">{prose(rng, 2)}</a>' for i in range(rng.randint(3, 7))) + "</ul>"


def semantic(rng: random.Random, text: list[str]) -> str:
    body = "".join(f"<p>{t}" for t in text[1:])
    return f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><body><header><h2>Site</h2>{links(rng)}</header>
    <div class="cookie-notice">We use cookies.</div><main><article class="post-{rng.randint(1, 999)} post"><h1>{text[0]}</h1>{body}
    <aside>{prose(rng, 30)}</aside><form><label>Mail</label><input></form></article>
    <section id="comments"><article class="comment"><p>{prose(rng, 80)}</p></article></section></main>
    <script>var a = "</p><article>";</script><footer>&copy; site</footer>"""


def plain_boxes(rng: random.Random, text: list[str]) -> str:
    """Boxes whose names say nothing: menus are known by their links, and notices by staying the same."""
    body = "".join(f"<div>{t}</div>" if i % 2 else f"<p>{t}</p>" for i, t in enumerate(text[1:]))
    extra = f'<div class="x9">{links(rng)}</div>' if rng.random() < 0.5 else ""
    return f"""<html><body class="has-sidebar"><div class="x1">{links(rng)}</div>{extra}<div class="x2"><h1>{text[0]}</h1>{body}</div>
    <div class="x3"><p>All texts on this site are made up and free to use.</p></div></body></html>"""


def test_layouts(spark):
    rng, rows, expected = random.Random(4), [], {}
    for i in range(60):
        text = article(rng) if i % 10 else expected.get(i - 10, "").split("\n\n") if i else article(rng)  # some articles repeat
        layout, host = [(semantic, "A.example.org"), (plain_boxes, "b.example.org")][i % 2]
        rows.append((i, f"https://{host}/{i}?q=//c.example.org", layout(rng, text), None, 0))
        expected[i] = "\n\n".join(text)
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["page_id", "url", "html", "host", "wrapper", "text"]
    assert {r.page_id: r.text for r in found.collect()} == expected


def test_odd_pages(spark):
    deep = "<div>" * (3 * DEEPEST) + "deep" + "</div>" * (3 * DEEPEST) + "<p>after"
    pages = {
        None: "", "": "", "<p>": "", "plain  words": "plain words", "<nav>menu</nav><footer>end": "",
        "<article>a&nbsp;&lt;b&gt; &#233;&amp<br>c <b>d</b>e</article>": "a <b> é& c de",
        "<p hidden>no<p>yes": "yes", "</div></p><p>x</article>": "x", "<script>lost": "", "<article></article><p>beside": "beside", deep: "deep\n\nafter",
        "<article>" + "<p>word</p>" * 20_000 + "</article>": "\n\n".join(["word"] * 20_000),
    }
    rows = [(i, url, html, "h", 1) for i, html in enumerate(pages) for url in (None, f"http://{i}.example.org/")]
    found = extract_main_text(spark.createDataFrame(rows + rows[:4], SCHEMA)).collect()
    assert len(found) == len(rows) + 4
    assert all(r.text == pages[r.html] for r in found)
    assert not extract_main_text(spark.createDataFrame([], SCHEMA)).collect()


def test_wrappers_find_optional_and_repeated_parts():
    def wrapper(*pages: str) -> str:
        return expression(merge(page_wrapper(read_page(p)[0]) for p in pages))

    assert wrapper("<div><p>a</div>", "<div><p>a<p>b</div><ul><li>c</ul>") == "<page><div>#+</div><ul>#</ul>?</page>"
    item = "<div class=q>q</div><section>a</section>"
    group = "(<div.q>#</div><section>#</section>)+"
    assert wrapper(f"<main>{item * 3}</main>", f"<main>{item}</main>") == f"<page><main>{group}</main></page>"
    assert expression(fold(read_page("<nav>x</nav>" * 4)[0])) == "<page><nav>#</nav>+</page>"


def test_one_wrapper_for_each_host(spark):
    rows = [(i, f"http://h{i % 3}.example.org/", f"<article><p>{i}</article>" + "<nav>n</nav>" * (i % 2), "", 0) for i in range(300)]
    found = site_wrappers(spark.createDataFrame(rows, SCHEMA).repartition(150))
    read = {r.host: r.e for r in found.select("host", wrapper_expression(found.wrapper).alias("e")).collect()}
    assert read == {f"h{i}.example.org": "<page><article>#</article><nav>#</nav>?</page>" for i in range(3)}


def test_without_a_wrapper():
    assert main_text("<article>x</article><div>y</div>", None) == "x"
