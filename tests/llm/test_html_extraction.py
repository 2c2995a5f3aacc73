"""Tests for main text extraction on synthetic pages, some with deliberately malformed HTML."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import random_text, with_clashing_columns
from tickloom.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    detect_site_templates,
)


def make_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return with_clashing_columns(
        spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text\n1 < 2", "just text 1 < 2"),
        ("<p>a<b>b</b>c<br>d<p>e</p>f<ul><li>g<li>h</ul>", "abc d e f g h"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &#" + "9" * 5000 + ";",
            "<b> &amp; ééé �",
        ),
        (
            '<TITLE>t</TITLE><script>x="</p>"</script><style>p{}</style><!-- <p>c --><P title="a>b">kept',
            "kept",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept<a href='cut", "kept"),
        (
            "<nav>n</nav><header>h</header><div>kept</div><aside>s</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            "x<article><header><h1>T</h1></header><p>a</p><div class='adSlot'>ad</div><p>b</article>y",
            "T a b",
        ),
        (
            "<main><p>a</p><section id=comments><article>a long comment</article></section></main>",
            "a",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>the whole story</p><aside>s</aside></div></form>",
            "T the whole story",
        ),
        (
            "<div hidden>x</div><p style='display: none'>y</p><p>a <span class=ad><span>b</span>c</span>d",
            "a d",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div><p>see <a href=/y>this</a> page",
            "see this page",
        ),
        (
            "<div class=x>stray</div><div class=y><h1>T</h1><div class=z><p>one long paragraph</p></div></div>",
            "T one long paragraph",
        ),
        (
            "<article><h1>T</h1><p><a href=/>a</a><ul><li><a href=/>more</a></ul></article><article>b</article>",
            "T a",
        ),
        (
            "<table><tr><td>side<br>bar<td>a longer story<br>in two lines</table>",
            "a longer story in two lines",
        ),
        (
            "<div><div>the story</div><div><p>goes on</div></div><div><p>a<p>remark</div>",
            "the story goes on",
        ),
        (
            "<i>x</i><div><section><p>a<p>long one</section><section><p>b<p>c</section></div>",
            "a long one b c",
        ),
        (
            "<nav>a very long menu</nav><article class=has-comments><h1>T</h1></article>",
            "T",
        ),
        ("<nav>only a menu</nav>", ""),
        (
            "<article><p>a<section id=related-work><p>b</section><h2 id=binary-search>c</h2></article>",
            "a b c",
        ),
        (
            "<h1>Site</h1><article><div class=article-header><h1>T</h1></div><p>the story</article>",
            "T the story",
        ),
        (
            "<div><div class=entry-header><h1>T</h1></div><p>the story<div class=x-promo>y</div></div>",
            "T the story",
        ),
        (
            "<article><table><tr class=header><th>a<tr><td class=notice>b</table></article>",
            "a b",
        ),
        (
            "<article><p>It is <span class=share-price>42</span> now<ul class=share-links><li>x</ul>",
            "It is 42 now",
        ),
        (
            "<h1>Site</h1><article class='post tag-social-media'><p>the story</article>",
            "the story",
        ),
        ("<div><p>one<p>two</div><div><p>six<p>ten</div>", "one two"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_page_text(html) == text


def test_handles_deeply_nested_and_malformed_html():
    assert extract_page_text("<div>" * 20_000 + "deep") == "deep"
    assert extract_page_text("<div>a" * 20_000) == " ".join("a" * 20_000)
    assert extract_page_text("kept" + '<a b="' * 20_000) == "kept"
    rng = random.Random(0)
    fragments = (
        "< > / = ' \" <p> </p> <div </div> <article> </article> <header> <h1>".split()
    )
    fragments += "<li> <td> <table> <!-- --> &# x <main> <nav>".split()
    for _ in range(3000):
        text = extract_page_text(
            "".join(rng.choices([*fragments, " "], k=rng.randint(1, 25)))
        )
        assert text == " ".join(text.split())


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_removes_boilerplate_per_host_without_markup_hints(spark, max_broadcast):
    rng, cases = random.Random(5), []
    notice, byline, quote, duplicate_text = (random_text(rng, 15) for _ in range(4))
    for n in range(30):
        body = f"<p>{(text := random_text(rng, 40_000 if n == 0 else 30))}</p>"
        if n % 3 == 0:
            body, text = f"{body}<p>{quote}</p>", f"{text} {quote}"
        html = f"<div><div><p>{notice}</p></div>{body}<p>{byline}</p></div>"
        cases.append(
            (
                n,
                f"https://{'user@News' if n % 2 else 'news'}.example.org:80/{n}",
                html,
                text,
            )
        )
    cases.append(
        (30, "http://other.example.org/", f"<div><p>{notice}</p></div>", notice)
    )
    cases += [
        (
            40 + n,
            "//copies.example.org",
            f"<aside>{n}</aside><div><p>{duplicate_text}</p></div>",
            duplicate_text,
        )
        for n in range(9)
    ]
    cases += [
        (
            50 + n,
            None,
            f"<div><p>{notice}</p></div><div><p>{n}</p></div>",
            f"{notice} {n}",
        )
        for n in range(6)
    ]
    cases += [
        cases[1],
        (None, "no url", "", ""),
        (60, "https://news.example.org/gone", None, ""),
    ]

    actual = extract_main_text(
        make_pages_df(spark, cases), max_broadcast=max_broadcast
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_removes_unmarked_boilerplate_from_small_site_sections(spark, max_broadcast):
    rng, cases = random.Random(6), []
    boilerplate_blocks = [random_text(rng, 15) for _ in range(12)]
    shared_text = random_text(rng, 15)
    for n in range(120):
        body = f"<p>{(text := random_text(rng, 30))}</p>"
        if n < 9:
            body, text = f"{body}<div>{shared_text}</div>", f"{text} {shared_text}"
        html = (
            f"<article>{body}<div><p>{boilerplate_blocks[n % 12]}</p></div></article>"
        )
        cases.append((n, f"https://news.example.org/{n % 12}/{n}", html, text))
    cases.append(
        (
            120,
            "https://other.example.org/",
            f"<article><div><p>{boilerplate_blocks[0]}</p></div></article>",
            boilerplate_blocks[0],
        )
    )

    actual = extract_main_text(
        make_pages_df(spark, cases), max_broadcast=max_broadcast
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_preserves_body_of_republished_article(spark, max_broadcast):
    rng = random.Random(7)
    paragraphs = [random_text(rng, 50) for _ in range(3)]
    boilerplate = random_text(rng, 10)
    bodies = {
        "whole": f"<div><p>{'<p>'.join(paragraphs)}</div>",
        "split": "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
    }
    pages = [
        (host, f"Edition {n}", body, " ".join(paragraphs))
        for host, body in bodies.items()
        for n in range(10)
    ]
    pages += [
        (host, "Daily", f"<p>{(text := random_text(rng, 40))}", text)
        for host in bodies
        for _ in range(100)
    ]
    pages += [
        ("tiny", f"Edition {n}", bodies["whole"], " ".join(paragraphs))
        for n in range(6)
    ]
    cases = [
        (
            n,
            f"//{host}.example.org",
            f"<article><p>{heading}</p>{body}<div>{boilerplate}</div></article>",
            f"{heading} {text}",
        )
        for n, (host, heading, body, text) in enumerate(pages)
    ]
    actual = extract_main_text(
        make_pages_df(spark, cases), max_broadcast=max_broadcast
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text.removeprefix("Daily ")) for page_id, url, _, text in cases
    )


def test_templates_match_reference_subtree_counts_per_host(spark):
    rng, pages = random.Random(8), set()
    subtrees = [(tag, f"text {n}") for tag in ("p", "div") for n in range(25)]
    for host, n_pages in enumerate([2, 4, 12, 90]):
        for n in range(n_pages):
            sampled = (
                subtree
                for index, subtree in enumerate(subtrees)
                if rng.random() < 0.8 ** (index % 25)
            )
            pages.add((f"h{host}", (*sampled, ("p", f"page {n}"))))
    page_counts = Counter(host for host, _ in pages)
    subtree_counts = Counter(
        (host, subtree) for host, page_subtrees in pages for subtree in page_subtrees
    )
    expected = set()
    for (host, (tag, text)), n in subtree_counts.items():
        min_pages, min_fraction, sign = (5, 0.6, -1) if tag == "p" else (3, 0.25, 1)
        if (
            (is_site_wide := n >= max(min_pages, min_fraction * page_counts[host]))
            or tag == "div"
            and n >= 10
        ):
            expected.add(
                (
                    host,
                    sign * (xxhash.xxh3_64_intdigest(f"{tag}\0{text}") >> 1 | 1),
                    is_site_wide,
                )
            )
    rows = [
        (
            0,
            f"//{host}",
            "".join(f"<{tag}>{text}</{tag}>" for tag, text in page_subtrees),
        )
        for host, page_subtrees in pages
    ]
    assert (
        set(detect_site_templates(make_pages_df(spark, rows * 2)).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
