"""Tests for article extraction, which treats text repeated within a host as boilerplate. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from callweave.llm import queries
from callweave.llm.html_blocks import parse_html
from callweave.llm.html_extraction import extract_main_text
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import generate_prose
from tests.sessions import create_stress_session

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Page templates, ranging from unstructured to fully semantic markup.
LAYOUTS = {
    "flat": "<p>{menu}</p><h1>{title}</h1>{first}<p>{notice}</p>{rest}<p>{footer}</p>",
    "anonymous": "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{first}<div>{notice}</div>{rest}</div>"
    "<div><div><p>{comment}</p></div></div><div>{footer}</div>",
    "obfuscated": '<div class="k1"><h1>{site}</h1>{menu}</div><div class="q"><h1>{title}</h1><div class="w">{first}'
    '<div class="z">{advert}</div>{rest}</div></div><div class="r"><p>{comment}</p></div><p>{footer}</p>',
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}<tr><td>{footer}</table>",
    "semantic": "<form><header><h1>{site}</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
    '</header>{first}<div class="ad-slot">{comment}</div><div>{notice}</div>{rest}<section id="readerComments">'
    "<article><p>{comment}</p></article></section></article></main><aside>{advert}</aside><footer>{footer}</footer>",
}


def _page(layout: str, page_id: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    blocks = [
        generate_prose((layout, page_id, i), 5 if i == 0 else 30)
        for i in range(2 + page_id % 4)
    ]
    parts = {
        name: generate_prose((layout, name), 12)
        for name in ("site", "menu", "notice", "footer")
    }
    parts |= {
        "advert": generate_prose(page_id % 3, 45),
        "comment": generate_prose((page_id, "comment"), 25),
        "title": blocks[0],
    }
    paragraphs = [f"<p>{block}</p>" for block in blocks[1:]]
    return LAYOUTS[layout].format(
        first=paragraphs[0], rest="".join(paragraphs[1:]), **parts
    ), "\n\n".join(blocks)


def _make_page_with_notice(
    page_id: int, notice: str, n_words: int = 30
) -> tuple[tuple, str]:
    """Return a page row with an unmarked notice inside its article, and the article text without the notice."""
    title = generate_prose((page_id, "title"), 5)
    first = generate_prose((page_id, "first"), 30)
    last = generate_prose((page_id, "last"), n_words)
    markup = f"<article><h1>{title}</h1><p>{first}</p><div>{notice}</div><p>{last}</p></article>"
    return (page_id, f"http://one.example.org/{page_id}", markup), "\n\n".join(
        [title, first, last]
    )


def _extract_content_texts(markup: str) -> list[str]:
    return [block.text for block in parse_html(markup)[0] if not block.is_furniture]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600;\n\t c</p>", ["a &lt; b 😀 c"]),
        ("<P>one<BR>t<b>w</b>o<p>three", ["one two", "three"]),
        (
            '<script>var x = "</p><p>no";</script><style>p{}</style><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        ("<a title='1 > 0' href=x>link</a> 1 < 2", ["link 1 < 2"]),
        ('<p class="ad">no<p>yes<span hidden>no</span><button>no</button>', ["yes"]),
        (
            '<ul><li class="share">no<li>yes</ul></div></b>also<p title="never closed',
            ["yes", "also"],
        ),
        ("<b><nav></b>no</nav>yes<!-- never closed", ["yes"]),
        (
            '<article class="tag-social"><h1>yes</h1></article><aside>a longer text</aside>',
            ["yes"],
        ),
        ("&#" + "9" * 5_000, ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_leniently(markup, blocks):
    assert _extract_content_texts(markup) == blocks


@pytest.mark.parametrize(
    "markup",
    [
        '<div style="overflow: hidden; backface-visibility: hidden">all of it</div>',
        '<p>all <a title="a hidden gem">of</a> it',
        '<p>all <a href="/find?id=share">of</a> it',
        '<p aria-hidden="false" data-class="ad">all of it',
        '<h2 id="related-work">all of it</h2>',
        '<pre><code>all <span class="token comment">of</span> it</code></pre>',
        "<p>all <!-->of<!-- no --!> it",
        "<p>all <svg><title/></svg>of <video>no</video>it",
    ],
)
def test_keeps_text_when_markup_only_resembles_boilerplate(markup):
    assert _extract_content_texts(markup) == ["all of it"]


@pytest.mark.parametrize(
    "opening",
    [
        "p HIDDEN",
        'p class="a hidden"',
        "p aria-hidden=true",
        "p style='top:0;visibility:hidden'",
        "h2 id = comments",
    ],
)
def test_drops_hidden_and_boilerplate_elements_regardless_of_attribute_syntax(opening):
    assert _extract_content_texts(f"<div><{opening}>no</div>yes") == ["yes"]


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<a ", "</i>", "<!--", '<a b="', "<p><b>", "<"]
)
def test_parses_pathological_html_in_linear_time(piece):
    assert _extract_content_texts("<p>first</p>" + piece * 100_000)[0] == "first"


@pytest.mark.parametrize("shard_bytes", [2**22, 40_000], ids=["bundled", "split"])
def test_extracts_exact_article_text_for_all_layouts(spark, frame, shard_bytes):
    pages_by_url = {
        f"https://{layout}.example.org/{n}": _page(layout, n)
        for layout in LAYOUTS
        for n in range(90)
    }
    pages_df = frame(
        PAGES_SCHEMA,
        [(0, url, markup) for url, (markup, _) in pages_by_url.items()],
        create_stress_session(spark, hot_rows=50),
    )
    result_df = extract_main_text(pages_df, shard_bytes=shard_bytes)
    assert dict(result_df.select("url", "text").collect()) == {
        url: article for url, (_, article) in pages_by_url.items()
    }


def test_sharded_host_detects_all_repeated_blocks(frame):
    def make_page_row(page_id: int) -> tuple:
        ads = "".join(
            f"<div>{generate_prose(('advert', n_variants, page_id % n_variants), 10)}</div>"
            for n_variants in (2, 5)
        )
        return (
            page_id,
            f"http://one.example.org/{page_id}",
            f"<div><p>{generate_prose(page_id, 20)}</p>{ads}</div>",
        )

    pages_df = frame(PAGES_SCHEMA, map(make_page_row, range(400)))
    unsharded, sharded = (
        collect_sorted_rows(extract_main_text(pages_df, shard_bytes=size))
        for size in (2**22, 16_000)
    )
    assert unsharded == sharded
    assert {row[3:] for row in sharded} == {(3, 2, 1)}


def test_block_on_two_pages_is_boilerplate_regardless_of_host_size(frame):
    cases = [
        _make_page_with_notice(
            page_id, generate_prose("notice", 12) if page_id < 2 else ""
        )
        for page_id in range(400)
    ]
    result_df = extract_main_text(frame(PAGES_SCHEMA, [row for row, _ in cases]))
    expected = [
        (page_id, article, int(page_id < 2))
        for page_id, (_, article) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(result_df, "page_id", "text", "n_repeated_blocks")
        == expected
    )


def test_blocks_repeated_on_two_pages_are_detected_across_shards(frame):
    cases = [
        _make_page_with_notice(page_id, generate_prose(("notice", page_id // 2), 12))
        for page_id in range(120)
    ]
    pages_df = frame(PAGES_SCHEMA, [row for row, _ in cases])
    unsharded, sharded = (
        collect_sorted_rows(extract_main_text(pages_df, shard_bytes=size))
        for size in (2**22, 4_000)
    )
    assert (
        sharded == unsharded == [(*row[:2], article, 4, 1, 3) for row, article in cases]
    )


def test_detects_repeated_blocks_on_small_host_with_oversized_page(frame):
    cases = [
        _make_page_with_notice(
            page_id, generate_prose("notice", 12), 30 if page_id else 20_000
        )
        for page_id in range(7)
    ]
    pages_df = frame(PAGES_SCHEMA, [row for row, _ in cases])
    unsharded, sharded = (
        collect_sorted_rows(extract_main_text(pages_df, shard_bytes=size))
        for size in (2**22, 50_000)
    )
    assert (
        sharded == unsharded == [(*row[:2], article, 4, 1, 3) for row, article in cases]
    )


def test_repeat_matches_do_not_cross_page_boundaries(frame):
    markups = ["<p>one two", "<p>three four", "<p>one two<p>three four", "", None]
    pages_df = frame(
        PAGES_SCHEMA,
        [(i, "http://one.example.org/", markup) for i, markup in enumerate(markups)],
    ).coalesce(1)
    unsharded, sharded = (
        collect_sorted_rows(
            extract_main_text(pages_df, shard_bytes=size), "n_repeated_blocks"
        )
        for size in (2**22, 50)
    )
    assert sharded == unsharded == [(0,)] * len(markups)


def test_boilerplate_requires_distinct_pages_on_same_host(frame):
    shared_text = generate_prose("shared", 20)
    unique_texts = [generate_prose(i, 20) for i in range(7)]
    urls = [
        "http://a.example/1",
        "HTTPS://user@A.example:8080/2",
        "http://b.example",
        None,
        None,
        "no url",
        "no url",
    ]
    rows = [
        (i, url, f"<p>{unique_texts[i]}<p>{shared_text}<p>{unique_texts[i]}")
        for i, url in enumerate(urls)
    ]
    expected = [
        (i, "\n\n".join([text, *[shared_text] * (i > 1), text]))
        for i, text in enumerate(unique_texts)
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(frame(PAGES_SCHEMA, rows)), "page_id", "text"
        )
        == expected
    )


def test_handles_edge_case_pages(frame):
    markup, article = _page("semantic", 3)
    paragraphs = [generate_prose(i, 50) for i in range(3_000)]
    cases = [
        ((1, "http://x.example/", None), ""),
        ((2, "http://x.example/", ""), ""),
        ((None, None, "<nav>menu</nav>"), ""),
        ((None, None, None), ""),
        ((3, "", "bare text"), "bare text"),
        ((4, "http://x.example/long", "<p>".join(paragraphs)), "\n\n".join(paragraphs)),
        *[((5, "http://copies.example/", markup), article)] * 3,
        *[
            (
                (n, "http://copies.example/", _page("semantic", n)[0]),
                _page("semantic", n)[1],
            )
            for n in (6, 7, 8)
        ],
    ]
    result_df = extract_main_text(
        frame(PAGES_SCHEMA, [row for row, _ in cases]), shard_bytes=100_000
    )
    assert_same_rows(
        result_df.select("page_id", "url", "text").collect(),
        [(*row[:2], text) for row, text in cases],
    )


def test_extracts_article_content_from_sample_pages(spark, sample_tables):
    expected = []
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_articles(spark, sample_tables).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(result_df.collect(), expected)
