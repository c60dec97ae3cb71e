"""Test main-text extraction on synthetic sites, and the suffix array against brute force."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import PAGES_SCHEMA, count_rows, prose, table
from yearbook.llm import queries
from yearbook.llm.html_blocks import read_blocks
from yearbook.llm.main_text import BoilerplateConfig, extract_main_text
from yearbook.llm.suffix_array import Intervals, suffix_array
from yearbook.llm.tables import read_table

HTML_FRAGMENTS = "< > / <! <![ <? -- &# ; = ' x <p> </p> <a> </a> <nav> <h1> <svg> <div> </div> <article> </article>".split()
HTML_FRAGMENTS += [
    "<form>",
    "<header>",
    "<h2>Comments</h2>",
    '<div class="ad">',
    prose(30, "soup"),
]
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About"))
    + "</ul>"
)


def article(seed):
    return [
        prose(6, ("title", seed)),
        *(prose(40, (seed, paragraph)) for paragraph in range(3)),
    ]


def make_article_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def extract_text_lines(spark, pages, config=BoilerplateConfig()):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://site.test/{page_id}", page)
            for page_id, page in enumerate(pages)
        ],
    )
    return [
        row.text.split("\n")
        for row in sorted(extract_main_text(pages_df, config).collect())
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=5), st.integers(1, 5)
)
def test_suffix_array_and_repeat_intervals_match_brute_force(streams, min_length):
    tokens = [token for stream in streams for token in stream]
    page_ids = np.array(
        [page_id for page_id, stream in enumerate(streams) for _ in stream], int
    )
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )

    def get_max_page_count(stream, position):
        """Return the most pages sharing a long enough span over ``position``. A token's length is its value plus one."""
        spans = [
            stream[start:end]
            for start in range(position + 1)
            for end in range(position + 1, len(stream) + 1)
        ]
        long_spans = [
            bytes(span) for span in spans if sum(span) + len(span) >= min_length
        ]
        return max(
            [
                1,
                *(
                    sum(span in bytes(other) for other in streams)
                    for span in long_spans
                ),
            ]
        )

    intervals = Intervals.of(
        np.array(tokens, int), np.array(tokens, int) + 1, page_ids, min_length
    )
    expected = [
        get_max_page_count(stream, position)
        for stream in streams
        for position in range(len(stream))
    ]
    assert intervals.spread(intervals.pages, len(tokens)).tolist() == expected


@pytest.mark.parametrize(
    "batch_pages", [1000, 30], ids=["one batch", "several batches"]
)
def test_detects_boilerplate_by_repetition_without_markup_hints(spark, batch_pages):
    def make_page(page_id):
        ad = prose(15, ("advert", page_id % 2))
        footer = prose(300, "imprint")
        return f"<body>{MENU}<div>{ad}</div>{make_article_html(article(page_id))}<p>{prose(20, 'plea')}</p><div>{footer}</div>"

    assert extract_text_lines(
        spark, map(make_page, range(90)), BoilerplateConfig(batch_pages=batch_pages)
    ) == [*map(article, range(90))]


def test_repeated_blocks_are_counted_per_host(spark):
    page = f"{make_article_html(article(0))}<div>{prose(30, 'note')}</div>"
    other_page = f"{make_article_html(article(1))}<div>{prose(30, 'note')}</div>"
    rows = [
        (1, "http://a.test/", page),
        (2, "http://b.test/", page),
        (3, "https://B.test/more", other_page),
    ]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows))
    assert count_rows(result_df, "page_id", "repeated_blocks") == {
        (1, 0): 1,
        (2, 1): 1,
        (3, 1): 1,
    }


def test_removes_template_and_rotating_ads_but_keeps_quotes_in_article_tag(spark):
    articles = [
        article(page_id) + [prose(30, "quote")] * (page_id % 2) for page_id in range(20)
    ]
    pages = [
        f"<article>{make_article_html(blocks)}<div>{prose(12, page_id % 5)}</div><p>{prose(20, 'plea')}</p></article>"
        for page_id, blocks in enumerate(articles)
    ]
    assert extract_text_lines(spark, pages) == articles


@pytest.mark.parametrize(
    "repeats",
    [
        BoilerplateConfig(),
        BoilerplateConfig(batch_pages=10),
        BoilerplateConfig(batch_pages=1),
    ],
)
def test_removes_ads_when_distinct_ads_per_host_exceed_batch_size(spark, repeats):
    pages = [
        f"<article>{make_article_html(article(page_id))}<div>{prose(12, page_id % 60)}</div></article>"
        for page_id in range(120)
    ]
    assert extract_text_lines(spark, pages, repeats) == [*map(article, range(120))]


def test_results_are_independent_of_batch_size(spark, data_dir):
    def make_site_rows(host, n_duplicates, n_boilerplate_words):
        boilerplate = f"<p>{prose(n_boilerplate_words, 'plea')}</p>"
        bodies = [
            make_article_html(article(page_id))[: 0 if page_id < n_duplicates else None]
            for page_id in range(20)
        ]
        return [
            (page_id, f"http://{host}/", f"<article>{body}{boilerplate}</article>")
            for page_id, body in enumerate(bodies)
        ]

    rows = [
        *make_site_rows("few", 9, 20),
        *make_site_rows("half", 10, 20),
        *make_site_rows("most", 11, 20),
        *make_site_rows("wordy", 0, 126),
    ]
    rows += [
        (page_id, None, f"{MENU}{make_article_html(article(page_id % 7))}")
        for page_id in range(12)
    ]
    rows += [
        (page_id, "http://bare/", [None, "", "<p>word"][page_id // 5])
        for page_id in range(11)
    ]
    rows += [(None, "http://same/", f"{MENU}{make_article_html(article(0))}")] * 9
    pages_df = table(spark, PAGES_SCHEMA, rows).union(
        read_table(spark, data_dir, "pages")
    )
    single_batch_df = extract_main_text(
        pages_df.coalesce(1), BoilerplateConfig(batch_pages=10**6)
    )
    assert count_rows(
        extract_main_text(pages_df, BoilerplateConfig(batch_pages=4))
    ) == count_rows(single_batch_df)


def test_uses_same_host_pages_to_separate_short_article_from_long_comments(spark):
    def make_page(page_id):
        comments = "".join(
            f"<p>{prose(20, (page_id, 'reply', reply))}"
            for reply in range(2 if page_id else 40)
        )
        return f'<h1>Site</h1>{MENU}<div class="a">{make_article_html(article(page_id))}</div><div class="b">{comments}</div>'

    assert extract_text_lines(spark, map(make_page, range(10))) == [
        *map(article, range(10))
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_on_duplicate_pages(spark, tag):
    pages = [f"{MENU}<{tag}>{make_article_html(article(0))}</{tag}>"] * 12
    assert extract_text_lines(spark, pages) == [article(0)] * 12


def test_removes_non_repeated_boilerplate_by_markup_or_position(spark):
    def make_filler(seed):
        return prose(25, seed)

    marked_page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookieNotice">{make_filler(1)}</div>
        <form><div class="with-sidebar"><main><article><header><h1>{article(0)[0]}</h1><p>By nobody</p></header>
        <p>{"<p>".join(article(0)[1:])}<div class="ad">{make_filler(2)}</div><article>{make_filler(3)}</article></article></main>
        <aside>{make_filler(4)}</aside></div></form><section id="comments"><p>{make_filler(5)}</section><footer>{make_filler(6)}</footer>"""
    unmarked_page = f'<div class="a">{make_article_html(article(1))}</div><div class="b"><p>{make_filler(7)}<p>{make_filler(8)}</div>'
    assert extract_text_lines(spark, [marked_page, unmarked_page]) == [
        article(0),
        article(1),
    ]


def test_read_blocks_decodes_and_normalizes_visible_text():
    page = """<title>T</title><style>p{}</style><script>x = "</p>"</script><!-- note --><p> a &amp;\n b&nbsp;&#99;
        <b>d<i>e</b></i><br>f<p hidden>g<p>1 < 2 &lt;p&gt;<span style="display: none">h</span><table><td>i<td>j"""
    assert [block.text for block in read_blocks(page)[0]] == [
        "a & b c de",
        "f",
        "1 < 2 <p>",
        "i",
        "j",
    ]


def test_malformed_html_yields_subset_of_parsed_blocks(spark):
    rng = random.Random(0)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{page_id // 3}.test/", page)
            for page_id, page in enumerate(pages)
        ],
    )
    for page, row in zip(
        pages,
        sorted(
            extract_main_text(pages_df, BoilerplateConfig(batch_pages=50)).collect()
        ),
        strict=True,
    ):
        assert set(row.text.splitlines()) <= {
            block.text for block in read_blocks(page)[0]
        }


def test_keeps_articles_with_misleading_markup_and_removes_unmarked_comments(spark):
    layouts = [
        *(
            f'<{tag} class="post {css_class}"><h1>{{title}}</h1>{{body}}</{tag}><div class="comments">{{replies}}</div>'
            for tag in ("article", "div")
            for css_class in (
                "",
                "tag-social",
                "category-cookies",
                "has-comments",
                "share-enabled",
            )
        ),
        '<form><div class="ad">Buy now</div><div><h2>{title}</h2>{body}</div><form>Your name</form></form>',
        "<form><article><h2>{title}</h2>{body}</article></form>",
        '<div id="sidebar-layout"><article><h2>{title}</h2>{body}<div class="ad">{note}</div></article></div>',
        "<article><header><h2>{title}</h2><p>By nobody</header>{body}</article>",
        "<article><h1>{title}</h1>{body}{replies}</article>",
        "<article><h1>{title}</h1>{body}<section><h3>Have your say</h3>{replies}</section></article>",
        "<article><h1>{title}</h1>{body}<h3>1 Comment</h3><ol><li>{note}</ol></article>",
        "<article><h1>{title}</h1>{boxed_body}</article>",
    ]
    rows, expected = [], {}
    for host_id, layout in enumerate(layouts):
        for page_id in range(100 * host_id, 100 * host_id + 20):
            title, *body = expected[page_id] = article(page_id)
            replies = "".join(
                f"<div><p>{prose(50, (page_id, 'reply', reply))}</p></div>"
                for reply in range(6)
            )
            body_variants = {
                "body": "<p>" + "<p>".join(body),
                "boxed_body": "".join(f"<div>{text}</div>" for text in body),
            }
            page = layout.format(
                title=title,
                replies=replies,
                note=prose(30, (page_id, "note")),
                **body_variants,
            )
            rows.append((page_id, f"http://{host_id}.test/", MENU + page))
    actual = {
        row.page_id: row.text.split("\n")
        for row in extract_main_text(table(spark, PAGES_SCHEMA, rows)).collect()
    }
    assert {
        layouts[page_id // 100]
        for page_id in expected
        if actual[page_id] != expected[page_id]
    } == set()


def test_extraction_handles_edge_case_pages(spark):
    long_text = prose(200_000, "long")
    nested_html = "<div>" * 5000 + "deep"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/", "<nav>Home</nav>"),
        (4, "http://b/", long_text),
    ]
    rows += [
        (5, None, nested_html),
        (6, "http://c/", None),
        *[(None, "http://d/", "<p>twice</p>")] * 2,
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, rows, clashing=["host", "batch", "text", "layout"]
    )
    expected = {
        (1, ""): 1,
        (2, ""): 1,
        (3, ""): 1,
        (4, long_text): 1,
        (5, "deep"): 1,
        (6, ""): 1,
        (None, "twice"): 2,
    }
    assert count_rows(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(table(spark, PAGES_SCHEMA)).isEmpty()


def test_query_extracts_full_article_from_every_sample_page(spark, data_dir):
    expected = {}
    for page in read_table(spark, data_dir, "pages").collect():
        article_html = "".join(
            re.findall("(?s)<article>(.*)</article>", page.html or "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected[page.page_id, page.url, text, len(text)] = 1
    assert (
        count_rows(
            queries.page_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_removes_sample_page_boilerplate_by_repetition_without_markup_hints(
    spark, data_dir
):
    pages_df = read_table(spark, data_dir, "pages")
    expected = count_rows(extract_main_text(pages_df), "page_id", "text")
    stripped_html = F.regexp_replace(
        F.regexp_replace("html", ' class="[a-z]*"', ""),
        "(</?)(?:nav|footer)>",
        "$1div>",
    )

    def compute_accuracy(tag_replacement, config=BoilerplateConfig(), **columns):
        modified_df = pages_df.withColumns(
            {
                "html": F.regexp_replace(
                    stripped_html, "(</?)article>", tag_replacement
                ),
                **columns,
            }
        )
        return (
            count_rows(extract_main_text(modified_df, config), "page_id", "text")
            & expected
        ).total() / expected.total()

    assert compute_accuracy("$1div>") == 1
    # Without its own container element, an article can be separated from adjacent ads only if those ads repeat.
    shared_url = F.lit("http://site.test/")
    assert (
        compute_accuracy("", url=shared_url)
        > 0.1
        > compute_accuracy("", BoilerplateConfig(min_chars=10**9), url=shared_url)
    )
