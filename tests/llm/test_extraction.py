"""Tests for diff-based main text extraction on synthetic sites and the sample pages."""

import html
import random
import re
from functools import cache

import hypothesis
import pytest
from hypothesis import strategies as st

from stocktally.llm.alignment import find_lcs_positions
from stocktally.llm.extraction import extract_main_text, extract_page_text
from stocktally.llm.html_lines import read_page
from stocktally.llm.queries import page_texts
from stocktally.session import session_settings
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import assert_same_rows, rows_of, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <a> <b> </b> <h1> <nav> <main> <article> <svg> <tr> <td> <! < & x".split()


def build_non_semantic_page(*lines):
    """Build a page of plain divs, with no semantic markup to identify the main content."""
    return "".join(f"<div>{line}</div>" for line in lines)


def text_of(page, *neighbours):
    return extract_page_text(read_page(page), map(read_page, neighbours))


@hypothesis.given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_finds_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        return (
            lcs_length(i - 1, j - 1) + 1
            if left[i - 1] == right[j - 1]
            else max(lcs_length(i - 1, j), lcs_length(i, j - 1))
        )

    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions))
    assert all(left[position] in right_iter for position in positions)
    assert len(positions) == lcs_length(len(left), len(right))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t b&nbsp;c </p><p></p>d<br>e", "a b c\nd\ne"),
        (
            "<p>fish &amp; <b>ch</b>ips &lt;b&gt; &#233;&#xE9; &amp;amp; a < b",
            "fish & chips <b> éé &amp; a < b",
        ),
        (
            '<title>t</title><style>p{}</style><script>a="</p>x"</script><!-- <p>c --><p title="a>b">text',
            "text",
        ),
        (
            "<p><b>never closed<p>next</i></div><ul><li>one<li>two</ul>",
            "never closed\nnext\none\ntwo",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f",
            "text",
        ),
        (
            '<div class="top ad">x</div><p class=shadow>text<div id=readerComments><p>c</div><p role=alert>!',
            "text",
        ),
        (
            '<p>seen<span hidden>not</span> too<div style="display: none"><p>no</div>',
            "seen too",
        ),
        (
            "<p>outside<article><header><h1>Title</h1></header><p>text<div class=share>x</div></article>",
            "Title\ntext",
        ),
        (
            "<main><article><h1>Title</h1><p>text</article><article><p>teaser</article></main>",
            "Title\ntext",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>text<div class=sidebar>x</div></div></form>",
            "Title\ntext",
        ),
        (
            "<div><a>Home</a> | <a>About</a></div><div><h1>Title</h1><p>long text</div><div>sale",
            "Title\nlong text",
        ),
        ("<![odd]><?x y?><p>text", "text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_page_without_neighbours_uses_markup_heuristics(page, expected):
    assert text_of(page) == expected


@hypothesis.given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(tags):
    assert all(
        line and line == line.strip()
        for line in text_of(" ".join(tags), " ".join(tags[::2])).splitlines()
    )


def test_removes_only_lines_in_common_subsequence():
    page = build_non_semantic_page(
        "Top", "Bottom", "The first story.", "Middle", "More", "Bottom"
    )
    assert (
        text_of(
            page,
            build_non_semantic_page(
                "Top", "The other story.", "Middle", "More", "Bottom"
            ),
        )
        == "Bottom\nThe first story."
    )


def test_keeps_shared_prose_but_removes_boilerplate_inside_article():
    stories = ("One story.", "Two.")
    pages = [
        f"<article><p>{story}</p><p>A quoted line.</p><div>Print this</div></article>"
        for story in stories
    ]
    assert text_of(*pages) == "One story.\nA quoted line."


@pytest.mark.parametrize(
    "frame",
    [
        "<div class=k1><h1>{title}</h1>{body}</div>",
        "<div class=k1><div class=k2><h2>{title}</h2></div><div class=k3>{body}</div><div>Print this</div></div>",
        "<table><tr><td><h1>{title}</h1>{body}<td>Our partners</table>",
        "<main><p>We use biscuits.</p><section><h1>{title}</h1>{body}</section></main>",
        "<article><h2>{title}</h2>{body}</article><article><p>A teaser for {title}</p></article>",
    ],
)
def test_extracts_article_among_varying_unlabelled_ads_and_comments(frame):
    rng, pages, articles = random.Random(2), [], []
    for i in range(2):
        title, paragraphs = f"Story {i}", [
            prose(rng, 3),
            "A line that both articles quote.",
            prose(rng, 3),
        ]
        article = frame.format(
            title=title, body="".join(f"<p class=k4>{text}</p>" for text in paragraphs)
        )
        header = f"<div><h1>The Daily Test</h1></div><div><a>{prose(rng, 1)}</a></div><div>{prose(rng, 1)}</div>"
        pages.append(
            f"{header}{article}<div><h3>Readers say</h3><div><p>{prose(rng, 2)}</p></div></div><p>Imprint</p>"
        )
        articles.append("\n".join([title, *paragraphs]))
    assert [text_of(*pages), text_of(*pages[::-1])] == articles


def test_skips_neighbour_that_duplicates_the_page():
    page = build_non_semantic_page("Top", "The story.", "Bottom")
    assert (
        text_of(page, page, build_non_semantic_page("Top", "Another.", "Bottom"))
        == "The story."
    )
    assert text_of(page, page) == "Top\nThe story.\nBottom"


@pytest.mark.parametrize("partitions", ["1", "17"])
def test_pairs_pages_by_nearest_url_regardless_of_partition_count(spark, partitions):
    rng, rows, expected = random.Random(1), [], []
    sections = [
        ("a.test", "news", 40),
        ("a.test", "shop", 2),
        ("a.test", "blog", 9),
        ("b.test", "news", 2),
    ]
    for host, section, count in sections:
        for i in range(count):
            url = f"{rng.choice(['http', 'https'])}://{rng.choice([host, host.upper()])}/{section}/{i}"
            story = prose(rng)
            rows.append(
                (
                    len(rows),
                    url,
                    build_non_semantic_page(
                        f"Welcome to {host}", f"You are in {section}", story, "Thanks"
                    ),
                )
            )
            expected.append((len(expected), url, story, len(story)))
    rng.shuffle(rows)
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(
            extract_main_text(
                with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
            ),
            expected,
        )


def test_returns_one_row_per_edge_case_page(spark):
    long_lines = [f"line {i} \N{WINE GLASS}" for i in range(20_000)]
    cases = [
        (1, None, build_non_semantic_page("Top", "x"), "Top\nx"),
        (2, None, build_non_semantic_page("Top", "y"), "Top\ny"),
        (3, "http://alone.test/", build_non_semantic_page("Top", "z"), "Top\nz"),
        (4, "http://a.test/1", None, ""),
        (None, "http://a.test/2", "", ""),
        (6, "::not a url\n", "plain", "plain"),
        *[(7, "http://b.test/", build_non_semantic_page("twice"), "twice")] * 2,
        (
            8,
            "http://user@c.test:80/1",
            build_non_semantic_page("Top", *long_lines),
            "\n".join(long_lines),
        ),
        (9, "//c.test/2", build_non_semantic_page("Top", "short"), "short"),
    ]
    actual = extract_main_text(table(spark, PAGES_SCHEMA, [case[:3] for case in cases]))
    assert_same_rows(
        actual, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in rows_of(
        run_sql(sample_dir, "SELECT page_id, url, html FROM pages")
    ):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, "\n".join(lines)))
    assert_same_rows(page_texts(spark, sample_dir).drop("n_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
