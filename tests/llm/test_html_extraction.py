"""Test wrapper inference and text extraction on synthetic sites with known article text."""

import random
import re
from functools import reduce
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.llm import queries
from ledgerspark.llm.corpus import PAGES
from ledgerspark.llm.html_extraction import (
    describe_wrappers,
    extract_main_text,
    infer_wrappers,
    refine_wrappers,
)
from ledgerspark.llm.html_tokens import CLOSE_TOKEN, tokenize
from ledgerspark.llm.wrappers import (
    TEXT,
    Term,
    generalise,
    serialize_wrapper,
    parse_page,
    deserialize_wrapper,
)
from ledgerspark.sources.workspace import materialize
from tests.llm.support import sort_rows, random_words
from tests.support import make_df, values

COOKIE_NOTICE = (
    "We use cookies and would like you to agree to that before you read on. " * 6
)

# Page, paragraph and comment templates per host. Only the first site uses semantic markup.
SITE_TEMPLATES = {
    "marked.example": (
        "<header><h1>The Site</h1>{menu}</header><div id=cookieBar>{notice}</div><main><article class='post tag-menu'>"
        "<header><h1>{title}</h1><p>{short}</p></header>{body}<div class='ad-slot'>{teaser}</div>"
        "<section id=comments>{comments}</section></article><aside>{teaser}</aside></main>"
        "<form><p>{short}</p><button>Go</button></form><footer>{short}</footer>",
        "<p>{}",
        "<article><b>{}</b><p>{}</p></article>",
    ),
    "classes.example": (
        "<div class=a1>{menu}</div><div class=b2><p>{notice}</p></div><div class=c3>"
        "<div class=d4><h1>{title}</h1></div><div class=e5>{body}<div class=f6>Tell your friends about us</div></div>"
        "<div class=g7><h3>Readers say</h3>{comments}</div></div>"
        "<div class=h8><p>{teaser}</p></div><div class=i9>{short}</div>",
        "<p>{}</p>",
        "<div class=j1><div class=k2>{}</div><p>{}</p></div>",
    ),
    "plain.example": (
        "<div>{menu}</div><div>{teaser}</div><div><h1>{title}</h1>{body}<div>{comments}</div></div><div>{notice}</div>",
        "<p>{}</p>",
        "<div><p>{}</p><div>{}</div></div>",
    ),
    "tables.example": (
        "<FORM><TABLE><TR><TD>{notice}<TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD>{teaser}"
        "<TR><TD>{short}</TABLE></FORM>",
        "<DIV CLASS=line>{}</DIV>",
        "",
    ),
}


def make_site_pages(pages_per_host: int = 30) -> list[tuple]:
    """Return (url, html, expected text) rows. Some articles are much shorter than the surrounding boilerplate."""
    rng, rows = random.Random(1), []

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            random_words(rng.randrange(10**9), rng.randint(min_words, max_words))
        )

    for host, (template, paragraph, comment) in SITE_TEMPLATES.items():
        for i in range(pages_per_host):
            blocks = [
                (paragraph, random_text(2, 4) if i % 7 == 0 else random_text(30, 90))
            ]
            block_templates = [paragraph] * 5 + [
                "<h2>{}</h2>",
                "<ul><li>{}</ul>",
                "<blockquote>{}</blockquote>",
            ]
            blocks += [
                (rng.choice(block_templates), random_text(5, 60))
                for _ in range(i % 7 * 2)
            ]
            links = "".join(
                f"<li><a href=/{n}>{random_text(1, 9)}</a>" for n in range(2 + i % 5)
            )
            fields = {
                "title": random_text(3, 8),
                "body": "\n".join(
                    markup.format(text.replace(" ", " <i></i>\n ", 1))
                    for markup, text in blocks
                ),
                "menu": f"<ul>{links}</ul>",
                "comments": "".join(
                    comment.format(random_text(1, 2), random_text(10, 80))
                    for _ in range(i % 4 * 3)
                ),
                "teaser": random_text(10, 30),
                "short": random_text(2, 6),
            }
            expected = "\n\n".join([fields["title"], *(text for _, text in blocks)])
            rows.append(
                (
                    f"https://{host}/{i}",
                    template.format(notice=COOKIE_NOTICE, **fields),
                    expected,
                )
            )
    return rows


def make_pages_df(spark, rows: list[tuple]):
    return make_df(
        spark, PAGES, [(page_id, *row[:2]) for page_id, row in enumerate(rows)]
    ).repartition(3)


def collect_texts(extracted_df) -> list[str]:
    return [text for _, text in values(extracted_df, "page_id", "text")]


def induce_wrapper(*htmls: str) -> Term:
    return reduce(generalise, (parse_page(tokenize(html))[0] for html in htmls))


def find_match_ends(parts: list[Term], tokens: list, start: int) -> set[int]:
    """Return all positions where a match of the term sequence can end (brute-force reference matcher)."""

    def match_term(term: Term, pos: int) -> set[int]:
        if term.label == TEXT:
            return {pos + 1} if isinstance(tokens[pos], tuple) else set()
        child_ends = (
            find_match_ends(term.parts, tokens, pos + 1)
            if tokens[pos] == term.label
            else ()
        )
        return {end + 1 for end in child_ends if tokens[end] == CLOSE_TOKEN}

    def match_repeated(step, positions: set[int]) -> set[int]:
        reachable = step(positions)
        while not (next_positions := step(reachable)) <= reachable:
            reachable |= next_positions
        return reachable

    def match_sequence(terms: list[Term], positions: set[int]) -> set[int]:
        for term in terms:

            def step(starts: set[int], term: Term = term) -> set[int]:
                return {
                    end
                    for pos in starts
                    if pos < len(tokens)
                    for end in match_term(term, pos)
                }

            positions = (
                match_repeated(step, positions) if term.repeated else step(positions)
            ) | (positions if term.optional else set())
        return positions

    positions, group_starts = {start}, [
        i for i, term in enumerate(parts) if not term.joined
    ]
    for group in (
        parts[first:stop]
        for first, stop in zip(group_starts, [*group_starts[1:], len(parts)])
    ):
        positions = (
            match_repeated(
                lambda starts, terms=group: match_sequence(terms, starts), positions
            )
            if group[1:]
            else match_sequence(group, positions)
        )
    return positions


@pytest.mark.parametrize(
    "htmls, pattern",
    [
        (["<h1>Shop</h1><p>one", "<h1>Shop</h1><p>two"], "<h1>#const</h1><p>#text</p>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><hr><p>d<p>e"],
            "<h1>#text</h1><hr></hr>?<p>#text</p>+",
        ),
        (
            ["<div>a</div><div>b</div>", "<div>c</div><div>b</div>"],
            "<div>#text</div><div>#const</div>",
        ),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>",
        ),
        (["<ul></ul>", "<ul><li>a<li>b</ul>"], "<ul><li>#text</li>*</ul>"),
    ],
)
def test_mismatches_generalise_to_text_optional_and_repeated_terms(htmls, pattern):
    assert (
        deserialize_wrapper(serialize_wrapper(induce_wrapper(*htmls))).pattern()
        == f"<page>{pattern}</page>"
    )


MARKUP = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <h2> </h2> <hr> <li> <nav> </nav> x x".split()
    ),
    max_size=25,
)


@settings(deadline=None, max_examples=400)
@given(st.lists(MARKUP.map("".join), min_size=2, max_size=6))
def test_merged_wrapper_matches_all_input_pages(htmls):
    wrapper = generalise(induce_wrapper(*htmls[::2]), induce_wrapper(*htmls[1::2]))
    assert all(
        len(tokens) in find_match_ends(wrapper.parts, tokens, 0)
        for tokens in map(tokenize, htmls)
    )


def test_aligns_long_irregular_page_with_short_page():
    blocks = random.Random(2).choices(
        ["<h2>x</h2>", "<p>x</p>", "<ul><li>x</ul>"], k=30_000
    )
    slots = [
        term
        for term in induce_wrapper("<p>a", "".join(blocks)).walk()
        if term.label == TEXT
    ]
    assert (
        sum(slot.count for slot in slots) == 30_001
        and max(slot.pages for slot in slots) == 2
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_extracts_articles_with_and_without_semantic_markup(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = make_site_pages()
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == [
        row[2] for row in rows
    ]


def test_handles_multiple_layouts_per_host_and_missing_articles(spark):
    rows = [("http://one/", *row[1:]) for row in make_site_pages()] + [
        row for row in make_site_pages() if "classes" in row[0]
    ]
    no_article_html = re.sub("(?s)<div class=c3>.*(?=<div class=h8>)", "", rows[-1][1])
    rows += [(rows[-1][0], no_article_html, ""), (rows[-1][0], None, "")]
    assert collect_texts(extract_main_text(make_pages_df(spark, rows))) == [
        row[2] for row in rows
    ]


def test_short_article_extraction_requires_other_pages_from_host(spark):
    short_pages = [
        row
        for row in make_site_pages()
        if row[0] in ("https://classes.example/7", "https://plain.example/7")
    ]
    standalone_texts = collect_texts(
        extract_main_text(
            make_pages_df(spark, [(None, html) for _, html, _ in short_pages])
        )
    )
    assert len(short_pages) == 2 and all(
        text != row[2] for text, row in zip(standalone_texts, short_pages)
    )


def test_stored_wrappers_are_partition_independent_and_apply_to_unseen_pages(spark):
    rows = make_site_pages()
    training_df = make_pages_df(spark, rows[::2])
    wrappers_df = materialize(infer_wrappers(training_df), "wrappers")
    assert values(wrappers_df, "host", "wrapper") == values(
        infer_wrappers(training_df.repartition(7)), "host", "wrapper"
    )
    assert values(describe_wrappers(wrappers_df), "host", "n_pages") == [
        (host, 15) for host in sorted(SITE_TEMPLATES)
    ]
    assert collect_texts(
        extract_main_text(make_pages_df(spark, rows[1::2]), wrappers_df)
    ) == [row[2] for row in rows[1::2]]


def test_incremental_crawl_refines_stored_wrappers(spark):
    rows = make_site_pages()
    first_crawl = [row for row in rows[::2] if "classes" not in row[0]] + [
        ("http://a/", "<h1>Shop</h1><p>one")
    ] * 2
    second_crawl = [
        row for row in rows if row not in first_crawl and "tables" not in row[0]
    ]
    second_crawl += [("http://a/", "<h1>Shop</h1><hr><p>two<p>three"), (None, None)]
    stored_df = materialize(infer_wrappers(make_pages_df(spark, first_crawl)), "stored")
    refined_df = materialize(
        refine_wrappers(stored_df, make_pages_df(spark, second_crawl)), "refined"
    )
    summary_by_host = {row.host: row for row in describe_wrappers(refined_df).collect()}
    expected_counts = dict.fromkeys(SITE_TEMPLATES, 30) | {"tables.example": 15, "a": 3}
    assert {
        host: row.n_pages for host, row in summary_by_host.items()
    } == expected_counts
    assert (
        summary_by_host["a"].pattern
        == "<page><h1>#const</h1><hr></hr>?<p>#text</p>+</page>"
    )
    assert collect_texts(extract_main_text(make_pages_df(spark, rows), refined_df)) == [
        row[2] for row in rows
    ]
    assert values(
        refine_wrappers(stored_df, make_pages_df(spark, [])), "host", "wrapper"
    ) == values(stored_df, "host", "wrapper")


def test_preserves_text_with_capped_wrapper_size_and_second_layout(spark):
    names = [
        "".join(random.Random(seed).choices("abcdefgh", k=9)) for seed in range(40)
    ]
    template = (
        "<nav>Home</nav><article><p>on {0}</p><p class={0}>more {0}</p></article>"
    )
    rows = [
        ("http://a/", template.format(name), f"on {name}\n\nmore {name}")
        for name in names
    ]
    rows += [
        (
            "http://a/",
            f"<nav>Home</nav><div class=old><p>once {name}</div>",
            f"once {name}",
        )
        for name in names[:9]
    ]
    pages_df = make_pages_df(spark, rows)
    wrappers_df = materialize(infer_wrappers(pages_df, max_terms=12), "wrappers")
    assert len(deserialize_wrapper(wrappers_df.first().wrapper).walk()) == 12
    assert collect_texts(extract_main_text(pages_df, wrappers_df)) == [
        row[2] for row in rows
    ]


def test_handles_edge_case_pages(spark):
    paragraphs = [" ".join(random_words(seed, 12)) for seed in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("\ufeffjust  text < 3", "just text < 3"),
        (
            "<nav>Home</nav><div class=ad>Buy</div><footer>Bye</footer><script>x('<p>no')",
            "",
        ),
        (
            "<title>T</title><p title='a > b'>A&amp;lt;&nbsp;&#x1F9FF;<br>b",
            "A&lt; 🧿 b",
        ),
        (
            "<h1>S</h1><ul><li><a href=a>A</a><li><a href=b>B</a></ul><h2>T</h2><div><p>the story",
            "T\n\nthe story",
        ),
        (
            "<main><h1>T</h1><div class=lead><p>the lead</div><div class=rest><p>end</main>",
            "T\n\nthe lead\n\nend",
        ),
        (
            "<div class=col-8><p>the whole story</div><div class=col-4><p>see also</div>",
            "the whole story",
        ),
        ("<p>b<!-- <p>c --><b>d</b><p> <p>e", "bd\n\ne"),
        (
            "<p>a <span hidden><span>x</span>y</span>b<svg><text>z</text></svg><img hidden> c<p hidden>d",
            "a b c",
        ),
        (f"<p>&#{'9' * 5000};</p></div></div><p", "\ufffd"),
        (
            "<div>" * 5000 + "deep<p>deeper" + "</div>" * 5000 + "<footer>Bye</footer>",
            "deep\n\ndeeper",
        ),
        (
            "<article>" + "".join(f"<h2>{p}</h2><p>{p}</p>" for p in paragraphs),
            "\n\n".join(f"{p}\n\n{p}" for p in paragraphs),
        ),
        ("<p>a" + "<a b='" * 100_000, "a"),
    ]
    invalid_urls = [[None, "no scheme"][i % 2] for i in range(len(cases))]
    rows = [
        (url, *case)
        for url, case in [
            *zip(invalid_urls, cases),
            *((f"x://{i}", case) for i, case in enumerate(cases)),
        ]
    ]
    rows += [
        (
            "http://copies/",
            f"<p class=ad>{ad}<div><h1>Same</h1><p>text</div>",
            "Same\n\ntext",
        )
        for ad in "abb"
    ]
    pages_df = make_pages_df(spark, rows).withColumns(
        {name: F.lit(7) for name in ("TEXT", "host", "row", "wrapper")}
    )
    extracted_df = materialize(extract_main_text(pages_df), "texts")
    assert collect_texts(extracted_df) == [row[2] for row in rows]
    assert sort_rows(
        extracted_df.select("host", "row", "wrapper").distinct().collect()
    ) == [(7, 7, 7)]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(unescape(re.sub("<br?>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(queries.page_texts(spark, sample_dir).collect()) == sort_rows(
        expected
    )
