"""Test wrapper inference and main text extraction on small synthetic sites."""

import html
import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prizeledger.llm import extraction, wrappers
from prizeledger.llm.articles import ArticleExtractor
from prizeledger.llm.extraction import extract_main_text, infer_wrappers
from prizeledger.llm.markup import collect_name_hashes, parse, assign_element_kinds
from prizeledger.llm.queries import page_texts
from tests.llm.support import PAGES_SCHEMA, generate_words, with_clashing_columns
from tests.support import frame, collect_rows, collect_sorted_rows


def generalize_pages(*pages):
    parsed = list(map(parse, dict.fromkeys(pages)))
    name_counts = Counter(name for page in parsed for name in collect_name_hashes(page))
    common_names = {
        name
        for name, count in name_counts.items()
        if wrappers.is_common(count, len(parsed))
    }
    wrapper = reduce(
        wrappers.generalize,
        [assign_element_kinds(page, common_names) for page in parsed],
    )
    wrapper.names = tuple(common_names)
    return wrapper


def infer_wrapper(*pages):
    return wrappers.loads(
        wrappers.dumps(wrappers.finalize_wrapper(generalize_pages(*pages)))
    )


def wrapper_expression(*pages):
    return str(generalize_pages(*pages)).removeprefix("<root>").removesuffix("</root>")


def extract_main_texts(pages):
    return list(map(ArticleExtractor(infer_wrapper(*pages)).main_text, pages))


@settings(deadline=None, database=None)
@given(st.text("abcd", max_size=30), st.text("abcd", max_size=80))
def test_alignment_finds_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row = row.copy()
        for j, right_char in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[j])
            )
    aligned = list(wrappers.align_sequences(list(left), list(right)))
    pairs = [(i, j) for i, j in aligned if None not in (i, j)]
    assert len(pairs) == row[-1] and all(left[i] == right[j] for i, j in pairs)
    for side, sequence in enumerate([left, right]):
        assert [
            indices[side] for indices in aligned if indices[side] is not None
        ] == list(range(len(sequence)))


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    assert (
        wrapper_expression("<h1>Books</h1><p>a</p>", "<h1>Books</h1><p>b</p>")
        == "<h1>#CONST</h1><p>#SLOT</p>"
    )
    assert (
        wrapper_expression("<h1>a</h1><img><p>x</p>", "<h1>b</h1><p>x</p>")
        == "<h1>#SLOT</h1>(<img></img>)?<p>#CONST</p>"
    )
    assert (
        wrapper_expression("<ul><li>a<li>b</ul>", "<ul><li>c</ul>")
        == "<ul>(<li>#SLOT</li>)+</ul>"
    )
    assert (
        wrapper_expression("<ul><li>a<li>b</ul>", "<ul></ul>")
        == "<ul>(<li>#SLOT</li>)*</ul>"
    )
    assert (
        wrapper_expression("<p>Price</p><p>1</p>", "<p>Price</p><p>2</p><hr>")
        == "<p>#CONST</p><p>#SLOT</p>(<hr></hr>)?"
    )


def test_infers_nested_repeated_groups():
    pages = (
        "<h2>a</h2><p>b</p><p>c</p><h2>d</h2><p>e</p>",
        "<h2>f</h2><p>g</p>",
        "<h2>h</h2><p>i</p>" * 5,
    )
    assert (
        wrapper_expression(*pages)
        == wrapper_expression(*reversed(pages))
        == "(<h2>#SLOT</h2>(<p>#SLOT</p>)+)+"
    )


def test_infers_long_repeated_group():
    group = "".join(f"<x{number}></x{number}>" for number in range(40))
    assert wrapper_expression(group * 3, group) == f"({group})+"


def make_site_page(number, layout):
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(number)
    filler = iter(
        " ".join(generate_words(1000 * number + part, 6)) for part in range(100)
    )
    title = " ".join(generate_words(-number, 5))
    paragraphs = [
        " ".join(generate_words(-number - 99 * part, 40))
        for part in range(1, rng.randint(3, 8))
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    menu = "".join(
        f"<li><a href='/{n}'>{next(filler)}</a></li>" for n in range(rng.randint(2, 9))
    )
    replies = "".join(
        f"<article><p>{next(filler) * 30}</p></article>"
        for _ in range(rng.randint(0, 9))
    )
    page = {
        "marked": f"""<html><head><title>{title}</title><body class="has-sidebar"><header><h1>Site</h1></header>
            <nav><ul>{menu}</ul></nav><div class="cookie-banner">{next(filler)}</div><div class="with-sidebar"><main>
            <article id="post-{number}"><header><h1>{title}</h1></header><div class="adSlot">{next(filler)}</div>{body}
            <form><label>{next(filler)}</label></form><p class="x">Thanks for reading.</p></article>
            <section id="comments">{replies}</section></main><aside>{next(filler)}</aside></div>""",
        "nameless": f"""<body><div><ul>{menu}</ul></div>{"<div><p>We use cookies.</p></div>" * (number % 2)}
            <div class="c1"><div class="c2"><h1>{title}</h1><div class="c3">{body}</div><div>Tell your friends</div>
            <ul>{menu}</ul></div><div class="c4"><h3>Weather</h3>{next(filler)}</div></div>
            <div>{"All rights are reserved by the owners of this site. " * 60}</div></body>""",
        "coded": f"""<body class="page-{number}">{f'<div class="x1">{next(filler)}</div>' * (number % 2)}
            <div class="x2"><h1>{title}</h1>{body}</div><div class="x3">{f'<p>{next(filler) * 7}</p>' * 5}</div>""",
        "table": f"""<table><tr><td><h1>Site</h1><td><h1>{title}</h1><tr><td><ul>{menu}</ul>
            <td>{"<br>".join(paragraphs)}<td>{next(filler)}</table>""",
    }[layout]
    return page, " ".join([title, *paragraphs])


@pytest.mark.parametrize("layout", ["marked", "nameless", "coded", "table"])
def test_separates_articles_from_boilerplate(layout):
    pages, articles = zip(*[make_site_page(number, layout) for number in range(1, 25)])
    assert (
        tuple(map(ArticleExtractor(infer_wrapper(*pages[:12])).main_text, pages))
        == articles
    )
    assert str(
        wrappers.generalize(generalize_pages(*pages[:9]), generalize_pages(*pages[9:]))
    ) == str(generalize_pages(*pages))


def test_single_page_wrapper_does_not_detect_unlabelled_boilerplate():
    page, _ = make_site_page(1, "nameless")
    assert "All rights" in ArticleExtractor(infer_wrapper(page)).main_text(page)


def test_duplicates_and_near_duplicates_are_not_treated_as_boilerplate():
    pages = [
        f"<div><h1>Title</h1><p>{'The same words. ' * 9}</p><p>Edition {n}</p></div>"
        for n in range(6)
    ]
    for samples in (pages, pages[:1] * 6):
        assert (
            ArticleExtractor(infer_wrapper(*samples)).main_text(pages[0])
            == f"Title {'The same words. ' * 9}Edition 0"
        )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>wo<b>r</b>d <a>one</a> <a>two</a><br>three", "word one two three"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&copy\n\tend", "<p> &amp; é© end"),
        (
            "<script>var p = '</p><p>x'</script><P title='a>b'>1 < 2<!-- <p>no --></P><style>p{}",
            "1 < 2",
        ),
        (
            "<article><p><b>open<br><p>next</i></span></div>last</article>",
            "open next last",
        ),
        (
            "<article>a<div class=ad>x</div>b<p><span hidden>y</span>c</article>",
            "a b c",
        ),
        ("<head><meta charset=utf-8><p>no body tag", "no body tag"),
        ("plain text", "plain text"),
        ("<p>cut off<script>" + "</script " * 200_000, "cut off"),
        ("<!--><p>one<!---><p>two<!-- no --!><p>three<!-- no -->", "one two three"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 20};", "\ufffd A \ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:12],
)
def test_malformed_html(page, text):
    assert ArticleExtractor(infer_wrapper(page, page)).main_text(page) == text


@pytest.mark.parametrize("depth", [78, 79, 80, 5000])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_finds_article_inside_deeply_nested_unclosed_containers(tag, depth):
    article = "<h1>Title {0}</h1><div><p>one {0}</div><div class=ad><div>Buy</div>now {0}</div>two {0}"
    pages = [
        f"{'<div>' * depth}<nav>Menu {n}</nav><{tag}>{article.format(n)}</{tag}>Rest {n}"
        for n in range(4)
    ]
    assert (
        ArticleExtractor(infer_wrapper(*pages)).main_text(pages[0])
        == "Title 0 one 0 two 0"
    )


def test_preserves_text_in_deeply_nested_landmarks():
    pages = [f"<main><hr class=n{n}>" * 5000 + f"<article>deep {n}" for n in range(3)]
    assert ArticleExtractor(infer_wrapper(*pages)).main_text(pages[0]) == "deep 0"


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post tag-social has-comments'><h2>{text}</h2><p>{text}</article>",
        "<div class='page has-sidebar'><div class=post><p>{text}</div><div class=sidebar><p>{other}</div></div>",
        "<div class=content-with-sidebar><p>{text}<div class=category-menu>{other}</div></div>",
        "<article><h2 id=market-share>{text}</h2><p>{text}</article>",
        "<article><p>{text}<pre><code>{text} <span class='token comment'>{text}</span></code></pre></article>",
        "<article><p>{text}<table><tr class=header><th>{text}<tr><td>{text}</table></article>",
        "<main><section><p>{text} {text} {text} {text}</section><section><p>{text}</section></main>",
        "<article><p>{text}<section><article><p>{other}</article></section><p>{text}</article>",
        "<article><header><h1>{text}</h1><p>{text}</header><article><p>{text}</article></article>",
        "<div class=post><p>{text}<ol class=commentlist><li>{other}</ol><div id=respond>{other}</div></div>",
        "<article><p>{text}<section id=related-work><p>{text}</section><section id=social-history>{text}</section>",
        "<article><h2 class=section-header>{text}</h2><p>{text} <span class=share-price>{text}</span> {text}",
        "<article><p>{text}<section><header><h2>{text}</h2></header><p>{text}</section></article>",
        "<article><p>{text}<div class=related-posts>More: <a>{other}</a></div><div class=share-this>Share</div>",
    ],
    ids=range(14),
)
def test_extracts_exact_article_text_with_ambiguous_names_and_nesting(layout):
    pages = [
        layout.format(text=f"story{number}", other=f"remark{number}")
        for number in range(5)
    ]
    assert ArticleExtractor(infer_wrapper(*pages)).main_text(pages[0]).split() == [
        "story0"
    ] * layout.count("{text}")


def test_preserves_page_specific_paragraph_when_page_is_duplicated():
    other_pages = [
        f"<article><h1>Title {n}</h1><p>{' '.join(generate_words(n, 30))}</article>"
        for n in range(20)
    ]
    page = (
        "<article><h1>Mine</h1><p class=lead>My own lead.</p><p>More of it.{}</article>"
    )
    for duplicates in (
        [page.format("")] * 50,
        [page.format("!" * n) for n in range(3)],
    ):
        assert (
            extract_main_texts(duplicates + other_pages)[0]
            == "Mine My own lead. More of it."
        )


def test_preserves_plain_list_where_other_pages_have_a_menu():
    menu_pages = [
        f"<article><p>Story {n}<ul>{f'<li><a>Another story {n}</a>' * 9}</ul></article>"
        for n in range(9)
    ]
    texts = extract_main_texts(
        ["<article><p>Recipe<ul><li>flour<li>salt</ul></article>", *menu_pages]
    )
    assert texts[:2] == ["Recipe flour salt", "Story 0"]


@pytest.mark.parametrize("names", ["c{} col px", "col px c{}", "x" * 70 + "{}"])
@pytest.mark.parametrize("depth", [0, 78, 3000])
def test_removes_sidebar_and_footer_regardless_of_class_names_and_depth(names, depth):
    articles = [" ".join(generate_words(n, 60)) for n in range(6)]
    pages = [
        f"{'<div>' * depth}{f'<div class={names.format(2)!r}><p>Aside {n}</div>' * (n % 3)}"
        f"<div class={names.format(1)!r}><p>{article}</div><div>{'All rights are reserved. ' * 40}</div>"
        for n, article in enumerate(articles)
    ]
    assert extract_main_texts(pages) == articles


def test_extracts_all_repeated_blocks_when_first_contains_title():
    def make_page(n_blocks):
        rest = "".join(
            f"<div class=part><p>More {n_blocks}.{number}</div>"
            for number in range(1, n_blocks)
        )
        return f"<body><div class=part><h1>Title {n_blocks}</h1><p>Lead {n_blocks}</div>{rest}</body>"

    extractor = ArticleExtractor(infer_wrapper(*map(make_page, range(1, 6))))
    assert extractor.main_text(make_page(3)) == "Title 3 Lead 3 More 3.1 More 3.2"


TOKENS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<h2>",
    "</h2>",
    "<ul>",
    "<li>",
    "</ul>",
    "<hr>",
    "<span>",
    "</span>",
    "{}",
]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=40), min_size=1, max_size=6))
def test_preserves_all_article_text_with_random_markup(token_streams):
    pages = [
        "<article>"
        + "".join(
            token.format(f" w{page_index}x{position} ")
            for position, token in enumerate(tokens)
        )
        for page_index, tokens in enumerate(token_streams)
    ]
    extractor = ArticleExtractor(infer_wrapper(*pages))
    assert [extractor.main_text(page).split() for page in pages] == [
        re.findall(r"w\d+x\d+", page) for page in pages
    ]


def test_wrapper_size_is_bounded_without_truncating_long_pages():
    blocks = [f"<x{number}>{number}</x{number}>" for number in range(6000)]
    pages = ["<article>" + "".join(blocks), "<article>" + "".join(reversed(blocks))]
    wrapper = infer_wrapper(*pages)
    assert len(wrappers.dumps(wrapper)) < 30_000
    assert ArticleExtractor(wrapper).main_text(pages[0]) == " ".join(
        map(str, range(6000))
    )


def make_page_with_slug(number, layout):
    """Return a synthetic HTML page with a unique id or class name, and its expected article text."""
    slug = "".join(random.Random(number).choices("bcdfghjklm", k=12))
    title, lead, rest = (
        " ".join(generate_words(3 * number + part, size))
        for part, size in enumerate([5, 40, 20])
    )
    start = f"<h1>{title}</h1><p>{lead}</p>"
    end = f"<p>{rest}</p>"
    content = {
        "beside": f"<div id={slug}></div><div class=c1>{start}{end}</div>",
        "around": f"<form><div class=c1><div id={slug}>{start}{end}</div></div></form>",
        "repeated": f"<div class={slug}>{start}</div><div class={slug}>{end}</div>",
    }[layout]
    return (
        f"<body>{content}<div class=c2>{'All rights are reserved. ' * 90}</div></body>",
        f"{title} {lead} {rest}",
    )


@pytest.mark.parametrize("layout", ["beside", "around", "repeated"])
def test_extraction_with_per_page_slugs_is_independent_of_host_size(spark, layout):
    pages, articles = zip(
        *[make_page_with_slug(number, layout) for number in range(1000)]
    )
    for size in (20, 1000):
        pages_df = frame(
            spark,
            PAGES_SCHEMA,
            [(n, f"https://a.example/{n}", pages[n]) for n in range(size)],
        ).repartition(3)
        assert (
            tuple(text for *_, text in collect_sorted_rows(extract_main_text(pages_df)))
            == articles[:size]
        )
    assert len(wrappers.dumps(infer_wrapper(*pages))) < 1200


def test_rare_names_do_not_increase_wrapper_size():
    pages = [
        make_page_with_slug(number // 2, "beside")[0] + str(number)
        for number in range(400)
    ]
    assert str(generalize_pages(*pages[:200])) == str(generalize_pages(*pages))


def test_wrapper_is_independent_of_duplicates_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(extraction, "GROUP_BYTES", 9000)
    monkeypatch.setattr(extraction, "FAN_IN", 3)
    rng = random.Random(1)
    rows = [
        (
            n,
            "https://a.example",
            "".join(rng.choices(TOKENS, k=30)).replace("{}", str(n)),
        )
        for n in range(60)
    ]
    (baseline,) = collect_rows(
        infer_wrappers(frame(spark, PAGES_SCHEMA, rows).coalesce(1))
    )
    assert collect_rows(
        infer_wrappers(
            frame(spark, PAGES_SCHEMA, rows[::-1] + rows[:9] * 5).repartition(7)
        )
    ) == [baseline]
    assert wrappers.loads(baseline[1]).pages == 60


def test_infers_wide_template_without_truncation():
    template = "".join(f"<x{number}>fixed</x{number}>" for number in range(2500))
    assert (
        wrapper_expression(
            *[f"<y{page}></y{page}>{template}" for page in range(3)]
        ).count("#CONST")
        == 2500
    )
    mixed_layout_wrapper = infer_wrapper(
        *[
            f"{page}<!-- {n} -->"
            for n in range(5)
            for page in ("<p>another layout", template)
        ]
    )
    assert sum(term.seen >= 3 for term in mixed_layout_wrapper.children) == 2501


def test_infers_wrappers_across_partitions_and_preserves_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(extraction, "GROUP_BYTES", 5000)
    site_pages = [
        (n, layout, *make_site_page(n, layout))
        for n, layout in enumerate(["marked", "nameless"] * 15, 1)
    ]
    rows = [
        (number, f"https://{layout}.example/{number}", page, text)
        for number, layout, page, text in site_pages
    ]
    rows += [
        rows[0],
        (None, None, "<p>no url", "no url"),
        (-1, "https://marked.example", None, ""),
        (-2, "", "", ""),
    ]
    pages_df = with_clashing_columns(
        frame(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    ).repartition(7)

    page_counts = {
        host: wrappers.loads(serialized).seen
        for host, serialized in collect_rows(infer_wrappers(pages_df))
    }
    assert page_counts == {"marked.example": 15, "nameless.example": 15}
    assert sorted(collect_rows(extract_main_text(pages_df)), key=repr) == sorted(
        [(*r[:2], r[3]) for r in rows], key=repr
    )
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).collect() == []


def test_query_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample_dir)) == expected
