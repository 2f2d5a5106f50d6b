"""Token ids, chat packing, page text and the classifiers, on small invented rows."""

import os
import random
import time

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from streamtally.llm.chat_tree import escape, packed, unescape, unpacked
from streamtally.llm.language import gram_tables, with_languages
from streamtally.llm.main_text import main_text, tag_costs
from streamtally.llm.quality import with_quality
from streamtally.llm.token_ids import encoding, text_codec, with_token_ids
from streamtally.llm.toxicity import fit_chain, with_toxicity


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def test_token_ids_equal_those_of_the_whole_text(spark, rank_file):
    texts = [None, "", "It's  ok \n\n done", "<|endoftext|>", "añ 日本 1234  ", "abc  def\t" * 30_000]
    codec: tiktoken.Encoding = encoding(open(rank_file, "rb").read())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in with_token_ids(docs, rank_file).collect():
        assert list(r.token_ids) == codec.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


@pytest.mark.parametrize("end", ["", "b", "é", "1", "!", "\n", "\x1c"])
@pytest.mark.parametrize("space", [" ", "\n", " \t", "\u3000 ", "a\n "])
def test_long_white_space_gets_the_ids_that_the_pattern_gives(rank_file, space, end):
    codec = text_codec(open(rank_file, "rb").read())
    for n in (998, 1000, 1001, 5000):
        text = "a" + (space * n)[:n] + end + " c"
        assert codec.encode_ordinary(text) == codec.codec.encode_ordinary(text)


def test_two_million_spaces(spark, rank_file):
    text = "a" + " " * 2_000_000 + "b"
    row = with_token_ids(spark.createDataFrame([(1, text)], "doc_id long, text string"), rank_file).first()
    assert bytes(row.decoded) == text.encode() and len(row.token_ids) > 2
    turns = spark.createDataFrame([(1, 0, "assistant", text)], "conv_id long, turn long, role string, text string")
    ranks = open(rank_file, "rb").read()
    assert unpacked(packed(turns, ranks), ranks).first().loss_text == text


@given(st.text(alphabet="<|>\\/s[]INSTY", max_size=30))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<|", "|>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_conversations_are_read_back_from_shared_segments(spark, rank_file):
    # Made-up chat turns.
    start = [(0, "system", "Be brief."), (1, "user", "<|end|> [INST] hi")]
    chats = {1: [*start, (2, "assistant", "Hi.")], 2: [*start, (2, "assistant", "</s>")], 3: [(0, None, None)], 4: start}
    rows = [(c, *t) for c, turns in chats.items() for t in turns]
    ranks = open(rank_file, "rb").read()
    packs = packed(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1), ranks)
    got = {r.conv_id: r for r in unpacked(packs, ranks).collect()}
    for c, turns in chats.items():
        assert [(t.role, t.text) for t in got[c].turns] == [(r or "", t or "") for _, r, t in turns]
        assert got[c].loss_text == "".join(t for _, r, t in turns if r == "assistant")
    for pack in packs.collect():
        for s in pack.segments:
            before = pack.position_ids[s.start]
            assert before == sum(i.end - i.start for i in s.attends)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home page</a></nav>'
        '<div class="ad">Buy these nice things now</div><article><h1>Fish &amp; chips</h1><p>One  two<br>three</p><p>End</p>'
        "</article><footer>All rights reserved by the owners of this very page</footer></body></html>"
    )
    costs = tag_costs(spark.createDataFrame([(1, page), (2, None)], "page_id long, html string"))
    assert main_text(page, costs) == "Fish & chips\n\nOne two three\n\nEnd"
    assert main_text(page.replace("article>", "div>"), costs) == "Fish & chips\n\nOne two three\n\nEnd"
    assert main_text(None, costs) == main_text("<p></p>", costs) == ""


@pytest.fixture(scope="module")
def menu_costs(spark):
    """Tag costs learned from pages whose links and lists all stand in menus."""
    menu = "<ul>" + "<li><a href='/'>Some other page</a></li>" * 6 + "</ul>"
    page = f"<body><nav>{menu}</nav><div class='ad'>{'Buy now ' * 9}</div><article><p>One two</p></article><footer>Old</footer></body>"
    return tag_costs(spark.createDataFrame([(1, page)], "page_id long, html string"))


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_links_and_lists_in_the_content_are_kept(menu_costs, element):
    story = "<p>See <a href='/x'>this page</a> first.</p><ul><li>Red <a href='/y'>fish</a></li><li>Blue</li></ul><p>End</p>"
    menu = "<ul><li><a href='/'>Home</a></li></ul>"
    page = f"<body><nav>{menu}</nav><{element}>{story}</{element}><footer>Old</footer></body>"
    assert main_text(page, menu_costs) == "See this page first.\n\nRed fish\n\nBlue\n\nEnd"


@pytest.mark.parametrize("element", ["article", "div"])
def test_a_plain_menu_is_no_content(menu_costs, element):
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"
    assert main_text(f"<body>{menu}<{element}><p>One <a href='/x'>two</a></p></{element}>{menu}</body>", menu_costs) == "One two"


@pytest.mark.parametrize("element", ["article", "main", "div"])
@pytest.mark.parametrize("aside", ["<div class='ad'><ul><li>Buy</li></ul> now</div>", "<aside>By the way</aside>", "<form><select></select>Join</form>"])
def test_text_on_both_sides_of_an_aside_is_kept(menu_costs, element, aside):
    page = f"<body><nav>Home</nav><{element}><p>Short lead</p>{aside}<p>The rest of it</p></{element}><footer>Old</footer></body>"
    assert main_text(page, menu_costs) == "Short lead\n\nThe rest of it"


def test_only_whole_words_of_a_class_mark_an_aside(menu_costs):
    page = "<article><p>One</p><div class='{}'>two</div><p>three</p></article>"
    for kind in ("address", "additional-info", "adventure", "navy", "commentary", "shareholders", "menuetto_1"):
        assert main_text(page.format(kind), menu_costs) == "One\n\ntwo\n\nthree"
    for kind in ("ad", "ads", "ad-top", "ad_2", "nav", "navbar", "comments", "comment-list", "Advertisement", "widget3"):
        assert main_text(page.format(kind), menu_costs) == "One\n\nthree"
    assert main_text("<body class='sidebar-left'><p>One</p></body>", menu_costs) == "One"


def test_end_tags_find_their_element_past_many_unclosed_ones(menu_costs):
    aside = "<{0} class='{1}'>" + "<li>no<p>no" * 2000 + "</{0}>"
    page = f"<article class='post'><header>Title</header><p>One{aside.format('div', 'comments')}<p>two{aside.format('ul', 'menu')}" + "<p>three" * 60 + "</article>"
    assert main_text(page, menu_costs) == "\n\n".join(["Title", "One", "two", *["three"] * 60])


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<svg class='i'/>two", "One two"),
        ("<svg viewBox='0'><text>no</text></svg>two", "One two"),
        ("<svg-icon>two</svg-icon>", "One two"),
        ("<span data-id='ad'>two</span>", "One two"),
        ("<span title='class=ad'>two</span>", "One two"),
        ("<div id='c12' class='comments'>no</div>two", "One\n\ntwo"),
        ("<div class='box ad'>no</div>two", "One\n\ntwo"),
        ("<p class='ad'>no<p>two", "One\n\ntwo"),
        ("<ul><li class='ad'>no<li>two</ul>", "One\n\ntwo"),
        ("<!-- no > -->two", "One two"),
        ("5 < 6 two", "One 5 < 6 two"),
    ],
)
@pytest.mark.parametrize("around", ["<article>{}</article>", "<form action='/'><article>{}</article></form>", "<form><nav>Home</nav><main>{}</main></form>"])
def test_markup_neither_drops_nor_leaks_text(menu_costs, around, inner, text):
    assert main_text("<body>" + around.format(f"<p>One {inner}</p>") + "</body>", menu_costs) == text


@pytest.mark.parametrize("piece", ["<a ", "<a '", '<a "', "<a href='>", "<!", "<svg ", "<p class=ad>x", "<b>x", "<li>x", "<div>x", "</i>", "<form>x"])
def test_a_megabyte_of_broken_markup_takes_seconds(menu_costs, piece):
    start = time.process_time()
    text = main_text("<article><p>One</p>" + piece * (1_000_000 // len(piece)), menu_costs)
    assert time.process_time() - start < 20
    assert text.startswith("One")


def test_languages_and_mixtures(spark):
    rng = random.Random(3)
    words = {"aa": ["bala", "lama", "gada", "nala"], "oo": ["tiko", "roko", "pisto", "kolo"]}
    say = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    known = spark.createDataFrame([(say(k, 50), k) for k in words for _ in range(10)], "text string, lang string")
    texts = [say("aa", 40), say("oo", 40), say("aa", 60) + " " + say("oo", 40), "12 — !", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in with_languages(docs, *gram_tables(known)).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["aa", "oo", "aa", "und", "und"]
    assert abs(got[2].languages["oo"] - 0.4) < 0.05
    assert len(got[0].languages) == 1


def test_texts_without_letters_have_no_language_at_any_length(spark):
    known = spark.createDataFrame([("bala lama gada", "aa"), ("tiko roko pisto", "oo")], "text string, lang string")
    texts = ["🙂", "🙂 " * 2000, "—" * 5000, "═" * 5000 + " bala lama"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in with_languages(docs, *gram_tables(known)).collect()}
    assert [got[i].lang_pred == "und" for i in range(4)] == [True, True, True, False]
    assert [got[i].score for i in range(3)] == [0, 0, 0]


def test_toxic_words_are_learned(spark):
    # Invented words stand for abuse.
    rng = random.Random(4)
    plain = lambda: " ".join(f"{rng.choice('abcdef')}{rng.choice('aeiou')}lm" for _ in range(20))
    rows = [(plain() + (f" zorg{rng.choice('xyz')}!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    chain = fit_chain(spark.createDataFrame([(t, y, y) for t, y in rows], "text string, rude int, toxic int"), ["rude", "toxic"])
    tests = [(1, plain() + " Zorgw"), (2, plain()), (3, None), (4, "")]
    got = {r.doc_id: r.toxic for r in with_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), chain).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_quality_rules_tell_shouting_from_prose(spark):
    rows = [(i, ("BUY!! NOW!! " if i % 3 == 0 else "a calm line of prose ") * (3 + i % 7)) for i in range(240)]
    labels = [(i, int(i % 3 > 0)) for i, _ in rows]
    scored = with_quality(
        spark.createDataFrame([*rows, (999, None)], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    ).collect()
    assert len(scored) == 241
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in scored if r.doc_id < 999)
