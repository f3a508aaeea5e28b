from reelvec.llm.main_text import blocks, extract, main_text, trained_tree

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header class="site-header"><p>Your daily source of news and stories.</p></header>
<div class="cookie-notice"><p>We use cookies to improve this site. By going on you agree to that.</p></div>
<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>
<div id="content"><article><h1>Title &eacute; A&amp;B</h1><p>First  para<a href=x>graph</a> with <em>em</em>.<br>More
<p>Yes.</p><div class="ad">Buy the best thing in the world now.</div><blockquote>A &lt;quote&gt;</blockquote>
<section id="comments"><article><p>I think this is a very good text indeed.</p></article></section></article></div>
<aside><p>Side text that is long enough to be taken as text in other places.</p></aside>
<form><label>Name</label><input><button>Go</button></form><script>if (a < b) { "</p>" }</script>
<footer>&copy; 2020</footer></body></html>"""


def test_main_text_of_a_page_with_everything_around_it():
    assert extract(PAGE, trained_tree()) == "Title é A&B First paragraph with em. More Yes. A <quote>"


def test_pages_without_telling_elements():
    text = "This paragraph has quite a few words so that anybody can see what it is. " * 2
    page = f"<div><a>Home</a> <a>News</a></div><h1>A title of it</h1><p>{text}<p>{text}<div><a>Imprint</a> | <a>Contact</a></div>"
    assert extract(page, trained_tree()) == " ".join(["A title of it", *text.split(), *text.split()])


def test_main_text_within_forms_and_containers_with_misleading_names():
    text = "This paragraph has quite a few words so that anybody can see what it is. " * 2
    story, want = f"<h1>A title of it</h1><p>{text}<p>{text}</p>", " ".join(["A title of it", *text.split(), *text.split()])
    menu, foot = "<nav><a>Home</a> <a>News</a></nav>", "<footer>All rights reserved by us.</footer>"
    comments = f"<div id=comments><article><p>{text}</article></div>"
    for page in (
            f"<body><form id=aspnetForm method=post>{menu}<div>{story}</div>{foot}</form></body>",
            f"<form>{menu}<article>{story}</article>{comments}{foot}</form>",
            f"{menu}<div class='content-with-sidebar'><article>{story}</article><aside>{text}</aside></div>{foot}",
            f"{menu}<main><div class='category-social'><article>{story}</article></div>{comments}</main>{foot}",
            f"{menu}<article class='post category-social'>{story}</article>{comments}{foot}",
            f"{menu}<div class='content-with-sidebar'>{story}</div>{foot}",
            f"{menu}<div id=content>{story}<div id=comments>{f'<p>{text}' * 9}</div></div><form>{text}</form>"):
        assert extract(page, trained_tree()) == want, page


def test_sections_of_an_article_named_by_their_topic():
    text = "This paragraph has quite a few words so that anybody can see what it is. " * 2
    section = "<p>Both methods gave the same result in all trials. We think that the first one is easier to use.</p>"
    want = " ".join([*text.split(), *section[3:-4].split(), *text.split()])
    for mark in ("id=discussion", "id=menu", "id=search", "id=comments-on-method", "class='related-work'", "class=text-social"):
        page = f"<nav><a>Home</a></nav><article><p>{text}</p><section {mark}>{section}</section><p>{text}</p></article>"
        assert extract(page, trained_tree()) == want, mark
    links = "<a>One story of the day</a> <a>Another story of the day</a> <a>A third story of the day</a>"
    for aside in (f"<div id=menu>{links}</div>", f"<div class=related-work>{links}</div>", "<div class=social>Share this page</div>",
                  f"<section id=comments>{section}</section>", f"<div class=ad>{section}</div>", f"<div class=notice>{section}</div>",
                  f"<section id=discussion><article>{section}</article></section>",
                  f"<section id=discussion><div class=comment-body>{section}</div></section>"):
        page = f"<article><p>{text}</p>{aside}<p>{text}</p></article>"
        assert extract(page, trained_tree()) == " ".join(2 * text.split()), aside


def test_broken_markup_is_cut_where_browsers_cut_it():
    assert [b[0] for b in blocks("<p>a < b</p><p x='>'>c &am</p><div cla")] == ["a < b", "c &am"]
    assert [b[0] for b in blocks("a<!-- b --><script>c")] == ["a"]
    assert blocks("") == blocks("<p> </p>") == []


def test_column_with_odd_rows(documents):
    long = "<article>" + "<p>word</p>" * 20_000
    found = documents([(1, None), (2, ""), (3, PAGE), (3, PAGE), (4, long)]).select(main_text("text").alias("t")).collect()
    assert [len(r.t) for r in found] == [0, 0, 56, 56, 20_000 * 5 - 1]
    assert documents([]).select(main_text("text")).count() == 0
