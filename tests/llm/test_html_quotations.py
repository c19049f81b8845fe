"""Main texts of pages and conversations without quotations. All pages and messages are made up."""

from salesmart.llm import quotations
from salesmart.llm.html_text import extract, lines_of, main_text
from salesmart.llm.quotations import link_replies

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></li></ul></nav><%s>
<h1>Tea &amp; more</h1><p>First <b>part</b>&nbsp;of the
 text.<br>Same block.</p><div class="ad">Buy now</div><p>Yes.</p><script>var t="</p>";</script><ul><li>one</li></ul>
<form><p>Your mail</p></form><section id="comments"><p>Nice article!</p></section></%s><aside>Other pages</aside>
<footer>&copy; 2020</footer></body></html>"""
TEXT = "Tea & more\n\nFirst part of the text. Same block.\n\nYes.\n\none"


def test_article_without_what_stands_around_it():
    for element in ("article", "main"):
        assert main_text(PAGE % (element, element)) == TEXT
    assert main_text((PAGE % ("div", "div")).replace("<div>", '<div class="post">')) == TEXT


def test_class_words_decide_only_where_they_say_it_plainly():
    article = """<article><h1>Shares</h1><p class="share-price">The price rose to 12 euros.</p><p id="notice-of-meeting">Owners meet
    in May.</p><div class="share-buttons">Post this</div><div class="comment-list"><p>%s</p></div><p>The end.</p></article>"""
    assert main_text(article % ("A long comment by a reader. " * 40)) == "Shares\n\nThe price rose to 12 euros.\n\nOwners meet in May.\n\nThe end."


def test_the_element_with_most_text_holds_the_article():
    cards = "".join(f"<article><h3>Story {i}</h3><p>A short teaser for story {i}.</p></article>" for i in range(4))
    body = "<h1>Title</h1><p>The first paragraph of the story is long enough.</p><p>So is the second one, which ends it here.</p>" * 3
    expected = "\n\n".join(["Title", "The first paragraph of the story is long enough.", "So is the second one, which ends it here."] * 3)
    assert main_text(f"<body>{cards}<main>{body}</main>{cards}</body>") == expected
    assert main_text(f"<body><div class='post'>{body}</div><section>{cards}</section></body>") == expected


def test_line_blocks_find_the_text_where_no_element_is_named():
    first, last = "A short start.", "A short end."
    middle = "The body of this story is one long paragraph that says a great deal about very little, as stories may."
    page = f"""<body><div><a href="/">Home</a> <a href="/n">News</a></div><div>Site of the day</div><div id="x"><p>{first}</p>
    <div class="ad">Buy now, buy more, and buy again before the end of the day or of the week</div><p>{middle}</p><p>{middle}</p><nav><a href="/2">Next</a></nav>
    <p>{last}</p></div><div>Made in 2020</div></body>"""
    assert main_text(page) == "\n\n".join([first, middle, middle, last])
    every_line = [line.text for line in lines_of(page)[0]]
    assert "Site of the day" in every_line and "Made in 2020" in every_line  # only the windows tell them from the story


def test_odd_pages(spark):
    pages = [(1, None, "u"), (2, "", "u"), (2, "", "u"), (3, "only text", None), (4, "<p>open <b>tags", "u"), (5, "<<p a='>x</p>", "u")]
    pages += [(6, "<article>" + "<p>word</p>" * 50_000 + "</article>", "u"), (None, "<nav>x", "u")]
    frame = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = [(r.page_id, r.n_chars) for r in extract(frame).collect()]
    assert len(got) == 8 and (6, 6 * 50_000 - 2) in got and (3, 9) in got and (4, 9) in got and got.count((2, 0)) == 2
    assert extract(frame.limit(0)).collect() == []


def test_replies_are_linked_and_quotations_removed(spark):
    messages = [
        (1, 0, "Shall we meet?\nAt noon"),
        (1, 1, "On Monday Ann wrote:\n> Shall we  MEET?\n> At noon\nYes, gladly"),
        (1, 2, ">> shall we meet?\n> Yes, gladly\nFine"),
        (1, 3, "> nobody wrote this\nHm"),
        (1, 4, "> At noon\n\nToo late for me"),
        (2, 0, None),
        (2, 1, ""),
        (2, 2, "> Fine\n"),
        (2, 2, "> Fine\n"),
        (None, 1, "x"),
    ]
    rows = link_replies(spark.createDataFrame([(*m, "t") for m in messages], "conv_id long, turn long, text string, thread string")).collect()
    got = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.text) for r in rows}
    assert len(rows) == 9
    assert got == {
        (1, 0): (None, 0, "Shall we meet?\nAt noon"),
        (1, 1): (0, 0, "Yes, gladly"),
        (1, 2): (1, 0, "Fine"),
        (1, 3): (None, 3, "Hm"),
        (1, 4): (0, 0, "Too late for me"),
        (2, 0): (None, 0, ""),
        (2, 1): (None, 1, ""),
        (2, 2): (None, 2, ""),
    }
    assert link_replies(spark.createDataFrame([], "conv_id long, turn long, text string")).collect() == []


def test_rewrapped_passages_and_repeated_answers_find_the_right_message(spark, monkeypatch):
    monkeypatch.setattr(quotations, "BLOCK", 4)
    long = "We should move the meeting to Friday because half of the team travels on Thursday. Is that fine with you?"
    messages = [
        (0, long), (1, "Yes."), (2, "And the room?"), (3, "Yes."),
        (4, "> Yes.\nThanks"),  # the latest one
        (5, "On Monday Ann wrote:\n> We should move the meeting to\n> Friday because half of the team\n> travels on Thursday.\nNo problem"),
        (6, "> half of the team travels\n\nWho?"),  # words from within a sentence are not found
        (7, "> Yes.\n> And the room?\nThe large one"),  # most words are from turn 2
        (12, "> Yes.\nLate"),  # three blocks later
    ]
    rows = quotations.link_replies(spark.createDataFrame([(1, *m) for m in messages], "conv_id long, turn long, text string")).collect()
    assert {r.turn: r.reply_to for r in rows} == {0: None, 1: None, 2: None, 3: None, 4: 3, 5: 0, 6: None, 7: 2, 12: 3}
    assert {r.turn: (r.quoted, r.linked) for r in rows if r.turn > 3} == {4: (1, 1), 5: (1, 1), 6: (1, 0), 7: (1, 1), 12: (1, 1)}
