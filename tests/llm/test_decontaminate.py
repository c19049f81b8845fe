"""Benchmark items in documents: verbatim, with other values, and texts that only look alike. All texts are made up."""

import random

from salesmart.llm.decontaminate import find_passages

QUESTION = "A train leaves Boston with 40 passengers and travels for 3 hours. How many passengers from Boston remain after 12 leave the train?"
OTHER = QUESTION.replace("Boston", "Madrid").replace("40", "75").replace("12", "9")
MIXED = QUESTION.replace("Boston", "Madrid", 1).replace("40", "75")
PLAIN = "the quick brown fox jumps over the lazy dog while seven quiet cats watch from a warm wall"


def test_items_are_found_also_with_other_values(spark):
    documents = [
        (1, f"Some words before. {QUESTION} And some after."),
        (2, f"some words before. {OTHER} and some after."),
        (3, f"Some words before. {MIXED} And some after."),
        (4, "A train is late. " * 50),
        (5, PLAIN.upper()),
        (6, None),
        (7, ""),
        (8, "filler " * 100_000 + PLAIN),
        (8, "filler " * 100_000 + PLAIN),
        (None, PLAIN),
        (9, "what is the sum"),
        (10, "Then he said what is the largest planet of all"),
    ]
    benchmark = [(1, QUESTION), (2, PLAIN), (3, PLAIN), (4, "what is the"), (5, None), (6, "What is the largest planet"), (None, PLAIN)]
    found = find_passages(
        spark.createDataFrame([(*row, 0) for row in documents], "doc_id long, text string, item_id int"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (5, 2), (8, 2), (10, 6)]  # (9) goes on after item 4
    changed = {r.doc_id: r.changed_slots for r in found}
    assert changed[1] == 0 and changed[2] == 3


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    full = spark.createDataFrame([(1, 1, PLAIN)], empty.schema)
    assert find_passages(empty, full).collect() == find_passages(full, empty).collect() == []


def test_verbatim_copies_are_found_whatever_their_slots(spark):
    sums = "What is 12 + 35 + 47 + 58?"
    trivia = "Who wrote the famous play Hamlet?"
    names = "Did Anna Smith or Carl Jones of Paris meet Maria Lopez near Rome before Peter Brown left Vienna for London?"
    chinese = "小明有十二个苹果，他给了小红五个，请问他现在还剩下多少个苹果？"
    documents = [
        (1, f"Sums\n{sums} 152"),
        (2, f"Trivia\n{trivia}"),
        (3, f"So: {names.lower()}"),
        (4, f"今天我们来看一道题。{chinese}答案是七个。"),
        (5, "今天小明和小红一起去公园玩，他们看到了很多漂亮的花。"),
        (6, "What is 12 + 35 worth?"),
    ]
    found = find_passages(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame([(1, sums), (2, trivia), (3, names), (4, chinese)], "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_items_with_the_same_words_and_other_equal_values_keep_their_copies(spark):
    def question(had, more):
        return f"Tom has {had} apples in his basket and then picks {more} more. How many apples are in the basket now?"

    documents = [(1, question(3, 3)), (2, question(3, 5)), (3, question(4, 7)), (4, question(8, 8))]
    found = find_passages(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame([(1, question(3, 3)), (2, question(3, 5)), (3, question(2, 6))], "item_id long, text string"),
    ).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert {(1, 1), (2, 2), (3, 2), (4, 1)} <= pairs
    assert not pairs & {(2, 1), (3, 1)} and 3 not in {item for _, item in pairs}


def test_a_preamble_that_many_items_share_is_no_sign_of_them(spark):
    preamble = "Read the following passage with care and then choose the one answer that fits it best of all."
    nouns = "river mountain castle garden market harbour bridge forest island tower village desert".split()
    items = [(i, f"{preamble} Who built the old {a} beside the {b} and why did nobody ever thank him?") for i, (a, b) in enumerate((a, b) for a in nouns for b in nouns if a != b)]
    documents = [(i, f"{preamble} Here is text number {i} about something else.") for i in range(200)] + [(500, f"So. {items[7][1]} Well."), (501, preamble)]
    found = find_passages(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {500} and 7 in {r.item_id for r in found} and len(found) < 30


def test_a_preamble_that_two_items_share_is_no_sign_of_them(spark):
    preamble = "Read the following passage with care and then choose the one answer that fits."
    ends = [
        "Who built the old harbour beside the northern river, and why did nobody in the small town ever thank the masons for it?",
        "When does the ferry cross from the island to the market square if the tide is low and the captain has slept too long?",
    ]
    documents = [(1, f"{preamble} Here is a text about something else."), (2, f"{preamble} {ends[0]}"), (3, f"So: {ends[1]}")]
    items = [(i, f"{preamble} {end}") for i, end in enumerate(ends)]
    found = find_passages(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 0), (3, 1)]


def test_short_items_are_found_as_sentences_of_their_own(spark):
    documents = [(1, "A quiz. What is love? Nobody knows."), (2, "He asked what is love worth"), (3, "what is love"), (4, "今天。天是什么？好"), (5, "今天天是什么好"), (6, "!"), (7, "")]
    items = [(1, "What is love?"), (2, "天是什么？"), (3, "..."), (4, "")]
    found = find_passages(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (3, 1), (4, 2)]


def test_passages_equal_a_search_for_every_run_of_words(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(8, 40)))) for i in range(40)]

    def document() -> str:
        _, item = rng.choice(items)
        parts = item.split()
        start = rng.randrange(len(parts))
        return " ".join(rng.choices(words, k=rng.randrange(30)) + parts[start : start + rng.randrange(40)] + rng.choices(words, k=9))

    documents = [(i, document()) for i in range(300)]
    found = find_passages(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))

    def held(text: str, item: str) -> bool:
        parts = item.split()
        windows = len(parts) - 7
        need = min(6, -(-windows // 2))  # so many windows of eight words, at their places in the item
        at = {}
        text = text.split()
        for i in range(len(text) - 7):
            for j in range(windows):
                if text[i : i + 8] == parts[j : j + 8]:
                    at.setdefault(i - j, set()).add(j)
        return any(len(places) >= need for places in at.values())

    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, i) for d, text in documents for i, item in items if held(text, item)}
