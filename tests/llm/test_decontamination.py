from __future__ import annotations

import random

from tidepool.llm.decontamination import equal_questions, find_benchmark_items, without_benchmark_items
from tidepool.tables import load

SCHEMA = "doc_id long, text string, item_id string, window int"
# Made-up questions.
QUESTIONS = [
    (1, "On Monday morning Tom Smith buys 12 apples and 5 pears. Later Tom Smith eats 5 apples and gives the rest away. How many apples are left?"),
    (2, "The river flows past the old mill towards the town"),
    (3, "What is 1 plus 2?"),
    (4, "The river flows past the old mill towards the town"),
    (5, None),
]


def found(df):
    return {(r.doc_id, r.item_id): r.changed for r in df.collect()}


def test_values_may_change_if_they_do_so_alike(spark):
    changed = "On Monday morning Ann buys 30 apples and 7 pears. Later Ann eats 7 apples and gives the rest away. How many apples are left?"
    docs = [
        (1, f"Some words first. {QUESTIONS[0][1]} And more words after it.", "x", 1), (2, changed, "x", 1), (3, changed.replace("eats 7", "eats 8"), "x", 1),
        (4, "he said the river flows, past the old mill - towards the town", "x", 1), (5, "The river flows past the old mill towards a city", "x", 1),
        (6, "What is 1 plus 2?", "x", 1), (7, None, "x", 1), (8, "", None, None), (None, QUESTIONS[0][1], "x", 1), (9, "1 2 3 " * 9000, "x", 1), (1, "repeated id", "x", 1),
    ]
    docs, items = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(QUESTIONS, "item_id long, text string")
    assert found(find_benchmark_items(docs, items)) == {(1, 1): False, (2, 1): True, (4, 2): False, (6, 3): False, (None, 1): False}
    assert [tuple(r) for r in equal_questions(items).collect()] == [(4, 2)]
    kept = without_benchmark_items(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 5, 7, 8, 9}
    assert found(find_benchmark_items(docs.limit(0), items)) == found(find_benchmark_items(docs, items.limit(0))) == {}


def test_a_contradiction_counts_only_where_it_is(spark):
    """Made-up questions: numbers equal by chance, a number word that is also a
    pronoun, and a copy with one mistyped name."""
    boxes = "In the cupboard of the school there are 2 boxes of 2 pens and nobody knows how many of them still write"
    one = "The farmer sells one sheep at the market and his neighbour asks him which one was the oldest of the flock"
    names = "When the train arrives Anna waves to the driver and then Anna walks along the platform to the small cafe where her brother reads the paper"
    items = spark.createDataFrame([(1, boxes), (2, one), (3, names)], "item_id long, text string")
    docs = [(1, boxes.replace("2 boxes of 2", "3 boxes of 5")), (2, one.replace("one sheep", "seven sheep")), (3, names.replace("then Anna", "then Anma"))]
    assert found(find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items)) == {(1, 1): True, (2, 2): True, (3, 3): True}


def test_short_questions_are_found_whole(spark):
    """Made-up questions of up to 14 tokens, in lists, brackets and tables."""
    texts = ["What is the capital of France?", "What is the boiling point of water at sea level?", "Which number follows after 3 6 9 12 15 18?", "Add 11 12 13 14 15 16 17 18 and tell the sum now"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [(i + 10 * k, f"Some words\n{mark}{text}") for k, mark in enumerate(("", "- ", "• ", "cell | ", "see (", "* [")) for i, text in enumerate(texts)]
    docs += [(100, "What is the boiling point of water at sea"), (101, "what is the capital")]
    assert found(find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items)) == {(i, i % 10): False for i, _ in docs if i < 100}


def test_case_and_sentence_ends_may_change(spark):
    """Made-up questions with names in every few words."""
    german = "Der Bauer bringt am Montag die Äpfel vom Garten zum Markt und die Übrigen gibt der Bauer dem Nachbarn im Dorf"
    opener = "Peter walks to the old harbour and buys a fish."
    items = spark.createDataFrame([(1, german), (2, opener)], "item_id long, text string")
    docs = [(1, german.lower()), (2, german.upper()), (3, german), (4, "Today Maria walks to the old harbour and buys a fish."), (5, "today " + opener.lower())]
    assert set(found(find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items))) == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 2)}


def test_documents_with_whole_passages(spark, data_dir):
    """Equals a search for the passages' words in a row."""
    docs, items = (load(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "benchmark"))
    flat = lambda t: " " + " ".join((t or "").split()) + " "
    texts = {r.doc_id: flat(r.text) for r in docs.collect()}
    expected = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if flat(r.text).rstrip() in t}
    assert expected and set(found(find_benchmark_items(docs, items))) == expected


def test_shared_instructions_are_no_find(spark):
    """Made-up questions behind one instruction; documents hold the instruction before other text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=5)) for _ in range(300)]
    lead = "Read the question below with care and then write down only the letter of the right answer."
    some = lambda n: " ".join(rng.choices(words, k=n))
    asked = [(i, f"{lead} {some(rng.randint(6, 25))}") for i in range(200)]
    asked.append((500, f"{lead} The old farmer carries 12 baskets of ripe pears to the market in town"))
    items = spark.createDataFrame(asked, "item_id long, text string")
    docs = [(i, f"{some(5)}. {lead} {some(30)}") for i in range(200)]
    docs += [(1000, f"{some(9)}. {asked[7][1]} {some(9)}"), (1001, asked[500 - 300][1].replace("12", "70")), (1002, asked[-1][1].removeprefix(lead))]
    assert found(find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items)) == {(1000, 7): False, (1001, 500): True, (1002, 500): False}


def test_questions_of_few_words_are_found_as_they_stand(spark):
    """Made-up sums and short questions."""
    items = spark.createDataFrame([(1, "What is 12 times 7?"), (2, "Who wrote Hamlet?"), (3, "3 6 9 12 15 18 21 24 27 30 33 36 39 42 45")], "item_id long, text string")
    docs = [(1, "Well, what is 12 times 7?"), (2, "What is 12 times 8?"), (3, "so who wrote hamlet"), (4, "Who wrote Faust?"), (5, "count 3 6 9 12 15 18 21 24 27 30 33 36 39 42 45 48"), (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16")]
    assert set(found(find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items))) == {(1, 1), (3, 2), (5, 3)}
