"""Leaked benchmark questions on made-up questions with known copies."""

from tallyframe.llm.leaks import compare, leaked_questions, template

# Questions and documents are made up for the test.
QUESTION = "A train leaves Rome at 9 and travels 120 km to reach Milan after 3 hours. How fast does the train to Milan travel on average?"
OTHER = QUESTION.replace("Rome", "Paris").replace("Milan", "Lyon").replace("120", "450").replace("3", "5")
BROKEN = QUESTION.replace("to Milan travel", "to Bern travel")
PROSE = "nothing of this kind was ever said in the long letters that she wrote home from the coast each winter "


def test_templates_keep_the_number_of_words():
    assert template("He paid 1,200.50 dollars to Ann Lee. Then 7 km") == "he paid <number> <unit> to <name> <name>. then <number> <unit>"


def test_copies_and_questions_with_other_values_are_found(spark, texts):
    rows = [None, "", PROSE * 20, PROSE + QUESTION + PROSE * 9, PROSE + OTHER, BROKEN, QUESTION[:60] + PROSE, PROSE + QUESTION]
    benchmark = spark.createDataFrame([(1, QUESTION, "x"), (2, None, "x"), (3, "", "x"), (4, "short one", "x")], "item_id long, text string, id string")
    docs = texts(*rows)
    found = {(r.doc_id, r.item_id): (r.changed_slots > 0, r.held) for r in leaked_questions(docs, benchmark).collect()}
    assert {k: v[0] for k, v in found.items()} == {(3, 1): False, (4, 1): True, (7, 1): False}
    assert leaked_questions(docs.limit(0), benchmark).count() == leaked_questions(docs, benchmark.limit(0)).count() == 0


def test_short_questions_are_found_wherever_they_stand(spark, texts):
    # Made up for the test.
    questions = ["What is 3 + 5?", "Who painted the old mill?", "Name the longest river in all of Europe."]
    questions += [f"Which of the {n} towns lies nearest to the {w} lake?" for n, w in enumerate(["blue", "long", "deep", "cold", "salt"])]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = texts(*(f"{PROSE * 3}{i} {q} {PROSE}" for i, q in enumerate(questions)))
    found = {(r.doc_id, r.item_id) for r in leaked_questions(docs, benchmark).collect()}
    assert {(i, i) for i in range(len(questions))} <= found and not {d for d, q in found if q < 3} - {0, 1, 2}


def test_names_that_begin_a_sentence_may_differ(spark, texts):
    # Made up for the test.
    question = "Tom buys six red pens. Tom gives two away. Tom keeps the rest."
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    (row,) = leaked_questions(texts(PROSE + question.replace("Tom", "Mary") + " " + PROSE), benchmark).collect()
    assert row.held == 1 and row.changed_slots == 1


def test_two_values_may_become_the_same():
    # Made up for the test.
    question = "She packs 3 pens and 5 pads into the box. How many things are in it?"
    assert compare(PROSE + question.replace("3", "4").replace("5", "4"), question) == (1, True, 2)


def test_added_and_missing_words_cost_only_themselves():
    # Made up for the test.
    for old, new in [("travels 120", "then travels about 120"), ("to reach Milan", "to Milan"), ("Rome", "San Remo")]:
        held, consistent, _ = compare(PROSE + QUESTION.replace(old, new) + " " + PROSE, QUESTION)
        assert held >= 0.95 and consistent
    question = "Tom has 3 pens and gives one to a friend. How many pens does Tom have now?"
    assert compare("So said Mary. Ann Lee" + question[3:].replace("Tom", "Ann"), question) == (1, True, 1)
