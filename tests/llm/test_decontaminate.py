"""Benchmark items inside documents: copies, new numbers and names, and clean texts."""

import os
import re

from clickweave.llm import decontaminate

# The questions below are made up for these tests.
ITEM = ("Alice buys 12 apples for 3 dollars each and then sells every apple to Bob for 5 dollars, "
        "so how much money does Alice have after she sold all of them to Bob?")
CHANGED = ITEM.replace("Alice", "Marta").replace("Bob", "Igor").replace("12", "1,250").replace("dollars", "euros")
MIXED = ITEM.replace("Alice", "Marta", 1).replace("Bob", "Igor", 1)
PAD = "some quite ordinary words stand around here and there without any meaning at all "


def test_copies_and_reparameterised_questions_are_found(spark):
    texts = {1: PAD + ITEM + " " + PAD, 2: PAD + CHANGED, 3: PAD * 20, 4: "", 5: None,
             6: PAD + ITEM.replace(" apples", " very red apples"), 7: PAD + " ".join(ITEM.split()[:10]), 8: MIXED,
             9: ITEM + " " + CHANGED, 10: "12 13 14 Anna Otto " * 500, 11: (PAD + ITEM).upper()}
    docs = spark.createDataFrame([(k, v, 1, "x") for k, v in texts.items()] + [(None, ITEM, 1, "x"), (1, PAD, 1, "x")],
                                 "doc_id long, text string, item_id int, window string")
    bench = spark.createDataFrame([(7, ITEM), (8, "too short"), (9, None), (None, "another question of which nothing is here")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, bench).collect()}
    assert found == {(1, 7), (2, 7), (6, 7), (9, 7), (11, 7), (None, 7)}
    kept = decontaminate.without_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 7, 8, 10]
    assert decontaminate.find_contamination(docs.limit(0), bench).count() == 0
    assert decontaminate.without_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_copies_full_of_names_and_short_items_are_found(spark):
    items = {1: "When did George Washington Carver leave Iowa State University?", 2: "Name the capital of Peru.",
             3: "Define entropy briefly", 4: "Die Katze Von Herrn Müller Trinkt 3 Liter Milch Am Tag In Der Großen Küche"}
    docs = {k: PAD + v + " " + PAD for k, v in items.items()}
    docs |= {k + 10: v.upper() for k, v in docs.items()} | {k + 20: v.lower() for k, v in docs.items()}
    docs |= {31: PAD + "When did Marie Curie Sklodowska leave Paris State University?", 32: PAD + "entropy briefly define"}
    got = decontaminate.find_contamination(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                           spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(k + n, k) for n in (0, 10, 20) for k in items]


def test_number_words_are_numbers_and_single_words_say_nothing(spark):
    item = "Mary puts five apples and twelve pears into a basket, then takes out three of them; how many are left?"
    docs = {1: PAD + item.replace("five", "six").replace("twelve", "20").replace("Mary", "Anna"), 2: PAD + "Paris " + PAD, 3: "Paris"}
    got = decontaminate.find_contamination(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                           spark.createDataFrame([(1, item), (2, "Paris")], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in got.collect()] == [(1, 1)]


def test_names_and_numbers_may_have_other_lengths(spark):
    item = ("After lunch Mary drives 60 km in 2 hours and then walks 500 m to the old station, where Mary waits for a train. "
            "How far is Mary from home by now, if the train never comes?")
    texts = {1: item.replace("Mary", "Anna Maria"), 2: item.replace("60 km in 2 hours", "sixty km in twenty-one hours"),
             3: item.replace("60 km", "80km").replace("500 m", "two hundred m"),
             4: item.replace("Mary", "Anna Maria", 1).replace("Mary", "Otto", 1), 5: PAD * 5,
             6: "The Quick Brown Fox Jumps Over " + PAD}
    bench = [(1, item), (2, "The Quick Brown Fox Jumps Over My Very Lazy Old Dog Today")]
    got = decontaminate.find_contamination(
        spark.createDataFrame([(k, PAD + t + " " + PAD) for k, t in texts.items()], "doc_id long, text string"),
        spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 1), (2, 1), (3, 1)]


def test_sample_documents_match_a_plain_search(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

    def plain(t):
        return " " + " ".join(re.findall(r"\w+", t.lower())) + " "

    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    docs = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = {(d, i) for d, t in docs.items() for i, item in items.items() if item in t}
    assert {(r.doc_id, r.item_id) for r in jobs.contaminated_documents(spark, folder).collect()} == expected
    assert expected
