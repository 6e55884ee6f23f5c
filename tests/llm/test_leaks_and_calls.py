"""Benchmark questions in documents, and tool calls with their results."""

from __future__ import annotations

import json
import random
from collections import Counter
from fractions import Fraction

import pytest

from altcredit.llm.benchmark_leaks import drop_leaks, find_leaks, name_leaks
from altcredit.llm.tool_calls import argument_problems, link_calls

QUESTION = "Yesterday Tom had 12 apples and gave 5 apples to his friend Ann before lunch, then ate 5 more on the way. How many are left?"
OTHER = "The river runs past the old mill and the children like to throw flat stones over its quiet water every summer."


@pytest.fixture
def benchmark(spark):
    rows = [(1, QUESTION), (2, OTHER), (3, "too short to tell"), (4, None), (None, ""), (5, OTHER)]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_reworded_questions_are_found(table, benchmark):
    changed = QUESTION.replace("Tom", "Max").replace("12", "40").replace("Ann", "Eva")
    before = "Some words before it come first. "
    rows = [
        (1, before + QUESTION), (2, before + changed.replace("5", "7") + " And more."), (3, changed.replace("gave 5", "gave 8")),
        (4, before + OTHER.upper().replace(" ", "\n")), (5, "Nothing of the kind is said in this text about apples or friends."),
        (6, None), (7, ""), (8, QUESTION[:30]), (9, "12 5 5 7 8 9 10 11 12 13 14 15"), (None, OTHER), (5, OTHER),
    ]
    found = {(r.doc_id, r.item_id) for r in find_leaks(table(rows), benchmark).collect()}
    assert found == {(1, 1), (2, 1), (4, 2), (None, 2), (5, 2)}
    kept = drop_leaks(table(rows), benchmark)
    assert kept.columns == table(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 8, 9]


def test_one_changed_value_does_not_hide_a_copy(spark, table):
    twice = "Ann paid 5 coins for the bread. " + OTHER + " Later she paid 5 coins for the milk."
    often = " ".join(f"Then Tom {did} with some of his friends near the lake." for did in ("swam", "sang", "read", "ran", "ate"))
    items = spark.createDataFrame([(1, twice), (2, often)], "item_id long, text string")
    rows = [(1, twice.replace("paid 5 coins for the milk", "paid 8 coins for the milk")), (2, often.replace("Tom sang", "Max sang")), (3, often)]
    found = {(r.doc_id, r.item_id): r.share for r in find_leaks(table(rows), items).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 2)}
    assert found[2, 2] < found[3, 2] == 1


def test_questions_without_a_usable_window_are_found_word_for_word(spark, table):
    names = "Anna Bert Carl Dora Emil Fritz Gerd Hans Ida Jan Karl"
    items = [(1, "Who wrote Hamlet?"), (2, names), (3, "Who wrote Faust?"), (4, "- ?"), (5, "Osmium"), (6, "who wrote hamlet")]
    rows = [(1, "They asked: who wrote Hamlet? Nobody knew."), (2, "In class: " + names + "."), (3, names.replace("Dora", "Dina")),
            (4, "Who wrote - ? Hamlet"), (5, "One metal is osmium."), (6, "Who wrote"), (7, "Hamlet? who wrote")]
    found = name_leaks(table(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.share) for r in found} == {(1, 1, 2, 1), (1, 6, 2, 1), (2, 2, 2, 1), (5, 5, 3, 1)}


def test_every_question_found_is_named(spark, table):
    other_numbers = QUESTION.replace("12", "30").replace("5", "9")
    items = spark.createDataFrame([(2, QUESTION), (5, other_numbers), (6, QUESTION), (7, OTHER), (8, OTHER)], "item_id long, text string")
    found = name_leaks(table([(1, other_numbers), (3, "So: " + QUESTION[:90])]), items).collect()
    assert {(r.doc_id, r.item_id, r.same_as) for r in found} == {(1, 2, None), (3, 2, None), (1, 5, 2), (1, 6, 2)}
    assert len(found) == 4


def test_a_shared_instruction_is_no_leak(spark, table):
    start = "read the following short story with care and then answer the question below in one or two plain sentences : "
    words = [f"w{i}" for i in range(40)]
    own = lambda i: " ".join(words[(i * k + k * k // 7) % 40] for k in range(1, 21))
    items = spark.createDataFrame([(i, start + own(i)) for i in range(60)], "item_id long, text string")
    rows = [(i, f"text {i} says : {start} nothing of note {i}") for i in range(30)] + [(100, start + own(7)), (101, own(8))]
    assert {(r.doc_id, r.item_id) for r in find_leaks(table(rows), items).collect()} == {(100, 7), (101, 8)}


def test_equal_to_comparing_every_document_with_every_question(spark, table):
    draw = random.Random(5)
    some = lambda n: [draw.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(n)]
    parts = [some(draw.randint(4, 14)) for _ in range(12)]
    items = {i: sum(draw.sample(parts, draw.randint(1, 3)), some(draw.randint(0, 9))) for i in range(25)}
    rows = {i: some(3) + sum(draw.sample(parts, 3), []) + some(3) + draw.choice(list(items.values()))[: draw.randint(1, 30)] for i in range(80)}
    windows = lambda words: [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    holders = Counter(w for words in items.values() for w in set(windows(words)))
    want = set()
    for doc, words in rows.items():
        for item, question in items.items():
            own = windows(question)
            if not own:
                if any(words[i : i + len(question)] == question for i in range(len(words))):
                    want.add((doc, item))
                continue
            worth = [Fraction(1, holders[w]) for w in own]
            for offset in range(-len(question), len(words)):
                same = sum(v for i, (w, v) in enumerate(zip(own, worth)) if offset + i >= 0 and tuple(words[offset + i : offset + i + 8]) == w)
                if same and same >= min(6, sum(worth) / 2):
                    want.add((doc, item))
    table_of = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table([(i, " ".join(w)) for i, w in rows.items()]), table_of).collect()}
    assert found == want and 20 < len(want) < 1000


def test_leaks_of_empty_tables(table, benchmark):
    assert find_leaks(table([]), benchmark).count() == 0
    assert drop_leaks(table([(1, OTHER)]), benchmark.limit(0)).count() == 1


SCHEMAS = {"add": {"type": "object", "required": ["a", "b"], "additionalProperties": False,
                   "properties": {"a": {"type": "number"}, "b": {"type": ["number", "null"]}, "unit": {"enum": ["m", "km"]}}}}


def _rows(spark, calls, results):
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn long, result string")
    return link_calls(calls, results, SCHEMAS).collect()


def _linked(spark, calls, results):
    """The row that each id means."""
    later_first = sorted(_rows(spark, calls, results), key=lambda r: "id used before" not in r.problems)
    return {(r.conv_id, r.call_id): r for r in later_first}


def test_calls_are_linked_ordered_and_checked(spark):
    # Conversations made up for this test.
    calls = [
        (1, "x", 1, "add", '{"b": 2, "a": 1.5}'), (1, "y", 3, "add", '{"a": "${x}", "b": null}'),
        (2, "last", 1, "add", '{"a": "${mid}", "b": "${first}"}'), (2, "mid", 2, "add", '{"a": "${first}", "b": 1}'),
        (2, "first", 3, "add", '{"a": 1, "b": 1, "unit": "é"}'),
        (3, "p", 1, "add", '{"a": "${q}", "b": 1}'), (3, "q", 2, "add", '{"a": "${p}", "b": 1}'),
        (4, "x", 1, "gone", "{}"), (4, "z", 1, "add", "{not json"), (4, "w", 1, "add", '{"a": true, "c": "${none}"}'),
        (4, "x", 9, "add", '{"a": 1, "b": 1}'), (None, "x", 1, "add", None), (5, None, 1, None, None),
    ]
    results = [(1, "x", 2, "ü"), (1, "x", 8, "late"), (2, "first", 4, "2"), (6, "x", 1, "alone"), (None, "x", 1, None)]
    found = _linked(spark, calls, results)
    assert found[1, "x"].linked == '{"arguments":{"a":1.5,"b":2},"id":"x","name":"add","result":"ü"}'
    assert found[1, "x"].problems == [] and found[1, "y"].problems == ["no result"]
    assert [found[2, c].stage for c in ("first", "mid", "last")] == [0, 1, 2]
    assert found[2, "first"].problems == ["unit: not an allowed value"]
    assert found[3, "p"].stage is None and "waits for itself" in found[3, "q"].problems
    assert found[4, "x"].problems == ["no result", "unknown tool"]
    assert found[4, "z"].problems == ["no result", "arguments: not JSON"]
    assert found[4, "w"].problems == ["no result", "no such call: none", "b: missing", "a: not number", "c: unknown"]
    assert found[6, "x"].problems == ["no call"] and json.loads(found[6, "x"].linked)["result"] == "alone"
    assert len(found) == 13  # the row without conversation once as a call and once as a result
    assert _linked(spark, [], []) == {}


def test_no_call_or_result_is_lost(spark):
    # Conversations made up for this test.
    one = '{"a": 1, "b": 1}'
    calls = [(None, "x", 1, "add", one), (None, "x", 1, "add", one), (None, "x", 2, "add", one), (5, None, 1, "add", one), (5, None, 2, "add", one),
             (1, "x", 1, "add", one), (1, "x", 3, "add", '{"a": "${y}", "b": "${z}"}'), (1, "x", 3, "add", one), (1, "x", 3, "add", one),
             (1, "y", 5, "add", one)]
    results = [(None, None, 1, "p"), (None, None, 1, "p"), (1, "x", 2, "q"), (1, "x", 4, "r"), (7, "x", 1, "s"), (7, "x", 2, "t")]
    rows = _rows(spark, calls, results)
    assert len(rows) == len(calls) + len(results) - 1  # one pair
    assert sum(r.problems == ["no result"] for r in rows) == 6
    assert sum(r.problems == ["no call"] for r in rows) == 3
    assert sum(r.problems == ["no call", "id used before"] for r in rows) == 2
    again = [r for r in rows if (r.conv_id, r.call_id) == (1, "x") and r.turn == 3]
    assert sorted((r.stage, r.problems) for r in again) == [
        (0, ["no result", "id used before"])] * 2 + [(1, ["no result", "id used before", "no such call: z"])]


def test_nested_arguments():
    schema = {"type": "object", "properties": {"to": {"type": "array", "items": {"type": "string"}}}}
    assert argument_problems({"to": ["a", 1, "${x}"]}, schema) == ["to[1]: not string"]
    assert argument_problems([], schema) == ["arguments: not object"]
