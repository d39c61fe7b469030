"""Secrets, personal data and benchmark passages. All values are made up."""

import random
import re
import string
import time

from lakeloader.llm.decontamination import benchmark_passages
from lakeloader.llm.personal_data import find_personal_data
from lakeloader.llm.secret_scan import find_secrets


def spans(df) -> dict:
    return {r["doc_id"]: [(s["kind"], s["text"]) for s in r["findings"]] for r in df.collect()}


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_known_secrets(spark):
    found = spans(find_secrets(frame(spark, [
        "É PassWord = \"abcdefghij12\" x", "token: short", "AKIA" + "A" * 14 + " AKIA1", "deadbeefdeadbeef 0123456789abcde",
        "token=secret: abcdefghijklmnop", None, ""])))
    assert found == {
        0: [("assign", 'PassWord = "abcdefghij12')], 1: [], 2: [("access", "AKIA" + "A" * 14)],
        3: [("hex", "deadbeefdeadbeef")], 4: [], 5: [], 6: []}


def test_novel_secrets(spark):
    chance = random.Random(3)
    key = "".join(chance.choice(string.ascii_letters + string.digits) for _ in range(32))
    usual = ["the credential store_manager_version_2 reads credential_store_manager_version_2 again"] * 5
    found = spans(find_secrets(frame(spark, [f"use this credential {key} to sign in", f"a word {key} elsewhere", *usual])))
    assert found[0] == [("novel", key)]
    assert not any(found[k] for k in range(1, 7))


def test_novel_secrets_are_whole(spark):
    # Random strings made up for the test, in the forms of tokens and keys.
    chance = random.Random(4)
    made_up = lambda n, signs=string.ascii_letters + string.digits: "".join(chance.choice(signs) for _ in range(n))
    long, few_signs, far, before = made_up(400), made_up(400, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), made_up(20), made_up(300)
    lines = [made_up(64) for _ in range(25)]
    pem = lambda end: end.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
    found = spans(find_secrets(frame(spark, [
        f"Bearer {long} end", f"Bearer {few_signs} end", "bearer" + " so" * 36 + f"  {far} end", f"{before} is the credential",
        pem("\n"), pem("\\n"), "bearer " + "so " * 50 + long, f"Bearer {long}.{before}"])))
    assert [found[k] for k in range(4)] == [[("novel", key)] for key in (long, few_signs, far, before)]
    assert found[4] == [("novel", line) for line in lines]
    assert found[5] == [("novel", "n" + line) for line in lines]
    assert found[6] == []
    assert found[7] == [("novel", long), ("novel", before)]


def test_known_personal_data(spark):
    text = "É a.b@c.de+x@y.org 1.2.3.4.5.6.7.8 300.1.1.1 or 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999. a@b"
    plain = [("email", m[0]) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    result = find_personal_data(frame(spark, [text, None, "", "9" * 30000, "a" * 30000])).collect()
    found = {r["doc_id"]: r["findings"] for r in result}
    assert [(s["kind"], s["text"]) for s in found[0]] == [
        *plain, ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(text[s["start"]:s["end"]] == s["text"] for s in found[0])
    assert not any(found[k] for k in range(1, 5))


def test_personal_data_in_texts_full_of_numbers(spark):
    # Numbers and addresses made up by a rule.
    line = "no {0} of a{0}@b.example at 10.0.{1}.7, dial +1 555 {2}; "
    long = "é " + "".join(line.format(k, k % 256, 1000000 + k) for k in range(30_000))
    numbers = " ".join(map(str, range(1_000_000, 1_200_000)))
    start = time.monotonic()
    found = {r["doc_id"]: r["findings"] for r in find_personal_data(frame(spark, [long, numbers])).collect()}
    assert time.monotonic() - start < 60
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
             "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for kind, form in plain.items():
        expected = [(m.start(), m.end()) for m in re.finditer(form, long)]
        assert [(s["start"], s["end"]) for s in found[0] if s["kind"] == kind] == expected and len(expected) == 30_000
    assert found[1] == []


def test_identifiers_found_by_context(spark):
    known = [f"please write to user{k}@mail.example soon" for k in range(9)]
    found = spans(find_personal_data(frame(spark, known + ["please write to AB-99120-X soon", "the part no AB-77120-X is new"])))
    assert found[9] == [("context", "AB-99120-X")]
    assert found[10] == []


def test_benchmark_passages(spark, docs, rows, no_docs):
    item = " ".join(rows[5][1].split()[50:80])
    items = spark.createDataFrame(
        [(1, item.upper().replace(" ", ", ")), (2, "words that no text has at all in it"), (3, None), (4, ""), (None, item)],
        "item_id long, text string")
    found = benchmark_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(5, 1), (6, 1), (7, 1)}
    assert benchmark_passages(no_docs, items).count() == 0
    assert benchmark_passages(docs, items.limit(0)).count() == 0


def test_short_benchmark_item_with_a_changed_word(spark):
    words = "a made up question of just fourteen words that asks how many apples remain".split()
    changed = [" ".join(words[:k] + ["other"] + words[k + 1:]) for k in range(len(words))]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = frame(spark, [f"before it {text} and after it" for text in changed] + [" ".join(words[:8]) + " we can not say"])
    assert {r["doc_id"] for r in benchmark_passages(docs, items).collect()} == set(range(len(words)))


def test_benchmark_search_reads_each_text_once(spark):
    item = "a made up question of just fourteen words that asks how many apples remain"
    texts = [(1, f"before {item} after"), (1, f"before {item} after"), (1, "another text of the same id"), (2, item),
             (3, None), (None, item), (4, ""), (5, "no item stands in this text")]
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 3).map(counted), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None)], "item_id long, text string")
    assert sorted(map(tuple, benchmark_passages(docs, items).collect())) == [(1, 7, 10, 10, 1.0), (2, 7, 10, 10, 1.0)]
    assert seen.value == len(texts)


def test_odd_rows(odd_docs, no_docs, rows):
    for find in (find_secrets, find_personal_data):
        assert find(odd_docs).count() == len(rows) + 4
        assert find(no_docs).count() == 0
