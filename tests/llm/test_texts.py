"""Personal data, languages, quality and the page archive."""

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from helpmatch.llm.archive import read_archive, write_archive
from helpmatch.llm.language import BUCKETS, LanguageModel, document_languages, identify_languages, trigrams
from helpmatch.llm.personal_data import masked, with_personal_data
from helpmatch.llm.quality import (
    document_quality, judge_quality, labelled_documents, ngram_ratios, with_likely)


def spans_of(row, column="spans"):
    return [(s["kind"], row["text"][s["start"]:s["end"]]) for s in row[column]]


def test_known_forms_and_their_limits(spark, odd_docs):
    # Addresses and numbers are made up for the test.
    texts = ["mail 😀 a.b@c-d.example, 1.2.3.400 10.0.0.255", "4111 1111 1111 1111 or 4111111111111112",
             "call +1 (234) 555-6677.", "a@b.c%d@e.f", None, "9" * 30_000, "x@y" + ".z" * 20_000]
    rows = {r["doc_id"]: r for r in with_personal_data(spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert spans_of(rows[0]) == [("email", "a.b@c-d.example"), ("ip", "10.0.0.255")]
    assert spans_of(rows[1]) == [("card", "4111 1111 1111 1111")]
    assert spans_of(rows[2]) == [("phone", "+1 (234) 555-6677")]
    assert spans_of(rows[3]) == [("email", "a@b.c"), ("email", "%d@e.f")]
    assert not rows[4]["spans"] and not rows[5]["spans"] and len(rows[6]["spans"]) == 1
    assert with_personal_data(odd_docs).count() == odd_docs.count()


def test_known_forms_equal_a_search_text_by_text(spark):
    # Random strings of the characters that the forms are made of, and card numbers made up from them.
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) < 256 for part in value.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                        for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = random.Random(7)
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 120)))
             for alphabet in ("12@a.-%é", "0123.", "0123456789 -", "0123456789012345678901234567 -", "+0123456789 (.-😀")
             for _ in range(300)]
    rows = with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found = {r["doc_id"]: [tuple(s) for s in r["base_spans"]] for r in rows.collect()}
    want = {i: [(kind, m.start(), m.end()) for kind, form in forms.items()
                for m in re.finditer(form, text) if valid(kind, m[0])] for i, text in enumerate(texts)}
    assert {kind for spans in want.values() for kind, _, _ in spans} == set(forms)
    assert found == want


def test_words_that_introduce_known_forms_reveal_others(spark):
    # Phone numbers are made up for the test.
    rows = [(i, f"Reach us, tel: +1 234 555 {1000 + i}") for i in range(12)]
    rows += [(50, "My tel: 234-555-9999 today"), (51, "Part 234-555-9999x and order 12345678")]
    found = with_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    text = {r["doc_id"]: r["text"] for r in found.select(
        "doc_id", masked(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert text[50] == "My tel: <phone> today"
    assert text[51] == rows[-1][1]
    assert text[3] == "Reach us, tel: <phone>"


def test_languages_of_held_out_documents(spark, data_dir, odd_docs):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    assert found.where("score < 0 or score > 1").count() == 0
    model = LanguageModel.fit(spark.createDataFrame(
        [("der die und nicht", "de"), ("the and of not", "en")], "text string, lang string"))
    rows = identify_languages(odd_docs, model).collect()
    assert all(r["lang_pred"] == "und" for r in rows if r["doc_id"] in (2, 3, 4))
    mixed = model.identify("der die und nicht " * 30 + "the and of not " * 20)
    assert mixed[0] == "de" and set(mixed[2]) == {"de", "en"} and 0.5 < mixed[1] < 0.7
    nothing = LanguageModel.fit(odd_docs.limit(0).withColumn("lang", F.lit("")))
    assert nothing.identify("words") == ("und", 0.0, {})


def test_memory_for_long_texts_does_not_grow_with_words_times_languages():
    # Made-up languages, each with letters of its own; the text mixes two of them.
    draw = random.Random(3)

    def words(language, n):
        letters = [chr(0x4E00 + 9 * language + i) for i in range(9)]
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))

    table = np.full((100, BUCKETS), 0.1)
    for language in range(100):
        for buckets, _ in trigrams(words(language, 2000)):
            table[language] += np.bincount(buckets, minlength=BUCKETS)
    log_p = np.log(table / table.sum(axis=1, keepdims=True)).T.astype(np.float32)
    model = LanguageModel([f"l{i:02}" for i in range(100)], log_p)
    text = f"{words(7, 30_000)} {words(8, 20_000)}"
    tracemalloc.start()
    found = model.identify(text)
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    model.cells = 1 << 30  # all of it at once
    assert found[0] == model.identify(text)[0] == "l07" and set(found[2]) == {"l07", "l08"}
    assert abs(found[1] - model.identify(text)[1]) < 1e-3


def test_surface_statistics_and_verdicts(spark, odd_docs):
    good = [" ".join(f"calm{(i * k) % 97}x{k}" for k in range(60)) for i in range(60)]
    bad = [text + " nasty" for text in good]
    texts = [*good, *bad, "# a b c\n\na b c\na b c\nd <|>", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ratios = ngram_ratios(docs, spark.range(60))
    rows = {r["doc_id"]: r for r in judge_quality(docs, ratios).collect()}
    assert all(rows[i]["kept"] for i in range(60)) and not any(rows[i]["kept"] for i in range(60, 120))
    assert tuple(rows[120])[1:6] == (12, 14, 4, 1, 9)
    assert rows[120]["base_failed"] and rows[121]["base_failed"] and rows[121]["n_words"] == 0
    longer = docs.where("doc_id < 120").selectExpr(
        "doc_id", "repeat(concat(text, ' '), 9) as text")
    scores = judge_quality(longer, ratios, max_repeated=1).collect()  # length alone changes nothing
    assert all(r["kept"] == (r["doc_id"] < 60) and abs(r["mean_ratio"] - rows[r["doc_id"]]["mean_ratio"]) < 1e-9
               for r in scores)
    assert judge_quality(docs.where("false"), ratios).count() == 0
    unjudged = judge_quality(odd_docs, ngram_ratios(odd_docs, spark.range(0)))
    assert unjudged.where("kept").count() == unjudged.where("not base_failed").count() > 0


def test_insults_are_found_in_a_small_corpus(spark, tmp_path):
    # Made-up texts; every third one holds an insult, and only the first 60 are labelled.
    texts = [" ".join(f"calm{(i + 7 * k) % 97}" for k in range(60)) + " nasty" * (i % 3 == 0)
             for i in range(90)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)],
                          "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = {r["doc_id"] for r in document_quality(spark, str(tmp_path)).where("kept").collect()}
    assert kept == {i for i in range(90) if i % 3}


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(3, "http://a.example/", "<p>é</p>"), (1, "http://b.example/x\r\ny", "<p>é</p>"),
             (2, None, None), (4, "", ""), (5, "u", "z" * 100_000), (5, "u", "z" * 100_000), (None, "v", "n")]
    write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string")
                  .withColumn("payload", F.lit(1)), str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    rows = read_archive(spark, str(tmp_path / "a")).collect()
    kinds = sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in rows)
    assert kinds == [("1", "response", None), ("2", "response", None), ("3", "revisit", 1),
                     ("4", "revisit", 2), ("5", "response", None), ("5", "response", None),
                     ("None", "response", None)]
    html = {page: (text or "").encode() for page, _, text in pages}
    for r in rows:
        body = html[r["page_id"]]
        assert bytes(r["payload"]) == body and r["payload_bytes"] == len(body)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest == (body if r["record_type"] == "response" else b"") + b"\r\n\r\n"
        assert size == len(rest) - 4


def test_every_label_counts(spark):
    """None of many labelled documents is left out."""
    labels = spark.range(60_000).selectExpr("id as doc_id", "0 as toxic", "1 as quality").unionByName(
        spark.range(60_000, 120_000).selectExpr("id as doc_id", "1 as toxic", "0 as quality"))
    labelled = labelled_documents(labels)
    assert labelled.where("toxic").count() == labelled.where("not toxic").count() == 60_000


def test_texts_without_a_label_are_told_apart_before_labels_are_looked_up(spark):
    docs = spark.range(20_000).selectExpr("if(id = 0, null, id) as doc_id", "'text' as text")
    labelled = spark.range(1_000, 3_000).withColumnRenamed("id", "labelled_id")
    marked = with_likely(docs, labelled)
    assert marked.count() == 20_000
    assert marked.where("_likely and doc_id between 1000 and 2999").count() == 2_000
    assert marked.where("_likely").count() < 2_100
    assert with_likely(docs, labelled.where("false")).where("_likely").count() == 0
