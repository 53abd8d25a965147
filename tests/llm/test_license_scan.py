import re

from feira.llm import license_scan
from feira.llm.license_scan import Notice, phrase

from tests.llm.conftest import prose


def places(text, notice):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return [i for i in range(len(words)) if words[i:i + len(notice)] == notice]


def test_phrases_are_found_wherever_they_stand(spark, odd_docs, odd_rows, no_docs):
    texts = ["All rights reserved", "all-rights_reserved. ALL RIGHTS RESERVED!", "all rights all rights reserved",
             "cc by cc by", "xcc by", "general public licenses", "The General\nPublic License", "reserved rights all"]
    extra = spark.createDataFrame([(500 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(extra)
    found = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    for doc_id, text in [(i, t) for i, t, _ in odd_rows] + [(500 + i, t) for i, t in enumerate(texts)]:
        if doc_id is None:
            continue
        row = found[doc_id]
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        for notice in license_scan.PHRASES:
            assert [m.start for m in row.found if m.label == notice.label] == places(text, notice.words), text
    assert license_scan.scan(odd_docs).count() == len(odd_rows) and license_scan.scan(no_docs).count() == 0


def test_notices_need_their_key_phrases_and_most_of_their_weight(spark):
    texts = [prose(1, 30) + " Licensed under the Apache License, Version 2.0.",
             "licensed under an Apache License, version 2.0",      # one common word differs
             "licensed under the Apache License, Version 3.0",      # a key phrase differs
             "apache license, whichever you like, 2 0",             # too little agrees
             "the Apache License, Version 2.0",                     # begins within the notice
             "Released under the MIT License. Licensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts + [prose(i, 40) + " the under" for i in range(30)])),
                                 "doc_id bigint, text string")
    found = {r.doc_id: [(m.label, m.start) for m in r.found] for r in license_scan.scan(docs, share=0.6).collect()}
    assert found[0] == [("apache-2.0", 30)] and found[1] == [("apache-2.0", 0)]
    assert found[2] == found[3] == []
    assert found[4] == [("apache-2.0", -2)]
    assert found[5] == [("apache-2.0", 5), ("mit", 0)]


def test_without_key_phrases_enough_words_are_looked_up(spark):
    notice = Notice("note", "alpha beta gamma delta epsilon", ())
    weights = {"alpha": 5.0, "beta": 1.0, "gamma": 1.0, "delta": 1.0, "epsilon": 1.0}
    assert license_scan.rarest(notice, weights, 0.8) == [0]
    assert license_scan.rarest(notice, weights, 0.3) == [0, 1, 2]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(
        ["alpha beta gamma delta epsilon", "x beta gamma delta epsilon", "alpha x x x x"])], "doc_id bigint, text string")
    found = license_scan.scan(docs, (notice, phrase("x", "x x")), share=0.7).orderBy("doc_id").collect()
    assert [[m.label for m in r.found] for r in found] == [["note"], ["note"], ["x", "x", "x"]]
