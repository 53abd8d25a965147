import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feira.llm import repeated_spans

from tests.llm.conftest import prose

LENGTH = repeated_spans.LENGTH


def removed(texts):
    """Spans found by counting every string of LENGTH bytes."""
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    for text in raw:
        spans = []
        for i in range(len(text) - LENGTH + 1):
            if counts[text[i:i + LENGTH]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + LENGTH
                else:
                    spans.append([i, i + LENGTH])
        kept = b"".join(text[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)]))
        yield [tuple(s) for s in spans], hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("text_hash", [repeated_spans.text_hash, lambda text: F.length(text).cast("long") % 5],
                         ids=["usual hash", "hash that many texts share"])
def test_matches_a_full_count(spark, odd_rows, monkeypatch, text_hash):
    monkeypatch.setattr(repeated_spans, "text_hash", text_hash)
    passage = prose(50, 80)
    texts = [t for _, t, _ in odd_rows if len(t or "") < 20_000]
    texts += [f"{prose(60 + i, 30)} {passage} {prose(90 + i, 30)}" for i in range(25)]
    texts += [passage[:LENGTH - 1], passage[:LENGTH], "\u00e9" * 150, prose(61, 30) + passage[50:300] * 2]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, (spans, digest) in enumerate(removed(texts)):
        row = found[i]
        assert [tuple(s) for s in row.spans] == spans, i
        assert (row.text_sha256 if row.kept is None else hashlib.sha256(row.kept).hexdigest()) == digest


def test_repeated_ids_extra_columns_and_no_rows(odd_docs, no_docs):
    assert repeated_spans.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeated_spans.remove_repeats(no_docs).count() == 0
