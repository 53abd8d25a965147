import os

import numpy as np
from tokenizers import Tokenizer

from feira.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
MORE = ["it's <|endoftext|>We'LL<|startoftext|>x", "</w> <|x|>", "e\u0301 \u00e9 \ufb01 \u212b", "a\x1cb\x85c\u3000d\u200be",
        "\u03a3\u0391\u03a3 \u0130I", "12345 3.14 \u00bd \u2167", "\U0001f600\U0001f468\u200d\U0001f469 \ud55c\uad6d\uc5b4", "!!!???###" * 50, "qzxj" * 3000]


def test_ids_and_text_match_the_reference_encoder(spark, odd_docs):
    reference = Tokenizer.from_file(PATH)
    encode, decode = bpe.codec(spark, PATH)
    more = spark.createDataFrame([(x,) for x in MORE], "text string")
    rows = odd_docs.select("text").unionByName(more).select("text", encode("text").alias("ids"))
    for row in rows.select("text", "ids", decode("ids").alias("back"), bpe.token_count(rows.ids).alias("n")).collect():
        expected = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == expected, row.text
        assert row.back == reference.decode(expected, skip_special_tokens=False)
        assert row.n == len(expected)


def test_cuts_only_where_no_token_joins():
    tokenizer = bpe.Tokenizer(open(PATH, encoding="utf-8").read())
    assert "th" in tokenizer.joinable and len(tokenizer.joinable) < 256 * 256
    assert not any(word[i:i + 2] not in tokenizer.joinable for word in ("hello", "world") for i in range(4))
