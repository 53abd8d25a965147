import uuid
from collections import defaultdict

from feira.llm import exact_dedup


def new_index(spark):
    name = f"test_digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, name, buckets=4)
    return name


def test_largest_id_of_equal_texts_stays(spark, odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, _ in odd_rows:
        groups[text or ""].append(doc_id)
    expected = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids))
                      for ids in groups.values() for i in ids)
    found = exact_dedup.admit(odd_docs, new_index(spark)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_one_row_of_each_text_is_kept_once(spark, odd_docs, odd_rows):
    index = new_index(spark)
    kept = exact_dedup.keep_new(odd_docs, index)
    assert kept.columns == odd_docs.columns
    texts = [row.text or "" for row in kept.collect()]
    assert sorted(texts) == sorted({text or "" for _, text, _ in odd_rows})
    assert exact_dedup.keep_new(odd_docs, index).count() == 0


def test_later_batches_keep_only_new_texts(spark):
    index = new_index(spark)
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "doc_id bigint, text string")
    later = spark.createDataFrame([(4, "b"), (5, "c"), (6, "c")], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in exact_dedup.keep_new(first, index).collect()) == [1, 3]
    verdicts = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.admit(later, index).collect()}
    assert verdicts == {4: (3, False), 5: (6, False), 6: (6, True)}
    assert spark.table(index).count() == 3


def test_a_stopped_batch_can_be_repeated(spark):
    index = new_index(spark)
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "doc_id bigint, text string")
    exact_dedup.keep_new(batch, index, batch_id="monday")  # its result is never saved
    assert sorted(r.doc_id for r in exact_dedup.keep_new(batch, index, batch_id="monday").collect()) == [1, 3]
    assert spark.table(index).count() == 2
    assert exact_dedup.keep_new(batch, index, batch_id="tuesday").count() == 0


def test_no_documents(spark, no_docs):
    assert exact_dedup.admit(no_docs, new_index(spark)).count() == 0


def test_index_is_not_shuffled(spark):
    index = new_index(spark)
    table = spark.table(index)
    keys = spark.range(10).selectExpr("unhex(sha2(string(id), 256)) as digest").distinct()
    plan = keys.join(table.hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    index_side = plan.split("Physical Plan")[-1].split("SortMergeJoin")[1].split("FileScan")[0]
    assert index_side.count("Exchange") <= 2 and "Bucketed: true" in plan
