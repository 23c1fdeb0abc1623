"""Language identification on held-out documents, odd texts and small vectors."""

import numpy as np
from pyspark.sql import functions as F

from orderscope.llm import language_id, queries
from tests.llm.corpus import LONG, odd_docs


def test_held_out_documents_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, folder).join(known, "doc_id").where("held_out")
    right, size = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert size > 200 and right > 0.97


def examples(spark):
    """Sentences made up for this test."""
    rows = [(n, f"the house and the garden of the {word}", "en") for n, word in enumerate(["king", "cook", "fox"] * 5)]
    rows += [(n + 50, f"das haus und der garten von der {word}", "de") for n, word in enumerate(["frau", "katze", "stadt"] * 5)]
    rows += [(98, None, "en"), (99, "1 2 3", "de"), (100, "ein satz ohne sprache", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_odd_texts(spark):
    model = language_id.fitted_languages(examples(spark), clusters=2)
    docs = odd_docs(spark, [(1, None), (2, ""), (3, "12 + 3 !"), (4, LONG), (5, "THE HOUSE OF THE KING"), (6, "der garten"), (7, "Ж")])
    found = {row.doc_id: row.found for row in docs.select("doc_id", language_id.language(F.col("text"), model).alias("found")).collect()}
    for blank in (1, 2, 3):
        assert tuple(found[blank]) == ("und", 0.0, True)
    assert (found[5].lang, found[6].lang) == ("en", "de")
    assert found[4].lang in ("en", "de") and found[7].rejected
    assert all(0 <= one.score <= 1 for one in found.values())


def test_without_examples_every_text_is_unknown(spark):
    model = language_id.fitted_languages(examples(spark).limit(0))
    docs = odd_docs(spark, [(1, "some text"), (2, None)])
    assert {row[0].lang for row in docs.select(language_id.language(F.col("text"), model)).collect()} == {"und"}


def test_clusters_keep_different_kinds_of_text_apart():
    vectors = np.repeat(np.eye(4, dtype=np.float32)[:3], [5, 3, 2], axis=0)
    centroids, reach = language_id.clustered(vectors, clusters=5)
    assert sorted(centroids.argmax(axis=1)) == [0, 1, 2] and np.allclose(reach, 0)


def test_capitals_and_signs_do_not_matter():
    one, other = language_id.gram_counts(["Où est-il ?", "OÙ  est 4 il"])
    assert (one == other).all() and one.sum() > 0
