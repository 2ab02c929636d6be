from pyspark.sql import functions as F

import corpus_pipeline
from teamlens.llm.storage import stored


def test_every_stage_keeps_the_columns_of_the_documents(spark, docs, odd):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, odd)
        assert result.columns == docs.columns, name
        assert 0 < result.count() <= kept.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
        kept = stored(result)
    assert corpus_pipeline.STAGES[-1][1](spark, kept, odd).select("doc_id").distinct().count() == kept.count()


def test_language_stage_leaves_clashing_columns_alone(spark, docs, odd):
    kept = corpus_pipeline.language(spark, docs.withColumn("score", F.lit("clash")).withColumn("lang_pred", F.lit(7)), odd)
    assert {tuple(row) for row in kept.select("score", "lang_pred").collect()} == {("clash", 7)}


def test_documents_in_an_unlearned_language_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 20").withColumn("truth", F.col("lang"))
    kept = corpus_pipeline.language(spark, docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang"))), sf001)
    before, after = (dict(df.groupBy(F.coalesce(F.col("truth") == "de", F.lit(False))).count().collect()) for df in (docs, kept))
    assert after.get(True, 0) < 0.05 * before[True] and after[False] > 0.99 * before[False]
