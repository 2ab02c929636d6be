"""CSV reading, the versioned table store and JDBC copies."""

import tempfile

import pytest
from pyspark.sql import types as T

from teamlens.sources.csv import csv_records, read_country_codes_csv, read_csv
from teamlens.sources.store import TableStore

# Made-up countries for the test, with the features of a real lookup: a misspelt
# header, zero padding, non-ASCII text, an apostrophe, a quoted comma, quoted and
# unquoted empty fields, the code NA, and the text null in a text and a number column.
CSV = (
    "name,alpha_two,alpha_three,country_code,iso,region,sub_region,intermediate_region,"
    "region_code,sub_region-code,intermediate_region_code\n"
    "Østerhavn,QA,QAA,901,test:QA,Northland,Upper Northland,,950,954,\n"
    "Port d'Été,QB,QBB,902,test:QB,Southland,Lower Southland,West Bay,002,902,011\n"
    '"Three Isles, Reef and Shoal",QC,QCC,903,test:QC,Westland,"","",019,919,null\n'
    "Nadiria,NA,QDD,904,test:NA,Southland,null,South Bay,002,902,018\n"
)


def write(text):
    path = tempfile.mkdtemp(prefix="teamlens-csv-") + "/codes.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_country_codes_csv(spark):
    rows = {r["alpha_three"]: r for r in read_country_codes_csv(spark, write(CSV)).collect()}
    assert len(rows) == 4
    assert rows["QAA"]["name"] == "Østerhavn" and rows["QAA"]["intermediate_region"] is None
    assert rows["QAA"]["intermediate_region_code"] is None and rows["QAA"]["sub_region_code"] == 954
    assert rows["QBB"]["name"] == "Port d'Été" and rows["QBB"]["region_code"] == 2
    assert rows["QCC"]["name"] == "Three Isles, Reef and Shoal"
    assert rows["QCC"]["sub_region"] is None and rows["QCC"]["intermediate_region_code"] is None
    assert rows["QDD"]["alpha_two"] == "NA" and rows["QDD"]["sub_region"] is None


def test_quoted_line_breaks_across_splits(spark):
    """Records with line breaks, quotes and white space, also where a split of the file cuts them."""
    rows, text = [], "k,note,at\r\n"
    for i in range(400):
        note = ["plain", ' outer space ', 'two\nlines', 'a ""quoted"" word\n\n"" three, lines\r\n', "null", "", "\u200bhidden", 'one "" mark'][i % 8]
        quoted = i % 8 not in (0, 1, 4, 6)
        text += f'{i},{chr(34) * quoted}{note}{chr(34) * quoted},2024-01-01 00:00:00.{i:06d}\r\n'
        rows.append((i, note.replace('""', '"') if note not in ("", "null") else None, i))
    path = write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert csv_records(spark, path).count() == 400
        got = read_csv(spark, path, T.StructType.fromDDL("k int, note string, at timestamp")).selectExpr("k", "note", "unix_micros(at) - 1704067200000000").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(map(tuple, got)) == rows


def test_types_are_inferred_without_a_schema(spark):
    read = read_csv(spark, write('a-b,c\n1,"x\ny"\n2,z\n'))
    assert read.dtypes == [("a-b", "int"), ("c", "string")] and sorted(map(tuple, read.collect())) == [(1, "x\ny"), (2, "z")]


def test_unclosed_quote_fails(spark):
    with pytest.raises(Exception, match="never closed"):
        read_country_codes_csv(spark, write(CSV + 'Bad,"XX,XXX\n')).collect()


@pytest.mark.parametrize("line", ["Bad,XX,XXX,1,iso,r,s,i,1,2,3,4\n", "Bad,XX,XXX,1,iso\n", "Bad,XX,XXX,notanumber,i,r,s,ir,1,2,3\n"])
def test_malformed_csv_line_fails(spark, line):
    with pytest.raises(Exception):
        read_country_codes_csv(spark, write(CSV + line)).count()


def test_store_replaces_atomically(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="teamlens-store-"))
    assert not store.exists("t")
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    store.write("t", spark.createDataFrame([(1, "c")], "k int, v string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "c")]
    assert len(store.versions("t")) == 2
    rows = spark.createDataFrame([(1, "d"), (3, "e")], "k int, v string")
    store.write("t", rows, tag="batch-7")
    assert store.has_tag("t", "batch-7")
    assert not store.has_tag("t", "batch-8") and not store.has_tag("t", "7")


def test_views_follow_the_table_and_old_versions_can_be_emptied(spark):
    from teamlens.sources.views import publish_stored

    store = TableStore(spark, tempfile.mkdtemp(prefix="teamlens-store-"))
    first = store.write("followed", spark.range(3))
    publish_stored(store, "followed")
    publish_stored(store, "followed", lasting=True)
    store.write("followed", spark.range(5))
    assert spark.table("followed").count() == 5
    assert spark.newSession().table("followed").count() == 5
    assert store.empty_superseded("followed") == 1 and store.empty_superseded("followed") == 0
    assert store.read("followed", first).count() == 0 and spark.table("followed").count() == 5
