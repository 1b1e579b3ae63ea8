"""Header-row text files keep values intact whatever the column order."""

import glob
import tempfile

from shelfcast.sources.text import read_inferred_csv, read_typed_csv, write_csv


def test_typed_read_binds_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = f"{folder}/items.csv"
    # Made-up catalog rows: columns reordered, a name with a comma, doubled
    # quotes and non-Latin letters.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('item_category_id,item_name,item_id\n')
        fh.write('7,"Коробка ""Люкс"", большая",10\n')
        fh.write('3,plain name,11\n')
    df = read_typed_csv(spark, path, {"item_id": "bigint", "item_name": "string",
                                      "item_category_id": "bigint"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(10, 'Коробка "Люкс", большая', 7), (11, "plain name", 3)]


def test_round_trip_with_inferred_types(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1, 2.0, "a,b"), (2, 2.5, 'say "hi"')], "k int, v double, s string")
    write_csv(df, f"{folder}/out")
    back = read_inferred_csv(spark, f"{folder}/out")
    assert sorted(tuple(r) for r in back.select("k", "v", "s").collect()) == [
        (1, 2.0, "a,b"), (2, 2.5, 'say "hi"')]


def test_written_files_are_compressed_and_bounded(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    write_csv(spark.range(1_000_001).coalesce(1), f"{folder}/long")
    files = glob.glob(f"{folder}/long/part-*")
    assert len(files) == 2 and all(f.endswith(".csv.gz") for f in files)
    assert read_typed_csv(spark, f"{folder}/long", {"id": "bigint"}).distinct().count() == 1_000_001
