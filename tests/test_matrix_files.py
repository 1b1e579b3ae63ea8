"""Matrix files round-trip exactly through their header-row text form."""

import glob

from shelfcast.plans.export import MATRIX_TYPES, read_matrix, write_matrix
from shelfcast.session import work_dir


def test_matrix_file_round_trip(spark):
    rows = [(3, 1, 2) + tuple(float(i) / 7 for i in range(23)) + (2015, 0, 5)]
    cols = (["date_block_num", "shop_id", "item_id"]
            + [c for c in MATRIX_TYPES if c not in ("date_block_num", "shop_id", "item_id",
                                                    "year", "month", "item_cnt_month")]
            + ["year", "month", "item_cnt_month"])
    df = spark.createDataFrame(rows, cols)
    stored = write_matrix(df, "round_trip_matrix", MATRIX_TYPES)
    folders = [p for p in glob.glob(work_dir(spark).removeprefix("file:") + "/round_trip_matrix_csv-*")]
    assert folders
    back = read_matrix(spark, max(folders, key=lambda p: __import__("os").path.getmtime(p)),
                       MATRIX_TYPES)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    assert list(stored.columns) == list(MATRIX_TYPES)
