import datetime as dt
from decimal import Decimal

from salesmart.sources import schemas, writers


def test_reject_file_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up reject rows with commas, quotes, spaces, empty strings and line breaks.
    rows = [
        (dt.datetime(2012, 1, 2), 700, 20000, ' SO1,"x"', 1, Decimal("1.5000"), 1, 3),
        (dt.datetime(2013, 5, 6), None, 20001, "", 40000, None, 1, 3),
        (None, 701, None, None, None, Decimal("0.0000"), 1, 3),
        (dt.datetime(2014, 7, 8), 702, 20002, "so2  \nnext", -5, Decimal("12345.6789"), 1, 3),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMER_REJECTS)
    path = f"{scratch}/rejects"
    writers.write_rejects(df, path, schemas.CUSTOMER_REJECTS)
    back = writers.read_rejects(spark, path, schemas.CUSTOMER_REJECTS).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    text = "".join(open(p, encoding="utf-8").read() for p in __import__("glob").glob(f"{path}/part-*"))
    assert "order_date" not in text
