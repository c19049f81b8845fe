"""Sources read with declared schemas from Parquet, CSV and JDBC."""

import datetime as dt
from decimal import Decimal

from salesmart.sources import readers, schemas

# Made-up customers for the test.
ROWS = [
    (20000, "Ann Example", "ann@example.test", "Springfield", "Utopia", dt.datetime(2012, 6, 17, 11, 58, 11)),
    (20001, None, None, None, None, dt.datetime(2013, 1, 2, 3, 4, 5)),
]


def test_parquet_source_keeps_declared_types(spark, data_root):
    df = readers.order_lines(spark, f"{data_root}/sf0.001")
    assert df.schema == schemas.ORDER_LINES
    assert df.select("unit_price").first()[0].__class__ is Decimal


def test_csv_source_with_declared_schema(spark, scratch):
    path = f"{scratch}/customers"
    spark.createDataFrame(ROWS, schemas.SOURCE_CUSTOMERS).write.option("header", "true").csv(path)
    df = readers.read_source(spark, path, schemas.SOURCE_CUSTOMERS, fmt="csv", options={"header": "true"})
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(ROWS, key=repr)


def test_jdbc_source_from_an_embedded_database(spark):
    # An in-process, in-memory Derby database: no server or port is involved.
    url = "jdbc:derby:memory:salesmart_sources;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    spark.createDataFrame(ROWS, schemas.SOURCE_CUSTOMERS).write.jdbc(url, "source_customers", mode="overwrite", properties=props)
    df = readers.read_source(spark, "source_customers", schemas.SOURCE_CUSTOMERS, fmt="jdbc", options={"url": url, **props})
    assert df.schema == schemas.SOURCE_CUSTOMERS
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(ROWS, key=repr)
