"""Build a tiny published warehouse from hand-written rows."""

import datetime as dt

from salesmart.plans import calendar
from salesmart.sources import schemas, writers
from salesmart.sources.warehouse import Warehouse

CREATED = dt.datetime(2011, 1, 1)


# The default dimension rows are made up for the tests.
def build(spark, root, fact_rows, customers=((1, 100, "Ann Example"),), products=((1, 200, "Widget", "Parts"),)):
    wh = Warehouse(spark, root)
    tables = {}
    frames = {
        "dim_date": calendar.build_dim_date(spark),
        "dim_customer": spark.createDataFrame(
            [(k, i, n, None, None, None, CREATED) for k, i, n in customers], schemas.DIM_CUSTOMER
        ),
        "dim_product": spark.createDataFrame(
            [(k, i, n, None, c, CREATED) for k, i, n, c in products], schemas.DIM_PRODUCT
        ),
        "fact_sales": spark.createDataFrame(fact_rows, schemas.FACT_SALES),
    }
    for name, df in frames.items():
        rel, path = wh.new_location(name, "seed")
        writers.write_table(df, path)
        tables[name] = rel
    wh.commit(wh.manifest(), tables=tables, stage=None, log_entry={"event": "seeded"})
    return wh
