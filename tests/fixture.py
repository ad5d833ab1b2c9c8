"""Twelve hand-written subscriptions (made up for the tests) covering the
edge cases: a stop on day 0, a stop on an as-of cutoff, anniversary stops,
both markers of an active subscription, a stratum without tenure 0, a hazard
of 1, a stratum without a revenue rate, an early start and a negative tenure.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources import SUBSCRIPTION_SCHEMA

D = dt.date
RUN = dt.datetime(2006, 12, 28, 22, 0)

# customer_id, start_date, stop_date, stop_type, market, channel, monthly_fee, tenure
ROWS = [
    (1, D(2004, 3, 1), D(2004, 3, 1), "V", "North", "Dealer", 30.0, 0),
    (2, D(2004, 9, 22), D(2004, 12, 31), "I", "North", "Dealer", 40.0, 100),
    (3, D(2005, 2, 15), D(2006, 2, 15), "V", "North", "Dealer", 50.0, 365),
    (4, D(2005, 12, 28), None, None, "North", "Dealer", 60.0, 365),
    (5, D(2006, 9, 19), None, "", "North", "Dealer", 38.0, 100),
    (6, D(2004, 6, 1), None, None, "North", "Dealer", 45.0, 940),
    (7, D(2006, 3, 1), D(2006, 4, 20), "M", "South", "Mail", 76.0, 50),
    (8, D(2005, 12, 28), D(2006, 7, 16), "V", "South", "Mail", 55.0, 200),
    (9, D(2004, 11, 1), D(2005, 12, 6), "V", "South", "Mail", 35.0, 400),
    (10, D(2005, 2, 15), None, None, "East", "Store", 25.0, 681),
    (11, D(2003, 5, 1), D(2004, 2, 1), "V", "North", "Dealer", 30.0, 276),
    (12, D(2006, 5, 10), D(2006, 5, 5), "V", "North", "Dealer", 90.0, -5),
]


def extract(spark: SparkSession, rows=ROWS) -> DataFrame:
    full = [(cid, 100 + cid, start, stop, st, m, ch, fee, ten, "Plan", RUN) for cid, start, stop, st, m, ch, fee, ten in rows]
    return spark.createDataFrame(full, SUBSCRIPTION_SCHEMA)
