"""Declared schemas of every table the jobs read or write.

Nothing is inferred at read time: readers pass these schemas so that a
malformed file fails loudly instead of silently changing a column type.
"""

from pyspark.sql import types as T

MARKETS = ("csgomarket", "lisskins", "skinbaron", "tradeit")

# Markets that report no stock: their stock is the number of listings of an
# item in one snapshot.
COUNTED_STOCK_MARKETS = ("csgomarket",)

PRICE = T.DecimalType(18, 4)
DELTA = T.DecimalType(19, 4)
AVG_PRICE = T.DecimalType(18, 3)
RATE = T.DecimalType(18, 8)

QUOTES = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("price_timestamp", T.TimestampType()),
        T.StructField("item_key", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("url", T.StringType()),
        T.StructField("market_cup", T.IntegerType()),
    ]
)
QUOTE_COLUMNS = [f.name for f in QUOTES.fields]

CATALOG = T.StructType(
    [
        T.StructField("item_key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("quality", T.StringType()),
        T.StructField("stattrack", T.BooleanType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

PAIR_LOG = T.StructType(
    [
        T.StructField("price_timestamp", T.TimestampType()),
        T.StructField("item_key", T.StringType()),
        T.StructField("market_1", T.StringType()),
        T.StructField("price_1", PRICE),
        T.StructField("market_2", T.StringType()),
        T.StructField("price_2", PRICE),
        T.StructField("delta_price", DELTA),
        T.StructField("url_1", T.StringType()),
        T.StructField("url_2", T.StringType()),
    ]
)
PAIR_COLUMNS = [f.name for f in PAIR_LOG.fields]

# The stored pair log adds the day and the second market's snapshot time, so
# that a replayed round can be told apart from a new right-hand snapshot.
STORED_PAIR_COLUMNS = ["period", "price_timestamp", "price_timestamp_2"] + PAIR_COLUMNS[1:]

# The pair-log archive adds the day as its partition column.
ARCHIVED_PAIRS = T.StructType(PAIR_LOG.fields + [T.StructField("period", T.DateType())])

# The stored log also carries the second snapshot's time.
STORED_PAIRS = T.StructType(
    [T.StructField("period", T.DateType()), T.StructField("price_timestamp", T.TimestampType()),
     T.StructField("price_timestamp_2", T.TimestampType())] + PAIR_LOG.fields[1:])

RAW_PAGES = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("crawl_ts", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

RATE_PAGES = T.StructType(
    [
        T.StructField("crawl_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("crawl_ts", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate", RATE),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("crawl_ts", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("item_key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("quality", T.StringType()),
        T.StructField("stattrack", T.BooleanType()),
        T.StructField("price", PRICE),
        T.StructField("url", T.StringType()),
        T.StructField("market_cup", T.IntegerType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

REJECTS = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("crawl_ts", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECTS.fields]

# The stored reject table adds the crawl's day as a partition column.
STORED_REJECTS = T.StructType(REJECTS.fields + [T.StructField("period", T.DateType())])

HISTORY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("quality", T.StringType()),
        T.StructField("stattrack", T.BooleanType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("purchased_by_day", T.LongType()),
        T.StructField("avg_price", AVG_PRICE),
        T.StructField("period", T.DateType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("weapon_name", T.StringType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

TABLE_SCHEMAS = {
    "quotes": QUOTES,
    "catalog": CATALOG,
    "pair_log": PAIR_LOG,
    "raw_pages": RAW_PAGES,
    "rate_pages": RATE_PAGES,
}
