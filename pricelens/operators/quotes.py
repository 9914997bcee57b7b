"""Row-level quote operators: deduplication, stock and neighbours in time order.

Skew.  One item can hold a large share of all quotes, even of one snapshot, so no
operator here puts a whole ``(market, period, item_key)`` group or a whole snapshot of
an item into one task.  Ordered work is done in two levels instead:

* rows are clustered by *piece*: the rows of an item in one snapshot whose ``row_seq``
  lies in the same range of ``PIECE_ROWS`` numbers, so a piece never holds more rows;
* each piece is summarised to one row (first and last value in ``row_seq`` order), and
  the summaries are ordered per ``(market, period, item_key)``.

Aggregates over ``(market, period, item_key)`` then use Spark's partial
aggregation, which combines a hot key on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelens import schemas

DAY_GROUP = ["market", "period", "item_key"]
PIECE = [*DAY_GROUP, "price_timestamp", "_piece"]
PIECE_ROWS = 100_000
COPY_KEY = ["market", "price_timestamp", "row_seq"]
TASK_ROWS = 250_000


def dealt_by(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """The rows hash-clustered by ``keys`` in tasks of about ``TASK_ROWS`` rows, however many there are.

    Quotes shrink so much in a shuffle that partitions sized by their bytes can hold millions of rows,
    which take ten times the memory once they are sorted or hashed.
    """
    tasks = -(-quotes.count() // TASK_ROWS)
    return quotes.repartition(max(tasks, quotes.sparkSession.sparkContext.defaultParallelism), *keys)


def distinct_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(market, price_timestamp, row_seq)``; such rows are copies of one load.

    Only the named ``columns`` are kept besides these three, or all if none is named.  Links and item keys
    make up most of a row, so a report that names what it reads shuffles and holds far less.

    Copies agree in every column, so removing equal rows removes exactly them; with every
    column a grouping key the planner uses a hash aggregate (a subset key would need a
    per-row ``first`` of the string columns, which falls back to a sort aggregate).

    The rows are shuffled first.  Few are copies, so combining them where they are read would
    shuffle as much and hold all rows of a file split in memory; after the shuffle a task
    holds no more than its share.
    """
    rows = quotes.select(*COPY_KEY, *[c for c in columns if c not in COPY_KEY]) if columns else quotes
    return dealt_by(rows, COPY_KEY).distinct()


def by_piece(quotes: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Distinct quote rows with the number ``_piece`` of their ``row_seq`` range, hash-clustered by piece.

    Copies of a row share its piece and stand next to each other once the piece is sorted, so
    they are removed there; the windows and aggregates within a piece reuse its clustering and
    order.  The quotes are shuffled once and no task holds more than its sorted rows.
    The key columns are never null in the quote table; stating it keeps every branch
    built on these rows identical, so the planner reuses one shuffle for all.
    """
    keyed = quotes.where(F.col("market").isNotNull() & F.col("period").isNotNull()
                         & F.col("item_key").isNotNull() & F.col("price_timestamp").isNotNull())
    piece = F.coalesce(F.floor(F.col("row_seq") / piece_rows), F.lit(-1))
    rest = [c for c in quotes.columns if c not in PIECE and c != "row_seq"]
    row = F.struct("row_seq", *rest)
    before = F.lag(row).over(Window.partitionBy(*PIECE).orderBy("row_seq", *rest))
    return (dealt_by(keyed.withColumn("_piece", piece), PIECE)
            .withColumn("_copy", before.eqNullSafe(row)).where(~F.col("_copy")).drop("_copy"))


def _in_piece() -> WindowSpec:
    return Window.partitionBy(*PIECE).orderBy("row_seq")


def _across_pieces() -> WindowSpec:
    return Window.partitionBy(*DAY_GROUP).orderBy("price_timestamp", "_piece")


def _counted(counted_markets) -> Column:
    return F.col("market").isin(list(counted_markets))


def with_end_stock(pieces: DataFrame, counted_markets=schemas.COUNTED_STOCK_MARKETS) -> DataFrame:
    """Turn the reported stock at both ends of each piece into the item's stock.

    In counted markets that is the number of the item's listings in the snapshot
    (``_listings``), summed here over the snapshot's pieces.
    """
    same_snapshot = (Window.partitionBy(*DAY_GROUP).orderBy("price_timestamp")
                     .rangeBetween(Window.currentRow, Window.currentRow))
    counted = _counted(counted_markets)
    return (pieces.withColumn("_listings", F.sum("_rows").over(same_snapshot).cast("int"))
            .withColumn("_first", F.when(counted, F.col("_listings")).otherwise(F.col("_first")))
            .withColumn("_last", F.when(counted, F.col("_listings")).otherwise(F.col("_last"))))


def clamp_at_zero(c: Column) -> Column:
    """Negative becomes 0, null stays null."""
    return F.when(c < 0, F.lit(0)).otherwise(c)


def stock_changes(quotes: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Every distinct quote row with its stock, the next row's stock that day (0 after the
    last row), the change and the clamped fall ``sold``."""
    rows = (by_piece(quotes.select(*DAY_GROUP, "price_timestamp", "row_seq", "market_cup"), piece_rows)
            .withColumn("_in_next", F.lead("market_cup").over(_in_piece()))
            .withColumn("_has_next", F.lead("row_seq").over(_in_piece()).isNotNull()))
    ends = with_end_stock(rows.groupBy(*PIECE).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("market_cup", "row_seq").alias("_first"), F.max_by("market_cup", "row_seq").alias("_last")))
    later = F.lead("price_timestamp").over(_across_pieces()).isNotNull()
    ends = ends.select(*PIECE, "_listings", F.when(later, F.lead("_first").over(_across_pieces()))
                       .otherwise(F.lit(0)).alias("_after"))
    counted = _counted(schemas.COUNTED_STOCK_MARKETS)
    stock = F.when(counted, F.col("_listings")).otherwise(F.col("market_cup"))
    in_next = F.when(counted, F.col("_listings")).otherwise(F.col("_in_next"))
    change = F.col("stock").cast("bigint") - F.col("next_stock").cast("bigint")
    return (rows.join(ends, PIECE, "inner")
            .withColumn("stock", stock.cast("int"))
            .withColumn("next_stock", F.when(F.col("_has_next"), in_next).otherwise(F.col("_after")).cast("int"))
            .withColumn("change", change)
            .withColumn("sold", clamp_at_zero(F.col("change")).cast("bigint"))
            .select("market", "period", "item_key", "price_timestamp", "row_seq",
                    "stock", "next_stock", "change", "sold"))


def snapshot_summaries(quotes: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per piece of a snapshot with everything the daily metrics need from its rows.

    Rows are ordered by ``row_seq``; the falls in reported stock between them are summed
    here (``_inner_sum`` over ``_inner_terms`` non-null terms), and the reported stock at
    both ends is kept for the comparison with the neighbouring pieces.  Price sums and the
    count, mean and sum of squared deviations of ln(price) let the day-level aggregate
    combine pieces exactly (Chan et al.'s pairwise variance update).  A summary depends on
    the rows of its own snapshot alone, so it can be stored and used again.
    """
    has_next = F.lead("row_seq").over(_in_piece()).isNotNull()
    inner = F.when(has_next, clamp_at_zero(F.col("market_cup").cast("bigint")
                                           - F.lead("market_cup").over(_in_piece()).cast("bigint")))
    log_price = F.when(F.col("price") > 0, F.ln(F.col("price").cast("double")))
    read = quotes.select(*DAY_GROUP, "price_timestamp", "row_seq", "price", "market_cup")
    rows = by_piece(read, piece_rows).withColumn("_inner", inner).withColumn("_lp", log_price)
    return rows.groupBy(*PIECE).agg(
        F.sum("price").alias("_sum_price"), F.count("price").alias("_n_price"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("_lp").alias("_n_lp"), F.avg("_lp").alias("_mean_lp"),
        (F.var_pop("_lp") * F.count("_lp")).alias("_m2_lp"),
        F.sum("_inner").alias("_inner_sum"), F.count("_inner").alias("_inner_terms"),
        F.min_by("market_cup", "row_seq").alias("_first"), F.max_by("market_cup", "row_seq").alias("_last"))


def with_crossing_terms(summaries: DataFrame, include_closing_stock: bool = True,
                        counted_markets=schemas.COUNTED_STOCK_MARKETS) -> DataFrame:
    """Add ``_cross``: the fall from a piece's last stock to the next piece's first stock
    that day (to 0 after the day's last piece when the closing stock counts as sold), and
    ``_dev``: the piece's squared deviations of ln(price) around the day's mean."""
    counted = _counted(counted_markets)
    # Counted stock is the same in every row of a snapshot, so nothing falls within it.
    pieces = (with_end_stock(summaries, counted_markets)
              .withColumn("_inner_sum", F.when(counted, F.lit(0)).otherwise(F.col("_inner_sum")))
              .withColumn("_inner_terms", F.when(counted, F.col("_rows") - 1).otherwise(F.col("_inner_terms"))))
    has_next = F.lead("price_timestamp").over(_across_pieces()).isNotNull()
    to_next = clamp_at_zero(F.col("_last").cast("bigint") - F.lead("_first").over(_across_pieces()).cast("bigint"))
    closing = clamp_at_zero(F.col("_last").cast("bigint")) if include_closing_stock else F.lit(None)
    day = Window.partitionBy(*DAY_GROUP)
    day_mean = F.sum(F.col("_n_lp") * F.col("_mean_lp")).over(day) / F.sum("_n_lp").over(day)
    return (pieces.withColumn("_cross", F.when(has_next, to_next).otherwise(closing))
            .withColumn("_dev", F.col("_m2_lp") + F.col("_n_lp") * F.pow(F.col("_mean_lp") - day_mean, 2)))


def units_from_snapshots() -> Column:
    """Sum of the non-null stock falls of a day's snapshots; null when there is none."""
    terms = F.sum("_inner_terms") + F.count("_cross")
    total = F.sum(F.coalesce(F.col("_inner_sum"), F.lit(0))) + F.sum(F.coalesce(F.col("_cross"), F.lit(0)))
    return F.when(terms > 0, total).cast("bigint")


def units_sold(quotes: DataFrame, include_closing_stock: bool = True, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Units sold per item, market and day: the sum of falls in stock between consecutive rows.

    With ``include_closing_stock`` the last row is compared with 0, so the closing stock counts
    as sold (10, 7, 9, 4 gives 12); without it only falls between rows count (gives 8).
    A null stock voids both adjacent terms; all-null gives null.
    """
    pieces = with_crossing_terms(snapshot_summaries(quotes, piece_rows), include_closing_stock)
    return (pieces.groupBy(*DAY_GROUP)
            .agg(units_from_snapshots().alias("units_sold"),
                 F.max_by("_last", F.struct("price_timestamp", "_piece")).cast("int").alias("closing_stock")))


def snapshot_listing_counts(quotes: DataFrame) -> DataFrame:
    """Listings of each item key in every snapshot."""
    return (distinct_quotes(quotes, "period", "item_key")
            .groupBy("market", "price_timestamp", "item_key")
            .agg(F.first("period").alias("period"), F.count(F.lit(1)).alias("listings"))
            .select("market", "price_timestamp", "item_key", "period", "listings"))


def snapshot_price_range(quotes: DataFrame) -> DataFrame:
    """Lowest and highest non-null price of each item key in every snapshot."""
    return (distinct_quotes(quotes, "item_key", "price")
            .groupBy("market", "price_timestamp", "item_key")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def log_returns(quotes: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Log price and the change from the previous positive-price row of the same item, market
    and day; null for the group's first row."""
    read = quotes.where(F.col("price") > 0).select(*DAY_GROUP, "price_timestamp", "row_seq", "price")
    rows = (by_piece(read, piece_rows)
            .withColumn("log_price", F.ln(F.col("price").cast("double")))
            .withColumn("_in_prev", F.lag("log_price").over(_in_piece())))
    ends = rows.groupBy(*PIECE).agg(F.max_by("log_price", "row_seq").alias("_last"))
    ends = ends.select(*PIECE, F.lag("_last").over(_across_pieces()).alias("_before"))
    # Log prices are never null here, so only the first row of a piece has none before it.
    previous = F.coalesce(F.col("_in_prev"), F.col("_before"))
    return rows.join(ends, PIECE, "inner").select(
        "market", "period", "item_key", "price_timestamp", "row_seq", "log_price",
        (F.col("log_price") - previous).alias("log_return"))
