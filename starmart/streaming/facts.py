"""Streaming jobs that keep facts and a dimension current as rows arrive.

All read their stream as Parquet files, append what each micro-batch changed
to a Parquet folder (see ``batches``) from ``foreachBatch`` and keep progress in
a checkpoint folder, so a restart resumes without losing or double-counting
rows.  After the whole stream is consumed each output equals the batch load.

- Sales and shipments facts: order lines are de-duplicated by Spark's streaming state,
  joined to the static headers and dimensions, and summed per cell in
  update mode; every micro-batch writes the cells whose totals changed.
- Inspections fact: the averages depend on per-proceeding totals, which a
  later violation row can change, so each micro-batch recomputes only the
  cells it touched, from the violation rows seen so far in those cells'
  months (the seen rows are stored partitioned by proceeding month).
- Retail fact: headers and lines arrive as two streams; each micro-batch joins
  its rows to the stored ones and recomputes the cells it touched.
- Customer dimension: each micro-batch upserts its customers into the
  dimension as it stands after the previous batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import DEFAULT_LOAD_TIME
from starmart.functions.dates import date_key
from starmart.functions.numbers import money
from starmart.functions.text import full_name, ts_literal
from starmart.operators.checks import LoadRejected, conflicting_keys
from starmart.operators.keys import assign_keys, max_key
from starmart.operators.loader import LoadContext, TableSpec
from starmart.plans import inspections, retail, sales, shipments
from starmart.sources.locations import job_root
from starmart.sources.reader import Sources, read_sources
from starmart.sources.schemas import SOURCE_DDL
from starmart.sources.warehouse import utc_now
from starmart.streaming.batches import append_batch, newest_rows, read_batches, stream_source


def _read(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The state of a table that a stream keeps current."""
    return newest_rows(read_batches(spark, path, spec.ddl), spec.keys)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ sales


def _stream_cells(
    ctx: LoadContext,
    spec: TableSpec,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool,
):
    """Start summing a stream of order lines per cell of the fact ``spec``.

    ``orders`` and ``products`` hold the counted orders and products with the
    dimension keys they give a line.
    """
    counted = (
        lines.dropDuplicates(["order_id", "line_no"])
        .select("order_id", "product_id", "quantity", "line_total")
        .join(orders, "order_id")
        .join(products, "product_id")
    )
    cells = counted.groupBy(*spec.keys).agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("line_total").alias("_amount"),
    )
    stamp = ts_literal(ctx.load_time)

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*spec.keys, "total_quantity", money("_amount").alias("total_amount"), stamp.alias("load_time"))
        append_batch(out, out_path, batch_id)

    writer = cells.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        _run(q)
    return q


def stream_sales_fact(
    ctx: LoadContext,
    src: Sources,
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the streaming sales fact over a stream of order lines.

    The dimensions must already be committed in ``ctx``.  Returns the
    started query (already finished when ``available_now``).
    """
    h = src["order_headers"].where(F.col("order_date").isNotNull()).select("order_id", "territory_id", "order_date")
    terr = ctx.lookup(sales.DIM_TERRITORY, ["territory_id", "territory_key"])
    days = ctx.lookup(sales.DIM_DATE, ["date_key"])
    orders = h.join(terr, "territory_id").withColumn("date_key", date_key("order_date")).join(days, "date_key", "left_semi")
    return _stream_cells(
        ctx, sales.FACT_SALES, lines, orders.select("order_id", "territory_key", "date_key"),
        ctx.lookup(sales.DIM_PRODUCT, ["product_id", "product_key"]), out_path, checkpoint, available_now,
    )


def read_sales_fact(spark: SparkSession, out_path: str) -> DataFrame:
    return _read(spark, out_path, sales.FACT_SALES)


def streaming_sales_fact(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the order lines of a source folder into the sales fact."""
    root = job_root(spark, "streaming_sales_fact")
    ctx = LoadContext(spark, root, DEFAULT_LOAD_TIME)
    src = read_sources(spark, folder)
    sales.load_dim_product(ctx, src)
    sales.load_dim_territory(ctx, src)
    sales.load_dim_date(ctx, src)
    lines = stream_source(spark, folder, "order_lines", SOURCE_DDL["order_lines"], files_per_batch)
    stream_sales_fact(ctx, src, lines, f"{root}/fact_sales_stream", f"{root}/_checkpoints/fact_sales")
    return read_sales_fact(spark, f"{root}/fact_sales_stream")


# -------------------------------------------------------------- shipments


def stream_shipments_fact(
    ctx: LoadContext,
    src: Sources,
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the streaming shipments fact over a stream of order lines.

    The dimensions must already be committed in ``ctx``, the shared territory
    dimension included.
    """
    terr = ctx.lookup(shipments.DIM_TERRITORY, ["territory_id", "territory_key"])
    method = ctx.lookup(shipments.DIM_SHIP_METHOD, ["ship_method_id", "ship_method_key"])
    model = ctx.lookup(shipments.DIM_PRODUCT_MODEL, [F.col("product_model_id").alias("model_id"), "product_model_key"])
    days = ctx.lookup(shipments.DIM_SHIP_DATE, [F.col("date_key").alias("ship_date_key")])
    orders = (
        shipments.shipped(src, src["order_headers"].select("order_id", "customer_id", "ship_method_id", "ship_date"))
        .join(terr, "territory_id")
        .join(method, "ship_method_id")
        .withColumn("ship_date_key", date_key("ship_date"))
        .join(days, "ship_date_key", "left_semi")
        .select("order_id", "territory_key", "ship_method_key", "ship_date_key")
    )
    products = src["products"].select("product_id", "model_id").join(model, "model_id").drop("model_id")
    return _stream_cells(ctx, shipments.FACT_SHIPMENTS, lines, orders, products, out_path, checkpoint, available_now)


def read_shipments_fact(spark: SparkSession, out_path: str) -> DataFrame:
    return _read(spark, out_path, shipments.FACT_SHIPMENTS)


def streaming_shipments_fact(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the order lines of a source folder into the shipments fact."""
    root = job_root(spark, "streaming_shipments_fact")
    ctx = LoadContext(spark, root, DEFAULT_LOAD_TIME)
    src = read_sources(spark, folder)
    sales.load_dim_territory(ctx, src)
    shipments.load_dim_ship_method(ctx, src)
    shipments.load_dim_product_model(ctx, src)
    shipments.load_dim_ship_date(ctx, src)
    lines = stream_source(spark, folder, "order_lines", SOURCE_DDL["order_lines"], files_per_batch)
    stream_shipments_fact(ctx, src, lines, f"{root}/fact_shipments_stream", f"{root}/_checkpoints/fact_shipments")
    return read_shipments_fact(spark, f"{root}/fact_shipments_stream")


# ------------------------------------------------------------ inspections


def stream_inspections_fact(
    ctx: LoadContext,
    src: Sources,
    violations: DataFrame,
    out_path: str,
    seen_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the streaming inspections fact over a stream of violation rows.

    Each micro-batch stores its new distinct rows, finds the cells whose
    proceedings they belong to, and recomputes those cells from the rows
    seen so far in the touched months; the dimension lookups are those
    committed in ``ctx``.
    """
    proceedings = src["proceedings"].select("proceeding_id", "polluter_id", "inspector_id", "proceeding_date")
    with_day = proceedings.withColumn("day", F.to_date("proceeding_date"))
    cell_cols = ["polluter_id", "inspector_id", "day"]
    cols = ["proceeding_id", "violation_id", "fine"]
    seen_ddl = SOURCE_DDL["proceeding_violations"] + ", month date"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Seen rows are stored by proceeding month, so recomputing a cell
        # reads only the months this batch touched.
        fresh = batch.select(*cols).join(
            with_day.select("proceeding_id", F.trunc("day", "MM").alias("month")), "proceeding_id", "left"
        )
        append_batch(fresh, seen_path, batch_id, "month")
        seen = read_batches(spark, seen_path, seen_ddl)
        touched = (
            seen.where(F.col("batch_id") == batch_id)
            .select("proceeding_id")
            .distinct()
            .join(with_day, "proceeding_id")
            .select(*cell_cols)
            .distinct()
        )
        months = touched.select(F.trunc("day", "MM").alias("month")).distinct()
        seen = seen.join(months, "month", "left_semi")
        in_cells = with_day.join(touched, cell_cols, "left_semi").select("proceeding_id")
        rows = seen.join(in_cells, "proceeding_id", "left_semi").select(*cols)
        cells = inspections.fact_cells(ctx, src.with_table("proceeding_violations", rows))
        append_batch(cells.withColumn("load_time", ts_literal(ctx.load_time)), out_path, batch_id)

    deduped = violations.dropDuplicates(["proceeding_id", "violation_id"])
    writer = deduped.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        _run(q)
    return q


def read_inspections_fact(spark: SparkSession, out_path: str) -> DataFrame:
    return _read(spark, out_path, inspections.FACT_REPORT)


def streaming_inspections_fact(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the violation rows of a source folder into the inspections fact."""
    root = job_root(spark, "streaming_inspections_fact")
    ctx = LoadContext(spark, root, DEFAULT_LOAD_TIME)
    src = read_sources(spark, folder)
    inspections.load_dim_polluter(ctx, src)
    inspections.load_dim_inspector(ctx, src)
    inspections.load_dim_date(ctx, src)
    stream = stream_source(
        spark, folder, "proceeding_violations", SOURCE_DDL["proceeding_violations"], files_per_batch
    )
    stream_inspections_fact(
        ctx, src, stream, f"{root}/fact_report_stream", f"{root}/violations_seen", f"{root}/_checkpoints/fact_report"
    )
    return read_inspections_fact(spark, f"{root}/fact_report_stream")


# ----------------------------------------------------------------- retail


def stream_retail_fact(
    ctx: LoadContext, headers: DataFrame, lines: DataFrame, out_path: str, seen_path: str, checkpoint: str, available_now: bool = True
):
    """Start the streaming retail fact over a stream of order headers and one of order lines.

    A header and its lines may come in any order and however late, so all rows
    that arrived are stored, not held in memory.  Each micro-batch joins its new
    rows to the stored ones.  Distinct orders and rounded means don't add up over
    batches: the joined lines are stored too, and the batch sums the cells that it
    touched from all their lines.
    """
    cust = ctx.lookup(retail.DIM_CUSTOMER, ["customer_id", "customer_key"])
    prod = ctx.lookup(retail.DIM_PRODUCT, ["product_id", "product_key"])
    sold = lines.select("order_id", "line_no", "product_id", "quantity", "unit_price", "discount", F.lit(False).alias("is_header"))
    placed = headers.select("order_id", "customer_id", "order_date", F.lit(True).alias("is_header"))
    both = sold.unionByName(placed, allowMissingColumns=True)
    arrived_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in both.schema.fields)
    columns = "order_id long, line_no int, product_key long, customer_key long, order_date timestamp_ntz, quantity int, unit_price decimal(19,4), discount decimal(4,2)"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The session of a stream plans joins without their measured sizes; this one does not.
        spark = ctx.spark
        append_batch(batch, f"{seen_path}/arrived", batch_id, "is_header")
        arrived = read_batches(spark, f"{seen_path}/arrived", arrived_ddl)
        new = F.col("batch_id") == batch_id

        def lines_of(which: Column) -> DataFrame:
            return arrived.where(~F.col("is_header") & which).select(*[c for c in sold.columns if c != "is_header"]).join(prod, "product_id")

        def headers_of(which: Column) -> DataFrame:
            return arrived.where(F.col("is_header") & which).select("order_id", "customer_id", "order_date").join(cust, "customer_id")

        joined = lines_of(new).join(headers_of(F.lit(True)), "order_id")
        if batch_id:
            joined = joined.unionByName(lines_of(~new).join(headers_of(new), "order_id"))
        append_batch(joined.select(*spark.createDataFrame([], columns).columns), f"{seen_path}/joined", batch_id)
        own = read_batches(spark, f"{seen_path}/joined", columns)
        if batch_id:
            touched = own.where(new).select("product_key", "customer_key").distinct()
            own = own.join(touched, ["product_key", "customer_key"], "left_semi")
        # A repeated line, or a batch that ran twice, has stored its lines twice.  Dealt by cell, they need no other shuffle.
        own = own.repartition("product_key", "customer_key").dropDuplicates(["product_key", "customer_key", "order_id", "line_no"])
        append_batch(retail.sum_cells(own).withColumn("load_time", ts_literal(ctx.load_time)), out_path, batch_id)

    writer = both.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        _run(q)
    return q


def read_retail_fact(spark: SparkSession, out_path: str) -> DataFrame:
    return _read(spark, out_path, retail.FACT_REPORTS)


def streaming_retail_fact(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the order headers and lines of a source folder into the retail fact."""
    root = job_root(spark, "streaming_retail_fact")
    ctx = LoadContext(spark, root, DEFAULT_LOAD_TIME)
    src = read_sources(spark, folder)
    retail.load_dim_product(ctx, src)
    retail.load_dim_customer(ctx, src)
    headers, lines = (stream_source(spark, folder, t, SOURCE_DDL[t], files_per_batch) for t in ("order_headers", "order_lines"))
    stream_retail_fact(ctx, headers, lines, f"{root}/fact_reports_stream", f"{root}/lines_seen", f"{root}/_checkpoints/fact_reports")
    return read_retail_fact(spark, f"{root}/fact_reports_stream")


# --------------------------------------------------------------- customers


def stream_customer_dimension(
    shoppers: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    clock=utc_now,
):
    """Start upserting the retail customer dimension from a shopper stream.

    Each micro-batch collapses exact repeats, refuses a customer_id carried
    by two different rows, and upserts into the dimension as it stood
    before the batch: matched rows take the new values and keep their key
    and first load time; new customers get keys above the largest so far
    and the batch's time.
    """
    spec = retail.DIM_CUSTOMER

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = batch.distinct()
        if conflicting_keys(raw, ["customer_id"]):
            raise LoadRejected("dim_customer: a customer_id carries two different rows")
        rows = raw.select("customer_id", full_name("first_name", "last_name").alias("full_name"), "phone", "email", "city")
        before = read_batches(spark, out_path, spec.ddl).where(F.col("batch_id") < batch_id)
        # Only the batch's own customers are grouped, however many the dimension has.
        own = before.join(rows.select("customer_id"), "customer_id", "left_semi")
        known = newest_rows(own, spec.keys).select("customer_id", "customer_key", "load_time")
        both, columns = rows.join(known, "customer_id", "left"), spark.createDataFrame([], spec.ddl).columns
        matched = both.where("customer_key is not null")
        fresh = both.where("customer_key is null").drop("customer_key").withColumn("load_time", ts_literal(clock()))
        fresh = assign_keys(fresh, "customer_key", ["customer_id"], start=max_key(before, "customer_key"))
        append_batch(matched.select(columns).unionByName(fresh.select(columns)), out_path, batch_id)

    writer = shoppers.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        _run(q)
    return q


def read_customer_dimension(spark: SparkSession, out_path: str) -> DataFrame:
    return _read(spark, out_path, retail.DIM_CUSTOMER)


def streaming_customer_dimension(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the shoppers of a source folder into the customer dimension."""
    root = job_root(spark, "streaming_customer_dimension")
    stream = stream_source(spark, folder, "shoppers", SOURCE_DDL["shoppers"], files_per_batch)
    stream_customer_dimension(stream, f"{root}/dim_customer_stream", f"{root}/_checkpoints/dim_customer")
    return read_customer_dimension(spark, f"{root}/dim_customer_stream")

