"""Hand-built cases on both sides of the business rules' thresholds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from handmade import bundle, frame
from shelfscope.operators import analytics, derive, merchandising, supply, views
from shelfscope.operators.policies import filter_rows_by_store, mask_pii
from shelfscope.plans import jobs
from shelfscope.sources.tables import read_raw

AS_OF = dt.date(2026, 6, 30)
TS = dt.datetime(2026, 6, 30, 10, 0, tzinfo=dt.timezone.utc)


def line(tid, day, store_id="S1", product="P1", qty=1, total="10.00", customer=None, **extra):
    d = AS_OF - dt.timedelta(days=day)
    row = {
        "transaction_id": tid, "sale_date": d, "sale_timestamp": dt.datetime(d.year, d.month, d.day, 12),
        "store_id": store_id, "product_id": product, "sku": "000001", "quantity": qty,
        "unit_price": Decimal(total), "total_amount": Decimal(total), "customer_id": customer,
    }
    row.update(extra)
    return row


def test_store_targets_by_floor_area(spark):
    stores = [
        {"store_id": f"S{a}", "store_name": "x", "region": "R", "square_footage": a}
        for a in (8000, 8001, 12000, 12001)
    ] + [{"store_id": "SN", "store_name": "x", "region": "R", "square_footage": None}]
    t = bundle(spark, AS_OF, stores=stores)
    got = {r.store_id: r.daily_sales_target for r in views.store_performance(t).collect()}
    assert got == {"S8000": 6000, "S8001": 10000, "S12000": 10000, "S12001": 15000, "SN": 6000}


def test_low_stock_between_reorder_and_safety(spark):
    inv = [{"inventory_date": AS_OF, "store_id": "S1", "product_id": "P1", "sku": "1", "ending_inventory": 15,
            "safety_stock": 20, "reorder_point": 10, "max_stock": 100, "days_on_hand": 5,
            "stockout_flag": False, "overstock_flag": False}]
    t = bundle(
        spark, AS_OF, inventory_raw=inv, stores=[{"store_id": "S1", "store_name": "a", "region": "R"}],
        products=[{"product_id": "P1", "sku": "1", "product_name": "p", "category_id": "C"}],
    )
    assert views.inventory_status(t).collect()[0].alert_type == "LOW_STOCK"
    assert views.inventory_alerts(t).count() == 0


def test_customer_segments_by_recency(spark):
    days = {"A": 30, "B": 31, "C": 61, "D": 91, "E": 181}
    sales = [line(f"T{c}", d, customer=c, total="1000.00") for c, d in days.items()]
    t = bundle(spark, AS_OF, sales_raw=sales, customers=[{"customer_id": c} for c in days])
    got = {r.customer_id: (r.customer_segment, r.annual_value) for r in views.customer_segments(t).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "A": "VIP_ACTIVE", "B": "HIGH_VALUE", "C": "NEW_CUSTOMER", "D": "DORMANT", "E": "AT_RISK",
    }
    assert all(v[1] is None for v in got.values())


def test_category_affinity_counts_line_pairs(spark):
    cats = [{"category_id": "A", "category_name": "A", "category_level": 2},
            {"category_id": "B", "category_name": "B", "category_level": 2}]
    prods = [{"product_id": "PA", "sku": "1", "product_name": "a", "category_id": "A"},
             {"product_id": "PB", "sku": "2", "product_name": "b", "category_id": "B"}]
    sales = [line("T1", 1, product="PA", total="10.00"), line("T1", 1, product="PA", total="20.00", qty=2),
             line("T1", 1, product="PB", total="5.00")]
    t = bundle(spark, AS_OF, categories=cats, products=prods, sales_raw=sales)
    r = merchandising.category_affinity(t, min_count=1).collect()[0]
    assert (r.category_a, r.category_b, r.pair_count, r.avg_combined_value) == ("A", "B", 2, 20.0)


def test_forecast_accuracy_example(spark):
    units = [10, 20, 10, 20, 10]
    monday = AS_OF - dt.timedelta(days=AS_OF.weekday())
    sales = [
        line(f"T{i}", (AS_OF - (monday - dt.timedelta(weeks=4 - i))).days, qty=u) for i, u in enumerate(units)
    ]
    r = supply.forecast_accuracy(bundle(spark, AS_OF, sales_raw=sales)).collect()[0]
    assert (r.periods, round(r.mape, 6), r.accuracy) == (4, 75.0, "Poor")


def test_supplier_score_example(spark):
    sup = [{"supplier_id": "U1", "supplier_name": "u", "lead_time_days": 18, "performance_rating": Decimal("4.00")}]
    prods = [{"product_id": "P1", "sku": "1", "product_name": "p", "category_id": "C", "supplier_id": "U1",
              "unit_cost": Decimal("5.00")}]
    inv = []
    for i in range(10):
        d = AS_OF - dt.timedelta(days=i)
        inv.append({"inventory_date": d, "store_id": "S1", "product_id": "P1", "sku": "1", "received_quantity": 5,
                    "ordered_date": d - dt.timedelta(days=10 if i < 9 else 30)})
    sales = [line(f"T{i}", 1, return_flag=(i < 6)) for i in range(100)]
    r = supply.supplier_scorecard(bundle(spark, AS_OF, suppliers=sup, products=prods, inventory_raw=inv, sales_raw=sales)).collect()[0]
    assert round(r.on_time_pct, 6) == 90.0 and round(r.returns_pct, 6) == 6.0
    assert round(r.score, 6) == 75.0 and r.status == "Approved"


def test_store_comparison_median_and_ranks(spark):
    stores = [{"store_id": f"S{i}", "store_name": "x", "region": "R", "square_footage": 5000} for i in range(4)]
    sales = [line(f"T{i}", 1, store_id=f"S{i}", total=v) for i, v in enumerate(["10.00", "20.00", "20.00", "40.00"])]
    rows = {r.store_id: r for r in views.store_comparison_metrics(bundle(spark, AS_OF, stores=stores, sales_raw=sales)).collect()}
    assert rows["S0"].region_median_sales == 20.0
    assert [rows[f"S{i}"].region_sales_rank for i in range(4)] == [4, 2, 2, 1]


def test_promotion_without_sales_is_poor(spark):
    promos = [{"promotion_id": "PR1", "promotion_name": "p", "start_date": AS_OF - dt.timedelta(days=10),
               "end_date": AS_OF + dt.timedelta(days=5), "target_revenue": Decimal("1000.00")}]
    r = views.promotional_performance(bundle(spark, AS_OF, promotions=promos)).collect()[0]
    assert (r.promotion_transactions, r.promotion_revenue, r.performance_rating, r.promotion_status) == (
        0, None, "POOR", "ACTIVE")


def test_price_sale_lines_example(spark):
    lines = frame(spark, "sales_transactions", [line("T1", 0, qty=2, promotion_id="PR1")])
    prods = frame(spark, "products", [{"product_id": "P1", "sku": "1", "product_name": "p", "category_id": "C",
                                       "retail_price": Decimal("49.99")}])
    promos = frame(spark, "promotions", [{"promotion_id": "PR1", "promotion_name": "p", "start_date": AS_OF,
                                          "end_date": AS_OF, "discount_percentage": Decimal("10.00")}])
    r = derive.price_sale_lines(lines, prods, promos).collect()[0]
    assert (r.subtotal, r.discount_amount, r.tax_amount, r.total_amount) == (
        Decimal("99.98"), Decimal("10.00"), Decimal("7.20"), Decimal("97.18"))


def test_markdown_immediate_clearance(spark):
    prods = [{"product_id": "P1", "sku": "1", "product_name": "p", "category_id": "C", "retail_price": Decimal("40.00"),
              "is_active": True}]
    sales = [line("T1", 120)]
    inv = [{"inventory_date": AS_OF, "store_id": "S1", "product_id": "P1", "sku": "1", "ending_inventory": 11,
            "days_on_hand": 10}]
    r = merchandising.markdown_candidates(bundle(spark, AS_OF, products=prods, sales_raw=sales, inventory_raw=inv)).collect()[0]
    assert (r.recommendation, r.suggested_price) == ("Immediate Clearance", 20.0)


def test_inventory_ledger_matches_a_loop(spark):
    # Hand-made movements; days 2 and 5 are missing and the stock would go negative on day 3.
    moves = {0: (5, 0, 3), 1: (0, 0, 4), 3: (0, 0, 9), 4: (10, 0, 2), 6: (0, 1, 1)}
    rows = []
    for day, (recv, tin, sold) in moves.items():
        rows.append({"inventory_date": AS_OF + dt.timedelta(days=day), "store_id": "S1", "product_id": "P1",
                     "sku": "1", "beginning_inventory": 4 if day == 0 else 999, "received_quantity": recv,
                     "transferred_in": tin, "sold_quantity": sold, "max_stock": 8})
    rows.append(dict(rows[0]))
    got = [r.ending_inventory for r in derive.inventory_ledger(frame(spark, "inventory_snapshots", rows)).orderBy("inventory_date").collect()]
    want, stock = [], 4
    for day in sorted(moves):
        recv, tin, sold = moves[day]
        stock = max(0, stock + recv + tin - sold)
        want.append(stock)
    assert got == want


def test_category_paths_with_cycle(spark):
    cats = frame(spark, "categories", [
        {"category_id": "R", "category_name": "Root"},
        {"category_id": "A", "category_name": "Mid", "parent_category_id": "R"},
        {"category_id": "B", "category_name": "Leaf", "parent_category_id": "A"},
        {"category_id": "X", "category_name": "x", "parent_category_id": "Y"},
        {"category_id": "Y", "category_name": "y", "parent_category_id": "X"},
        {"category_id": "Z", "category_name": "z", "parent_category_id": "X"},
        {"category_id": "O", "category_name": "orphan", "parent_category_id": "missing"},
    ])
    got = {r.category_id: (r.root_id, r.depth, r.path) for r in derive.category_tree_paths(cats).collect()}
    assert got["B"] == ("R", 3, "Root > Mid > Leaf")
    assert got["O"] == ("O", 1, "orphan")
    assert got["X"] == (None, None, None) and got["Z"] == (None, None, None)


def test_mask_and_row_filters(spark):
    # Made-up addresses for the test.
    cust = frame(spark, "customers", [{"customer_id": "C1", "email": " Ab@x.io"}, {"customer_id": "C2", "email": None}])
    assert {r.email for r in mask_pii(cust, ["analysts"]).collect()} == {" Ab***", None}
    assert {r.email for r in mask_pii(cust, ["others"]).collect()} == {"***"}
    sales = frame(spark, "sales_transactions", [line("T1", 0, store_id="S1"), line("T2", 0, store_id="S2")])
    access = frame(spark, "store_access", [{"user_name": "u", "store_id": "S1"}, {"user_name": "u", "store_id": "S1"}])
    assert filter_rows_by_store(sales, access, "u", ["store_managers", "executives"]).count() == 1
    assert filter_rows_by_store(sales, access, "u", ["executives"]).count() == 2
    assert filter_rows_by_store(sales, access, "u", []).count() == 0


def test_duplicates_count_once(spark):
    sales = [line("T1", 0, total="10.00"), line("T1", 0, total="10.00")]
    r = views.daily_store_summary(bundle(spark, AS_OF, sales_raw=sales)).collect()[0]
    assert (r.revenue, r.lines) == (Decimal("10.00"), 1)



def test_expand_product_variants_matches_brute_force(spark):
    # Made-up templates; odd rows: an empty colour list, a null size list, a gap in template ids.
    from pyspark.sql.types import (
        ArrayType, DateType, DecimalType, IntegerType, StringType, StructField, StructType,
    )

    schema = StructType([
        StructField("template_id", IntegerType()), StructField("product_name", StringType()),
        StructField("category_id", StringType()), StructField("supplier_id", StringType()),
        StructField("brand", StringType()), StructField("colors", ArrayType(StringType())),
        StructField("sizes", ArrayType(StringType())), StructField("unit_cost", DecimalType(10, 2)),
        StructField("retail_price", DecimalType(10, 2)), StructField("wholesale_price", DecimalType(10, 2)),
        StructField("launch_date", DateType()),
    ])
    one = Decimal("1.00")
    rows = [
        (7, "Shirt", "C1", "SU1", "Acme", ["Red", "Blue"], ["S", "M", "L"], one, one, one, dt.date(2026, 4, 2)),
        (2, "Mug", "C2", "SU2", "Cup", ["White"], ["One Size"], one, one, one, dt.date(2026, 12, 1)),
        (3, "Lamp", "C3", "SU1", "Glow", [], ["Small"], one, one, one, dt.date(2026, 7, 1)),
        (10, "Sock", "C1", "SU3", "Toe", ["Black", "Grey"], None, one, one, one, dt.date(2026, 10, 9)),
        (11, "Hat", "C1", "SU3", "Top", ["Green"], ["M", "L"], one, one, one, dt.date(2026, 1, 5)),
    ]
    got = derive.expand_product_variants(spark.createDataFrame(rows, schema).repartition(3))
    got = sorted((r.product_id, r.sku, r.product_name, r.season, r.template_id) for r in got.collect())

    def season(m):
        return "Spring" if m in (3, 4, 5) else "Summer" if m in (6, 7, 8) else "Fall" if m in (9, 10, 11) else "Winter"

    want, seq = [], 0
    for r in sorted(rows):
        for c in r[5] or []:
            for s in r[6] or []:
                want.append((f"P{seq + 1:07d}", f"{seq + 100000:06d}", f"{r[4]} {r[1]} {c} {s}", season(r[10].month), r[0]))
                seq += 1
    assert got == sorted(want) and len(want) == 9


def test_category_paths_deep_tree_matches_brute_force(spark):
    # A chain 37 levels deep with side branches and no cycle, so the rounds can stop early.
    rows = [{"category_id": "C0", "category_name": "n0"}]
    rows += [{"category_id": f"C{i}", "category_name": f"n{i}", "parent_category_id": f"C{i - 1}"} for i in range(1, 37)]
    rows += [{"category_id": f"B{i}", "category_name": f"b{i}", "parent_category_id": f"C{i * 3}"} for i in range(12)]
    parent = {r["category_id"]: r.get("parent_category_id") for r in rows}
    name = {r["category_id"]: r["category_name"] for r in rows}

    def walk(c):
        chain = [c]
        while parent[chain[-1]] is not None:
            chain.append(parent[chain[-1]])
        return chain[-1], len(chain), " > ".join(name[x] for x in reversed(chain))

    got = {r.category_id: (r.root_id, r.depth, r.path) for r in derive.category_tree_paths(frame(spark, "categories", rows)).collect()}
    assert got == {c: walk(c) for c in parent}


def test_customer_erasure_matches_brute_force(spark):
    # Made-up customers and sales lines; odd rows: an anonymous line, a repeated request,
    # a request for an unknown customer, and a customer with no sales.
    import hashlib

    from shelfscope.operators.analytics import PERSONAL_COLUMNS, erase_customers

    people = [
        {"customer_id": "C1", "first_name": "Ann", "email": "ann@example.test", "city": "Springfield"},
        {"customer_id": "C2", "first_name": "Bob", "email": "bob@example.test", "loyalty_tier": "Gold"},
        {"customer_id": "C3", "first_name": "Cy", "phone": "555-0100"},
    ]
    customers = frame(spark, "customers", people)
    sales = frame(spark, "sales_transactions", [
        line("T1", 1, customer="C1"), line("T2", 2, customer="C2"), line("T3", 3, customer=None),
        line("T4", 4, customer="C1", total="5.00"),
    ])
    requests = spark.createDataFrame([("C1",), ("C1",), ("C3",), ("C9",)], "customer_id string")
    cust, lines = erase_customers(customers, sales, requests, "salt")

    def pseudo(c):
        return "X" + hashlib.sha256(("salt" + c).encode()).hexdigest()[:24]

    erased = {"C1", "C3"}
    got = {r.customer_id: r for r in cust.collect()}
    assert set(got) == {pseudo("C1"), "C2", pseudo("C3")}
    for p in people:
        cid = p["customer_id"]
        r = got[pseudo(cid) if cid in erased else cid]
        assert r.erased == (cid in erased)
        for col in PERSONAL_COLUMNS:
            assert getattr(r, col) == (None if cid in erased else p.get(col))
    want_lines = sorted((tid, pseudo(c) if c in erased else c) for tid, c in [("T1", "C1"), ("T2", "C2"), ("T3", None), ("T4", "C1")])
    assert sorted((r.transaction_id, r.customer_id) for r in lines.collect()) == want_lines
    assert lines.count() == sales.count()


def test_json_source_uses_declared_schema(spark, tmp_path):
    # Made-up store records as JSON lines; a field the table does not declare is ignored.
    import json

    from shelfscope.sources.schemas import SCHEMAS
    from shelfscope.sources.tables import conform, read_source

    path = tmp_path / "stores.json"
    path.write_text("\n".join(json.dumps(r) for r in [
        {"store_id": "ST1", "store_name": "One", "region": "North", "square_footage": 12000, "extra": 1},
        {"store_id": "ST2", "store_name": "Two", "region": "South"},
    ]))
    df = read_source(spark, str(path), "json", "stores")
    assert df.schema == SCHEMAS["stores"]
    rows = {r.store_id: r for r in conform(df, "stores").collect()}
    assert rows["ST1"].square_footage == 12000 and rows["ST2"].square_footage is None


def test_sources_of_other_types_are_cast_and_bad_values_quarantined(spark, scratch):
    # Made-up customers: text dates and flags, one unreadable date, one missing id.
    rows = [("C1", "1990-02-03", "true"), ("C2", "soon", "false"), (None, "1990-02-03", "true"), ("C4", None, None)]
    raw = spark.createDataFrame(rows, "customer_id string, date_of_birth string, email_opt_in string")
    raw.write.parquet(f"{scratch}/a")
    raw.write.json(f"{scratch}/b")
    for folder, fmt in (("a", "parquet"), ("b", "json")):
        flagged = jobs.with_rejects(read_raw(spark, f"{scratch}/{folder}", fmt, "customers"), "customers")
        got = {r.customer_id: (r.date_of_birth, r.email_opt_in, r._reject) for r in flagged.collect()}
        assert got == {
            "C1": (dt.date(1990, 2, 3), True, None), "C2": (None, False, "unreadable date_of_birth: soon"),
            None: (dt.date(1990, 2, 3), True, "null customer_id"), "C4": (None, None, None),
        }


def test_listed_options(spark):
    rows = [(1, ["Red", "Red", None], None), (2, [], ["S", "M"])]
    got = derive.listed_options(spark.createDataFrame(rows, "template_id int, colors array<string>, sizes array<string>"))
    assert [(r.colors, r.sizes) for r in got.orderBy("template_id").collect()] == [(["Red"], ["One Size"]), (["Standard"], ["S", "M"])]


def test_numbers_grow_past_their_padding(spark):
    rows = spark.createDataFrame([(7,), (999_999,), (1_000_000,), (1_000_001,)], "n long")
    assert [r.s for r in rows.select(derive._padded(rows.n, 6).alias("s")).collect()] == [
        "000007", "999999", "1000000", "1000001"
    ]


def test_no_stock_rows_give_null_rates(spark):
    from shelfscope.operators import executive

    t = bundle(spark, AS_OF, sales_raw=[line("T1", 0)], products=[{"product_id": "P1", "sku": "1", "category_id": "C"}])
    assert supply.supply_chain_kpis(t).count() > 0
    assert executive.operational_efficiency(t).count() == 4


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    from shelfscope.plans import storage

    rows = spark.range(40_000).selectExpr("id", "date'2026-01-01' as day")
    # Small partitions would be put together again; a really large day's aren't.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = storage.publish(rows, scratch, "one_day", partition_by="day")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(written.inputFiles()) > 3 and written.count() == 40_000


def test_stock_of_unlisted_products_is_no_delivery(spark):
    day = {"inventory_date": AS_OF, "store_id": "S", "received_quantity": 5, "ordered_date": AS_OF, "transferred_in": 1}
    t = bundle(
        spark, AS_OF, products=[{"product_id": "P", "supplier_id": "U"}], suppliers=[{"supplier_id": "U", "lead_time_days": 3}],
        inventory_raw=[day | {"product_id": "P"}, day | {"product_id": "unlisted"}],
    )
    row = supply.logistics_metrics(t).first()
    assert (row.avg_weekly_receipts, row.transfers_in) == (5.0, 1)


def test_a_store_that_stands_still_is_flagged(spark):
    sales = [
        {"transaction_id": f"T{i}", "store_id": "S", "sale_date": AS_OF - dt.timedelta(days=i), "total_amount": Decimal(100 + i % 3)}
        for i in range(1, 40)
    ]
    found = analytics.sales_anomalies(bundle(spark, AS_OF, sales_raw=sales)).collect()
    assert [(r.sale_date, r.revenue, r.direction) for r in found] == [(AS_OF, 0.0, "DROP")]


def test_values_that_a_cast_would_change_are_rejected(spark, scratch):
    # Made-up lines as text; only the first converts without loss.
    line = {"transaction_id": "T", "sale_date": "2026-06-01", "sale_timestamp": "2026-06-01T10:00:00.5Z", "store_id": "S",
            "product_id": "P", "sku": "1", "quantity": "2", "unit_price": "10.10", "total_amount": "20.200"}
    rows = [line, line | {"unit_price": "10.129"}, line | {"sale_date": "2026-06-01 10:00:00"}, line | {"quantity": "2.5"}]
    kept, rejected = jobs.load_table(spark.createDataFrame(rows), "sales_transactions", scratch, dt.datetime(2026, 7, 1))
    assert [str(r.total_amount) for r in kept.collect()] == ["20.20"]
    assert sorted(r.reason for r in rejected.collect()) == [
        "unreadable quantity: 2.5", "unreadable sale_date: 2026-06-01 10:00:00", "unreadable unit_price: 10.129"]


def test_forecast_counts_the_running_week_by_its_days(spark):
    """Ten units every day, seen up to a Tuesday: the forecast stays at 70 a week."""
    as_of = dt.date(2026, 6, 30)
    days = [as_of - dt.timedelta(days=i) for i in range(200)]
    sales = [{"store_id": "S", "product_id": "P", "sale_date": d, "quantity": 10} for d in days]
    for fit in (True, False):
        found = analytics.demand_forecast(bundle(spark, as_of, sales_raw=sales), fit=fit).collect()
        assert len(found) == 4 and all(abs(r.forecast_units - 70) < 1e-9 for r in found)
