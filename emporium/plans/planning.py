"""Figures for marketing, stock and dashboard tools, in US dollars and units."""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.dates import parse_date
from emporium.operators.joins import broadcast_if_small, join_dimension
from emporium.plans.common import sales_lines, with_prices, with_products, with_stores
from emporium.session import shared_dir
from emporium.sources.raw import RetailTables

AMOUNT = "decimal(30,2)"


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once, where several parts of a result need it."""
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint()


def customer_lifetime_value(t: RetailTables) -> DataFrame:
    """Revenue to date and active months per buying customer, with the totals of the customer's cohort.

    A cohort is a customer country and year of first order; customers without
    a readable order date form one for each country. Cohort totals come from a
    small table joined back to its members, so a cohort may be of any size.
    """
    lines = with_prices(t.order_lines.select("customer_key", "order_date", "product_key", "quantity"), t)
    month, revenue = F.trunc(parse_date("order_date"), "month"), (F.col("quantity") * F.col("price")).cast(AMOUNT)
    customers = lines.groupBy("customer_key", month.alias("month")).agg(F.sum(revenue).alias("revenue")).groupBy("customer_key").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"), F.min("month").alias("first_order_month"),
        F.max("month").alias("last_order_month"), F.count("month").alias("months_active"))
    customers = _kept(join_dimension(customers, t.shoppers.select("customer_key", "country"), "customer_key")
                      .withColumn("first_order_year", F.year("first_order_month")))
    cohorts = customers.groupBy(F.col("country").alias("_country"), F.col("first_order_year").alias("_year")).agg(
        F.count("*").alias("cohort_customers"), F.sum("revenue").cast("double").alias("cohort_revenue_usd"))
    own = F.col("country").eqNullSafe(F.col("_country")) & F.col("first_order_year").eqNullSafe(F.col("_year"))
    return customers.join(broadcast_if_small(cohorts), own).select(
        "customer_key", "country", F.col("revenue").cast("double").alias("revenue_usd"), "first_order_month", "last_order_month",
        "months_active", "first_order_year", "cohort_customers", "cohort_revenue_usd")


def products_bought_together(t: RetailTables) -> DataFrame:
    """Every pair of products that share an order, with how much more often than by chance they do.

    ``support`` is the share of orders that hold both, ``lift`` their number
    over the one expected if products were bought independently. A product
    counts once per order. An order's products are at most the catalogue, so
    one order with a huge number of lines is reduced before its pairs are made.
    """
    known = t.goods.select("product_key", "product_name")
    lines = join_dimension(t.order_lines.select("order_number", "product_key"), known.select("product_key"), "product_key", "left_semi")
    baskets = lines.groupBy("order_number").agg(F.array_sort(F.collect_set("product_key")).alias("products"))
    # Pairs of a product with itself count its orders.
    pairs = baskets.select("products", F.posexplode("products").alias("place", "product_a")).select(
        "product_a", F.explode(F.slice("products", F.col("place") + 1, F.size("products"))).alias("product_b"))
    pairs = _kept(pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = lines.agg(F.count_distinct("order_number")).scalar()
    single = pairs.where("product_a = product_b").join(broadcast_if_small(known), F.col("product_a") == F.col("product_key"))
    single = broadcast_if_small(_kept(single.select("product_key", "product_name", F.col("orders_together").alias("orders"))))
    side = lambda name: single.toDF(f"product_{name}", f"name_{name}", f"orders_{name}")
    together = F.col("orders_together").cast("double")
    return (pairs.where("product_a < product_b").join(side("a"), "product_a").join(side("b"), "product_b")
            .select("product_a", "product_b", "name_a", "name_b", "orders_a", "orders_b", "orders_together",
                    (together / orders).alias("support"), (together * orders / F.col("orders_a") / F.col("orders_b")).alias("lift")))


#: Each dimension's flag for totals, and its place in a group's number: the lowest bit and how many bits it has.
CUBE = {"order_year": ("all_years", 0, 24), "store_country": ("all_countries", 24, 19), "category": ("all_categories", 43, 20)}
YEAR_SHIFT = 1 << 23


def _numbered(names: DataFrame, name: str) -> DataFrame:
    """The few distinct values of ``name``, null included, with numbers from 1."""
    return names.select(name).distinct().withColumn(f"{name}_number", F.row_number().over(Window.orderBy(name)).cast("long"))


def sales_cube(t: RetailTables) -> DataFrame:
    """Orders, customers, units and revenue by order year, store country and category, each kept or totalled.

    ``all_years``, ``all_countries`` and ``all_categories`` tell a total from the group of unknown values, both null.

    A group is one number with some bits for each dimension, all zero where it
    is totalled. An order or customer comes down to the set of its groups, from
    which it is counted once in every total; units and revenue are added up by
    group first. So lines are sent once, and never eight times.
    """
    countries = _numbered(t.shops.select(F.col("country").alias("store_country")).unionByName(t.shops.sparkSession.sql("SELECT string(null) AS store_country")), "store_country")
    categories = _numbered(t.goods.select("category").unionByName(t.goods.sparkSession.sql("SELECT string(null) AS category")), "category")
    stores = t.shops.select("store_key", F.col("country").alias("store_country"))
    goods = t.goods.select("product_key", "category")
    coded = lambda table, names, name: table.join(F.broadcast(names.withColumnRenamed(name, "_name")), F.col(name).eqNullSafe(F.col("_name"))).drop("_name", name)

    def grouped(lines: DataFrame) -> DataFrame:
        lines = join_dimension(lines, coded(goods, categories, "category"), "product_key", "left")
        lines = join_dimension(lines, coded(stores, countries, "store_country"), "store_key", "left")
        # Null sorts first, so 1 stands for an unknown value.
        parts = {"order_year": F.coalesce(F.col("order_year") + F.lit(YEAR_SHIFT), F.lit(1)), "store_country": F.coalesce("store_country_number", F.lit(1)),
                 "category": F.coalesce("category_number", F.lit(1))}
        return lines.withColumn("group", functools.reduce(Column.bitwiseOR, (F.shiftleft(parts[n].cast("long"), low) for n, (_, low, _) in CUBE.items())))

    bits = [((1 << width) - 1) << low for _, low, width in CUBE.values()]
    masks = [sum(kept) for n in range(len(bits) + 1) for kept in itertools.combinations(bits, n)]
    owners = grouped(sales_lines(t, "order_year", "order_number", "customer_key", "store_key", "product_key")).select("group", F.inline(F.array(
        *(F.struct(F.lit(key == "order_number").alias("is_order"), F.col(key).alias("key")) for key in ("order_number", "customer_key")))))
    owners = owners.groupBy("is_order", "key").agg(F.collect_set("group").alias("groups"))
    total = lambda mask: F.array_distinct(F.transform("groups", lambda group: group.bitwiseAND(F.lit(mask))))
    totals = F.flatten(F.array(*map(total, masks)))
    counts = owners.select("is_order", F.explode(totals).alias("group")).groupBy("group").agg(
        F.count_if("is_order").alias("orders"), F.count_if(~F.col("is_order")).alias("customers"))
    revenue = (F.col("quantity") * F.col("price")).cast(AMOUNT)
    sums = grouped(with_prices(sales_lines(t, "order_year", "store_key", "product_key", "quantity"), t)).groupBy("group").agg(
        F.sum("quantity").alias("units"), F.sum(revenue).cast(AMOUNT).alias("revenue"))
    sums = sums.select("units", "revenue", F.explode(F.array(*(F.col("group").bitwiseAND(F.lit(mask)) for mask in masks))).alias("group"))
    cube = counts.unionByName(sums, allowMissingColumns=True).groupBy("group").agg(
        F.sum("orders").alias("orders"), F.sum("customers").alias("customers"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue_usd"))
    part = {name: F.shiftright("group", low).bitwiseAND(F.lit((1 << width) - 1)) for name, (_, low, width) in CUBE.items()}
    for names, name in ((countries, "store_country"), (categories, "category")):
        cube = cube.join(F.broadcast(names), part[name] == F.col(f"{name}_number"), "left")
    return cube.select(*((part[name] == 0).alias(flag) for name, (flag, _, _) in CUBE.items()),
                       F.when(part["order_year"] > 1, part["order_year"] - YEAR_SHIFT).cast("int").alias("order_year"),
                       "store_country", "category", "orders", "customers", "units", "revenue_usd")


def store_product_demand(t: RetailTables) -> DataFrame:
    """Mean and deviation of monthly units for each product in each store, over all months of the sales history.

    Months without sales count as zero. They are never built: the deviation
    follows from the sums of the monthly units and of their squares.
    """
    lines = sales_lines(t, "store_key", "product_key", "order_date", "quantity").where("order_date IS NOT NULL")
    lines = with_stores(with_products(lines, t, [], "left_semi"), t, [], "left_semi")
    months = lines.groupBy("store_key", "product_key", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(38,0)").alias("units"), F.max("order_date").alias("last"))
    pairs = _kept(months.groupBy("store_key", "product_key").agg(
        F.sum("units").cast("decimal(38,0)").alias("units"), F.sum(F.col("units") * F.col("units")).cast("decimal(38,0)").alias("squares"),
        F.count_if(F.col("units") > 0).alias("months_sold"), F.max("last").alias("last_order_date"), F.min("month").alias("first"), F.max("month").alias("latest")))
    n = pairs.agg(F.months_between(F.max("latest"), F.min("first")).cast("long") + 1).scalar()
    # In whole numbers up to the root, so that equal months have a deviation of exactly zero.
    spread = (n * F.col("squares") - F.col("units") * F.col("units")).cast("double")
    return pairs.select("store_key", "product_key", F.col("units").cast("long").alias("units"), "months_sold",
                        (F.col("units").cast("double") / n).alias("mean_units"), (F.sqrt(spread) / n).alias("stddev_units"), "last_order_date")


ONLINE_STORE = 0


def expansion_regions(t: RetailTables) -> DataFrame:
    """What the residents of each region spend in its own stores, online and in stores elsewhere, beside its customers and stores.

    A region is a country and state with a customer or a store; the online
    store lies in none. Lines are summed by customer and store first, so a
    customer with a great many of them is one row per store afterwards.
    """
    region = ["country", "state"]
    lines = with_prices(t.order_lines.select("customer_key", "store_key", "product_key", "quantity"), t)
    spent = lines.groupBy("customer_key", "store_key").agg(F.sum((F.col("quantity") * F.col("price")).cast(AMOUNT)).alias("revenue"))
    spent = with_stores(join_dimension(spent, t.shoppers.select("customer_key", *region), "customer_key"), t,
                        [F.col("country").alias("store_country"), F.col("state").alias("store_state")], "left")
    is_local = F.coalesce((F.col("store_country") == F.col("country")) & (F.col("store_state") == F.col("state")), F.lit(False))
    where = F.when(F.col("store_key") == ONLINE_STORE, "online").when(is_local, "local").otherwise("away")
    revenues = {f"{place}_revenue_usd": F.sum(F.when(where == place, F.col("revenue"))).cast(AMOUNT) for place in ("local", "online", "away")}
    parts = [t.shoppers.groupBy(*region).agg(F.count("*").alias("customers")),
             t.shops.where(F.col("store_key") != ONLINE_STORE).groupBy(*region).agg(F.count("*").alias("stores"), F.sum("square_meters").alias("square_metres")),
             spent.groupBy(*region).agg(*(total.alias(name) for name, total in revenues.items()))]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return both.groupBy(*region).agg(total("customers", "long"), total("stores", "long"), total("square_metres", "double"),
                                     *(total(name, "double") for name in revenues))


def follow_up_purchases(t: RetailTables) -> DataFrame:
    """For each two product subcategories, how many customers started buying the second after the first, and after how many days.

    A customer starts in a subcategory on the earliest day of an order from it;
    two starts on one day count in neither direction. ``median_days`` is exact.
    A customer has one start per subcategory at most, however much was bought.
    """
    lines = sales_lines(t, "customer_key", "product_key", "order_date").where("order_date IS NOT NULL")
    starts = with_products(lines, t, ["subcategory"]).groupBy("customer_key", "subcategory").agg(F.min("order_date").alias("day"))
    customers = starts.groupBy("customer_key").agg(F.collect_list(F.struct("subcategory", "day")).alias("starts"))
    pairs = customers.select("starts", F.explode("starts").alias("first")).select("first", F.explode("starts").alias("next"))
    days = F.date_diff("next.day", "first.day")
    # A subcategory paired with itself counts all who started in it.
    is_same = F.col("next.subcategory") == F.col("first.subcategory")
    pairs = pairs.where(is_same | (days > 0)).groupBy(
        F.col("first.subcategory").alias("first_subcategory"), F.col("next.subcategory").alias("next_subcategory"), days.alias("days")).count()
    pairs = _kept(pairs.groupBy("first_subcategory", "next_subcategory").agg(
        F.sum("count").alias("followers"), F.expr("percentile(days, 0.5, count)").alias("median_days")))
    buyers = pairs.where("first_subcategory = next_subcategory").select("first_subcategory", F.col("followers").alias("buyers"))
    return (pairs.where("first_subcategory <> next_subcategory").join(broadcast_if_small(buyers), "first_subcategory")
            .select("first_subcategory", "next_subcategory", "buyers", "followers", "median_days"))
