"""Money in: invoice amounts, lists, statements and revenue reports.

Every operator takes typed DataFrames (see ``ledgerline.sources.tables``) and
returns a lazy DataFrame. Joins to clients keep the ledger's join types
exactly: lists and profit keep invoices whose client was deleted, statements
and exports drop them. Status and method labels are CASE expressions over the
fixed code lists, so labelling never needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import dates, money, text
from ledgerline.settings import Settings
from ledgerline.sources.tables import known_status, method_label, status_label

UNPAID, PAID, CANCELLED = 1, 2, 3


def recurrence(monthly: Column, yearly: Column) -> Column:
    """'monthly' wins over 'yearly'; neither gives NULL."""
    return F.when(monthly, F.lit("monthly")).when(yearly, F.lit("yearly"))


def invoice_amounts(invoices: DataFrame) -> DataFrame:
    """Each invoice's total (five prices, NULL as 0) and recurrence label."""
    return invoices.select("id", money.invoice_amount().alias("amount"),
                           recurrence(F.col("monthly"), F.col("yearly")).alias("recurrence"))


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per filled slot (item or price present).

    ``printed`` is true for slot 1 and for later slots with item text; a price
    without text still counts in the total but is not printed.
    """
    slots = F.array(*[
        F.struct(F.lit(s).alias("slot"), F.col(f"item{s}").alias("item"), F.col(f"price{s}").alias("price"))
        for s in money.PRICE_SLOTS
    ])
    exploded = invoices.select(F.col("id").alias("invoice_id"), F.inline(slots))
    filled = exploded.where(F.col("item").isNotNull() | F.col("price").isNotNull())
    printed = (F.col("slot") == 1) | (F.col("item").isNotNull() & (F.col("item") != ""))
    return filled.select("invoice_id", F.col("slot").cast("int"), "item", "price", printed.alias("printed"))


def invoice_summary(invoices: DataFrame) -> DataFrame:
    return invoices.select("id", "client_id", "invoice_date", "date_paid", money.invoice_amount().alias("amount"))


def invoices_in_period(invoices: DataFrame, period: dates.Period, status_id: int = UNPAID) -> DataFrame:
    """Invoices of one status dated in the period (the paid date is ignored), newest id first."""
    rows = invoices.where((F.col("status_id") == status_id) & period.contains(F.col("invoice_date")))
    return invoice_summary(rows).orderBy(F.col("id").desc())


def unpaid_trailing_year(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Unpaid invoices dated or paid on or after as_of minus one year; no upper bound."""
    since = F.lit(dates.trailing_year_start(settings))
    touched = (F.col("invoice_date") >= since) | (F.col("date_paid") >= since)
    rows = invoices.where((F.col("status_id") == UNPAID) & F.coalesce(touched, F.lit(False)))
    return invoice_summary(rows).orderBy(F.col("id").desc())


def unpaid_invoices(invoices: DataFrame) -> DataFrame:
    """Every unpaid invoice of any age, newest id first."""
    return invoice_summary(invoices.where(F.col("status_id") == UNPAID)).orderBy(F.col("id").desc())


def unpaid_invoice_count(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Dashboard count: rows of ``unpaid_trailing_year``."""
    since = F.lit(dates.trailing_year_start(settings))
    touched = F.coalesce((F.col("invoice_date") >= since) | (F.col("date_paid") >= since), F.lit(False))
    return invoices.where((F.col("status_id") == UNPAID) & touched).agg(F.count(F.lit(1)).alias("unpaid_count"))


def _renewals(invoices: DataFrame, flag: str, window: dates.Period) -> DataFrame:
    rows = invoices.where(F.col(flag) & window.contains(F.col("invoice_date")))
    return rows.select("id", "client_id", "invoice_date", "status_id",
                       money.invoice_amount().alias("amount")).orderBy("invoice_date", "id")


def yearly_renewals_due(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Yearly invoices dated in next month of last year, any status."""
    return _renewals(invoices, "yearly", dates.yearly_renewal_window(settings))


def monthly_renewals_due(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Monthly invoices dated in the previous calendar month, any status."""
    return _renewals(invoices, "monthly", dates.monthly_renewal_window(settings))


def client_names(clients: DataFrame) -> DataFrame:
    """The client columns that invoice joins need, keyed by ``client_id``."""
    return clients.select(F.col("id").alias("client_id"), "company", "contact", "email", "telephone", "mobile")


def known_client_invoices(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Invoices whose client exists and whose status is known, with client columns.

    An inner equi-join on client_id: Spark shuffles both sides on the key (or
    broadcasts the client side when adaptive execution measures it small);
    partial aggregates downstream keep a heavy client from stalling one task.
    """
    return invoices.where(known_status(F.col("status_id"))).join(client_names(clients), "client_id", "inner")


def invoice_details(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Invoices with client, status and method labels and the amount."""
    joined = known_client_invoices(invoices, clients)
    return joined.select(
        "id", "client_id", "company", "contact", "invoice_date",
        status_label(F.col("status_id")).alias("status"), "date_paid",
        method_label(F.col("method_id")).alias("method"), money.invoice_amount().alias("amount"),
    )


def invoice_register(invoices: DataFrame, clients: DataFrame, period: dates.Period | None = None,
                     renewal_list: bool = False) -> DataFrame:
    """An invoice list with client label, email and display phones; orphans stay.

    One left join replaces a lookup per listed invoice. The paid date shows
    only for paid invoices; on a renewal list (``renewal_list``) it shows
    unless the invoice is cancelled.
    """
    rows = invoices if period is None else invoices.where(period.contains(F.col("invoice_date")))
    shown = F.col("status_id") != CANCELLED if renewal_list else F.col("status_id") == PAID
    joined = rows.join(client_names(clients), "client_id", "left")
    return joined.select(
        "id", "client_id",
        text.company_contact(F.col("company"), F.col("contact")).alias("client_label"),
        "email",
        text.display_phone(text.canonical_phone(F.col("telephone"))).alias("telephone"),
        text.display_phone(text.canonical_phone(F.col("mobile"))).alias("mobile"),
        "invoice_date", "status_id",
        F.when(shown, F.col("date_paid")).alias("shown_date_paid"),
        money.invoice_amount().alias("amount"),
    ).orderBy(F.col("id").desc())


def invoice_list_totals(invoices: DataFrame) -> DataFrame:
    """Not-cancelled total and cancelled total of an invoice list."""
    amount = money.invoice_amount()
    cancelled = F.col("status_id") == CANCELLED
    return invoices.agg(
        money.sum_when(~cancelled | F.col("status_id").isNull(), amount).alias("total"),
        money.sum_when(cancelled, amount).alias("cancelled"),
    )


def status_text(status_id: Column, method_id: Column, date_paid: Column) -> Column:
    """'Paid by <method> on <long date>' for paid invoices, else the status label."""
    paid = F.concat(F.lit("Paid by "), F.coalesce(method_label(method_id), F.lit("")), F.lit(" on "),
                    F.coalesce(dates.long_date(date_paid), F.lit("")))
    return F.when(status_id == PAID, paid).otherwise(status_label(status_id))


def for_clients(invoices: DataFrame, client_ids: DataFrame | None) -> DataFrame:
    """Invoices of the clients in ``client_ids`` (one column), or all when it is None."""
    if client_ids is None:
        return invoices
    return invoices.join(client_ids.select(F.col(client_ids.columns[0]).alias("client_id")), "client_id", "left_semi")


def statement_lines(invoices: DataFrame, clients: DataFrame, client_ids: DataFrame | None = None) -> DataFrame:
    """Statement lines for every client (or those in ``client_ids``), newest invoice date first."""
    joined = known_client_invoices(for_clients(invoices, client_ids), clients)
    return joined.select(
        "client_id", F.col("id").alias("invoice_id"), "invoice_date",
        dates.long_date(F.col("invoice_date")).alias("long_date"),
        money.invoice_amount().alias("amount"),
        status_text(F.col("status_id"), F.col("method_id"), F.col("date_paid")).alias("status_text"),
    ).orderBy("client_id", F.col("invoice_date").desc(), F.col("invoice_id").desc())


def statement_totals(invoices: DataFrame, clients: DataFrame, client_ids: DataFrame | None = None) -> DataFrame:
    """Per client: due (unpaid), paid and cancelled sums.

    Invoices are pre-aggregated per client before the join, so the join moves
    one row per client instead of every invoice; a client holding a large share
    of invoices is combined map-side.
    """
    amount = money.invoice_amount()
    invoices = for_clients(invoices, client_ids)
    per_client = invoices.where(known_status(F.col("status_id"))).groupBy("client_id").agg(
        money.sum_when(F.col("status_id") == UNPAID, amount).alias("due"),
        money.sum_when(F.col("status_id") == PAID, amount).alias("paid"),
        money.sum_when(F.col("status_id") == CANCELLED, amount).alias("cancelled"),
    )
    known = clients.select(F.col("id").alias("client_id"))
    return per_client.join(known, "client_id", "left_semi")


def current_links(user_links: DataFrame) -> DataFrame:
    """Each user's current client: the last change (changed_at, then change_id) wins.

    ``max`` of a struct is a partial aggregate, so a user with a very long
    history is combined map-side instead of being sorted in one task.
    """
    last = user_links.groupBy("user_id").agg(
        F.max(F.struct("changed_at", "change_id", "client_id")).alias("last"))
    linked = last.where(F.col("last.client_id").isNotNull() & (F.col("last.client_id") != 0))
    return linked.select("user_id", F.col("last.client_id").alias("client_id"))


def user_statements(user_links: DataFrame, invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Statement lines and amount due for each portal user's linked client.

    Links and amounts due hold a row per user and client; they are joined first,
    and the invoices meet the result once.
    """
    due = statement_totals(invoices, clients).select("client_id", "due")
    linked = current_links(user_links).join(due, "client_id")
    return invoices.where(known_status(F.col("status_id"))).join(linked, "client_id").select(
        "user_id", "client_id", F.col("id").alias("invoice_id"), "invoice_date", money.invoice_amount().alias("amount"),
        status_text(F.col("status_id"), F.col("method_id"), F.col("date_paid")).alias("status_text"), "due")


def keyword_revenue_by_fiscal_year(invoices: DataFrame, keyword: str, settings: Settings) -> DataFrame:
    """Whole-invoice amounts of invoices with any item containing ``keyword`` (any case), per fiscal year.

    ``%`` and ``_`` in stored items are ordinary characters here; the keyword
    itself is matched literally.
    """
    needle = F.lit(keyword.lower())
    match = None
    for slot in money.PRICE_SLOTS:
        hit = F.coalesce(F.lower(F.col(f"item{slot}")).contains(needle), F.lit(False))
        match = hit if match is None else match | hit
    fy = dates.fiscal_year(F.col("invoice_date"), settings)
    per_year = invoices.where(match).groupBy(fy.alias("fiscal_year")).agg(money.total_sum(money.invoice_amount()).alias("total"))
    return per_year.select("fiscal_year", dates.fiscal_label(F.col("fiscal_year")).alias("label"), "total").orderBy("fiscal_year")


def tag_periods(invoices: DataFrame, settings: Settings, date_col: str = "invoice_date", id_col: str = "id") -> DataFrame:
    """One row per invoice and standard period containing its date.

    The eight presets become an array literal on every row, so the range join
    is a generator over eight bounded elements: no shuffle and no join.
    """
    presets = dates.preset_periods(settings)
    ranges = F.array(*[
        F.struct(F.lit(name).alias("preset"), F.lit(p.start).alias("start"), F.lit(p.end).alias("end"))
        for name, p in presets.items()
    ])
    day = F.col(date_col)
    hits = F.filter(ranges, lambda r: (day >= r["start"]) & (day <= r["end"]))
    tagged = invoices.select(F.col(id_col).alias("invoice_id"), F.explode(hits).alias("p"))
    return tagged.select("invoice_id", F.col("p.preset").alias("preset"))


def lookup_rows(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``table`` whose key appears in ``ids`` (a one-column frame), however often."""
    wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull())
    return table.join(wanted, key, "left_semi")


def orphan_invoices(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Invoices whose client no longer exists."""
    known = clients.select(F.col("id").alias("client_id"))
    rows = invoices.join(known, "client_id", "left_anti")
    return rows.select("id", "client_id", "invoice_date", "status_id", money.invoice_amount().alias("amount"))
