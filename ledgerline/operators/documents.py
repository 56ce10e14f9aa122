"""HTML documents: invoices, receipts, cancellations and client statements.

Documents are built with native string expressions row by row: an invoice
document needs only its own row (the five line slots are columns), so no
grouping is involved. Statements need all of a client's lines; very long ones
continue on further pages. Texts and business settings are escaped.
"""

from __future__ import annotations

from html import escape
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import dates, money, text
from ledgerline.operators.receivables import CANCELLED, PAID, UNPAID, for_clients, status_text
from ledgerline.settings import Settings
from ledgerline.sources.tables import method_label

STYLE = "font-family: Arial, sans-serif; color: #222;"


def _esc(col: Column) -> Column:
    return text.html_escape(col)


def heading(status_id: Column, days: Column) -> Column:
    return (F.when(status_id == PAID, F.lit("Receipt")).when(status_id == CANCELLED, F.lit("Cancelled Invoice"))
            .when(days > 30, F.lit("Overdue Invoice")).otherwise(F.lit("Invoice")))


def address_block() -> Column:
    """Contact, company, address lines, town, county and postcode, blanks skipped."""
    parts = ["contact", "company", "address1", "address2", "address3", "town", "county", "postcode"]
    escaped = [F.when(F.col(p).isNotNull() & (F.col(p) != ""), _esc(F.col(p))) for p in parts]
    return F.concat_ws("<br>", *escaped)


def printed_lines() -> Column:
    """Table rows of the printed slots: slot 1 always, later slots only with item text."""
    rows = []
    for s in (1, 2, 3, 4, 5):
        item, price = F.col(f"item{s}"), F.col(f"price{s}")
        shown = F.lit(True) if s == 1 else (item.isNotNull() & (item != ""))
        row = F.concat(F.lit("<tr><td>"), _esc(item), F.lit("</td><td style=\"text-align:right\">&pound;"),
                       money.display_amount(F.coalesce(price, F.lit(0))), F.lit("</td></tr>"))
        rows.append(F.when(shown, row))
    return F.concat_ws("", *rows)


def instructions(settings: Settings) -> Column:
    """Payment instructions for an open invoice: bank transfer, cheque, online payment."""
    ref = text.bank_reference(F.col("id"), F.col("contact"))
    account = "".join(ch for ch in settings.account_name.upper() if ch.isalpha() or ch == " ")
    bank = f"{escape(settings.bank_name)}, " if settings.bank_name else ""
    parts = [
        F.concat(F.lit(f"<p>Please pay within {settings.payment_terms_days} days by bank transfer to {account}, {bank}"
                       f"sort code {escape(settings.sort_code)}, account {escape(settings.account_number)}, quoting reference "), _esc(ref),
                 F.lit(".</p>")),
    ]
    if settings.cheques:
        parts.append(F.lit(f"<p>Cheques payable to {escape(settings.cheque_payee)}.</p>"))
    if settings.cart_url:
        parts.append(F.concat(F.lit(f'<p><a href="{escape(settings.cart_url)}?invoice='), F.col("id").cast("string"),
                              F.lit("&amp;client="), F.col("client_id").cast("string"), F.lit('">Pay online</a></p>')))
    if settings.paypal_email:
        parts.append(F.concat(
            F.lit("<p><a href=\"https://www.paypal.com/cgi-bin/webscr?cmd=_xclick&amp;business="),
            F.lit(quote(settings.paypal_email, safe="@")), F.lit("&amp;item_number="), F.col("id").cast("string"),
            F.lit("&amp;item_name="),
            F.replace(F.url_encode(F.concat(F.lit("Invoice "), F.col("id").cast("string"))), F.lit("*"), F.lit("%2A")),
            F.lit("&amp;amount="), money.plain_amount(F.col("amount")), F.lit("&amp;currency_code=GBP\">Pay by PayPal</a></p>")))
    return F.concat(*parts)


def invoice_html(settings: Settings) -> Column:
    """The full document for one joined invoice row (needs invoice, client and amount columns)."""
    days = F.datediff(F.lit(settings.as_of), F.col("invoice_date"))
    title = F.concat(heading(F.col("status_id"), days), F.lit(" "), F.col("id").cast("string"))
    banner = F.when((F.col("status_id") == UNPAID) & (days > 90),
                    F.lit("<p><strong>This invoice is more than 90 days overdue.</strong></p>"))
    if settings.review_url:
        invitation = f'<p><a href="{escape(settings.review_url)}">Tell others how our work went</a>: every opinion counts.</p>'
        banner = banner.when((F.col("status_id") == PAID) | (days <= 30), F.lit(invitation))
    banner = banner.otherwise(F.lit(""))
    closing = (F.when(F.col("status_id") == PAID,
                      F.concat(F.lit("<p>Thank you for your payment"),
                               F.when(method_label(F.col("method_id")).isNotNull(),
                                      F.concat(F.lit(" by "), method_label(F.col("method_id")))).otherwise(F.lit("")),
                               F.when(F.col("date_paid").isNotNull(),
                                      F.concat(F.lit(" on "), dates.long_date(F.col("date_paid")))).otherwise(F.lit("")),
                               F.lit(".</p>")))
               .when(F.col("status_id") == CANCELLED, F.lit("<p>Cancelled: there is nothing to pay.</p>"))
               .otherwise(instructions(settings)))
    return F.concat(
        F.lit(f'<html><head><meta charset="utf-8"><title>'), title, F.lit(f'</title></head><body style="{STYLE}">'),
        banner,
        F.lit(f"<h2>{escape(settings.business_name)}</h2><p>{escape(settings.business_address)}<br>{escape(settings.business_phone)}</p>"),
        F.lit("<h1>"), title, F.lit("</h1><p>Date: "), dates.long_date(F.col("invoice_date")),
        F.lit("</p><p>"), address_block(), F.lit("</p><table>"), printed_lines(),
        F.lit("<tr><th>Total</th><th style=\"text-align:right\">&pound;"), money.display_amount(F.col("amount")),
        F.lit("</th></tr></table>"), closing, F.lit(f"<p>{escape(settings.footer)}</p></body></html>"),
    )


def client_columns(clients: DataFrame) -> DataFrame:
    return clients.select(F.col("id").alias("client_id"), "company", "contact", "address1", "address2", "address3",
                          "town", "county", "postcode", "email")


def render_invoices(invoices: DataFrame, clients: DataFrame, settings: Settings,
                    invoice_ids: DataFrame | None = None) -> DataFrame:
    """(invoice_id, html) for every invoice (or those in ``invoice_ids``) with a known client and status."""
    if invoice_ids is not None:
        invoices = invoices.join(invoice_ids.select(F.col(invoice_ids.columns[0]).alias("id")), "id", "left_semi")
    joined = invoices.where(F.col("status_id").isin(UNPAID, PAID, CANCELLED)).join(client_columns(clients), "client_id", "inner")
    rows = joined.withColumn("amount", money.invoice_amount())
    return rows.select(F.col("id").alias("invoice_id"), invoice_html(settings).alias("html"))


LINES_PER_PAGE = 500


def render_statements(invoices: DataFrame, clients: DataFrame, settings: Settings,
                      lines_per_page: int = LINES_PER_PAGE, client_ids: DataFrame | None = None) -> DataFrame:
    """One statement per client, newest line first: (client_id, file_name, part, html).

    A statement of more than ``lines_per_page`` lines is split, so no row grows
    without bound. Each part is a whole document with the heading, the amount due
    and its page number, and has its own file name.

    A line's place is its rank within its day plus the lines of newer days. Only
    the daily counts are brought together by client; the lines themselves
    are spread by client and day, then by client and page.
    """
    lines = for_clients(invoices, client_ids).where(F.col("status_id").isin(UNPAID, PAID, CANCELLED)).select(
        "client_id", "id", "invoice_date", "status_id", money.invoice_amount().alias("amount"),
        status_text(F.col("status_id"), F.col("method_id"), F.col("date_paid")).alias("status_text"))
    days = lines.groupBy("client_id", "invoice_date").agg(
        F.count(F.lit(1)).alias("_n"), money.sum_when(F.col("status_id") == UNPAID, F.col("amount")).alias("_due"))
    client = Window.partitionBy("client_id")
    newer = client.orderBy(F.col("invoice_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    names = client_columns(clients).select("client_id", F.coalesce("company", "contact").alias("_name"))
    places = days.select("client_id", "invoice_date", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_before"),
                         F.sum("_n").over(client).alias("_lines"), F.sum("_due").over(client).alias("_due"))
    places = places.join(names, "client_id")
    in_day = Window.partitionBy("client_id", "invoice_date").orderBy(F.col("id").desc())
    placed = lines.withColumn("_rank", F.row_number().over(in_day)).join(places, ["client_id", "invoice_date"])

    fragment = F.concat(F.lit("<tr><td>"), F.col("id").cast("string"), F.lit("</td><td>"), dates.long_date(F.col("invoice_date")),
                        F.lit("</td><td style=\"text-align:right\">&pound;"), money.display_amount(F.col("amount")),
                        F.lit("</td><td>"), _esc(F.col("status_text")), F.lit("</td></tr>"))
    part = F.floor((F.col("_before") + F.col("_rank") - 1) / F.lit(lines_per_page)).cast("int") + 1
    pages = placed.withColumn("part", part).groupBy("client_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("invoice_date", "id", fragment.alias("f"))), asc=False).alias("_l"),
        *[F.max(c).alias(c) for c in ("_lines", "_due", "_name")])
    n_parts = F.ceil(F.col("_lines") / F.lit(lines_per_page))
    page = F.when(n_parts > 1, F.format_string("<p>Page %d of %d</p>", F.col("part"), n_parts)).otherwise(F.lit(""))
    html = F.concat(
        F.lit(f'<html><head><meta charset="utf-8"><title>Statement</title></head><body style="{STYLE}">'
              f"<h2>{escape(settings.business_name)}</h2><h1>Statement for "), _esc(F.col("_name")),
        F.lit("</h1><p>Amount due: &pound;"), money.display_amount(F.col("_due")), F.lit("</p>"), page,
        F.lit("<table><tr><th>Invoice</th><th>Date</th><th>Amount</th><th>Status</th></tr>"),
        F.array_join(F.transform("_l", lambda x: x["f"]), ""), F.lit("</table></body></html>"))
    number = F.when(F.col("part") > 1, F.concat(F.lit("-"), F.col("part").cast("string"))).otherwise(F.lit(""))
    file_name = F.concat(text.slug_col(F.col("_name")), F.lit("-statement"), number, F.lit(".htm"))
    return pages.select("client_id", file_name.alias("file_name"), "part", html.alias("html"))


def settlement_outbox(settled: DataFrame, invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Receipt messages for settled invoices with a known client: an original and a copy each."""
    paid = invoices.join(settled.select(F.col("invoice_id").alias("id")), "id", "left_semi")
    joined = paid.join(client_columns(clients), "client_id", "inner").withColumn("amount", money.invoice_amount())
    copies = joined.withColumn("is_copy", F.explode(F.array(F.lit(False), F.lit(True))))
    to = F.when(F.col("is_copy"), F.array(F.lit(settings.operator_email))).otherwise(
        text.recipients(F.col("email"), settings.operator_email))
    subject = F.concat(F.lit("Receipt "), F.col("id").cast("string"), F.lit(f" from {settings.business_name}"))
    return copies.select(F.col("id").alias("invoice_id"), "is_copy", to.alias("recipients"), subject.alias("subject"),
                         F.lit(False).alias("high_priority"), invoice_html(settings).alias("body"))
