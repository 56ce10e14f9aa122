"""Text rules as column expressions: cleaning, phones, labels, slugs, recipients.

Everything here is a native Spark expression (regular expressions, string and
higher-order array functions), so it runs inside whole-stage code generation
with no Python in the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = r"<[^>]*>"
OCTET = r"%[0-9A-Fa-f]{2}"
SPACES = r"\s+"


def clean_text(raw: Column) -> Column:
    """Form text rule: drop HTML tags and %xx octets, collapse white space, trim.

    An empty result or the text '0' becomes NULL.
    """
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(F.regexp_replace(raw, TAG, ""), OCTET, ""), SPACES, " "))
    return F.when(cleaned.isin("", "0"), F.lit(None).cast("string")).otherwise(cleaned)


def squeeze(text: Column) -> Column:
    """Trim and make inner white-space runs single."""
    return F.trim(F.regexp_replace(text, SPACES, " "))


def normalized_name(text: Column) -> Column:
    """Lower-cased, trimmed, inner white-space runs single; accents kept."""
    return F.lower(squeeze(text))


def canonical_phone(raw: Column) -> Column:
    """Canonical digits of a phone number as typed; NULL or no digits gives ''.

    A '+' in the very first position becomes '00', every other non-digit goes,
    then a leading '00440' followed by a digit becomes '0', then the same for a
    leading '0044'.
    """
    step = F.regexp_replace(raw, r"^\+", "00")
    step = F.regexp_replace(step, r"[^0-9]", "")
    step = F.regexp_replace(step, r"^00440(?=[0-9])", "0")
    step = F.regexp_replace(step, r"^0044(?=[0-9])", "0")
    return F.coalesce(step, F.lit(""))


def display_phone(canonical: Column) -> Column:
    """UK display grouping of a canonical number; international numbers get '+'."""
    c = canonical
    n = F.length(c)

    def group(a: int, b: int) -> Column:
        return F.concat_ws(" ", F.substring(c, 1, a), F.substring(c, a + 1, b), F.substring(c, a + b + 1, 1 << 20))

    p2 = F.substring(c, 1, 2)
    p3 = F.substring(c, 1, 3)
    grouped = (
        F.when(n <= 8, c)
        .when(p2.isin("01") | ((p2 == "07") & (p3 != "070")), group(5, 3))
        .when(p2.isin("02") | p3.isin("055", "056", "070"), group(3, 4))
        .when(p2.isin("03", "08", "09") | (p3 == "050"), group(4, 3))
        .otherwise(c)
    )
    return F.when((F.length(grouped) > 2) & grouped.startswith("00"), F.concat(F.lit("+"), F.substring(grouped, 3, 1 << 20))).otherwise(grouped)


def strip_leading_the(text: Column) -> Column:
    """Upper-cased text without a leading 'THE ' (directory sort key)."""
    return F.regexp_replace(F.upper(text), r"^THE ", "")


def the_last(text: Column) -> Column:
    """'The Yard' shown as 'Yard (The)'; other text unchanged."""
    starts = F.lower(F.substring(text, 1, 4)) == "the "
    return F.when(starts, F.concat(F.substring(text, 5, 1 << 20), F.lit(" (The)"))).otherwise(text)


def company_contact(company: Column, contact: Column) -> Column:
    """'company, contact', or the contact alone when there is no company."""
    return F.when(company.isNull(), contact).otherwise(F.concat_ws(", ", company, contact))


def email_list(email: Column) -> Column:
    """Comma-separated addresses, each trimmed, empties dropped, order kept."""
    parts = F.transform(F.split(F.coalesce(email, F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def recipients(email: Column, fallback: str) -> Column:
    """The client's addresses, or the fallback address alone when none remain."""
    found = email_list(email)
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(fallback)))


def bank_reference(invoice_id: Column, contact: Column) -> Column:
    """First 18 characters of '<id>-<NAME>'; NAME keeps ASCII letters and quote marks, upper-cased."""
    name = F.upper(F.regexp_replace(F.coalesce(contact, F.lit("")), r"[^A-Za-z'\"]", ""))
    return F.substring(F.concat(invoice_id.cast("string"), F.lit("-"), name), 1, 18)


def slug(text: str) -> str:
    """File-name slug: lower case, punctuation dropped, spaces as hyphens."""
    lowered = re.sub(r"[^a-z0-9\s-]", "", text.lower())
    return re.sub(r"[\s-]+", "-", lowered).strip("-")


def slug_col(text: Column) -> Column:
    lowered = F.regexp_replace(F.lower(text), r"[^a-z0-9\s-]", "")
    return F.regexp_replace(F.regexp_replace(lowered, r"[\s-]+", "-"), r"^-+|-+$", "")


def html_escape(text: Column) -> Column:
    """Escape &, <, >, and quotes for HTML; NULL becomes ''."""
    t = F.coalesce(text.cast("string"), F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        t = F.replace(t, F.lit(a), F.lit(b))
    return t
