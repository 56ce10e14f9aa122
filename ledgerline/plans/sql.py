"""SQL fragments shared by the plain-SQL statements of the report checks.

The statements run on DuckDB over the same Parquet tables, registered as views
under their table names, and state independently what each job returns.
"""

AMOUNT = "(coalesce(price1, 0) + coalesce(price2, 0) + coalesce(price3, 0) + coalesce(price4, 0) + coalesce(price5, 0))"
METHOD = ("CASE {c} WHEN 1 THEN 'Paypal' WHEN 2 THEN 'BACS' WHEN 3 THEN 'Cheque' WHEN 4 THEN 'Cash' "
          "WHEN 5 THEN 'Credit Card' WHEN 6 THEN 'Debit Card' WHEN 7 THEN 'Direct Debit' END")
STATUS = "CASE {c} WHEN 1 THEN 'Unpaid' WHEN 2 THEN 'Paid' WHEN 3 THEN 'Cancelled' END"
FISCAL_YEAR = "(year({c}) - CASE WHEN {c} < make_date(year({c}), 4, 6) THEN 1 ELSE 0 END)"
LONG_DATE = ("(CAST(day({c}) AS VARCHAR) || CASE WHEN day({c}) IN (11, 12, 13) THEN 'th' WHEN day({c}) % 10 = 1 THEN 'st' "
             "WHEN day({c}) % 10 = 2 THEN 'nd' WHEN day({c}) % 10 = 3 THEN 'rd' ELSE 'th' END || ' ' || strftime({c}, '%B %Y'))")


def method(column: str) -> str:
    return METHOD.format(c=column)


def status(column: str) -> str:
    return STATUS.format(c=column)


def fiscal_year(column: str) -> str:
    return FISCAL_YEAR.format(c=column)


def long_date(column: str) -> str:
    return LONG_DATE.format(c=column)
