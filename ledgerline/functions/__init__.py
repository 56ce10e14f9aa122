"""Column expressions: money, dates and periods, text and phones, form values, order items."""
